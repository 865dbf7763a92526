"""Daily closing of the sales books, with corrections of earlier days.

Each close books the purchases received that day to the days they happened on.
The closes are a table with one partition per close date. A close adds its
purchases to the last totals of the closes before it and writes its own
partition only, so closing a day again writes the same rows again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from clickscope.functions.columns import utc_date

CLOSES_SCHEMA = ("event_date date, n_new long, revenue_new double, n_total long, revenue_total double, close_date date")


def read_closes(spark: SparkSession, path: str) -> DataFrame:
    """The table of closes; empty if none has been written yet."""
    try:
        closes = spark.read.schema(CLOSES_SCHEMA).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        closes = spark.createDataFrame([], CLOSES_SCHEMA)
    return closes.select("close_date", "event_date", "n_new", "revenue_new", "n_total", "revenue_total")


def close_sales(purchases: DataFrame, path: str, first: date | None = None, last: date | None = None) -> DataFrame:
    """Close the days from ``first`` to ``last`` (default: all), and return the table of closes.

    ``purchases`` has one row per purchase with ``ts``, ``received_at`` and
    ``price``; those received on other days are not looked at. Days must be
    closed in order: a close builds on those before it."""
    booked = purchases.select(utc_date("received_at").alias("close_date"), utc_date("ts").alias("event_date"), "price")
    if first:
        booked = booked.where(F.col("close_date") >= F.lit(first))
    if last:
        booked = booked.where(F.col("close_date") <= F.lit(last))
    new = booked.groupBy("close_date", "event_date").agg(F.count("*").alias("n_new"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue_new"))
    spark = purchases.sparkSession
    so_far = Window.partitionBy("event_date").orderBy("close_date")
    totals = new.select("*", F.sum("n_new").over(so_far).alias("n_run"), F.sum("revenue_new").over(so_far).alias("revenue_run"))
    start = first or purchases.agg(F.min(utc_date("received_at"))).first()[0]
    before = (read_closes(spark, path).where(F.col("close_date") < F.lit(start)).groupBy("event_date")
              .agg(F.max_by("n_total", "close_date").alias("n_before"), F.max_by("revenue_total", "close_date").alias("revenue_before")))
    (totals.join(before, totals["event_date"].eqNullSafe(before["event_date"]), "left")
     .select(totals["event_date"], "n_new", "revenue_new", (F.col("n_run") + F.coalesce("n_before", F.lit(0))).alias("n_total"),
             (F.col("revenue_run") + F.coalesce("revenue_before", F.lit(0.0))).alias("revenue_total"), "close_date")
     .repartition("close_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("close_date").parquet(path))
    return read_closes(spark, path)
