"""File sinks for result tables: CSV with a header and JSON Lines.

Each sink replaces earlier output at the same path (Spark's overwrite save
mode, committed through the file output committer) and can read its output
back, so a job can report exactly what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV part files with a header line, replacing old output.
    Nulls are written as empty fields."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read CSV part files with a header line."""
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON Lines (one object per line), replacing old output."""
    df.write.mode("overwrite").json(path)


def read_json(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read JSON Lines with a declared schema."""
    return spark.read.schema(schema).json(path)
