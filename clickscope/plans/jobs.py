"""Batch jobs that write results: click-log ingest, the clickstream report
and the CSV / JSON exports.

Output folders live under ``out_dir``, by default the session's shared
output folder (``spark.checkpoint.dir``).  Every write replaces the
previous output of the same job (overwrite save mode through Spark's file
commit protocol), so a rerun - or a restart after a failed run - leaves
exactly one copy of each result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.functions.columns import utc_date
from clickscope.operators import cleaning, clickstream, sales
from clickscope.plans import clicks
from clickscope.plans.generated import code_lists
from clickscope.session import source_folder
from clickscope.sources import sinks, tables

CLEAN_COLUMNS = ["event_id", "user_id", "ts", "page", "event", "price", "received_at"]
# Rows per output file at most: a task heavy with one date still writes
# files of bounded size.
MAX_RECORDS_PER_FILE = 5_000_000


def ingest_click_log(raw: DataFrame, pages, events, purchases, out_dir: str) -> tuple[str, str]:
    """Split a raw click log into a clean table partitioned by UTC event date
    and a quarantine of invalid events with their reason.

    Each write task sorts its rows by date and writes one file per date it
    holds, so the file count grows with tasks times days, not with rows.

    Copies are identical, so each side is filtered first and deduplicated
    after: the invalid few never travel with the valid rows."""
    clean_path, quarantine_path = f"{out_dir}/clean", f"{out_dir}/quarantine"
    clean = cleaning.clean_events(raw, pages, events, purchases).withColumn("event_date", utc_date("ts"))
    (clean.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy("event_date").parquet(clean_path))
    cleaning.invalid_events(raw, pages, events).write.mode("overwrite").parquet(quarantine_path)
    return clean_path, quarantine_path


def click_log_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the raw click log and return the clean table as written."""
    out = out_dir or source_folder(spark, "click_log", base_dir)
    pages, events, purchases = code_lists(spark, base_dir)
    clean_path, _ = ingest_click_log(tables.click_events(spark, base_dir), pages, events, purchases, out)
    return spark.read.parquet(clean_path).select(*CLEAN_COLUMNS)


CLICK_LOG_INGEST_SQL = r"""
WITH r AS (
  SELECT DISTINCT event_id, user_id, ts, received_at, price,
         lower(regexp_replace(page, '^[ \t]+|[ \t]+$', '', 'g')) AS page,
         lower(regexp_replace(event, '^[ \t]+|[ \t]+$', '', 'g')) AS event
  FROM click_events
)
SELECT event_id, user_id, ts, page, event,
       CASE WHEN event IN (SELECT event FROM event_kinds WHERE is_purchase) THEN coalesce(price, 0.0) ELSE 0.0 END
         AS price,
       received_at
FROM r WHERE ts IS NOT NULL AND page IN (SELECT page FROM site_pages) AND event IN (SELECT event FROM event_kinds)"""


REPORT_SCHEMA = T.StructType([
    T.StructField("n_events", T.LongType()),
    T.StructField("approx_users", T.LongType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("conversion", T.DoubleType()),
    T.StructField("avg_events_per_session", T.DoubleType()),
    T.StructField("median_session_seconds", T.DoubleType()),
    T.StructField("top_page", T.StringType()),
    T.StructField("top_page_users", T.LongType()),
    T.StructField("busiest_hour", T.TimestampType()),
    T.StructField("busiest_hour_events", T.LongType()),
])


def write_traffic_tables(events: DataFrame, out_dir: str, exact: bool) -> dict[str, str]:
    """Event counts and distinct users per page (largest first) and events
    per hour (in time order) as CSV folders with a header.  The tables are
    small - one row per event type, page or hour - so each is written as a
    single ordered file."""
    users = "n_users" if exact else "approx_users"
    outputs = {
        "event_counts": clickstream.event_counts(events).orderBy("rank").drop("rank"),
        "page_unique_users": clickstream.page_unique_users(events, exact).orderBy("rank").select("page", users),
        "hourly_events": clickstream.hourly_volume(events).orderBy("hour"),
    }
    paths = {}
    for name, df in outputs.items():
        paths[name] = f"{out_dir}/{name}"
        sinks.write_csv(df.coalesce(1), paths[name])
    return paths


def clickstream_report(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       exact: bool = True) -> DataFrame:
    """The clickstream job: validate the raw log, write the clean events and
    the quarantine, write the three traffic tables and return the one-row
    summary.

    Every metric is computed from the written clean table, so the
    deduplication shuffle runs once and the later stages restart from files,
    not from the raw log, if executors are lost.  ``exact=False`` estimates
    distinct users with sketches."""
    out = out_dir or source_folder(spark, "clickstream_report", base_dir)
    pages, events, purchases = code_lists(spark, base_dir)
    clean_path, _ = ingest_click_log(tables.click_events(spark, base_dir), pages, events, purchases, out)
    valid = spark.read.parquet(clean_path).select("event_id", "user_id", "ts", "page", "event", "price")
    write_traffic_tables(valid, out, exact)
    s = clicks.summarize_events(valid, exact=exact, purchases=purchases)
    return spark.createDataFrame([(
        s["n_events"], s["users"], s["revenue"], s["conversion"], s["avg_events_per_session"],
        s["median_session_seconds"], s["top_page"], s["top_page_users"], s["busiest_hour"],
        s["busiest_hour_events"])], REPORT_SCHEMA)


EXPORT_SCHEMA = T.StructType([T.StructField("output", T.StringType()), T.StructField("n_rows", T.LongType())])


def clickstream_csv_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write event counts, exact distinct users per page and hourly volume as
    CSV folders and report the data rows read back from each."""
    out = out_dir or source_folder(spark, "clickstream_csv", base_dir)
    events = cleaning.normalised_clicks(tables.click_events(spark, base_dir)).persist()
    try:
        paths = write_traffic_tables(events, out, exact=True)
    finally:
        events.unpersist()
    counts = [(name, sinks.read_csv(spark, path).count()) for name, path in paths.items()]
    return spark.createDataFrame(counts, EXPORT_SCHEMA)


CLICKSTREAM_CSV_EXPORT_SQL = "WITH" + clicks.EVENTS_CTE_SQL + """
SELECT 'event_counts' AS output, count(DISTINCT coalesce(event, '<null>')) AS n_rows FROM ev
UNION ALL SELECT 'page_unique_users', count(DISTINCT coalesce(page, '<null>')) FROM ev
UNION ALL SELECT 'hourly_events', count(DISTINCT epoch_us(ts) // 3600000000) FROM ev WHERE ts IS NOT NULL"""


JSON_SCHEMA = T.StructType([
    T.StructField("n_events", T.LongType()),
    T.StructField("users", T.LongType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("buyers", T.LongType()),
    T.StructField("visitors", T.LongType()),
])


def clickstream_json_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clickstream totals as JSON Lines and return them as read back."""
    out = out_dir or f"{source_folder(spark, 'clickstream_json', base_dir)}/summary"
    ev = cleaning.normalised_clicks(tables.click_events(spark, base_dir))
    totals = ev.agg(F.count("*").alias("n_events"),
                    F.coalesce(F.sum(clickstream.conditional_amount(cleaning.is_purchase("event"), "price")),
                               F.lit(0.0)).alias("revenue"))
    bv = clickstream.buyers_and_visitors(ev, exact=True)
    users = clickstream.unique_users(ev, exact=True)
    t, b, u = totals.first(), bv.first(), users.first()
    record = spark.createDataFrame([(t["n_events"], u[0], float(t["revenue"]), b["buyers"], b["visitors"])],
                                   JSON_SCHEMA)
    sinks.write_json(record.coalesce(1), out)
    return sinks.read_json(spark, out, JSON_SCHEMA)


CLICKSTREAM_JSON_EXPORT_SQL = "WITH" + clicks.EVENTS_CTE_SQL + """
SELECT count(*) AS n_events, count(DISTINCT user_id) AS users,
       coalesce(sum(CASE WHEN event = 'purchase' THEN coalesce(price, 0.0) ELSE 0.0 END), 0.0) AS revenue,
       count(DISTINCT user_id) FILTER (WHERE event = 'purchase') AS buyers,
       count(DISTINCT user_id) FILTER (WHERE event IS NOT NULL AND event <> 'purchase') AS visitors
FROM ev"""


def daily_sales_close(spark: SparkSession, base_dir: str, first=None, last=None, out_dir: str | None = None) -> DataFrame:
    """Close the sales books for the days from ``first`` to ``last`` (dates; default: all in the log).

    Returns the table of closes, which later closes extend."""
    events = cleaning.normalised_clicks(tables.click_events(spark, base_dir), ("ts", "event", "price", "received_at"), dedup=False)
    purchases = events.where(cleaning.is_purchase("event")).distinct()
    return sales.close_sales(purchases, out_dir or source_folder(spark, "sales_closes", base_dir), first, last)


DAILY_SALES_CLOSE_SQL = r"""
WITH p AS (SELECT DISTINCT event_id, ts, received_at, coalesce(price, 0.0) AS price FROM click_events
           WHERE lower(regexp_replace(event, '^[ \t]+|[ \t]+$', '', 'g')) = 'purchase'),
n AS (SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS close_date, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS event_date,
             count(*) AS n_new, sum(price) AS revenue_new FROM p GROUP BY 1, 2)
SELECT *, CAST(sum(n_new) OVER w AS BIGINT) AS n_total, sum(revenue_new) OVER w AS revenue_total
FROM n WINDOW w AS (PARTITION BY event_date ORDER BY close_date)"""
