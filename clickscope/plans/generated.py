"""Generated click, customer and visitor tables, and the reports run on them.

The code lists ``site_pages`` and ``event_kinds`` supply page and event
names in code order.  The random tables take their size from the tables
they stand in for (one row per click, shopper or visitor row), so they
grow with the data; the modular table is the fixed benchmark workload of
2,000,000 rows unless told otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.operators import cleaning, clickstream, sessions
from clickscope.plans import clicks
from clickscope.sources import generators, tables

MODULAR_ROWS = 2_000_000
MODULAR_USERS = 1_000_000


def code_lists(spark: SparkSession, base_dir: str) -> tuple[list[str], list[str], list[str]]:
    """Page names by page_idx, event names by event_idx, and purchase events."""
    pages = cleaning.code_values(tables.site_pages(spark, base_dir), "page", order_by="page_idx")
    kinds = tables.event_kinds(spark, base_dir)
    events = cleaning.code_values(kinds, "event", order_by="event_idx")
    return pages, events, cleaning.purchase_values(kinds)


def gen_clicks_modular(spark: SparkSession, base_dir: str, n_rows: int = MODULAR_ROWS,
                       n_users: int = MODULAR_USERS) -> DataFrame:
    """The deterministic click table built from row ids."""
    pages, events, purchases = code_lists(spark, base_dir)
    return generators.gen_clicks_modular(spark, pages, events, n_rows, n_users,
                                         purchase=purchases[0] if purchases else "purchase")


METRICS_SCHEMA = T.StructType([
    T.StructField("n_events", T.LongType()),
    T.StructField("users", T.LongType()),
    T.StructField("buyers", T.LongType()),
    T.StructField("visitors", T.LongType()),
    T.StructField("conversion", T.DoubleType()),
    T.StructField("n_sessions", T.LongType()),
    T.StructField("n_hours", T.LongType()),
    T.StructField("max_hour_events", T.LongType()),
    T.StructField("revenue", T.DoubleType()),
])


def clickstream_metrics(spark: SparkSession, events: DataFrame, purchases=(cleaning.PURCHASE,)) -> DataFrame:
    """One row of exact traffic, conversion, session and hour metrics over
    distinct, normalised events."""
    ev = events.select("event_id", "user_id", "ts", "page", "event", "price").persist()
    try:
        n_events = ev.count()
        users = clickstream.unique_users(ev, exact=True).first()[0]
        bv = clickstream.buyers_and_visitors(ev, True, purchases).first()
        n_sessions = sessions.sessions(ev.select("event_id", "user_id", "ts")).count()
        hours = clickstream.hourly_volume(ev).agg(F.count("*"), F.max("n_events")).first()
        revenue = clickstream.total_revenue(ev, purchases).first()[0]
    finally:
        ev.unpersist()
    return spark.createDataFrame(
        [(n_events, users, bv[0], bv[1], bv[2], n_sessions, hours[0], hours[1], float(revenue))], METRICS_SCHEMA)


def modular_clickstream_report(spark: SparkSession, base_dir: str, n_rows: int = MODULAR_ROWS,
                               n_users: int = MODULAR_USERS) -> DataFrame:
    """Metrics of the modular benchmark table; at the defaults they have
    closed forms (1,000,000 users, 200,000 buyers, 800,000 visitors, ...)."""
    _, _, purchases = code_lists(spark, base_dir)
    return clickstream_metrics(spark, gen_clicks_modular(spark, base_dir, n_rows, n_users), purchases)


def gen_clicks_random(spark: SparkSession, base_dir: str, n_rows: int | None = None, seed: int = 7) -> DataFrame:
    """Random clicks, one per row of the click log unless ``n_rows`` is given."""
    pages, events, purchases = code_lists(spark, base_dir)
    n = n_rows if n_rows is not None else tables.click_events(spark, base_dir).count()
    return generators.gen_clicks_random(spark, pages, events, n, seed=seed,
                                        purchase=purchases[0] if purchases else "purchase")


def random_clickstream_report(spark: SparkSession, base_dir: str, n_rows: int | None = None) -> DataFrame:
    """The one-row clickstream report (sketch distinct counts, as the report
    defaults to) over freshly drawn random clicks."""
    _, _, purchases = code_lists(spark, base_dir)
    ev = gen_clicks_random(spark, base_dir, n_rows)
    return clicks.summary_frame(spark, clicks.summarize_events(ev, exact=False, purchases=purchases))


def gen_customer_profiles(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """A stand-in customer profile for each shoppers row."""
    return generators.gen_customer_profiles(tables.shoppers(spark, base_dir).select("customer_id"), seed=seed)


def gen_purchase_data(spark: SparkSession, base_dir: str, seed: int = 42, intercept: float = 0.2) -> DataFrame:
    """A stand-in labelled visitor row for each visitor_features row."""
    return generators.gen_purchase_data(tables.visitor_features(spark, base_dir).select("visitor_id"),
                                        seed=seed, intercept=intercept)
