"""Declared schemas and readers for the shop tables.

Every reader takes the folder that holds ``<table>.parquet`` and applies a
declared schema, so a drifted file fails loudly instead of being re-inferred.
Only the columns a job selects are read: Parquet column pruning and filter
pushdown apply to everything built on these readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CLICK_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("page", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("url", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

SEARCH_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("url", T.StringType()),
])

SHOPPERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("income", T.DoubleType()),
    T.StructField("visits", T.IntegerType()),
    T.StructField("purchase", T.IntegerType()),
    T.StructField("region", T.StringType()),
    T.StructField("spend", T.DoubleType()),
])

VISITOR_FEATURES_SCHEMA = T.StructType([
    T.StructField("visitor_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("income", T.DoubleType()),
    T.StructField("visits", T.IntegerType()),
    T.StructField("time_on_site", T.DoubleType()),
    T.StructField("clicked_ad", T.IntegerType()),
    T.StructField("purchase", T.IntegerType()),
])

REVIEWS_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("label", T.StringType()),
])

REVIEW_INBOX_SCHEMA = T.StructType([
    T.StructField("inbox_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

SITE_PAGES_SCHEMA = T.StructType([
    T.StructField("page_idx", T.IntegerType()),
    T.StructField("page", T.StringType()),
    T.StructField("section", T.StringType()),
])

EVENT_KINDS_SCHEMA = T.StructType([
    T.StructField("event_idx", T.IntegerType()),
    T.StructField("event", T.StringType()),
    T.StructField("is_purchase", T.BooleanType()),
])

SCHEMAS = {
    "click_events": CLICK_EVENTS_SCHEMA,
    "search_requests": SEARCH_REQUESTS_SCHEMA,
    "shoppers": SHOPPERS_SCHEMA,
    "visitor_features": VISITOR_FEATURES_SCHEMA,
    "reviews": REVIEWS_SCHEMA,
    "review_inbox": REVIEW_INBOX_SCHEMA,
    "site_pages": SITE_PAGES_SCHEMA,
    "event_kinds": EVENT_KINDS_SCHEMA,
}

# Feature columns of the purchase model, in model order.
PURCHASE_FEATURES = ["age", "income", "visits", "time_on_site", "clicked_ad"]


def table_path(base_dir: str, name: str) -> str:
    """Path of ``<name>.parquet`` in a table folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def load_labelled_text(spark: SparkSession, path: str, format: str = "parquet", text_col: str = "text",
                       label_col: str = "label", id_col: str | None = None) -> DataFrame:
    """Scan a labelled corpus in any Spark file format and name its columns
    ``text`` and ``label`` (and ``doc_id`` when an id column is given)."""
    reader = spark.read.format(format)
    if format == "csv":
        reader = reader.option("header", True)
    df = reader.load(path)
    names = {text_col: "text", label_col: "label"}
    if id_col:
        names[id_col] = "doc_id"
    return df.select(*[df[c].alias(n) for c, n in names.items()])


def click_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw click log."""
    return read_table(spark, base_dir, "click_events")


def search_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests sent from search boxes."""
    return read_table(spark, base_dir, "search_requests")


def shoppers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer profile snapshot."""
    return read_table(spark, base_dir, "shoppers")


def visitor_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled visitor rows for purchase prediction."""
    return read_table(spark, base_dir, "visitor_features")


def reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled film reviews."""
    return read_table(spark, base_dir, "reviews")


def review_inbox(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unlabelled reviews to classify."""
    return read_table(spark, base_dir, "review_inbox")


def site_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The page code list."""
    return read_table(spark, base_dir, "site_pages")


def event_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The event code list."""
    return read_table(spark, base_dir, "event_kinds")
