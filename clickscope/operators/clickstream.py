"""Traffic, revenue and conversion metrics over the click log.

Inputs are click DataFrames whose ``page`` and ``event`` are already
normalised (see ``cleaning.normalised_clicks``).  Operators that count or sum
events take deduplicated input; distinct-user counts accept copies, since a
repeated row adds no new user.

Exact distinct counts use a per-user pre-aggregate (one shuffle by user with
map-side combining, no row expansion); sketch counts use HyperLogLog++
(``approx_count_distinct``), mergeable across partitions, with a 5% relative
standard deviation by default.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.columns import conditional_amount, hour_start, utc_date
from clickscope.operators.cleaning import PURCHASE, is_other_event, is_purchase

SKETCH_RSD = 0.05


def _distinct(c: Column, exact: bool, rsd: float = SKETCH_RSD) -> Column:
    return F.count_distinct(c) if exact else F.approx_count_distinct(c, rsd)


def ranked(df: DataFrame, metric: str, key: str) -> DataFrame:
    """Add ``rank``: by metric descending, ties by key ascending, nulls last.

    Used on small keyed results (one row per page or event type), so the
    unpartitioned window sorts a handful of rows."""
    w = Window.orderBy(F.desc(metric), F.asc_nulls_last(key))
    return df.withColumn("rank", F.row_number().over(w))


def sort_by_metric(df: DataFrame, metric: str, key: str, ascending: bool = False) -> DataFrame:
    """Order a keyed result by its metric (descending by default), ties by key."""
    order = F.asc(metric) if ascending else F.desc(metric)
    return df.orderBy(order, F.asc_nulls_last(key))


def prediction_distribution(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Rows per predicted class with rank, largest first."""
    counts = scored.groupBy(prediction).agg(F.count("*").alias("n_rows"))
    return ranked(counts, "n_rows", prediction)


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest key (a top-k, not a full sort)."""
    return df.orderBy(key).limit(n)


def filter_event(events: DataFrame, value: str = PURCHASE, negate: bool = False) -> DataFrame:
    """Rows whose event equals ``value`` or, with ``negate``, is another non-null event."""
    cond = is_other_event("event", [value]) if negate else is_purchase("event", [value])
    return events.filter(cond)


def unique_users(clicks: DataFrame, exact: bool = True) -> DataFrame:
    """Distinct non-null users, exact or by sketch."""
    name = "users" if exact else "approx_users"
    return clicks.agg(_distinct(F.col("user_id"), exact).alias(name))


def event_counts(events: DataFrame) -> DataFrame:
    """Events per (normalised) event value, null as its own row, with rank."""
    counts = events.groupBy("event").agg(F.count("*").alias("n_events"))
    return ranked(counts, "n_events", "event")


def page_unique_users(clicks: DataFrame, exact: bool = True) -> DataFrame:
    """Distinct non-null users per page, largest first, with rank."""
    name = "n_users" if exact else "approx_users"
    counts = clicks.groupBy("page").agg(_distinct(F.col("user_id"), exact).alias(name))
    return ranked(counts, name, "page")


def page_counts(events: DataFrame, partitions: int | None = None) -> DataFrame:
    """Events per page, optionally after a round-robin redistribution."""
    df = events.repartition(partitions) if partitions else events
    return df.groupBy("page").agg(F.count("*").alias("n_events"))


def total_revenue(events: DataFrame, purchases: Iterable[str] = (PURCHASE,)) -> DataFrame:
    """Sum of purchase prices (null as 0); 0.0 on empty input."""
    amount = conditional_amount(is_purchase("event", purchases), "price")
    return events.agg(F.coalesce(F.sum(amount), F.lit(0.0)).alias("revenue"))


def purchase_amounts(events: DataFrame, purchases: Iterable[str] = (PURCHASE,)) -> DataFrame:
    """The revenue amount of each event."""
    return events.select("event_id", conditional_amount(is_purchase("event", purchases), "price").alias("amount"))


def buyers_and_visitors(clicks: DataFrame, exact: bool = True,
                        purchases: Iterable[str] = (PURCHASE,)) -> DataFrame:
    """One row: buyers (users with a purchase), visitors (users with any
    other non-null event) and their ratio, null without visitors."""
    buy = is_purchase("event", purchases)
    other = is_other_event("event", purchases)
    if exact:
        per_user = (clicks.filter(F.col("user_id").isNotNull())
                    .groupBy("user_id")
                    .agg(F.max(buy.cast("int")).alias("b"), F.max(other.cast("int")).alias("v")))
        res = per_user.agg(F.coalesce(F.sum("b"), F.lit(0)).cast("long").alias("buyers"),
                           F.coalesce(F.sum("v"), F.lit(0)).cast("long").alias("visitors"))
        b, v = "buyers", "visitors"
    else:
        res = clicks.agg(
            F.approx_count_distinct(F.when(buy, F.col("user_id")), SKETCH_RSD).alias("approx_buyers"),
            F.approx_count_distinct(F.when(other, F.col("user_id")), SKETCH_RSD).alias("approx_visitors"))
        b, v = "approx_buyers", "approx_visitors"
    return res.withColumn("conversion", F.try_divide(F.col(b).cast("double"), F.col(v).cast("double")))


def unique_buyers(clicks: DataFrame, exact: bool = True, purchases: Iterable[str] = (PURCHASE,)) -> DataFrame:
    """Distinct users with a purchase, exact or by sketch."""
    name = "buyers" if exact else "approx_buyers"
    return clicks.agg(_distinct(F.when(is_purchase("event", purchases), F.col("user_id")), exact).alias(name))


def unique_visitors(clicks: DataFrame, exact: bool = True, purchases: Iterable[str] = (PURCHASE,)) -> DataFrame:
    """Distinct users with a non-null, non-purchase event, exact or by sketch."""
    name = "visitors" if exact else "approx_visitors"
    return clicks.agg(_distinct(F.when(is_other_event("event", purchases), F.col("user_id")), exact).alias(name))


def hourly_volume(events: DataFrame) -> DataFrame:
    """Events per UTC clock hour; hours without events are absent."""
    return (events.filter(F.col("ts").isNotNull())
            .groupBy(hour_start("ts").alias("hour"))
            .agg(F.count("*").alias("n_events")))


def hourly_revenue(events: DataFrame, purchases: Iterable[str] = (PURCHASE,)) -> DataFrame:
    """Per hour with events: events, purchases, revenue and distinct buyers.

    Distinct buyers per hour come from a (hour, user) pre-aggregate, so the
    count is exact without expanding rows."""
    buy = is_purchase("event", purchases)
    per_user = (events.filter(F.col("ts").isNotNull())
                .groupBy(hour_start("ts").alias("hour"), "user_id")
                .agg(F.count("*").alias("n"),
                     F.sum(buy.cast("int")).alias("p"),
                     F.sum(conditional_amount(buy, "price")).alias("r")))
    return per_user.groupBy("hour").agg(
        F.sum("n").alias("n_events"),
        F.sum("p").cast("long").alias("n_purchases"),
        F.sum("r").alias("revenue"),
        F.count(F.when((F.col("p") > 0) & F.col("user_id").isNotNull(), 1)).alias("buyers"))


def page_conversion(events: DataFrame, purchases: Iterable[str] = (PURCHASE,)) -> DataFrame:
    """Per non-null page: visitors, buyers, their ratio and purchase revenue."""
    buy = is_purchase("event", purchases)
    other = is_other_event("event", purchases)
    per_user = (events.filter(F.col("page").isNotNull())
                .groupBy("page", "user_id")
                .agg(F.max(buy.cast("int")).alias("b"), F.max(other.cast("int")).alias("v"),
                     F.sum(conditional_amount(buy, "price")).alias("r")))
    known = F.col("user_id").isNotNull()
    return (per_user.groupBy("page")
            .agg(F.count(F.when(known & (F.col("v") == 1), 1)).alias("visitors"),
                 F.count(F.when(known & (F.col("b") == 1), 1)).alias("buyers"),
                 F.sum("r").alias("revenue"))
            .withColumn("conversion", F.try_divide(F.col("buyers").cast("double"), F.col("visitors").cast("double")))
            .select("page", "visitors", "buyers", "conversion", "revenue"))


def daily_active_users(clicks: DataFrame) -> DataFrame:
    """Exact distinct non-null users per UTC day with events."""
    return (clicks.filter(F.col("ts").isNotNull())
            .groupBy(utc_date("ts").alias("day"))
            .agg(F.count_distinct("user_id").alias("users")))


# Client platform: "bot" for agents naming a bot, otherwise the first word
# inside the agent's parentheses (Windows, Macintosh, Linux, ...).
BOT_MARKER = "bot"
PLATFORM_PATTERN = r"\(([A-Za-z]+)"


def client_platform(agent: str | Column = "user_agent") -> Column:
    """Client platform of a user agent: bot, the first word in its parentheses, or other."""
    a = F.col(agent) if isinstance(agent, str) else agent
    word = F.regexp_extract(a, PLATFORM_PATTERN, 1)
    return (F.when(a.isNull(), F.lit(None))
            .when(F.lower(a).contains(BOT_MARKER), F.lit("bot"))
            .when(word == "", F.lit("other"))
            .otherwise(word))


def client_traffic(events: DataFrame, purchases: Iterable[str] = (PURCHASE,)) -> DataFrame:
    """Per client platform: events, distinct users and distinct buyers."""
    buy = is_purchase("event", purchases)
    per_user = (events.groupBy(client_platform("user_agent").alias("client"), "user_id")
                .agg(F.count("*").alias("n"), F.max(buy.cast("int")).alias("b")))
    known = F.col("user_id").isNotNull()
    return per_user.groupBy("client").agg(
        F.sum("n").alias("n_events"),
        F.count(F.when(known, 1)).alias("users"),
        F.count(F.when(known & (F.col("b") == 1), 1)).alias("buyers"))


def top_page(clicks: DataFrame, exact: bool = True) -> DataFrame:
    """The non-null page with the most distinct users (ties: smallest name)."""
    name = "n_users" if exact else "approx_users"
    counts = (clicks.filter(F.col("page").isNotNull())
              .groupBy("page").agg(_distinct(F.col("user_id"), exact).alias(name))
              .filter(F.col(name) > 0))
    return counts.orderBy(F.desc(name), F.asc("page")).limit(1)


def busiest_hour(events: DataFrame) -> DataFrame:
    """The UTC hour with the most events (ties: earliest)."""
    return hourly_volume(events).orderBy(F.desc("n_events"), F.asc("hour")).limit(1)


def purchase_events(events: DataFrame, purchases: Iterable[str] = (PURCHASE,)) -> DataFrame:
    """Purchase events with id, user, time and price as stored."""
    return events.filter(is_purchase("event", purchases)).select("event_id", "user_id", "ts", "price")


def non_purchase_events(events: DataFrame, purchases: Iterable[str] = (PURCHASE,)) -> DataFrame:
    """Non-null events other than purchases, with the normalised event."""
    return events.filter(is_other_event("event", purchases)).select("event_id", "user_id", "ts", "event")


def page_index(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Attach page code and section from the page list; null when not listed.

    The page list is a small code list (callers check its size with
    ``cleaning.code_values``), so it is broadcast and the events are not
    shuffled."""
    return (events.select("event_id", "page")
            .join(pages.select("page", "page_idx", "section"), on="page", how="left")
            .select("event_id", "page", "page_idx", "section"))


# Registers of a distinct-count sketch, as a power of two: a relative error of about 1.6%.
SKETCH_BITS = 12


def traffic_sketches(events: DataFrame, purchases: Iterable[str] = (PURCHASE,)) -> DataFrame:
    """Events, revenue and distinct-count sketches of users, buyers and
    visitors per page and UTC day.

    The rows can be stored, and those of any days and pages merged later
    without the events (``merge_sketches``).  ``events`` has one row per event."""
    buy, other = is_purchase("event", purchases), is_other_event("event", purchases)

    def users(condition: Column | None = None) -> Column:
        user = F.col("user_id") if condition is None else F.when(condition, F.col("user_id"))
        return F.hll_sketch_agg(user, F.lit(SKETCH_BITS))

    return events.groupBy("page", utc_date("ts").alias("day")).agg(
        F.count("*").alias("n_events"), F.sum(conditional_amount(buy, "price")).alias("revenue"),
        users().alias("users"), users(buy).alias("buyers"), users(other).alias("visitors"))


def merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    """Totals and estimated distinct counts per key, or of everything without keys."""
    def estimate(name: str) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(name)), F.lit(0)).alias(name)

    return sketches.groupBy(*keys).agg(
        F.coalesce(F.sum("n_events"), F.lit(0)).alias("n_events"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        estimate("users"), estimate("buyers"), estimate("visitors"))
