"""Seeded table generators, as distributed Spark sources.

Every draw is a keyed uniform value (``keyed_uniform(seed, stream, key)``),
so a generated row depends only on its key: the tables are the same under
any partitioning, on every run and after task retries.  Rows come from
``spark.range`` with the requested partition count, or from the keys of an
existing table, so the work is spread over the cluster from the start.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.columns import clip, decode_category, keyed_uniform
from clickscope.operators.features import propensity

# 2025-01-01 00:00:00 UTC and the 30-day span of the click tables.
CLICKS_START_EPOCH = 1_735_689_600
CLICKS_SPAN_SECONDS = 30 * 24 * 3600
# Multiplier of the modular user hash.
USER_HASH_MULTIPLIER = 2_654_435_761
# Page and event weights of the random click draw.
PAGE_WEIGHTS = {"home": 0.22, "search": 0.17, "product": 0.28, "cart": 0.12, "checkout": 0.05,
                "help": 0.08, "blog": 0.08}
EVENT_WEIGHTS = {"view": 0.45, "click": 0.30, "add_to_cart": 0.13, "purchase": 0.02, "bounce": 0.10}
# Purchase price range [low, high).
PRICE_LOW, PRICE_HIGH = 5.0, 300.0
# Customer profile draw: regions, income normal(mean, sd) and its clip
# range, Poisson visit mean, purchase probability and spend range.
REGIONS = ["North", "South", "East", "West"]
INCOME_MEAN, INCOME_SD = 50_000.0, 15_000.0
CUSTOMER_INCOME_RANGE = (20_000.0, 120_000.0)
VISITOR_INCOME_RANGE = (20_000.0, 100_000.0)
VISITS_MEAN = 10.0
CUSTOMER_PURCHASE_P = 0.4
SPEND_LOW, SPEND_HIGH = 20.0, 300.0
AGE_LOW, AGE_HIGH = 18, 65  # upper bound excluded
TIME_ON_SITE_MEAN = 5.0
CLICKED_AD_P = 0.3


def uniform_int(u: Column, lo: int, hi: int) -> Column:
    """Integer in [lo, hi) from a uniform value."""
    return (F.lit(lo) + F.floor(u * F.lit(hi - lo))).cast("long")


def uniform_real(u: Column, lo: float, hi: float) -> Column:
    """Real number in [lo, hi) from a uniform value."""
    return F.lit(lo) + u * F.lit(hi - lo)


def normal(u1: Column, u2: Column, mean: float, sd: float) -> Column:
    """Box-Muller transform of two uniform values."""
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return F.lit(mean) + F.lit(sd) * z


def poisson(u: Column, mean: float, tail: float = 1e-15) -> Column:
    """Inverse-CDF Poisson draw: the number of CDF values below ``u``."""
    thresholds, cdf, k, p = [], 0.0, 0, math.exp(-mean)
    while cdf < 1 - tail and (k <= mean or p > tail * tail):
        cdf += p
        thresholds.append(cdf)
        k += 1
        p = math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean else 0.0
    total = F.lit(0)
    for t in thresholds:
        total = total + (u > F.lit(t)).cast("int")
    return total


def exponential(u: Column, mean: float) -> Column:
    """Exponential draw with the given mean."""
    return F.lit(-mean) * F.log(u)


def weighted_choice(u: Column, labels: Sequence[str], weights: Sequence[float]) -> Column:
    """Label whose cumulative-weight interval contains ``u``."""
    total = float(sum(weights))
    expr, cum = None, 0.0
    for label, w in zip(labels, weights):
        cum += w / total
        cond = u < F.lit(cum)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def default_users(rows_per_part: int) -> int:
    """User id range of the random click draw."""
    return max(1_000_000, rows_per_part // 10)


def gen_clicks_modular(spark: SparkSession, pages: Sequence[str], events: Sequence[str],
                       n_rows: int = 2_000_000, n_users: int = 1_000_000, seed: int = 7,
                       partitions: int | None = None, purchase: str = "purchase") -> DataFrame:
    """The deterministic click table computed from the row id.

    user = ((id mod n) * (M mod n)) mod n + 1, the unreduced product's value
    wherever that fits in 64 bits (reducing first avoids overflow); ts is one
    event per second from the start, wrapping at 30 days; page and event go
    round-robin through the code lists; purchases carry a keyed-uniform
    price in [5, 300)."""
    ids = spark.range(0, n_rows, 1, partitions) if partitions else spark.range(0, n_rows)
    uid = F.pmod(F.pmod(F.col("id"), F.lit(n_users)) * F.lit(USER_HASH_MULTIPLIER % n_users), F.lit(n_users)) + 1
    event = decode_category(F.pmod(F.col("id"), F.lit(len(events))), events)
    price = F.when(event == purchase, uniform_real(keyed_uniform(seed, "price", "id"), PRICE_LOW, PRICE_HIGH)) \
             .otherwise(F.lit(0.0))
    return ids.select(
        F.col("id").alias("event_id"),
        uid.cast("long").alias("user_id"),
        F.timestamp_seconds(F.lit(CLICKS_START_EPOCH) + F.pmod(F.col("id"), F.lit(CLICKS_SPAN_SECONDS))).alias("ts"),
        decode_category(F.pmod(F.col("id"), F.lit(len(pages))), pages).alias("page"),
        event.alias("event"),
        price.alias("price"))


def gen_clicks_random(spark: SparkSession, pages: Sequence[str], events: Sequence[str], n_rows: int,
                      n_users: int | None = None, seed: int = 7, partitions: int | None = None,
                      purchase: str = "purchase") -> DataFrame:
    """Random clicks: uniform users and seconds over 30 days, weighted pages
    and events (names the weight table lacks get no weight unless all do),
    and a uniform price in [5, 300) on purchases."""
    n_users = n_users or default_users(n_rows // max(partitions or 8, 1))
    ids = spark.range(0, n_rows, 1, partitions) if partitions else spark.range(0, n_rows)
    pw = [PAGE_WEIGHTS.get(p, 0.0) for p in pages]
    ew = [EVENT_WEIGHTS.get(e, 0.0) for e in events]
    pw = pw if sum(pw) > 0 else [1.0] * len(pages)
    ew = ew if sum(ew) > 0 else [1.0] * len(events)

    def u(stream):
        return keyed_uniform(seed, stream, "id")

    event = weighted_choice(u("event"), events, ew)
    return ids.select(
        F.col("id").alias("event_id"),
        uniform_int(u("user"), 1, n_users + 1).alias("user_id"),
        F.timestamp_seconds(uniform_int(u("ts"), CLICKS_START_EPOCH, CLICKS_START_EPOCH + CLICKS_SPAN_SECONDS)).alias("ts"),
        weighted_choice(u("page"), pages, pw).alias("page"),
        event.alias("event"),
        F.when(event == purchase, uniform_real(u("price"), PRICE_LOW, PRICE_HIGH)).otherwise(F.lit(0.0)).alias("price"))


def gen_customer_profiles(keys: DataFrame, key: str = "customer_id", seed: int = 42) -> DataFrame:
    """A stand-in profile per key row, in the shopper columns."""
    def u(stream):
        return keyed_uniform(seed, stream, key)

    purchase = (u("purchase") < F.lit(CUSTOMER_PURCHASE_P)).cast("int")
    return keys.select(
        F.col(key).cast("long").alias("customer_id"),
        uniform_int(u("age"), AGE_LOW, AGE_HIGH).cast("int").alias("age"),
        clip(normal(u("income1"), u("income2"), INCOME_MEAN, INCOME_SD), *CUSTOMER_INCOME_RANGE).alias("income"),
        poisson(u("visits"), VISITS_MEAN).alias("visits"),
        purchase.alias("purchase"),
        weighted_choice(u("region"), REGIONS, [1.0] * len(REGIONS)).alias("region"),
        (purchase.cast("double") * uniform_real(u("spend"), SPEND_LOW, SPEND_HIGH)).alias("spend"))


def gen_purchase_data(keys: DataFrame, key: str = "visitor_id", seed: int = 42,
                      intercept: float = 0.2) -> DataFrame:
    """Stand-in labelled visitor rows: five features and a Bernoulli label
    drawn with the clipped linear propensity."""
    def u(stream):
        return keyed_uniform(seed, stream, key)

    feats = keys.select(
        F.col(key).cast("long").alias("visitor_id"),
        uniform_int(u("age"), AGE_LOW, AGE_HIGH).cast("int").alias("age"),
        clip(normal(u("income1"), u("income2"), INCOME_MEAN, INCOME_SD), *VISITOR_INCOME_RANGE).alias("income"),
        poisson(u("visits"), VISITS_MEAN).alias("visits"),
        exponential(u("time"), TIME_ON_SITE_MEAN).alias("time_on_site"),
        (u("ad") < F.lit(CLICKED_AD_P)).cast("int").alias("clicked_ad"),
        u("label").alias("_u"))
    return feats.withColumn("purchase", (F.col("_u") < propensity(intercept)).cast("int")).drop("_u")
