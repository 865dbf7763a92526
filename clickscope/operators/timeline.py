"""Each row's nearest other row on its user's time line.

A window per user would sort the history of one busy client in one task.  As in
``sessions``, rows are therefore sorted per user and time bucket, every bucket
passes on one value, and the values of earlier buckets are carried along the
few buckets of a user and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.operators.sessions import ROWS_PER_BUCKET, in_time_buckets


def with_latest(rows: DataFrame, order: Sequence[str], **values: Column) -> DataFrame:
    """Add, for each named value, the latest non-null one among the user's
    earlier rows (by ``order``, which must tell rows apart).

    ``rows`` come from ``in_time_buckets``; ``_us`` leads the order."""
    inside = Window.partitionBy("user_id", "_bucket").orderBy("_us", *order).rowsBetween(Window.unboundedPreceding, -1)
    place = F.struct("_us", *order)
    per_bucket = rows.groupBy("user_id", "_bucket").agg(
        *[F.max_by(v, F.when(v.isNotNull(), place)).alias(name) for name, v in values.items()])
    earlier = Window.partitionBy("user_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("user_id", "_bucket", *[F.last(n, ignorenulls=True).over(earlier).alias(f"_before_{n}")
                                                        for n in values])
    local = rows.select("*", *[F.last(v, ignorenulls=True).over(inside).alias(f"_in_{n}") for n, v in values.items()])
    return (local.join(carried, ["user_id", "_bucket"])
            .select(*rows.columns, *[F.coalesce(f"_in_{n}", f"_before_{n}").alias(n) for n in values]))


def join_latest(events: DataFrame, facts: DataFrame, event_id: str, fact_id: str, value: str, within_minutes: float,
                rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """As-of join: add to each event the ``value`` of the same user's latest
    fact at or before its time and at most ``within_minutes`` earlier.

    Both sides have ``user_id`` and ``ts``.  Of facts at the same time that
    with the largest id counts.  Every event stays; it has a null value if
    there is no such fact, or if it has no user or time itself.  Times are
    compared in microseconds, and exactly the limit is within it."""
    own = [c for c in events.columns if c not in ("user_id", "ts")]
    side = [F.lit(None).cast(t).alias(c) for c, t in events.dtypes if c not in ("user_id", "ts")]
    fact_type = dict(facts.dtypes)
    both = (events.select("user_id", "ts", *own, F.lit(1).alias("_is_event"), F.col(event_id).cast("long").alias("_id"),
                          F.lit(None).cast(fact_type[value]).alias("_value"))
            .unionByName(facts.select("user_id", "ts", *side, F.lit(0).alias("_is_event"),
                                      F.col(fact_id).cast("long").alias("_id"), F.col(value).alias("_value"))))
    fact = F.when(F.col("_is_event") == 0, F.struct("_us", "_value"))
    placed = with_latest(in_time_buckets(both, rows_per_bucket=rows_per_bucket), ["_is_event", "_id"], _fact=fact)
    near = F.col("_us") - F.col("_fact._us") <= round(within_minutes * 60_000_000)
    found = placed.where("_is_event = 1").select(*events.columns, F.when(near, F.col("_fact._value")).alias(value))
    alone = events.where("user_id IS NULL OR ts IS NULL")
    return found.unionByName(alone.withColumn(value, F.lit(None).cast(fact_type[value])))
