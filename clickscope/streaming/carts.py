"""Abandoned carts from arriving clicks.

The stream keeps the cart events (additions and purchases) of known users, each
once, and the latest event time seen. Carts are built from these events when
the report is read: a cart shows up once its time has passed, and rows that
arrive late correct carts that were reported before.

A session of cart events, cut at gaps over ``hours``, can only leave its last
cart behind: what was added after the last purchase in it. So carts need the
sessioniser, which splits very active users by time, and plain aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickscope.functions.columns import MICROS_PER_SECOND, normalise_name
from clickscope.operators import cleaning, sessions
from clickscope.streaming.clicks import distinct_click_stream, run_to_end

ADDED = "add_to_cart"
CART_HOURS = 24


def run_cart_events(stream: DataFrame, out_dir: str) -> StreamingQuery:
    """Append cart events to ``<out>/events`` and each micro-batch's latest
    event time to ``<out>/clock``. A replayed batch replaces its own output."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("event_id", "user_id", "ts", normalise_name("event").alias("event"), "price").persist()
        try:
            (batch.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event").isin(ADDED, cleaning.PURCHASE))
             .write.mode("overwrite").parquet(f"{out_dir}/events/batch_id={batch_id}"))
            batch.agg(F.max("ts").alias("latest")).write.mode("overwrite").parquet(f"{out_dir}/clock/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return run_to_end(distinct_click_stream(stream).writeStream.outputMode("append").foreachBatch(write),
                      f"{out_dir}/_checkpoint")


def abandoned_carts(events: DataFrame, clock: DataFrame, hours: float = CART_HOURS) -> DataFrame:
    """One row per cart that saw neither an addition nor a purchase for more
    than ``hours`` after its last addition.

    ``events`` holds distinct cart events, and the largest ``latest`` in
    ``clock`` is the present. ``cart_value`` is the last price above 0 in the
    cart, or null."""
    place = F.struct("ts", "event_id")
    seen = sessions.annotate_sessions(events, hours * 60).select("user_id", "session_seq", "ts", "event_id", "event", "price")
    bought = (seen.where(F.col("event") == cleaning.PURCHASE).groupBy("user_id", "session_seq")
              .agg(F.max(place).alias("bought")))
    left = (seen.where(F.col("event") == ADDED).join(bought, ["user_id", "session_seq"], "left")
            .where(F.col("bought").isNull() | (place > F.col("bought"))))
    carts = left.groupBy("user_id", "session_seq").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("last_added_at"), F.count("*").alias("n_added"),
        F.max_by("price", F.when(F.col("price") > 0, place)).alias("cart_value"))
    # The clock is one row.
    waited = F.unix_micros("latest") - F.unix_micros("last_added_at")
    return (carts.join(F.broadcast(clock.agg(F.max("latest").alias("latest"))), waited > int(hours * 3600 * MICROS_PER_SECOND))
            .select("user_id", "started_at", "last_added_at", "n_added", "cart_value"))
