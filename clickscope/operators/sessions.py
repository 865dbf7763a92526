"""Gap-based sessions per user.

A session is a run of one user's events, ordered by ``(ts, event_id)``, in
which no gap exceeds the limit; exactly the limit stays in the session.
Gaps are compared in microseconds.

Skew.  One automated client can send a large share of all clicks, so a
window partitioned by user alone would sort that client's history in one
task.  Events are therefore windowed per ``(user, time bucket)``, with the
bucket width sized per user so that no bucket holds more than about a
million rows (``with_bucket_widths``); each
bucket is summarised to one row (first and last time, local session
starts), the summaries - at most one per user and bucket - are stitched in
user order, and the offsets are joined back on the same key.  The big
side is shuffled once; its partitioning by ``(user, bucket)`` serves the
removal of copies, the window, the summary aggregate and the join.  The
result is exact for any bucket width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.columns import MICROS_PER_SECOND
from clickscope.functions.partitions import deal

DEFAULT_GAP_MINUTES = 30
DEFAULT_BUCKET_MINUTES = None  # sized per user, see bucket_widths
# Target rows per (user, bucket) window partition, and the bucket widths.
ROWS_PER_BUCKET = 1_000_000
WIDEST_BUCKET_US = 24 * 3600 * MICROS_PER_SECOND
NARROWEST_BUCKET_US = MICROS_PER_SECOND


def _micros(minutes: float) -> int:
    return int(round(minutes * 60 * MICROS_PER_SECOND))


def with_bucket_widths(events: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``_width``, the bucket width in microseconds for each row's user.

    One cheap aggregate counts rows per user (map-side combined, one row per
    user leaves each task).  Users with at most ``rows_per_bucket`` rows get
    day-wide buckets, so their stitching rows stay few.  A hotter user gets
    buckets narrow enough that even all of its rows falling in one day would
    leave about ``rows_per_bucket`` rows per bucket (one second at the
    narrowest).  The hot list has at most ``rows / rows_per_bucket`` entries
    and is broadcast, so the big side is never shuffled by user."""
    width = F.greatest(F.lit(NARROWEST_BUCKET_US), F.floor(F.lit(WIDEST_BUCKET_US) * rows_per_bucket / F.col("n")))
    hot = (events.groupBy("user_id").agg(F.count("*").alias("n")).filter(F.col("n") > rows_per_bucket)
           .select("user_id", width.cast("long").alias("_hot_width")))
    return (events.join(F.broadcast(hot), "user_id", "left")
            .withColumn("_width", F.coalesce(F.col("_hot_width"), F.lit(WIDEST_BUCKET_US)))
            .drop("_hot_width"))


def in_time_buckets(events: DataFrame, bucket_minutes: float | None = DEFAULT_BUCKET_MINUTES,
                    rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Rows with a user and a time, dealt to tasks by user and time bucket
    (``_bucket``), with the time in microseconds as ``_us``."""
    known = events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    n_rows = known.count()
    if bucket_minutes:
        known = known.withColumn("_width", F.lit(_micros(bucket_minutes)))
    else:
        known = with_bucket_widths(known, rows_per_bucket)
    us = F.unix_micros("ts")
    width = F.col("_width")
    bucket = F.coalesce(((us - F.pmod(us, width)) / width).cast("long"), F.lit(0).cast("long"))
    return deal(known.withColumn("_us", us).withColumn("_bucket", bucket).drop("_width"), "user_id", "_bucket", n_rows=n_rows)


def annotate_sessions(events: DataFrame, gap_minutes: float = DEFAULT_GAP_MINUTES,
                      bucket_minutes: float | None = DEFAULT_BUCKET_MINUTES,
                      rows_per_bucket: int = ROWS_PER_BUCKET, keep_buckets: bool = False) -> DataFrame:
    """Per event: ``prev_ts``, ``gap_us``, ``is_start`` and ``session_seq``.

    ``events`` holds ``event_id``, ``user_id`` and ``ts`` (extra columns are
    carried along); rows with a null user or time are left out, and repeated
    identical rows count once.  Copies share user and time, hence bucket, so
    they are removed inside the ``(user, bucket)`` partitioning: the big side
    is shuffled exactly once.  ``session_seq`` counts from 1 within each user.
    ``keep_buckets`` also returns ``_us`` and ``_bucket`` (see ``in_time_buckets``).
    """
    gap = _micros(gap_minutes)
    ev = in_time_buckets(events, bucket_minutes, rows_per_bucket).distinct()

    in_bucket = Window.partitionBy("user_id", "_bucket").orderBy("_us", "event_id")
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("_prev_local", F.lag("_us").over(in_bucket))
    local_start = F.when(F.col("_prev_local").isNotNull() & (F.col("_us") - F.col("_prev_local") > gap), 1).otherwise(0)
    ev = ev.withColumn("_local_start", local_start) \
           .withColumn("_local_seq", F.sum("_local_start").over(running))

    summary = ev.groupBy("user_id", "_bucket").agg(
        F.min("_us").alias("_first_us"),
        F.max("_us").alias("_last_us"),
        F.sum("_local_start").alias("_local_starts"))
    by_user = Window.partitionBy("user_id").orderBy("_bucket")
    summary = summary.withColumn("_prev_last", F.lag("_last_us").over(by_user))
    first_start = F.when(F.col("_prev_last").isNull() | (F.col("_first_us") - F.col("_prev_last") > gap), 1).otherwise(0)
    summary = summary.withColumn("_first_start", first_start)
    earlier = by_user.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn(
        "_offset",
        F.coalesce(F.sum(F.col("_first_start") + F.col("_local_starts")).over(earlier), F.lit(0)).cast("long"))
    stitch = summary.select("user_id", "_bucket", "_prev_last", "_first_start", "_offset")

    out = ev.join(stitch, ["user_id", "_bucket"], "inner")
    prev_us = F.coalesce(F.col("_prev_local"), F.col("_prev_last"))
    is_first_in_bucket = F.col("_prev_local").isNull()
    extra = [c for c in events.columns if c not in ("event_id", "user_id", "ts")] + (["_us", "_bucket"] if keep_buckets else [])
    return out.select(
        "event_id", "user_id", "ts", *extra,
        F.when(prev_us.isNotNull(), F.timestamp_micros(prev_us)).alias("prev_ts"),
        (F.col("_us") - prev_us).alias("gap_us"),
        F.when(is_first_in_bucket, F.col("_first_start")).otherwise(F.col("_local_start")).cast("int").alias("is_start"),
        (F.col("_offset") + F.col("_first_start") + F.col("_local_seq")).cast("long").alias("session_seq"),
    )


def event_gaps(events: DataFrame, bucket_minutes: float | None = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Previous event time of the same user and the gap to it in seconds."""
    ann = annotate_sessions(events.select("event_id", "user_id", "ts"), bucket_minutes=bucket_minutes)
    return ann.select("event_id", "user_id", "ts", "prev_ts",
                      (F.col("gap_us") / F.lit(float(MICROS_PER_SECOND))).alias("gap_seconds"))


def session_starts(events: DataFrame, gap_minutes: float = DEFAULT_GAP_MINUTES,
                   bucket_minutes: float | None = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """1 on a user's first event or after a gap strictly above the limit, else 0."""
    ann = annotate_sessions(events.select("event_id", "user_id", "ts"), gap_minutes, bucket_minutes)
    return ann.select("event_id", "user_id", "ts", "is_start")


def sessionize(events: DataFrame, gap_minutes: float = DEFAULT_GAP_MINUTES,
               bucket_minutes: float | None = DEFAULT_BUCKET_MINUTES,
               rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Each event with its session number within the user, from 1."""
    ann = annotate_sessions(events.select("event_id", "user_id", "ts"), gap_minutes, bucket_minutes,
                            rows_per_bucket)
    return ann.select("event_id", "user_id", "ts", "session_seq")


def sessions(events: DataFrame, gap_minutes: float = DEFAULT_GAP_MINUTES,
             bucket_minutes: float | None = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """One row per ``(user_id, session_seq)``: first and last time, event
    count and duration in seconds.  The grouping aggregates map-side, so a
    long burst of one client is combined before the shuffle."""
    ann = annotate_sessions(events.select("event_id", "user_id", "ts"), gap_minutes, bucket_minutes)
    return (ann.groupBy("user_id", "session_seq")
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("n_events"))
            .withColumn("duration_seconds",
                        (F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(float(MICROS_PER_SECOND))))


def session_lengths(events: DataFrame, gap_minutes: float = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Events per session."""
    return sessions(events, gap_minutes).select("user_id", "session_seq", "n_events")


def session_durations(events: DataFrame, gap_minutes: float = DEFAULT_GAP_MINUTES) -> DataFrame:
    """First and last time and duration of each session."""
    return sessions(events, gap_minutes).select("user_id", "session_seq", "start_ts", "end_ts", "duration_seconds")


def session_length_distribution(events: DataFrame, gap_minutes: float = DEFAULT_GAP_MINUTES) -> DataFrame:
    """How many sessions have each number of events."""
    return sessions(events, gap_minutes).groupBy("n_events").agg(F.count("*").alias("n_sessions"))


def session_summary(events: DataFrame, gap_minutes: float = DEFAULT_GAP_MINUTES) -> dict:
    """Session count, mean events per session and exact median duration.

    The median is found with bucketed prefix counts (see
    ``clickscope.operators.ordering``), never by sorting all sessions in one
    task."""
    from clickscope.operators.ordering import median_from_counts

    per_duration = (sessions(events, gap_minutes)
                    .groupBy("duration_seconds")
                    .agg(F.count("*").alias("n"), F.sum("n_events").alias("e"))).persist()
    try:
        row = per_duration.agg(F.sum("n"), F.sum("e"), F.count("*")).first()
        n, e, distinct = (row[0] or 0), (row[1] or 0), row[2]
        median = median_from_counts(per_duration, "duration_seconds", "n", n, distinct)
    finally:
        per_duration.unpersist()
    return {"n_sessions": n, "avg_events_per_session": (e / n) if n else None,
            "median_session_seconds": median}


def session_conversion(events: DataFrame, gap_minutes: float = DEFAULT_GAP_MINUTES,
                       purchases=("purchase",)) -> DataFrame:
    """Per entry page (the page of a session's first event): sessions, those
    with a purchase, and their share.

    ``events`` holds ``event_id``, ``user_id``, ``ts`` and normalised
    ``page`` and ``event``; copies are removed by the sessioniser."""
    ann = annotate_sessions(events.select("event_id", "user_id", "ts", "page", "event"), gap_minutes)
    per_session = (ann.groupBy("user_id", "session_seq")
                   .agg(F.min_by("page", F.struct("ts", "event_id")).alias("entry_page"),
                        F.max(F.coalesce(F.col("event").isin(list(purchases)), F.lit(False)).cast("int"))
                        .alias("bought")))
    return (per_session.groupBy("entry_page")
            .agg(F.count("*").alias("n_sessions"), F.sum("bought").cast("long").alias("purchase_sessions"))
            .withColumn("conversion", F.col("purchase_sessions") / F.col("n_sessions")))


# Funnel steps in order: any event, a product page, the cart (an add-to-cart
# event or the cart page), the checkout page, a purchase.
FUNNEL_STEPS = ["visit", "product", "cart", "checkout", "purchase"]


def funnel_step(page: str = "page", event: str = "event") -> Column:
    """The funnel step (1-5) an event reaches; purchases rank highest."""
    p, e = F.col(page), F.col(event)
    return (F.when(e == "purchase", 5)
            .when(p == "checkout", 4)
            .when((e == "add_to_cart") | (p == "cart"), 3)
            .when(p == "product", 2)
            .otherwise(1))


def session_funnel(events: DataFrame, gap_minutes: float = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Per funnel step: the sessions whose furthest step it is, and the
    sessions that reached at least that step (in any order within the
    session).  ``events`` holds normalised ``page`` and ``event``."""
    ann = annotate_sessions(events.select("event_id", "user_id", "ts", "page", "event"), gap_minutes)
    furthest = ann.groupBy("user_id", "session_seq").agg(F.max(funnel_step()).alias("step"))
    per_step = furthest.groupBy("step").agg(F.count("*").alias("n_sessions"))
    # five rows at most, so the unpartitioned window is trivially bounded
    reached = Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    names = F.array(*[F.lit(s) for s in FUNNEL_STEPS])
    return per_step.select(
        F.col("step").cast("int").alias("step"), F.get(names, F.col("step") - 1).alias("step_name"),
        "n_sessions", F.sum("n_sessions").over(reached).alias("reached"))


def user_session_profile(events: DataFrame, gap_minutes: float = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Per user: sessions, events, total and longest session time, first and
    last event time.  (Purchase flags are joined by the caller.)"""
    return (sessions(events, gap_minutes)
            .groupBy("user_id")
            .agg(F.count("*").alias("n_sessions"),
                 F.sum("n_events").alias("n_events"),
                 F.sum("duration_seconds").alias("total_session_seconds"),
                 F.max("duration_seconds").alias("max_session_seconds"),
                 F.min("start_ts").alias("first_ts"),
                 F.max("end_ts").alias("last_ts")))
