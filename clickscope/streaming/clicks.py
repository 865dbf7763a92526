"""Structured Streaming over arriving click files.

Source.  ``read_click_stream`` reads the click files of a folder, or one file,
in arrival order with the declared schema, a bounded number of bytes per
micro-batch.

Copies.  A redelivered copy may arrive any time after its original, and
originals come in any order, so the ids of all events seen are kept as state:
every event counts once, however late it arrives.  That state grows with the
number of events; use the RocksDB state store, which keeps it on disk
(``build_session`` does).  Event time (``ts``) has no watermark either.

Results.  Running aggregates are written in update mode through
``foreachBatch``: each micro-batch's changed rows go to their own
``batch_id=N`` folder with overwrite, so a batch replayed after a restart
replaces its own output instead of adding to it.  ``read_latest`` then keeps
the newest version of every key.  Together with the checkpoint this gives
exactly-once results across stops and restarts.

Snapshots.  After every ``COMPACT_EVERY`` batches the newest versions are written
as a snapshot, and readers take the last complete one and the batches after it.
What they read therefore does not grow with the age of the stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickscope.functions.columns import MICROS_PER_SECOND, normalise_name
from clickscope.operators import cleaning, sessions
from clickscope.sources.tables import CLICK_EVENTS_SCHEMA

MAX_BATCH_BYTES = 16 << 30
COMPACT_EVERY = 20


def stream_files(spark: SparkSession, source: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of a folder, or a single file, as a stream.  A micro-batch
    has at most ``MAX_BATCH_BYTES``, or ``files_per_batch`` files if given."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", MAX_BATCH_BYTES)
    # As a pattern, the path may name a file as well as a folder.
    return spark.readStream.schema(schema).option(*limit).parquet(f"{source[:-1]}[{source[-1]}]")


def read_click_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Click files as a stream (see ``stream_files``)."""
    return stream_files(spark, source.rstrip("/"), CLICK_EVENTS_SCHEMA, files_per_batch)


def distinct_click_stream(stream: DataFrame) -> DataFrame:
    """The stream with one row per event."""
    return stream.dropDuplicates(["event_id"])


def run_to_end(writer, checkpoint: str) -> StreamingQuery:
    """Start with ``availableNow`` (all data present now, in as many
    micro-batches as the source limits ask for), wait, and return the query."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def run_update_log(updates: DataFrame, table: str, checkpoint: str, keys: Sequence[str],
                   compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Run a streaming aggregate in update mode into a log of updates.

    A batch that is replayed writes its updates, and its snapshot if it has
    one, over those of the first try. A snapshot counts once it is complete;
    until then readers go on with the one before, so a stop at any point loses
    nothing."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/updates/batch_id={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            _newest(_log(batch.sparkSession, table, batch_id, compact_every), keys).write.mode("overwrite") \
                .parquet(f"{table}/snapshots/upto={batch_id}")

    return run_to_end(updates.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def _complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def _log(spark: SparkSession, table: str, last: int, compact_every: int) -> DataFrame:
    """The updates up to a batch, those before the last snapshot by way of it.

    Parts are named in turn, so the folders of older batches are not even listed."""
    start = last - last % compact_every - 1
    while start >= 0 and not _complete(spark, f"{table}/snapshots/upto={start}"):
        start -= compact_every
    parts = [(start, f"snapshots/upto={start}")] if start >= 0 else []
    parts += [(i, f"updates/batch_id={i}") for i in range(max(start, -1) + 1, last + 1)]
    log = None
    for i, name in parts:
        part = spark.read.parquet(f"{table}/{name}").withColumn("batch_id", F.lit(i))
        log = part if log is None else log.unionByName(part)
    return log


def _newest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    rest = [c for c in log.columns if c not in (*keys, "batch_id")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch_id").alias("r")).where("r IS NOT NULL")
    return latest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in rest])


def _last_batch(spark: SparkSession, table: str, compact_every: int) -> int:
    """The number of the newest complete batch, or -1: snapshots are tried in turn, then the batches after the last."""
    last = -1
    while _complete(spark, f"{table}/snapshots/upto={last + compact_every}"):
        last += compact_every
    while _complete(spark, f"{table}/updates/batch_id={last + 1}"):
        last += 1
    return last


def read_latest(spark: SparkSession, table: str, keys: Sequence[str], columns: Sequence[str],
                schema: str, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """The newest version of each key in a log of updates."""
    last = _last_batch(spark, table, compact_every)
    if last < 0:
        return spark.createDataFrame([], schema)
    return _newest(_log(spark, table, last, compact_every), keys).select(*keys, *columns)


def read_appended(spark: SparkSession, table: str, columns: Sequence[str], schema: str) -> DataFrame:
    """All rows of an append-only per-batch table."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(table).select(*columns)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


# ---------------------------------------------------------------------------
# Ingest and quarantine

def run_click_ingest(stream: DataFrame, pages, events, purchases, out_dir: str) -> StreamingQuery:
    """Deduplicate, validate and append clean rows to ``<out>/clean`` and
    invalid rows with their reason to ``<out>/quarantine``, one folder per
    micro-batch in each."""
    # Only what is written travels: web addresses and user agents are most of a row.
    deduped = distinct_click_stream(stream.select("event_id", "user_id", "ts", "page", "event", "price", "received_at"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            cleaning.clean_rows(batch, pages, events, purchases) \
                .write.mode("overwrite").parquet(f"{out_dir}/clean/batch_id={batch_id}")
            cleaning.quarantine_rows(batch, pages, events) \
                .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return run_to_end(deduped.writeStream.outputMode("append").foreachBatch(write), f"{out_dir}/_checkpoint")


# ---------------------------------------------------------------------------
# Running aggregates

def event_count_updates(stream: DataFrame) -> DataFrame:
    """Running distinct-event counts per normalised event value."""
    return (distinct_click_stream(stream)
            .groupBy(normalise_name("event").alias("event"))
            .agg(F.count("*").alias("n_events")))


def hourly_volume_updates(stream: DataFrame) -> DataFrame:
    """Running distinct-event counts per one-hour event-time window."""
    return (distinct_click_stream(stream).filter(F.col("ts").isNotNull())
            .groupBy(F.window("ts", "1 hour").alias("w"))
            .agg(F.count("*").alias("n_events"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_events"))


def hourly_revenue_updates(stream: DataFrame, purchases=(cleaning.PURCHASE,)) -> DataFrame:
    """Running purchases and revenue per one-hour event-time window."""
    return (distinct_click_stream(stream)
            .filter(F.col("ts").isNotNull() & normalise_name("event").isin(list(purchases)))
            .groupBy(F.window("ts", "1 hour").alias("w"))
            .agg(F.count("*").alias("n_purchases"), F.sum(F.coalesce(F.col("price"), F.lit(0.0))).alias("revenue"))
            .select(F.col("w.start").alias("hour"), "n_purchases", "revenue"))


def unique_users_updates(stream: DataFrame, purchases=(cleaning.PURCHASE,), rsd: float = 0.05) -> DataFrame:
    """Running sketches of distinct users and buyers; copies do not matter to them."""
    buy = normalise_name("event").isin(list(purchases))
    return stream.agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_users"),
        F.approx_count_distinct(F.when(buy, F.col("user_id")), rsd).alias("approx_buyers"))


def session_granule_updates(stream: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Per (user, gap-wide time granule): first and last time and event count.

    Two events in one granule are less than the gap apart, so they always
    share a session: granules are exact building blocks of sessions, late
    rows only update their own granule, and the state holds one small row
    per active user and granule instead of whole session histories."""
    width = int(gap_minutes * 60 * MICROS_PER_SECOND)
    return (distinct_click_stream(stream)
            .filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
            .withColumn("_us", F.unix_micros("ts"))
            .groupBy("user_id", ((F.col("_us") - F.pmod(F.col("_us"), F.lit(width))) / F.lit(width))
                     .cast("long").alias("granule"))
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("n_events")))


def sessions_from_granules(granules: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Stitch granules into sessions: (user_id, start_ts, end_ts, n_events).

    Each granule becomes two points (its first and last time); the batch
    sessioniser over those points finds exactly the gaps between granules."""
    points = granules.select(
        "user_id",
        F.explode(F.array(
            F.struct((F.col("granule") * 2).alias("event_id"), F.col("first_ts").alias("ts"),
                     F.col("n_events").alias("n")),
            F.struct((F.col("granule") * 2 + 1).alias("event_id"), F.col("last_ts").alias("ts"),
                     F.lit(0).cast("long").alias("n")))).alias("p"))
    points = points.select(F.col("p.event_id").alias("event_id"), "user_id", F.col("p.ts").alias("ts"),
                           F.col("p.n").alias("n"))
    ann = sessions.annotate_sessions(points, gap_minutes)
    return (ann.groupBy("user_id", "session_seq")
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.sum("n").alias("n_events"))
            .select("user_id", "start_ts", "end_ts", "n_events"))


def watermarked_hourly_volume(stream: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Hourly event counts that close once the event-time watermark passes
    the hour; rows arriving later than ``lateness`` behind it are dropped."""
    return (stream.filter(F.col("ts").isNotNull())
            .withWatermark("ts", lateness)
            .dropDuplicatesWithinWatermark(["event_id"])
            .groupBy(F.window("ts", "1 hour").alias("w"))
            .agg(F.count("*").alias("n_events"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_events"))
