"""Streaming queries over a folder of tables.

Each function streams ``click_events.parquet`` (or ``review_inbox.parquet``)
of ``base_dir`` through its Structured Streaming job until all present rows
are processed, then returns the job's result table as read back.  State,
checkpoints and outputs live under the shared output folder, in a subfolder
named after the source, so running the query again resumes from its
checkpoint (and adds nothing), while another source starts afresh.  So does a
source of which a file that was read before has been replaced or removed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from clickscope.plans import clicks, reviews
from clickscope.plans.generated import code_lists
from clickscope.plans.jobs import CLEAN_COLUMNS
from clickscope.operators.text import SentimentModel
from clickscope.session import job_folder
from clickscope.sources.tables import table_path
from clickscope.streaming import carts
from clickscope.streaming import clicks as sc
from clickscope.streaming import inbox as si

# Bumped whenever a stream's state or output layout changes, so a new
# layout never resumes from an old checkpoint.
STATE_VERSION = 3


def source_files(spark: SparkSession, path: str) -> set[tuple]:
    """Path, size and modification time of a table's files."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    system = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, files = set(), system.listFiles(root, True)
    while files.hasNext():
        file = files.next()
        found.add((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return found


def stream_folder(spark: SparkSession, job: str, source: str) -> str:
    """Checkpoint and output folder of one stream job for one source table.

    The files that each run finds are recorded.  If one of them is no longer
    there as it was, the results so far are stale, and the next folder is used."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    root = job_folder(spark, f"streams/v{STATE_VERSION}/{job}/{tag}")
    now, turn = source_files(spark, source), 0
    while sc.path_exists(spark, f"{root}/run-{turn}/_sources/_SUCCESS"):
        if {tuple(r) for r in spark.read.parquet(f"{root}/run-{turn}/_sources").collect()} <= now:
            break
        turn += 1
    out = f"{root}/run-{turn}"
    (spark.createDataFrame(sorted(now), "path string, size long, modified long").coalesce(1)
     .write.mode("overwrite").parquet(f"{out}/_sources"))
    return out


def _clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return sc.read_click_stream(spark, table_path(base_dir, "click_events"))


def _ingest(spark: SparkSession, base_dir: str, out_dir: str | None) -> str:
    out = out_dir or stream_folder(spark, "click_ingest", table_path(base_dir, "click_events"))
    pages, events, purchases = code_lists(spark, base_dir)
    sc.run_click_ingest(_clicks(spark, base_dir), pages, events, purchases, out)
    return out


_CLEAN_SCHEMA = ("event_id bigint, user_id bigint, ts timestamp, page string, event string, price double, "
                 "received_at timestamp")


def stream_click_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean rows appended by the streaming ingest, after all rows arrived."""
    out = _ingest(spark, base_dir, out_dir)
    return sc.read_appended(spark, f"{out}/clean", CLEAN_COLUMNS, _CLEAN_SCHEMA)


def stream_click_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Invalid rows routed to the quarantine by the streaming ingest."""
    out = _ingest(spark, base_dir, out_dir)
    return sc.read_appended(spark, f"{out}/quarantine", ["event_id", "page", "event", "reason"],
                            "event_id bigint, page string, event string, reason string")


def _update_log(spark: SparkSession, job: str, base_dir: str, updates: DataFrame, keys: list[str],
                out_dir: str | None) -> str:
    out = out_dir or stream_folder(spark, job, table_path(base_dir, "click_events"))
    sc.run_update_log(updates, f"{out}/log", f"{out}/_checkpoint", keys)
    return f"{out}/log"


def stream_event_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running count of distinct events per normalised event value."""
    log = _update_log(spark, "event_counts", base_dir, sc.event_count_updates(_clicks(spark, base_dir)), ["event"], out_dir)
    return sc.read_latest(spark, log, ["event"], ["n_events"], "event string, n_events bigint")


STREAM_EVENT_COUNTS_SQL = "WITH" + clicks.EVENTS_CTE_SQL + "\nSELECT event, count(*) AS n_events FROM ev GROUP BY event"


def stream_hourly_volume(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tumbling one-hour event counts by event time, late rows included."""
    log = _update_log(spark, "hourly_volume", base_dir, sc.hourly_volume_updates(_clicks(spark, base_dir)),
                      ["window_start"], out_dir)
    return sc.read_latest(spark, log, ["window_start"], ["window_end", "n_events"],
                          "window_start timestamp, window_end timestamp, n_events bigint") \
             .select("window_start", "window_end", "n_events")


STREAM_HOURLY_VOLUME_SQL = "WITH" + clicks.EVENTS_CTE_SQL + f"""
SELECT {clicks.HOUR_SQL} AS window_start, {clicks.HOUR_SQL} + INTERVAL 1 HOUR AS window_end, count(*) AS n_events
FROM ev WHERE ts IS NOT NULL GROUP BY 1, 2"""


def stream_hourly_revenue(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running purchases and revenue per event-time hour."""
    _, _, purchases = code_lists(spark, base_dir)
    log = _update_log(spark, "hourly_revenue", base_dir,
                      sc.hourly_revenue_updates(_clicks(spark, base_dir), purchases), ["hour"], out_dir)
    return sc.read_latest(spark, log, ["hour"], ["n_purchases", "revenue"],
                          "hour timestamp, n_purchases bigint, revenue double")


STREAM_HOURLY_REVENUE_SQL = "WITH" + clicks.EVENTS_CTE_SQL + f"""
SELECT {clicks.HOUR_SQL} AS hour, count(*) AS n_purchases, sum(coalesce(price, 0.0)) AS revenue
FROM ev WHERE ts IS NOT NULL AND event = 'purchase' GROUP BY 1"""


def stream_unique_users_approx(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running sketch estimates of distinct visitors and buyers."""
    _, _, purchases = code_lists(spark, base_dir)
    log = _update_log(spark, "unique_users", base_dir,
                      sc.unique_users_updates(_clicks(spark, base_dir), purchases), [], out_dir)
    return sc.read_latest(spark, log, [], ["approx_users", "approx_buyers"], "approx_users bigint, approx_buyers bigint")


def stream_sessions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gap-based sessions (30 minutes) kept up to date as rows arrive."""
    log = _update_log(spark, "sessions", base_dir, sc.session_granule_updates(_clicks(spark, base_dir)),
                      ["user_id", "granule"], out_dir)
    granules = sc.read_latest(spark, log, ["user_id", "granule"], ["first_ts", "last_ts", "n_events"],
                              "user_id bigint, granule bigint, first_ts timestamp, last_ts timestamp, n_events bigint")
    return sc.sessions_from_granules(granules)


STREAM_SESSIONS_SQL = "WITH" + clicks.EVENTS_CTE_SQL + "," + clicks.sessions_cte_sql(1_800_000_000) + """
SELECT user_id, start_ts, end_ts, n_events FROM ss"""


def stream_abandoned_carts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Carts that visitors filled but did not buy within a day, so that the
    shop can send a reminder; late rows correct earlier reports."""
    out = out_dir or stream_folder(spark, "abandoned_carts", table_path(base_dir, "click_events"))
    carts.run_cart_events(_clicks(spark, base_dir), out)
    events = sc.read_appended(spark, f"{out}/events", ["event_id", "user_id", "ts", "event", "price"],
                              "event_id bigint, user_id bigint, ts timestamp, event string, price double")
    return carts.abandoned_carts(events, sc.read_appended(spark, f"{out}/clock", ["latest"], "latest timestamp"))


STREAM_ABANDONED_CARTS_SQL = "WITH" + clicks.EVENTS_CTE_SQL + """,
ce AS (SELECT user_id, ts, event_id, event, price, epoch_us(ts) AS us,
              lag(epoch_us(ts)) OVER w AS before, lead(epoch_us(ts)) OVER w AS after
       FROM ev WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event IN ('add_to_cart', 'purchase')
       WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
pt AS (SELECT *, sum(CASE WHEN event = 'purchase' OR us - before > 86400000000 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS part FROM ce),
ct AS (SELECT user_id, min(ts) AS started_at, max(ts) AS last_added_at, count(*) AS n_added,
              arg_max(price, (us, event_id)) FILTER (price > 0) AS cart_value, arg_max(after, (us, event_id)) AS next_us,
              bool_or(after IS NULL) AS is_last
       FROM pt WHERE event = 'add_to_cart' GROUP BY user_id, part)
SELECT user_id, started_at, last_added_at, n_added, cart_value FROM ct
WHERE CASE WHEN is_last THEN (SELECT max(epoch_us(ts)) FROM ev) ELSE next_us END - epoch_us(last_added_at) > 86400000000"""


def stream_hourly_volume_watermarked(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                     lateness: str = "1 hour") -> DataFrame:
    """Hourly counts by event time with a watermark: an hour is emitted once
    the watermark passes it, and rows later than that are dropped."""
    out = out_dir or stream_folder(spark, "hourly_volume_watermarked", table_path(base_dir, "click_events"))
    counts = sc.watermarked_hourly_volume(_clicks(spark, base_dir), lateness)
    sc.run_to_end(counts.writeStream.outputMode("append").format("parquet").option("path", f"{out}/hours"),
                  f"{out}/_checkpoint")
    return sc.read_appended(spark, f"{out}/hours", ["window_start", "window_end", "n_events"],
                            "window_start timestamp, window_end timestamp, n_events bigint")


def stream_inbox_scoring(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Inbox reviews labelled as they arrive, with the model fitted
    beforehand on all labelled reviews.  The first run saves the model, and
    later ones go on with it, whatever has become of the reviews."""
    inbox = table_path(base_dir, "review_inbox")
    out = out_dir or stream_folder(spark, "inbox_scoring", inbox)
    if not sc.path_exists(spark, f"{out}/model/classifier/data/_SUCCESS"):
        reviews.fit_on_all_reviews(spark, base_dir).save(spark, f"{out}/model")
    model = SentimentModel.load(spark, f"{out}/model")
    si.run_inbox_scoring(model, si.read_inbox_stream(spark, inbox), f"{out}/scored",
                         f"{out}/_checkpoint")
    return sc.read_appended(spark, f"{out}/scored", ["inbox_id", "prediction", "p_positive"],
                            "inbox_id bigint, prediction string, p_positive double")
