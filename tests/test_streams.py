import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickscope.plans import clicks, jobs, streams
from clickscope.plans.generated import code_lists
from clickscope.operators import cleaning
from clickscope.streaming import clicks as sc
from sqlcheck import assert_frame_matches_sql, duck_rows, sf_dir

SQL_CASES = [
    (streams.stream_click_ingest, jobs.CLICK_LOG_INGEST_SQL),
    (streams.stream_click_quarantine, clicks.INVALID_CLICK_EVENTS_SQL),
    (streams.stream_event_counts, streams.STREAM_EVENT_COUNTS_SQL),
    (streams.stream_hourly_volume, streams.STREAM_HOURLY_VOLUME_SQL),
    (streams.stream_hourly_revenue, streams.STREAM_HOURLY_REVENUE_SQL),
    (streams.stream_sessions, streams.STREAM_SESSIONS_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
def test_stream_matches_sql(spark, query, sql):
    base = sf_dir("odd")
    out = tempfile.mkdtemp(prefix="stream-")
    assert_frame_matches_sql(query(spark, base, out), sql, base)
    # a second run resumes from the checkpoint and adds nothing
    assert_frame_matches_sql(query(spark, base, out), sql, base)


def test_stream_unique_users(spark):
    base = sf_dir("odd")
    row = streams.stream_unique_users_approx(spark, base, tempfile.mkdtemp(prefix="stream-")).first()
    _, [(users,)] = duck_rows(clicks.UNIQUE_USERS_SQL, base)
    _, [(buyers,)] = duck_rows(clicks.UNIQUE_BUYERS_SQL, base)
    assert abs(row["approx_users"] - users) <= 0.15 * users
    assert abs(row["approx_buyers"] - buyers) <= 0.15 * buyers


def _landing_chunks(base, n):
    table = pq.read_table(os.path.join(base, "click_events.parquet"))
    size = (table.num_rows + n - 1) // n
    return [table.slice(i * size, size) for i in range(n)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restart_over_arriving_files(spark, folder):
    """Files arrive in three steps, in arrival order or (odd) in none; the job
    stops and restarts between them, and no event is lost."""
    base = sf_dir(folder)
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="restart-")
    chunks = _landing_chunks(base, 3)
    pages, events, purchases = *code_lists(spark, base)[:2], [cleaning.PURCHASE]
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(landing, f"clicks-{i:03d}.parquet"))
        sc.run_click_ingest(sc.read_click_stream(spark, landing), pages, events, purchases, out)
        sc.run_update_log(sc.session_granule_updates(sc.read_click_stream(spark, landing)),
                          f"{out}/granules", f"{out}/_granule_checkpoint", ["user_id", "granule"])
    clean = sc.read_appended(spark, f"{out}/clean", jobs.CLEAN_COLUMNS, "event_id bigint")
    assert_frame_matches_sql(clean, jobs.CLICK_LOG_INGEST_SQL, base)
    batches = {d for d in os.listdir(f"{out}/clean") if d.startswith("batch_id=")}
    assert len(batches) == 3
    granules = sc.read_latest(spark, f"{out}/granules", ["user_id", "granule"], ["first_ts", "last_ts", "n_events"],
                              "user_id bigint")
    assert_frame_matches_sql(sc.sessions_from_granules(granules), streams.STREAM_SESSIONS_SQL, base)


def test_watermarked_volume_drops_only_late_rows(spark):
    base = sf_dir("sf0.01")
    landing = tempfile.mkdtemp(prefix="landing-")
    for i, chunk in enumerate(_landing_chunks(base, 4)):
        pq.write_table(chunk, os.path.join(landing, f"clicks-{i:03d}.parquet"))
    out = tempfile.mkdtemp(prefix="wm-")
    counts = sc.watermarked_hourly_volume(sc.read_click_stream(spark, landing, 1), "1 hour")
    sc.run_to_end(counts.writeStream.outputMode("append").format("parquet").option("path", f"{out}/hours"),
                  f"{out}/_checkpoint")
    got = {r["window_start"]: r["n_events"] for r in spark.read.parquet(f"{out}/hours").collect()}
    _, exact = duck_rows(clicks.HOURLY_VOLUME_SQL, base)
    exact = {h.replace(tzinfo=None): n for h, n in exact}
    assert got and all(got[h] <= exact[h] for h in got)


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
def test_stream_reads_folder_in_any_order(spark, query, sql, tmp_path):
    """The click table as a folder of six files, whose rows are shuffled."""
    base = sf_dir("odd")
    for name in ("site_pages", "event_kinds"):
        (tmp_path / f"{name}.parquet").symlink_to(os.path.join(base, f"{name}.parquet"))
    (tmp_path / "click_events.parquet").mkdir()
    for i, chunk in enumerate(_landing_chunks(base, 6)):
        pq.write_table(chunk, tmp_path / "click_events.parquet" / f"part-{i}.parquet")
    assert_frame_matches_sql(query(spark, str(tmp_path), tempfile.mkdtemp(prefix="stream-")), sql, base)


def test_replaced_source_starts_afresh(spark, tmp_path):
    chunks = _landing_chunks(sf_dir("odd"), 6)
    for chunk in chunks[:2]:
        pq.write_table(chunk, tmp_path / "click_events.parquet")
        ids = set(chunk.column("event_id").to_pylist())
        for _ in range(2):
            assert sum(r["n_events"] for r in streams.stream_event_counts(spark, str(tmp_path)).collect()) == len(ids)


def test_inbox_model_stays_fixed(spark, tmp_path):
    base, out = sf_dir("sf0.001"), tempfile.mkdtemp(prefix="inbox-")
    inbox = pq.read_table(os.path.join(base, "review_inbox.parquet"))
    reviews = pq.read_table(os.path.join(base, "reviews.parquet"))
    (tmp_path / "review_inbox.parquet").mkdir()
    pq.write_table(inbox, tmp_path / "review_inbox.parquet" / "a.parquet")
    pq.write_table(reviews, tmp_path / "reviews.parquet")
    first = {r["inbox_id"]: r["p_positive"] for r in streams.stream_inbox_scoring(spark, str(tmp_path), out).collect()}
    # made up for the test: fewer labelled reviews, and the same inbox texts under new ids
    pq.write_table(reviews.slice(0, reviews.num_rows // 2), tmp_path / "reviews.parquet")
    moved = inbox.set_column(0, "inbox_id", pa.array([i + 10**6 for i in inbox.column("inbox_id").to_pylist()]))
    pq.write_table(moved, tmp_path / "review_inbox.parquet" / "b.parquet")
    second = {r["inbox_id"]: r["p_positive"] for r in streams.stream_inbox_scoring(spark, str(tmp_path), out).collect()}
    assert len(second) == 2 * len(first) and all(second[i + 10**6] == p for i, p in first.items())


def test_inbox_stream_scoring(spark):
    base = sf_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="inbox-")
    first = streams.stream_inbox_scoring(spark, base, out).collect()
    _, [(n,)] = duck_rows("SELECT count(*) FROM review_inbox", base)
    assert len(first) == n and len({r["inbox_id"] for r in first}) == n
    again = streams.stream_inbox_scoring(spark, base, out).count()
    assert again == n


def test_snapshots_bound_what_is_read(spark, tmp_path):
    """Seven batches with a snapshot after every two; the run is stopped while it writes the third one."""
    base, landing, table = sf_dir("odd"), tmp_path / "landing", str(tmp_path / "log")
    landing.mkdir()
    args = [table, str(tmp_path / "checkpoint"), ["event"], 2]
    schema = "event string, n_events bigint"
    chunks = _landing_chunks(base, 7)

    def arrive(part):
        for i in part:
            pq.write_table(chunks[i], landing / f"clicks-{i}.parquet")
        sc.run_update_log(sc.event_count_updates(sc.read_click_stream(spark, str(landing), 1)), *args)

    arrive(range(6))
    (tmp_path / "log" / "snapshots" / "upto=5" / "_SUCCESS").unlink()  # as if the writer had been stopped
    assert sum(r["n_events"] for r in sc.read_latest(spark, table, ["event"], ["n_events"], schema, 2).collect()) \
        == len({e for c in chunks[:6] for e in c.column("event_id").to_pylist()})
    arrive([6])
    latest = sc.read_latest(spark, table, ["event"], ["n_events"], schema, 2)
    files = {f.split("/log/")[1].rsplit("/", 1)[0] for f in latest.inputFiles()}
    assert files <= {"snapshots/upto=3", "updates/batch_id=4", "updates/batch_id=5", "updates/batch_id=6"}
    assert_frame_matches_sql(latest, streams.STREAM_EVENT_COUNTS_SQL, base)
