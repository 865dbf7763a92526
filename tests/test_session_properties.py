from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickscope.operators import sessions

EPOCH = datetime(2025, 1, 1, tzinfo=timezone.utc)
GAP_US = 30 * 60 * 1_000_000


def brute_force(rows):
    """Session number per event by sorting each user's events in Python."""
    out = {}
    by_user = {}
    for eid, uid, us in set(rows):
        by_user.setdefault(uid, []).append((us, eid))
    for uid, evs in by_user.items():
        seq, prev = 0, None
        for us, eid in sorted(evs):
            if prev is None or us - prev > GAP_US:
                seq += 1
            out[eid] = seq
            prev = us
    return out


events = st.lists(
    st.tuples(st.integers(0, 3),
              st.sampled_from([0, 1, GAP_US, GAP_US + 1, 7 * 60 * 1_000_000, 45 * 60 * 1_000_000,
                               3 * 3600 * 1_000_000])),
    min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(steps=events, bucket=st.sampled_from([1, 7, 60, 24 * 60]), copies=st.integers(0, 3))
def test_sessionize_matches_brute_force(spark, steps, bucket, copies):
    clock, rows = {}, []
    for i, (uid, step) in enumerate(steps):
        clock[uid] = clock.get(uid, 0) + step
        rows.append((i, uid, clock[uid]))
    rows += rows[:copies]  # redelivered copies
    df = spark.createDataFrame(
        [(eid, uid, EPOCH + timedelta(microseconds=us)) for eid, uid, us in rows],
        "event_id long, user_id long, ts timestamp")
    got = {r["event_id"]: r["session_seq"] for r in sessions.sessionize(df, 30, bucket).collect()}
    assert got == brute_force(rows)


def test_sessions_agree_with_session_window(spark):
    from pyspark.sql import functions as F
    rows = [(i, i % 5, EPOCH + timedelta(minutes=(i * 37) % 900)) for i in range(300)]
    df = spark.createDataFrame(rows, "event_id long, user_id long, ts timestamp")
    ours = sessions.sessions(df).count()
    theirs = df.groupBy("user_id", F.session_window("ts", "30 minutes")).count().count()
    assert ours == theirs


def test_hot_users_get_narrow_buckets(spark):
    """With a tiny row target every user is hot; the result must not change."""
    from pyspark.sql import functions as F
    rows = [(i, i % 3, EPOCH + timedelta(seconds=(i * 97) % 20000)) for i in range(600)]
    df = spark.createDataFrame(rows, "event_id long, user_id long, ts timestamp")
    widths = {r["user_id"]: r["_width"] for r in sessions.with_bucket_widths(df, 50)
              .select("user_id", "_width").distinct().collect()}
    assert all(w < sessions.WIDEST_BUCKET_US for w in widths.values())
    a = {r["event_id"]: r["session_seq"] for r in sessions.sessionize(df, 30, None, rows_per_bucket=50).collect()}
    b = {r["event_id"]: r["session_seq"] for r in sessions.sessionize(df, 30, 24 * 60).collect()}
    assert a == b == brute_force([(e, u, int((t - EPOCH).total_seconds() * 1_000_000)) for e, u, t in rows])
    assert df.select(F.count("*")).first()[0] == 600
