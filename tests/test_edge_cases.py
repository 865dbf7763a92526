"""Hand-built edge cases for the operators, on rows made up for the tests."""

from datetime import datetime, timedelta, timezone

import pytest

from clickscope.operators import clickstream, features, sessions
from clickscope.plans import clicks

T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)
CLICK_SCHEMA = "event_id long, user_id long, ts timestamp, page string, event string, price double"


def frame(spark, rows):
    return spark.createDataFrame(rows, CLICK_SCHEMA)


def test_session_boundaries(spark):
    rows = [(1, 1, T0, "home", "view", 0.0),
            (2, 1, T0 + timedelta(seconds=1800), "home", "view", 0.0),
            (3, 1, T0 + timedelta(seconds=3601), "home", "view", 0.0),
            (4, 2, T0 + timedelta(seconds=10), "home", "view", 0.0),
            (5, 3, T0, "home", "view", 0.0),
            (6, 3, T0 + timedelta(seconds=1800, microseconds=1), "home", "view", 0.0)]
    got = sorted((r["user_id"], r["session_seq"], r["n_events"], r["duration_seconds"])
                 for r in sessions.sessions(frame(spark, rows)).collect())
    assert got == [(1, 1, 2, 1800.0), (1, 2, 1, 0.0), (2, 1, 1, 0.0), (3, 1, 1, 0.0), (3, 2, 1, 0.0)]


def test_same_time_events_order_by_id(spark):
    rows = [(9, 1, T0, "home", "view", 0.0), (8, 1, T0, "home", "view", 0.0)]
    gaps = {r["event_id"]: r for r in sessions.event_gaps(frame(spark, rows)).collect()}
    assert gaps[8]["prev_ts"] is None and gaps[9]["gap_seconds"] == 0.0


def test_median_of_even_count(spark):
    from clickscope.operators.ordering import exact_median
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "d double")
    assert exact_median(df, "d") == 2.5


def test_median_distributed_path(spark, monkeypatch):
    from clickscope.operators import ordering
    df = spark.createDataFrame([(float(i % 37),) for i in range(1001)], "d double")
    small = ordering.exact_median(df, "d")
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 5)
    assert ordering.exact_median(df, "d") == small == float(sorted(i % 37 for i in range(1001))[500])


def test_conversion_edges(spark):
    only_buys = frame(spark, [(1, 1, T0, "home", "purchase", 9.0)])
    row = clickstream.buyers_and_visitors(only_buys).first()
    assert (row["buyers"], row["visitors"], row["conversion"]) == (1, 0, None)
    two = frame(spark, [(1, 1, T0, "home", "purchase", 9.0), (2, 2, T0, "home", "purchase", 9.0),
                        (3, 2, T0, "home", "view", 0.0)])
    assert clickstream.buyers_and_visitors(two).first()["conversion"] == 2.0


def test_empty_summary(spark):
    s = clicks.summarize_events(frame(spark, []))
    assert (s["n_events"], s["users"], s["revenue"]) == (0, 0, 0.0)
    assert s["conversion"] is None and s["median_session_seconds"] is None and s["top_page"] is None
    assert s["busiest_hour"] is None


def test_ties_pick_earliest_hour_and_smallest_page(spark):
    rows = [(1, 1, T0 + timedelta(hours=2), "search", "view", 0.0),
            (2, 2, T0 + timedelta(hours=1), "cart", "view", 0.0)]
    df = frame(spark, rows)
    assert clickstream.busiest_hour(df).first()["hour"].hour == 1
    assert clickstream.top_page(df).first()["page"] == "cart"


def test_revenue_ignores_cart_values(spark):
    rows = [(1, 1, T0, "cart", "add_to_cart", 50.0), (2, 1, T0, "checkout", "purchase", None),
            (3, 1, T0, "checkout", "purchase", 20.0)]
    assert clickstream.total_revenue(frame(spark, rows)).first()["revenue"] == 20.0


def test_scaling_values(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, c double")
    stats = features.scaling_stats(df, ["x", "c"])
    out = sorted(r["x"] for r in features.standard_scale(df, stats).collect())
    assert out == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert {r["c"] for r in features.standard_scale(df, stats).collect()} == {0.0}


def test_propensity_clips_and_keeps_nulls(spark):
    df = spark.createDataFrame([(64, 100000.0, 30, 1), (18, 20000.0, 0, 0), (30, None, 1, 0)],
                               "age int, income double, visits int, clicked_ad int")
    scores = [r[0] for r in df.select(features.propensity()).collect()]
    assert scores[0] == 1.0 and scores[2] is None and 0.0 <= scores[1] <= 1.0


def test_median_from_counts_distributed(spark, monkeypatch):
    from clickscope.operators import ordering
    counts = spark.createDataFrame([(float(v), c) for v, c in [(1, 3), (2, 1), (5, 2), (9, 4)]], "v double, n long")
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 2)
    assert ordering.median_from_counts(counts, "v", "n", 10, 4) == 5.0
    assert ordering.median_from_counts(counts.filter("v < 9"), "v", "n", 6, 3) == 1.5


def test_empty_summary_with_sketches(spark):
    s = clicks.summarize_events(frame(spark, []), exact=False)
    assert (s["n_events"], s["users"], s["revenue"], s["top_page"], s["busiest_hour"]) == (0, 0, 0.0, None, None)


def test_sketch_summary_matches_exact_on_small_input(spark):
    rows = [(i, i % 4, T0 + timedelta(minutes=7 * i), ["home", "cart", None][i % 3],
             ["view", "purchase"][i % 2], 10.0) for i in range(60)]
    a = clicks.summarize_events(frame(spark, rows), exact=True)
    b = clicks.summarize_events(frame(spark, rows), exact=False)
    for k in ("n_events", "users", "revenue", "buyers", "visitors", "top_page", "top_page_users",
              "busiest_hour", "busiest_hour_events", "median_session_seconds"):
        assert a[k] == b[k], k


def test_stored_sketches_merge_over_days(spark):
    days = [frame(spark, [(d * 1000 + i, i + 50 * d, T0 + timedelta(days=d), "home" if i % 2 else "cart", "purchase" if i % 4 == 0 else "view", 1.0)
                          for i in range(100)]) for d in range(3)]
    parts = [clickstream.traffic_sketches(d) for d in days]
    merged = clickstream.merge_sketches(parts[0].union(parts[1]).union(parts[2])).first()
    assert (merged["n_events"], merged["revenue"]) == (300, 75.0)
    assert merged["users"] == pytest.approx(200, rel=0.05) and merged["visitors"] == pytest.approx(175, rel=0.1)
    pages = {r["page"]: r["users"] for r in clickstream.merge_sketches(parts[0], "page").collect()}
    assert pages == {"home": 50, "cart": 50}
