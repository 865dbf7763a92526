import pytest

from clickscope.plans import clicks
from sqlcheck import assert_frame_matches_sql, duck_rows, sf_dir

EXACT = [
    (clicks.unique_users, clicks.UNIQUE_USERS_SQL),
    (clicks.unique_buyers, clicks.UNIQUE_BUYERS_SQL),
    (clicks.unique_visitors, clicks.UNIQUE_VISITORS_SQL),
    (clicks.conversion_rate, clicks.CONVERSION_RATE_SQL),
    (clicks.event_counts, clicks.EVENT_COUNTS_SQL),
    (clicks.page_unique_users, clicks.PAGE_UNIQUE_USERS_SQL),
    (clicks.total_revenue, clicks.TOTAL_REVENUE_SQL),
    (clicks.purchase_amounts, clicks.PURCHASE_AMOUNTS_SQL),
    (clicks.purchase_events, clicks.PURCHASE_EVENTS_SQL),
    (clicks.non_purchase_events, clicks.NON_PURCHASE_EVENTS_SQL),
    (clicks.hourly_volume, clicks.HOURLY_VOLUME_SQL),
    (clicks.hourly_revenue, clicks.HOURLY_REVENUE_SQL),
    (clicks.page_counts, clicks.PAGE_COUNTS_SQL),
    (clicks.page_conversion, clicks.PAGE_CONVERSION_SQL),
    (clicks.page_index_of_events, clicks.PAGE_INDEX_OF_EVENTS_SQL),
    (clicks.top_page, clicks.TOP_PAGE_SQL),
    (clicks.busiest_hour, clicks.BUSIEST_HOUR_SQL),
    (clicks.dedup_click_events, clicks.DEDUP_CLICK_EVENTS_SQL),
    (clicks.invalid_click_events, clicks.INVALID_CLICK_EVENTS_SQL),
    (clicks.late_click_arrivals, clicks.LATE_CLICK_ARRIVALS_SQL),
    (clicks.event_gaps, clicks.EVENT_GAPS_SQL),
    (clicks.session_starts, clicks.SESSION_STARTS_SQL),
    (clicks.sessionize, clicks.SESSIONIZE_SQL),
    (clicks.session_lengths, clicks.SESSION_LENGTHS_SQL),
    (clicks.session_durations, clicks.SESSION_DURATIONS_SQL),
    (clicks.session_length_distribution, clicks.SESSION_LENGTH_DISTRIBUTION_SQL),
    (clicks.session_summary, clicks.SESSION_SUMMARY_SQL),
    (clicks.session_summary_daily_gap, clicks.SESSION_SUMMARY_DAILY_GAP_SQL),
    (clicks.user_session_profile, clicks.USER_SESSION_PROFILE_SQL),
    (clicks.clickstream_summary, clicks.CLICKSTREAM_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", EXACT, ids=[q.__name__ for q, _ in EXACT])
def test_matches_sql(spark, folder, query, sql):
    base = sf_dir(folder)
    assert_frame_matches_sql(query(spark, base), sql, base)


def _within(est, exact, tol):
    return abs(est - exact) <= tol * max(exact, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sketches_within_bounds(spark, folder):
    base = sf_dir(folder)
    _, [(users,)] = duck_rows(clicks.UNIQUE_USERS_SQL, base)
    assert _within(clicks.unique_users_approx(spark, base).first()[0], users, 0.15)
    _, [(buyers, visitors, conv)] = duck_rows(clicks.CONVERSION_RATE_SQL, base)
    row = clicks.conversion_rate_approx(spark, base).first()
    assert _within(row["approx_buyers"], buyers, 0.15)
    assert _within(row["approx_visitors"], visitors, 0.15)
    assert abs(row["conversion"] - conv) <= 0.35 * conv
    exact_pages = dict((p, n) for p, n, _ in duck_rows(clicks.PAGE_UNIQUE_USERS_SQL, base)[1])
    approx = clicks.page_unique_users_approx(spark, base).collect()
    assert {r["page"] for r in approx} == set(exact_pages)
    for r in approx:
        assert _within(r["approx_users"], exact_pages[r["page"]], 0.15)
    top = clicks.top_page_approx(spark, base).first()
    best = max(n for p, n in exact_pages.items() if p is not None)
    assert exact_pages[top["page"]] >= 0.7 * best


def test_small_operators(spark):
    from clickscope.operators import clickstream
    rows = spark.createDataFrame([(1, "purchase"), (2, "view"), (3, None), (4, "view")], "event_id long, event string")
    assert {r[0] for r in clickstream.filter_event(rows).collect()} == {1}
    assert {r[0] for r in clickstream.filter_event(rows, negate=True).collect()} == {2, 4}
    counts = clickstream.prediction_distribution(rows, "event").collect()
    assert [(r["event"], r["n_rows"], r["rank"]) for r in sorted(counts, key=lambda r: r["rank"])][0] == ("view", 2, 1)
    assert [r[0] for r in clickstream.preview(rows, "event_id", 2).collect()] == [1, 2]
    ordered = clickstream.sort_by_metric(spark.createDataFrame([("a", 1), ("b", 3), ("c", 3)], "k string, n long"),
                                         "n", "k").collect()
    assert [r["k"] for r in ordered] == ["b", "c", "a"]


def test_load_labelled_text(spark, tmp_path):
    from clickscope.sources.tables import load_labelled_text
    # made-up review rows for the test
    path = str(tmp_path / "corpus")
    spark.createDataFrame([(7, "fine film", "positive")], "rid long, review string, sentiment string") \
         .write.mode("overwrite").csv(path, header=True)
    df = load_labelled_text(spark, path, "csv", "review", "sentiment", "rid")
    assert df.columns == ["text", "label", "doc_id"]
    assert df.first()["label"] == "positive"


ADDED = [
    (clicks.session_conversion, clicks.SESSION_CONVERSION_SQL),
    (clicks.daily_active_users, clicks.DAILY_ACTIVE_USERS_SQL),
    (clicks.client_traffic, clicks.CLIENT_TRAFFIC_SQL),
    (clicks.session_funnel, clicks.SESSION_FUNNEL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", ADDED, ids=[q.__name__ for q, _ in ADDED])
def test_added_views_match_sql(spark, folder, query, sql):
    base = sf_dir(folder)
    assert_frame_matches_sql(query(spark, base), sql, base)


def test_sketch_summary_within_bounds(spark):
    from datetime import timezone
    base = sf_dir("sf0.01")
    cols, [exact] = duck_rows(clicks.CLICKSTREAM_SUMMARY_SQL, base)
    exact = dict(zip(cols, exact))
    got = clicks.clickstream_summary_approx(spark, base).first().asDict()
    assert abs(got["users"] - exact["users"]) <= 0.15 * exact["users"]
    assert abs(got["conversion"] - exact["conversion"]) <= 0.35 * exact["conversion"]
    assert abs(got["top_page_users"] - exact["top_page_users"]) <= 0.15 * exact["top_page_users"]
    for k in ("n_events", "busiest_hour_events"):
        assert got[k] == exact[k]
    for k in ("revenue", "avg_events_per_session", "median_session_seconds"):
        assert got[k] == pytest.approx(exact[k], rel=1e-9)
    assert got["busiest_hour"] == exact["busiest_hour"].astimezone(timezone.utc).replace(tzinfo=None)
