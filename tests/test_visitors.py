"""Searches, retention, navigation and pace of visitors."""

from datetime import datetime, timedelta, timezone

import pytest

from clickscope.operators import searches, visitors
from clickscope.plans import visitors as queries
from sqlcheck import assert_frame_matches_sql, sf_dir

WITH_SQL = [
    (queries.search_terms, queries.SEARCH_TERMS_SQL),
    (queries.search_revenue, queries.SEARCH_REVENUE_SQL),
    (queries.related_searches, queries.RELATED_SEARCHES_SQL),
    (queries.user_retention, queries.USER_RETENTION_SQL),
    (queries.navigation_flow, queries.NAVIGATION_FLOW_SQL),
    (queries.automated_visitors, queries.AUTOMATED_VISITORS_SQL),
]
T0 = datetime(2025, 1, 6, tzinfo=timezone.utc)
MICROSECOND = timedelta(microseconds=1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", WITH_SQL, ids=[q.__name__ for q, _ in WITH_SQL])
def test_matches_sql(spark, folder, query, sql):
    base = sf_dir(folder)
    assert_frame_matches_sql(query(spark, base), sql, base)


# urls made up for the test
TERMS = {
    "/search?q=Steel++%74eapot%09": "steel teapot",
    "/search?x=1&q=cr%C3%A8me&q=two#q=3": "crème",
    "/search?q=a%2Bb%26c%3D": "a+b&c=",
    "/search?q=a=b": "a=b",
    "/search?q=%E6%BC%A2%F0%9F%98%80": "漢😀",
    "/search?q=漢%20É": "漢 é",
    "/search?q=&q=late": None, "/search?q&q=late": None, "/search?pq=x&q2=y": None, "/search": None,
    "/search?q=50%+off": None, "/search?q=%4": None, "/search?q=%": None, "/search?q=%zz": None, "/search?q=%+5": None,
    "/search?q=%C3": None, "/search?q=%C3%28": None, "/search?q=%C0%80": None, "/search?q=%ED%A0%80": None, "/search?q=%FF": None,
    "/search?q=+%20%09": None, "/search#x?q=a": None, "/search/?q=a": None, "/searches?q=a": None, "/help?q=a": None,
    "/search?q=a?b": "a?b", "/search?q=100%25": "100%",
}


def requests(spark, rows):
    return spark.createDataFrame(rows, "request_id long, user_id long, ts timestamp, url string")


def test_terms_of_urls(spark):
    rows = requests(spark, [(i, 1, T0, url) for i, url in enumerate(TERMS)])
    got = {r["url"]: r["term"] for r in rows.select("url", searches.search_term().alias("term")).collect()}
    assert got == TERMS


def test_ranks_over_many_ranges(spark, monkeypatch):
    from clickscope.operators import ordering
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 7)
    terms = [f"{a}{b}" for a in ["common start ", "é", ""] for b in range(1, 40)]
    rows = requests(spark, [(i * 50 + k, None, None, f"/search?q={t}") for i, t in enumerate(terms) for k in range(1 + i % 3)])
    got = [(r["term"], r["n_users"]) for r in searches.search_terms(rows).orderBy("rank").collect()]
    assert got == [(t, 0) for _, t in sorted((-(1 + i % 3), t) for i, t in enumerate(terms))]


@pytest.mark.parametrize("rows_per_bucket", [1, 1_000_000])
def test_purchase_goes_to_latest_search_within_limit(spark, rows_per_bucket):
    """Small buckets put a purchase and its search into different tasks."""
    half_hour = timedelta(minutes=30)
    asked = requests(spark, [
        (1, 1, T0, "/search?q=old"), (2, 1, T0 + timedelta(minutes=9), "/search?q=tie"), (3, 1, T0 + timedelta(minutes=9), "/search?q=last"),
        (4, 2, T0, "/search?q=exact"), (5, 3, T0, "/search?q=over"), (6, None, T0, "/search?q=nobody"), (7, 4, None, "/search?q=never"),
        (8, 5, T0, "/search?q=same"), (9, 5, T0 + MICROSECOND, "/search?q=after"), (9, 5, T0 + MICROSECOND, "/search?q=after")])
    bought = spark.createDataFrame([
        (1, 1, T0 + timedelta(minutes=10), 5.0), (2, 2, T0 + half_hour, 7.0), (3, 3, T0 + half_hour + MICROSECOND, 11.0),
        (4, None, T0, 13.0), (5, 4, None, None), (6, 5, T0, 17.0), (7, 2, T0, 1.0)], "event_id long, user_id long, ts timestamp, price double")
    got = {tuple(r) for r in searches.revenue_by_search(bought, asked, rows_per_bucket=rows_per_bucket).collect()}
    assert got == {("last", 1, 1, 5.0), ("exact", 2, 1, 8.0), ("same", 1, 1, 17.0), (None, 3, 2, 24.0)}


def test_related_searches_need_several_users(spark):
    rows = []
    for user in range(3):
        rows += [(user * 10, user, T0, "/search?q=tent"), (user * 10 + 1, user, T0 + timedelta(minutes=30), "/search?q=Rope"),
                 (user * 10 + 2, user, T0 + timedelta(minutes=31), "/search?q=rope"),
                 (user * 10 + 3, user, T0 + timedelta(minutes=32), f"/search?q=private+{user}")]
    got = [tuple(r) for r in searches.related_searches(requests(spark, rows), rows_per_bucket=1).collect()]
    assert got == [("tent", "rope", 3, 1)]


@pytest.mark.parametrize("rows_per_bucket", [1, None])
def test_every_page_is_left_as_often_as_entered(spark, rows_per_bucket):
    pages = ["home", "home", None, "cart", "home", None]
    rows = [(u * 100 + i, u, T0 + timedelta(minutes=i * (11 + u)), pages[(i + u) % 6]) for u in range(5) for i in range(12)]
    rows += [(999, 9, T0, None), (998, None, T0, "home")]
    got = visitors.navigation_flow(spark.createDataFrame(rows, "event_id long, user_id long, ts timestamp, page string"),
                                   rows_per_bucket=rows_per_bucket).collect()
    moves_in, moves_out = {}, {}
    for r in got:
        moves_out[r["from_page"]] = moves_out.get(r["from_page"], 0) + r["n_moves"]
        moves_in[r["to_page"]] = moves_in.get(r["to_page"], 0) + r["n_moves"]
    assert moves_in == moves_out and set(moves_in) == {"home", "cart", None}
    assert moves_in["home"] + moves_in["cart"] == sum(1 for r in rows if r[1] is not None and r[3])


def test_pace_over_the_edge_of_a_range(spark):
    start = T0 + timedelta(seconds=590)
    times = [start + timedelta(seconds=3 * i) for i in range(20)] + [start + timedelta(seconds=60)]
    rows = [(i, 1, t) for i, t in enumerate(times)] + [(50, 2, datetime(1970, 1, 1, tzinfo=timezone.utc))]
    [r] = visitors.visitor_pace(spark.createDataFrame(rows + rows, "event_id long, user_id long, ts timestamp"), limit=19).collect()
    assert (r["user_id"], r["n_events"], r["peak_events"], r["automated"]) == (1, 21, 20, True)
    assert r["peak_start"] == start.replace(tzinfo=None)


def test_retention_counts_reset_clocks(spark):
    rows = [(1, datetime(1970, 1, 1, tzinfo=timezone.utc)), (1, T0), (2, T0), (2, T0 + timedelta(days=7)), (2, T0 - MICROSECOND), (None, T0), (3, None)]
    got = {(str(r["cohort_week"]), r["weeks_since"], r["cohort_size"], r["n_users"])
           for r in visitors.weekly_retention(spark.createDataFrame(rows, "user_id long, ts timestamp")).collect()}
    assert got == {("1969-12-29", 0, 1, 1), ("1969-12-29", 2871, 1, 1),
                   ("2024-12-30", 0, 1, 1), ("2024-12-30", 1, 1, 1), ("2024-12-30", 2, 1, 1)}
