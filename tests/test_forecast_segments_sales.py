"""The purchase forecast, customer segments and the daily sales close."""

from datetime import date, datetime, timedelta, timezone
from itertools import product

import numpy as np
import pytest

from clickscope.operators import forecast, sales, segments
from clickscope.plans import jobs, purchase
from sqlcheck import _close, assert_frame_matches_sql, duck_rows, sf_dir

T0 = datetime(2025, 1, 11, tzinfo=timezone.utc)
HOUR, DAY = timedelta(hours=1), timedelta(days=1)


def newton_logistic(x, y):
    """Weights of the penalised logistic regression, the intercept last."""
    x = np.column_stack([x, np.ones(len(x))])
    w, penalty = np.zeros(x.shape[1]), np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (p - y) + penalty @ w)
    return w


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_matches_sql_and_newton(spark, folder):
    base = sf_dir(folder)
    train = np.array([r[1:] for r in duck_rows(purchase.examples_sql("2025-01-11"), base)[1]], float)
    score = {r[0]: r[1:] for r in duck_rows(purchase.examples_sql("2025-01-21"), base)[1]}
    got = {r["user_id"]: tuple(r)[1:] for r in purchase.purchase_forecast(spark, base).collect()}
    assert got.keys() == score.keys()
    mean, deviation = train[:, :2].mean(axis=0), train[:, :2].std(axis=0)
    weights = newton_logistic((train[:, :2] - mean) / deviation, train[:, 2])
    for user, found in got.items():
        assert all(_close(a, float(b)) for a, b in zip(map(float, found[:3]), score[user]))
        odds = np.append((np.array(score[user][:2], float) - mean) / deviation, 1) @ weights
        assert found[3] == pytest.approx(1 / (1 + np.exp(-odds)), abs=1e-4)


def clicks(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "event_id long, user_id long, ts timestamp, event string")


def test_later_events_do_not_change_features(spark):
    before = [(1, T0 - 3 * HOUR, "view"), (1, T0 - 3 * HOUR + timedelta(minutes=20), "view"), (1, T0 - timedelta(minutes=10), "view"), (2, T0 - DAY, "purchase")]
    later = [(1, T0, "purchase"), (1, T0 + timedelta(minutes=5), "view"), (2, T0 + 10 * DAY, "purchase"), (3, T0, "purchase")]
    for rows, bought in ((before, 0), (before + later, 1)):
        got = {tuple(r) for r in forecast.examples_as_of(clicks(spark, rows), [T0]).collect()}
        assert got == {(0, 1, 2, 10.0, bought), (0, 2, 1, 0.0, 0)}


@pytest.mark.parametrize("events,expected", [([], None), (["view"], 0.0), (["purchase"], 1.0)])
def test_forecast_without_two_outcomes(spark, events, expected):
    rows = [(1, T0 - DAY, "view")] * len(events) + [(1, T0 + DAY, e) for e in events] + [(2, T0 + 2 * DAY, "view")]
    examples = forecast.examples_as_of(clicks(spark, rows), [T0, T0 + 5 * DAY])
    assert {r["p_purchase"] for r in forecast.forecast_purchases(examples).collect()} == {expected}


def spread(points, labels):
    return sum(((points[labels == s] - points[labels == s].mean(axis=0)) ** 2).sum() for s in set(labels.tolist()))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_segments_are_nearly_the_best(spark, seed):
    points = np.random.default_rng(seed).normal(size=(9, 2)).round(3) * [1, 50]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(points.tolist())] + [(99, None, 1.0)], "id long, a double, b double")
    got = {r["id"]: r["segment"] for r in segments.segment_rows(rows, "id", ["a", "b"], 3).collect()}
    assert got.pop(99) is None and set(got.values()) == {1, 2, 3}
    scaled = (points - points.mean(axis=0)) / points.std(axis=0)
    best = min(spread(scaled, np.array(labels)) for labels in product(range(3), repeat=9) if len(set(labels)) == 3)
    assert spread(scaled, np.array([got[i] for i in range(9)])) <= 1.15 * best


def test_segments_of_a_sample_serve_all_rows(spark):
    """Most rows are left out of the sample; a few far-off ones make up a segment."""
    rng = np.random.default_rng(4)
    points = np.concatenate([rng.normal(c, 0.2, size=(n, 2)) for c, n in (((0, 0), 4000), ((3, 0), 2000), ((60, 60), 12))])
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(points.tolist())], "id long, a double, b double")
    got = {r["id"]: r["segment"] for r in segments.segment_rows(rows, "id", ["a", "b"], 3, sample_rows=300).collect()}
    groups = [{got[i] for i in r} for r in (range(4000), range(4000, 6000), range(6000, 6012))]
    assert [len(g) for g in groups] == [1, 1, 1] and len(set.union(*groups)) == 3


def test_few_distinct_customers(spark):
    schema = "id long, a double"
    same = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, 7.0), (4, None)], schema)
    got = {r["id"]: r["segment"] for r in segments.segment_rows(same, "id", ["a"], 4).collect()}
    assert got[1] == got[2] != got[3] and got[4] is None
    assert {r["segment"] for r in segments.segment_rows(same.where("a IS NULL"), "id", ["a"], 4).collect()} == {None}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sales_close_matches_sql(spark, folder, tmp_path):
    base = sf_dir(folder)
    assert_frame_matches_sql(jobs.daily_sales_close(spark, base, out_dir=f"{tmp_path}/all"), jobs.DAILY_SALES_CLOSE_SQL, base)


def test_closes_extend_each_other(spark, tmp_path):
    rows = [(T0, T0, 5.0), (T0, T0 + DAY, 7.0), (None, T0 + DAY, None), (T0 + DAY, T0 + DAY, 1.0), (T0, T0 + 3 * DAY, 2.0), (None, T0 + 3 * DAY, 4.0)]
    bought = spark.createDataFrame(rows, "ts timestamp, received_at timestamp, price double")
    whole = {tuple(r) for r in sales.close_sales(bought, f"{tmp_path}/whole").collect()}
    days = [date(2025, 1, 11) + i * DAY for i in range(4)]
    for day in [days[0], days[1], days[1], days[2], days[3], days[3]]:
        closed = sales.close_sales(bought, f"{tmp_path}/daily", day, day)
    assert {tuple(r) for r in closed.collect()} == whole
    assert (days[3], days[0], 1, 2.0, 3, 14.0) in whole and (days[3], None, 1, 4.0, 2, 4.0) in whole
