import math

import numpy as np
import pytest

from clickscope.operators import metrics
from clickscope.operators.ordering import exact_split, split_quotas
from clickscope.plans import purchase
from sqlcheck import assert_frame_matches_sql, duck_rows, sf_dir

SQL_CASES = [
    (purchase.purchase_propensity, purchase.PURCHASE_PROPENSITY_SQL),
    (purchase.purchase_feature_vectors, purchase.PURCHASE_FEATURE_VECTORS_SQL),
    (purchase.scaled_purchase_features, purchase.SCALED_PURCHASE_FEATURES_SQL),
    (purchase.visitor_preview, purchase.VISITOR_PREVIEW_SQL),
    (purchase.propensity_accuracy, purchase.PROPENSITY_ACCURACY_SQL),
    (purchase.propensity_roc_auc, purchase.PROPENSITY_ROC_AUC_SQL),
    (purchase.propensity_classification_report, purchase.PROPENSITY_CLASSIFICATION_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
def test_matches_sql(spark, folder, query, sql):
    base = sf_dir(folder)
    assert_frame_matches_sql(query(spark, base), sql, base)


def test_auc_and_report_edges(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "label int, score double")
    assert metrics.roc_auc(df).first()["roc_auc"] == pytest.approx(0.875)
    one = spark.createDataFrame([(1, 0.3), (1, 0.4)], "label int, score double")
    assert metrics.roc_auc(one).first()["roc_auc"] is None
    rows, acc = metrics.class_report_rows({(0, 0): 3, (1, 0): 2}, [0, 1])
    assert rows[1][1:4] == (0.0, 0.0, 0.0) and acc == 0.6


def test_exact_split_sizes(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    for parts in (1, 7):
        s = exact_split(df.repartition(parts), "k", 0.3, 42)
        assert s.filter("split = 'test'").count() == 1500
    a = {r["k"] for r in exact_split(df.repartition(3), "k", 0.3, 42).filter("split='test'").collect()}
    b = {r["k"] for r in exact_split(df.repartition(11), "k", 0.3, 42).filter("split='test'").collect()}
    assert a == b
    assert split_quotas({"a": 7, "b": 3}, 0.2, True) == {"a": 1, "b": 1}


def test_split_query(spark):
    base = sf_dir("sf0.01")
    s = purchase.purchase_train_test_split(spark, base)
    [(n,)] = duck_rows("SELECT count(DISTINCT visitor_id) FROM visitor_features", base)[1]
    assert s.count() == n
    assert s.filter("split = 'test'").count() == math.ceil(0.3 * n)


def _newton_logistic(X, y, C=1.0):
    Xb = np.hstack([np.ones((X.shape[0], 1)), X])
    w = np.zeros(Xb.shape[1])
    pen = np.eye(Xb.shape[1]) / C
    pen[0, 0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-Xb @ w))
        g = Xb.T @ (p - y) + pen @ w
        H = Xb.T @ (Xb * (p * (1 - p))[:, None]) + pen
        w -= np.linalg.solve(H, g)
    return w


def test_logistic_matches_newton(spark):
    base = sf_dir("sf0.01")
    got = {r["term"]: r["coefficient"] for r in purchase.purchase_logistic_coefficients(spark, base).collect()}
    _, rows = duck_rows(purchase._COMPLETE_SQL.join(["WITH ", " SELECT age, income, visits, time_on_site, "
                                                             "clicked_ad, purchase FROM v"]), base)
    a = np.array(rows, dtype=float)
    X, y = a[:, :5], a[:, 5]
    X = (X - X.mean(0)) / X.std(0)
    w = _newton_logistic(X, y)
    for name, v in zip(["intercept", "age", "income", "visits", "time_on_site", "clicked_ad"], w):
        assert abs(got[name] - v) <= max(1e-4 * abs(v), 1e-6), (name, got[name], v)


def test_model_evaluation(spark):
    base = sf_dir("sf0.01")
    ev = purchase.purchase_model_evaluation(spark, base).collect()
    by = {(r["model"], r["class_label"]): r for r in ev}
    test_n = by[("logistic_regression", "macro avg")]["support"]
    pos = by[("logistic_regression", "1")]["support"]
    majority = max(pos, test_n - pos) / test_n
    for m in ("logistic_regression", "random_forest"):
        r = by[(m, "0")]
        assert r["accuracy"] > majority and r["roc_auc"] > 0.6
        assert by[(m, "0")]["support"] + by[(m, "1")]["support"] == test_n
    imp = {r["feature"]: r for r in purchase.forest_feature_importance(spark, base).collect()}
    assert abs(sum(r["importance"] for r in imp.values()) - 1) < 1e-9
    assert imp["income"]["rank"] < imp["time_on_site"]["rank"]
    preds = purchase.purchase_forest_predictions(spark, base)
    assert preds.count() == test_n
    assert preds.filter("(p_purchase > 0.5) <> (prediction = 1)").count() == 0


def test_auc_distributed_path_matches_small_path(spark, monkeypatch):
    from clickscope.operators import metrics as m, ordering
    rows = [(i % 2, float((i * 7919) % 101) / 100) for i in range(400)]
    df = spark.createDataFrame(rows, "label int, score double")
    small = m.roc_auc(df).first()
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 10)
    big = m.roc_auc(df).first()
    assert (small["n_pos"], small["n_neg"]) == (big["n_pos"], big["n_neg"]) == (200, 200)
    assert small["roc_auc"] == pytest.approx(big["roc_auc"], abs=1e-12)
