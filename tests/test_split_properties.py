import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickscope.operators.ordering import exact_split, split_quotas


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(n=st.integers(1, 3000), share=st.sampled_from([0.1, 0.2, 0.3, 0.5]), parts=st.integers(1, 9),
       classes=st.integers(1, 3))
def test_split_is_exact_stable_and_stratified(spark, n, share, parts, classes):
    df = spark.range(0, n).selectExpr("id AS k", f"CAST(id % {classes} AS STRING) AS label")
    a = exact_split(df.repartition(parts), "k", share, 7, strata="label")
    rows = a.collect()
    test = {r["k"] for r in rows if r["split"] == "test"}
    assert len(rows) == n and len(test) == math.ceil(share * n)
    for lab in {r["label"] for r in rows}:
        n_l = sum(1 for r in rows if r["label"] == lab)
        t_l = sum(1 for r in rows if r["label"] == lab and r["split"] == "test")
        assert abs(t_l - math.ceil(share * n) * n_l / n) < 1
    b = exact_split(df.repartition(parts + 3), "k", share, 7, strata="label")
    assert {r["k"] for r in b.filter("split = 'test'").collect()} == test


def test_quota_ties_go_by_label_order():
    assert split_quotas({"negative": 5, "positive": 5}, 0.1, True) == {"negative": 1, "positive": 0}
