"""Purchase-prediction queries over the ``visitor_features`` table.

Rows equal in ``visitor_id`` are copies and count once.  Model queries drop
rows with a missing feature; the split is the seeded exact-size split of
``ordering.exact_split`` (30% test, seed 42), so every query that splits sees
the same test visitors.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.operators import features as feats
from clickscope.operators import cleaning, clickstream, forecast, metrics, models
from clickscope.operators.ordering import exact_split
from clickscope.plans.clicks import EVENTS_CTE_SQL, sessions_cte_sql
from clickscope.session import job_folder
from clickscope.sources import tables
from clickscope.sources.tables import PURCHASE_FEATURES

TEST_SIZE = 0.3
SEED = 42


def _visitors(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct visitors; with ``columns``, only those (and the key) are read."""
    df = tables.visitor_features(spark, base_dir)
    if columns is not None:
        df = df.select("visitor_id", *columns)
    return feats.distinct_visitors(df)


def _complete(spark: SparkSession, base_dir: str) -> DataFrame:
    return feats.complete_rows(_visitors(spark, base_dir), PURCHASE_FEATURES)


def _labelled(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col("purchase").cast("double"))


def _split(spark: SparkSession, base_dir: str) -> DataFrame:
    return exact_split(_labelled(_complete(spark, base_dir)), "visitor_id", TEST_SIZE, SEED)


_DISTINCT_SQL = "v AS (SELECT DISTINCT * FROM visitor_features)"
_COMPLETE_SQL = """v AS (SELECT DISTINCT * FROM visitor_features
      WHERE age IS NOT NULL AND income IS NOT NULL AND visits IS NOT NULL
        AND time_on_site IS NOT NULL AND clicked_ad IS NOT NULL)"""
_SCORE_SQL = """CASE WHEN r < 0.0 THEN 0.0 WHEN r > 1.0 THEN 1.0 ELSE r END"""
_RAW_SCORE_SQL = ("(0.2::DOUBLE + 0.01::DOUBLE * (age - 30) + 0.00002::DOUBLE * income"
                  " + 0.03::DOUBLE * clicked_ad + 0.01::DOUBLE * visits)")


def purchase_propensity(spark: SparkSession, base_dir: str, intercept: float = feats.DEFAULT_INTERCEPT) -> DataFrame:
    """Rule-based purchase propensity per visitor, clipped to [0, 1]."""
    used = ["age", "income", "clicked_ad", "visits"]
    return _visitors(spark, base_dir, used).select("visitor_id", feats.propensity(intercept).alias("score"))


PURCHASE_PROPENSITY_SQL = f"""WITH {_DISTINCT_SQL}
SELECT visitor_id, {_SCORE_SQL} AS score FROM (SELECT visitor_id, {_RAW_SCORE_SQL} AS r FROM v)"""


def purchase_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each visitor's five features as one array of doubles, next to its label."""
    return _visitors(spark, base_dir).select(
        "visitor_id", feats.feature_array(PURCHASE_FEATURES).alias("features"),
        F.col("purchase").cast("double").alias("label"))


PURCHASE_FEATURE_VECTORS_SQL = f"""WITH {_DISTINCT_SQL}
SELECT visitor_id,
       CASE WHEN age IS NULL OR income IS NULL OR visits IS NULL OR time_on_site IS NULL OR clicked_ad IS NULL
            THEN NULL ELSE [age::DOUBLE, income::DOUBLE, visits::DOUBLE, time_on_site::DOUBLE, clicked_ad::DOUBLE]
       END AS features,
       purchase::DOUBLE AS label
FROM v"""


def scaled_purchase_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features standardised with the mean and population deviation of the
    complete rows."""
    stats = feats.scaling_stats(_complete(spark, base_dir), PURCHASE_FEATURES)
    return feats.standard_scale(_visitors(spark, base_dir).select("visitor_id", *PURCHASE_FEATURES), stats)


def _scaled_sql() -> str:
    stats = ", ".join(f"avg({f}::DOUBLE) AS m_{f}, "
                      f"CASE WHEN coalesce(stddev_pop({f}::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop({f}::DOUBLE) END"
                      f" AS s_{f}" for f in PURCHASE_FEATURES)
    cols = ", ".join(f"({f}::DOUBLE - m_{f}) / s_{f} AS {f}" for f in PURCHASE_FEATURES)
    return f"""WITH {_COMPLETE_SQL}, st AS (SELECT {stats} FROM v),
a AS (SELECT DISTINCT * FROM visitor_features)
SELECT visitor_id, {cols} FROM a, st"""


SCALED_PURCHASE_FEATURES_SQL = _scaled_sql()


def visitor_preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest visitor_id."""
    return clickstream.preview(_visitors(spark, base_dir), "visitor_id", n)


VISITOR_PREVIEW_SQL = "SELECT DISTINCT * FROM visitor_features ORDER BY visitor_id LIMIT 5"


def purchase_train_test_split(spark: SparkSession, base_dir: str, test_size: float = TEST_SIZE,
                              seed: int = SEED) -> DataFrame:
    """Seeded exact-size split of the distinct visitors."""
    return exact_split(_visitors(spark, base_dir).select("visitor_id"), "visitor_id", test_size, seed)


# --- the rule-based score as a classifier -----------------------------------

def _propensity_scored(spark: SparkSession, base_dir: str, intercept: float) -> DataFrame:
    score = feats.propensity(intercept)
    return _complete(spark, base_dir).select(
        F.col("purchase").alias("label"), score.alias("score"),
        (score >= 0.5).cast("int").alias("prediction"))


def propensity_accuracy(spark: SparkSession, base_dir: str, intercept: float = feats.DEFAULT_INTERCEPT) -> DataFrame:
    """Share of complete visitor rows the rule-based propensity labels correctly."""
    return metrics.accuracy(_propensity_scored(spark, base_dir, intercept))


_PROP_SCORED_SQL = f"""WITH {_COMPLETE_SQL},
s AS (SELECT purchase AS label, sc AS score, CASE WHEN sc >= 0.5 THEN 1 ELSE 0 END AS prediction
      FROM (SELECT purchase, CASE WHEN r < 0.0 THEN 0.0 WHEN r > 1.0 THEN 1.0 ELSE r END AS sc
            FROM (SELECT purchase, {_RAW_SCORE_SQL} AS r FROM v)))"""

PROPENSITY_ACCURACY_SQL = _PROP_SCORED_SQL + """
SELECT count(*) AS n, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy FROM s"""


def propensity_roc_auc(spark: SparkSession, base_dir: str, intercept: float = feats.DEFAULT_INTERCEPT) -> DataFrame:
    """Exact ROC AUC of the rule-based propensity against observed purchases."""
    return metrics.roc_auc(_propensity_scored(spark, base_dir, intercept))


PROPENSITY_ROC_AUC_SQL = _PROP_SCORED_SQL + """,
d AS (SELECT score, sum(label) AS pos, sum(1 - label) AS neg FROM s GROUP BY score),
c AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM d)
SELECT coalesce(sum(pos), 0)::BIGINT AS n_pos, coalesce(sum(neg), 0)::BIGINT AS n_neg,
       CASE WHEN coalesce(sum(pos), 0) = 0 OR coalesce(sum(neg), 0) = 0 THEN NULL
            ELSE sum(pos * (below + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS roc_auc
FROM c"""


def propensity_classification_report(spark: SparkSession, base_dir: str,
                                     intercept: float = feats.DEFAULT_INTERCEPT) -> DataFrame:
    """Class report of the rule-based propensity used as a classifier."""
    return metrics.classification_report(spark, _propensity_scored(spark, base_dir, intercept), [0, 1],
                                         with_accuracy_row=True)


PROPENSITY_CLASSIFICATION_REPORT_SQL = _PROP_SCORED_SQL + """,
k AS (SELECT c AS cls,
             count(*) FILTER (WHERE label = c AND prediction = c) AS tp,
             count(*) FILTER (WHERE prediction = c) AS np,
             count(*) FILTER (WHERE label = c) AS sup
      FROM s, (VALUES (0), (1)) t(c) GROUP BY c),
m AS (SELECT cls, CASE WHEN np = 0 THEN 0.0 ELSE tp / np END AS p, CASE WHEN sup = 0 THEN 0.0 ELSE tp / sup END AS r,
             sup FROM k),
f AS (SELECT *, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1 FROM m),
tot AS (SELECT count(*) AS n, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS acc FROM s)
SELECT CAST(cls AS VARCHAR) AS class_label, p AS precision, r AS recall, f1, sup AS support FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, acc, n FROM tot
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f1), (SELECT n FROM tot) FROM f
UNION ALL SELECT 'weighted avg', sum(p * sup) / sum(sup), sum(r * sup) / sum(sup), sum(f1 * sup) / sum(sup),
                 (SELECT n FROM tot) FROM f"""


# --- fitted models ----------------------------------------------------------

def purchase_logistic_coefficients(spark: SparkSession, base_dir: str, C: float = 1.0) -> DataFrame:
    """Logistic regression on standardised features of all complete rows."""
    rows = _labelled(_complete(spark, base_dir))
    stats = feats.scaling_stats(rows, PURCHASE_FEATURES)
    model = models.fit_logistic(feats.standard_scale(rows, stats), PURCHASE_FEATURES, C=C)
    return models.logistic_coefficients(spark, model, PURCHASE_FEATURES)


def _fitted_logistic(split: DataFrame, C: float = 1.0):
    train = split.filter(F.col("split") == "train")
    stats = feats.scaling_stats(train, PURCHASE_FEATURES)
    model = models.fit_logistic(feats.standard_scale(train, stats), PURCHASE_FEATURES, C=C)
    return model, stats


def _scored_logistic(split: DataFrame, model, stats) -> DataFrame:
    test = feats.standard_scale(split.filter(F.col("split") == "test"), stats)
    return models.predict_probability(model, test, PURCHASE_FEATURES, ["visitor_id", "label"])


def purchase_logistic_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test visitors scored by the scaled logistic regression."""
    split = _split(spark, base_dir)
    model, stats = _fitted_logistic(split)
    return _scored_logistic(split, model, stats).select(
        "visitor_id", "prediction", F.col("p_positive").alias("p_purchase"))


def _fitted_forest(split: DataFrame):
    return models.fit_forest(split.filter(F.col("split") == "train"), PURCHASE_FEATURES, key="visitor_id")


def _scored_forest(split: DataFrame, model) -> DataFrame:
    return models.predict_probability(model, split.filter(F.col("split") == "test"), PURCHASE_FEATURES,
                                      ["visitor_id", "label"])


def purchase_forest_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test visitors scored by the 100-tree forest on raw features."""
    split = _split(spark, base_dir)
    return _scored_forest(split, _fitted_forest(split)).select(
        "visitor_id", "prediction", F.col("p_positive").alias("p_purchase"))


def forest_feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impurity-based importance of each feature in the purchase forest."""
    return models.feature_importance(spark, _fitted_forest(_split(spark, base_dir)), PURCHASE_FEATURES)


EVALUATION_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("class_label", T.StringType()),
    T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
    T.StructField("support", T.LongType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("roc_auc", T.DoubleType()),
])


def evaluate_models(spark: SparkSession, scored_by_model: dict[str, DataFrame]) -> DataFrame:
    """Class report, accuracy and ROC AUC per model on the same test rows."""
    out = []
    for name, scored in scored_by_model.items():
        scored = scored.select("label", "prediction", "p_positive").persist()
        try:
            rows, acc = metrics.class_report_rows(
                metrics.confusion(scored.select(F.col("label").cast("int").alias("label"), "prediction")),
                [0, 1])
            auc = metrics.roc_auc(scored, score="p_positive").first()["roc_auc"]
        finally:
            scored.unpersist()
        out += [(name, *r, acc, auc) for r in rows]
    return spark.createDataFrame(out, EVALUATION_SCHEMA)


def purchase_model_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split 70/30, fit the scaled logistic regression and the forest, and
    report accuracy, ROC AUC and class metrics per model."""
    split = _split(spark, base_dir).persist()
    try:
        lr, stats = _fitted_logistic(split)
        rf = _fitted_forest(split)
        return evaluate_models(spark, {
            "logistic_regression": _scored_logistic(split, lr, stats),
            "random_forest": _scored_forest(split, rf),
        })
    finally:
        split.unpersist()


# --- forecast from the click log ---------------------------------------------

TRAINING_DATE = datetime(2025, 1, 11, tzinfo=timezone.utc)
SCORING_DATE = datetime(2025, 1, 21, tzinfo=timezone.utc)


def purchase_forecast(spark: SparkSession, base_dir: str, training_date: datetime = TRAINING_DATE,
                      scoring_date: datetime = SCORING_DATE) -> DataFrame:
    """Who will buy within ten days of the scoring date, from the clicks before
    it, by a model that learned the same as of the training date."""
    events = cleaning.normalised_clicks(tables.click_events(spark, base_dir), ("user_id", "ts", "event"), dedup=False)
    path = job_folder(spark, "purchase_forecast", fresh=True)
    forecast.examples_as_of(events, [training_date, scoring_date]).write.parquet(path)
    return forecast.forecast_purchases(spark.read.parquet(path))


def examples_sql(date: str, days: int = 10) -> str:
    """The examples as of a date (``YYYY-MM-DD``, UTC) in SQL."""
    return f"""WITH{EVENTS_CTE_SQL.replace("FROM click_events", f"FROM click_events WHERE ts < TIMESTAMPTZ '{date} 00:00:00+00'")},
{sessions_cte_sql(1_800_000_000)},
b AS (SELECT DISTINCT user_id FROM click_events
      WHERE ts >= TIMESTAMPTZ '{date} 00:00:00+00' AND ts < TIMESTAMPTZ '{date} 00:00:00+00' + INTERVAL {days} DAY
        AND lower(regexp_replace(event, '^[ \t]+|[ \t]+$', '', 'g')) = 'purchase')
SELECT user_id, count(*) AS visits, avg(duration_seconds) / 60 AS time_on_site,
       CAST(user_id IN (SELECT user_id FROM b WHERE user_id IS NOT NULL) AS INTEGER) AS purchase
FROM ss GROUP BY user_id"""
