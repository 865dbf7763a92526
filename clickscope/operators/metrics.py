"""Classifier metrics: accuracy, exact ROC AUC and the per-class report.

The confusion table of a binary (or few-class) classifier has a handful of
rows, so it is aggregated by Spark and finished on the driver.  The ROC AUC
needs, for each score, the number of negatives scored below it, which comes
from ``ordering.ordered_prefix``, so no task sorts all scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.operators.ordering import buckets_for, ordered_prefix

REPORT_SCHEMA = T.StructType([
    T.StructField("class_label", T.StringType()),
    T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
    T.StructField("support", T.LongType()),
])


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: rows scored and the share predicted correctly (null when none)."""
    return scored.agg(F.count("*").alias("n"),
                      F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


AUC_SCHEMA = "n_pos bigint, n_neg bigint, roc_auc double"


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Exact area under the ROC curve for 0/1 labels; tied scores count one half.

    One row: n_pos, n_neg, roc_auc (null with only one class).  Scores are
    first counted per distinct value, and the negatives below each score come
    from prefix sums over ranges of scores."""
    pos = (F.col(label) == 1).cast("long")
    per_score = (scored.select(F.col(score).cast("double").alias("s"), pos.alias("p"))
                 .filter(F.col("s").isNotNull())
                 .groupBy("s").agg(F.sum("p").alias("pos"), F.sum(1 - F.col("p")).alias("neg")))
    spark = scored.sparkSession
    per_score = per_score.persist()
    try:
        n_scores = per_score.count()
        pre = ordered_prefix(per_score, ["s"], {"neg": F.col("neg")}, n_buckets=buckets_for(n_scores))
        tot = pre.agg(F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("n_pos"),
                      F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("n_neg"),
                      F.sum(F.col("pos") * (F.col("prefix_neg") + F.col("neg") / F.lit(2.0))).alias("_u"))
        auc = F.when((F.col("n_pos") == 0) | (F.col("n_neg") == 0), F.lit(None).cast("double")) \
               .otherwise(F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
        return spark.createDataFrame([tuple(tot.select("n_pos", "n_neg", auc.alias("roc_auc")).first())],
                                     AUC_SCHEMA)
    finally:
        per_score.unpersist()


def confusion(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> dict:
    """Counts per (label, prediction) pair, fetched to the driver (few rows)."""
    rows = scored.groupBy(label, prediction).count().collect()
    return {(r[0], r[1]): r[2] for r in rows}


def _safe(a: float, b: float) -> float:
    return a / b if b else 0.0


def class_report_rows(counts: dict, classes: Sequence, names: Sequence[str] | None = None,
                      with_accuracy_row: bool = False) -> tuple[list[tuple], float | None]:
    """Precision, recall, F1 and support per class plus macro and weighted
    averages; a zero denominator gives 0.  Returns the rows and the accuracy."""
    names = list(names or [str(c) for c in classes])
    total = sum(counts.values())
    correct = sum(v for (l, p), v in counts.items() if l == p)
    acc = correct / total if total else None
    per = []
    for c, name in zip(classes, names):
        tp = counts.get((c, c), 0)
        pred = sum(v for (l, p), v in counts.items() if p == c)
        sup = sum(v for (l, p), v in counts.items() if l == c)
        prec = _safe(tp, pred)
        rec = _safe(tp, sup)
        f1 = _safe(2 * prec * rec, prec + rec)
        per.append((name, prec, rec, f1, sup))
    rows = list(per)
    if with_accuracy_row:
        rows.append(("accuracy", None, None, acc, total))
    k = len(per)
    rows.append(("macro avg", sum(r[1] for r in per) / k, sum(r[2] for r in per) / k,
                 sum(r[3] for r in per) / k, total))
    rows.append(("weighted avg",
                 _safe(sum(r[1] * r[4] for r in per), total), _safe(sum(r[2] * r[4] for r in per), total),
                 _safe(sum(r[3] * r[4] for r in per), total), total))
    return rows, acc


def classification_report(spark: SparkSession, scored: DataFrame, classes: Sequence,
                          names: Sequence[str] | None = None, label: str = "label",
                          prediction: str = "prediction", with_accuracy_row: bool = True) -> DataFrame:
    """The class report as a DataFrame."""
    rows, _ = class_report_rows(confusion(scored, label, prediction), classes, names, with_accuracy_row)
    return spark.createDataFrame(rows, REPORT_SCHEMA)
