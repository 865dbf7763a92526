"""Feature preparation for the purchase model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.functions.columns import clip

# Coefficients of the linear purchase propensity (intercept is a parameter):
# 0.01 per year of age above 30, 0.00002 per unit of income, 0.03 for an ad
# click and 0.01 per visit.
PROPENSITY_AGE = 0.01
PROPENSITY_AGE_PIVOT = 30
PROPENSITY_INCOME = 0.00002
PROPENSITY_CLICKED_AD = 0.03
PROPENSITY_VISITS = 0.01
DEFAULT_INTERCEPT = 0.2


def propensity(intercept: float = DEFAULT_INTERCEPT) -> Column:
    """The rule-based purchase probability, clipped to [0, 1]; null if any
    used feature is null."""
    raw = (F.lit(float(intercept))
           + F.lit(PROPENSITY_AGE) * (F.col("age") - F.lit(PROPENSITY_AGE_PIVOT))
           + F.lit(PROPENSITY_INCOME) * F.col("income")
           + F.lit(PROPENSITY_CLICKED_AD) * F.col("clicked_ad")
           + F.lit(PROPENSITY_VISITS) * F.col("visits"))
    return clip(raw, 0.0, 1.0)


def distinct_visitors(df: DataFrame, key: str = "visitor_id") -> DataFrame:
    """One row per visitor; repeated rows are identical copies."""
    return df.dropDuplicates([key])


def complete_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows with every feature present."""
    cond = None
    for f in features:
        c = F.col(f).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond)


def feature_array(features: Sequence[str]) -> Column:
    """The features as an array of doubles in the given order; null if any is null."""
    any_null = None
    for f in features:
        c = F.col(f).isNull()
        any_null = c if any_null is None else any_null | c
    return F.when(any_null, F.lit(None)).otherwise(F.array(*[F.col(f).cast("double") for f in features]))


def scaling_stats(train: DataFrame, features: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each feature over the
    training rows (one aggregate job); a zero or undefined deviation counts as 1."""
    aggs = []
    for f in features:
        aggs += [F.avg(F.col(f).cast("double")).alias(f"m_{f}"), F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}")]
    row = train.agg(*aggs).first()
    out = {}
    for f in features:
        sd = row[f"s_{f}"]
        out[f] = (row[f"m_{f}"], sd if sd else 1.0)
    return out


def standard_scale(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """``(x - mean) / sd`` for each feature with the given training statistics."""
    cols = []
    for c in df.columns:
        if c in stats:
            m, sd = stats[c]
            cols.append(((F.col(c).cast("double") - F.lit(m)) / F.lit(sd)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)
