"""Who will buy next: examples as of a date, and a model that learns on one
period and scores the next one."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions.columns import MICROS_PER_SECOND
from clickscope.operators import features, models
from clickscope.operators.sessions import DEFAULT_GAP_MINUTES, annotate_sessions

FORECAST_FEATURES = ["visits", "time_on_site"]


def examples_as_of(events: DataFrame, dates: Sequence[datetime], days: int = 10,
                   gap_minutes: float = DEFAULT_GAP_MINUTES) -> DataFrame:
    """One row per date and user with events before it: ``visits`` (sessions so
    far), ``time_on_site`` (their mean minutes) and ``purchase``, 1 if the user
    buys within ``days`` from the date on.

    ``events`` holds ``event_id``, ``user_id``, ``ts`` and a normalised
    ``event``.  Where a session starts depends on earlier events only, so all
    dates share one numbering of the sessions, each cut off at the date."""
    seen = annotate_sessions(events.where(F.col("ts") < F.lit(max(dates))).select("event_id", "user_id", "ts"), gap_minutes)
    micros = F.unix_micros("ts")
    ends = [F.max(F.when(F.col("ts") < F.lit(d), micros)).alias(f"end_{i}") for i, d in enumerate(dates)]
    per_session = seen.groupBy("user_id", "session_seq").agg(F.min(micros).alias("start"), *ends)
    cut = F.explode(F.array(*[F.struct(F.lit(i).alias("period"), F.col(f"end_{i}").alias("end")) for i in range(len(dates))]))
    per_user = (per_session.select("user_id", "start", cut.alias("c")).where("c.end IS NOT NULL").groupBy("c.period", "user_id")
                .agg(F.count("*").alias("visits"), F.avg((F.col("c.end") - F.col("start")) / F.lit(60.0 * MICROS_PER_SECOND))
                     .alias("time_on_site")))
    hits = F.array_compact(F.array(*[F.when((F.col("ts") >= F.lit(d)) & (F.col("ts") < F.lit(d + timedelta(days=days))), i)
                                     for i, d in enumerate(dates)]))
    buyers = (events.where("event = 'purchase' AND user_id IS NOT NULL")
              .select("user_id", F.explode(hits).alias("period")).distinct().withColumn("purchase", F.lit(1)))
    return (per_user.join(buyers, ["period", "user_id"], "left")
            .select("period", "user_id", "visits", "time_on_site", F.coalesce("purchase", F.lit(0)).alias("purchase")))


def forecast_purchases(examples: DataFrame) -> DataFrame:
    """Learn on period 0 and add ``p_purchase`` to the examples of period 1.

    L2 logistic regression on features standardised with the training rows.
    If the training outcomes are all equal, that outcome is the forecast, and
    without training rows there is none."""
    train, score = (examples.where(F.col("period") == p).drop("period") for p in (0, 1))
    n, bought = train.agg(F.count("*"), F.sum("purchase")).first()
    if not n or bought in (0, n):
        return score.withColumn("p_purchase", F.lit(bought / n if n else None).cast("double"))
    stats = features.scaling_stats(train, FORECAST_FEATURES)
    labelled = train.withColumn("label", F.col("purchase").cast("double"))
    model = models.fit_logistic(features.standard_scale(labelled, stats), FORECAST_FEATURES)
    weights = zip(FORECAST_FEATURES, model.coefficients.toArray().tolist())
    odds = F.lit(float(model.intercept))
    for name, weight in weights:
        mean, deviation = stats[name]
        odds = odds + F.lit(weight) * (F.col(name) - F.lit(mean)) / F.lit(deviation)
    return score.withColumn("p_purchase", 1 / (1 + F.exp(-odds)))
