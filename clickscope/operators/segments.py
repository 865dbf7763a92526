"""Customer segments: k-means over standardised features.

Good starting points matter more than many passes over the data.  They are
found on a weighted sample of bounded size, which holds far-off customers with
a higher chance and counts them less, so that sums of squared distances keep
their size.  From the best of many starts there, all customers are assigned and
the means moved until that gains nothing more.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.functions.columns import keyed_uniform
from clickscope.operators.features import scaling_stats, standard_scale

# Expected rows of the sample; smaller tables are taken whole, with weight 1.
SAMPLE_ROWS = 20_000
STARTS = 40
MOST_PASSES = 30
MOST_ROUNDS = 200
LEAST_GAIN = 1e-4


def _weighted_sample(points: DataFrame, features: Sequence[str], key: str, size: int, seed: int) -> np.ndarray:
    """Rows of features and weight. A row's chance is half even and half by its squared distance from the mean, 0."""
    n = points.count()
    norm = sum(F.col(f) * F.col(f) for f in features)
    chance = F.least(F.lit(1.0), F.lit(size / max(n, 1)) * (1 + norm / len(features)))
    drawn = (points.withColumn("_chance", chance).where(keyed_uniform(seed, "segments", key) < F.col("_chance"))
             .groupBy(*features).agg(F.sum(1 / F.col("_chance")).alias("weight")))
    return np.array([tuple(r) for r in drawn.orderBy(*features).collect()], float).reshape(-1, len(features) + 1)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres[None]) ** 2).sum(axis=2)


def best_centres(points: np.ndarray, weights: np.ndarray, k: int, starts: int = STARTS, seed: int = 0) -> np.ndarray:
    """Means of the best of several k-means runs on distinct weighted points.

    Each run starts from points drawn by their squared distance from those
    before; a mean that loses all its points moves to the farthest point."""
    rng = np.random.default_rng(seed)
    k = min(k, len(points))
    best, least = points[:k], np.inf
    for _ in range(starts if k else 0):
        centres = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while len(centres) < k:
            pull = weights * _distances(points, centres).min(axis=1)
            centres = np.vstack([centres, points[rng.choice(len(points), p=pull / pull.sum())]])
        cost = np.inf
        for _ in range(MOST_ROUNDS):
            apart = _distances(points, centres)
            own = apart.argmin(axis=1)
            own_apart = apart[np.arange(len(points)), own]
            sizes = np.bincount(own, weights, k)
            for empty in np.flatnonzero(sizes == 0):
                own[own_apart.argmax()] = empty
                own_apart[own_apart.argmax()] = 0
            new = (weights * own_apart).sum()
            if new >= cost * (1 - 1e-6) and (sizes > 0).all():
                break
            cost, sizes = new, np.bincount(own, weights, k)
            centres = np.stack([np.bincount(own, weights * x, k) for x in points.T], axis=1) / np.maximum(sizes, 1e-300)[:, None]
        if new < least:
            best, least = centres, new
    return best


def _nearest(features: Sequence[str], centres: np.ndarray) -> Column:
    """Squared distance to the nearest centre and its number from 1 (of equally near ones the first)."""
    each = []
    for i, centre in enumerate(centres.tolist(), 1):
        apart = sum((F.col(f) - F.lit(x)) * (F.col(f) - F.lit(x)) for f, x in zip(features, centre))
        each.append(F.struct(apart.alias("apart"), F.lit(i).alias("segment")))
    return F.least(*each) if len(each) > 1 else each[0]


def segment_rows(rows: DataFrame, key: str, features: Sequence[str], k: int = 4, sample_rows: int = SAMPLE_ROWS,
                 seed: int = 0) -> DataFrame:
    """Add ``segment``, from 1 to ``k``, to rows with a unique ``key``.

    Rows with a null feature have none.  Rows with equal features share a
    segment, so there are fewer segments if there are fewer distinct rows."""
    known = rows.dropna(subset=list(features))
    stats = scaling_stats(known, features)
    stats = {f: (mean or 0.0, deviation) for f, (mean, deviation) in stats.items()}
    points = standard_scale(known.select(key, *features), stats)
    sample = _weighted_sample(points, features, key, sample_rows, seed)
    if not len(sample):
        return rows.withColumn("segment", F.lit(None).cast("int"))
    centres = best_centres(sample[:, :-1], sample[:, -1], k, seed=seed)
    kept, cost = centres, np.inf
    for _ in range(MOST_PASSES):
        near = points.withColumn("near", _nearest(features, centres))
        moved = near.groupBy("near.segment").agg(F.sum("near.apart").alias("apart"), *[F.avg(f).alias(f) for f in features]).collect()
        total = sum(r["apart"] for r in moved)
        if len(moved) < len(centres) or total >= cost * (1 - LEAST_GAIN):
            break
        kept, cost = centres, total
        centres = np.array([[r[f] for f in features] for r in sorted(moved, key=lambda r: r["segment"])])
    scaled = {f"_{f}": (F.col(f) - F.lit(stats[f][0])) / F.lit(stats[f][1]) for f in features}
    complete = sum((F.col(f) for f in features), F.lit(0.0)).isNotNull()
    return (rows.withColumns(scaled)
            .withColumn("segment", F.when(complete, _nearest(list(scaled), kept)["segment"])).drop(*scaled))


def segment_profiles(segmented: DataFrame, features: Sequence[str]) -> DataFrame:
    """Customers and mean features of each segment."""
    return (segmented.where("segment IS NOT NULL").groupBy("segment")
            .agg(F.count("*").alias("n_customers"), *[F.avg(f).alias(f"mean_{f}") for f in features]))
