"""Exact order statistics without a single-task sort.

A global rank, an exact median, an exact ROC AUC and an exact-size random
split all need to know, for each row, how much lies before it in some order.
A window without ``partitionBy`` would answer that in one task.  Instead:

1. cut the order key into about ``n_buckets`` ranges at approximate
   quantiles (one sampling job, ``n_buckets`` numbers on the driver; the
   count grows with the data, see ``buckets_for``);
2. total each range (a small aggregate) and turn the totals into offsets
   with a window over at most ``n_buckets`` rows per stratum;
3. inside each range, a window partitioned by the range gives the local
   running sum; offset plus local sum is the exact global prefix.

Each range holds about ``1 / n_buckets`` of the rows, the only data that
meets the driver is the quantile cut points and a handful of result rows,
and the answer is exact whatever the quality of the quantile sketch.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.columns import keyed_hash53

DEFAULT_BUCKETS = 512
ROWS_PER_RANGE = 2_000_000


def buckets_for(n_rows: int) -> int:
    """Ranges for ``n_rows`` rows: one for every ``ROWS_PER_RANGE`` rows."""
    return max(1, math.ceil(n_rows / ROWS_PER_RANGE))


def _cut_points(df: DataFrame, key: str, n_buckets: int, rel_err: float) -> list[float]:
    probs = [i / n_buckets for i in range(1, n_buckets)]
    qs = df.approxQuantile(key, probs, rel_err) if n_buckets > 1 else []
    inner = sorted({q for q in qs if q is not None and not math.isnan(q) and not math.isinf(q)})
    return [-math.inf, *inner, math.inf]


def ordered_prefix(df: DataFrame, order_cols: Sequence[str], sums: Mapping[str, Column],
                   by: Sequence[str] = (), n_buckets: int = DEFAULT_BUCKETS,
                   rel_err: float | None = None) -> DataFrame:
    """Add ``prefix_<name>``: the sum of ``sums[name]`` over all rows strictly
    before this one in ``(by..., order_cols...)`` order, restarting per ``by``.

    The first order column must be numeric and non-null, and so must the
    ``by`` columns (offsets are joined on them).  Rows that tie on every
    order column are ranked in an unspecified order, so callers either
    aggregate to distinct keys or end ``order_cols`` with a unique key.
    """
    lead = order_cols[0]
    work = df.select("*", F.col(lead).cast("double").alias("_lead"),
                     *[c.alias(f"_val_{name}") for name, c in sums.items()])
    rel_err = rel_err if rel_err is not None else min(1e-3, 0.25 / n_buckets)
    splits = _cut_points(work, "_lead", n_buckets, rel_err)
    if len(splits) > 2:
        bucketed = Bucketizer(splits=splits, inputCol="_lead", outputCol="_range",
                              handleInvalid="keep").transform(work)
    else:
        bucketed = work.withColumn("_range", F.lit(0.0))
    names = list(sums)
    totals = bucketed.groupBy(*by, "_range").agg(*[F.sum(f"_val_{n}").alias(f"_tot_{n}") for n in names])
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_range", *[
        F.coalesce(F.sum(f"_tot_{n}").over(before), F.lit(0)).alias(f"_off_{n}") for n in names])
    if not by:
        # at most len(splits) rows: a proven bound
        offsets = F.broadcast(offsets)
    local = Window.partitionBy(*by, "_range").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.select("*", *[F.coalesce(F.sum(f"_val_{n}").over(local), F.lit(0)).alias(f"_loc_{n}")
                                    for n in names])
    joined = ranked.join(offsets, on=[*by, "_range"], how="inner")
    out = joined.select(*df.columns, *[(F.col(f"_off_{n}") + F.col(f"_loc_{n}")).alias(f"prefix_{n}")
                                       for n in names])
    return out


def median_from_counts(counts: DataFrame, column: str, count_col: str, n: int, distinct: int) -> float | None:
    """Exact median from a table of distinct values and their counts, whose
    total ``n`` and row count ``distinct`` are known."""
    if not n:
        return None
    lo, hi = (n - 1) // 2, n // 2
    pre = ordered_prefix(counts, [column], {"n": F.col(count_col)}, n_buckets=buckets_for(distinct))
    cond = ((F.col("prefix_n") <= lo) & (F.lit(lo) < F.col("prefix_n") + F.col(count_col))) | \
           ((F.col("prefix_n") <= hi) & (F.lit(hi) < F.col("prefix_n") + F.col(count_col)))
    rows = pre.filter(cond).select(column, "prefix_n", count_col).collect()

    def at(k: int) -> float:
        for r in rows:
            if r["prefix_n"] <= k < r["prefix_n"] + r[count_col]:
                return float(r[column])
        raise RuntimeError(f"rank {k} not found")

    return (at(lo) + at(hi)) / 2.0


def exact_median(values: DataFrame, column: str) -> float | None:
    """Exact median of a numeric column, the mean of the two middle values
    for an even count; None when there is no non-null value.

    Values are first counted per distinct value, so repeated values (many
    zero-length sessions, say) cost one row each."""
    counts = (values.select(column).filter(F.col(column).isNotNull())
              .groupBy(column).agg(F.count("*").alias("n"))).persist()
    try:
        n, distinct = counts.agg(F.sum("n"), F.count("*")).first()
        return median_from_counts(counts, column, "n", n or 0, distinct)
    finally:
        counts.unpersist()


def split_quotas(sizes: Mapping[object, int], test_size: float, stratified: bool) -> dict[object, int]:
    """Test rows per stratum.

    Unstratified: ``ceil(test_size * n)``.  Stratified: the same total, each
    stratum getting the floor of its proportional share and the leftovers
    going to the largest remainders (ties by stratum order)."""
    n = sum(sizes.values())
    total = math.ceil(test_size * n)
    if not stratified:
        return {k: total for k in sizes}
    shares = {k: Fraction(total * v, n) if n else Fraction(0) for k, v in sizes.items()}
    quotas = {k: math.floor(s) for k, s in shares.items()}
    left = total - sum(quotas.values())
    order = sorted(sizes, key=lambda k: (-(shares[k] - quotas[k]), str(k)))
    for k in order[:left]:
        quotas[k] += 1
    return quotas


def exact_split(df: DataFrame, id_col: str, test_size: float, seed: int,
                strata: str | None = None, stream: str = "split") -> DataFrame:
    """Seeded random split with exactly the requested test size.

    Each row gets a hash of (seed, id); the rows with the smallest hashes
    (ties by id) in each stratum form the test set.  The assignment is a
    function of the ids alone, so it is the same under any partitioning or
    row order, and every row has the same chance.  Adds a ``split`` column
    with ``train`` or ``test``; ``id_col`` must be unique and non-null, and
    so must ``strata`` when given.

    The hashes are uniform, so rows are counted in equal ranges of them, only
    the range that holds a stratum's last test row is ranked, and every row is
    then compared with that one: the rows themselves are neither shuffled nor
    sorted."""
    spark = df.sparkSession
    keyed = df.withColumn("_u", keyed_hash53(seed, stream, id_col)).withColumn("_stratum", F.col(strata) if strata else F.lit(0))
    sizes = {r[0]: r[1] for r in keyed.groupBy("_stratum").count().collect()}
    if None in sizes:
        raise ValueError(f"stratum column {strata} holds nulls")
    bits = max(10, buckets_for(sum(sizes.values())).bit_length())
    quotas = spark.createDataFrame(list(split_quotas(sizes, test_size, stratified=bool(strata)).items()),
                                   f"_stratum {dict(keyed.dtypes)['_stratum']}, _quota long")
    keys = keyed.select("_stratum", "_u", F.col(id_col).alias("_id"),
                        F.shiftrightunsigned("_u", 53 - bits).alias("_range"))
    upto = F.sum("count").over(Window.partitionBy("_stratum").orderBy("_range"))
    # One row per stratum.
    ranges = (keys.groupBy("_stratum", "_range").count().withColumn("_upto", upto).join(F.broadcast(quotas), "_stratum")
              .withColumn("_left", F.col("_quota") - F.col("_upto") + F.col("count"))
              .where("_left > 0 AND _quota <= _upto").select("_stratum", "_range", "_left"))
    rank = F.row_number().over(Window.partitionBy("_stratum").orderBy("_u", "_id"))
    last = (keys.join(F.broadcast(ranges), ["_stratum", "_range"]).withColumn("_rank", rank).where("_rank = _left")
            .select("_stratum", F.struct("_u", "_id").alias("_last")))
    in_test = F.struct(F.col("_u"), F.col(id_col).alias("_id")) <= F.col("_last")
    return (keyed.join(F.broadcast(last), "_stratum", "left")
            .select(*df.columns, F.when(in_test, F.lit("test")).otherwise(F.lit("train")).alias("split")))
