"""Column-level helpers.  All of them are built-in Spark expressions, so they
stay inside whole-stage code generation and never leave the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Characters stripped from both ends of page, event, region and label values.
EDGE_BLANKS = " \t"


def col_of(c: str | Column) -> Column:
    """A Column for a name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def normalise_name(c: str | Column) -> Column:
    """Surrounding spaces and tabs removed, then lower case; null stays null.

    ``btrim`` strips a character set without a regular expression."""
    return F.lower(F.btrim(col_of(c), F.lit(EDGE_BLANKS)))


def title_name(c: str | Column) -> Column:
    """Surrounding blanks removed, first letter upper case, the rest lower case."""
    trimmed = F.btrim(col_of(c), F.lit(EDGE_BLANKS))
    return F.concat(F.upper(F.substring(trimmed, 1, 1)), F.lower(F.substring(trimmed, 2, 1 << 30)))


def hour_start(ts: str | Column) -> Column:
    """The UTC clock hour containing ``ts``.

    Computed on epoch microseconds, so the result does not depend on the
    session time zone."""
    us = F.unix_micros(col_of(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_HOUR)))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of ``ts``, independent of the session time zone."""
    us = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int"))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds, exact to the microsecond."""
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))) / F.lit(float(MICROS_PER_SECOND))


def decode_category(index: str | Column, labels: Sequence[str]) -> Column:
    """Zero-based index to label; null when out of range or null."""
    return F.get(F.array(*[F.lit(v) for v in labels]), col_of(index).cast("int"))


def conditional_amount(condition: Column, amount: str | Column) -> Column:
    """The amount where ``condition`` holds (null amounts as 0.0), else 0.0."""
    return F.when(condition, F.coalesce(col_of(amount).cast("double"), F.lit(0.0))).otherwise(F.lit(0.0))


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Clamp to ``[lo, hi]``; null stays null (``least``/``greatest`` would not)."""
    x = col_of(c)
    return F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)


_MASK53 = (1 << 53) - 1


def keyed_hash53(seed: int, stream: str, key: str | Column) -> Column:
    """A 53-bit non-negative hash of (seed, stream, key), exact as a double."""
    return F.xxhash64(F.lit(seed), F.lit(stream), col_of(key)).bitwiseAND(F.lit(_MASK53))


def keyed_uniform(seed: int, stream: str, key: str | Column) -> Column:
    """A uniform value in (0, 1) that depends only on (seed, stream, key).

    Unlike ``rand(seed)`` it does not change with partitioning, row order or
    task retries, so a generated table is the same on every run."""
    return (keyed_hash53(seed, stream, key).cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))
