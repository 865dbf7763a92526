"""Cleaning of the raw click log: redelivered copies, name normalisation,
validation against the code lists, and late arrivals.

A redelivered event repeats its row exactly, so one row per ``event_id`` is
the whole of deduplication.  It is a hash aggregate over the few projected
columns, after a shuffle keyed by the event id, which is uniform, so the
busiest visitor does not skew it.  Distinct-user
counts do not need it at all (a copy adds no new user), and the metric
operators only deduplicate where a count or sum would otherwise double.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.functions.columns import normalise_name, seconds_between
from clickscope.functions.partitions import deal

PURCHASE = "purchase"


def code_values(codes: DataFrame, column: str, order_by: str | None = None) -> list[str]:
    """The values of a code list, fetched once to the driver."""
    rows = codes.select(column, *( [order_by] if order_by else [])).collect()
    if order_by:
        rows = sorted(rows, key=lambda r: r[1])
    return [r[0] for r in rows]


def purchase_values(event_kinds: DataFrame) -> list[str]:
    """Event names flagged as purchases in the event_kinds code list."""
    return code_values(event_kinds.filter(F.col("is_purchase")), "event")


def distinct_events(clicks: DataFrame) -> DataFrame:
    """One row per ``event_id``.

    Copies are identical, so a plain ``distinct`` over the projected columns
    is exact; unlike ``dropDuplicates`` on the key it stays a hash aggregate
    (no sort).  Copies are few, so rows are dealt by id first: combining them
    before that would keep nearly every row of a file split in memory."""
    return deal(clicks, "event_id").distinct()


def normalised_clicks(raw: DataFrame, columns: Sequence[str] = ("user_id", "ts", "page", "event", "price"),
                      dedup: bool = True) -> DataFrame:
    """``event_id`` plus ``columns`` with page and event normalised.

    Only the named columns are projected before the shuffle, so the scan
    reads just those Parquet columns and the deduplication moves narrow rows."""
    out = [F.col("event_id")]
    for c in columns:
        out.append(normalise_name(c).alias(c) if c in ("page", "event") else F.col(c))
    df = raw.select(*out)
    return distinct_events(df) if dedup else df


def is_purchase(event: str | Column = "event", purchases: Iterable[str] = (PURCHASE,)) -> Column:
    """True on purchase events; false on other and on null events."""
    c = F.col(event) if isinstance(event, str) else event
    return F.coalesce(c.isin(list(purchases)), F.lit(False))


def is_other_event(event: str | Column = "event", purchases: Iterable[str] = (PURCHASE,)) -> Column:
    """True on non-null events that are not purchases (unknown values included)."""
    c = F.col(event) if isinstance(event, str) else event
    return c.isNotNull() & ~c.isin(list(purchases))


def invalid_reason(pages: Sequence[str], events: Sequence[str], ts: str = "ts",
                   page: str = "page", event: str = "event") -> Column:
    """The first failing check of a raw row, or null for a valid row.

    ``page`` and ``event`` are raw values; they are normalised here."""
    p = normalise_name(page)
    e = normalise_name(event)
    return (F.when(F.col(ts).isNull(), F.lit("null_ts"))
            .when(F.col(page).isNull(), F.lit("null_page"))
            .when(~p.isin(list(pages)), F.lit("unknown_page"))
            .when(F.col(event).isNull(), F.lit("null_event"))
            .when(~e.isin(list(events)), F.lit("unknown_event")))


def with_invalid_reason(raw: DataFrame, pages: Sequence[str], events: Sequence[str]) -> DataFrame:
    """Add ``reason``, the first failing check (null when valid)."""
    return raw.withColumn("reason", invalid_reason(pages, events))


def clean_rows(raw: DataFrame, pages: Sequence[str], events: Sequence[str],
               purchases: Iterable[str] = (PURCHASE,)) -> DataFrame:
    """Valid rows in the clean click layout (not deduplicated).

    page and event normalised; price is the purchase price (null as 0.0) on
    purchases and 0.0 on every other event."""
    flagged = with_invalid_reason(raw, pages, events).filter(F.col("reason").isNull())
    ev = normalise_name("event")
    return flagged.select(
        "event_id", "user_id", "ts",
        normalise_name("page").alias("page"),
        ev.alias("event"),
        F.when(ev.isin(list(purchases)), F.coalesce(F.col("price"), F.lit(0.0))).otherwise(F.lit(0.0)).alias("price"),
        "received_at",
    )


def quarantine_rows(raw: DataFrame, pages: Sequence[str], events: Sequence[str]) -> DataFrame:
    """Invalid rows with page and event as stored and the first failing reason."""
    return (with_invalid_reason(raw, pages, events)
            .filter(F.col("reason").isNotNull())
            .select("event_id", "page", "event", "reason"))


def clean_events(raw: DataFrame, pages: Sequence[str], events: Sequence[str],
                 purchases: Iterable[str] = (PURCHASE,)) -> DataFrame:
    """One row per distinct valid event, in the clean click layout."""
    return distinct_events(clean_rows(raw, pages, events, purchases))


def invalid_events(raw: DataFrame, pages: Sequence[str], events: Sequence[str]) -> DataFrame:
    """One row per distinct invalid event with its first failing reason."""
    return distinct_events(quarantine_rows(raw, pages, events))


def late_arrivals(raw: DataFrame, max_delay_minutes: float = 60) -> DataFrame:
    """Distinct events whose arrival trails their event time by more than the limit."""
    delay = seconds_between("received_at", "ts")
    return (raw.select("event_id", "ts", "received_at")
            .filter(F.col("ts").isNotNull())
            .filter(F.unix_micros("received_at") - F.unix_micros("ts") > F.lit(int(max_delay_minutes * 60 * 1_000_000)))
            .distinct()
            .withColumn("delay_seconds", delay))
