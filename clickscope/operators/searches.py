"""Search terms from the urls of search requests, and what follows a search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.operators.ordering import buckets_for, ordered_prefix
from clickscope.operators.sessions import ROWS_PER_BUCKET, in_time_buckets
from clickscope.operators.timeline import join_latest, with_latest

SEARCH_PATH = "/search"
TERM_PARAMETER = "q"


def query_parameter(url: str | Column, name: str) -> Column:
    """The first parameter of that name in a url's query string, still
    encoded; empty if it is missing or has no value."""
    url = F.col(url) if isinstance(url, str) else url
    plain = F.substring_index(url, "#", 1)
    query = F.when(F.contains(plain, F.lit("?")), F.substring(plain, F.instr(plain, "?") + 1, F.length(plain)))
    return F.regexp_extract(query, rf"(?:^|&)\Q{name}\E(?:=([^&]*))?(?=&|\z)", 1)


def url_path(url: str | Column) -> Column:
    """A url up to its first ``?`` or ``#``."""
    url = F.col(url) if isinstance(url, str) else url
    return F.substring_index(F.substring_index(url, "#", 1), "?", 1)


def decode_parameter(value: Column) -> Column:
    """A decoded url parameter: ``+`` is a space and ``%XX`` a byte of UTF-8.

    Null if a ``%`` is not followed by two hex digits or if the bytes are not
    UTF-8.  The text between escapes is turned into hex digits too, so that the
    bytes come from one list of digits."""
    spaced = F.replace(value, F.lit("+"), F.lit(" "))
    parts = F.split(spaced, "%")
    digits = F.transform(parts, lambda part, i: F.when(i == 0, F.hex(part)).otherwise(
        F.concat(F.substring(part, 1, 2), F.hex(F.substring(part, F.lit(3), F.length(part))))))
    text = F.unhex(F.array_join(digits, "")).cast("string")
    return (F.when(~F.contains(spaced, F.lit("%")), spaced)
            .when(~spaced.rlike("%(?![0-9A-Fa-f]{2})") & F.is_valid_utf8(text), text))


def search_term(url: str | Column = "url") -> Column:
    """The term that a url searches for, or null.

    Only urls of the search page have one.  Letters are lower-cased, runs of
    spaces and tabs become one space, and outer ones go."""
    term = F.lower(F.btrim(F.regexp_replace(decode_parameter(query_parameter(url, TERM_PARAMETER)), "[ \t]+", " ")))
    return F.when((url_path(url) == SEARCH_PATH) & (term != ""), term)


def searches(requests: DataFrame) -> DataFrame:
    """One row per search with a term: ``request_id``, ``user_id``, ``ts`` and ``term``."""
    return (requests.where(F.startswith(F.col("url"), F.lit(SEARCH_PATH)))
            .select("request_id", "user_id", "ts", "url").distinct()
            .select("request_id", "user_id", "ts", search_term().alias("term")).where("term IS NOT NULL"))


def rank_terms(per_term: DataFrame, metric: str, n_rows: int) -> DataFrame:
    """Add ``rank``: from 1 by metric descending, ties by term in code-point order.

    Most terms may tie, so the ranges that are sorted apart are cut by metric
    and by the first six bytes of the term. ``n_rows`` bounds the number of terms."""
    first = F.conv(F.rpad(F.hex(F.substring(F.encode("term", "UTF-8"), 1, 6)), 12, "0"), 16, 10).cast("double") / float(1 << 48)
    keyed = per_term.withColumn("_down", -F.col(metric)).withColumn("_key", F.col("_down") + first)
    ranked = ordered_prefix(keyed, ["_key", "_down", "term"], {"rank": F.lit(1)},
                            n_buckets=buckets_for(n_rows))
    return ranked.select(*per_term.columns, (F.col("prefix_rank") + 1).cast("long").alias("rank"))


def search_terms(requests: DataFrame) -> DataFrame:
    """Searches and distinct users of each term, with its rank."""
    per_user = searches(requests).groupBy("term", "user_id").agg(F.count("*").alias("n"))
    per_term = per_user.groupBy("term").agg(F.sum("n").alias("n_searches"), F.count("user_id").alias("n_users"))
    return rank_terms(per_term, "n_searches", requests.count())


def revenue_by_search(purchases: DataFrame, requests: DataFrame, within_minutes: float = 30,
                      rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Credit each purchase to the buyer's latest search at or before it.

    ``purchases`` has one row per purchase with ``event_id``, ``user_id``,
    ``ts`` and ``price``.  Purchases without a search within the limit go to
    the row with a null term, so that the totals are those of all purchases."""
    known = searches(requests.where("user_id IS NOT NULL AND ts IS NOT NULL"))
    credited = join_latest(purchases, known, "event_id", "request_id", "term", within_minutes, rows_per_bucket)
    per_user = credited.groupBy("term", "user_id").agg(F.count("*").alias("n"), F.sum(F.coalesce("price", F.lit(0.0))).alias("paid"))
    return per_user.groupBy("term").agg(F.sum("n").alias("n_purchases"), F.count("user_id").alias("n_buyers"),
                                        F.sum("paid").alias("revenue"))


def related_searches(requests: DataFrame, top: int = 5, min_users: int = 2, within_minutes: float = 30,
                     rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """For each term the ``top`` terms that most users searched for right after it.

    Only the very next search of a user counts, if it has another term and
    comes within the limit; a suggestion needs ``min_users`` distinct users."""
    known = searches(requests.where("user_id IS NOT NULL AND ts IS NOT NULL"))
    rows = with_latest(in_time_buckets(known, rows_per_bucket=rows_per_bucket), ["request_id"], before=F.struct("_us", "term"))
    led = rows.where((F.col("before.term") != F.col("term"))
                     & (F.col("_us") - F.col("before._us") <= round(within_minutes * 60_000_000)))
    pairs = (led.select(F.col("before.term").alias("term"), F.col("term").alias("suggestion"), "user_id").distinct()
             .groupBy("term", "suggestion").agg(F.count("*").alias("n_users")).where(F.col("n_users") >= min_users))
    best = Window.partitionBy("term").orderBy(F.desc("n_users"), "suggestion")
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
