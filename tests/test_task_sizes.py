"""Tasks get no more rows as tables grow."""

import pytest
from pyspark.sql import functions as F

from clickscope.functions import partitions
from clickscope.operators import cleaning
from clickscope.plans import clicks, generated, jobs, streams, visitors
from clickscope.sources.tables import SCHEMAS
from clickscope.streaming import clicks as stream_clicks

N_CLICKS, ROWS_PER_TASK = 20_000, 500
CLICK_QUERIES = [
    clicks.session_durations,
    clicks.session_length_distribution,
    clicks.session_lengths,
    clicks.session_summary,
    clicks.session_summary_daily_gap,
    clicks.sessionize,
    clicks.user_session_profile,
    clicks.dedup_click_events,
    generated.random_clickstream_report,
    clicks.session_starts,
    visitors.automated_visitors,
    jobs.clickstream_report,
    clicks.event_gaps,
    clicks.session_conversion,
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """A folder with made-up clicks and reviews."""
    base = str(tmp_path_factory.mktemp("shop"))
    row = {"event_id": F.col("id"), "user_id": F.col("id") % 997, "ts": F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 60),
           "page": F.lit("home"), "event": F.when(F.col("id") % 9 == 0, "purchase").otherwise("view"), "price": F.lit(1.5),
           "url": F.lit("/home"), "user_agent": F.lit("browser"), "received_at": F.timestamp_seconds(F.lit(1_700_000_001) + F.col("id") * 60)}
    spark.range(N_CLICKS).select(*[c.alias(n) for n, c in row.items()]).write.parquet(f"{base}/click_events.parquet")
    spark.range(2_000).select(F.col("id").alias("review_id"), F.concat(F.lit("good film "), F.col("id")).alias("text"),
                              F.lit("positive").alias("label")).write.parquet(f"{base}/reviews.parquet")
    spark.createDataFrame([(0, "home", "shop")], SCHEMAS["site_pages"]).write.parquet(f"{base}/site_pages.parquet")
    spark.createDataFrame([(0, "view", False), (1, "purchase", True)], SCHEMAS["event_kinds"]).write.parquet(f"{base}/event_kinds.parquet")
    return base


@pytest.fixture
def task_counts(monkeypatch):
    """The numbers of tasks that rows are dealt to, at ``ROWS_PER_TASK`` rows each."""
    counts, count = [], partitions.task_count
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(partitions, "task_count", lambda *sizes: counts.append(count(*sizes)) or counts[-1])
    return counts


@pytest.mark.parametrize("query", CLICK_QUERIES, ids=[q.__name__ for q in CLICK_QUERIES])
def test_clicks_are_dealt_to_as_many_tasks_as_they_need(spark, shop, task_counts, query):
    query(spark, shop)
    assert max(task_counts) == N_CLICKS // ROWS_PER_TASK


def test_copies_are_removed_in_small_tasks(spark, task_counts):
    events = spark.range(N_CLICKS).withColumnRenamed("id", "event_id")
    kept = cleaning.distinct_events(events.union(events))
    sizes = [r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == N_CLICKS
    assert max(sizes) < 2 * ROWS_PER_TASK


def test_only_written_columns_are_shuffled(spark, shop, tmp_path, monkeypatch):
    seen, distinct = [], stream_clicks.distinct_click_stream
    monkeypatch.setattr(stream_clicks, "distinct_click_stream", lambda s: seen.append(s.columns) or distinct(s))
    assert streams.stream_click_quarantine(spark, shop, str(tmp_path)).count() == 0
    assert [set(c) & {"url", "user_agent"} for c in seen] == [set()]
