"""Streaming scoring of arriving inbox reviews with a fixed, fitted model.

Scoring is a per-row transformation (tokens, TF-IDF vector, logistic
regression), so the stream needs no state; the Parquet file sink and the
checkpoint make each review's prediction appear exactly once, also across
restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickscope.operators.text import SentimentModel
from clickscope.sources.tables import REVIEW_INBOX_SCHEMA
from clickscope.streaming.clicks import run_to_end, stream_files


def read_inbox_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Inbox files of a folder, or one file, as a stream, in arrival order."""
    return stream_files(spark, source.rstrip("/"), REVIEW_INBOX_SCHEMA, files_per_batch)


def run_inbox_scoring(model: SentimentModel, inbox: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Append (inbox_id, prediction, p_positive) for every arriving review."""
    scored = model.predict(inbox, ["inbox_id"]).select("inbox_id", "prediction", "p_positive")
    return run_to_end(scored.writeStream.outputMode("append").format("parquet").option("path", table), checkpoint)
