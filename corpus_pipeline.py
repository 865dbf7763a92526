"""From raw documents to token ids: drop poor documents, exact copies, near
copies and documents with test items, and encode the rest.

Every stage takes the session, the documents that the stage before it has kept
and the folder of the tables, and returns what it keeps with the columns of
``documents``; the last one returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickscope.llm.contamination import drop_contaminated
from clickscope.llm.encoding import VOCABULARY, encode_texts
from clickscope.llm.exact_copies import drop_exact_copies
from clickscope.llm.near_copies import drop_near_copies
from clickscope.llm.quality import drop_low_quality
from clickscope.llm.text_blocks import materialize, read_documents


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labels accepts."""
    return drop_low_quality(docs, read_documents(spark, sf_dir, "labels"))


def keep_one_of_equals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of those with the same text."""
    return drop_exact_copies(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of those with nearly the same text."""
    return drop_near_copies(docs)


def keep_untested(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item."""
    return drop_contaminated(docs, read_documents(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality", keep_good),
    ("exact copies", keep_one_of_equals),
    ("near copies", keep_one_of_similar),
    ("test items", keep_untested),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next one reads it."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
