"""Passages that repeat across documents.

Texts are cut into sentences, and line ends cut too. Equal sentences have equal
digests, which are grouped over all documents, and the earliest ranked
occurrence stays. Neighbouring repeats are joined to passages, so that a
passage is found inside a line as well as over several lines.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.llm.text_blocks import materialize, read_documents, text_blocks

MIN_WORDS = 20
# A shorter sentence is equal by chance too often to tell anything alone.
SENTENCE_WORDS = 8
RUNS_PER_PARTITION = 4
_END = re.compile(r"[.!?]+\s+|[。！？]+\s*|\s*\n\s*|\Z")


def sentences(text: str) -> list[tuple[int, int, int, bytes]]:
    """Start, end, number of words and digest of each sentence.

    Sentences are equal if they are identical in lower case with single spaces.
    The digest of one with fewer than ``SENTENCE_WORDS`` words covers what
    stands before it too, back to the last longer one.
    """
    out, at, before = [], 0, b""
    for end in _END.finditer(text):
        piece = text[at:end.end()]
        words = piece.lower().split()
        if words:
            plain = " ".join(words).encode("utf-8", "replace")
            before = hashlib.blake2b(plain if len(words) >= SENTENCE_WORDS else before + plain, digest_size=16).digest()
            out.append((at + len(piece) - len(piece.lstrip()), at + len(piece.rstrip()), len(words), before))
        at = end.end()
    return out


def _sentences(docs: DataFrame) -> DataFrame:
    """A row for every sentence of the documents, numbered within its text."""
    def cut(batches):
        for batch in batches:
            for part, texts in text_blocks(batch, "text"):
                found = [(i, k, *s) for i, text in enumerate(texts) for k, s in enumerate(sentences(text))]
                if found:
                    of, at, start, end, words, digest = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [*part.select(["row", "id", "rank"]).take(pa.array(of)).columns,
                         *[pa.array(c, pa.int32()) for c in (at, start, end, words)], pa.array(digest, pa.binary())],
                        names=["row", "id", "rank", "at", "start", "end", "words", "digest"])

    kinds = dict(docs.dtypes)
    return docs.mapInArrow(cut, f"row long, id {kinds['id']}, rank {kinds['rank']}, at int, start int, end int, words int, "
                                "digest binary")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rank_col: str | None = None,
                      min_words: int = MIN_WORDS) -> DataFrame:
    """Every occurrence of a repeated passage but the earliest.

    A passage is a run of sentences, ``min_words`` words or more in all, each
    of which stands in an earlier place too; see ``sentences`` for when they are
    equal. The earliest place is the one with the smallest ``rank_col`` (the id
    if none is given), then the smallest id, then the first in its document;
    nulls come first. Words of a sentence that is repeated only in part stay.
    Null and empty texts have no passages, and a row that repeats an id and a
    text has those of the first one. Returns the id, ``start`` and ``end`` (code
    points in the original text) and ``words`` of the passage to remove, and
    ``keep_id``, ``keep_start`` and ``keep_end`` of the one that stays. A passage
    whose sentences stay in different places gives a row for each of these.
    """
    plain = docs.select(F.col(id_col).alias("id"), F.col(rank_col or id_col).alias("rank"), F.col(text_col).alias("text"))
    found = materialize(_sentences(plain.withColumn("row", F.xxhash64("id", "rank", "text"))), "sentences")
    repeated = materialize(
        found.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("rank", "id", "start", "end", "at", "row")).alias("first"))
        .where("n > 1"), "repeated_sentences")
    # Sentences with more rows than a task should get are few; they are sent to the rows instead.
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    most = (repeated.agg(F.sum("n")).first()[0] or 0) // (RUNS_PER_PARTITION * partitions) + 1
    frequent = F.broadcast(repeated.where(F.col("n") > most))
    copies = (found.join(frequent, "digest")
              .union(found.join(frequent.select("digest"), "digest", "left_anti").join(repeated.where(F.col("n") <= most), "digest"))
              .where(~((F.col("row") == F.col("first.row")) & (F.col("at") == F.col("first.at"))))
              .select("row", "id", "at", "start", "end", "words", "first", (F.col("at") - F.col("first.at")).alias("moved"))
              .dropDuplicates(["row", "at"]))
    text = Window.partitionBy("row")
    place = Window.partitionBy("row", "first.row", "moved").orderBy("at")
    return (copies.withColumn("passage", F.col("at") - F.row_number().over(text.orderBy("at")))
            .withColumn("all_words", F.sum("words").over(Window.partitionBy("row", "passage")))
            .where(F.col("all_words") >= min_words)
            .withColumn("piece", F.col("at") - F.row_number().over(place))
            .groupBy("row", "id", "first.row", "first.id", "moved", "piece")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"),
                 F.min("first.start").alias("keep_start"), F.max("first.end").alias("keep_end"))
            .toDF("row", id_col, "first_row", "keep_id", "moved", "piece", "start", "end", "words", "keep_start", "keep_end")
            .select(id_col, "start", "end", "words", "keep_id", "keep_start", "keep_end"))


def remove_passages(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the given passages.

    ``spans`` has the id, ``start`` and ``end`` of what goes. A new column
    ``kept_spans`` lists, in order, the start and end in the original text of
    each piece that the new text is made of; it is null where nothing went.
    """
    cuts = spans.groupBy(F.col(id_col).alias("_id")).agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_cuts"))
    ends = F.concat(F.transform("_cuts", lambda c: c["start"]), F.array(F.length(text_col)))
    starts = F.concat(F.array(F.lit(0)), F.transform("_cuts", lambda c: c["end"]))
    pieces = F.filter(F.arrays_zip(starts.alias("start"), ends.alias("end")), lambda p: p["start"] < p["end"])
    text = F.array_join(F.transform("kept_spans", lambda p: F.substring(F.col(text_col), p["start"] + 1, p["end"] - p["start"])), "")
    joined = docs.join(cuts, F.col(id_col) == F.col("_id"), "left")
    return (joined.withColumn("kept_spans", F.when(F.col("_cuts").isNotNull(), pieces))
            .withColumn(text_col, F.when(F.col("kept_spans").isNull(), F.col(text_col)).otherwise(text))
            .select(*docs.columns, "kept_spans"))


def repeated_document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The repeated passages of all documents, with the occurrence that stays."""
    return repeated_passages(read_documents(spark, base_dir))
