"""Documents with the same text, found by sorting the texts.

The texts are dealt to range partitions by sampled splitters and sorted there,
on disk if need be. A splitter is the beginning of a text and a hash of it, so
the sample stays small however long texts are. Equal texts then lie side by side, and each is compared in
full with its neighbour. A text so frequent that it would fill a partition is
first split into several runs, whose winners are merged afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.llm.text_blocks import keep_rows, materialize, read_documents

# Deleted before texts are compared: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
RUNS_PER_PARTITION = 4
SPLITTER_CHARS = 32


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row, the document that stays of those with the same text.

    Texts are the same if they are identical without white space; null counts
    as empty, and all empty texts are copies of each other. The longest
    original text stays, of equally long ones the one with the smallest id
    (null ids last). Rows that repeat both the id and the text of the one that
    stays are all marked as kept. Other columns are ignored. Returns the id,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, the hash of the
    text without white space.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.length(text).alias("chars"),
                       F.translate(text, WHITE_SPACE, "").alias("body")).withColumn("hash", F.xxhash64("body"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    run_rows = docs.count() // (RUNS_PER_PARTITION * partitions) + 1
    # At most RUNS_PER_PARTITION texts a partition have more rows than run_rows, so this table stays small.
    frequent = (rows.groupBy("hash").count().where(F.col("count") > run_rows)
                .select("hash", F.ceil(F.col("count") / run_rows).alias("runs")))
    dealt = (rows.join(F.broadcast(frequent), "hash", "left")
             .withColumn("run", F.when(F.col("runs") > 1, F.pmod(F.xxhash64("id"), F.col("runs"))).otherwise(F.lit(0)))
             .withColumn("head", F.substring("body", 1, SPLITTER_CHARS))
             .repartitionByRange("head", "hash", "run"))
    equal = (Window.partitionBy("head", "hash", "body", "run").orderBy(F.desc("chars"), F.asc_nulls_last("id"))
             .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    found = materialize(dealt.select(
        "id", "run", (F.col("runs") > 1).alias("split"),
        F.first("id").over(equal).alias("first_id"), F.first("chars").over(equal).alias("first_chars"),
        F.count(F.lit(1)).over(equal).alias("run_size"), F.sha2("body", 256).alias("text_sha256")), "exact_copies")
    winners = (found.where("split").groupBy("text_sha256", "run")
               .agg(F.first("first_id").alias("id"), F.first("first_chars").alias("chars"),
                    F.first("run_size").alias("n"))
               .groupBy("text_sha256")
               .agg(F.min(F.struct(-F.col("chars"), F.col("id").isNull(), F.col("id").alias("id"))).alias("best"),
                    F.sum("n").alias("all")))
    keep = F.when(F.col("all").isNull(), F.col("first_id")).otherwise(F.col("best.id"))
    return (found.join(F.broadcast(winners), "text_sha256", "left")
            .select(F.col("id").alias(id_col), keep.alias("keep_id"),
                    F.coalesce("all", "run_size").alias("group_size"),
                    F.col("id").eqNullSafe(keep).alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of those with the same text, with all columns.

    See ``exact_copies`` for which one stays. An id with several texts counts
    for each of them, null ids are ids like others, and of rows that repeat
    both the id and the text any one stays.
    """
    found = exact_copies(docs, id_col, text_col).select(F.struct(F.col(id_col).alias("id"), "text_sha256").alias("key"), "kept")
    repeated = found.where("kept").groupBy("key").count().where("count > 1").select("key")
    body = F.translate(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, "")
    key = F.struct(F.col(id_col).alias("id"), F.sha2(body, 256).alias("text_sha256"))
    return keep_rows(docs, key, found.where("NOT kept").select("key"), repeated)


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the one that stays of its exact copies."""
    return exact_copies(read_documents(spark, base_dir))


DOCUMENT_COPIES_SQL = r"""
WITH d AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
    FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept,
       sha256(body) AS text_sha256
FROM d
WINDOW w AS (PARTITION BY body ORDER BY chars DESC, doc_id)
"""
