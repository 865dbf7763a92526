"""A learned quality score for documents.

Words and character n-grams are hashed to learned vectors. A document is the
average of its vectors, and a softmax layer gives the chance of each label. The
model is trained with numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.text_blocks import read_documents, text_blocks

BUCKETS = 1 << 18
VECTOR_SIZE = 8
CHAR_NGRAMS = (2, 4)
# Labelled documents of each label that the model learns from, at most (about).
TRAIN_ROWS = 2500
EPOCHS, BATCH_ROWS, RATE = 6, 32, 0.5
_PLACES = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def subwords(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and character n-grams of all texts in a row, and
    where each text's begin.

    Case and punctuation are kept. Each text stands between two marks, so that
    an empty one has a few n-grams too. N-grams are counted in bytes.
    """
    raw = [b"\n\x02" + t.encode("utf-8", "replace") + b"\x03\n" for t in texts]
    data = np.frombuffer(b"".join(raw), np.uint8)
    begin = np.concatenate([[0], np.cumsum([len(r) for r in raw])])
    wide = np.concatenate([data, np.zeros(max(CHAR_NGRAMS), np.uint8)]).astype(np.uint32) + np.uint32(1)
    kinds = []
    for n in CHAR_NGRAMS:
        h = np.full(len(data), n, np.uint32)
        for k in range(n):
            h = (h ^ wide[k:k + len(data)]) * _PLACES[k]
        kinds.append(h)
    gap = data <= 32
    starts = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))
    # A word's hash is the sum over its n-grams, put at its first byte, and that of a word pair stands in the gap
    # after it; other places repeat the shortest n-gram. All pairs of equal words share a hash.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(kinds[0], dtype=np.uint64)])
    ends = np.flatnonzero(~gap & np.concatenate([gap[1:], [True]])) + 1
    word = ((sums[ends] - sums[starts]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
    words = kinds[0].copy()
    words[starts] = word
    words[ends] = word ^ np.concatenate([np.ones(1, np.uint32), word[:-1]])
    grams = np.stack([*kinds[1:], words], axis=1)
    grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - 18)
    return grams.ravel(), begin * grams.shape[1]


def train(texts: list[str], labels: np.ndarray, n_labels: int, seed: int = 0) -> np.ndarray:
    """Learn bucket vectors and the output layer by stochastic gradient
    descent, and return their product: each bucket's part in each label's
    score. All zeros without texts."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / VECTOR_SIZE, 1 / VECTOR_SIZE, (BUCKETS, VECTOR_SIZE)).astype(np.float32)
    output = np.zeros((VECTOR_SIZE, n_labels), np.float32)
    rows = []
    for text in texts:
        grams, _ = subwords([text])
        found, counts = np.unique(grams, return_counts=True)
        rows.append((found, (counts / len(grams)).astype(np.float32)))
    steps = EPOCHS * -(-len(rows) // BATCH_ROWS)
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(rows))
        for a in range(0, len(rows), BATCH_ROWS):
            some = order[a:a + BATCH_ROWS]
            grams = np.concatenate([rows[i][0] for i in some])
            share = np.concatenate([rows[i][1] for i in some])
            at = np.cumsum([0] + [len(rows[i][0]) for i in some[:-1]])
            mean = np.add.reduceat(vectors[grams] * share[:, None], at)
            score = mean @ output
            chance = np.exp(score - score.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            chance[np.arange(len(some)), labels[some]] -= 1
            rate = RATE * (1 - step / steps)
            back = np.repeat(chance @ output.T, np.diff(np.append(at, len(grams))), axis=0) * share[:, None]
            output -= rate * mean.T @ chance
            # Vectors move faster than the output layer, because each has a small share in a document.
            np.subtract.at(vectors, grams, rate * 20 * back)
            step += 1
    return vectors @ output


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", rows: int = TRAIN_ROWS) -> np.ndarray:
    """Fit the model on about ``rows`` whole documents of each label, 0 and 1,
    chosen by a hash of the id. Rows without a label count as unlabelled."""
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("_label"))
    sizes = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1 << 40)) / float(1 << 40)
    share = F.when(F.col("_label") == 1, rows / max(sizes.get(1, 0), 1)).otherwise(rows / max(sizes.get(0, 0), 1))
    # At most about 2 * rows ids.
    chosen = F.broadcast(known.where(draw < share))
    sample = sorted((r[0], r[1], r[2] or "") for r in docs.select(id_col, text_col).join(chosen, id_col).select(id_col, "_label", text_col).collect())
    return train([text for _, _, text in sample], np.array([label for _, label, _ in sample], int), 2)


def _scores(texts: list[str], lead: np.ndarray) -> np.ndarray:
    grams, begin = subwords(texts)
    return 1 / (1 + np.exp(-np.add.reduceat(lead[grams], begin[:-1], dtype=np.float64) / np.diff(begin)))


def quality_scores(docs: DataFrame, model: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score``, the chance of label 1, for every document's whole text.

    A null text counts as empty, and an empty text gets the score of the marks
    that all texts have. All scores are 0.5 if the model saw no labels.
    Repeated rows are scored each. Returns the id and ``score``.
    """
    lead = docs.sparkSession.sparkContext.broadcast((model[:, 1] - model[:, 0]).astype(np.float32))
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def score(batches):
        for batch in batches:
            for part, texts in text_blocks(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(_scores(texts, lead.value))], names=["id", "score"])

    return (plain.mapInArrow(score, f"id {dict(plain.dtypes)['id']}, score double").withColumnRenamed("id", id_col))


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from training, to measure the model on."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows whose text scores at least ``threshold``, with all columns.

    Each row is judged by its text alone, so repeated and null ids do not
    matter. See ``quality_scores`` for null and empty texts.
    """
    model = train_quality(docs, labels.where(~held_out()))
    lead = docs.sparkSession.sparkContext.broadcast((model[:, 1] - model[:, 0]).astype(np.float32))

    def keep(batches):
        for batch in batches:
            for part, texts in text_blocks(batch, "text"):
                yield part.filter(pa.array(_scores(texts, lead.value) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document, by a model that learns from two
    thirds of the labels."""
    docs = read_documents(spark, base_dir)
    model = train_quality(docs, read_documents(spark, base_dir, "labels").where(~held_out()))
    return quality_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
