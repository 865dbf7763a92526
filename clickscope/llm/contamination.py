"""Test items inside documents, found by size-partitioned MinHash search.

A short item shares few of a long document's shingles, so MinHash of the whole
document would miss it. Items are therefore partitioned by size, and for each
size class a document is searched in overlapping windows of a few item lengths.
An item that shares a minimum with a window is a candidate, and an exact count
of its shingles in the document decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from clickscope.llm.text_blocks import keep_rows, mix, materialize, read_documents, shingle_counts, shingles, text_blocks

CONTAINMENT = 0.8
HASHES = 32
# Items are searched in groups of about so many shingles; each group is sent to all executors (8 bytes a shingle).
GROUP_SHINGLES = 2_000_000
_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


class ItemIndex:
    """MinHash values of a group of items, by size class.

    Class c holds the items with 2**c to 2**(c+1) - 1 distinct shingles.
    """

    def __init__(self, ids: list, texts: list[str]):
        hashes, _, begin = shingle_counts(texts)
        self.ids = ids
        self.shingles = [hashes[a:b] for a, b in zip(begin, begin[1:])]
        self.classes = {}
        sized = [(int(len(s)).bit_length() - 1, i) for i, s in enumerate(self.shingles) if len(s)]
        for c in sorted({c for c, _ in sized}):
            items = np.array([i for k, i in sized if k == c])
            minima = np.array([[(self.shingles[i] * f).min() for i in items] for f in _FACTORS])
            order = np.argsort(minima, axis=1, kind="stable")
            self.classes[c] = (items[order], np.take_along_axis(minima, order, axis=1))

    def candidates(self, hashes: np.ndarray, begin: np.ndarray) -> Iterator[tuple[int, int]]:
        """(text, item) pairs that share a minimum in some window, once each."""
        filled = np.flatnonzero(np.diff(begin))
        if not len(filled):
            return
        found = []
        for c, (items, minima) in self.classes.items():
            stride = 2 << c
            pieces = -(-np.diff(begin)[filled] // stride)
            text = np.repeat(filled, pieces)
            ahead = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            starts = begin[text] + ahead * stride
            last = np.append(text[1:] != text[:-1], True)
            for k, factor in enumerate(_FACTORS):
                low = np.minimum.reduceat(hashes * factor, starts)
                window = np.where(last, low, np.minimum(low, np.append(low[1:], low[-1])))
                at = np.searchsorted(minima[k], window)
                hit = np.flatnonzero(minima[k][np.minimum(at, len(items[k]) - 1)] == window)
                for w in hit.tolist():
                    for j in range(at[w], len(items[k])):
                        if minima[k][j] != window[w]:
                            break
                        found.append((int(text[w]), int(items[k][j])))
        yield from sorted(set(found))


def _search(docs: DataFrame, index, item_type, threshold: float) -> DataFrame:
    kind = dict(docs.dtypes)["id"]
    arrow_type = to_arrow_type(item_type)

    def search(batches):
        items = index.value
        for batch in batches:
            for part, texts in text_blocks(batch, "text"):
                hashes, begin = shingles(texts)
                rows = []
                for text, item in items.candidates(hashes, begin):
                    wanted = items.shingles[item]
                    shared = int(np.isin(wanted, hashes[begin[text]:begin[text + 1]]).sum())
                    if shared >= threshold * len(wanted):
                        rows.append((text, items.ids[item], shared, len(wanted)))
                if rows:
                    row, ids, shared, size = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id").take(pa.array(row)), pa.array(ids, arrow_type), pa.array(shared, pa.int32()),
                         pa.array(size, pa.int32())], names=["id", "item", "shared", "size"])

    return docs.mapInArrow(search, f"id {kind}, item {item_type.simpleString()}, shared int, size int")


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", threshold: float = CONTAINMENT) -> DataFrame:
    """Documents that hold at least ``threshold`` of an item's word shingles.

    Returns one row for each document and item that it holds: both ids, the
    number of ``shared`` and of all ``item_shingles``, and ``containment``.
    Shingles have five words. An item of fewer words has one shingle, which
    only a document with exactly these words has. Null and empty texts hold
    nothing and are held by nothing. Repeated rows on either side give one row.
    The items may be any number: they are read once and searched in groups.
    """
    spark = docs.sparkSession
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    asked = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text IS NOT NULL")
    item_type = asked.schema["item"].dataType
    parts, ids, texts, room = [], [], [], GROUP_SHINGLES

    def search_group():
        index = spark.sparkContext.broadcast(ItemIndex(ids, texts))
        parts.append(_search(plain, index, item_type, threshold))

    for row in asked.toLocalIterator():
        if room <= 0:
            search_group()
            parts[-1] = materialize(parts[-1], "contamination")
            ids, texts, room = [], [], GROUP_SHINGLES
        ids.append(row["item"])
        texts.append(row["text"])
        room -= len(row["text"].split())
    search_group()
    found = parts[0]
    for more in parts[1:]:
        found = found.union(more)
    return found.distinct().select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "shared", F.col("size").alias("item_shingles"),
        (F.col("shared") / F.col("size")).alias("containment"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows whose text holds none of the items, with all columns.

    Ids do not matter: repeated rows and null ids are judged by their text, and
    rows with a null or empty text stay.
    """
    key = F.sha2(F.col(text_col), 256)
    held = contained_items(docs.select(key.alias("key"), F.col(text_col).alias("text")), items, "key", "text")
    return keep_rows(docs, key, held.select("key").distinct(), held.select("key").limit(0))


def benchmark_items_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The benchmark items that documents hold, over all documents."""
    return contained_items(read_documents(spark, base_dir), read_documents(spark, base_dir, "benchmark"))
