"""Shared parts of the text operators: bounded blocks of texts, hashes of
their words and shingles, and intermediate tables in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.session import job_folder
from clickscope.sources.tables import table_path

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 20
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Bytes of a word: ASCII letters and digits, and every byte of a longer UTF-8 character.
_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_BASE = 0x9E3779B97F4A7C15
_PLACES = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                    0x8EBC6AF09C88C6E3, 0x589965CC75374CC3, 0x1D8E4E27C47D124F,
                    0xEB44ACCAB455D165, 0x9C6E6877736C46E3], np.uint64)


def read_documents(spark: SparkSession, base_dir: str, name: str = "documents") -> DataFrame:
    """A text table of a folder, with the columns that it was written with."""
    return spark.read.parquet(table_path(base_dir, name))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a new folder under the shared output
    folder and read it back: later steps neither recompute it nor depend on
    the executors that made it. Shuffled data behind it is removed once it is
    written."""
    spark = df.sparkSession
    path = job_folder(spark, f"llm/{name}", fresh=True)
    before = spark.conf.get(CLEANUP_CONF, "false")
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP_CONF, before)
    return spark.read.schema(df.schema).parquet(path)


def keep_rows(docs: DataFrame, key: Column, extra: DataFrame, repeated: DataFrame) -> DataFrame:
    """The rows whose key is not in ``extra``, and only one of those that share
    a key in ``repeated``. Both tables have the column ``key``; columns of
    ``docs`` may have any names."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key")).join(extra, "key", "left_anti")
    if not repeated.isEmpty():
        rows = (rows.join(repeated, "key", "left_anti")
                .union(rows.join(repeated, "key", "left_semi").dropDuplicates(["key"])))
    return rows.select("row.*")


def text_blocks(batch: pa.RecordBatch, column: str,
                block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Consecutive slices of a batch with their texts (null: empty), each of
    about ``block_bytes`` or of one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes, dtype=np.int64) // block_bytes
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            part = batch.slice(a, b - a)
            yield part, [t or "" for t in part.column(column).to_pylist()]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``_BASE ** i`` and its inverse modulo 2**64, for i below n."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        both.append(np.multiply.accumulate(p))
    return both[0], both[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of all texts in a row, and where each
    text's words begin (one more entry than texts).

    A word is a run of letters and digits; every non-ASCII character counts
    as a letter.
    """
    raw = [t.lower().encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(_WORD_BYTE[data], prepend=False))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << max(21, int(len(data)).bit_length()))
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum((data + np.uint64(1)) * up[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    bounds = np.concatenate([[0], np.cumsum([len(r) + 1 for r in raw], dtype=np.int64)])
    return hashes, np.searchsorted(starts, bounds)


def shingles(texts: list[str], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word shingles of all texts in a row, in text order, and
    where each text's shingles begin.

    A text with fewer words than ``size`` has one shingle of all its words,
    and a text without words has none.
    """
    words, at = word_hashes(texts)
    n = np.diff(at)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    begin = np.concatenate([[0], np.cumsum(count)])
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    full = np.zeros(len(words), np.uint64)
    for k in range(size):
        full += padded[k:k + len(words)] * _PLACES[k]
    out = full[np.arange(begin[-1]) + np.repeat(at[:-1] - begin[:-1], count)]
    short = np.flatnonzero((n > 0) & (n < size))
    if len(short):
        some = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            some += np.where(k < n[short], padded[np.minimum(at[short] + k, len(words))] * _PLACES[k], np.uint64(0))
        out[begin[short]] = some
    return mix(out), begin


def shingle_counts(texts: list[str], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text in ascending order, how often the
    text has each, and where each text's shingles begin."""
    hashes, begin = shingles(texts, size)
    for a, b in zip(begin[:-1].tolist(), begin[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[begin[:-1][begin[:-1] < len(hashes)]] = True
    first = np.flatnonzero(new)
    return hashes[first], np.diff(first, append=len(hashes)), np.searchsorted(first, begin)


class Numbered:
    """Numbers for distinct strings, in order of appearance, so that a task
    works on each string once. It is cleared at ``limit`` strings."""

    def __init__(self, limit: int = 500_000):
        self.limit = limit
        self.places: dict[str, int] = {}

    def __len__(self) -> int:
        return len(self.places)

    def clear_if_full(self) -> bool:
        if len(self.places) > self.limit:
            self.places.clear()
            return True
        return False

    def numbers(self, strings: list[str]) -> np.ndarray:
        found = list(map(self.places.get, strings))
        if None in found:
            found = [self.places.setdefault(s, len(self.places)) for s in strings]
        return np.array(found, np.int64)

    def since(self, start: int) -> list[str]:
        """The strings from a number on."""
        return list(islice(self.places, start, None))
