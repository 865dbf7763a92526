"""Spelling variants: words that differ by one letter, and the usual form of each.

Comparing all words with each other grows with the square of the vocabulary,
and the words one edit away from a word number hundreds for each of its
letters in a large alphabet. So every letter is first replaced by one of a few
symbols, chosen by a hash. Words one edit apart are then at most one edit apart
in symbols too, and the few words of symbols within one edit can be written out
in full. They are looked up among the symbol words of the vocabulary, and what
is found is compared letter by letter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.text_blocks import materialize, mix

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORD = "[a-zÀ-ÿ]+"
SYMBOLS = 16
# The bitmap of symbol words has this many bits (8 MB), however many words there are.
BITMAP_BITS = 1 << 26
BUCKET_BITS = 32768
# Words written out at a time: their neighbours then take a few dozen MB.
BLOCK_WORDS = 5_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def text_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per word of each whole text, as ``id_col`` and ``word``.

    A word is a longest run of letters A to Z and U+00C0 to U+00FF; only A to Z
    are lower-cased. Null and empty texts have none.
    """
    text = F.translate(F.col(text_col), UPPER, UPPER.lower())
    return docs.select(F.col(id_col), F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word"))


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places of the words of each length, with the symbols of their letters."""
    sizes = np.array([len(w) for w in words])
    for size in np.unique(sizes[sizes > 0]).tolist():
        at = np.flatnonzero(sizes == size)
        letters = np.frombuffer("".join([words[i] for i in at.tolist()]).encode("utf-32-le", "surrogatepass"), np.uint32)
        yield at, (mix(letters.astype(np.uint64)) % np.uint64(SYMBOLS) + np.uint64(1)).reshape(-1, size)


def _powers(size: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, _BASE)]))


def symbol_keys(words: list[str]) -> np.ndarray:
    """A 64-bit key for the symbols of each word."""
    keys = np.zeros(len(words), np.uint64)
    for at, symbols in _by_length(words):
        keys[at] = (symbols * _powers(symbols.shape[1])[:-1]).sum(axis=1, dtype=np.uint64)
    return mix(keys)


def neighbour_keys(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The keys of all symbol words within one edit of each word, its own
    included, as places of words and arrays with one row of keys for each.

    A key is a sum over the places of a word, so that a changed, missing or
    further symbol changes it by one term and the shift of what follows.
    """
    choices = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    for at, symbols in _by_length(words):
        n, size = symbols.shape
        power = _powers(size)
        before = np.zeros((n, size + 1), np.uint64)
        np.cumsum(symbols * power[:-1], axis=1, out=before[:, 1:])
        after = before[:, -1:] - before
        changed = (before[:, -1:, None] + (choices - symbols[:, :, None]) * power[:-1, None]).reshape(n, -1)
        missing = before[:, :-1] + after[:, 1:] * _INVERSE
        further = ((before + after * _BASE)[:, :, None] + choices * power[:, None]).reshape(n, -1)
        yield at, mix(np.concatenate([changed, missing, further], axis=1))


def _key_bitmap(keyed: DataFrame) -> np.ndarray:
    """One bit for each of ``BITMAP_BITS`` values that the low bits of some key have."""
    low = F.col("key").bitwiseAND(BITMAP_BITS - 1)
    parts = (keyed.groupBy((low / BUCKET_BITS).cast("int").alias("part"))
             .agg(F.bitmap_construct_agg(low % BUCKET_BITS).alias("bits")).collect())
    bitmap = np.zeros((BITMAP_BITS // BUCKET_BITS, BUCKET_BITS // 8), np.uint8)
    for part, bits in parts:
        bitmap[part] = np.frombuffer(bits, np.uint8)
    return bitmap.reshape(-1)


def near_words(counts: DataFrame) -> DataFrame:
    """For each of the distinct words (``word``, ``n``) the number of near words
    ``n_near``, and of these the one with the largest n as ``near`` and
    ``near_n`` (of equals the first in code-point order; null if there is none).
    """
    def add_keys(batches):
        for batch in batches:
            keys = symbol_keys(batch.column("word").to_pylist()).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), *batch.columns], names=["key", "other", "other_n"])

    keyed = materialize(counts.select("word", "n").mapInArrow(add_keys, "key long, other string, other_n long"),
                        "symbol_words")
    bitmap = counts.sparkSession.sparkContext.broadcast(_key_bitmap(keyed))

    def look_up(batches):
        bits, last = bitmap.value, np.uint64(BITMAP_BITS - 1)
        for whole in batches:
            for start in range(0, len(whole), BLOCK_WORDS):
                batch = whole.slice(start, BLOCK_WORDS)
                rows, found = [], []
                for at, keys in neighbour_keys(batch.column("word").to_pylist()):
                    low = keys & last
                    row, column = np.nonzero(bits[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8) & 1)
                    pairs = np.unique(np.stack([at[row], keys[row, column].view(np.int64)]), axis=1)
                    rows.append(pairs[0])
                    found.append(pairs[1])
                if rows:
                    taken = batch.take(pa.array(np.concatenate(rows)))
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), *taken.columns],
                                                     names=["key", "word", "n"])

    pairs = counts.select("word", "n").mapInArrow(look_up, "key long, word string, n long").join(keyed, "key")
    # Every word meets itself, at distance 0, so none is missing here.
    near = F.levenshtein("word", "other", 1) == 1
    best = F.min(F.when(near, F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))))
    return (pairs.groupBy("word", "n").agg(F.count_if(near).alias("n_near"), best.alias("best"))
            .select("word", "n", "n_near", F.col("best.word").alias("near"), (-F.col("best.n")).alias("near_n")))


def spelling_variants(words: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group the spelling variants among words, given one row for each occurrence.

    Words (column ``word``; other columns are left out) count if they have
    ``least_letters`` and occur ``least_count`` times; null words do not. Two
    are near if one inserted, deleted or replaced letter turns one into the
    other. The ``form`` of a word is its near word of the largest n, if that
    is at least ``ratio`` (2 or more) times as frequent, and ``root`` is where
    following the forms ends. Returns ``word``, ``form``, ``root``, ``n``,
    ``n_near`` and ``form_n``; a word without a form has itself as root.
    """
    counts = materialize(words.where(F.char_length("word") >= least_letters).groupBy("word")
                         .agg(F.count("*").alias("n")).where(F.col("n") >= least_count), "words")
    usual = F.col("near_n") >= ratio * F.col("n")
    found = materialize(near_words(counts).select(
        "word", F.when(usual, F.col("near")).alias("form"), "n", "n_near",
        F.when(usual, F.col("near_n")).alias("form_n")), "near_words")
    # n grows by the ratio from form to form, which bounds the steps; each join doubles those taken.
    steps = math.log((found.agg(F.max("n")).first()[0] or 1) / max(least_count, 1) + 1, ratio) + 1
    forms = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return (found.join(forms, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
