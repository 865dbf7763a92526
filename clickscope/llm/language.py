"""Language of documents and of their words.

A linear-chain conditional random field labels the words of a text that may
switch languages. A word's features are the word itself and its n-grams, of
which those at its ends are its prefixes and suffixes; learned transitions say
how likely the language changes from one word to the next. Forward-backward
gives each word's chance of each language.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.text_blocks import Numbered, read_documents, text_blocks

BUCKETS = 1 << 17
NGRAMS = (2, 3, 4)
# Documents of each language that the model learns from, at most (about).
TRAIN_ROWS = 250
SEQUENCE_WORDS, RUN_WORDS, BATCH, EPOCHS, RATE = 50, 12, 32, 3, 0.3
UNKNOWN = "und"
_NO_LETTERS = re.compile(r"[\W\d_]+")


def word_features(words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature the buckets of all words in a row, and where
    each word's begin: the n-grams in bytes, with marks at both ends, and last
    the whole word."""
    raw = [b"\x02" + w.encode("utf-8", "replace") + b"\x03\x03" for w in words]
    sizes = np.array([len(r) for r in raw], np.int64)
    begin = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(raw), np.uint8).astype(np.uint32)
    kinds = []
    rolling = np.zeros(len(data), np.uint32)
    for n in range(1, max(NGRAMS) + 1):
        rolling[:len(data) - n + 1] = rolling[:len(data) - n + 1] * np.uint32(0x01000193) + data[n - 1:] + np.uint32(n)
        if n in NGRAMS:
            count = sizes - n + 1
            first = np.cumsum(count) - count
            kinds.append((rolling[np.arange(count.sum()) + np.repeat(begin - first, count)], first))
    places = np.arange(len(data)) - np.repeat(begin, sizes)
    whole = np.add.reduceat((data + np.uint32(7)) * (places.astype(np.uint32) * np.uint32(0x9E3779B1) + np.uint32(1)), begin,
                            dtype=np.uint32)
    kinds.append((whole, np.arange(len(words))))
    return [((h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(15), at) for h, at in kinds]


class LanguageModel:
    """Feature weights and transitions of the languages that it has learned."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.weights = np.zeros((BUCKETS, len(languages)), np.float32)
        self.moves = np.zeros((len(languages), len(languages)))

    def emissions(self, words: list[str]) -> np.ndarray:
        """Score of each language for each word. Words without a letter say nothing."""
        out = np.zeros((len(words), len(self.languages)))
        plain = [_NO_LETTERS.sub("", w) for w in words]
        some = np.flatnonzero([bool(w) for w in plain])
        if len(some):
            for buckets, at in word_features([plain[i] for i in some]):
                out[some] += np.add.reduceat(self.weights[buckets], at)
        return out

    def passes(self, scores: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's own, forward and backward weights of each language,
        scaled by word. ``begin`` has where each text's words begin, and the end."""
        local = np.exp(scores - scores.max(axis=1, keepdims=True))
        moves = np.exp(self.moves - self.moves.max())
        sizes = np.diff(begin)
        order = np.argsort(-sizes, kind="stable")
        first, sizes = begin[:-1][order], sizes[order]
        forward, backward = np.empty_like(local), np.ones_like(local)
        active = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), "left")
        before = None
        for step, n in enumerate(active.tolist()):
            at = first[:n] + step
            now = local[at] if before is None else (before[:n] @ moves) * local[at]
            now /= now.sum(axis=1, keepdims=True)
            forward[at] = before = now
        for step in range(len(active) - 2, -1, -1):
            at = first[:active[step + 1]] + step
            now = (backward[at + 1] * local[at + 1]) @ moves.T
            backward[at] = now / now.sum(axis=1, keepdims=True)
        return local, forward, backward

    def chances(self, scores: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Each word's chance of each language."""
        _, forward, backward = self.passes(scores, begin)
        both = forward * backward
        return both / both.sum(axis=1, keepdims=True)


def train(texts: list[str], languages: list[str], seed: int = 0) -> LanguageModel:
    """Fit the field by stochastic gradient ascent on texts of known language.

    The texts are cut into short runs of words, which are shuffled and joined
    again, so that the model sees every text whole and learns from sequences
    that switch languages.
    """
    rng = np.random.default_rng(seed)
    model = LanguageModel(sorted(set(languages)))
    known, runs = Numbered(1 << 60), []
    for text, language in zip(texts, languages):
        words = [w for w in (_NO_LETTERS.sub("", c) for c in text.lower().split()) if w]
        numbers = known.numbers(words)
        cuts = np.cumsum(rng.geometric(1 / RUN_WORDS, len(words) // RUN_WORDS + 1))
        label = model.languages.index(language)
        runs += [(r, label) for r in np.split(numbers, cuts[cuts < len(words)]) if len(r)]
    if not runs:
        return model
    order = rng.permutation(len(runs))
    words = np.concatenate([runs[i][0] for i in order])
    labels = np.repeat([runs[i][1] for i in order], [len(runs[i][0]) for i in order])
    kinds = [(buckets, np.append(at, len(buckets))) for buckets, at in word_features(known.since(0))]
    size = SEQUENCE_WORDS * BATCH
    starts = np.arange(0, len(words), size)
    for epoch in range(EPOCHS):
        for a in rng.permutation(starts):
            own, truth = words[a:a + size], labels[a:a + size]
            begin = np.append(np.arange(0, len(own), SEQUENCE_WORDS), len(own))
            features, scores = [], np.zeros((len(own), len(model.languages)))
            for buckets, at in kinds:
                n = at[own + 1] - at[own]
                first = np.cumsum(n) - n
                some = buckets[np.arange(n.sum()) + np.repeat(at[own] - first, n)]
                features.append((some, n))
                scores += np.add.reduceat(model.weights[some], first)
            local, forward, backward = model.passes(scores, begin)
            miss = -forward * backward
            miss /= -miss.sum(axis=1, keepdims=True)
            miss[np.arange(len(own)), truth] += 1
            rate = RATE / (1 + epoch)
            inner = np.ones(len(own) - 1, bool)
            inner[begin[1:-1] - 1] = False
            after = (local * backward)[1:][inner]
            pairs = forward[:-1][inner][:, :, None] * np.exp(model.moves) * after[:, None, :]
            moved = (pairs / np.maximum(pairs.sum(axis=(1, 2), keepdims=True), 1e-30)).sum(axis=0)
            seen = np.zeros_like(moved)
            np.add.at(seen, (truth[:-1][inner], truth[1:][inner]), 1)
            model.moves += rate * (seen - moved) / max(inner.sum(), 1)
            for some, n in features:
                np.add.at(model.weights, some, (rate * 0.1 * np.repeat(miss, n, axis=0)).astype(np.float32))
    return model


def train_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    rows: int = TRAIN_ROWS) -> LanguageModel:
    """Fit a model on about ``rows`` whole documents of each language, chosen
    by a hash of the id. Documents without a language are left out."""
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = known.groupBy(lang_col).count().collect()
    if not sizes:
        return LanguageModel([])
    share = F.coalesce(*[F.when(F.col(lang_col) == r[0], F.lit(rows / r[1])) for r in sizes])
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1 << 40)) / float(1 << 40)
    sample = sorted((tuple(r) for r in known.where(draw < share).select(id_col, lang_col, text_col).collect()),
                    key=lambda r: (str(r[0]), r[2]))
    return train([text for _, _, text in sample], [language for _, language, _ in sample])


def detect_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text, and the languages of its words.

    Returns the id, ``lang_pred``, the language with the largest share of the
    words; ``score``, this share; and ``shares``, that of every language. Null
    texts and texts without a letter have the language ``und``, the score 0 and
    null shares, and so has every text if the model knows no language. Repeated
    rows are labelled each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def detect(batches):
        model, known = shared.value, Numbered()
        names = [*model.languages, UNKNOWN]
        scores = np.zeros((0, len(model.languages)))
        for batch in batches:
            for part, texts in text_blocks(batch, "text"):
                if known.clear_if_full():
                    scores = scores[:0]
                words = [known.numbers(t.lower().split()) for t in texts]
                lettered = np.array([any(map(str.isalpha, t)) for t in texts], bool)
                best, share = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
                shares: list = [None] * len(texts)
                if lettered.any() and model.languages:
                    scores = np.concatenate([scores, model.emissions(known.since(len(scores)))])
                    some = np.flatnonzero(lettered)
                    begin = np.concatenate([[0], np.cumsum([len(words[i]) for i in some])])
                    chances = model.chances(scores[np.concatenate([words[i] for i in some])], begin)
                    mean = np.add.reduceat(chances, begin[:-1]) / np.diff(begin)[:, None]
                    best[some], share[some] = mean.argmax(axis=1), mean.max(axis=1)
                    for i, row in zip(some.tolist(), mean.tolist()):
                        shares[i] = list(zip(model.languages, row))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(names).take(pa.array(best)), pa.array(np.minimum(share, 1)),
                     pa.array(shares, pa.map_(pa.string(), pa.float64()))], names=["id", "lang_pred", "score", "shares"])

    kind = dict(plain.dtypes)["id"]
    found = plain.mapInArrow(detect, f"id {kind}, lang_pred string, score double, shares map<string,double>")
    return found.withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from training, to measure the model on."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, by a model that learns from four fifths
    of them."""
    docs = read_documents(spark, base_dir)
    found = detect_languages(docs, train_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "shares")
