"""Token ids of texts under a word-level byte-pair vocabulary, and back.

The frequent words of the corpus are compiled with their ids into a minimal
acyclic automaton, which tasks map into memory. Words that it does not hold are
merged pair by pair. Both work on all distinct words of a block at once.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import tempfile
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.text_blocks import Numbered, read_documents, text_blocks

VOCABULARY = "word_bpe_49k.json"
LEXICON_WORDS = 50_000
# Words of more bytes are merged one at a time.
LONG_WORD = 400
# A word counts as frequent in a block of texts from this share of its words on.
FREQUENT_SHARE = 2e-5
WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\p{White_Space}\p{L}\p{N}]+"
END = "</w>"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    itself where it is printable, else the next one from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class Vocabulary:
    """Tokens, merge ranks and special tokens of a vocabulary file's content."""

    def __init__(self, content: str):
        model = json.loads(content)
        ids = dict(model["model"]["vocab"])
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        ids |= self.special
        self.tokens = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.tokens[i] = token.encode()
        chars = byte_characters()
        self.first = np.array([ids[c] for c in chars], np.int64)
        self.last = np.array([ids[c + END] for c in chars], np.int64)
        pairs = [(ids[a] << 20 | ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(model["model"]["merges"])]
        self.pairs, self.ranks, self.merged = np.array(sorted(pairs), np.int64).T.copy()
        self.known_pairs: dict[int, tuple[int, int]] = {}  # filled for the first long word
        self._word = regex.compile(WORD)
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def chunks(self, text: str) -> list[str]:
        """The normalised text, cut at white space. A special token is a chunk that begins with a space."""
        parts = self._special.split(text) if self._special and any(s in text for s in self.special) else [text]
        found = []
        for i, part in enumerate(parts):
            if i % 2:
                found.append(" " + part)
                continue
            # Lower case goes by single characters: a final capital sigma is an ordinary one.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            # Python also splits at the four separators U+001C to U+001F, which are symbols here.
            if any(c in plain for c in "\x1c\x1d\x1e\x1f"):
                found += filter(None, regex.split(r"\p{White_Space}+", plain))
            else:
                found += plain.split()
        return found

    def words(self, chunk: str) -> list[str]:
        """The words of a chunk."""
        return [chunk] if chunk[0] == " " else self._word.findall(chunk)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = left << 20 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        known = self.pairs[at] == key
        return np.where(known, self.ranks[at], len(self.pairs)), self.merged[at]

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Ids of each word: its bytes, of which the pair with the lowest rank
        (of equals the first) is merged until no pair has one."""
        out: list = [None] * len(words)
        by_size: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            by_size.setdefault(len(word), []).append(i)
        none = len(self.pairs)
        for size in [n for n in by_size if n > LONG_WORD]:
            for i in by_size.pop(size):
                out[i] = self._merge_long(words[i])
        for size, own in by_size.items():
            rows = np.array(own)
            data = np.frombuffer(b"".join(words[i] for i in own), np.uint8).reshape(-1, size)
            ids = self.first[data]
            ids[:, -1] = self.last[data[:, -1]]
            ranks, made = self._rank(ids[:, :-1], ids[:, 1:])
            while len(rows):
                if ids.shape[1] > 1:
                    at = ranks.argmin(axis=1)
                    line = np.arange(len(rows))
                    ended = ranks[line, at] == none
                else:
                    ended = np.ones(len(rows), bool)
                for i, found in zip(rows[ended].tolist(), ids[ended]):
                    out[i] = found
                if ended.all():
                    break
                go = ~ended
                rows, ids, at, made, ranks = rows[go], ids[go], at[go], made[go], ranks[go]
                line, width = np.arange(len(rows)), ids.shape[1]
                ids[line, at] = made[line, at]
                keep = np.ones(ids.shape, bool)
                keep[line, at + 1] = False
                ids = ids[keep].reshape(len(rows), -1)
                keep = np.ones(ranks.shape, bool)
                keep[line, at] = False
                ranks, made = ranks[keep].reshape(len(rows), -1), made[keep].reshape(len(rows), -1)
                for place, there in ((at - 1, at > 0), (at, at < width - 2)):
                    row, col = line[there], place[there]
                    ranks[row, col], made[row, col] = self._rank(ids[row, col], ids[row, col + 1])
        return out


    def _merge_long(self, word: bytes) -> np.ndarray:
        """The same for one long word, with its pairs in a heap: the time grows little faster than the word."""
        data = np.frombuffer(word, np.uint8)
        ids = self.first[data]
        ids[-1] = self.last[data[-1]]
        ranks, _ = self._rank(ids[:-1], ids[1:])
        heap = [(r, i) for i, r in enumerate(ranks.tolist()) if r < len(self.pairs)]
        heapq.heapify(heap)
        ids, end = ids.tolist(), len(data)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        if not self.known_pairs:
            self.known_pairs.update(zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.merged.tolist())))
        known = self.known_pairs.get
        while heap:
            rank, at = heapq.heappop(heap)
            right = after[at]
            # Pairs of which a side has been merged since are out of date.
            found = known(ids[at] << 20 | ids[right]) if ids[at] >= 0 and right < end else None
            if found is None or found[0] != rank:
                continue
            ids[at], ids[right] = found[1], -1
            after[at] = after[right]
            if after[at] < end:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < end:
                    new = known(ids[left] << 20 | ids[after[left]])
                    if new is not None:
                        heapq.heappush(heap, (new[0], left))
        return np.array([i for i in ids if i >= 0], np.int64)


def compile_lexicon(words: list[bytes], ids: list[np.ndarray]) -> bytes:
    """The minimal acyclic automaton of distinct words, with their ids, as one
    piece of memory.

    Words are added in ascending order, and a state that no later word can
    change is replaced by an equal one if there is any, so that common endings
    are shared. Every edge has the number of words that come before those
    through it; summed along a path, this numbers the words, and the number
    finds the ids. Edges are sorted by state and byte.
    """
    order = sorted(range(len(words)), key=words.__getitem__)
    register: dict[tuple, int] = {}
    states: list[tuple] = []  # (is a word, edges as (byte, state)...)
    path: list[list] = [[False, []]]

    def freeze(depth: int) -> None:
        while len(path) > depth:
            final, edges = path.pop()
            key = (final, tuple(edges))
            if key not in register:
                register[key] = len(states)
                states.append(key)
            if path:
                path[-1][1][-1] = (path[-1][1][-1], register[key])

    before = b""
    for i in order:
        word = words[i]
        same = len(os.path.commonprefix([before, word]))
        freeze(same + 1)
        for byte in word[same:]:
            path[-1][1].append(byte)
            path.append([False, []])
        path[-1][0] = True
        before = word
    freeze(0)
    count = [0] * len(states)
    keys, targets, skips = [], [], []
    for state, (final, edges) in enumerate(states):
        passed = int(final)
        for byte, target in edges:
            keys.append(state << 8 | byte)
            targets.append(target)
            skips.append(passed)
            passed += count[target]
        count[state] = passed
    sizes = [len(ids[i]) for i in order]
    arrays = [np.array(a, np.int64) for a in (
        keys, targets, skips, [final for final, _ in states], np.cumsum([0, *sizes]),
        np.concatenate([ids[i] for i in order]) if order else [])]
    return b"".join([np.array([len(a) for a in arrays], np.int64).tobytes(), *[a.tobytes() for a in arrays]])


class Lexicon:
    """A compiled lexicon, read from a memory-mapped file."""

    def __init__(self, content: bytes):
        with tempfile.TemporaryFile() as file:  # the mapping outlives the file's name
            file.write(content)
            file.flush()
            data = np.asarray(np.memmap(file, np.int64, "r"))
        parts = np.split(data[6:], np.cumsum(data[:6])[:-1])
        self.keys, self.targets, self.skips, self.final, self.begin, self.ids = parts
        self.start = len(self.final) - 1

    def find(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, or -1."""
        number = np.zeros(len(words), np.int64)
        if not len(self.keys):
            return number - 1
        sizes = np.array([len(w) for w in words])
        data = np.frombuffer(b"".join(words), np.uint8)
        begin = np.cumsum(sizes) - sizes
        state = np.full(len(words), self.start)
        alive = np.arange(len(words))
        for step in range(int(sizes.max(initial=0))):
            alive = alive[sizes[alive] > step]
            key = state[alive] << 8 | data[begin[alive] + step]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[at] == key
            state[alive[~known]] = -1
            alive, at = alive[known], at[known]
            number[alive] += self.skips[at]
            state[alive] = self.targets[at]
        return np.where((state >= 0) & (self.final[state] == 1), number, -1)


class Encoder:
    """Turns texts into ids with a vocabulary and a lexicon of frequent words.

    The ids of chunks are kept for the next texts.
    """

    def __init__(self, vocabulary: Vocabulary, lexicon: bytes):
        self.vocabulary = vocabulary
        self.lexicon = Lexicon(lexicon)
        self.known = Numbered()
        self._clear()

    def _clear(self) -> None:
        self.flat, self.begin, self.sizes = np.zeros((3, 0), np.int64)

    def _word_ids(self, words: list[str]) -> list[np.ndarray]:
        raw = [w.encode("utf-8", "replace") for w in words]
        number = self.lexicon.find(raw)
        unseen = np.flatnonzero(number < 0).tolist()
        merged = dict(zip(unseen, self.vocabulary.merge([raw[i] for i in unseen])))
        begin, ids = self.lexicon.begin, self.lexicon.ids
        return [merged[i] if n < 0 else ids[begin[n]:begin[n + 1]] for i, n in enumerate(number.tolist())]

    def _learn(self, chunks: list[str]) -> None:
        """Encode new chunks by way of their distinct words."""
        words: dict[str, int] = {}
        chunk_words = [[words.setdefault(w, len(words)) for w in self.vocabulary.words(c)] for c in chunks]
        ids = self._word_ids(list(words))
        for token, i in self.vocabulary.special.items():
            if " " + token in words:
                ids[words[" " + token]] = np.array([i])
        sizes = np.array([sum(len(ids[w]) for w in own) for own in chunk_words], np.int64)
        self.begin = np.concatenate([self.begin, len(self.flat) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.flat = np.concatenate([self.flat, *[ids[w] for own in chunk_words for w in own]])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if self.known.clear_if_full():
            self._clear()
        text_places = [self.known.numbers(self.vocabulary.chunks(t)) for t in texts]
        if len(self.known) > len(self.sizes):
            self._learn(self.known.since(len(self.sizes)))
        out = []
        for at in text_places:
            n = self.sizes[at]
            ends = np.cumsum(n)
            out.append(self.flat[np.arange(n.sum()) + np.repeat(self.begin[at] - (ends - n), n)].astype("<u4"))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of the ids, joined by spaces. The vocabulary has no rule
        to join them otherwise: word ends stay marked."""
        return b" ".join(map(self.vocabulary.tokens.__getitem__, ids.tolist())).decode()


def frequent_words(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", size: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words over all documents, ``size`` at most.

    Every word of every text is counted, with the punctuation that it is
    written with. Of each block of texts only those that are frequent there are
    reported, so rare ones never leave their task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        for batch in batches:
            for _, texts in text_blocks(batch, text_col):
                chunks, words = Counter(), Counter()
                for text in texts:
                    chunks.update(shared.value.chunks(text))
                least = max(2, FREQUENT_SHARE * chunks.total())
                for chunk, n in chunks.items():
                    if n >= least and chunk[0] != " ":
                        for word in shared.value.words(chunk):
                            words[word] += n
                yield pa.RecordBatch.from_arrays([pa.array(list(words), pa.string()),
                                                  pa.array(list(words.values()), pa.int64())], names=["word", "n"])

    counts = docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(size).collect()]


def encode_texts(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text",
                 with_digests: bool = False) -> DataFrame:
    """Token ids of every whole text.

    A null text counts as empty and has no ids; the strings of special tokens
    in a text become these tokens. Repeated rows are encoded each. Returns the
    id, ``n_tokens`` and ``token_ids``, or with ``with_digests`` instead of the
    ids their ``ids_sha256`` (as little-endian 32-bit integers) and the
    ``decoded_sha256`` of the text that they decode to.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = Vocabulary(file.read())
    context = docs.sparkSession.sparkContext
    words = [w.encode("utf-8", "replace") for w in frequent_words(docs, vocabulary, text_col)]
    lexicon = context.broadcast(compile_lexicon(words, vocabulary.merge(words)))
    shared = context.broadcast(vocabulary)
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def encode(batches):
        encoder = Encoder(shared.value, lexicon.value)
        for batch in batches:
            for part, texts in text_blocks(batch, "text"):
                ids = encoder.encode(texts)
                sizes = pa.array([len(i) for i in ids], pa.int64())
                if with_digests:
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id"), sizes, pa.array([hashlib.sha256(i.tobytes()).hexdigest() for i in ids]),
                         pa.array([hashlib.sha256(encoder.decode(i).encode()).hexdigest() for i in ids])],
                        names=["id", "n_tokens", "ids_sha256", "decoded_sha256"])
                else:
                    ends = np.cumsum([0, *[len(i) for i in ids]]).astype(np.int32)
                    flat = pa.array(np.concatenate(ids).astype(np.int32))
                    yield pa.RecordBatch.from_arrays([part.column("id"), sizes, pa.ListArray.from_arrays(ends, flat)],
                                                     names=["id", "n_tokens", "token_ids"])

    rest = "ids_sha256 string, decoded_sha256 string" if with_digests else "token_ids array<int>"
    found = plain.mapInArrow(encode, f"id {dict(plain.dtypes)['id']}, n_tokens long, {rest}")
    return found.withColumnRenamed("id", id_col)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length and digests of every document's ids and decoded text."""
    return encode_texts(read_documents(spark, base_dir), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY),
                        with_digests=True)
