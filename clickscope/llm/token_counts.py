"""Tokens per field or line of a document.

A document is encoded once, as a whole, because cutting it first would change
its tokens. Each token's span of characters is then joined with the spans of
the sections, and a token that crosses a boundary goes to the section that has
most of its characters, of equals to the first.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.text_blocks import read_documents, text_blocks

# The split pattern that the vocabulary was made with.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
VOCABULARY = "byte_bpe_50k.tiktoken"
# White space of at least this many characters in a row; U+001C to U+001F are no white space here.
LONG_BLANK = 10_000
BLANKS = re.compile(r"[^\S\x1c-\x1f]{%d,}" % LONG_BLANK)


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class TokenEncoder:
    """Token ids of whole texts.

    The split pattern looks ahead from every white space, too deep for very
    long runs of it. Such a run is cut out and encoded as the one piece that
    the pattern makes of it: all but its last character, or all of it at the
    end of the text."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        self.split = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if len(text) < LONG_BLANK:
            return self.split.encode_ordinary(text)
        ids, at = [], 0
        for run in BLANKS.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self.split.encode_ordinary(text[at:run.start()]) + self.whole.encode_ordinary(text[run.start():end])
            at = end
        return ids + self.split.encode_ordinary(text[at:])


def attribute_tokens(data: bytes, token_bytes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and how many of them cross its boundaries.

    ``token_bytes`` has the length of each token in ``data``, and ``starts``
    the character at which each section begins, the first one 0.
    """
    raw = np.frombuffer(data, np.uint8)
    char = np.cumsum((raw & 0xC0) != 0x80) - 1
    after = np.cumsum(token_bytes)
    first, last = char[after - token_bytes], char[after - 1]
    owner = np.searchsorted(starts, first, "right") - 1
    end = np.searchsorted(starts, last, "right") - 1
    crossing = np.flatnonzero(owner != end)
    crossed = np.zeros(len(starts), np.int64)
    for t in crossing.tolist():
        bounds = np.concatenate([[first[t]], starts[owner[t] + 1:end[t] + 1], [last[t] + 1]])
        owner[t] += int(np.argmax(np.diff(bounds)))
        crossed[owner[t]] += 1
    return np.bincount(owner, minlength=len(starts)), crossed


def token_counts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", fields: tuple[str, ...] = ("text",),
                 by_line: bool = True) -> DataFrame:
    """Tokens of every section of every document.

    A document is its ``fields`` joined by line feeds (null counts as empty).
    Its sections are the fields, or with ``by_line`` the lines of each field; a
    line feed belongs to the section before it. Returns one row per section:
    the id, the ``field``, the number of the ``section`` in the document,
    ``start`` and ``end`` in the joined text (code points), ``n_tokens``, and
    ``n_crossing``, those of them that reach into another section. An empty
    document has one section a field, and repeated rows are counted each on
    their own.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(load_ranks(vocabulary))
    plain = docs.select(F.col(id_col).alias("id"), F.array(*[F.coalesce(F.col(f), F.lit("")) for f in fields]).alias("fields"),
                        F.concat_ws("\n", *[F.coalesce(F.col(f), F.lit("")) for f in fields]).alias("text"))

    def count(batches):
        encoder = TokenEncoder(ranks.value)
        size_of = np.zeros(max(ranks.value.values()) + 1, np.int64)
        for token, rank in ranks.value.items():
            size_of[rank] = len(token)
        for batch in batches:
            for part, texts in text_blocks(batch, "text"):
                columns = [[] for _ in range(7)]
                parts = part.column("fields").to_pylist() if len(fields) > 1 else None
                for i, text in enumerate(texts):
                    starts, owner, at = [], [], 0
                    for k, own in enumerate(parts[i] if parts else [text]):
                        lines = own.split("\n") if by_line else [own]
                        for line in lines:
                            starts.append(at)
                            owner.append(k)
                            at += len(line) + 1
                    begin = np.array(starts, np.int64)
                    tokens = np.array(encoder.encode(text), np.int64)
                    n, crossing = np.zeros((2, len(starts)), np.int64)
                    if len(tokens):
                        # The last section may begin at the very end of the text and then has no characters.
                        n, crossing = attribute_tokens(text.encode(), size_of[tokens], begin)
                    ends = np.append(begin[1:], len(text))
                    for column, values in zip(columns, (np.full(len(starts), i), np.array(owner), np.arange(len(starts)),
                                                        begin, ends, n, crossing)):
                        column.append(values)
                row, field, *rest = [np.concatenate(c) for c in columns]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(row)), pa.array(fields).take(pa.array(field)),
                     *[pa.array(c.astype(np.int32)) for c in rest]],
                    names=["id", "field", "section", "start", "end", "n_tokens", "n_crossing"])

    kind = dict(plain.dtypes)["id"]
    found = plain.mapInArrow(count, f"id {kind}, field string, section int, start int, end int, n_tokens int, n_crossing int")
    return found.withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_counts(read_documents(spark, base_dir), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
