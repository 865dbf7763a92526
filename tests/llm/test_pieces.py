"""Piece ids against the sentencepiece library."""

import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickscope.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], pieces.VOCABULARY)
ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def encoder():
    with open(MODEL, "rb") as file:
        return pieces.PieceEncoder(pieces.Pieces(file.read()))


def test_whole_table_matches_library(spark):
    docs = spark.read.parquet(ODD)
    got = {r["doc_id"]: r["token_ids"] for r in pieces.encode_pieces(docs, MODEL).collect()}
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert got == dict(zip(texts, LIBRARY.encode(list(texts.values()))))
    short = pieces.encode_pieces(docs, MODEL, with_digests=True).where(F.col("n_tokens") == 0).first()
    assert short["ids_sha256"] == short["decoded_sha256"]  # both of nothing


PARTS = st.sampled_from(["a", "the", "ing", " ", "  ", "\n", "\r", "\t", "é", "▁", "漢", "😀", "{", "()", "12", "\0", "<s>", "́"])


@given(st.one_of(st.text(max_size=30), st.lists(PARTS, max_size=20).map("".join)))
@settings(max_examples=1500, deadline=None)
def test_any_text_matches_library(encoder, text):
    ids = LIBRARY.encode(text)
    assert encoder.encode(text) == ids
    assert encoder.decode(ids) == LIBRARY.decode(ids)


@given(st.lists(st.one_of(st.integers(3, 258), st.integers(259, 31999), st.sampled_from([264, 28705, 35])), max_size=8))
@settings(max_examples=1000, deadline=None)
def test_any_ids_decode_as_in_library(encoder, ids):
    assert encoder.decode(ids) == LIBRARY.decode(ids)


@pytest.mark.parametrize("text", ["a" * 200_000, "xqz" * 70_000, " " * 200_000, "漢字" * 100_000])
def test_very_long_words(encoder, text):
    assert encoder.encode(text) == LIBRARY.encode(text)


def test_rows_of_any_kind(spark):
    rows = [(1, None, "a"), (2, "", "b"), (None, "one two", "c"), (3, "one two", "d"), (3, "one two", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    got = pieces.encode_pieces(docs, MODEL)
    assert got.columns == ["doc_id", "n_tokens", "token_ids"]
    assert sorted(r["n_tokens"] for r in got.collect()) == [0, 0, 2, 2, 2]
    assert pieces.encode_pieces(docs.limit(0), MODEL).collect() == []
