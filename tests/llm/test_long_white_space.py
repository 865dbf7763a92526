"""Byte-level tokens of texts with very long white space, and clashing names in training."""

import os

import pytest
import tiktoken

from clickscope.llm import quality, token_counts


@pytest.fixture(scope="module")
def ranks():
    return token_counts.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))


@pytest.mark.parametrize("blank", [" ", "\n", " \n", "\t"])
def test_long_white_space_has_the_tokens_of_the_pattern(ranks, blank):
    plain = tiktoken.Encoding("plain", pat_str=token_counts.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder, run = token_counts.TokenEncoder(ranks), blank * 12_000
    for text in (run, f"a{run}b", f"{run}!{run}", f"one {run} two\x1c{run}", f"a\x1c{run}\x1cb"):
        assert encoder.encode(text) == plain.encode_ordinary(text)


def test_a_million_spaces(ranks):
    assert token_counts.TokenEncoder(ranks).encode("a" + " " * 1_000_000 + "b")


def test_training_ignores_other_columns(spark):
    docs = spark.createDataFrame([(i, f"text {i}", 1, 2) for i in range(6)], "doc_id long, text string, _label int, quality int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(6)], "doc_id long, quality int")
    assert quality.train_quality(docs, labels).shape[1] == 2
