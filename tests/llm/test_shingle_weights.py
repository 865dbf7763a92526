"""Weights of shingles by the documents that have them."""

import random

import numpy as np

from clickscope.llm.near_copies import shingle_weights
from clickscope.llm.text_blocks import shingle_counts


def weights_of(found, text):
    shingles, counts, _ = shingle_counts([text])
    return found.of(shingles, counts)


def test_rarer_passages_weigh_more_at_all_frequencies(spark):
    # Random words, made up for the test: passages in 2, 6 and 20 of 100 documents.
    rng = random.Random(1)
    passages = {n: " ".join(f"p{n}-{rng.random()}" for _ in range(12)) for n in (2, 6, 20)}
    texts = [" ".join([f"u{rng.random()}" for _ in range(200)] + [p for n, p in passages.items() if i % (100 // n) == 0 and i // (100 // n) < n])
             for i in range(100)]
    found = shingle_weights(spark.createDataFrame(list(enumerate(texts)), "id long, text string"))
    for n, passage in passages.items():
        assert abs(np.median(weights_of(found, passage)) - (1 - np.log(n / 100))) < 0.25


def test_a_group_of_near_copies_counts_as_about_one_document(spark):
    rng = random.Random(2)
    centre = [f"c{i}" for i in range(200)]
    copies = [" ".join(w if i != at else f"e{at}" for i, w in enumerate(centre)) for at in rng.choices(range(200), k=100)]
    others = [" ".join(f"u{rng.random()}" for _ in range(200)) for _ in range(100)]
    found = shingle_weights(spark.createDataFrame(list(enumerate(copies + others)), "id long, text string"))
    assert np.median(weights_of(found, " ".join(centre))) > 1 - np.log(3 / 100)


def test_a_shingle_of_two_documents_weighs_less_than_one_of_a_single_document(spark):
    # Words made up for the test, in so many documents that both shares are tiny.
    docs = [f"u{i} v{i} w{i} x{i} y{i} z{i} " + ("a b c d e" if i < 2 else f"k{i}") for i in range(12_000)]
    found = shingle_weights(spark.createDataFrame(list(enumerate(docs)), "id long, text string"))
    shingles, counts, _ = shingle_counts(["a b c d e", "u7 v7 w7 x7 y7"])
    assert np.allclose(found.of(shingles, counts), [1 + np.log(12_000 / 2), 1 + np.log(12_000)], atol=0.01)
