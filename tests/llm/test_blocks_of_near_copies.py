"""Comparisons of whole blocks of texts against comparisons pair by pair."""

import random

import numpy as np

from clickscope.llm import near_copies
from clickscope.llm.text_blocks import shingle_counts


def test_shared_weights_are_those_of_each_pair(monkeypatch):
    monkeypatch.setattr(near_copies, "MATRIX_COLUMNS", 7)
    rng = random.Random(5)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(40)]
    shingles, counts, begin = shingle_counts(texts)
    weights = (counts * (1 + shingles % np.uint64(5))).astype(np.float32)
    got = near_copies.overlaps(shingles, counts, weights, begin)
    for i, (a, b) in enumerate(zip(begin, begin[1:])):
        for j, (c, d) in enumerate(zip(begin, begin[1:])):
            if i == j:
                continue
            _, x, y = np.intersect1d(shingles[a:b], shingles[c:d], return_indices=True)
            assert np.isclose(got[i, j], np.minimum(weights[a:b][x], weights[c:d][y]).sum(), rtol=1e-4)


def test_few_links_connect_what_all_links_connect():
    rng = np.random.default_rng(1)
    for _ in range(50):
        close = rng.random((30, 30)) < 0.04
        close |= close.T
        group = rng.integers(0, 20, 30)

        def classes(a, b):
            root = group.copy()
            for i, j in zip(a, b):
                root[root == root[j]] = root[i]
            return root[:, None] == root

        a, b = near_copies.spanning_links(close, group)
        assert close[a, b].all() and len(a) < 20
        assert (classes(a, b) == classes(*np.nonzero(close))).all()
