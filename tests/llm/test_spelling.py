"""Spelling variants against a comparison of all words with each other, on words built here."""

import random

import pytest

from clickscope.llm.spelling import spelling_variants, text_words


def near(a, b):
    """Whether one edit turns one word into the other."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def expected(counts, ratio=5):
    forms = {}
    for w, n in counts.items():
        close = sorted((-m, o) for o, m in counts.items() if near(w, o))
        best = close[0][1] if close and -close[0][0] >= ratio * n else None
        forms[w] = (best, len(close))
    out = set()
    for w, n in counts.items():
        root = w
        while forms[root][0]:
            root = forms[root][0]
        out.add((w, forms[w][0], root, n, forms[w][1], counts.get(forms[w][0])))
    return out


def occurrences(spark, counts):
    return spark.createDataFrame([(w, i) for w, n in counts.items() for i in range(n)], "word string, n int")


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_comparison_of_all_pairs(spark, seed):
    rng = random.Random(seed)
    counts = {}
    for _ in range(60):  # made-up words with slips of slips
        word, n = "".join(rng.choices("abcdéü", k=rng.randint(6, 9))), 700
        while n >= 5:
            counts[word] = n
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "x", word[at] + "y"]) + word[at + 1:]
            n //= rng.randint(2, 7)
    counts = {w: n for w, n in counts.items() if len(w) >= 6}
    got = {tuple(r) for r in spelling_variants(occurrences(spark, counts)).collect()}
    assert got == expected(counts)
    assert any(r[1] != r[2] for r in got if r[1])  # chains of forms occur


def test_ties_take_the_first_word_and_rare_or_short_words_do_not_count(spark):
    counts = {"colour": 5, "colxur": 25, "colaur": 25, "colzur": 4, "short": 90}
    got = {r["word"]: r for r in spelling_variants(occurrences(spark, counts)).collect()}
    assert set(got) == {"colour", "colxur", "colaur"}
    assert (got["colour"]["form"], got["colour"]["n_near"], got["colour"]["form_n"]) == ("colaur", 2, 25)
    assert got["colaur"]["form"] is None and got["colaur"]["root"] == "colaur"


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Straße, ÀB2cd don't"), (2, None), (3, ""), (4, "12 漢字")], "doc_id long, text string")
    assert [tuple(r) for r in text_words(docs).collect()] == [(1, w) for w in ["straße", "Àb", "cd", "don", "t"]]


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,)], "word string")).collect() == []
