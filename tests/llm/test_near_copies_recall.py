"""Near copies against a comparison of all texts, on texts built here."""

import random

from clickscope.llm.near_copies import near_copies, shingle_weights, weighted_jaccard
from clickscope.llm.text_blocks import shingle_counts


def edited(words, share, rng):
    out = list(words)
    for at in rng.sample(range(len(out)), round(share * len(out))):
        out[at] = f"w{rng.random()}"
    return out


def test_finds_nearly_all_links_and_no_false_ones(spark):
    """Pairs at all similarities around the threshold, texts with one long
    passage in common, and one large group of copies of copies."""
    rng = random.Random(7)
    texts, passage = [], [f"p{i}" for i in range(60)]
    for i in range(150):
        base = [f"v{rng.randrange(3000)}" for _ in range(150)]
        texts += [base, edited(base, rng.uniform(0, 0.05), rng)]
        texts.append([f"u{i}-{k}" for k in range(50)] + passage)
    centre = [f"c{i}" for i in range(200)]
    texts += [edited(centre, rng.uniform(0.005, 0.02), rng) for _ in range(250)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_copies(docs).collect()}

    shingles, counts, begin = shingle_counts([" ".join(t) for t in texts])
    weights = shingle_weights(docs.withColumnRenamed("doc_id", "id")).of(shingles, counts)
    sets = [(shingles[a:b], weights[a:b]) for a, b in zip(begin, begin[1:])]
    kinds = [i // 3 if i < 450 and i % 3 < 2 else -(i < 450) - 1 for i in range(len(sets))]  # other pairs share no words
    close = [(i, j) for i in range(len(sets)) for j in range(i + 1, len(sets))
             if kinds[i] == kinds[j] and weighted_jaccard(sets[i], sets[j]) >= 0.8]
    found = sum(got[i] == got[j] for i, j in close)
    assert found >= 0.95 * len(close)
    pairs = {i: j for i, j in close if j == i + 1 and i < 450}
    assert sum(got[i] == got[j] for i, j in pairs.items()) >= 0.9 * len(pairs) > 0
    linked = {i for pair in close for i in pair}
    assert all(got[i] == i for i in range(len(texts)) if i not in linked)
