"""The filters of the corpus pipeline decide by row, whatever the ids are."""

import os
import random

import pytest

import corpus_pipeline
from clickscope.llm.contamination import drop_contaminated
from clickscope.llm.exact_copies import drop_exact_copies
from clickscope.llm.near_copies import drop_near_copies
from clickscope.llm.quality import drop_low_quality

COLUMNS = "doc_id long, text string, key string, row int, id string, _label int"  # names that the filters use themselves


def text(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "k", 1, None, 2) for i, t in rows], COLUMNS)


def kept(docs):
    assert docs.columns == ["doc_id", "text", "key", "row", "id", "_label"]
    return sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str)


@pytest.mark.parametrize("drop, copy", [(drop_exact_copies, text(1) + " "), (drop_near_copies, text(1) + " more")])
def test_one_row_of_copies_stays(spark, drop, copy):
    rows = [(1, text(1)), (2, copy), (2, text(2)), (3, text(3)), (3, text(3)), (None, text(4)), (None, text(4)), (None, text(5))]
    got = kept(drop(frame(spark, rows)))
    assert sorted(t for _, t in got if t not in (text(1), copy)) == sorted(text(i) for i in (2, 3, 4, 5))
    assert len(got) == 5 and drop(frame(spark, [])).collect() == []


def test_rows_with_test_items_go(spark):
    items = spark.createDataFrame([(1, text(9, 12))], "item_id long, text string")
    held = f"{text(1)} {text(9, 12)} {text(2)}"
    rows = [(1, held), (1, text(1)), (None, held), (None, text(2)), (None, text(2)), (4, None), (5, "")]
    assert kept(drop_contaminated(frame(spark, rows), items)) == sorted([r for r in rows if r[1] != held], key=str)


def test_poor_rows_go(spark):
    good, bad = [f"good words number {text(i, 9)}" for i in range(60)], [f"xx!! zz!! {text(i, 9)}" for i in range(60)]
    rows = [(i, t) for i, t in enumerate(good + bad)]
    labels = spark.createDataFrame([(i, int(i < 60)) for i, _ in rows], "doc_id long, quality int")
    more = [(100, good[0]), (None, good[1]), (None, bad[1])]
    got = kept(drop_low_quality(frame(spark, rows + more), labels))
    assert got == sorted([(i, t) for i, t in rows + more if t in good], key=str)


def test_each_stage_keeps_documents_of_the_one_before(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = spark.read.parquet(f"{base}/documents.parquet")
    ids = {r[0] for r in documents.select("doc_id").collect()}
    result = corpus_pipeline.run(spark, base).collect()
    assert 0 < len(result) == len({r["doc_id"] for r in result}) and {r["doc_id"] for r in result} <= ids
