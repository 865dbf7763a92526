"""The manifest against a tree that is hashed step by step, on rows built here."""

import hashlib

import pytest

from clickscope.llm.manifest import build_manifest, verify

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, grp string, at int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def top(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0]


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)


def made(n, source, step=1, start=0):
    return [(start + i * step, source, "en" if i % 3 else None, i, f"text é {i}" if i % 5 else None) for i in range(n)]


@pytest.mark.parametrize("rows", [
    made(1, "a"), made(17, "a"), made(300, "a", 1_000_003, -40_000_000) + made(16, None) + made(1, "é") + made(33, ""),
    [r for s in range(40) for r in made(2, f"s{s}", 40_000)]], ids=["one", "two runs", "spread ids", "many groups"])
def test_root_matches_plain_tree(spark, rows):
    docs = table(spark, rows)
    manifest = build_manifest(docs)
    got = verify(docs, manifest).collect()
    groups = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    subroots = [top([leaf(r) for r in rows if r[1] == s]) for s in groups]  # rows are made in the order of their ids
    assert len(got) == len(rows) and all(r["verified"] for r in got)
    assert {r["root"] for r in got} == {top(subroots)}
    assert {r["subroot"] for r in got} == set(subroots)
    assert sorted(r["leaf"] for r in got) == sorted(leaf(r) for r in rows)


def test_finds_changed_moved_and_new_rows(spark):
    rows = made(40, "a") + made(40, "b", start=100)
    manifest = build_manifest(table(spark, rows))
    changed = [(*r[:4], "other") if r[0] == 7 else (r[0], "b", *r[2:]) if r[0] == 8 else r for r in rows] + [(999, "a", None, 0, "new")]
    got = {r["doc_id"]: r for r in verify(table(spark, changed), manifest).collect()}
    assert {i for i, r in got.items() if not r["verified"]} == {7, 8, 999}
    assert got[7]["leaf"] == leaf(rows[7]) and got[7]["folded_root"] != got[7]["root"]
    assert got[999]["root"] is None and got[999]["folded_root"] is None


def test_repeated_and_null_ids(spark):
    rows = made(20, "a") + made(20, "a")[3:4] + [(None, "a", None, 1, "no id"), (5, "a", None, 5, "second text")]
    got = verify(table(spark, rows), build_manifest(table(spark, rows))).collect()
    assert len(got) == len(rows)
    assert [r["verified"] for r in got if r["doc_id"] == 3] == [True, True]
    assert sorted(r["verified"] for r in got if r["doc_id"] == 5) == [False, True]
    assert [r["verified"] for r in got if r["doc_id"] is None] == [True]


def test_empty_table(spark):
    docs = table(spark, [])
    assert verify(docs, build_manifest(docs)).collect() == []
