"""The text operators against plain versions of themselves, on rows built here."""

import html
import os
import random
import re

import duckdb
import numpy as np
import pytest
import tiktoken
import tokenizers
from pyspark.sql import functions as F

from clickscope.llm import (components, contamination, encoding, exact_copies, language, near_copies,
                            page_text, passages, quality, token_counts)
from clickscope.llm.text_blocks import shingle_counts

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SF = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
DOCS = "doc_id long, text string, id string, start int, rank string, run int"  # names that the operators use themselves


def words(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, None, 2) for i, t in texts], DOCS)
ONE_ROW_EACH = {"exact_copies", "near_copies", "encoding", "quality", "language", "page_text"}


@pytest.mark.parametrize("base", [SF, ODD])
def test_exact_copies_match_sql(spark, base):
    got = sorted(tuple(r) for r in exact_copies.document_copies(spark, base).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{base}/documents.parquet')")
    assert got == sorted(con.execute(exact_copies.DOCUMENT_COPIES_SQL).fetchall())


def test_frequent_text_is_split_and_merged(spark):
    rows = [(i, "the same text" + " " * (i % 7 == 3)) for i in range(500)] + [(1000 + i, f"text {i}") for i in range(100)]
    got = exact_copies.exact_copies(frame(spark, rows)).where("doc_id < 1000").select("keep_id", "group_size").distinct().collect()
    assert [tuple(r) for r in got] == [(3, 500)]


def test_near_copies_find_planted_groups(spark):
    rng, rows, truth = random.Random(5), [], {}
    for group in range(25):
        base = words(200, group)
        for copy in range(group % 4 + 1):
            own = list(base)
            for _ in range(copy):  # each changed word changes at most 5 of 196 shingles
                own[rng.randrange(200)] = "changed"
            rows.append((len(rows), " ".join(own)))
            truth.setdefault(group, []).append(len(rows) - 1)
    got = {r["doc_id"]: r["class_id"] for r in near_copies.near_copies(frame(spark, rows)).collect()}
    assert got == {i: min(ids) for ids in truth.values() for i in ids}


def test_few_shingles_are_listed_for_small_blocks_of_texts(spark):
    shared = " ".join(words(30, 1))
    docs = frame(spark, [(i, " ".join(words(300, 10 + i)) + (f" {shared}" if i % 5 == 0 else "")) for i in range(120)])
    docs = docs.repartition(40)  # about three texts a block
    known, docs_with = np.unique(shingle_counts([r["text"] for r in docs.collect()])[0], return_counts=True)
    assert (docs_with == 24).sum() == 26
    found = near_copies.shingle_weights(docs).of(known, np.ones(len(known)))
    assert np.allclose(found, 1 - np.log(docs_with / 120), atol=1e-5)


def test_components_match_union_find(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(400, 440)]
    root = list(range(500))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    got = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: find(i) for i in range(500) if find(i) != i}


def test_every_pair_in_a_bucket_is_compared(spark):
    """Also if the bucket's first and last items are like no other, and if only two outer members of groups are alike."""
    links = {(5, 6), (20, 21), (21, 22), (30, 31), (31, 32), (22, 32)}
    members = [(i, 1) for i in (1, 5, 6, 9)] + [(i, 2) for i in (11, 20, 21, 22, 30, 31, 32, 40)]
    close = F.concat_ws(" ", "a", "b").isin([f"{a} {b}" for a, b in links])
    got = components.link_in_buckets(spark.createDataFrame(members, "id long, bucket long"), lambda p: p.withColumn("close", close))
    assert {r["node"]: r["root"] for r in got.collect()} == {6: 5, 21: 20, 22: 20, 30: 20, 31: 20, 32: 20}


def test_contained_items_match_brute_force(spark):
    def shingles(text):
        w = re.findall(r"\w+", text.lower())
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    items = [(i, " ".join(words(10 + 3 * i, i))) for i in range(20)]
    docs = []
    for i in range(60):
        inner = items[i % 20][1].split()
        docs.append((i, " ".join(words(50 * i, 100 + i) + inner[:len(inner) - i // 20 * 4] + words(300, 200 + i))))
    got = {(r["doc_id"], r["item_id"]) for r in contamination.contained_items(
        frame(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()}
    want = {(d, i) for d, text in docs for i, item in items
            if len(shingles(item) & shingles(text)) >= 0.8 * len(shingles(item))}
    assert got == want and len(want) > 20


def test_passages_are_removed_once(spark):
    passage, own = " ".join(words(60, 1)), [" ".join(words(30, 10 + i)) for i in range(4)]
    docs = frame(spark, [(0, own[0]), (1, f"{own[1]}\n{passage}"), (2, f"{passage.upper()}\n{own[2]}\nshort line"),
                         (3, f"short line\n{own[3]}\n{passage}")])
    spans = passages.repeated_passages(docs)
    assert sorted((r["doc_id"], r["start"], r["keep_id"]) for r in spans.collect()) == [
        (2, 0, 1), (3, len(own[3]) + 12, 1)]
    rest = {r["doc_id"]: r for r in passages.remove_passages(docs, spans).collect()}
    assert rest[2]["text"] == f"\n{own[2]}\nshort line" and rest[1]["text"] == f"{own[1]}\n{passage}"
    assert [tuple(s) for s in rest[2]["kept_spans"]] == [(len(passage), len(passage) + len(own[2]) + 12)]
    assert rest[0]["kept_spans"] is None


def test_passages_are_found_inside_and_across_lines(spark):
    passage = [" ".join(words(12, i)) + "." for i in range(4)]
    own = [" ".join(words(30, 10 + i)) + "." for i in range(6)]
    across = "\n".join(passage)
    docs = frame(spark, [(0, f"{own[0]} {' '.join(passage)} {own[1]}"), (1, f"{own[2]}\n{across}\n{own[3]}"),
                         (2, f"{own[4]} {' '.join(passage[1:3])} {own[5]}"), (3, passage[0]), (4, (passage[0] + " ") * 9)])
    spans = passages.repeated_passages(docs)
    got = {r["doc_id"]: r for r in spans.where("doc_id < 4").collect()}
    assert {i: (r["words"], r["keep_id"]) for i, r in got.items()} == {1: (48, 0), 2: (24, 0)}
    rest = {r["doc_id"]: r["text"] for r in passages.remove_passages(docs, spans).collect()}
    assert rest[4].split() == [] and rest[2].split() == f"{own[4]} {own[5]}".split()
    assert (got[1]["start"], got[1]["end"]) == (len(own[2]) + 1, len(own[2]) + 1 + len(across))
    assert got[1]["keep_start"] == len(own[0]) + 1


def test_passages_match_a_plain_search(spark):
    """Random documents of common, rare and short sentences, with repeated rows."""
    rng = random.Random(3)
    known = [" ".join(words(rng.choice((3, 9, 15)), i)) + "." for i in range(60)]
    rows = [(i, " ".join(rng.choices(known, k=rng.randint(0, 12)))) for i in range(80)]
    seen, expected = set(), set()
    for i, text in rows:
        run = []
        for start, end, n, digest in [*passages.sentences(text), (0, 0, 0, None)]:
            if digest in seen:
                run.append((start, end, n))
            else:
                if sum(r[2] for r in run) >= passages.MIN_WORDS:
                    expected |= {(i, c) for a, b, _ in run for c in range(a, b) if text[c] != " "}
                run = []
                seen |= {digest} - {None}
    found = passages.repeated_passages(frame(spark, rows + rows[:5])).collect()
    texts = dict(rows)
    assert {(r["doc_id"], c) for r in found for c in range(r["start"], r["end"]) if texts[r["doc_id"]][c] != " "} == expected
    assert expected and all(r["keep_id"] <= r["doc_id"] for r in found)


def test_encoding_matches_the_library(spark):
    texts = ["", "ΑΣ ΟΔΟΣ.", "İstanbul ß", "a<|endoftext|>b <|STARTOFTEXT|>", "it's 'Twas we'LL", "x\x1cy\x85z", "123 ४५ ½",
             "👩‍👩‍👧 😀!!", "日本語テキスト", "x" * 300, "the quick, the quick"]
    path = os.path.join(TOKENIZERS, encoding.VOCABULARY)
    library = tokenizers.Tokenizer.from_file(path)
    got = {r["doc_id"]: r["token_ids"] for r in encoding.encode_texts(frame(spark, list(enumerate(texts))), path).collect()}
    assert got == {i: library.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts)}


def test_token_counts_add_up(spark):
    path = os.path.join(TOKENIZERS, token_counts.VOCABULARY)
    whole = tiktoken.Encoding("t", pat_str=token_counts.SPLIT_PATTERN, mergeable_ranks=token_counts.load_ranks(path), special_tokens={})
    docs = [(0, "One line\n\n\nanother é line \n"), (1, "")]
    found = token_counts.token_counts(frame(spark, docs), path, fields=("id", "text")).collect()
    for i, text in docs:
        own = [r for r in found if r["doc_id"] == i]
        assert sum(r["n_tokens"] for r in own) == len(whole.encode_ordinary(f"x\n{text}"))
        assert own[0]["field"] == "id" and {r["field"] for r in own[1:]} == {"text"}


def test_models_hold_on_documents_that_they_did_not_see(spark):
    docs = spark.read.parquet(f"{SF}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, SF).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    labels = spark.read.parquet(f"{SF}/labels.parquet")
    scored = quality.document_quality(spark, SF).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_page_text_leaves_out_the_frame(spark):
    # made up for the test
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header>Site</header>
<nav><a href="/">Home</a></nav><div class="content"><h1>Head &amp; line</h1><p>First <b>bold</b>
 part.<p>Second&nbsp;%d</p><aside>See also</aside><div class="comments"><p>Nice!</p></div></div><form>Search</form>
<footer>&copy; us</footer></body></html>"""
    rows = [(i, f"https://a.example/{i}", page % i) for i in range(4)] + [(9, None, None)]
    got = {r["page_id"]: r["text"] for r in page_text.page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Head & line\nFirst bold part.\nSecond {i}" for i in range(4)} | {9: ""}
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{SF}/pages.parquet").collect()}
    for r in page_text.main_text_of_pages(spark, SF).collect():
        article = re.search(r"<article>(.*)</article>", pages[r["page_id"]], re.S)[1].replace("<br>", " ")
        blocks = [" ".join(html.unescape(re.sub(r"<[^>]*>", "", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert r["text"] == "\n".join(b for b in blocks if b)


def test_page_text_keeps_headline_and_lead_beside_the_content(spark):
    # made up for the test
    page = """<html><body><nav>Home</nav><article><h1>Headline %d</h1><p>Lead</p><div class="content"><p>""" + "Long text. " * 50 + \
        """</p></div></article><footer>us</footer></body></html>"""
    other = "<html><body><nav>Home</nav><article><div class='content'></div><div class='story'><p>Elsewhere</p></div></article></body></html>"
    rows = [(i, f"https://b.example/{i}", page % i) for i in range(9)] + [(9, "https://b.example/9", other)]
    got = {r["page_id"]: r["text"] for r in page_text.page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Headline {i}\nLead\n" + ("Long text. " * 50).strip() for i in range(9)} | {9: "Elsewhere"}
