"""Text that repeats on the pages of a host, on pages made up for the test."""

from clickscope.llm.page_text import page_text


def test_repeated_boxes_go_whatever_they_are_called(spark):
    page = """<html><body><div class="x1">Free shipping this week</div><article><h1>Headline %d</h1><p>Lead %d</p>
<div class="w-1/2"><p>Story %d</p></div></article><div class="x2">You may also like: shoes</div></body></html>"""
    rows = [(i, f"https://c.example/{i}", page % (i, i, i)) for i in range(6)]
    rows += [(10 + i, f"https://d.example/{i}", "<html><body><p>All the same</p></body></html>") for i in range(4)]
    rows += [(20, "https://e.example/", "<html><body><div>Only page</div></body></html>")]
    got = {r["page_id"]: r["text"] for r in page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Headline {i}\nLead {i}\nStory {i}" for i in range(6)} | {10 + i: "All the same" for i in range(4)} | {20: "Only page"}
