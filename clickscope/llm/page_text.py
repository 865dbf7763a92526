"""Main text of web pages.

Pages of one host share a template. Every element of a page is known by its
path of tags and classes, and elements that occur equally often on each of the
host's pages form an equivalence class. The class that every page has once is
the host's template; its elements are nested by their paths. What remains are
the slots between them. Text that most of the host's pages have in the same
place belongs to the template too, and the innermost template element that
holds all other running text is the slot of the article.
"""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.text_blocks import materialize, read_documents, text_blocks

# Pages that must share a text before it can belong to the template.
TEMPLATE_PAGES = 3
# Elements that can be part of a template, and those of them that never hold running text.
FRAMES = {"html", "body", "head", "div", "main", "article", "section", "table", "tbody", "tr", "td", "center",
          "nav", "header", "footer", "aside", "form", "menu", "dialog", "title", "address"}
ASIDE = {"head", "title", "nav", "footer", "aside", "form", "menu", "dialog"}
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|sidebar|comments?|menu|nav|"
    r"navbar|navigation|breadcrumbs?|footer|header|masthead|share|sharing|social|related|subscribe|newsletter|popup|"
    r"modal)(?:$|[\s_-])", re.I)
BLOCKS = FRAMES | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "blockquote", "pre", "hr",
                   "figure", "figcaption", "th", "thead", "tfoot", "caption", "fieldset", "details", "summary"}
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:script|style|noscript|template|svg|iframe|object|textarea|select|button)\b[^>]*>.*?"
    r"(?:</(?:script|style|noscript|template|svg|iframe|object|textarea|select|button)\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[/!?a-zA-Z][^>]*>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def pieces(page: str) -> Iterator[tuple[str, str, str, bool]]:
    """What a page is made of, in order: ("open", path, "", aside) for every
    template element, ("text", path, text, aside) for text, and ("break", ...)
    between blocks. ``aside`` says that it is not part of the running text."""
    stack: list[tuple[str, str, bool]] = [("", "", False)]
    at = 0
    for tag in TAG.finditer(page):
        if tag.start() > at:
            yield "text", stack[-1][1], page[at:tag.start()], stack[-1][2]
        at = tag.end()
        name = (tag[2] or "").lower()
        if name == "br":
            yield "text", stack[-1][1], " ", stack[-1][2]
        if name not in BLOCKS:
            continue
        yield "break", stack[-1][1], "", stack[-1][2]
        if name not in FRAMES:
            continue
        if tag[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
        else:
            marks = " ".join(a or b or c for a, b, c in NAMES.findall(tag[3] or ""))
            path = f"{stack[-1][1]}/{name}" + (f".{marks}" if marks else "")
            # The heading of an article is part of it; that of a page is not.
            aside = (stack[-1][2] or name in ASIDE or name not in ("html", "body") and bool(ASIDE_NAMES.search(marks))
                     or name == "header" and not any(s[0] in ("article", "main") for s in stack))
            stack.append((name, path, aside))
            yield "open", path, "", aside
    if at < len(page):
        yield "text", stack[-1][1], page[at:], stack[-1][2]


def inside(path: str, element: str) -> bool:
    """Whether a path leads into an element or is the element's own."""
    return path == element or path.startswith(element + "/")


def text_of(page: str, element: str) -> str:
    """The running text inside the element with this path, one line a block."""
    blocks, block = [], []
    for kind, path, text, aside in pieces(page):
        if kind == "text":
            if not aside and inside(path, element):
                block.append(text)
        elif block:
            blocks.append(" ".join(html.unescape("".join(block)).split()))
            block = []
    blocks.append(" ".join(html.unescape("".join(block)).split()))
    return "\n".join(b for b in blocks if b)


def _parts(pages: DataFrame) -> DataFrame:
    """What the pages of each host are made of: for each path of an element a
    print of its occurrences by page and their number ``n`` (``piece`` is null),
    and for each piece of running text its path and the number of pages."""
    def describe(batches):
        for batch in batches:
            for part, texts in text_blocks(batch, "html"):
                found: dict[tuple[str, str, bytes | None], list[int]] = {}
                for host, key, page in zip(part.column("host").to_pylist(), part.column("key").to_pylist(), texts):
                    times: dict[tuple[str, bytes | None], int] = {("", None): 1}
                    for kind, path, text, aside in pieces(page):
                        if kind == "open" and not aside:
                            times[path, None] = times.get((path, None), 0) + 1
                        elif kind == "text" and not aside and text.strip():
                            plain = " ".join(text.split()).encode("utf-8", "replace")
                            times[path, hashlib.blake2b(plain, digest_size=8).digest()] = 1
                    for (path, piece), n in times.items():
                        own = found.setdefault((host, path, piece), [0, 0])
                        own[0] += zlib.crc32(f"{key} {n}".encode())
                        own[1] += n
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k[0] for k in found], pa.string()), pa.array([k[1] for k in found], pa.string()),
                     pa.array([k[2] for k in found], pa.binary()), *[pa.array([v[k] for v in found.values()], pa.int64()) for k in range(2)]],
                    names=["host", "path", "piece", "print", "n"])

    return (pages.mapInArrow(describe, "host string, path string, piece binary, print long, n long")
            .groupBy("host", "path", "piece").agg(F.sum("print").alias("print"), F.sum("n").alias("n")))


def article_elements(pages: DataFrame) -> DataFrame:
    """The number of each host's ``pages`` and the path of its article
    ``element``, from pages with the columns ``host``, ``key`` and ``html``.

    Text that ``TEMPLATE_PAGES`` or more pages of a host have, and more than
    half of them, belongs to the template. The element is the innermost one of
    the template with all other text in it; if there is none, with all text.
    """
    parts = materialize(_parts(pages), "page_parts")
    whole = parts.where("path = '' AND piece IS NULL").select("host", F.col("print").alias("every_page"), F.col("n").alias("pages"))
    template = (parts.where("piece IS NULL").join(whole, "host").where("print = every_page").select("host", F.col("path").alias("element")))
    text = parts.where("piece IS NOT NULL")
    repeated = (text.where(F.col("n") >= TEMPLATE_PAGES).join(whole, "host").where("2 * n > pages")
                .select("host", "path", "piece", F.lit(True).alias("repeated")))
    places = (text.join(repeated, ["host", "path", "piece"], "left").groupBy("host", "path")
              .agg(F.max(F.col("repeated").isNull()).alias("varies")))
    varied = places.groupBy("host").agg(F.max("varies").alias("any"), F.count_if("varies").alias("some"), F.count(F.lit(1)).alias("all"))
    places = places.join(varied, "host").where("varies OR NOT any")
    within = (F.col("path") == F.col("element")) | F.col("path").startswith(F.concat("element", F.lit("/")))
    best = (template.join(places, "host").where(within).groupBy("host", "element")
            .agg(F.count(F.lit(1)).alias("inside"), F.first(F.when(F.col("any"), F.col("some")).otherwise(F.col("all"))).alias("wanted"))
            .where("inside = wanted").groupBy("host").agg(F.max(F.struct(F.length("element"), "element"))["element"].alias("element")))
    return whole.join(best, "host", "left").select("host", "pages", F.coalesce("element", F.lit("")).alias("element"))


def page_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page, whole.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and comments are left out. Character references are decoded, white
    space in a block becomes one space, and blocks are joined by line feeds.
    Null and empty pages have an empty text. A null url counts as a host of its
    own, and repeated rows are extracted each. Returns the id, the url,
    ``text`` and its length ``n_chars``.
    """
    plain = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"),
        F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1)).alias("host"))
    elements = materialize(article_elements(plain.select("host", F.xxhash64("id", "url").alias("key"), "html")), "page_elements")
    # The pages of a large host are dealt to several runs, each of which gets the host's element.
    partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    run_pages = (elements.agg(F.sum("pages")).first()[0] or 0) // partitions + 1
    elements = elements.withColumn("runs", F.ceil(F.col("pages") / run_pages))
    large = elements.where("runs > 1").select("host", "runs")  # fewer hosts than partitions
    dealt = (plain.join(F.broadcast(large), "host", "left")
             .withColumn("run", F.coalesce(F.pmod(F.xxhash64("id", "url"), F.col("runs")), F.lit(0))))
    elements = elements.select("host", "element", F.explode(F.sequence(F.lit(0).cast("long"), F.col("runs") - 1)).alias("run"))

    def extract(batches):
        for batch in batches:
            for part, texts in text_blocks(batch, "html"):
                found = [text_of(page, e or "") for page, e in zip(texts, part.column("element").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("url"), pa.array(found, pa.string()),
                     pa.array([len(t) for t in found], pa.int64())], names=["id", "url", "text", "n_chars"])

    kind = dict(plain.dtypes)["id"]
    found = (dealt.join(elements, ["host", "run"], "left").select("id", "url", "html", "element")
             .mapInArrow(extract, f"id {kind}, url string, text string, n_chars long"))
    return found.toDF(id_col, url_col, "text", "n_chars")


def main_text_of_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text(read_documents(spark, base_dir, "pages"))
