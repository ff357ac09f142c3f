"""Main text of web pages, with the parts that a site repeats on its pages taken out.

Every box of a page that isn't running text (menus, sections, lists, tables) is named by a hash of its markup.
Spark counts on how many different pages of a host each box stands; boxes on many of them are the site's
template and are deleted, unless they hold the page's article. Elements whose name or class says what they are, such
as footers, forms, adverts and reader comments, go as well. Reading a page takes time in proportion to its length,
however broken its markup is.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm.bytebatch import read_texts
from fieldledger.session import materialize

TEMPLATE_PAGES, TEMPLATE_SHARE = 5, 0.01
"""A box on at least so many different pages of a host, and this share of them, belongs to the site's template."""

# As in browsers, a tag, comment or quoted value that never ends lasts until the end of the page.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
                   r"|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*+>|\Z)"
                   r"|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))|=)*+)(?:>|\Z)",
                   re.DOTALL | re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BOXES = frozenset("aside div dl footer form header menu nav ol section table ul".split())
BLOCKS = BOXES | frozenset("address article blockquote body caption dd dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
                           "html li main p pre td th tr".split())
ARTICLES = frozenset(("article", "main"))
NEVER_TEXT = frozenset("aside button dialog footer form head header menu nav select title".split())

LABELS = re.compile(r"(?<![^\s\"'])(?:class|id|role)\s*+=\s*+(?:\"([^\"]*+)|'([^']*+)|([^\s\"'>]++))", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
COMMENTS = frozenset("comment comments disqus respond".split())
ROLES = COMMENTS | frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs complementary contentinfo cookie cookies footer "
    "masthead menu nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored "
    "sponsors subscribe widget".split())
PLACES = frozenset("area author bar block body bottom box button container content form global group holder inner item items left "
                   "links list main meta mobile outer page panel posts primary right row secondary section signup site slot text "
                   "thread top unit wrap wrapper".split())
"""Words that may stand beside a role in a name, as in ``site-footer``; ``notice-period`` and ``has-sidebar`` name no role."""


class Block(NamedTuple):
    start: int
    end: int
    name: str
    attributes: str
    in_article: bool
    """Whether an ``article`` or ``main`` holds it."""
    digest: int
    """Names the markup of a box; 0 for other elements."""


class Open(NamedTuple):
    name: str
    start: int
    attributes: str
    in_article: bool
    block: int
    """Place in the stack of the innermost block, itself included, or -1."""


class Spans:
    """Nested or separate stretches of a page."""

    def __init__(self, spans: Iterable[tuple[int, int]]):
        own = sorted(spans)
        self.starts, self.ends = [x for x, _ in own], sorted(y for _, y in own)
        self.sums = [0, *accumulate(y - x for x, y in own)]

    def cover(self, at: int) -> bool:
        return bisect_right(self.starts, at) > bisect_right(self.ends, at)

    def within(self, start: int, end: int) -> int:
        """The total length of those that begin in a stretch of the page."""
        return self.sums[bisect_left(self.starts, end)] - self.sums[bisect_left(self.starts, start)]


def page_blocks(html: str) -> list[Block]:
    """Every element of a page, in order of their ends. A box's hash is made of its own markup and its boxes' hashes."""
    found, stack, opened, hashes, at = [], [], Counter(), [xxhash.xxh3_64()], 0

    def close(k: int, end: int) -> None:
        while len(stack) > k:
            own = stack.pop()
            opened[own.name] -= 1
            digest = 0
            if own.name in BOXES:
                done = hashes.pop()
                digest = done.intdigest() - (1 << 63)
                hashes[-1].update(done.digest())
            found.append(Block(own.start, end, own.name, own.attributes, own.in_article, digest))

    def add(start: int, end: int) -> None:
        hashes[-1].update(html[start:end].encode("utf-8", "surrogatepass"))

    for match in TOKEN.finditer(html):
        add(at, match.start())
        at, name = match.end(), (match[3] or "").lower()
        if name and match[2] and opened[name]:
            k = len(stack) - 1
            while stack[k].name != name:
                k -= 1
            close(k + 1, match.start())
            add(match.start(), at)
            close(k, at)
            continue
        if name and not match[2] and name not in VOID:
            if name in BLOCKS and stack and stack[-1].block >= 0 and stack[stack[-1].block].name == "p":
                close(stack[-1].block, match.start())
            if not match[4].endswith("/"):
                above = stack[-1] if stack else Open("", 0, "", False, -1)
                stack.append(Open(name, match.start(), match[4], above.in_article or above.name in ARTICLES,
                                  len(stack) if name in BLOCKS else above.block))
                opened[name] += 1
                if name in BOXES:
                    hashes.append(xxhash.xxh3_64())
        add(match.start(), at)
    close(0, len(html))
    return found


def roles(attributes: str) -> frozenset[str]:
    """What the class, id and role of an element say that it is: names of a role, alone or beside words for a place."""
    found = set()
    for match in LABELS.finditer(attributes):
        for label in (match[1] or match[2] or match[3] or "").split():
            words = {x.lower() for x in WORD.findall(label) if len(x) > 1}
            if words <= ROLES | PLACES:
                found |= words & ROLES
    return frozenset(found)


def page_hashes(html: str) -> tuple[int, list[int]]:
    """The hash of what a page says, in its articles if it has any, and that of each distinct box."""
    blocks = page_blocks(html)
    said = [html[x.start:x.end] for x in blocks if x.name in ARTICLES and not x.in_article] or [html]
    text = " ".join(TOKEN.sub(" ", "".join(said)).split())
    return (xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63),
            list({x.digest for x in blocks if x.name in BOXES}))


def dropped_blocks(blocks: list[Block], template: frozenset[int]) -> tuple[list[Block], list[Block]]:
    """(articles of a page, elements that aren't part of its text).

    An article is no reader comment and stands in no menu, sidebar or the like, unless most of the page's paragraphs do.
    An element that holds the article stays whatever it is called, as does, on pages without one, an element that holds the
    main heading and most paragraphs. An article within another is a comment on it, unless it holds most of the text.
    """
    named = [(x, roles(x.attributes)) for x in blocks if x.name not in ("html", "body")]
    heads = Spans((x.start, x.end) for x in blocks if x.name == "h1")
    comments = Spans((x.start, x.end) for x, own in named if own & COMMENTS)
    aside = [x for x, own in named if own or (
        x.name in NEVER_TEXT and not (x.name == "header" and heads.within(x.start, x.end)))]
    beside = Spans((x.start, x.end) for x in aside)
    paragraphs = Spans((x.start, x.end) for x in blocks if x.name == "p" and not comments.cover(x.start))
    outer = [x for x in blocks if x.name in ARTICLES and not x.in_article and not comments.cover(x.start)]
    articles = [x for x in outer if not beside.cover(x.start)]
    if not articles and 2 * sum(paragraphs.within(x.start, x.end) for x in outer) > paragraphs.sums[-1]:
        articles = outer
    held = Spans((x.start, x.end) for x in articles)

    def most(x: Block) -> bool:
        return 2 * paragraphs.within(x.start, x.end) > paragraphs.sums[-1]

    def holds_article(x: Block) -> bool:
        return held.within(x.start, x.end) > 0 if articles else most(x)

    drop = [x for x in aside if comments.cover(x.start) or not (
        holds_article(x) and (articles or heads.within(x.start, x.end)))]
    drop += [x for x in blocks if x.digest in template and x.name in BOXES and not holds_article(x)]
    inner = Spans((x.start, x.end) for x in blocks if x.name == "article")
    drop += [x for x in blocks if x.name == "article" and x.in_article and not most(x)
             and bisect_left(inner.starts, x.start) > bisect_right(inner.ends, x.start)]
    return articles, drop


def main_text(html: str, template: frozenset[int] = frozenset()) -> str:
    """The text of a page's article, or of its body without one, a line for each block."""
    articles, drop = dropped_blocks(page_blocks(html), template)
    kept, dropped = (Spans((x.start, x.end) for x in some) for some in (articles, drop))
    lines, line, at = [], [], 0

    def add(end: int) -> None:
        if end > at and not dropped.cover(at) and (not articles or kept.cover(at)):
            line.append(html[at:end])

    def finish() -> None:
        text = " ".join(unescape("".join(line)).split())
        if text:
            lines.append(text)
        line.clear()

    for match in TOKEN.finditer(html):
        add(match.start())
        at, name = match.end(), (match[3] or "").lower()
        if name in BLOCKS:
            finish()
        elif name in ("br", "hr"):
            line.append(" ")
    add(len(html))
    finish()
    return "\n".join(lines)


def extract_pages(pages: DataFrame, template_pages: int = TEMPLATE_PAGES,
                  template_share: float = TEMPLATE_SHARE) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of (page_id, url, html).

    Null or empty markup gives an empty text. Pages without a url count as one host. Pages that say the
    same, such as copies under several addresses, count as one for the template, and each gives a row. Other columns are left aside.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_hashes(html or "") for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([x[0] for x in found], pa.int64()),
                                              pa.array([x[1] for x in found], pa.list_(pa.int64()))],
                                             names=["page_id", "url", "said", "boxes"])

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^:/]*://([^/?#]*)", 1)), F.lit(""))
    hashes = materialize(pages.mapInArrow(hashed, "page_id long, url string, said long, boxes array<long>")
                         .select("page_id", host.alias("host"), "said", "boxes"), "page-boxes")
    boxes = hashes.select("page_id", "host", "said", F.explode("boxes").alias("box"))
    hosts = hashes.groupBy("host").agg(F.count_distinct("said").alias("different"))
    template = materialize(boxes.groupBy("host", "box").agg(F.count_distinct("said").alias("pages"))
                           .where(F.col("pages") >= template_pages).join(hosts, "host")
                           .where(F.col("pages") >= template_share * F.col("different")).select("host", "box"), "site-templates")
    of_page = (boxes.join(template, ["host", "box"]).groupBy(F.col("page_id").alias("_page"))
               .agg(F.collect_set("box").alias("boxes")))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "", frozenset(boxes or ())) for html, boxes in
                     zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array([len(x) for x in texts], pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])

    return (pages.join(of_page, F.col("page_id").eqNullSafe(F.col("_page")), "left")
            .select("page_id", "url", "html", "boxes")
            .mapInArrow(extracted, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    return extract_pages(read_texts(spark, root, "pages", ["page_id", "url", "html"]))
