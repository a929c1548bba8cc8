"""Main text of web pages, without what the pages of a site share.

Every container element of a page (menus, boxes, lists, forms and so on) is hashed with all that it
holds, and Spark counts on how many different pages of a host each hash recurs.  Elements that recur on many
pages of their host are the site's template and are deleted, together with elements whose tag, role
or class says that they are not part of the article.  A recurring element that holds most of a page's
text, apart from headings and links, stays: it is a story that the host has at several addresses.  If a
page marks its article and that holds most of the text, the text comes from there only.  A recurring
element inside the article is deleted only if most of its text is links: articles may share
paragraphs, lists and notes.

Character references are decoded, white space inside a block becomes one space, and blocks are
joined by line feeds.  Null and empty pages give an empty text, as do pages without an article's
text; pages with a null or odd url share the host "" and are treated like any other.
"""

from __future__ import annotations

import re
from html import unescape
from itertools import accumulate, chain
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.words import map_slices
from wattframe.session import materialize
from wattframe.sources.tables import read_table

LEAST_PAGES = 5  # pages of a host that a template element is on, however many pages the host has
STORY = 2 / 3  # share of a page's text, apart from headings and links, above which an element is its story

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+(?=>)|[^>]*+)>|<[!?/][^>]*+>""", re.S)
MARKED = re.compile(r"""\b(class|id|role|aria-hidden|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span
strike strong sub sup time tt u var wbr br""".split())
RAW = set("script style textarea title noscript iframe template svg math object".split())
CONTAINERS = set("div section aside nav header footer ul ol dl table form center".split())
NEVER = set("""head script style title noscript template iframe svg math object nav aside footer form button select
textarea menu dialog canvas video audio map""".split())
ARTICLE = {"article", "main"}
WHOLE = ARTICLE | {"html", "body"}  # their classes tell what a page has, not what it is
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
TITLED = {"h1", "main"}  # what holds one of these is more than a side element, whatever its class
# Parts of class names, ids and roles that mark what is not part of an article, as in "comment-list".
SIDE = set("""ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary
contentinfo cookie cookies consent disqus menu modal nav navbar navigation newsletter notice notices pagination popup
promo promoted promotion related replies share sharing sidebar social sponsor sponsored subscribe toolbar""".split())
SIDE_NAMES = set("search skip widget widgets".split())  # these mark only as a whole name
SIDE_OUTSIDE = re.compile(r"(?:(?:site|page|global|main)[-_]+)?(?:header|footer|masthead)")
ABSENT = set("has with without no".split())  # "has-sidebar" tells what is beside an element
PART = re.compile(r"[^-_]+")

PLAIN, NAMED, BESIDE = range(3)  # part of the article; not by its names; surely not


def _is_side(name: str, in_article: bool) -> bool:
    """Whether a class name, id or role marks something beside an article."""
    if name in SIDE_NAMES or not in_article and SIDE_OUTSIDE.fullmatch(name):
        return True
    before = ""
    for part in PART.findall(name):
        if part in SIDE and before not in ABSENT:
            return True
        before = part
    return False


def _kind(tag: str, attributes: str, in_article: bool) -> int:
    """Whether an element is part of an article by its tag and attributes."""
    if tag in NEVER or tag == "header" and not in_article:
        return BESIDE
    kind = PLAIN
    for m in MARKED.finditer(attributes) if "=" in attributes or "hidden" in attributes else ():
        name, value = m[1].lower(), (m[2] or m[3] or m[4] or "").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return BESIDE
        if name in ("class", "id", "role") and tag not in WHOLE and any(_is_side(v, in_article) for v in value.split()):
            kind = BESIDE if tag in INLINE else NAMED
    return kind


class Element:
    __slots__ = ("tag", "start", "block", "kind", "in_article", "linked", "length", "titled")

    def __init__(self, tag, start, kind, in_article):
        self.tag, self.start, self.kind, self.in_article = tag, start, kind, in_article
        self.block = self.linked = self.length = 0
        self.titled = tag in TITLED


class Block:
    """Pieces of text without a block's border between them."""

    __slots__ = ("pieces", "in_article", "body")

    def __init__(self, in_article: bool):
        self.pieces: list[str] = []
        self.in_article, self.body = in_article, 0  # body: characters apart from headings and links


class Container(NamedTuple):
    """An element that may be a template: its hash, and the blocks from ``first`` to before ``last``."""

    digest: int
    first: int
    last: int
    links: bool  # most of its text, or it is beside the article anyway


class Page:
    """One pass over a page: its blocks of text and its container elements."""

    def __init__(self, html: str):
        self.html = html
        self.blocks = [Block(False)]
        self.containers: list[Container] = []
        self.side: set[int] = set()  # blocks of elements that are not part of the article by their names
        self.open: list[Element] = []
        at = 0
        while (m := TOKEN.search(html, at)) is not None:
            self._text(html[at:m.start()])
            at = m.end()
            tag = (m[2] or "").lower()
            if not tag:
                continue
            if m[1]:
                self._end(tag, m.start(), at)
            elif tag in RAW and not m[3].endswith("/"):
                close = re.compile(f"</{re.escape(tag)}\\b[^>]*>", re.I).search(html, at)
                at = close.end() if close else len(html)
            else:
                self._start(tag, m[3], m.start())
        self._text(html[at:])
        while self.open:
            self._close(len(html))

    def _text(self, text: str) -> None:
        if not text or self.open and self.open[-1].kind == BESIDE:
            return
        block, size = self.blocks[-1], len(text.strip())
        block.pieces.append(text)
        near = {e.tag for e in self.open[-3:]}
        if self.open:
            self.open[-1].length += size
            self.open[-1].linked += size * ("a" in near)
        if "a" not in near and not near & HEADINGS:
            block.body += size

    def _block(self) -> None:
        inside = bool(self.open) and self.open[-1].in_article
        if self.blocks[-1].pieces:
            self.blocks.append(Block(inside))
        else:
            self.blocks[-1].in_article = inside

    def _start(self, tag: str, attributes: str, start: int) -> None:
        if tag == "br":
            self._text(" ")
        if tag in VOID:
            if tag not in INLINE:
                self._block()
            return
        if tag not in INLINE:
            ends = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
            for k in range(len(self.open) - 1, -1, -1):  # a new block ends an open paragraph or a like item
                above = self.open[k].tag
                if above == "p" or above in ends.get(tag, ()):
                    while len(self.open) > k:
                        self._close(start)
                    break
                if above not in INLINE:
                    break
        above = self.open[-1] if self.open else None
        in_article = bool(above and above.in_article) or tag in ARTICLE
        kind = BESIDE if above and above.kind == BESIDE else _kind(tag, attributes, in_article)
        self.open.append(Element(tag, start, kind, in_article))
        if tag not in INLINE:
            self._block()
        self.open[-1].block = len(self.blocks) - 1

    def _close(self, end: int) -> None:
        e = self.open.pop()
        above = self.open[-1] if self.open else None
        last = len(self.blocks) - (not self.blocks[-1].pieces)  # an empty block takes the text that follows
        beside = e.kind == BESIDE or e.kind == NAMED and not e.titled
        if beside and e.kind == NAMED:
            self.side.update(range(e.block, last))
        elif above:
            above.length += e.length
            above.linked += e.linked
            above.titled |= e.titled
        # Of a menu or an advert, the outermost element is enough.
        if e.tag in CONTAINERS and (e.length or beside) and not (above and above.kind == BESIDE):
            links = beside or e.linked > e.length / 2
            if links or not e.in_article:
                digest = xxhash.xxh64_intdigest(self.html[e.start:end]) - (1 << 63)
                self.containers.append(Container(digest, e.block, last, links))
        if e.tag not in INLINE:
            self._block()

    def _end(self, tag: str, start: int, end: int) -> None:
        if any(e.tag == tag for e in self.open):
            while self.open[-1].tag != tag:
                self._close(start)
            self._close(end)

    def _template_blocks(self, template: frozenset[int]) -> set[int]:
        """Blocks of the elements whose hash is in ``template``, but for the story of the page."""
        gone: set[int] = set()
        body = [0, *accumulate(0 if b in self.side else block.body for b, block in enumerate(self.blocks))]
        story = range(0)
        for c in reversed(self.containers):  # outer elements first
            if c.digest not in template or not c.links and c.first in story and c.last <= story.stop:
                continue
            if not c.links and body[c.last] - body[c.first] > STORY * body[-1]:
                story = range(c.first, c.last)
            else:
                gone.update(range(c.first, c.last))
        return gone

    def text(self, template: frozenset[int]) -> str:
        """The main text, without elements whose hash is in ``template``."""
        gone = self.side | self._template_blocks(template)
        left = [block for b, block in enumerate(self.blocks) if b not in gone]
        body = sum(block.body for block in left)
        article = [block for block in left if block.in_article]
        if any(map(str.strip, chain.from_iterable(b.pieces for b in article))) and sum(b.body for b in article) >= body / 2:
            left = article
        return "\n".join(filter(None, (" ".join(unescape("".join(b.pieces)).split()) for b in left)))


def _with_keys(pages: DataFrame) -> DataFrame:
    """``pages`` with the hash of their host, and of host and html."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    host = F.coalesce(host, F.lit(""))
    return pages.select("page_id", "url", "html", F.xxhash64(host).alias("host"), F.xxhash64(host, "html").alias("page"))


def site_templates(pages: DataFrame) -> DataFrame:
    """Per page, the hashes of its elements that recur on other pages of its host: page, template."""
    def run(part: pa.RecordBatch) -> dict:
        found = [{c.digest for c in Page(html or "").containers}
                 for html in part.column("html").to_pylist()]
        rows = pa.array([r for r, hashes in enumerate(found) for _ in hashes], pa.int64())
        return {"host": part.column("host").take(rows), "page": part.column("page").take(rows),
                "hash": pa.array([h for hashes in found for h in hashes], pa.int64())}

    elements = materialize(map_slices(_with_keys(pages).select("host", "page", "html"), "html",
                                      "host long, page long, hash long", run), "elements")
    often = elements.groupBy("host", "hash").agg(F.countDistinct("page").alias("n")).where(F.col("n") >= LEAST_PAGES)
    return elements.join(often, ["host", "hash"]).groupBy("page").agg(F.collect_set("hash").alias("template"))


def main_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages``: page_id, url, text."""
    # Written first, its size is known: small, it is sent to the pages.
    templates = materialize(site_templates(pages), "templates")
    rows = _with_keys(pages).join(templates, "page", "left").select("page_id", "url", "html", "template")

    def run(part: pa.RecordBatch) -> dict:
        texts = [Page(html or "").text(frozenset(template or ())) for html, template in
                 zip(part.column("html").to_pylist(), part.column("template").to_pylist())]
        return {"page_id": part.column("page_id"), "url": part.column("url"), "text": pa.array(texts, pa.string())}

    return map_slices(rows, "html", "page_id long, url string, text string", run)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
