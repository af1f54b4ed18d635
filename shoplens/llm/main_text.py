"""The main text of web pages, without what a site repeats on its pages.

Each page is read once into blocks of text and a digest of every element that holds some. Elements
that recur in different surroundings on a good part of a host's pages are its template, and their
blocks go. So do menus, headers, footers, sidebars, forms, adverts, notices and comments, known by tag
or class. Where a page marks its article, only the article counts.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import saved
from shoplens.llm.hosts import host_of
from shoplens.sources.tables import read_table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark "
             "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
MAIN = {"article", "main"}
UNSEEN = set("head script style noscript template iframe object svg math canvas audio video "
             "select textarea button title".split())
AROUND = set("nav footer aside form menu dialog".split())
#: Containers that can be part of a template.
CONTAINERS = set("div section header ul ol dl table figure details fieldset center".split())
#: What a box beside the text is called, and words that may stand with it in a class name.
BOXES = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
            "comments cookie cookies consent disqus footer menu nav navbar navigation newsletter notice "
            "pagination popup promo promotion related share sharing sidebar social sponsor sponsored "
            "subscribe widget".split())
BOX_PARTS = set("area articles bar block bottom box button buttons container form global icons inner "
                "item items left links list main page panel post posts primary right secondary section "
                "signup site slot stories thread top unit user wrap wrapper".split())
#: Elements whose id names a part of the page; elsewhere, ids are targets of links.
NAMED_BY_ID = CONTAINERS - {"section", "header", "figure"}
ROLES = set("alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
PAGE_TYPE = ("struct<digest: bigint, article: boolean, blocks: array<string>, elements: "
             "array<struct<element: bigint, around: bigint, first: int, last: int>>>")


def is_box(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether the class, id or role of an element says that it is a box beside the text: every word
    of one of its names must. So "cookie-notice" is one, "has-sidebar" and "ad-free" are not."""
    given = dict(attrs)
    names = (given.get("class") or "").split()
    if tag in NAMED_BY_ID:
        names += (given.get("id") or "").split()
    for name in names:
        words = {w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+|[^\W\dA-Za-z_]+", name)}
        if words & BOXES and words <= BOXES | BOX_PARTS:
            return True
    return (given.get("role") or "").lower() in ROLES


class Open(NamedTuple):
    """An element that has not ended: ``holder`` is the container that it is or lies in."""
    tag: str
    dropped: bool
    main: bool
    holder: int


class PageReader(HTMLParser):
    """Collects the blocks of one page, and its containers as ranges of blocks."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Open("", False, False, 0)]
        self.n_open: Counter[str] = Counter()
        self.blocks: list[tuple[str, bool]] = []  # text, inside the main part
        self.article = False
        self.parts: list[str] = []
        # by container, the whole page being the first: what it holds, what holds it, its blocks
        self.content: list[list[str]] = [[]]
        self.parents, self.first, self.last, self.digests = [0], [0], [0], [0]

    def _end_block(self):
        if text := " ".join("".join(self.parts).split()):
            self.article |= self.n_open["article"] > 0
            self.blocks.append((text, self.open[-1].main))
            self.content[self.open[-1].holder].append(text)
        self.parts = []

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            if tag in ("br", "hr"):
                self.parts.append(" ")
            return
        if tag not in INLINE:
            self._end_block()
            if self.n_open["p"]:
                self.handle_endtag("p")  # a paragraph ends where the next block starts
        if tag == "body":
            self.handle_endtag("head")
        _, dropped, main, holder = self.open[-1]
        if tag in MAIN and not main:
            dropped, main = False, True
        dropped = dropped or tag in UNSEEN or tag in AROUND or tag == "header" and not main \
            or tag not in MAIN | {"body", "html"} and is_box(tag, attrs)
        if not dropped:
            self.content[holder].append(f"<{tag}>")
            if tag in CONTAINERS:
                self.parents.append(holder)
                holder = len(self.content)
                self.content.append([])
                self.first.append(len(self.blocks))
                self.last.append(0)
                self.digests.append(0)
        self.open.append(Open(tag, dropped, main, holder))
        self.n_open[tag] += 1

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._end_block()
        while self.n_open[tag]:
            ended = self.open.pop()
            self.n_open[ended.tag] -= 1
            if ended.holder != self.open[-1].holder:
                self._end_container(ended.holder)
            if ended.tag == tag:
                break

    def _end_container(self, at: int):
        """Its digest covers its texts, tags and the digests of the containers in it."""
        self.digests[at] = xxhash.xxh64_intdigest("\x1f".join(self.content[at])) >> 1
        self.content[self.parents[at]].append(str(self.digests[at]))
        self.content[at] = []
        self.last[at] = len(self.blocks)

    def handle_data(self, data):
        if not self.open[-1].dropped:
            self.parts.append(data)

    def read(self, html: str) -> dict:
        """The page as PAGE_TYPE, with the blocks of its main part if it has one."""
        self.feed(html)
        self.close()
        self._end_block()
        while len(self.open) > 1:
            self.handle_endtag(self.open[-1].tag)
        has_main = any(main for _, main in self.blocks)
        kept, place = [], [0]  # place: how many kept blocks stand before each block
        for text, main in self.blocks:
            if main or not has_main:
                kept.append(text)
            place.append(len(kept))
        self.digests[0] = xxhash.xxh64_intdigest("\x1f".join(kept)) >> 1
        elements = [{"element": self.digests[c], "around": self.digests[self.parents[c]],
                     "first": place[self.first[c]], "last": place[self.last[c]]}
                    for c in range(1, len(self.digests)) if place[self.first[c]] < place[self.last[c]]]
        return {"digest": self.digests[0], "article": self.article, "blocks": kept, "elements": elements}


def read_pages(html: Column) -> Column:
    """The text blocks of ``html`` in page order, and the elements that hold them, as PAGE_TYPE."""
    element = pa.struct([("element", pa.int64()), ("around", pa.int64()), ("first", pa.int32()),
                         ("last", pa.int32())])
    page_type = pa.struct([("digest", pa.int64()), ("article", pa.bool_()),
                           ("blocks", pa.list_(pa.string())), ("elements", pa.list_(element))])

    @F.arrow_udf(PAGE_TYPE)
    def read(pages: pa.Array) -> pa.Array:
        return pa.array([PageReader().read(page.as_py() or "") for page in pages], page_type)

    return read(html)


def main_text(pages: DataFrame, min_pages: int = 10, page_id: str = "page_id", url: str = "url",
              html: str = "html", min_share: float = 0.1) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``.

    An element is a template if it stands in ``min_pages`` different surroundings on its host, and in
    as many as ``min_share`` of the host's different pages: copies of a page count once, and so do the
    parts of a text that is repeated as a whole. An article that would lose half of its text or more
    is such a repeated text itself, and stays whole. Null pages have an empty text; repeated rows are
    answered one by one; pages without a host share one."""
    read = saved(pages.select(F.monotonically_increasing_id().alias("row"),
                              F.col(page_id).alias("page_id"), F.col(url).alias("url"),
                              host_of(F.col(url)).alias("host"), read_pages(F.col(html))
                              .alias("page")), "page-blocks")
    elements = read.select("row", "host", F.inline("page.elements"))
    size = read.select("host", "page.digest").distinct().groupBy("host").agg(
        F.count("*").alias("pages"))
    template = (elements.select("host", "element", "around").distinct().groupBy("host", "element")
                .count().where(F.col("count") >= min_pages).join(size, "host")
                .where(F.col("count") >= min_share * F.col("pages")).select("host", "element"))
    # written first: Spark then knows its size, and moves the texts only if it is large
    repeated = saved(elements.join(template, ["host", "element"]).groupBy("row")
                     .agg(F.collect_set(F.struct("first", "last")).alias("repeated")), "repeated-elements")
    whole = F.col("page.blocks")
    own = F.filter(whole, lambda _, i: ~F.exists("repeated", lambda r: (r["first"] <= i) & (i < r["last"])))
    text, left = F.array_join(whole, " "), F.array_join(own, " ")
    stays = F.col("repeated").isNull() | F.col("page.article") & (2 * F.length(left) <= F.length(text))
    return (read.join(repeated, "row", "left")
            .select("page_id", "url", F.when(stays, text).otherwise(left).alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every row of the ``pages`` table."""
    return main_text(read_table(spark, base, "pages"))
