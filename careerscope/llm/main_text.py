"""The main text of web pages, with site templates removed.

A page's elements are read in order into blocks of text.  Parts that HTML
itself sets apart (menus, footers, asides, forms, scripts) or that are named
so (advert, cookie notice, comments) are left out.  Of the rest the article
is taken, the main part where most of its text lies outside articles, or the
body where there is neither.  An article inside a part named so, as in a
column called "sidebar", is taken if the page has more text there than
elsewhere.

What a site repeats is found by counting: each subtree of the whole page is
hashed, also in menus, adverts and footers, Spark counts on how many pages of
the host each hash stands, and subtrees that stand on most of the host's
pages are deleted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careerscope.llm.arrow import slices, texts
from careerscope.sources.workspace import written

TEMPLATE_SHARE = 0.5  # of a host's pages
TEMPLATE_PAGES = 10   # at least

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4
    h5 h6 header hgroup hr html li main ol p pre section summary table tbody tfoot thead tr ul""".split())
DROPPED = frozenset("""aside audio button canvas dialog footer form head iframe math menu nav noscript object script
    search select style svg template textarea title video""".split())
# Of these, the ones whose text a page does not show.
UNSHOWN = DROPPED - frozenset("aside button dialog footer form menu nav search".split())
# Start tags that end an open element of these kinds, as HTML leaves their end tags out.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table article section div main body td th".split())
COMMENTS = frozenset("comment comments disqus respond".split())
# Words that name a part beside the article, in a class, an id or a role ...
BESIDE = COMMENTS | frozenset("""ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs complementary
    consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice popup promo
    related search share sharing sidebar social sponsor sponsored subscribe toolbar""".split())
# ... and words that may stand with them in such a name.
AROUND = frozenset("""area bar block body bottom box button buttons container content form global group inner item items left
    links list main message outer page panel post posts primary right secondary section site slot thread top unit widget
    wrap wrapper""".split())
HEADERS = frozenset(["site-header", "page-header"])
IN_NAMED, IN_MAIN, IN_ARTICLE = 1, 2, 4


@lru_cache(maxsize=10_000)
def beside(names: str) -> frozenset[str]:
    """The words of ``names`` that say that a part is not the article.

    A name counts as a whole: "cookie-notice" does, "with-sidebar" and "commentary" do not.
    """
    found = set()
    for name in names.lower().split():
        words = {w for w in re.split(r"[\d_-]+", name) if w}
        if name in HEADERS or words <= BESIDE | AROUND:
            found |= {name} if name in HEADERS else words & BESIDE
    return frozenset(found)


class PageBlocks(HTMLParser):
    """Reads a page into ``blocks`` of text and ``elements`` (tag, first block, end)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[str] = []
        self.places: list[int] = []  # per block, the kinds of parts around it
        self.elements: list[tuple[str, int, int]] = []
        self.left_out: list[str] = []  # the blocks of dropped parts
        self.left_out_elements: list[tuple[str, int, int]] = []
        # Tag, first block, whether it is dropped (1: by its name alone), the kinds of parts around it.
        self._open: list[tuple[str, int, int, int]] = []
        self._unshown = 0  # open elements whose text is not shown
        self._text: list[str] = []
        self.feed(html)
        self.close()
        while self._open:
            self._end()
        self._flush()
        # Subtrees are hashed from their blocks' hashes, so that nesting does not read the text again.
        self.marks = [xxhash.xxh3_64_digest(t) for t in self.blocks]
        self.left_out_marks = [xxhash.xxh3_64_digest(t) for t in self.left_out]

    def _flush(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                if self._open and self._open[-1][2]:
                    self.left_out.append(text)
                else:
                    self.blocks.append(text)
                    self.places.append(self._open[-1][3] if self._open else 0)
            self._text = []

    def _end(self) -> None:
        tag, first, dropped, _ = self._open[-1]
        if tag in BLOCKS or dropped and (len(self._open) < 2 or not self._open[-2][2]):
            self._flush()
        if tag in BLOCKS:
            blocks, elements = (self.left_out, self.left_out_elements) if dropped else (self.blocks, self.elements)
            if len(blocks) > first:
                elements.append((tag, first, len(blocks)))
        self._unshown -= tag in UNSHOWN
        self._open.pop()

    def _close_open(self, tags: Iterable[str], within: frozenset[str]) -> None:
        for depth in range(len(self._open) - 1, -1, -1):
            if self._open[depth][0] in tags:
                while len(self._open) > depth:
                    self._end()
                return
            if self._open[depth][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ENDS:
            self._close_open(ENDS[tag], SCOPES - ENDS[tag])
        elif tag in BLOCKS:
            self._close_open({"p"}, SCOPES)
        if tag in BLOCKS:
            self._flush()
        elif tag in ("br", "td", "th"):
            self._text.append(" ")
        if tag in VOID:
            return
        _, _, dropped, place = self._open[-1] if self._open else ("", 0, 0, 0)
        if dropped < 2:
            found = {k: v or "" for k, v in attrs}
            kind = (IN_ARTICLE if tag == "article" or found.get("itemprop") == "articleBody"
                    else IN_MAIN if tag == "main" or found.get("role") == "main" else 0)
            words = beside(" ".join(found.get(k, "") for k in ("class", "id", "role")))
            if (tag in DROPPED or tag == "header" and not place & IN_ARTICLE or "hidden" in found
                    or found.get("aria-hidden") == "true" or words & COMMENTS and tag not in ("html", "body", "main")):
                dropped = 2
            elif words and tag not in ("html", "body", "article", "main"):
                dropped = 1
            elif kind or not dropped:
                place |= kind | (IN_NAMED if dropped else 0)
                dropped = 0
        if dropped and (not self._open or not self._open[-1][2]):
            self._flush()
        self._unshown += tag in UNSHOWN
        self._open.append((tag, len(self.left_out if dropped else self.blocks), dropped, place))

    def handle_endtag(self, tag: str) -> None:
        self._close_open({tag}, frozenset())

    def handle_data(self, data: str) -> None:
        if not self._unshown:
            self._text.append(data)

    def main_part(self) -> tuple[list[int], list[tuple[int, int, int]]]:
        """The blocks of the article, the main part or the page, and the subtrees in it as (hash, first, end)."""
        size = Counter()
        for text, place in zip(self.blocks, self.places):
            size[place] += len(text)
        named = sum(n for place, n in size.items() if place & IN_NAMED)
        where = IN_NAMED if 2 * named > size.total() else 0
        sizes = {place: n for place, n in size.items() if place & IN_NAMED == where}
        article = sum(n for place, n in sizes.items() if place & IN_ARTICLE)
        main = sum(n for place, n in sizes.items() if place & (IN_ARTICLE | IN_MAIN) == IN_MAIN)
        part = IN_ARTICLE if article > main else IN_MAIN if main else 0
        kept = [i for i, place in enumerate(self.places) if place & IN_NAMED == where and place & part == part]
        inside = set(kept)
        trees = [(_tree(tag, self.marks[first:end]), first, end)
                 for tag, first, end in self.elements if first in inside and end - 1 in inside]
        return kept, trees

    def page_trees(self) -> set[int]:
        """The hashes of all subtrees of the page.

        In dropped parts only those of several blocks count, as an article's
        list or heading may well name what a menu names.
        """
        return {_tree(tag, self.marks[first:end]) for tag, first, end in self.elements} | {
            _tree(tag, self.left_out_marks[first:end]) for tag, first, end in self.left_out_elements if end - first > 1}


def _tree(tag: str, marks: list[bytes]) -> int:
    return xxhash.xxh3_64_intdigest(b"".join([*marks, tag.encode()])) - (1 << 63)


def url_host(url: Column) -> Column:
    """The host of a URL, A-Z lower-cased: after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else ''."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def subtrees(pages: DataFrame) -> DataFrame:
    """(page_id, host, tree): the distinct subtree hashes of each page."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "html"):
            found = [sorted(PageBlocks(h).page_trees()) for h in texts(b, "html")]
            yield pa.RecordBatch.from_arrays([b.column("page_id"), b.column("host"), pa.array(
                found, pa.list_(pa.int64()))], ["page_id", "host", "trees"])

    kind = pages.schema["page_id"].dataType.simpleString()
    found = pages.select("page_id", url_host(F.col("url")).alias("host"), "html").mapInArrow(
        run, f"page_id {kind}, host string, trees array<bigint>")
    return found.select("page_id", "host", F.explode("trees").alias("tree"))


def template_trees(pages: DataFrame, share: float = TEMPLATE_SHARE, least: int = TEMPLATE_PAGES) -> DataFrame:
    """(page_id, template): per page, the hashes of its subtrees that most pages of its host have."""
    trees = written(subtrees(pages), "subtrees")
    hosts = pages.groupBy(url_host(F.col("url")).alias("host")).agg(F.count("*").alias("pages"))
    common = trees.groupBy("host", "tree").agg(F.count("*").alias("n")).where(F.col("n") >= least).join(
        hosts, "host").where(F.col("n") >= share * F.col("pages")).select("host", "tree")
    return written(trees.join(common, ["host", "tree"]).groupBy("page_id").agg(
        F.collect_set("tree").alias("template")), "templates")


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for each row of ``pages`` (page_id, url, html).

    Character references are decoded, white space inside a block is one
    space and blocks are joined by line ends.  A page without text, with
    empty or NULL html has text ''.  Pages without a URL count as one site.
    If all of a page's text recurs on its site, the page keeps it.
    """
    found = template_trees(pages).withColumnRenamed("page_id", "id")
    joined = pages.select("page_id", "url", "html").join(found, F.col("page_id") == F.col("id"), "left")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "html"):
            out = []
            for html, template in zip(texts(b, "html"), b.column("template").to_pylist()):
                page = PageBlocks(html)
                kept, trees = page.main_part()
                gone = {i for tree, first, end in trees if tree in (template or ()) for i in range(first, end)}
                out.append("\n".join(page.blocks[i] for i in kept if i not in gone)
                           or "\n".join(page.blocks[i] for i in kept))
            yield pa.RecordBatch.from_arrays([b.column("page_id"), b.column("url"), pa.array(out, pa.string())],
                                             ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return joined.select("page_id", "url", "html", "template").mapInArrow(
        run, f"page_id {kind}, url string, text string")


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of ``folder`` and its length in code points."""
    found = main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
