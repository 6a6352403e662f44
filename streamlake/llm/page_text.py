"""Main text of web pages: the best-scoring contiguous region of each page.

A page is read as a run of text blocks and tags.  Words score positive where main text stands and
negative where menus and notices stand; tags score zero or negative.  One linear scan finds the
contiguous region with the highest sum.

The weights come from the pages themselves: pages that mark most of their text with ``article`` or
``main`` are labels.  Over all of them Spark counts each word, and each kind of block (tag and
class), inside and outside the marked text; the log ratio is the weight.  Every page is scored by
these weights, whether it marks its text or not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake.llm.tables import ready

# Words and block kinds are counted in this many slots, by hash.
SLOTS = 1 << 16
# What a word scores if nothing is known of it, and the bounds of a kind's and a word's weight.
UNKNOWN, STRONGEST, STRONGEST_WORD = 0.5, 4.0, 2.0
# What each word loses in a part around the main text: its kind and words must both speak for it.
AROUND = 5.5
# Parts around the main text hold less than this many times the words outside them.
WRAPPER = 4

MAIN = {"article", "main"}
HIDDEN = {"script", "style", "title", "noscript", "template", "textarea", "select", "button", "iframe", "svg", "object"}
BOILERPLATE_TAGS = {"nav", "aside", "footer", "form", "dialog", "menu"}
BOILERPLATE_ROLES = {"navigation", "contentinfo", "complementary", "search", "form", "dialog", "alert", "alertdialog", "menu"}
# Words in class and id names of page parts around the main text.
BOILERPLATE_NAMES = {
    "ad", "ads", "adsense", "advert", "adverts", "advertisement", "advertising", "banner", "sponsor", "sponsored", "promo",
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "aside", "footer",
    "comment", "comments", "disqus", "reply", "replies",
    "cookie", "cookies", "consent", "gdpr", "notice", "popup", "modal", "newsletter", "subscribe", "signup",
}
# A page's header is not main text; the header of an article holds its title.
PAGE_HEADER = {"header", "masthead"}
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

_NAME = re.compile(r"[a-z0-9]+")
COUNTS = ["kind_inside", "kind_outside", "word_inside", "word_outside"]


@lru_cache(1 << 12)
def _element(tag: str, classes: str, name: str, role: str) -> tuple[int, str, bool, bool]:
    """Slot of an element's kind, the mark it sets, and whether it looks like boilerplate or a page header."""
    classes, name, role = classes.lower(), name.lower(), role.lower()
    names = set(_NAME.findall(f"{classes} {name}"))
    around = tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES or not names.isdisjoint(BOILERPLATE_NAMES)
    header = tag in PAGE_HEADER or role == "banner" or not names.isdisjoint(PAGE_HEADER)
    marks = "main" if role == "main" else tag if tag in MAIN else ""
    # The marks are what the weights are learned from, so they are no kinds of their own.
    kind = "div" if tag in MAIN else tag
    return crc32(f"<{kind} {classes}>".encode()) % SLOTS, marks, around, header


class PageBlocks(HTMLParser):
    """A page's text blocks in order, with the words, kind, mark and surroundings of each.

    Names such as ``sidebar`` also stand on elements around the whole page (``has-sidebar``).  So
    they don't count on elements that hold ``main``, or nearly all words outside of such parts.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        # For each block: slot of its kind, inside a mark, innermost boilerplate element.
        self.places: list[tuple] = []
        # The next boilerplate element around each one; 0 stands for none.
        self.outer = [0]
        self.wrappers = {0}
        # Open elements: (tag, slot, inside a mark, innermost boilerplate element, hidden).
        self.stack: list[tuple] = [("", 0, False, 0, False)]
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()
        self.sizes = np.array([text.count(" ") + 1 for text in self.texts], dtype=np.int64)
        words = " ".join(self.texts).lower().encode().split()
        self.words = np.fromiter(map(crc32, words), np.int64, len(words)) & (SLOTS - 1)
        self.kinds, marked, parts = np.array(self.places, dtype=np.int64).reshape(-1, 3).T
        held = np.bincount(parts, self.sizes, len(self.outer)).tolist()
        outside = sum(held[part] for part in self.wrappers)
        most, part = max((0 if i in self.wrappers else n, i) for i, n in enumerate(held))
        if most > WRAPPER * outside:
            self.wrap(part)
        self.boilerplate = np.array([i not in self.wrappers for i in range(len(held))])[parts]
        self.main = (marked == 1) & ~self.boilerplate

    def wrap(self, part: int) -> None:
        """Take a boilerplate element, and all around it, for wrappers of the main text."""
        while part not in self.wrappers:
            self.wrappers.add(part)
            part = self.outer[part]

    def updatepos(self, i, j):
        return j  # line numbers aren't needed

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            self.texts.append(text)
            self.places.append(self.stack[-1][1:4])

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
        if tag in INLINE or tag in VOID:
            if tag == "hr":
                self.end_block()
            return
        self.end_block()
        if self.stack[-1][0] == "p" and tag not in HIDDEN:
            self.stack.pop()
        _, _, main, part, hidden = self.stack[-1]
        values = dict(attrs) if attrs else {}
        slot, marks, around, header = _element(tag, *[values.get(key) or "" for key in ("class", "id", "role")])
        if marks == "main":
            self.wrap(part)
            around = False
        main = main or bool(marks)
        around = around or header and not main
        if around:
            self.outer.append(part)
            part = len(self.outer) - 1
        self.stack.append((tag, slot, main, part, hidden or tag in HIDDEN))

    def handle_startendtag(self, tag, attrs):
        if tag in VOID or tag in INLINE:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in INLINE or tag in VOID:
            return
        self.end_block()
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                break

    def handle_data(self, data):
        if not self.stack[-1][4]:
            self.text.append(data)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word and kind of block stands inside and outside the marked main text."""
    counts = np.zeros((4, SLOTS), dtype=np.int64)
    for batch in batches:
        for html in batch.column("html"):
            page = PageBlocks(html.as_py() or "")
            # Where most text is unmarked, the marks are on something else, such as teasers.
            if 2 * page.sizes[page.main].sum() > page.sizes[~page.boilerplate].sum():
                inside = np.repeat(page.main, page.sizes)
                np.add.at(counts[0], page.kinds[page.main], page.sizes[page.main])
                np.add.at(counts[1], page.kinds[~page.main], page.sizes[~page.main])
                np.add.at(counts[2], page.words[inside], 1)
                np.add.at(counts[3], page.words[~inside], 1)
    slots = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (slots, *counts[:, slots])], names=["slot", *COUNTS])


def learned_weights(pages: DataFrame) -> np.ndarray:
    """The weights of all kinds of block and of all words, learned from the pages that mark their main text."""
    counted = pages.select("html").mapInArrow(_count_words, ", ".join(f"{c} long" for c in ("slot", *COUNTS)))
    rows = counted.groupBy("slot").agg(*[F.sum(c) for c in COUNTS]).collect()  # SLOTS rows at most
    counts = np.zeros((4, SLOTS))
    for slot, *row in rows:
        counts[:, slot] = row
    inside, outside = counts[::2], counts[1::2]
    if not inside.any() or not outside.any():
        return np.zeros((2, SLOTS))
    # One more word, split as all words are, draws rare ones towards zero.
    share = inside[0].sum() / (inside[0].sum() + outside[0].sum())
    ratios = np.log((inside + share) / share) - np.log((outside + 1 - share) / (1 - share))
    bounds = np.array([[STRONGEST], [STRONGEST_WORD]])
    return np.clip(ratios, -bounds, bounds)


def main_text(html: str, weights: np.ndarray) -> str:
    """The text of the page's best region, blocks joined by one space."""
    page = PageBlocks(html)
    if not page.texts:
        return ""
    tags = weights[0][page.kinds]
    of_words = np.add.reduceat(weights[1][page.words], np.cumsum(page.sizes) - page.sizes)
    scores = of_words + page.sizes * (tags + UNKNOWN - AROUND * page.boilerplate)
    left_out = page.boilerplate & (scores <= 0)
    # The tag that opens a block costs its weight where that is negative.  The words of parts that
    # are left out in any case neither add to a region nor end it.
    scores = np.where(left_out, 0.0, scores) + np.minimum(0.0, tags)
    best, best_sum, start, total = (0, 0), 0.0, 0, 0.0
    for i, score in enumerate(scores.tolist()):
        total += score
        if total <= 0:
            start, total = i + 1, 0.0
        elif total > best_sum:
            best, best_sum = (start, i + 1), total
    return " ".join(page.texts[i] for i in range(*best) if not left_out[i])


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with their main text in a new column ``text`` (replaced if there).

    A null or empty page, and one without main text, gives an empty text.  Repeated pages are
    extracted alike.
    """
    ready(pages)
    weights = pages.sparkSession.sparkContext.broadcast(learned_weights(pages))

    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(html.as_py() or "", weights.value) for html in column], pa.string())

    return pages.withColumn("text", F.arrow_udf(extract, "string")("html"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return pages.select("page_id", "url", "text").withColumn("n_chars", F.length("text").cast("long"))
