"""Main text of web pages: flat text blocks kept or dropped by a small decision tree.

A page is flattened into text blocks, one per stretch of text between block-level
tags. Each block is described by its words, the share of them inside links, the
same two figures of the blocks before and after it, and whether it stands in a part
that pages reserve for the article or for everything else. A decision tree that
learns from the labelled blocks below decides which blocks are the article. Inside
an article too it drops runs of linked blocks (menus), and it judges parts whose
class names only speak of page layout by their words and links alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import read_table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# Elements whose text a reader of the article doesn't see or need.
ASIDE = set(
    "nav footer aside form script style noscript template head title button select option textarea iframe object "
    "svg canvas audio video dialog menu".split()
)
ARTICLE = {"article", "main"}
# Words of class names, ids and roles for what is never the article, wherever it stands.
ASIDE_NAME = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|gdpr|notice|alert|comments?|commentlist|disqus|replies|respond|"
    r"breadcrumbs?|footer|share|sharing|related|recommended|newsletter|subscribe|signup|login|pagination|pager|skip|skiplink"
)
# Words for the layout of a page: such a part can also wrap the article or belong to it.
LAYOUT_NAME = re.compile(
    r"banner|sidebar|widget|popup|modal|overlay|menu|nav|navbar|navigation|masthead|siteheader|pageheader|social|search|toolbar"
)
# A name with one of these words tells what else the page has or lacks ("has-sidebar", "no-comments").
STATE_NAME = {"has", "with", "without", "no", "not", "layout", "theme", "open", "closed", "enabled", "disabled"}
NOT_ASIDE, LAYOUT, NEVER = 0, 1, 2
ARTICLE_NAME = re.compile(r"(?:^|\s)(?:article|article-?body|post-?(?:body|content)|entry-?content|main-?content)(?:$|\s)")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Columns of the labelled blocks, then 1 for article text. The part is 1 inside what the page marks as
# its article, -1 inside what it marks as something else or beside a marked article, otherwise 0;
# layout parts inside an article are 0 as well.
FEATURES = ("words", "link share", "words before", "link share before", "words after", "link share after", "part")
LABELLED_BLOCKS = [
    # Pages that mark their article: position decides, however short a block is.
    (80, 0.0, 60, 0.0, 70, 0.0, 1, 1),
    (1, 0.0, 60, 0.0, 40, 0.0, 1, 1),
    (9, 0.0, 0, 0.0, 90, 0.0, 1, 1),
    (4, 1.0, 50, 0.1, 50, 0.0, 1, 1),
    (12, 0.0, 3, 1.0, 2, 1.0, 1, 1),
    (30, 0.4, 2, 0.0, 1, 0.0, 1, 1),
    (2, 0.0, 6, 0.0, 0, 0.0, 1, 1),
    (6, 1.0, 40, 0.0, 0, 0.0, 1, 1),
    (3, 1.0, 0, 0.0, 60, 0.0, 1, 1),
    (20, 0.0, 2, 1.0, 0, 0.0, 1, 1),
    (5, 0.0, 2, 1.0, 0, 0.0, 1, 1),
    (6, 0.0, 2, 1.0, 3, 1.0, 1, 1),
    (1, 0.0, 2, 1.0, 2, 0.0, 1, 1),
    (5, 0.0, 2, 1.0, 40, 0.0, 1, 1),
    # A run of linked blocks is a menu, even in an article.
    (2, 1.0, 2, 1.0, 2, 1.0, 1, 0),
    (2, 1.0, 60, 0.0, 2, 1.0, 1, 0),
    (3, 1.0, 3, 1.0, 60, 0.0, 1, 0),
    (5, 1.0, 3, 1.0, 0, 0.0, 1, 0),
    (4, 1.0, 0, 0.0, 4, 1.0, 1, 0),
    (25, 0.0, 80, 0.0, 10, 0.0, -1, 0),
    (70, 0.0, 30, 0.0, 40, 0.0, -1, 0),
    (3, 1.0, 60, 0.0, 20, 0.0, -1, 0),
    (8, 0.0, 90, 0.0, 0, 0.0, -1, 0),
    (60, 0.0, 2, 1.0, 9, 0.0, -1, 0),
    (1, 1.0, 1, 1.0, 1, 1.0, -1, 0),
    (10, 0.0, 1, 1.0, 12, 0.0, -1, 0),
    (45, 0.0, 20, 0.0, 5, 0.0, -1, 0),
    (2, 1.0, 2, 1.0, 60, 0.0, -1, 0),
    # Pages that don't: length, links and neighbours decide.
    (90, 0.0, 70, 0.0, 60, 0.0, 0, 1),
    (40, 0.1, 5, 0.0, 60, 0.0, 0, 1),
    (25, 0.0, 2, 1.0, 30, 0.1, 0, 1),
    (16, 0.2, 50, 0.0, 2, 1.0, 0, 1),
    (120, 0.3, 1, 1.0, 1, 1.0, 0, 1),
    (6, 0.0, 40, 0.0, 50, 0.0, 0, 1),
    (2, 0.0, 30, 0.0, 25, 0.0, 0, 1),
    (7, 0.0, 2, 1.0, 60, 0.0, 0, 1),
    (5, 0.0, 0, 0.0, 45, 0.0, 0, 1),
    (3, 0.0, 2, 1.0, 18, 0.0, 0, 1),
    (20, 0.0, 3, 1.0, 0, 0.0, 0, 1),
    (22, 0.0, 2, 1.0, 3, 1.0, 0, 1),
    (1, 1.0, 20, 0.0, 20, 0.0, 0, 0),
    (3, 1.0, 60, 0.0, 40, 0.0, 0, 0),
    (2, 1.0, 2, 1.0, 2, 1.0, 0, 0),
    (1, 1.0, 0, 0.0, 1, 1.0, 0, 0),
    (12, 0.9, 40, 0.0, 8, 1.0, 0, 0),
    (30, 0.8, 60, 0.0, 3, 1.0, 0, 0),
    (3, 1.0, 1, 1.0, 70, 0.0, 0, 0),
    (6, 0.0, 2, 1.0, 3, 1.0, 0, 0),
    (8, 0.0, 3, 1.0, 0, 0.0, 0, 0),
    (4, 0.0, 4, 0.0, 3, 0.0, 0, 1),
    (4, 0.0, 40, 0.0, 4, 0.0, 0, 1),
    (4, 0.0, 5, 0.0, 0, 0.0, 0, 1),
    (9, 0.0, 80, 0.0, 0, 0.0, -1, 0),
    (60, 0.0, 70, 0.0, 50, 0.0, -1, 0),
    (35, 0.1, 3, 1.0, 40, 0.0, -1, 0),
    (2, 0.5, 2, 1.0, 60, 0.0, -1, 0),
]


def named_part(names: str) -> int:
    """What an element's names say it is: never the article, page layout, or neither."""
    found = NOT_ASIDE
    for name in names.split():
        words = re.split("[_-]+", name)
        if STATE_NAME.isdisjoint(words):
            # Two words can be one: side-bar, site-header.
            words += [a + b for a, b in zip(words, words[1:])]
            if any(ASIDE_NAME.fullmatch(w) for w in words):
                return NEVER
            if any(LAYOUT_NAME.fullmatch(w) for w in words):
                found = LAYOUT
    return found


@dataclass
class Block:
    text: str
    words: int
    linked: int
    in_article: bool
    aside: int


class BlockReader(HTMLParser):
    """Flattens markup into text blocks; unclosed and stray tags are tolerated."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # Open elements: name, inside the article part, kind of other part it is inside, inside a link.
        self.open: list[tuple[str, bool, int, bool]] = [("", False, NOT_ASIDE, False)]
        self.parts: list[tuple[str, bool]] = []

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(t for t, _ in self.parts).split())
            if text:
                linked = sum(len(t.split()) for t, link in self.parts if link)
                words = len(text.split())
                _, article, aside, _ = self.open[-1]
                self.blocks.append(Block(text, words, min(words, linked), article, aside))
            self.parts = []

    def close_to(self, depth: int) -> None:
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        block = tag not in INLINE
        if block:
            self.end_block()
            # A new block ends an open paragraph, and with it what was opened inside.
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] == "p":
                    self.close_to(depth)
                elif self.open[depth][0] not in INLINE:
                    break
        elif tag == "br":
            self.parts.append((" ", False))
        if tag in VOID:
            return
        _, article, aside, link = self.open[-1]
        if tag in ARTICLE and aside == LAYOUT:
            aside = NOT_ASIDE
        if tag in ASIDE or (tag == "header" and not article):
            aside = NEVER
        article = article or tag in ARTICLE
        if attrs and tag not in ("html", "body"):
            found = dict(attrs)
            names = " ".join(found.get(k) or "" for k in ("class", "id", "role")).lower()
            if names.strip() and tag not in ARTICLE:
                aside = max(aside, named_part(names))
                article = article or bool(ARTICLE_NAME.search(names))
            if "hidden" in found or found.get("aria-hidden") == "true" or HIDDEN_STYLE.search(found.get("style") or ""):
                aside = NEVER
        if not block and aside != self.open[-1][2]:
            self.end_block()
        self.open.append((tag, article, aside, link or tag == "a"))

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                if tag not in INLINE or self.open[depth][2] != self.open[depth - 1][2]:
                    self.end_block()
                self.close_to(depth)
                return
            if tag in INLINE and self.open[depth][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        self.parts.append((data, self.open[-1][3]))


def text_blocks(html: str) -> list[Block]:
    reader = BlockReader()
    reader.feed(html)
    # A tag that the page breaks off in is no text.
    if re.match("</?[A-Za-z]", reader.rawdata):
        reader.rawdata = ""
    reader.close()
    reader.end_block()
    return reader.blocks


def _part(block: Block, marked: bool) -> int:
    if block.aside == NEVER or not block.in_article and (marked or block.aside):
        return -1
    return int(block.in_article and not block.aside)


def features(blocks: list[Block]) -> np.ndarray:
    """One row of ``FEATURES`` per block."""
    own = np.array([(b.words, b.linked / b.words) for b in blocks], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    before, after = np.vstack([edge, own[:-1]])[: len(own)], np.vstack([own[1:], edge])[: len(own)]
    article = any(b.in_article for b in blocks)
    part = [_part(b, article) for b in blocks]
    return np.hstack([own, before, after, np.array(part, float).reshape(-1, 1)])


def grow_tree(x: np.ndarray, y: np.ndarray) -> tuple | int:
    """A classification tree: (feature, threshold, tree below or at it, tree above it), or a class."""
    if len(set(y.tolist())) == 1:
        return int(y[0])
    best = None
    # The part of the page is tried first, so that it wins ties.
    for feature in (6, 1, 0, 2, 4, 3, 5):
        values = np.unique(x[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] <= threshold
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (y[low], y[~low]))
            if best is None or impurity < best[0] - 1e-9:
                best = (impurity, feature, float(threshold), low)
    if best is None:
        return int(y.mean() >= 0.5)
    _, feature, threshold, low = best
    return feature, threshold, grow_tree(x[low], y[low]), grow_tree(x[~low], y[~low])


@cache
def block_tree() -> tuple | int:
    table = np.array(LABELLED_BLOCKS, float)
    return grow_tree(table[:, :-1], table[:, -1])


def decide(tree: tuple | int, row: np.ndarray) -> bool:
    while not isinstance(tree, int):
        feature, threshold, low, high = tree
        tree = low if row[feature] <= threshold else high
    return bool(tree)


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    blocks = text_blocks(html or "")
    return "\n".join(b.text for b, row in zip(blocks, features(blocks)) if decide(block_tree(), row))


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    There is one output row per input row, repeated rows and rows without an id
    included. NULL, empty and broken markup give what text there is, or an empty
    one. Other columns are ignored.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch.column(2)]
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])

    return rows.mapInArrow(extract, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the folder."""
    return extract_text(read_table(spark, folder, "pages"))
