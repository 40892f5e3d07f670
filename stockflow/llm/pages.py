"""Extract the main text of web pages.

A page becomes a flat list of text blocks. A decision tree, trained on a small
table of labelled blocks, tells text from boilerplate by the word count and link
density of a block and its neighbours and by the kind of element around it.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr legend li main nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("script style noscript template head title textarea select option button svg iframe object canvas".split())
HEAD = frozenset("html head base link meta noscript script style template title".split())
MAIN = frozenset(("article", "main"))
ASIDE = frozenset("nav footer aside form menu dialog".split())
# Words in the class, id or role of an element that mark what isn't the article.
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|comments?|replies|disqus|sidebar|side|menu|nav\w*|breadcrumbs?|footer|"
    r"cookies?|consent|notice|popup|modal|newsletter|subscribe|share|sharing|social|related|recommend\w*|widget|login|signup|search|"
    r"complementary|contentinfo)(?:$|[\s_-])",
    re.I,
)
ELSEWHERE, OPEN, WITHIN = 0, 1, 2

# Kinds of blocks with their words and share of linked words. A block marked as boilerplate is no neighbour.
KINDS = {"none": ((0, 0.0),), "link": ((1, 1.0), (12, 0.8)), "line": ((1, 0.0), (5, 0.2)), "text": ((10, 0.2), (80, 0.0))}
# Blocks with the blocks before and after them that are no text of the article although nothing marks
# them: lists of links, their headings and ends, and links that stand alone.
BOILERPLATE = {
    ("link", "none", "none"), ("link", "none", "link"), ("link", "link", "none"), ("link", "link", "link"),
    ("link", "link", "line"), ("link", "link", "text"), ("link", "line", "link"), ("link", "text", "link"),
    ("line", "none", "link"), ("line", "link", "none"), ("line", "link", "link"),
}


def labelled_blocks() -> np.ndarray:
    """Words and link density of a block, the one before and the one after, the surroundings, and 1 for text of the article."""
    rows = []
    for kinds in itertools.product(("link", "line", "text"), KINDS, KINDS):
        for own, before, after in itertools.product(*(KINDS[kind] for kind in kinds)):
            around = ((ELSEWHERE, 0), (OPEN, kinds not in BOILERPLATE), (WITHIN, 1))
            rows += [(*own, *before, *after, place, is_text) for place, is_text in around]
    return np.array(rows, float)


@dataclass
class Tree:
    """A binary decision tree over numeric features, grown until its leaves are pure."""

    answer: float = 0.0
    feature: int = -1
    limit: float = 0.0
    below: Tree | None = None
    above: Tree | None = None

    @classmethod
    def grown(cls, rows: np.ndarray, labels: np.ndarray) -> Tree:
        tree = cls(answer=float(labels.mean()))
        best = len(labels) * tree.answer * (1 - tree.answer)
        for k in range(rows.shape[1]) if best else ():
            values = np.unique(rows[:, k])
            for limit in (values[1:] + values[:-1]) / 2:
                side = rows[:, k] < limit
                cost = sum(part.sum() * (1 - part.mean()) for part in (labels[side], labels[~side]))
                if cost < best - 1e-9:
                    best, tree.feature, tree.limit = cost, k, float(limit)
        if tree.feature >= 0:
            side = rows[:, tree.feature] < tree.limit
            tree.below, tree.above = cls.grown(rows[side], labels[side]), cls.grown(rows[~side], labels[~side])
        return tree

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if self.below is None or self.above is None:
            return np.full(len(rows), self.answer)
        return np.where(rows[:, self.feature] < self.limit, self.below.predict(rows), self.above.predict(rows))


@dataclass
class Block:
    surroundings: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class _Flattener(HTMLParser):
    """Collects the text blocks of a page with what surrounds them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = []
        self.blocks = [Block(OPEN)]
        self.links = self.silent = 0

    def _surroundings(self) -> int:
        return self.open[-1][1] if self.open else OPEN

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD:
            self._end_head()
        if tag == "br":
            self.blocks[-1].parts.append(" ")
        if tag in VOID and tag != "hr":
            return
        around = self._surroundings()
        marks = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        hidden = any(name == "hidden" for name, _ in attrs)
        if tag in ASIDE or hidden or (tag not in ("html", "body", "article", "main") and ASIDE_WORDS.search(marks)):
            around = ELSEWHERE
        elif tag == "header" and around != WITHIN:
            around = ELSEWHERE
        elif tag in MAIN and around == OPEN:
            around = WITHIN
        if tag in BLOCKS:
            if tag in ("p", "li") and self.open and any(name == tag for name, _ in self.open[-3:]):
                self._close(tag)
                around = self._surroundings() if around != ELSEWHERE else around
            self.blocks.append(Block(around))
        if tag not in VOID:
            self.open.append((tag, around))
            self.links += tag == "a"
            self.silent += tag in SILENT

    def _end_head(self) -> None:
        """Close a head whose end tag was left out, unless a silent element inside it is open."""
        if self.silent == 1 and any(name == "head" for name, _ in self.open):
            self._close("head")

    def _close(self, tag: str) -> None:
        if any(name == tag for name, _ in self.open):
            while True:
                name, _ = self.open.pop()
                self.links -= name == "a"
                self.silent -= name in SILENT
                if name == tag:
                    break

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)
        if tag in BLOCKS:
            self.blocks.append(Block(self._surroundings()))

    def handle_data(self, data: str) -> None:
        if self.silent and data.strip():
            self._end_head()
        if not self.silent:
            self.blocks[-1].parts.append(data)
            if self.links:
                self.blocks[-1].linked += len(data.split())


def blocks_of(html: str) -> list[Block]:
    """The text blocks of a page in order, without empty ones."""
    page = _Flattener()
    page.feed(html)
    page.close()
    return [block for block in page.blocks if block.text]


def features(blocks: list[Block]) -> np.ndarray:
    """Words and link density of each block and its neighbours, and the surroundings."""
    around = np.array([b.surroundings for b in blocks], float)
    words = np.array([len(b.text.split()) for b in blocks], float)
    own = np.column_stack([words, np.array([b.linked for b in blocks]) / np.maximum(words, 1)])
    # The nearest blocks before and after that aren't marked; row 0 stands for none.
    near = np.vstack([[0, 0], own])
    place = np.where(around != ELSEWHERE, np.arange(1, len(blocks) + 1), 0)
    before = np.maximum.accumulate(np.concatenate([[0], place[:-1]]))
    last = len(blocks) + 1
    after = np.minimum.accumulate(np.where(place, place, last)[::-1])[::-1]
    after = np.concatenate([after[1:], [last]]) % last
    return np.column_stack([own, near[before], near[after], around])


def trained_tree() -> Tree:
    """The tree for the labelled blocks."""
    table = labelled_blocks()
    return Tree.grown(table[:, :-1], table[:, -1])


def main_text(html: str, tree: Tree) -> str:
    """The article's blocks, white space inside each made one space, joined by empty lines."""
    blocks = blocks_of(html)
    if not blocks:
        return ""
    keep = tree.predict(features(blocks)) > 0.5
    return "\n\n".join(block.text for block, kept in zip(blocks, keep, strict=True) if kept)


def page_texts(pages: DataFrame) -> DataFrame:
    """Per page its main text and the number of characters; empty where html is null, empty or has no article."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tree = trained_tree()
        for column in batches:
            yield pa.array((main_text(html.as_py() or "", tree) for html in column), pa.string())

    texts = pages.select("page_id", "url", extract("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
