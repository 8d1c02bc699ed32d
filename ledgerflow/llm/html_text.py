"""Main text of web pages, from a flat list of text blocks.

A page is cut into blocks at its block-level tags. Each block is described by its number of words
and share of linked words, by those of the blocks before and after it, and by the elements that it
lies in. A decision tree, trained on the small labelled table below, tells which blocks are content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Elements whose text is never shown as text of the page.
HIDDEN = frozenset("script style noscript template head title svg canvas iframe object select button textarea "
                   "annotation annotation-xml".split())
#: Elements within a line; every other tag ends a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark "
                   "q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr "
                   "math semantics mrow mi mo mn ms mtext msup msub msubsup mfrac msqrt mroot mover munder mstyle".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that may end without a tag of their own, or whose end says nothing about the page's parts.
LOOSE = INLINE | VOID | frozenset("p li dt dd tr td th thead tbody tfoot option html body h1 h2 h3 h4 h5 h6".split())
MAIN_TAGS = frozenset(("article", "main"))
SIDE_TAGS = frozenset("nav aside footer form menu dialog".split())
#: Words in class, id or role that mark a part beside the content.
SIDE_WORDS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
                       "cookie cookies footer login menu nav navbar navigation newsletter notice pagination popup "
                       "promo promoted related reply replies search share sharing sidebar signup social sponsor "
                       "sponsored subscribe toolbar widget".split())
#: Words that may stand beside those in a name: `top-menu`, `related-posts`, `ad-box-2`. With any other word,
#: as in `social-sciences` or `no-sidebar`, a name says something else.
PLAIN_WORDS = frozenset("area block bottom box container inner item items left list outer panel posts right section "
                        "site top wrap wrapper".split())
#: Names of the content itself, which then has names like `sidebar-right` for what stands around it.
CONTENT_NAMES = frozenset("article body content entry main page post story text".split())

FEATURES = ("words", "linked", "words_before", "linked_before", "words_after", "linked_after", "beside", "in_main")
#: Blocks of sample pages: the features above, then 1 for content. Made up from common page layouts.
#: `beside` is 2 within an element for such parts, and 1 if only a name says so, which can be wrong.
LABELLED_BLOCKS = np.array([
    # A menu before an article, its headline and paragraphs, then footer lines.
    (1, 1.0, 0, 0.0, 1, 1.0, 2, 0, 0), (1, 1.0, 1, 1.0, 9, 0.0, 2, 0, 0), (9, 0.0, 1, 1.0, 60, 0.0, 0, 1, 1),
    (60, 0.0, 9, 0.0, 3, 0.0, 0, 1, 1), (3, 0.0, 60, 0.0, 85, 0.1, 0, 1, 1), (85, 0.1, 3, 0.0, 1, 0.0, 0, 1, 1),
    (1, 0.0, 85, 0.1, 12, 0.0, 0, 1, 1), (12, 0.0, 1, 0.0, 0, 0.0, 2, 0, 0), (2, 1.0, 40, 0.0, 35, 0.0, 0, 1, 1),
    (6, 0.0, 1, 1.0, 8, 0.0, 1, 0, 0), (14, 0.2, 70, 0.0, 5, 1.0, 1, 1, 0), (30, 0.0, 25, 0.0, 41, 0.0, 1, 1, 0),
    (2, 0.0, 14, 0.2, 30, 0.0, 1, 1, 0), (45, 0.0, 2, 0.0, 30, 0.1, 2, 0, 0), (110, 0.0, 8, 0.0, 2, 1.0, 0, 1, 1),
    (4, 0.0, 1, 1.0, 50, 0.0, 0, 1, 1), (2, 0.0, 2, 1.0, 3, 0.0, 0, 1, 1), (1, 0.0, 1, 1.0, 1, 1.0, 0, 1, 1),
    # Pages of plain sections without an article element.
    (2, 1.0, 0, 0.0, 2, 1.0, 0, 0, 0), (2, 1.0, 2, 1.0, 7, 0.0, 0, 0, 0), (7, 0.0, 2, 1.0, 55, 0.0, 0, 0, 1),
    (55, 0.0, 7, 0.0, 48, 0.1, 0, 0, 1), (48, 0.1, 55, 0.0, 4, 0.0, 0, 0, 1), (4, 0.0, 48, 0.1, 90, 0.0, 0, 0, 1),
    (90, 0.0, 4, 0.0, 3, 1.0, 0, 0, 1), (3, 1.0, 90, 0.0, 4, 1.0, 0, 0, 0), (4, 1.0, 3, 1.0, 5, 0.0, 0, 0, 0),
    (5, 0.0, 4, 1.0, 0, 0.0, 0, 0, 0), (6, 0.7, 5, 1.0, 6, 0.8, 0, 0, 0), (20, 0.9, 6, 0.7, 20, 0.9, 0, 0, 0),
    (24, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (18, 0.0, 2, 1.0, 22, 0.0, 0, 0, 1), (22, 0.1, 18, 0.0, 6, 0.0, 0, 0, 1),
    (3, 0.0, 2, 1.0, 2, 1.0, 0, 0, 0), (4, 0.0, 3, 1.0, 3, 1.0, 0, 0, 0), (6, 0.0, 22, 0.1, 30, 0.0, 0, 0, 1),
    (3, 0.0, 2, 1.0, 50, 0.0, 0, 0, 1), (5, 0.0, 1, 1.0, 35, 0.0, 0, 0, 1), (1, 0.0, 3, 1.0, 28, 0.0, 0, 0, 1),
    (5, 0.0, 0, 0.0, 40, 0.0, 0, 0, 1), (2, 0.0, 35, 0.0, 50, 0.0, 0, 0, 1), (1, 0.0, 30, 0.0, 26, 0.0, 0, 0, 1),
    # Lists of links that belong to an article.
    (3, 1.0, 40, 0.0, 4, 1.0, 0, 1, 1), (4, 1.0, 3, 1.0, 5, 1.0, 0, 1, 1), (5, 1.0, 4, 1.0, 2, 0.0, 0, 1, 1),
    (6, 1.0, 5, 1.0, 0, 0.0, 0, 1, 1),
    # Short pages: a headline and a paragraph or two, and notes of a line.
    (1, 0.0, 0, 0.0, 8, 0.0, 0, 0, 1), (8, 0.0, 1, 0.0, 0, 0.0, 0, 0, 1), (3, 0.0, 0, 0.0, 12, 0.0, 0, 0, 1),
    (12, 0.0, 3, 0.0, 9, 0.0, 0, 0, 1), (9, 0.0, 12, 0.0, 0, 0.0, 0, 0, 1), (5, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1),
    (16, 0.1, 4, 0.0, 0, 0.0, 0, 0, 1), (4, 0.0, 3, 1.0, 10, 0.0, 0, 0, 1), (10, 0.0, 4, 0.0, 2, 1.0, 0, 0, 1),
    # Long paragraphs without links in a wrapper named after its sidebar, then real side parts.
    (70, 0.0, 6, 0.0, 85, 0.0, 1, 0, 1), (85, 0.0, 70, 0.0, 64, 0.1, 1, 0, 1), (64, 0.1, 85, 0.0, 3, 1.0, 1, 0, 1),
    (130, 0.0, 2, 1.0, 90, 0.0, 1, 0, 1), (90, 0.0, 130, 0.0, 0, 0.0, 1, 0, 1), (40, 0.0, 3, 0.0, 35, 0.0, 1, 0, 0),
    (70, 0.9, 3, 0.0, 60, 0.9, 1, 0, 0), (80, 0.0, 3, 0.0, 70, 0.0, 2, 0, 0), (75, 0.0, 2, 0.0, 90, 0.0, 1, 1, 0),
    (120, 0.0, 60, 0.0, 20, 0.5, 2, 1, 0),
    # Footers, side columns and forms of any length after long text, and short advertisements.
    (4, 0.0, 250, 0.0, 0, 0.0, 2, 0, 0), (16, 0.0, 180, 0.0, 0, 0.0, 2, 0, 0), (30, 0.0, 60, 0.0, 0, 0.0, 2, 0, 0),
    (24, 0.0, 90, 0.0, 20, 0.0, 2, 0, 0), (20, 0.0, 24, 0.0, 60, 0.0, 2, 0, 0), (200, 0.0, 120, 0.0, 90, 0.0, 2, 0, 0),
    (90, 0.0, 9, 0.0, 60, 0.0, 2, 0, 0), (6, 0.0, 45, 0.0, 50, 0.0, 2, 1, 0), (7, 0.0, 2, 1.0, 9, 0.0, 1, 0, 0),
    (9, 0.0, 80, 0.0, 70, 0.0, 1, 1, 0), (12, 0.0, 150, 0.0, 14, 0.0, 1, 0, 0),
    # Long comments of readers within an article.
    (120, 0.0, 60, 0.0, 70, 0.0, 1, 1, 0), (80, 0.0, 120, 0.0, 3, 0.0, 1, 1, 0), (65, 0.0, 20, 0.0, 2, 1.0, 1, 1, 0),
], float)


@lru_cache(maxsize=10_000)
def names_side_part(name: str) -> bool:
    """Whether a class, id or role means a part beside the content."""
    words = {word for word in re.split(r"[\W\d_]+", name) if word}
    return not words.isdisjoint(SIDE_WORDS) and words <= SIDE_WORDS | PLAIN_WORDS


class _Blocks(HTMLParser):
    """Collects (text, words, linked words, beside, in_main) for each block of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int, int]] = []  # tag, and outside it: hidden, beside, in_main
        self.state = (0, 0, 0)
        self.articles = 0
        self.linked = 0
        self.blocks: list[tuple[str, int, int, int, int]] = []
        self.text: list[str] = []
        self.link_text: list[str] = []

    def end_block(self) -> None:
        words = "".join(self.text).split()
        if words:
            links = min(len("".join(self.link_text).split()), len(words))
            self.blocks.append((" ".join(words), len(words), links, *self.state[1:]))
        self.text, self.link_text = [], []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.linked = 1
        elif tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.end_block()
        names = [name for k, v in attrs if k in ("class", "id", "role") and v for name in v.lower().split()]
        named = bool(names) and tag not in MAIN_TAGS and CONTENT_NAMES.isdisjoint(names) and any(map(names_side_part, names))
        if tag in VOID or tag in LOOSE and not named or tag in ("html", "body"):
            return
        if tag == "main" or tag == "article" and not self.articles:
            # Whatever the elements around it are called, they hold the content. Later articles may be comments.
            self.open = [(t, h, b if b == 2 else 0, m) for t, h, b, m in self.open]
            self.state = (self.state[0], self.state[1] if self.state[1] == 2 else 0, self.state[2])
        self.articles += tag == "article"
        hidden, beside, in_main = self.state
        if named and tag in INLINE:
            self.end_block()
        # A header belongs to the content only within an article.
        beside = max(beside, 2 if tag in SIDE_TAGS or tag == "header" and not in_main else int(named))
        self.open.append((tag, *self.state))
        self.state = (hidden | (tag in HIDDEN), beside, in_main | (tag in MAIN_TAGS))

    def handle_endtag(self, tag):
        if tag == "a":
            self.linked = 0
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                if tag in INLINE:
                    self.end_block()
                self.state = self.open[i][1:]
                del self.open[i:]
                return
            if tag in LOOSE and self.open[i][0] not in LOOSE:
                return  # it closes an element that is no longer tracked

    def handle_data(self, data):
        if not self.state[0]:
            self.text.append(data)
            if self.linked:
                self.link_text += (data, " ")


@dataclass(frozen=True)
class Node:
    """Either a leaf with its answer or a question: is this feature at most `limit`?"""
    answer: bool = False
    feature: int = -1
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None


def grow_tree(rows: np.ndarray, depth: int = 6) -> Node:
    """A tree on rows of features and, last, the label, that splits by least Gini impurity."""
    labels = rows[:, -1]
    leaf = Node(answer=bool(labels.mean() >= 0.5))
    if depth == 0 or labels.min() == labels.max():
        return leaf
    best = (np.inf, 0, 0.0)
    for feature in range(rows.shape[1] - 1):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            sides = labels[rows[:, feature] <= limit], labels[rows[:, feature] > limit]
            best = min(best, (sum(len(s) * s.mean() * (1 - s.mean()) for s in sides), feature, float(limit)))
    if best[0] == np.inf:
        return leaf
    low = rows[:, best[1]] <= best[2]
    return Node(False, best[1], best[2], grow_tree(rows[low], depth - 1), grow_tree(rows[~low], depth - 1))


@lru_cache(maxsize=1)
def content_tree() -> Node:
    return grow_tree(LABELLED_BLOCKS)


def is_content(features: tuple[float, ...], tree: Node) -> bool:
    while tree.low is not None:
        tree = tree.low if features[tree.feature] <= tree.limit else tree.high
    return tree.answer


def main_text(html: str, tree: Node) -> str:
    """The content blocks of a page in their order, an empty line between them."""
    page = _Blocks()
    page.feed(html)
    page.close()
    page.end_block()
    shape = [(0, 0.0), *((words, links / words) for _, words, links, _, _ in page.blocks), (0, 0.0)]
    return "\n\n".join(text for i, (text, _, _, beside, in_main) in enumerate(page.blocks, start=1)
                       if is_content((*shape[i], *shape[i - 1], *shape[i + 1], beside, in_main), tree))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """Per row of `pages`: id, url, text (empty if there is none), n_chars.

    The whole page is read; null counts as empty. Rows are independent of each other.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree = content_tree()
        for batch in batches:
            texts = [main_text(html or "", tree) for html in batch.pop("html")]
            yield batch.assign(text=texts, n_chars=[len(t) for t in texts])

    kind = pages.schema[id_col].dataType.simpleString()
    return (pages.selectExpr(f"`{id_col}` id", f"`{url_col}` url", f"`{html_col}` html")
            .mapInPandas(extract, f"id {kind}, url string, text string, n_chars long")
            .withColumnRenamed("id", id_col))
