"""Main text of web pages by text-to-tag ratio.

A streaming parser cuts the page into blocks and counts each block's text and
tags.  The ratios, smoothed with a Gaussian over neighbouring blocks, are split
by a threshold; the blocks above it are content regions.  They tell which
element holds the article, and every block of that element is kept, short ones
too, apart from marked page furniture.  A mark in a class, id or role counts
only if its element holds neither an article nor most of the content.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carbonlens.llm.words import slices

#: Elements whose whole content is page furniture.
FURNITURE = frozenset("nav footer aside form script style noscript template head title iframe svg object "
                      "button select textarea dialog menu canvas audio video".split())
#: Words in class, id or role that mark page furniture.
MARKS = frozenset("ad ads advert advertisement advertising adverts banner sponsor sponsored promo nav navbar navigation "
                  "menu breadcrumb breadcrumbs footer sidebar masthead cookie cookies consent notice notices alert popup "
                  "modal newsletter subscribe comment comments disqus replies share sharing social related "
                  "pagination pager toolbar widget search contentinfo complementary".split())
#: Words that may stand beside them in a name that marks page furniture.
FILLERS = frozenset("area articles bar block box buttons container content form items links list posts section signup "
                    "slot stories top bottom left right unit wrap wrapper".split())
HOLDERS = frozenset("html body main article section div table tbody tr td th ul ol dl blockquote header figure "
                    "center details".split())
BREAKS = HOLDERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre hr address figcaption caption summary".split())
VOID = frozenset("br hr img input meta link area base col embed source track wbr".split())


@dataclass
class Block:
    """One block of text: its pieces, tags, characters inside links, and the innermost element that holds it."""

    holder: int
    heading: bool = False
    pieces: list[str] = field(default_factory=list)
    tags: int = 0
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.pieces).split())


def names_furniture(tag: str, attrs: list[tuple[str, str | None]], inside: bool) -> bool:
    """Whether class, id or role mark an element as page furniture.

    Outside an article one furniture word in a container's name is enough.
    Elsewhere the whole name must be made of such words: ``related-posts`` is
    furniture, ``related-work`` isn't.  Inside an article only containers count,
    never a paragraph.
    """
    if inside and tag not in HOLDERS:
        return False
    for name, value in attrs:
        for mark in value.lower().split() if name in ("class", "id", "role") and value else ():
            parts = {part for part in re.split(r"[^a-z]+", mark) if part}
            if parts & MARKS and (tag in HOLDERS and not inside or parts <= MARKS | FILLERS):
                return True
    return False


class PageReader(HTMLParser):
    """Cuts a page into blocks as the parser's events arrive; furniture is left out.

    Elements are numbered in page order and know their parent, so a tag costs
    the same at any depth.  Element 0 stands for the page.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.parents, self.tags, self.marked = [0], [""], [False]
        self.open: list[tuple[str, int, bool]] = []
        self.names: Counter[str] = Counter()
        self.mains: list[int] = []
        self.outer: list[int] = []
        self.hidden = self.links = 0
        self.block = Block(0)

    def _break(self, tag: str = "") -> None:
        if self.block.pieces:
            self.blocks.append(self.block)
        heading = len(tag) == 2 and tag[0] == "h" and tag[1].isdigit()
        self.block = Block(self.open[-1][1] if self.open else 0, heading)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.block.tags += 1
        if tag == "br":
            self.block.pieces.append(" ")
        if tag == "a":
            self.links += 1
        inside = self.names["article"] + self.names["main"] > 0
        free = tag in VOID or tag in ("html", "body", "main", "article")
        hidden = not free and (tag in FURNITURE or tag == "header" and not inside)
        marked = not free and not hidden and names_furniture(tag, attrs, inside)
        if hidden or marked or tag in HOLDERS:
            place = len(self.parents)
            self.parents.append(self.open[-1][1] if self.open else 0)
            self.tags.append(tag)
            self.marked.append(marked)
            self.open.append((tag, place, hidden))
            self.names[tag] += 1
            self.hidden += hidden
            if tag == "main" and not self.hidden:
                self.mains.append(place)
            elif tag == "article" and not self.hidden and not inside:
                self.outer.append(place)
        if hidden or marked or tag in BREAKS:
            self._break(tag)

    def handle_endtag(self, tag: str) -> None:
        self.block.tags += 1
        if tag == "a":
            self.links = max(0, self.links - 1)
        closes = self.names[tag] > 0
        last = "" if closes else tag
        while last != tag:
            last, _, hidden = self.open.pop()
            self.names[last] -= 1
            self.hidden -= hidden
        if closes or tag in BREAKS:
            self._break()

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.block.pieces.append(data)
            self.block.linked += len(data) * (self.links > 0)

    def within(self, places: Iterable[int], amounts: Iterable[float]) -> list[float]:
        """For every element, the sum of the amounts placed in it or in elements that it holds."""
        sums = [0.0] * len(self.parents)
        for place, amount in zip(places, amounts):
            sums[place] += amount
        for place in range(len(sums) - 1, 0, -1):
            sums[self.parents[place]] += sums[place]
        return sums

    def held_by(self, flags: list[bool]) -> list[bool]:
        """For every element, whether it or an element that holds it is flagged."""
        found = list(flags)
        for place in range(1, len(found)):
            found[place] = found[place] or found[self.parents[place]]
        return found


def content(ratios: np.ndarray, radius: int = 2) -> np.ndarray:
    """Which blocks are content: smoothed text-to-tag ratio above half its mean by characters."""
    reach = np.arange(-radius, radius + 1)
    kernel = np.exp(-reach ** 2 / (2 * (radius / 2) ** 2))
    padded = np.pad(ratios, radius, mode="edge")
    smooth = np.convolve(padded, kernel / kernel.sum(), mode="valid")
    return smooth >= 0.5 * (smooth ** 2).sum() / max(smooth.sum(), 1e-9)


def without_furniture(blocks: list[tuple[Block, str]], reader: PageReader) -> list[tuple[Block, str]]:
    """The blocks outside marked elements, except those that hold the article.

    That is a main element or a single article (several are a list of teasers),
    or, on a page without such an article, most of the content.
    """
    if not any(reader.marked) or not blocks:
        return blocks
    mains = reader.within(reader.mains, [1] * len(reader.mains))
    outer = reader.within(reader.outer, [1] * len(reader.outer))
    holds = [m > 0 or n == 1 for m, n in zip(mains, outer)]
    dropped = reader.held_by([mark and not held for mark, held in zip(reader.marked, holds)])
    article = reader.held_by([tag in ("article", "main") for tag in reader.tags])
    if not any(article[b.holder] and not dropped[b.holder] for b, _ in blocks):
        sizes = np.array([len(text) - min(b.linked, len(text)) for b, text in blocks], dtype=float)
        chosen = content(sizes / np.array([max(1, b.tags) for b, _ in blocks]))
        votes = reader.within((b.holder for b, _ in blocks), (sizes * chosen).tolist())
        most = 0.5 * sizes[chosen].sum()
        dropped = reader.held_by([mark and not held and vote <= most
                                  for mark, held, vote in zip(reader.marked, holds, votes)])
    return [(b, text) for b, text in blocks if not dropped[b.holder]]


def main_text(html: str | None) -> str:
    """The article of a page, one block per line; empty if there is none."""
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    reader._break()
    blocks = without_furniture([(b, text) for b in reader.blocks if (text := b.text)], reader)
    if not blocks:
        return ""
    sizes = np.array([len(text) for _, text in blocks], dtype=float)
    chosen = content(sizes / np.array([max(1, b.tags) for b, _ in blocks]))
    votes = reader.within((b.holder for b, _ in blocks), (sizes * chosen).tolist())
    enough = 0.5 * sizes[chosen].sum()
    innermost = lambda fits: max((k for k in range(1, len(votes)) if fits(k)), default=0)
    inside = lambda place: reader.held_by([k == place for k in range(len(votes))])
    article = innermost(lambda k: reader.tags[k] in ("article", "main") and votes[k] > enough)
    if article:
        kept = inside(article)
        return "\n".join(text for b, text in blocks if kept[b.holder])
    kept = inside(innermost(lambda k: votes[k] > 0 and votes[k] >= 1.6 * enough))
    first, last = np.flatnonzero(chosen)[[0, -1]]
    while first > 0 and blocks[first - 1][0].heading:
        first -= 1
    return "\n".join(text for i, (b, text) in enumerate(blocks)
                     if (kept[b.holder] or first <= i <= last)
                     and (b.linked < 0.9 * len(text) or first <= i <= last and chosen[i]))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages (page_id, url, html)``.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out.  White space inside a block, line
    breaks included, becomes one space.  A null, empty or textless page gives
    an empty text.  Repeated rows are read each; other columns are not read.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [main_text(x.as_py()) for x in part.column("html")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                     pa.array([len(x) for x in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.selectExpr("cast(page_id as bigint) page_id", "url", "html").mapInArrow(
        read, "page_id bigint, url string, text string, n_chars bigint")
