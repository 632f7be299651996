"""Main-text extraction from web pages by scoring the element tree.

Every paragraph earns points for its length and its commas and passes them to
the elements around it, half as many with each level.  An element's points count
by the share of its text that isn't links.  The best element holds the article;
its siblings stay if they score well enough themselves or have text of their own
with few links.  So does everything with few links in the `article` or `main`
element around it, such as a title or a short section, but not other articles
in there.

Class names like `sidebar` mark parts that go.  But a whole page may be wrapped in
`content sidebar-right` or in a form.  A marked element that has other names too,
or most of the page's text, only scores lower, and stays if the best element
lies in it all the same.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tollgate.llm.texts import batches, map_texts

# Elements that never hold article text, and words in class, id or role that mark such parts.
DROPPED = frozenset("script style noscript template svg math iframe object canvas head title nav header footer aside button select option textarea input label dialog menu".split())
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice popup modal newsletter subscribe "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar aside footer header masthead related recommended share sharing social comment comments respond disqus replies pagination pager".split()
)
BLOCKS = frozenset("html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption blockquote pre figure figcaption address hr details summary center".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

# What a new element ends: an open paragraph, or the item or cell before it.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LISTS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"}, "option": {"select"}}

SIBLING_SHARE = 0.2
# What points inside a marked element count if it isn't dropped at once: with other names beside the mark, and without.
DOUBTFUL_SHARE = 0.3
MARKED_SHARE = 0.03
_MARK_WORDS = re.compile(r"[a-z]+")


def marks(tag: str, attrs: list[tuple[str, str | None]]) -> tuple[bool, bool]:
    """Whether an element's tag, class, id or role says that it isn't part of an article, and whether other names leave that in doubt."""
    if tag in ("html", "body", "main"):
        return False, False
    found, doubt = tag == "form", tag == "form"
    for name, value in attrs:
        for token in (value or "").lower().split() if name in ("class", "id", "role") else ():
            words = _MARK_WORDS.findall(token)
            if words and words[0] not in ("has", "with", "no", "layout") and not MARKS.isdisjoint(words):
                found = True
            else:
                doubt = True
    return found, found and doubt


class Element:
    """A block of the page; `own` values count the text directly in it, the others all text below as well."""

    __slots__ = ("tag", "parent", "dropped", "marked", "doubtful", "weight", "own_points", "own_length", "own_links", "points", "length", "links", "pieces")

    def __init__(self, tag: str, parent: Element | None, dropped: bool, marked: bool = False, doubtful: bool = False):
        self.tag, self.parent, self.dropped, self.marked, self.doubtful = tag, parent, dropped, marked, doubtful
        self.weight = 1.0
        self.own_points, self.own_length, self.own_links = 0.0, 0, 0
        self.pieces: list[str] = []

    def share(self) -> float:
        return 1.0 if not self.marked else DOUBTFUL_SHARE if self.doubtful else MARKED_SHARE

    def few_links(self) -> bool:
        return self.links * 4 < self.length

    def score(self) -> float:
        return self.points * (1 - self.links / self.length) if self.length else 0.0


class PageTree(HTMLParser):
    """Builds the tree of block elements; inline markup only adds its text to the block around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.now = Element("", None, False)
        self.elements = [self.now]  # parents come before their children
        self.open: dict[str, int] = {}
        self.links = 0
        self.blocks: list[tuple[Element, str]] = []
        self.link_letters = 0

    def end_block(self) -> None:
        """Closes the run of text in the current block."""
        element = self.now
        text = " ".join("".join(element.pieces).split())
        element.pieces = []
        if text and not element.dropped:
            self.blocks.append((element, text))
            element.own_points += 1 + text.count(",") + min(len(text) / 100, 3)
            element.own_length += len(text)
            element.own_links += min(self.link_letters, len(text))
        self.link_letters = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self.end_block()
            elif tag == "br":
                self.now.pieces.append(" ")
            return
        if tag == "a":
            self.links += 1
        dropped, (marked, doubtful) = tag in DROPPED, marks(tag, attrs)
        if tag in BLOCKS:
            self.leave({"p", "h1", "h2", "h3", "h4", "h5", "h6"} if tag[0] == "h" and tag != "html" else {"p"}, BLOCKS - {"p"})
            self.leave(ENDS.get(tag, set()), LISTS.get(tag, set()))
        elif not dropped and not marked:
            return
        self.end_block()
        self.now = Element(tag, self.now, self.now.dropped or dropped, marked, doubtful)
        self.elements.append(self.now)
        self.open[tag] = self.open.get(tag, 0) + 1

    def leave(self, tags: set[str], limits: set[str] | frozenset[str]) -> None:
        """Ends the nearest open element with one of these tags, unless a limit comes first."""
        if not any(self.open.get(tag) for tag in tags):
            return
        element = self.now
        while element.tag not in tags:
            if element.tag in limits:
                return
            element = element.parent
        self.end_block()
        while self.now is not element.parent:
            self.open[self.now.tag] -= 1
            self.now = self.now.parent

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        self.leave({tag}, frozenset())

    def handle_data(self, data: str) -> None:
        self.now.pieces.append(data)
        if self.links:
            self.link_letters += len(data.strip())

    def close_all(self) -> None:
        """Reads what is left at the end of the page and closes every open element."""
        HTMLParser.close(self)
        while self.now is not None:
            self.end_block()
            self.now = self.now.parent

    def add_up(self) -> None:
        """Sums lengths, links and points from the leaves to the root, without dropped elements."""
        for element in self.elements:
            element.points, element.length, element.links = 0.0, element.own_length, element.own_links
        for element in reversed(self.elements[1:]):
            if not element.dropped:
                above = element.parent
                above.length += element.length
                above.links += element.links
                above.points += (element.own_points + element.points / 2) * element.share()

    def drop_marked(self, kept: set[int]) -> None:
        """Drops marked elements and all in them, except some that only lose weight."""
        for element in self.elements[1:]:
            above = element.parent
            stays = not element.marked or id(element) in kept
            element.dropped = element.dropped or above.dropped or not stays
            element.weight = above.weight * element.share()


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by blank lines; empty if there is none."""
    tree = PageTree()
    tree.feed(html or "")
    tree.close_all()
    tree.add_up()
    most = tree.elements[0].length / 2
    tree.drop_marked({id(e) for e in tree.elements if e.doubtful or e.length > most})
    tree.add_up()
    holders: dict[int, Element] = {}
    for element, _ in tree.blocks:
        while element is not None and not element.dropped and id(element) not in holders:
            holders[id(element)] = element
            element = element.parent
    if not holders:
        return ""
    best = max(holders.values(), key=lambda e: e.score() * e.weight)
    around, above = None, {}
    element = best
    while element is not None:
        above[id(element)] = element
        if around is None and element.tag in ("article", "main"):
            around = element
        element = element.parent
    tree.drop_marked(set(above))

    enough = SIBLING_SHARE * best.score()
    chosen: set[int] = set()  # the best element, its good siblings, and all in them
    nearby: set[int] = set()  # the article or main element around it, without other articles
    for element in tree.elements:
        sibling = element.parent is best.parent and (element.score() >= enough or element.own_length and element.few_links())
        if element is best or sibling or id(element.parent) in chosen:
            chosen.add(id(element))
        if element is around or id(element.parent) in nearby and element.tag != "article":
            nearby.add(id(element))
    kept = (text for e, text in tree.blocks if not e.dropped and (id(e) in chosen or id(e) in nearby and e.few_links()))
    return "\n\n".join(kept)


def extract(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """The columns `keep` (all but the page's source by default), then `text` with the main text of each page.

    NULL and empty pages have an empty text.
    """
    kept = [c for c in (keep if keep is not None else pages.columns) if c not in (html, "text")]

    def extracted(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows, 500):
            texts = pa.array([main_text(page) for page in batch.column(0).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], texts], names=[*kept, "text"])

    fields = T.StructType([*(pages.schema[c] for c in kept), T.StructField("text", T.StringType())])
    return map_texts(pages.select(pages[html].alias("_page"), *kept), extracted, fields)
