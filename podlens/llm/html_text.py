"""Extract the main text of web pages by scoring the document tree.

Every block of text passes points to the elements above it: one for being
there, one for each comma and up to three for its length, less the share of
its characters that are links.  The parent gets them all, the next element
half, others less with distance.  The best element, or the ``article`` or
``main`` element around it, is the article; headings and paragraphs beside it
and siblings that look like more of it are kept too.  Elements that a page marks as
something else (menus, footers, adverts, comments, forms, ...) pass no points
and give no text.  A class, id or role marks an element only if all of the
name says so ("comment-list", not "side-effects" or "has-sidebar"), and never
one that holds the page's main element or first heading, or all of its text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text runs on in the block around them.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s
    samp small span strike strong sub sup time tt u var wbr""".split())
SKIPPED = frozenset("""head script style noscript template nav footer aside form button select textarea iframe object svg
    canvas audio video dialog menu""".split())
#: Words in a class, id or role that mark an element as not part of the article.
SKIPPED_NAMES = frozenset("""ad ads adbox advert adverts advertisement advertising sponsor sponsored promo promotion banner
    cookie cookies consent gdpr notice notices alert popup modal overlay comment comments disqus reply replies respond
    sidebar side menu nav navbar navigation breadcrumb breadcrumbs header masthead footer copyright share sharing social
    related recommended newsletter subscribe subscription signup login search toolbar pagination pager widget
    complementary contentinfo""".split())
#: Parts of such names that only say what kind of box, place or number it is.
NEUTRAL_NAMES = frozenset("""area bar block blocks body box button buttons bottom col container content fixed form icon icons inner
    item items left link links list main outer panel post posts primary right row secondary section site sticky text title top user
    wrap wrapper""".split())
#: How far up a block of text passes points.
REACH = 40
#: An open element of the second kind ends where one of the first begins.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
LISTS = frozenset("ul ol dl table".split())
TAG_POINTS = {"article": 25.0, "main": 15.0, "blockquote": 3.0, "td": 3.0, "pre": 3.0}
#: Kept beside the article however short they are.
BESIDE = frozenset("h1 h2 h3 h4 h5 h6 p".split())
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element:
    """An open or closed element.  ``hidden`` ones never give text, ``named`` ones are set aside by a name."""

    __slots__ = ("parent", "tag", "hidden", "named", "skipped", "points", "block", "links", "in_article", "owner")

    def __init__(self, parent: Element | None, tag: str, hidden: bool, named: bool) -> None:
        self.parent, self.tag, self.hidden, self.named = parent, tag, hidden, named
        self.block = parent.block if parent and tag in INLINE else self
        self.links = (parent.links if parent else 0) + (tag == "a")
        self.in_article = tag == "article" or bool(parent and parent.in_article)
        self.points, self.skipped, self.owner = 0.0, False, None

    def above(self) -> Iterator[Element]:
        at: Element | None = self
        while at is not None:
            yield at
            at = at.parent


class PageTree(HTMLParser):
    """Reads a page into blocks: (element, text, characters inside links)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.at = Element(None, "", False, False)
        self.elements = [self.at]
        self.open: Counter[str] = Counter()
        self.open_named: list[Element] = []
        self.blocks: list[tuple[Element, str, int]] = []
        self.pieces: list[str] = []
        self.linked = 0
        self.headed = False

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.blocks.append((self.at.block, text, self.linked))
        self.pieces, self.linked = [], 0

    def close_to(self, tags: set[str] | frozenset[str], within: frozenset[str]) -> None:
        """End the nearest open element with one of the tags, unless one of ``within`` is nearer."""
        if not any(self.open[tag] for tag in tags):
            return
        for element in self.at.above():
            if element.tag in tags:
                while self.at is not element.parent:
                    self.open[self.at.tag] -= 1
                    if self.open_named and self.open_named[-1] is self.at:
                        self.open_named.pop()
                    self.at = self.at.parent
                return
            if element.tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self.end_block()
            self.pieces.append(" " if tag == "br" else "")
            return
        if tag not in INLINE:
            self.end_block()
            self.close_to({"p"}, frozenset({"button", "table", "td", "div", "article", "section"}))
            if tag in CLOSED_BY:
                self.close_to(CLOSED_BY[tag], LISTS)
        if tag == "main" or (tag == "h1" and not self.headed):
            self.headed = True
            for element in self.open_named:  # a page's own text is in there, whatever the name
                element.named = False
            self.open_named = []
        attributes = dict(attrs)
        self.at = Element(self.at, tag, self.at.hidden or self.is_hidden(tag, attributes), self.is_named(tag, attributes))
        self.elements.append(self.at)
        self.open[tag] += 1
        if self.at.named:
            self.open_named.append(self.at)

    def is_hidden(self, tag: str, attributes: dict[str, str | None]) -> bool:
        if tag == "header":
            return not self.at.in_article
        return (tag in SKIPPED or "hidden" in attributes or attributes.get("aria-hidden") == "true"
                or bool(re.search(r"display\s*:\s*none", attributes.get("style") or "")))

    @staticmethod
    def is_named(tag: str, attributes: dict[str, str | None]) -> bool:
        if tag in ("html", "body", "article", "main"):
            return False
        for name in " ".join(attributes.get(k) or "" for k in ("class", "id", "role")).split():
            parts = {part.lower() for part in NAME_PARTS.findall(name)} - NEUTRAL_NAMES
            if parts and parts <= SKIPPED_NAMES:
                return True
        return False

    def handle_endtag(self, tag: str) -> None:
        if tag in VOID:
            return
        if tag not in INLINE:
            self.end_block()
        self.close_to({tag}, frozenset() if tag not in INLINE else frozenset({"p", "div", "td", "li", "article", "section"}))

    def handle_data(self, data: str) -> None:
        if not self.at.hidden:
            self.pieces.append(data)
            self.linked += len(data) if self.at.links else 0

    def kept_blocks(self) -> list[tuple[Element, str, int]]:
        """Blocks outside the elements that a name sets aside, or all if there are none."""
        for element in self.elements:
            element.skipped = element.named or bool(element.parent and element.parent.skipped)
        return [block for block in self.blocks if not block[0].skipped] or self.blocks


def main_text(html: str) -> str:
    """The article's blocks in page order, one a line; empty if the page has no text."""
    tree = PageTree()
    tree.feed(html)
    tree.close()
    tree.end_block()
    blocks, scored, worth = tree.kept_blocks(), {}, []
    for element, text, linked in blocks:
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * max(0.0, 1 - linked / len(text))
        worth.append(points)
        start = element.parent if element.tag in ("p", "pre", "li") and element.parent else element
        for distance, above in enumerate(islice(start.above(), REACH)):
            if above not in scored:
                scored[above] = None
                above.points = TAG_POINTS.get(above.tag, 0.0)
            above.points += points / (1, 2)[distance] if distance < 2 else points / (3 * distance)
    if not scored:
        return ""
    best = max(scored, key=lambda e: e.points)
    around = list(best.above())[::-1]
    best = next((e for tag in ("article", "main") for e in around if e.tag == tag), best)
    # Blocks belong to the best element or to one beside it.
    for element in tree.elements:
        element.owner = element if element.parent is best.parent else element.parent and element.parent.owner
    points: dict[Element, float] = {}
    for (element, _, _), own in zip(blocks, worth, strict=True):
        if element.owner is not None:
            points[element.owner] = points.get(element.owner, 0.0) + own
    enough = max(2.0, 0.2 * points.get(best, 0.0))
    kept = {e for e, p in points.items() if e is best or e.tag in BESIDE or p >= enough}
    return "\n".join(text for element, text, linked in blocks
                     if element.owner in kept and (element.owner is best or linked * 2 < len(text)))


def extract_text(html: Column | str) -> Column:
    """``string``: the main text of a page; a null page is an empty one."""

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "") for page in pages], pa.string())

    return F.arrow_udf(extract, "string").asNondeterministic()(html)
