"""Main text of web pages from text density.

A streaming parser turns a page into blocks of text, each with the number of tags met on
the way. The ratio of text to tags is smoothed over neighbouring blocks with a Gaussian,
and a threshold splits blocks into dense and sparse ones. The content region is the
element that holds most of the dense text; all its blocks belong to the result, short
ones too. Unless that is an ``article`` or ``main``, dense text beside it belongs to the
result as well, with the short blocks of the elements it fills. Elements that are never content (menus, headers, footers, sidebars, forms,
scripts, styles) and those whose name marks them as notices, adverts or comments are
left out wherever they stand; that includes the header of an article with the title in it.
A name can also tell how the page around such a part is laid out (``has-sidebar``), so marked
elements that hold the content stay. The names of headings and paragraphs mark nothing, and
the id of a section is often just its title (``related-work``): such a section goes only if
its text is sparse, or if it holds comments.

A NULL, empty or text-free page gives an empty text. Pages are read whole and alone.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from catalog_atlas.session import ship_with_tasks

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that are never part of the main text.
NEVER = frozenset("head title nav header footer aside form script style noscript template iframe svg button select textarea dialog menu".split())
#: Elements inside a line of text; all others begin a new block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Blocks that an open paragraph ends at.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: Elements that can be a content region. The first two are taken first.
ARTICLES, REGIONS = ("article", "main"), ("article", "main", "section", "div", "td", "center", "body", "html")
#: Share of all dense text that a content region holds.
REGION_SHARE = 0.7
#: Words in a class, id or role that mark an element as something else than content.
MARKED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|nav\w*|menu|breadcrumbs?|"
    r"side-?bar|header|footer|comments?|disqus|replies|respond|share|social|related|newsletter|subscribe|complementary|"
    r"contentinfo|search)(?:$|[\s_-])", re.IGNORECASE)
#: Elements of the text itself and those around all of it, whose names are no marks.
UNMARKED = frozenset("html body main article p h1 h2 h3 h4 h5 h6 blockquote pre".split())
COMMENTS = re.compile(r"comments?|disqus|replies|respond", re.IGNORECASE)
#: Weight of text in an element with a mark as its whole name (``sidebar``, not ``has-sidebar``) in the search for the content.
NAMED_WEIGHT = 0.1
#: Width of the Gaussian in blocks.
SIGMA = 1.0


class _Blocks(HTMLParser):
    """Collects ``(container, text, tags)`` of each block that may be content."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool, int]] = []  # tag, number, left out, place of the block around it or itself
        self.places: dict[str, list[int]] = defaultdict(list)  # where each tag is open
        self.parents, self.names = [0], ["html"]  # of each element, by number
        self.marked: dict[int, bool] = {}  # elements with a mark, and whether it is a whole name
        self.titled: set[int] = set()  # marked sections whose id may be their title
        self.found: list[tuple[int, str, int]] = []
        self.text: list[str] = []
        self.tags = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            around = self.open[-1][3] if self.open else -1
            self.found.append((self.open[around][1] if around >= 0 else 0, text, self.tags))
            self.tags = 0
        self.text = []

    def _close(self, place: int) -> None:
        while len(self.open) > place:
            self.places[self.open.pop()[0]].pop()

    def _mark(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        named = {name: value or "" for name, value in reversed(attrs) if name in ("class", "id", "role")}
        names = " ".join(named.values())
        if tag in UNMARKED or not MARKED.search(names):
            return
        self.marked[len(self.parents)] = any(MARKED.fullmatch(name) for name in names.split())
        others = f"{named.get('class', '')} {named.get('role', '')}"
        if tag == "section" and not MARKED.search(others) and not COMMENTS.search(names):
            self.titled.add(len(self.parents))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag not in INLINE:
            self._end_block()
        if tag == "br":
            self.text.append(" ")
        if tag in ENDS_PARAGRAPH and self.open:
            within = self.open[-1][3]
            if within >= 0 and self.open[within][0] == "p":
                self._close(within)
        if tag in VOID:
            return
        self._mark(tag, attrs)
        _, parent, out, around = self.open[-1] if self.open else ("", 0, False, -1)
        self.places[tag].append(len(self.open))
        self.open.append((tag, len(self.parents), out or tag in NEVER, around if tag in INLINE else len(self.open)))
        self.parents.append(parent)
        self.names.append(tag)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if not self.places[tag]:
            return
        at = self.places[tag][-1]
        if tag not in INLINE:
            self._end_block()
        elif self.open[-1][3] > at:
            return  # an inline end tag doesn't close the blocks inside
        self._close(at)

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.text.append(data)


def _dense(blocks: list[tuple[int, str, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Which blocks have much text for their tags, with their neighbours and by themselves."""
    density = np.array([len(text) / (tags + 1) for _, text, tags in blocks])
    reach = np.arange(-3, 4)
    weights = np.exp(-0.5 * (reach / SIGMA) ** 2)
    smooth = np.convolve(density, weights, "full")[3:-3] / np.convolve(np.ones(len(density)), weights, "full")[3:-3]
    least = min(smooth.mean(), np.median(smooth))
    return smooth >= least, density >= least


def _without_marked(page: _Blocks) -> list[tuple[int, str, int]]:
    """The blocks outside marked elements.

    Marked elements around a ``main``, around the longest ``article`` or around most of the
    dense text hold the content and count as unmarked. Several articles in an element with a
    mark as its whole name are comments or teasers; a page's only article never is.
    """
    if not page.marked or not page.found:
        return page.found
    scope, article, weight = [0], [0], [1.0]  # nearest marked element, nearest article, and weight of the text
    for n in range(1, len(page.parents)):
        parent = page.parents[n]
        scope.append(n if n in page.marked else scope[parent])
        article.append(n if page.names[n] == "article" else 0 if n in page.marked else article[parent])
        weight.append(weight[parent] * (NAMED_WEIGHT if page.marked.get(n) else 1.0))
    scopes, articles = {0: 0.0}, {0: 0}
    sizes: dict[int, list[int]] = defaultdict(lambda: [0, 0])  # sparse and dense text of each marked element
    alone = page.names.count("article") == 1
    for (container, text, _), dense in zip(page.found, _dense(page.found)[0]):
        sizes[scope[container]][int(dense)] += len(text)
        scopes[scope[container]] = scopes.get(scope[container], 0.0) + len(text) * weight[container] * dense
        if article[container] and (alone or weight[container] == 1):
            articles[article[container]] = articles.get(article[container], 0) + len(text)
    content = {max(scopes, key=scopes.get), scope[max(articles, key=articles.get)]}
    content |= {scope[n] for n, name in enumerate(page.names) if name == "main"}
    around: set[int] = set()
    for n in content:
        while n and n not in around:
            around.add(n)
            n = scope[page.parents[n]]
    content |= around
    for n in sorted(page.titled):
        if scope[page.parents[n]] in content and sizes[n][1] > sizes[n][0]:
            content.add(n)
    kept, passed = [], 0
    for container, text, tags in page.found:
        passed += tags
        if scope[container] in content:
            kept.append((container, text, passed))
            passed = 0
    return kept


def main_text(html: str | None) -> str:
    """The blocks of the content region in page order, joined by an empty line."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    blocks = _without_marked(parser)
    if not blocks:
        return ""
    dense, alone = _dense(blocks)
    held, whole, parts = ([0] * len(parser.parents) for _ in range(3))
    for (container, text, _), counts in zip(blocks, dense):
        held[container] += len(text) * int(counts)
        whole[container] += len(text)
        parts[container] += 1
    for n in range(len(parser.parents) - 1, 0, -1):  # text counts for every element around it; parents have lower numbers
        for sums in (held, whole, parts):
            sums[parser.parents[n]] += sums[n]
    full = [n for n, size in enumerate(held) if size >= REGION_SHARE * held[0] and parser.names[n] in REGIONS]
    article = max((n for n in full if parser.names[n] in ARTICLES), default=None)
    region = max((n for n in full if parts[n] > 1), default=0) if article is None else article
    around, n = {0}, region
    while n:
        n = parser.parents[n]
        around.add(n)
    inside, filled = [region == 0], [False]  # by element: within the region, and within an element of dense text beside it
    for n in range(1, len(parser.parents)):
        parent = parser.parents[n]
        inside.append(n == region or inside[parent])
        filled.append(n not in around and (filled[parent] or parser.names[n] in REGIONS and 2 * held[n] > whole[n]))
    return "\n\n".join(text for (container, text, _), by_itself in zip(blocks, alone)
                       if inside[container] or article is None and (by_itself or filled[container]))


def extracted(html: Column) -> Column:
    """The main text of a column of pages."""
    ship_with_tasks(__name__)

    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in pages], dtype=object)

    return texts(html)
