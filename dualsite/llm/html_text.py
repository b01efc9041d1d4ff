"""Main text of web pages by tag-path ratios.

A page is cut into blocks of text, each in an element whose tags up to the root are its path. Menus,
notices, comments and the like are furniture and go wherever they stand. A class or id marks them only as a
whole name, and not on an element that holds the page's text.

An ``article``, or else ``main``, is the text if it holds most of what is left. On other pages text length
and punctuation are summed per path. A path's ratio is its text outside links a block, times its
punctuation a block; it is smoothed with the ratios of the paths under the same parent, so that a headline
stands with the paragraphs below it. Paths whose ratio comes near the page's best are content. The
innermost element around nearly all of it holds the text, and short list items and table cells in it belong
to it too. Text that is only links does so between two pieces of content, as a list of references does.

Defined results: a null, empty or text-free page gives an empty text; unclosed and misplaced tags are
read as browsers do for paragraphs and lists; other columns are kept. Time and memory grow with the
page's length, however deep its elements are nested.
"""

from __future__ import annotations

import html
import re
import sys
from collections import Counter, defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dualsite.llm.common import table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Comments, elements whose content is no page text, tags, and text. Only scripts and styles may run to the
#: end of the page; of other elements that are never closed, or closed at once, only the tag goes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(title|noscript|template|textarea|select|button|iframe|object|svg|math)\b[^>]*+(?<!/)>"
    r"[^<]*+(?:<(?!/?\2\b)[^<]*+)*+</\2\s*>"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>"
    r"|<[!?/][^>]*>"
    r"|([^<]+|<)", re.S | re.I)
INLINE = {*"a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
          "rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
          "title noscript template textarea select button iframe object svg math".split()}
VOID = {*"area base col embed hr input link meta param source track".split()}
#: An element that opens closes an open one of these, up to the nearest listed container.
CLOSES = {"li": ({"li", "p"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd", "p"}, {"dl"}),
          "dd": ({"dt", "dd", "p"}, {"dl"}), "tr": ({"tr"}, {"table"}), "option": ({"option"}, set()),
          "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
CLOSES_PARAGRAPH = ({"p"}, {"td", "th", "li", "div", "article", "section", "body"})
FURNITURE = {*"nav footer aside form dialog menu head".split()}
COMMENTS = "comments?|replies|respond|disqus"
FURNITURE_WORDS = (
    "ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|alert|popup|modal|"
    "overlay|side-?bar|widgets?|related|recommended|share|sharing|social|menu|nav|navbar|navigation|breadcrumbs?|"
    "pagination|pager|footer|site-header|page-header|masthead|newsletter|subscribe|signup|login|toolbar|tags|hidden|"
    + COMMENTS)
#: Words that can stand beside those in a name; any other word gives the name another meaning, as in ``has-sidebar``.
PLAIN_WORDS = (
    "site|page|main|post|posts|article|articles|entry|blog|global|top|bottom|left|right|primary|secondary|mobile|"
    "desktop|header|bar|box|list|item|items|link|links|button|buttons|icons?|container|wrapper|wrap|inner|outer|area|"
    r"section|block|group|panel|slot|unit|form|content|body|text|title|media|stories|news|js|\d+")
FURNITURE_NAMES = re.compile(
    rf"(?<!\S)(?:(?:{PLAIN_WORDS})[_-]+)*(?:{FURNITURE_WORDS})"
    rf"(?:[_-]+(?:{FURNITURE_WORDS}|{PLAIN_WORDS}))*(?!\S)", re.I)
COMMENT_NAMES = re.compile(rf"(?:^|[\s_-])(?:{COMMENTS})(?:$|[\s_-])", re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
PUNCTUATION = re.compile(r"[.,;:!?、。，！？]")
#: Share of the siblings' best ratio that a path gets, and share of the page's best that it needs.
SMOOTHING, THRESHOLD = 0.7, 0.1
#: Shares of a text that make an element its holder.
MOST, NEARLY_ALL = 0.5, 0.9


class Element(NamedTuple):
    """A block element. Elements are numbered as they open; the page itself is 0."""

    parent: int
    #: Number of the tags up to the root, the same for all elements with the same ones.
    path: int
    furniture: bool
    #: The outermost article around it, the outermost main element, and the innermost one with a
    #: furniture name, itself included; 0 if there is none.
    article: int
    main: int
    named: int


class Block(NamedTuple):
    """Text between two tags of block elements."""

    element: int
    text: str
    #: Characters outside links.
    plain: int


class Page:
    """Elements of a page, and its blocks of text outside furniture."""

    def __init__(self, page: str):
        self.elements = [Element(0, 0, False, 0, 0, 0)]
        self.blocks: list[Block] = []
        #: The parent of each path.
        self.paths = [0]
        self._numbers: dict[tuple[int, str], int] = {}
        self._comments: set[int] = set()
        self._holders = {0}
        self._open = [("", 0)]
        self._n_open: Counter[str] = Counter()
        self._read(page)
        self._drop_named()

    def _read(self, page: str) -> None:
        text, linked, in_link = [], 0, False
        for m in MARKUP.finditer(page):
            *_, slash, name, attributes, words = m.groups()
            if words is not None:
                text.append(words)
                linked += len(words) if in_link else 0
                continue
            name = (name or "").lower()
            if name in INLINE:
                if name == "a":
                    in_link = not slash
                elif name == "br":
                    text.append(" ")
            elif name:
                self._add_block(text, linked)
                text, linked, in_link = [], 0, False
                if slash:
                    self._close({name}, set())
                elif name not in VOID:
                    self._close(*CLOSES.get(name, CLOSES_PARAGRAPH))
                    self._add_element(name, attributes)
        self._add_block(text, linked)

    def _add_block(self, text: list[str], linked: int) -> None:
        words = " ".join(html.unescape("".join(text)).split())
        element = self._open[-1][1]
        if words and not self.elements[element].furniture:
            self.blocks.append(Block(element, words, max(0, len(words) - linked)))

    def _close(self, names: set[str], limit: set[str]) -> None:
        if not any(self._n_open[name] for name in names):
            return
        for at in range(len(self._open) - 1, 0, -1):
            name = self._open[at][0]
            if name in names:
                self._n_open.subtract(name for name, _ in self._open[at:])
                del self._open[at:]
                return
            if name in limit:
                return

    def _add_element(self, name: str, attributes: str) -> None:
        number, parent = len(self.elements), self._open[-1][1]
        _, path, furniture, article, main, named = self.elements[parent]
        furniture |= name in FURNITURE or (name == "header" and not (article or main))
        if name == "main" and not furniture:
            around = named
            while around not in self._holders:
                self._holders.add(around)
                around = self.elements[self.elements[around].parent].named
        names = ["".join(x) for x in NAMES.findall(attributes)]
        if name not in ("html", "body", "article", "main") and any(map(FURNITURE_NAMES.search, names)):
            named = number
            if any(map(COMMENT_NAMES.search, names)):
                self._comments.add(number)
        if (path, name) not in self._numbers:
            self._numbers[path, name] = len(self.paths)
            self.paths.append(path)
        self.elements.append(Element(
            parent, self._numbers[path, name], furniture, article or number * (name == "article"),
            main or number * (name == "main"), named))
        self._open.append((name, number))
        self._n_open[name] += 1

    def sizes(self, blocks: Iterable[Block]) -> list[int]:
        """Characters outside links that each element holds of these blocks."""
        sizes = [0] * len(self.elements)
        for b in blocks:
            sizes[b.element] += b.plain
        for element in range(len(sizes) - 1, 0, -1):
            sizes[self.elements[element].parent] += sizes[element]
        return sizes

    def within(self, holder: int) -> list[Block]:
        """The blocks inside an element."""
        inside = [False] * len(self.elements)
        for number, element in enumerate(self.elements):
            inside[number] = number == holder or inside[element.parent]
        return [b for b in self.blocks if inside[b.element]]

    def _drop_named(self) -> None:
        """Keep the blocks outside elements with a furniture name.

        The name does not count if the element holds the page's text: its main element, an article and
        more text than there is elsewhere, or nearly all text. Comments can be longer than what they are about.
        """
        own = Counter()
        for b in self.blocks:
            own[self.elements[b.element].named] += b.plain
        sizes = self.sizes(self.blocks)
        in_articles = self.sizes(b for b in self.blocks if self._in_article(b))
        elsewhere = sum(own[holder] for holder in self._holders)
        named = {e.named for e in self.elements} - self._holders
        for element in sorted(named, key=lambda e: (-sizes[e], e)):  # an element comes before those in it
            share = MOST if in_articles[element] else NEARLY_ALL
            around = self.elements[self.elements[element].parent].named
            if (around in self._holders and element not in self._comments
                    and sizes[element] > share * (sizes[element] + elsewhere)):
                self._holders.add(element)
                elsewhere += own[element]
        self.blocks = [b for b in self.blocks if self.elements[b.element].named in self._holders]

    def _in_article(self, block: Block) -> bool:
        element = self.elements[block.element]
        return bool(element.article or element.main)

    def article(self) -> list[Block]:
        """The blocks of the article or main element with most of the text, or of all of them together."""
        sizes = self.sizes(self.blocks)
        for holders in ({e.article for e in self.elements}, {e.main for e in self.elements}):
            holder = max(holders - {0}, key=sizes.__getitem__, default=0)
            if sizes[holder] > MOST * sizes[0] and holder:
                return self.within(holder)
        found = [b for b in self.blocks if self._in_article(b)]
        return found if sum(b.plain for b in found) >= MOST * sizes[0] else []

    def near_best(self) -> list[Block]:
        """The blocks of paths whose ratio comes near the best, and what stands with them."""
        sums = defaultdict(lambda: [0, 0, 0])
        for b in self.blocks:
            total = sums[self.elements[b.element].path]
            total[0] += 1
            total[1] += b.plain
            total[2] += len(PUNCTUATION.findall(b.text))
        ratios = {path: chars / n * (1 + marks / n) for path, (n, chars, marks) in sums.items()}
        siblings = defaultdict(float)
        for path, ratio in ratios.items():
            siblings[self.paths[path]] = max(siblings[self.paths[path]], ratio)
        fused = {path: max(ratio, SMOOTHING * siblings[self.paths[path]]) if ratio else 0
                 for path, ratio in ratios.items()}
        least = THRESHOLD * max(fused.values(), default=0)
        kept = [b for b in self.blocks if fused[self.elements[b.element].path] >= least]
        if not any(b.plain for b in kept):
            return kept
        sizes = self.sizes(b._replace(element=self.elements[b.element].parent) for b in kept)
        holder = max(e for e, size in enumerate(sizes) if size >= NEARLY_ALL * sizes[0])
        places = {id(b) for b in kept}
        inside = self.within(holder)
        content = [at for at, b in enumerate(inside) if id(b) in places]
        places.update(id(b) for at, b in enumerate(inside)
                      if ratios[self.elements[b.element].path] or content[0] < at < content[-1])
        return [b for b in self.blocks if id(b) in places]


def main_text(page: str) -> str:
    read = Page(page)
    return "\n".join(b.text for b in read.article() or read.near_best())


@F.arrow_udf(StringType())
def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py() or "") for page in pages], pa.string())


def extract(page: Column) -> Column:
    """The main text of an HTML page, one line a block."""
    return _main_texts(page)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of its ``html``; a column of that name is replaced."""
    return pages.withColumn("text", extract(F.col("html")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = extract_pages(table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
