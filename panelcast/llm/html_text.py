"""Main text of web pages by the text density of their tag paths.

Text nodes that share a path of tags from the root play the same part on a page: the paragraphs
of an article share one, the entries of a menu another. Long, punctuated text marks the paths
that carry content. The element that holds all of it, with its heading, is the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_table

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr br".split())
#: Elements that hold no article text.
HIDDEN = frozenset("script style head title noscript template iframe object svg canvas nav footer aside button "
                   "select textarea menu dialog".split())
#: Elements that a following start tag of the same group closes.
IMPLIED = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
           "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Start tags that also close an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header "
                           "hr main nav ol p pre section table ul".split())
#: Elements that belong to an article and can't be one.
PARTS = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre figure figcaption table tbody thead tr td th".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in a class, id or role that mark menus, notices, adverts and reader comments.
ASIDE = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|complementary|"
                   r"contentinfo|cookies?|consent|disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|"
                   r"pagination|popup|promo|promoted|recommended|related|replies|share|sharing|sidebar|site-header|social|"
                   r"sponsor|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])", re.IGNORECASE)
#: Names of lists of reader comments or of other articles, whose entries may be article elements.
LISTS = re.compile(r"(?:^|\s)(?:comments?|replies|related|recommended)(?:[_-](?:area|articles|list|posts|section|stories|thread))?"
                   r"(?:$|\s)", re.IGNORECASE)


@dataclass(slots=True)
class _Element:
    """An open or closed element, with what holds for all inside it.

    ``number`` counts elements in page order and ``last`` is the highest inside, so one element
    encloses another if its range holds the other's number. ``path`` numbers the tags from the root.
    """

    tag: str
    number: int
    outer: _Element | None = None
    path: int = 0
    last: int = 0
    hidden: bool = False
    in_article: bool = False
    in_main: bool = False
    in_heading: bool = False
    aside: _Aside | None = None

    def around(self) -> Iterator[_Element]:
        """This element and those around it, from the inside out."""
        element = self
        while element:
            yield element
            element = element.outer


@dataclass(slots=True)
class _Aside:
    """An element whose name marks it as an aside, and the texts inside it.

    ``around`` is the next aside outside it; ``dense`` and ``in_articles`` count characters.
    """

    around: _Aside | None
    lists: bool
    in_lists: bool
    in_article: bool
    in_main: bool
    has_article: bool = False
    dense: int = 0
    in_articles: int = 0
    out: bool = False


class _Page(HTMLParser):
    """Collects a page's pieces of text outside hidden elements, by block, with the element of each.

    Whether an aside is left out depends on what it holds, so its text is collected too.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = _Element("", 0)
        self.open = [self.root]
        self.open_tags: Counter[str] = Counter()
        self.elements = 0
        self.paths: dict[tuple[int, str], int] = {}
        self.asides: list[_Aside] = []
        self.pieces: list[tuple[str, _Aside | None]] = []
        self.blocks: list[tuple[list[tuple[str, _Aside | None]], _Element]] = []
        self.holder = self.root

    def read(self, html: str) -> None:
        self.feed(html)
        if self.rawdata.startswith(("<!", "<?")):
            self.rawdata = ""  # A comment or declaration without an end takes the rest of the page.
        self.close()
        self._close(1)
        self.end_block()
        self.root.last = self.elements

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """``<![...>`` is a comment up to the next bracket, whatever it says."""
        return self.rawdata.find(">", i) + 1 or -1

    def end_block(self) -> None:
        if self.pieces:
            self.blocks.append((self.pieces, self.holder))
        self.pieces = []

    def texts(self) -> list[tuple[str, _Element]]:
        """The blocks that have text outside the asides left out so far."""
        joined = ((" ".join("".join([x for x, aside in pieces if not (aside and aside.out)]).split()), element)
                  for pieces, element in self.blocks)
        return [(text, element) for text, element in joined if text]

    def leave_out(self) -> None:
        """Mark the asides to leave out, with all asides inside them.

        One that holds an article or main element is a wrapper and stays, unless it lists comments
        or other articles. So does one with most of the dense text, if it is part of an article or
        no article has text outside it.
        """
        blocks = self.texts() if self.asides else []
        if not blocks:
            return
        paths = _content_paths(blocks)
        articles = any(element.in_article for _, element in blocks)
        page = _Aside(None, False, False, False, False)
        for pieces, element in self.blocks:
            inside = element.in_article if articles else element.in_main
            for text, aside in pieces:
                size = len(text.strip())
                (aside or page).dense += size * (element.path in paths)
                (aside or page).in_articles += size * (inside and not (aside and aside.in_lists))
        for aside in reversed(self.asides):
            (aside.around or page).dense += aside.dense
            (aside.around or page).in_articles += aside.in_articles
        for aside in self.asides:
            wraps = aside.has_article and not aside.lists
            inside = aside.in_article if articles else aside.in_main
            elsewhere = page.in_articles > aside.in_articles and (aside.lists or not inside)
            aside.out = bool(aside.around and aside.around.out) or (
                not wraps and (elsewhere or 2 * aside.dense <= page.dense))

    def _close(self, index: int) -> None:
        if any(x.tag not in INLINE for x in self.open[index:]):
            self.end_block()
        for element in self.open[index:]:
            element.last = self.elements
            self.open_tags[element.tag] -= 1
        del self.open[index:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        closes = IMPLIED.get(tag, set()) | ({"p"} if tag in ENDS_PARAGRAPH else set())
        if any(self.open_tags[x] for x in closes):
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag in closes:
                    self._close(i)
                    break
                if self.open[i].tag not in INLINE and self.open[i].tag not in PARTS:
                    break
        if tag not in INLINE:
            self.end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            return
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        outer = self.open[-1]
        self.elements += 1
        in_article, in_main = outer.in_article or tag == "article", outer.in_main or tag == "main"
        element = _Element(
            tag, self.elements, outer,
            path=outer.path if tag in INLINE else self.paths.setdefault((outer.path, tag), len(self.paths) + 1),
            hidden=(outer.hidden or tag in HIDDEN or (tag == "header" and not (outer.in_article or outer.in_main))
                    or any(k == "hidden" for k, _ in attrs)),
            in_article=in_article, in_main=in_main, in_heading=outer.in_heading or tag in HEADINGS, aside=outer.aside)
        around = outer.aside
        if tag in ("article", "main") and not element.hidden:
            while around and not around.has_article:
                around.has_article = True
                around = around.around
        elif not element.hidden and tag not in ("html", "body") and (tag == "form" or ASIDE.search(named)):
            lists = bool(LISTS.search(named))
            element.aside = _Aside(around, lists, lists or bool(around and around.in_lists), outer.in_article, outer.in_main)
            self.asides.append(element.aside)
        self.open.append(element)
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self.open_tags[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self._close(i)
                return
            if tag in INLINE and self.open[i].tag not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        inside = self.open[-1]
        if inside.hidden:
            return
        if not self.pieces:
            self.holder = next(x for x in inside.around() if x.tag not in INLINE)
        self.pieces.append((data, inside.aside))


def _content_paths(blocks: list[tuple[str, _Element]]) -> set[int]:
    """Tag paths whose text is dense.

    A path's ratios are its characters and its punctuation marks per block. Both are smoothed
    over neighbouring paths in page order and multiplied; a path counts as content if the result
    reaches the mean over all text less half its deviation.
    """
    totals: dict[int, list[int]] = {}
    for text, element in blocks:
        total = totals.setdefault(element.path, [0, 0, 0])
        total[0] += 1
        total[1] += len(text)
        total[2] += sum(map(text.count, ".,;:!?"))
    count, chars, marks = np.array(list(totals.values()), float).T
    weights = np.array([0.1, 0.8, 0.1])
    smooth = [np.convolve(np.pad(x / count, 1, "edge"), weights, "valid") for x in (chars, marks + 1)]
    score = np.log1p(smooth[0] * smooth[1])
    mean = np.average(score, weights=chars)
    least = mean - 0.5 * np.sqrt(np.average((score - mean) ** 2, weights=chars))
    return {path for path, x in zip(totals, score) if x >= least - 1e-9}


def _article(blocks: list[tuple[str, _Element]]) -> _Element:
    """The element that holds all dense text and the last heading before it.

    If article or main elements enclose that, the outermost of them is taken, so that titles and
    short sections beside the dense text stay.
    """
    paths = _content_paths(blocks)
    dense = [i for i, (_, element) in enumerate(blocks) if element.path in paths]
    titles = [i for i, (_, element) in enumerate(blocks) if element.in_heading]
    first = min(set(dense) - set(titles), default=dense[0])
    held = [blocks[i][1] for i in dense + [i for i in titles if i < first][-1:]]
    last = max(x.number for x in held)
    shared = [x for x in min(held, key=lambda x: x.number).around() if x.last >= last]
    wholes = [x for x in shared if x.tag in ("article", "main")]
    return wholes[-1] if wholes else next(x for x in shared if x.tag not in PARTS)


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by line breaks; empty if there is none."""
    page = _Page()
    page.read(html or "")
    page.leave_out()
    blocks = page.texts()
    if not blocks:
        return ""
    article = _article(blocks)
    return "\n".join(text for text, element in blocks if article.number <= element.number <= article.last)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, ``text`` and n_chars of every page.

    Character references are decoded and white space inside a block becomes one space. Null or
    empty html, and pages without an article, give an empty text.
    """
    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    return (pages.select("page_id", "url", text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of all pages."""
    return extract_text(read_table(spark, tables, "pages"))
