"""The article of a web page, without what surrounds it.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are known
by their elements, roles and class names and left out first. Every paragraph left gives points,
more for length and commas, to the element around it and half as many to each element further out.
Points are discounted by the share of text inside links. The element with the most points is the
article's container; parts beside it that read like text are kept, too.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary
table tbody td tfoot th thead tr ul""".split())
# Blocks that hold text rather than other blocks; their points go to the element around them.
PARAGRAPHS = frozenset("p pre li dd dt td th blockquote figcaption caption summary".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An open element that the same start tag closes, and the elements in which it stays open.
CLOSED_BY_NEXT = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("table", "tr"),
                  "th": ("table", "tr"), "option": ("select",)}

# Elements and roles that never hold the article.
SURROUNDINGS = frozenset("""nav footer aside form script style noscript template iframe object svg canvas audio video
button select textarea datalist dialog menu title""".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
# Words in class names and ids that mark surroundings.
MARKS = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner comment
comments disqus respond replies nav navbar navigation menu breadcrumb breadcrumbs sidebar aside footer header masthead
cookie cookies consent gdpr notice notices newsletter subscribe subscription signup login popup modal overlay share
sharing social related recommended recommendations widget toolbar pagination pager search""".split())
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")

LINKED = 0.5      # a part with more of its text in links is a list of links, not text
SIBLING = 0.2     # points that a part beside the container needs, as a share of the container's


def _is_marked(tag: str, attrs: dict[str, str | None]) -> bool:
    if (attrs.get("role") or "").lower() in ROLES or "hidden" in attrs or attrs.get("aria-hidden") == "true":
        return True
    if re.search(r"display\s*:\s*none", attrs.get("style") or ""):
        return True
    words = [w.lower() for w in WORDS.findall(f"{attrs.get('class') or ''} - {attrs.get('id') or ''}")]
    # "with-sidebar" or "no-ads" speak of something else on the page.
    return any(w in MARKS and (i == 0 or words[i - 1] not in ("with", "has", "no")) for i, w in enumerate(words))


class _Page(HTMLParser):
    """Elements in page order, each with its parent, and the pieces of text between the tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.dropped, self.marked = ["body"], [0], [False], [False]
        self.path = [0]
        self.open: Counter[str] = Counter()
        self.block = 0
        self.links = 0
        self.pieces: list[tuple[int, int, bool, str]] = []    # element, block, in a link, text

    def _close_to(self, depth: int) -> None:
        for element in self.path[depth:]:
            tag = self.tags[element]
            self.open[tag] -= 1
            self.links -= tag == "a"
            self.block += tag in BLOCKS
        del self.path[depth:]

    def _close(self, tag: str, within: tuple[str, ...] = ()) -> None:
        """End the innermost open ``tag``, unless an element of ``within`` lies between."""
        if not self.open[tag]:
            return
        for depth in range(len(self.path) - 1, 0, -1):
            here = self.tags[self.path[depth]]
            if here == tag:
                return self._close_to(depth)
            if here in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCKS:
            self._close("p")
            self.block += 1
        if tag in CLOSED_BY_NEXT:
            for other in ("td", "th") if tag in ("td", "th") else ("dt", "dd") if tag in ("dt", "dd") else (tag,):
                self._close(other, CLOSED_BY_NEXT[tag])
        if tag in EMPTY:
            self.handle_data(" ")
            return
        named = dict(attrs)
        self.tags.append(tag)
        self.parents.append(self.path[-1])
        self.dropped.append(tag in SURROUNDINGS)
        self.marked.append(bool(named) and _is_marked(tag, named))
        self.path.append(len(self.tags) - 1)
        self.open[tag] += 1
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        # An end tag inside a line of text doesn't end the blocks around it.
        self._close(tag, () if tag in BLOCKS or tag in SURROUNDINGS else tuple(BLOCKS))

    def handle_data(self, data: str) -> None:
        self.pieces.append((self.path[-1], self.block, self.links > 0, data))


def _text(pieces: list[tuple[int, int, bool, str]]) -> str:
    """Blocks in page order, white space as single spaces."""
    parts, before = [], None
    for _, block, _, text in pieces:
        if block != before:
            parts.append(" ")
        parts.append(text)
        before = block
    return " ".join("".join(parts).split())


def _inherit(page: _Page, flags: list[bool]) -> list[bool]:
    """``flags``, also true for everything inside."""
    for e in range(1, len(flags)):
        flags[e] = flags[e] or flags[page.parents[e]]
    return flags


def _totals(page: _Page, values: list[float], passed: float = 1.0) -> list[float]:
    """Each element's value with what its inner elements pass on."""
    for e in range(len(values) - 1, 0, -1):
        values[page.parents[e]] += values[e] * passed
    return values


def _surroundings(page: _Page) -> list[bool]:
    """For each element, whether it lies outside the article by its name, role or classes."""
    count = len(page.tags)
    # A wrapper of the whole page may carry any class: what holds the title or main part stays.
    holds = _totals(page, [float(t in ("h1", "main")) for t in page.tags])
    in_article = _inherit(page, [t in ("article", "main") for t in page.tags])
    dropped = [False] * count
    for e in range(1, count):
        tag, parent = page.tags[e], page.parents[e]
        if tag == "header":
            dropped[e] = not (in_article[parent] and holds[e])
        else:
            dropped[e] = page.dropped[e] or page.marked[e] and not holds[e]
        # Of an article's own header only the headings belong to the text.
        if page.tags[parent] == "header" and in_article[parent] and tag not in HEADINGS and not holds[e]:
            dropped[e] = True
    return _inherit(page, dropped)


def _paragraph_points(page: _Page, pieces: list[tuple[int, int, bool, str]]) -> list[float]:
    """Points that each element gets directly: one a paragraph, one a comma, one for 100 characters."""
    points = [0.0] * len(page.tags)
    blocks: dict[int, list] = {}
    for element, block, _, text in pieces:
        found = blocks.setdefault(block, [element, 0, 0])
        found[1] += len(text.strip())
        found[2] += text.count(",")
    for element, length, commas in blocks.values():
        while element and page.tags[element] not in BLOCKS:
            element = page.parents[element]
        if length and page.tags[element] not in HEADINGS:
            target = page.parents[element] if page.tags[element] in PARAGRAPHS else element
            points[target] += 1 + commas + length / 100
    return points


def main_text(html: str | None) -> str:
    """The article's text: its blocks in page order, joined by single spaces; empty if there is none."""
    if not html:
        return ""
    page = _Page()
    page.feed(html)
    page.close()
    dropped = _surroundings(page)
    pieces = [p for p in page.pieces if not dropped[p[0]]]
    points = _paragraph_points(page, pieces)

    # Articles inside an article that has text of its own are readers' comments or teasers.
    article = [0] * len(page.tags)
    own = Counter()
    for e in range(1, len(page.tags)):
        article[e] = e if page.tags[e] == "article" else article[page.parents[e]]
        own[article[e]] += points[e]
    inner = _inherit(page, [bool(t == "article" and article[page.parents[e]] and own[article[page.parents[e]]])
                            for e, t in enumerate(page.tags)])
    if any(inner):
        pieces = [p for p in pieces if not inner[p[0]]]
        points = [0.0 if i else p for p, i in zip(points, inner, strict=True)]

    length, linked = [0.0] * len(page.tags), [0.0] * len(page.tags)
    for element, _, link, text in pieces:
        length[element] += len(text.strip())
        linked[element] += len(text.strip()) * link
    length, linked = _totals(page, length), _totals(page, linked)
    share = [b / a if a else 0.0 for a, b in zip(length, linked, strict=True)]
    scores = [p * (1 - s) for p, s in zip(_totals(page, points, 0.5), share, strict=True)]
    best = max(range(len(scores)), key=scores.__getitem__)

    whole = best
    while whole and page.tags[whole] not in ("article", "main"):
        whole = page.parents[whole]
    if whole or not best:
        kept = {whole}
    else:
        kept = {best} | {
            e for e in range(1, len(page.tags)) if page.parents[e] == page.parents[best] and share[e] <= LINKED
            and (page.tags[e] in HEADINGS or page.tags[e] in PARAGRAPHS or scores[e] >= SIBLING * scores[best])}
    inside = _inherit(page, [e in kept for e in range(len(page.tags))])
    return _text([p for p in pieces if inside[p[0]]])


def extract_main_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with ``out``, the article of each page; null and empty pages give an empty text."""

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(main_text)

    return pages.withColumn(out, extract(F.col(html)))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every page with its length in characters."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
