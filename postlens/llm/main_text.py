"""Main text of web pages, from parser events and text density.

The standard library's streaming parser cuts a page into lines, one for
each block of text. A line's text-to-tag ratio, smoothed with a Gaussian
over its neighbours, is high inside articles and low among menus and
notices; lines over the page's threshold mark the regions to keep. A
region is the whole article around such lines or, on a page without one,
the smallest container of them all, so short paragraphs and headings
within it stay.
"""

from __future__ import annotations

from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.columns import packed, unpacked

#: Elements whose text is never part of the main text.
LEFT_OUT = frozenset(
    "script style noscript template head nav footer aside button select textarea option iframe object svg canvas dialog menu".split())

#: Words in class, id or role that mark such an element, unless it holds the page's main part: a layout
#: "with sidebar" is named after what stands in it.
LEFT_OUT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsored promo nav navbar navigation menu breadcrumb breadcrumbs sidebar footer "
    "cookie cookies consent notice popup modal newsletter subscribe share sharing social related comment comments disqus "
    "contentinfo complementary hidden".split())

#: Those of them that mark texts of their own, which can be longer than a short article.
OWN_TEXT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsored promo cookie cookies consent notice popup modal newsletter "
    "related comment comments disqus form".split())

#: Elements that start and end a block; all others run on within one.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html "
    "li main nav ol p pre section summary table tbody td tfoot th thead title tr ul".split())

#: Elements whose start ends an open one of the given kinds, unless it lies outside the given container.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

#: A paragraph is ended by the start of any of these.
AFTER_PARAGRAPH = BLOCKS - frozenset("body center dd dt html li summary tbody td tfoot th thead title tr".split())

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that hold a region.
REGIONS = frozenset("article main section div td body".split())

#: Standard deviation, in lines, of the smoothing.
SPREAD = 1.0


def _hidden(attrs: list[tuple[str, str | None]]) -> bool:
    return any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)


def _marks(tag: str, attrs: list[tuple[str, str | None]]) -> frozenset[str]:
    """Words by which an element is known as something beside the main text.

    A form is one, but some servers wrap the whole page in a form.
    """
    words = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value)
    found = LEFT_OUT_WORDS.intersection(words.lower().replace("-", " ").replace("_", " ").split()) if words else frozenset()
    return found | {"form"} if tag == "form" or ("role", "search") in attrs else found


class _Open(NamedTuple):
    """An open element: its region, and the last marked element and the last article or main around its text."""

    tag: str
    region: int
    marked: int
    article: int
    out: bool


class _Lines(HTMLParser):
    """Text blocks of a page with the tags seen in each and the region around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._lines: list[tuple[list[tuple[str, int]], int, int]] = []
        self._open = [_Open("", 0, 0, 0, False)]
        self.around = [0]  # the region around each
        self.article_regions: set[int] = set()
        self._marked: list[tuple[int, frozenset[str]]] = [(0, frozenset())]  # the marked element around it, words
        self._articles = [0]  # the last marked element around each, or itself
        self._sizes: Counter[tuple[int, int]] = Counter()  # characters by marked element and article
        self._text: list[tuple[str, int]] = []
        self._tags = 0

    def end_line(self) -> None:
        if any(text.strip() for text, _ in self._text):
            self._lines.append((self._text, self._tags, self._open[-1].region))
            self._tags = 0
        self._text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag in BLOCKS:
            self.end_line()
            if tag in AFTER_PARAGRAPH:
                self._end({"p"}, {"table", "td", "th", "button", "object"})
            if tag in ENDS:
                self._end(*ENDS[tag])
        elif tag == "br":
            self._text.append((" ", self._open[-1].marked))
        if tag in VOID:
            return
        _, region, marked, article, out = self._open[-1]
        if (attrs or tag == "form") and tag not in ("html", "body"):
            out = out or _hidden(attrs)
            if words := _marks(tag, attrs):
                self._marked.append((marked, words))
                marked = len(self._marked) - 1
        out = out or tag in LEFT_OUT
        if tag in REGIONS or tag == "header":
            out = out or tag == "header" and not article
            if not article:  # what an article holds is one region with it
                self.around.append(region)
                region = len(self.around) - 1
        if tag in ("article", "main"):
            self.article_regions.add(region)
            self._articles.append(marked)
            article = len(self._articles) - 1
        self._open.append(_Open(tag, region, marked, article, out))

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in BLOCKS:
            self.end_line()
        self._end({tag}, set())

    def _end(self, tags: set[str], within: set[str]) -> None:
        """End the last open element of some kinds, if it lies within the last container of others."""
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at].tag in tags:
                del self._open[at:]
                break
            if self._open[at].tag in within:
                break

    def handle_data(self, data: str) -> None:
        _, _, marked, article, out = self._open[-1]
        if not out:
            self._text.append((data, marked))
            self._sizes[marked, article] += len(data.strip())

    def _left_out(self) -> list[bool]:
        """Which marked elements are left out.

        One stays if it holds the article or main element with the most text
        of its own, or more than half of the page's text. Advertisements and
        comments can be longer than an article, so beside one they go.
        """
        held, own = [0] * len(self._marked), [0] * len(self._articles)
        for (marked, article), size in self._sizes.items():
            held[marked] += size
            own[article] += size * (marked == self._articles[article])  # not what is marked within it
        for at in range(len(held) - 1, 0, -1):
            held[self._marked[at][0]] += held[at]
        own[0] = 0
        largest = max(range(len(own)), key=own.__getitem__)
        around, at = set(), self._articles[largest]
        while at:
            around.add(at)
            at = self._marked[at][0]
        out = [False]
        for at, (outer, words) in enumerate(self._marked[1:], 1):
            most = 2 * held[at] > held[0] and (not largest or OWN_TEXT_WORDS.isdisjoint(words))
            out.append(out[outer] or not (at in around or most))
        return out

    def lines(self) -> list[tuple[str, int, int]]:
        """Text, tags and region of each block that isn't left out."""
        out, found, before = self._left_out(), [], 0
        for parts, tags, region in self._lines:
            before += tags
            if text := " ".join("".join(text for text, marked in parts if not out[marked]).split()):
                found.append((text, before, region))
                before = 0
        return found


def _within(regions: set[int], around: list[int]) -> set[int]:
    """All regions in the smallest one that holds the given ones."""
    left = set(regions)
    while len(left) > 1:  # a region has a higher number than the one around it
        last = max(left)
        left.remove(last)
        left.add(around[last])
    for region in range(min(left) + 1, len(around)):
        if around[region] in left:
            left.add(region)
    return left


def _smooth(ratios: np.ndarray) -> np.ndarray:
    reach = int(3 * SPREAD)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SPREAD) ** 2)
    return np.convolve(np.pad(ratios, reach, mode="edge"), weights / weights.sum(), mode="valid")


def main_text(html: str | None) -> str:
    """The page's main text: blocks in page order, joined by an empty line; empty if there is none."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    if not (lines := parser.lines()):
        return ""
    texts, tags, regions = zip(*lines, strict=True)
    plain = np.array([len(t) / max(1, n) for t, n in zip(texts, tags, strict=True)])
    ratios = _smooth(plain)
    # A menu line next to a long paragraph is smoothed up, but short by itself.
    dense = np.minimum(ratios, plain) >= ratios.std()
    if not dense.any():
        dense = ratios == ratios.max()
    kept = {region for region, content in zip(regions, dense, strict=True) if content}
    # Long texts beside an article are notices and the like.
    kept = kept & parser.article_regions or _within(kept, parser.around)
    return "\n\n".join(text for text, region in zip(texts, regions, strict=True) if region in kept)


def extract(pages: DataFrame, html: str = "html", output: str = "text") -> DataFrame:
    """Add the main text of each whole page.

    A null or empty page, and one without text, gives the empty text. Other
    columns stay; one named like the output is replaced.
    """

    @F.arrow_udf("string")
    def texts(values: pa.Array) -> pa.Array:
        return pa.array([main_text(value.as_py()) for value in values], pa.string())

    work = pages.select(packed(pages), texts(pages[html]).alias("text"))
    return work.select(unpacked(pages, {output: F.col("text")}))
