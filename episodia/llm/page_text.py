"""Main text of web pages by composite text density.

For every element of a page the text density is its characters per tag, lowered by the share of characters and tags
that belong to links.  The densities of an element's children are summed, and the element with the largest sum holds
the article.  The smallest density on the way from there up to the body sets the threshold: other elements that reach a
share of it, and have dense children of their own, are parts of the article too.  Markup inside running text, such as bold
type, counts as text.  Where the element found lies in an element marked as an article, or has most of its text in such
elements, these marks are the borders: every marked article that reaches the threshold belongs whole, and nothing else.

Elements that by their name, class or role are no part of an article (menus, adverts, forms, reader comments and so on)
are left out before densities are computed, however long they are.  One stays if the page's marks show that it is wrapped
around the article: it holds all elements marked as articles (or, without such marks, all first-level headings), or it is a
form with menus or a footer in it.  Where nothing outside such elements holds text, the densest of them is let in.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodia.llm.tables import read

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?>[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)"  # a quote that never ends
    r"|<[!?/][^>]*(?:>|\Z)", re.S)
LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
LEFT_OUT = {"head", "nav", "footer", "aside", "button", "select", "svg", "canvas", "dialog", "object", "menu"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
    "time", "tt", "u", "var", "wbr",
}
# An element that starts while one of these is open ends it; the search stops at the elements after the colon.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
# Words in a class, id or role that mark what is no part of an article.
LABELS_LEFT_OUT = {
    "ad", "ads", "adsense", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb",
    "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "dialog", "disqus", "footer", "form", "gdpr",
    "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup",
    "promo", "promotion", "recommended", "related", "replies", "respond", "search", "share", "sharing", "sidebar", "signup",
    "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
HEADERS = {"header", "masthead"}  # left out unless they belong to an article
# A name such as "with-sidebar" describes what stands beside the text.
BESIDE = {"with", "without", "has", "no"}
# Text of an article, though its name may say "related" or "search"; these need one of the words below to be left out.
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "table", "figure", "dl"}
PROSE_LEFT_OUT = {"ad", "ads", "adsense", "advert", "adverts", "advertisement", "advertising", "comment", "comments", "cookie",
                  "cookies", "newsletter", "sponsor", "sponsored"}
COMMENTS = {"comment", "comments"}  # an article of this name is one, whatever topics its other names hold
NO_ARTICLES = {"nav", "head", "button", "select"}
PAGE = {"main", "body", "html"}
ARTICLES = {"article", *PAGE}
THRESHOLD_SHARE = 0.3


def _is_never_text(tag: str, in_article: bool) -> bool:
    return tag in LEFT_OUT or tag == "header" and not in_article


def _doubtful_label(tag: str, attributes: str, in_article: bool) -> frozenset[str] | None:
    """Words of the label if they, or the tag, speak against the element."""
    if tag in PAGE or tag != "form" and "=" not in attributes:
        return None
    words: set[str] = set()
    for value in LABEL.findall(attributes):
        for name in value.strip("\"'").split():
            parts = {w.lower() for w in LABEL_WORD.findall(name)}
            words |= set() if parts & BESIDE else parts
    against = COMMENTS if tag == "article" else PROSE_LEFT_OUT if tag in PROSE and in_article else LABELS_LEFT_OUT
    header = tag != "article" and not in_article and words & HEADERS
    return frozenset(words) if tag == "form" or words & against or header else None


class Page:
    """Elements in the order in which they start, so an element's descendants follow it without a gap."""

    def __init__(self, source: str):
        self.tags, self.parents, self.ends = ["html"], [0], [0]
        self.text: list[tuple[int, str | None]] = []  # element and text; None where a block starts or ends
        self.body = 0
        self.parts = [0]  # the innermost element in doubt that holds each element, or the element itself
        self.doubtful: dict[int, frozenset[str] | None] = {}  # their labels; None if nothing in them can be text
        self.marked: dict[str, list[int]] = {"article": [], "h1": [], "section": []}
        self._read(source)
        self.left_out = self._leave_out()

    def _read(self, source: str) -> None:
        open_, at, end = [0], 0, len(source)
        doubts: list[list] = []  # open elements in doubt: place in open_, tag, and how many of that tag are open in them
        while at < end:
            found = TOKEN.search(source, at)
            self._add_text(open_[-1], source[at:found.start() if found else end])
            if not found:
                break
            at = found.end()
            closing, tag, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
            if not tag:
                continue
            tag = tag.lower()
            if doubts and tag in (("body", "html") if closing else ("main", "body")):
                del open_[doubts[0][0]:], doubts[:]  # they were never closed
            while tag == "article" and not closing and doubts and self.tags[open_[doubts[-1][0]]] in NO_ARTICLES:
                del open_[doubts.pop()[0]:]  # nor was this
            if tag not in INLINE:
                self.text.append((open_[-1], None))
            same = next((k for k in range(len(doubts) - 1, -1, -1) if doubts[k][1] == tag), None)
            if closing:
                if same is not None:
                    doubts[same][2] -= 1
                    if not doubts[same][2]:
                        del open_[doubts[same][0]:], doubts[same:]
                        continue
                self._close(open_, {tag}, set(), doubts[-1][0] if doubts else 0)
                continue
            if tag == "br":
                self._add_text(open_[-1], " ")
            if tag in RAW:
                at = self._after(source, tag, at)
                continue
            within = doubts[-1][0] if doubts else 0
            if tag not in INLINE:
                self._close(open_, {"p"}, {"button", "td", "th", "table"} | ARTICLES, within)
            if tag in CLOSES:
                self._close(open_, *CLOSES[tag], within)
            label, never = None, False
            if tag not in EMPTY and (not doubts or self.doubtful[open_[within]] is not None):
                in_article = any(self.tags[x] in ("article", "main") for x in open_)
                never = _is_never_text(tag, in_article)
                label = None if never else _doubtful_label(tag, attributes, in_article)
            in_doubt = never or label is not None
            if same is not None and not in_doubt:
                doubts[same][2] += 1
            if tag in EMPTY or tag in INLINE and tag != "a" and not in_doubt:
                continue
            x = len(self.tags)
            self.tags.append(tag)
            self.parents.append(open_[-1])
            self.ends.append(0)
            self.parts.append(x if in_doubt else self.parts[open_[-1]])
            if tag in ("nav", "header", "footer", "aside"):
                self.marked["section"].append(x)
            elif not in_doubt and tag in ("article", "main", "h1"):
                self.marked["h1" if tag == "h1" else "article"].append(x)
            if in_doubt:
                self.doubtful[x] = label
                doubts.append([len(open_), tag, 1])
            if tag == "body":
                self.body = x
            open_.append(x)
        for x in range(len(self.tags) - 1, -1, -1):
            self.ends[x] = max(self.ends[x], x + 1)
            self.ends[self.parents[x]] = max(self.ends[self.parents[x]], self.ends[x])

    def _add_text(self, element: int, text: str) -> None:
        if text:
            self.text.append((element, html.unescape(text) if "&" in text else text))

    def _close(self, open_: list[int], tags: set[str], stop: set[str], within: int) -> None:
        for k in range(len(open_) - 1, within, -1):
            tag = self.tags[open_[k]]
            if tag in tags:
                del open_[k:]
                return
            if tag in stop:
                return

    @staticmethod
    def _after(source: str, tag: str, at: int) -> int:
        """Position after the end tag of an element whose content is no markup."""
        found = re.compile(rf"</{re.escape(tag)}[^>]*(?:>|\Z)", re.I).search(source, at)
        return found.end() if found else len(source)

    def _leave_out(self) -> list[bool]:
        """For each element whether it is left out; the text of those that are goes."""
        if not self.doubtful:
            return [False] * len(self.tags)
        in_link = [False]
        for tag, up in zip(self.tags[1:], self.parents[1:]):
            in_link.append(tag == "a" or in_link[up])
        with_text = {self.parts[x] for x, text in self.text if text and not in_link[x] and not text.isspace()}
        kept, inner, within = {0}, [], defaultdict(list)
        for x, label in self.doubtful.items():  # from the outside in
            around = self.parts[self.parents[x]]
            if label is not None and around in kept and self._is_wrapper(x):
                kept.add(x)
            elif label is not None:
                within[around].append(x)
        new = kept
        while not new & with_text:
            inner = [x for x in inner if x not in new] + [x for around in new for x in within[around]]
            if not inner:
                break
            densest = inner[0]
            if len(inner) > 1:
                density, sums, _ = self._densities([part not in kept and part not in inner for part in self.parts])
                densest = max(inner, key=lambda x: (max(sums[x:self.ends[x]]), density[x]))
            # Elements with the very same label are blocks of the same text.
            label = self.doubtful[densest]
            new = {densest, *(x for x in inner if label and self.doubtful[x] == label)}
            kept |= new
        left_out = [part not in kept for part in self.parts]
        self.text = [(element, text) for element, text in self.text if not left_out[element]]
        return left_out

    def _is_wrapper(self, x: int) -> bool:
        """Whether marks of the page show that the article lies in ``x``."""
        marks, sections = self.marked["article"] or self.marked["h1"], self.marked["section"]
        if marks and x < marks[0] and marks[-1] < self.ends[x]:
            return True
        at = bisect(sections, x)
        return self.tags[x] == "form" and at < len(sections) and sections[at] < self.ends[x]

    def _densities(self, left_out: list[bool]) -> tuple[list[float], list[float], list[int]]:
        """Density, sum of the children's densities and number of characters of each element."""
        n = len(self.tags)
        chars, tags, link_chars, link_tags = [0] * n, [int(not out) for out in left_out], [0] * n, [0] * n
        for element, text in self.text:
            if text and not left_out[element]:
                chars[element] += len(text) - text.count(" ")
        for x in range(n - 1, 0, -1):
            if self.tags[x] == "a":
                link_chars[x], link_tags[x] = chars[x], int(not left_out[x])
            up = self.parents[x]
            for counts in (chars, tags, link_chars, link_tags):
                counts[up] += counts[x]
        in_links = link_chars[self.body] / max(1, chars[self.body])
        density = [0.0] * n
        for x in range(n):
            if c := chars[x]:
                inner = c / max(1, c - link_chars[x]) * link_chars[x] + in_links * c + math.e
                ratio = c / max(1, link_chars[x]) * tags[x] / max(1, link_tags[x])
                density[x] = c / tags[x] * math.log(max(ratio, 1)) / math.log(max(math.log(inner), 1.0) + 1)
        sums = [0.0] * n
        for x in range(n - 1, 0, -1):
            if self.tags[x] != "a":
                sums[self.parents[x]] += density[x]
        return density, sums, chars

    def main_elements(self) -> list[tuple[int, int]]:
        """Ranges of the elements that make up the article."""
        n, body = len(self.tags), self.body
        density, sums, chars = self._densities(self.left_out)
        first = max(range(body, n), key=lambda x: (sums[x], -x))
        at, least = first, density[first]
        while at != body:
            at = self.parents[at]
            least = min(least, density[at])
        marked, end = [], 0
        for x in range(n):
            if x >= end and self.tags[x] in ("article", "main") and chars[x]:
                marked.append(x)
                end = self.ends[x]
        found = [x for x in marked if x <= first < self.ends[x]]
        inside = [x for x in marked if first < x < self.ends[first]]
        if found or 2 * sum(chars[x] for x in inside) > chars[first]:
            longest = max(found or inside, key=chars.__getitem__)
            return [(x, self.ends[x]) for x in marked if x == longest or density[x] >= THRESHOLD_SHARE * least]
        chosen, x = [], body
        while x < n:
            holds_first = x <= first < self.ends[x]
            if x == first or sums[x] and not holds_first and density[x] >= THRESHOLD_SHARE * least:
                chosen.append((x, self.ends[x]))
                x = self.ends[x]
            else:
                x += 1
        return chosen


def main_text(source: str | None) -> str:
    """Blocks of the article, white space in each turned into single spaces, joined by an empty line."""
    if not source:
        return ""
    page = Page(source)
    ranges = iter(page.main_elements())
    blocks, now = [], []
    start, end = next(ranges, (0, 0))
    for element, text in page.text:
        if text is None:
            blocks.append("".join(now))
            now = []
            continue
        while element >= end and (following := next(ranges, None)):
            start, end = following
        if start <= element < end:
            now.append(text)
    blocks.append("".join(now))
    return "\n\n".join(filter(None, (" ".join(b.split()) for b in blocks)))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; empty for a page that is null, empty or holds no text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                text = [main_text(h) for h in some.column(2).to_pylist()]
                yield pa.record_batch([some.column(0), some.column(1), pa.array(text, pa.string())],
                                      ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")
                        ).mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text of every page."""
    return extract(read(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
