"""Main text of web pages by the distribution of text over their lines.

Markup is stripped first, which leaves one line per block.  Lines of menus,
adverts and other parts beside the article, and lines of links, count as
empty.  Sums over a window of lines then surge where the article starts and
drop to zero where it ends; the text between these points is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import ship_package

#: Lines in a window, and the characters in it at which text surges.
WINDOW = 3
SURGE = 86

# Elements that start a line of their own.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
tr ul""".split())
# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold the article's text.
BESIDE = set("""aside button canvas dialog footer form head iframe menu nav noscript object script select style svg
template textarea title""".split())
# Words in the class, id or role of other elements beside the article.
NAMES = set("""ad ads adsense advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies disqus footer masthead menu modal navbar navigation newsletter notice
notification outbrain pager pagination popup promo promoted promotion related replies search share sharing sidebar
social sponsor sponsored subscribe subscription taboola toolbar widget""".split())
# Elements whose start ends an open element of the same kind.
CLOSING = set("dd dt li option p td th tr".split())


# Comments, declarations, and scripts and styles with what they hold.
UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(script|style)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
TAG = re.compile(r"""<(/?)([a-z][^\s/>]*)((?:[^>=]|=\s*(?:"[^"]*"|'[^']*')|=)*+)>""", re.I)
NAMED = re.compile(r"""(?<![^\s"'])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.I)
# A wrapper "with-sidebar" is no sidebar.
ABOUT = re.compile(r"\b(?:has|no|with|without)[-_]+[a-z]+")
UNFINISHED = re.compile(r"</?[a-z].*", re.S | re.I)


class Lines:
    """Lines of a page: ``text``; ``size``, its characters outside links, or 0
    beside the article; and ``article``, the number of the article element
    around it.

    With ``trusting``, forms and telling names mark what lies beside the
    article.  A page whose whole text lies in such an element is read without.
    """

    def __init__(self, html: str, trusting: bool = True):
        self.trusting = trusting
        self.lines: list[tuple[str, int, int]] = []
        self.pieces: list[str] = []
        self.linked = self.articles = 0
        # Open elements with what holds inside them: beside the article, in a link, number of the article.
        self.open = [("", False, False, 0)]
        self.depth: Counter = Counter()
        html = UNSEEN.sub("", html)
        at, last = 0, html.rfind(">") + 1
        for tag in TAG.finditer(html, 0, last):
            self.text(html[at:tag.start()])
            at = tag.end()
            name = tag[2].lower()
            if name in BLOCKS:
                self.end_line()
            if tag[1]:
                self.end(name)
            else:
                self.start(name, tag[3])
        self.text(html[at:last] + UNFINISHED.sub("", html[last:]))
        self.end_line()

    def text(self, text: str) -> None:
        _, beside, link, _ = self.open[-1]
        if text and not beside:
            text = unescape(text)
            self.pieces.append(text)
            self.linked += len(text.strip()) if link else 0

    def end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        _, beside, _, article = self.open[-1]
        if text or beside:
            self.lines.append((text, max(0, len(text) - self.linked), article))
        self.pieces, self.linked = [], 0

    def start(self, name: str, attributes: str) -> None:
        if name == "br":
            self.pieces.append(" ")
        if name in VOID:
            return
        if name in CLOSING and self.open[-1][0] == name:
            self.end(name)
        _, beside, link, article = self.open[-1]
        beside = beside or (name in BESIDE and (self.trusting or name != "form")) or (name == "header" and not article)
        if attributes and self.trusting and not beside and name not in ("html", "body", "main"):
            named = ABOUT.sub("", " ".join(NAMED.findall(attributes)).lower())
            beside = not NAMES.isdisjoint(re.split(r"[^a-z]+", named))
        if name == "article" and not article:
            self.articles += 1
            article = self.articles
        self.open.append((name, beside, link or name == "a", article))
        self.depth[name] += 1

    def end(self, name: str) -> None:
        while self.depth[name]:
            inner = self.open.pop()[0]
            self.depth[inner] -= 1
            if inner == name:
                break


def between(sizes: np.ndarray, surge: int) -> np.ndarray:
    """Which lines lie between a surge and the next dive.

    ``sizes`` are the lines' text lengths.  A stretch runs on while windows
    hold text, and counts if one of them reaches ``surge``, or the largest
    window of a page that has less."""
    windows = np.convolve(sizes, np.ones(WINDOW, np.int64))  # window i ends at line i
    filled = np.flatnonzero(np.diff(np.concatenate([[0], windows > 0, [0]])))
    kept = np.zeros(len(windows), bool)
    for start, end in filled.reshape(-1, 2):
        kept[start:end] = windows[start:end].max() >= min(surge, windows.max())
    return kept[:len(sizes)]


def main_text(html: str | None) -> str:
    """The article's lines, joined by line breaks; empty if there are none."""
    lines = Lines(html or "").lines
    if not any(size for _, size, _ in lines):
        lines = Lines(html or "", trusting=False).lines
    if not lines:
        return ""
    sizes, article = np.array([s for _, s, _ in lines]), np.array([a for *_, a in lines])
    surge = SURGE
    if article.any():
        inside = np.bincount(article, sizes)
        longest = inside[1:].argmax() + 1
        if 2 * inside[longest] >= sizes.sum():  # the page marks its article: all of its text belongs to it
            sizes, surge = np.where(article == longest, sizes, 0), 1
    kept = between(sizes, surge)
    return "\n".join(text for (text, *_), size, keep in zip(lines, sizes, kept, strict=True) if keep and size)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``,
    whose whole ``html`` is read.  A null, empty or textless page has an empty
    text; repeated rows stay repeated."""
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    found = pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
