"""Extracts the main text of web pages from the distribution of text over their lines.

Markup is stripped to lines, one per block of the page.  Text lengths summed over
a sliding window of lines show where the text surges and where it dives; what
lies between belongs to the article.  Links carry no text of their own there, and
lines that the markup names as menu, header, footer, advert and the like are left
out.  An article's short first and last lines carry little text themselves, so
the points move out over the nearby lines of the element that holds the article.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3   # lines summed together
SURGE = 100  # characters in a line that always mark it as text; half of the densest line do too

# Elements whose text is never part of an article.
NOT_TEXT = {"head", "nav", "header", "footer", "aside", "script", "style", "noscript", "template", "iframe",
            "svg", "button", "select", "textarea", "object", "canvas", "dialog", "menu"}
# Elements that end a line of text.
BLOCKS = {"html", "body", "main", "article", "section", "div", "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li",
          "dl", "dt", "dd", "table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption", "blockquote", "pre", "figure",
          "figcaption", "address", "hr", "details", "summary", "center", "form"}
# Elements for running text, which menus and footers seldom use.
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre"}
# Elements that can hold an article.
HOLDERS = {"html", "body", "main", "article", "section", "div", "td", "center"}
# Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Words in an element's class or id that mark it as something other than the article.
_SIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|nav\w*|menu|breadcrumbs?|"
    r"sidebar|footer|header|masthead|comments?|disqus|replies|share|sharing|social|related|recommended|newsletter|"
    r"subscribe|subscription|widget|login|search)(?:$|[\s_-])", re.I)
# Those of them that name text which can be longer than the article.
_ADDED_WORDS = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|footer|comments?|disqus|"
                          r"replies|related|recommended)(?:$|[\s_-])", re.I)
# Those that never name the subject of a section, and words for parts of a layout.
_SURE_WORDS = re.compile(r"(?:^|[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|popup|modal|comments?|disqus|replies|sidebar|"
                         r"breadcrumbs?|newsletter|posts?|articles?|stories|links?|news|items?|products?|content|topics|videos?|box|list|bar|"
                         r"buttons?|icons?|block|area|container|wrap|wrapper|inner|section|title|menu|form)(?:$|[_-])", re.I)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


class _Lines(HTMLParser):
    """Collects lines of text, each with the chain of holders around it.

    Forms and elements with a telling class or id are marked, and their lines are
    left out.  But a page's layout may be in a form or named after its sidebar.  So
    marks don't reach into an article element, and are lifted from an element
    that holds most of the text.  Inside an article, "related-work" may be the
    subject of a section: such a mark is lifted by running text, and that of the
    article's own header by a heading.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # tag, whether its text is never read, marks on it and around it, holders around
        self.open: list[tuple[str, bool, tuple[int, ...], tuple[int, ...]]] = []
        self.parts: list[str] = []
        # text, its length outside links, whether it is prose, holders around, marks
        self.lines: list[tuple[str, int, bool, tuple[int, ...], tuple[int, ...]]] = []
        self.marks: list[bool] = []  # whether a mark names text that can be longer than the article
        self.in_link = False
        self.linked = 0
        self.holders = 0
        self.articles: set[int] = set()
        self.headers: set[int] = set()         # marks of headers inside articles
        self.subjects: dict[int, int] = {}     # marks that may name a section's subject, and the text in it so far
        self.lifted: set[int] = set()

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            tag, _, marks, around = self.open[-1] if self.open else ("", False, (), ())
            size = max(0, len(text) - self.linked)
            self.lines.append((text, size, tag in PROSE, around, marks))
            for mark in marks:
                if mark in self.subjects:
                    self.subjects[mark] += size
                if tag in HEADINGS and mark in self.headers or self.subjects.get(mark, 0) >= SURGE:
                    self.lifted.add(mark)
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS or tag == "header":
            self.end_line()
        if tag == "a":
            self.in_link = any(name == "href" for name, _ in attrs)
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID or tag not in BLOCKS and tag not in NOT_TEXT:
            return
        if tag == "p" and self.open and self.open[-1][0] == "p":
            self.open.pop()
        _, out, marks, around = self.open[-1] if self.open else ("", False, (), ())
        if tag in ("article", "main") and self.articles.isdisjoint(around):
            marks = ()
        if tag in HOLDERS:
            self.holders += 1
            around = (*around, self.holders)
            if tag in ("article", "main"):
                self.articles.add(self.holders)
        inside = not self.articles.isdisjoint(around)
        own_header = tag == "header" and inside
        names = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value)
        side = tag not in ("html", "body", "article", "main") and tag not in HEADINGS and _SIDE_WORDS.search(names)
        if tag == "form" or own_header or side:
            mark = len(self.marks)
            marks = (*marks, mark)
            self.marks.append(bool(_ADDED_WORDS.search(names)))
            if own_header:
                self.headers.add(mark)
            elif inside and tag != "form" and not any(_SIDE_WORDS.fullmatch(n) or _SURE_WORDS.search(n) for n in names.split()):
                self.subjects[mark] = 0
        self.open.append((tag, out or tag in NOT_TEXT and not own_header, marks, around))

    def handle_endtag(self, tag):
        if tag in BLOCKS or tag == "header":
            self.end_line()
        if tag == "a" or tag in BLOCKS:  # a link that is never closed ends with its line
            self.in_link = False
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break
            if tag not in HOLDERS and tag not in NOT_TEXT and tag != "form" and self.open[at][0] in HOLDERS:
                break  # a stray end tag doesn't close what lies around it

    def handle_data(self, data):
        if not self.open or not self.open[-1][1]:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(" ".join(data.split()))

    def unmarked(self) -> list[tuple[str, int, bool, tuple[int, ...]]]:
        """The lines without marks, once these are lifted from elements that hold most of the text."""
        held, longest = [0] * len(self.marks), [0] * len(self.marks)
        for _, size, _, _, marks in self.lines:
            added = any(self.marks[mark] for mark in marks)
            for mark in marks:
                if self.marks[mark] or not added:
                    held[mark] += size
                    longest[mark] = max(longest[mark], size)
        lifted = self.lifted
        rest = [line[:4] for line in self.lines if lifted.issuperset(line[4])]
        for mark, added in enumerate(self.marks):  # outer elements come first
            if longest[mark] < SURGE or held[mark] <= 2 * sum(size for _, size, _, _ in rest):
                continue
            told = [size for _, size, _, around in rest if added or not self.articles.isdisjoint(around)]
            if max(told, default=0) < SURGE:
                lifted.add(mark)
                rest = [line[:4] for line in self.lines if lifted.issuperset(line[4])]
        return rest


def main_text(html: str | None) -> str:
    """Main text of a page, one line per block; empty for a null or empty page."""
    if not html:
        return ""
    page = _Lines()
    page.feed(html)
    page.close()
    page.end_line()
    lines = page.unmarked()
    if not lines:
        return ""
    texts, sizes, prose, holders = zip(*lines)
    surge, dive = _text_between(sizes, prose, holders, page.articles)
    return "\n".join(texts[surge:dive])


def _text_between(sizes: tuple[int, ...], prose: tuple[bool, ...], holders: tuple[tuple[int, ...], ...],
                  articles: set[int]) -> tuple[int, int]:
    """First line of the main text, and the line after its last."""
    sizes = np.array(sizes) if any(sizes) else np.ones(len(sizes), int)
    sums = np.convolve(np.pad(sizes, WINDOW // 2), np.ones(WINDOW, int), "valid")
    start = max(0, int(sums.argmax()) - WINDOW // 2)
    peak = start + int(sizes[start:start + WINDOW].argmax())
    article = min(articles.intersection(holders[peak]), default=None)
    if article is not None:  # holds little else, so any window with text outside links counts
        text = [at for at, around in enumerate(holders) if article in around and sums[at]]
        return text[0], text[-1] + 1
    enough = min(SURGE, int(sizes[peak]) // 2)

    def end_of_text(at: int, step: int) -> int:
        """The last line in this direction that carries much text before the sums dive to nothing."""
        last = at
        while 0 <= at < len(sizes) and sums[at]:
            last = at if sizes[at] >= enough else last
            at += step
        return last

    surge, dive = end_of_text(peak, -1), end_of_text(peak, 1)
    holder = max(set(holders[peak]).intersection(*holders[surge:dive + 1]), default=None)
    # An element around the whole page tells nothing about the blocks in it, only about the lines directly in it.
    apart = any(holder not in around for around in holders)

    def move_out(edge: int, step: int) -> int:
        """To the holder's own last line in this direction, and over short lines near the text: prose, or blocks in the holder."""
        last = at = edge
        while 0 <= at + step < len(sizes):
            at += step
            near = abs(at - edge) <= WINDOW
            if sizes[at] and (max(holders[at], default=None) == holder or prose[at] and near):
                last = edge = at
            elif sizes[at] and apart and holder in holders[at] and near:
                last = at
        return last

    return move_out(surge, -1), move_out(dive, 1) + 1


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every row of ``pages``.

    Null and empty pages give an empty text, an empty table an empty result.
    Repeated rows are returned each, and nulls in the other columns stay.
    """

    @F.pandas_udf("string")
    def texts(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.select("page_id", "url", texts(F.col("html").cast("string")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
