"""The main text of web pages by the best-scoring stretch of words and tags.

A page is a sequence of words and tags. Words score positive and tags negative, by how often
each stands inside and outside the content of labelled pages, which are pages whose own markup
names their article. One scan finds the stretch with the highest total. It is widened to the ends of
every article it touches, and to those of the main element around them, so that titles, leads and
short last paragraphs aren't lost.

Menus, headers, footers, sidebars, notices, adverts, forms and reader comments never count as
content, wherever they stand; they are known by their element, role, class or id. A class or id
never discards an article, nor an element around one. Only comments and teasers that are articles
themselves are discarded with the list that holds them, if the page has an article elsewhere.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.session import share_package

#: Weights are learned from about so many pages, the same ones in every run.
MOST_EXAMPLES = 10_000

CONTENT = {"article", "main"}

#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

#: Elements that begin and end a block of text; all others run within one.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "br", "caption", "center", "dd", "details", "dialog", "div",
          "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header",
          "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "option", "p", "pre", "search", "section", "summary",
          "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}

#: Elements that can stand in a head. Any other, or text, ends a head without an end tag.
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}

#: Elements whose text is never content. A header counts as one only outside of an article.
ASIDE = {"aside", "button", "canvas", "datalist", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript",
         "object", "script", "select", "style", "svg", "template", "textarea", "title"}
ASIDE_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar",
               "navigation", "search"}

#: Classes and ids of elements that hold articles of others, such as reader comments and teasers.
OTHERS = {"comment-list", "comment-section", "comments", "comments-area", "comments-section", "disqus_thread", "reader-comments",
          "related", "related-articles", "related-posts", "user-comments"}

#: Classes and ids that mark an element as not being content, unless it is or holds an article.
ASIDE_NAMES = OTHERS | {
    "ad", "ad-banner", "ad-container", "ad-slot", "ad-unit", "ad-wrapper", "ads", "advert", "advertisement", "adverts",
    "banner", "breadcrumb", "breadcrumbs",
    "comment", "consent", "cookie", "cookie-banner", "cookie-bar", "cookie-consent", "cookie-notice", "cookies", "disqus", "footer", "gdpr",
    "main-menu", "masthead", "menu", "modal", "nav", "nav-menu", "navbar", "navigation", "newsletter", "notice", "pagination",
    "popup", "promo", "promotion", "share", "share-bar", "share-buttons", "share-links", "sharing", "sidebar", "signup", "site-footer", "site-header",
    "social", "social-links", "social-share", "sponsor", "sponsored", "subscribe", "toolbar"}

WORD = "word"
PIECE = "piece"

#: Elements whose text is no words for a reader.
CODE = {"script", "style", "template"}

#: Without labelled pages, a word outweighs the tags around it. Tags never seen there weigh as much.
DEFAULT_WEIGHTS = {WORD: 1.0}
UNKNOWN_TAG = -0.3


class Page(HTMLParser):
    """The events of a page: ``names`` (a tag or WORD), ``counts``, ``texts`` and the outermost article they are ``within``.

    ``left_out`` has the number of words of each piece of text that is no content. The time taken grows with the page's
    length, however many elements stay open.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.names, self.counts, self.texts, self.within = [], [], [], []
        self.left_out: list[int] = []
        self.open: list[tuple[str, bool, int, int]] = []  # name, whether its text is no content, its article, its mark
        self.places: dict[str, list[int]] = defaultdict(list)  # where in ``open`` the elements of a name stand
        self.open_blocks: list[int] = []
        self.articles: list[str] = []
        self.marks: list[tuple[int, bool]] = []  # elements marked by class or id: the mark around, whether it holds OTHERS
        self.around: list[int] = []  # the mark around each article
        self.under: list[int] = []  # the mark around each event
        self.feed(html)
        self.close()
        if self.marks:
            self._discard_marked()

    def _discard_marked(self) -> None:
        """Drop the words of marked elements, except of those that hold an article of the page itself."""
        # A mark comes after the marks around it.
        holding, in_others, dropped = [False] * len(self.marks), [], []
        for mark in self.around:
            if mark >= 0:
                holding[mark] = True
        for m in range(len(self.marks) - 1, -1, -1):
            if holding[m] and self.marks[m][0] >= 0:
                holding[self.marks[m][0]] = True
        for around, others in self.marks:
            in_others.append(others or around >= 0 and in_others[around])
        own = any(tag == "article" and not (mark >= 0 and in_others[mark]) for tag, mark in zip(self.articles, self.around))
        for m, (around, others) in enumerate(self.marks):
            dropped.append(around >= 0 and dropped[around] or not holding[m] or others and own)
        lost = [mark >= 0 and dropped[mark] for mark in self.under]
        self.left_out += [n for n, name, gone in zip(self.counts, self.names, lost) if gone and name == WORD]
        kept = [i for i, name in enumerate(self.names) if not (lost[i] and name == WORD)]
        self.within = [-1 if lost[i] else self.within[i] for i in kept]
        self.names, self.counts, self.texts = ([x[i] for i in kept] for x in (self.names, self.counts, self.texts))

    def _add(self, name: str, count: int, text: str) -> None:
        self.names.append(name)
        self.counts.append(count)
        self.texts.append(text)
        # The tags of what is no content belong to no article.
        self.within.append(self.open[-1][2] if self.open and not self.open[-1][1] else -1)
        self.under.append(self.open[-1][3] if self.open else -1)

    def _innermost(self, *names: str) -> int:
        """Where in ``open`` the innermost element of these names stands; -1 if none is open."""
        return max((self.places[n][-1] for n in names if self.places[n]), default=-1)

    def _close(self, place: int) -> None:
        """End the open element at ``place`` and all within it."""
        while len(self.open) > place:
            name = self.open.pop()[0]
            self.places[name].pop()
            if name in BLOCKS:
                self.open_blocks.pop()

    def _close_head(self) -> None:
        head = self._innermost("head")
        if head > self._innermost("body"):
            self._close(head)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or tag not in IN_HEAD and self.open and self.open[-1][0] == "head":
            self._close_head()
        if tag in BLOCKS and tag != "br" and self.open_blocks and self.open[self.open_blocks[-1]][0] == "p":
            self._close(self.open_blocks[-1])
        if tag == "li" and (item := self._innermost("li")) > self._innermost("ul", "ol", "menu"):
            self._close(item)
        _, aside, article, mark = self.open[-1] if self.open else ("", False, -1, -1)
        aside = aside or tag in ASIDE or tag == "header" and article < 0
        names = set()
        for name, value in attrs if not aside else ():
            if name == "role":
                aside = aside or value in ASIDE_ROLES
            elif name in ("class", "id") and value:
                names.update(value.lower().split())
        if tag in CONTENT and not aside:
            article = article if article >= 0 else len(self.articles)
            self.articles.append(tag)
            self.around.append(mark)
        elif tag not in VOID | {"html", "body"} and not aside and not ASIDE_NAMES.isdisjoint(names):
            self.marks.append((mark, not OTHERS.isdisjoint(names)))
            mark = len(self.marks) - 1
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            if tag in BLOCKS:
                self.open_blocks.append(len(self.open))
            self.open.append((tag, aside, article, mark))
        self._add(tag, 1, " " if tag in BLOCKS else "")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._add(tag, 1, " " if tag in BLOCKS else "")
        if self.places[tag]:
            self._close(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self._close_head()
        if not (self.open and self.open[-1][1]):
            self._add(WORD, len(data.split()), data)
        elif self.open[-1][0] not in CODE:
            self.left_out.append(len(data.split()))


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Where the contiguous stretch with the highest total begins and ends; the first of equals."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, s in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += s
        if total > best:
            best, found = total, (start, i + 1)
    return found


def main_text(html: str | None, weights: dict[str, float] = DEFAULT_WEIGHTS) -> str:
    """The main text, its blocks joined by one space; empty for a page without any."""
    if not html:
        return ""
    page = Page(html)
    start, end = best_stretch([weights.get(n, UNKNOWN_TAG) * c for n, c in zip(page.names, page.counts)])
    touched = {page.within[i] for i in range(start, end) if page.names[i] == WORD and page.counts[i]} - {-1}
    inside = [i for i, article in enumerate(page.within) if article in touched]
    if inside:
        start, end = min(start, inside[0]), max(end, inside[-1] + 1)
    return " ".join("".join(page.texts[start:end]).split())


def learn_weights(pages: DataFrame, most_examples: int = MOST_EXAMPLES) -> dict[str, float]:
    """Log odds of each tag, and of a word, to stand inside an article instead of outside.

    Words of menus, adverts and the like count as outside. Words come in pieces of text that stand inside or outside
    as a whole, so a word weighs as much less as such pieces have words outside, where an advert of unknown
    class then doesn't outweigh the tags around it.
    Words never score below, and tags never above, a hundredth from zero, but for the tags that name content. Without a page that has
    an article, ``DEFAULT_WEIGHTS`` hold.
    """
    share_package(pages.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for html in batch.column("html").to_pylist():
                page = Page(html)
                if page.articles:
                    outside = page.left_out + [n for name, n, article in zip(page.names, page.counts, page.within)
                                               if name == WORD and article < 0]
                    seen[PIECE, False] += sum(n > 0 for n in outside)
                    seen[WORD, False] += sum(page.left_out)
                    for name, n, article in zip(page.names, page.counts, page.within):
                        seen[name if name in BLOCKS | VOID | ASIDE | {WORD, "a", "b", "i", "em", "strong", "span"} else "other",
                             article >= 0] += n
        keys = list(seen)
        yield pa.record_batch([pa.array([k for k, _ in keys], pa.string()), pa.array([i for _, i in keys], pa.bool_()),
                               pa.array([seen[k] for k in keys], pa.int64())], names=["name", "inside", "n"])

    share = min(1.0, most_examples / max(1, pages.count()))
    chosen = pages.where(F.pmod(F.xxhash64("page_id", "url"), F.lit(1_000_000)) < F.lit(share * 1e6)).where("html is not null")
    rows = (chosen.select("html").mapInArrow(count, "name string, inside boolean, n long")
            .groupBy("name", "inside").agg(F.sum("n").alias("n")).collect())
    seen = {(r["name"], r["inside"]): r["n"] for r in rows}
    pieces = seen.pop((PIECE, False), 0)
    total = {side: sum(n for (_, i), n in seen.items() if i == side) for side in (True, False)}
    if not total[True]:
        return DEFAULT_WEIGHTS
    odds = {name: log((seen.get((name, True), 0) + 1) / (total[True] + 1)) - log((seen.get((name, False), 0) + 1) / (total[False] + 1))
            for name, _ in seen}
    if pieces:
        odds[WORD] /= seen[WORD, False] / pieces
    return {name: max(w, 0.01) if name == WORD else w if name in CONTENT else min(w, -0.01) for name, w in odds.items()}


def extract(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; weights are learned from the pages if not given."""
    share_package(pages.sparkSession)
    weights = weights or learn_weights(pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), weights) for html in batch.column("html")]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                  names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string")
