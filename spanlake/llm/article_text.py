"""Main text of web pages by comparing each page with the one whose URL is nearest.

Pages of a site repeat their menus, notices and footers.  Sorted by host and path, the nearest page is a neighbour,
so each page is compared with one other however large its site is: the longest common subsequence of their text
lines is what the site adds to its pages.  Markup decides where the comparison alone cannot: an article's own lines
stay even if another page repeats them, and a page with an article element loses everything outside it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol option p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
#: Elements whose content is never article text.
IGNORED = frozenset(
    "aside button canvas dialog footer form head iframe nav noscript object script select style svg template textarea".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id or role that mark menus, adverts, notices, forms and reader comments.
BOILERPLATE = frozenset(
    "ad ads adsense advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo promotion related "
    "replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that only place or size the thing that a name such as ``site-footer`` or ``share-buttons`` stands for.
LAYOUT = frozenset(
    "area bar block body bottom box button buttons container content form global inner item items left link links list main "
    "page post posts primary right secondary section site text top wrap wrapper".split()
)
_SPLIT = re.compile(r"[^a-z]+")

#: Elements that end an open paragraph.
_AFTER_PARAGRAPH = (
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "main menu nav ol p pre section table ul"
).split()
#: An end tag inside one of these never closes an element outside it, unless it belongs to the table itself.
_SCOPES = frozenset("button caption object table td template th".split())
_TABLE_PARTS = frozenset("caption table tbody td tfoot th thead tr".split())
#: Start tags that close open elements by themselves: what they close, and the elements beyond which they do not look.
_CLOSES = {
    **{tag: (frozenset(["p"]), _SCOPES) for tag in _AFTER_PARAGRAPH},
    "li": (frozenset(["li"]), frozenset(["ol", "ul", "menu"])),
    **dict.fromkeys(["dd", "dt"], (frozenset(["dd", "dt"]), frozenset(["dl"]))),
    **dict.fromkeys(["td", "th"], (frozenset(["td", "th"]), frozenset(["tr", "table"]))),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
    **dict.fromkeys(["tbody", "tfoot", "thead"], (frozenset(["tbody", "tfoot", "thead"]), frozenset(["table"]))),
}


def named_parts(attrs: list[tuple[str, str | None]]) -> set[str]:
    """What an element's class, id and role names say it is: ``article`` or words of ``BOILERPLATE``.

    A name counts as a whole.  ``related-posts`` is a list of related pages, ``related-work`` is not.
    """
    found: set[str] = set()
    for attribute, value in attrs:
        if attribute in ("class", "id", "role"):
            for name in (value or "").lower().split():
                words = {*_SPLIT.split(name)} - LAYOUT - {""}
                if words == {"article"} or words & BOILERPLATE and words <= BOILERPLATE | {"article"}:
                    found |= words if words == {"article"} else words & BOILERPLATE
    return found


@dataclass
class Line:
    text: str
    in_article: bool


class _Reader(HTMLParser):
    """Collects a page's text lines outside ignored elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.open: list[tuple[str, bool, bool]] = []  # element, ignored here, in an article here

    def _end_line(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            self.parts.clear()
            if text:
                self.lines.append(Line(text, bool(self.open) and self.open[-1][2]))

    def _close(self, closed: frozenset[str], within: frozenset[str]) -> None:
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] in closed:
                del self.open[place:]
                return
            if self.open[place][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_line()
        if tag in _CLOSES:
            self._close(*_CLOSES[tag])
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        ignored, article = self.open[-1][1:] if self.open else (False, False)
        marks = named_parts(attrs)
        entering = tag in ("article", "main") or "article" in marks and tag == "div"
        banner = tag == "header" and not article
        ignored = ignored or tag in IGNORED or banner or (tag not in ("html", "body", "article", "main") and bool(marks & BOILERPLATE))
        self.open.append((tag, ignored, article or entering))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
        self._close(frozenset([tag]), frozenset(["table"]) if tag in _TABLE_PARTS else _SCOPES)

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.parts.append(data)


def text_lines(html: str) -> list[Line]:
    """The text lines of a page in order, without those of ignored elements."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader._end_line()
    return reader.lines


def shared_lines(one: list[str], two: list[str]) -> set[int]:
    """Places in ``one`` of a longest common subsequence with ``two``."""
    low, high = len(commonprefix([one, two])), 0
    while high < min(len(one), len(two)) - low and one[-1 - high] == two[-1 - high]:
        high += 1
    found = {*range(low), *range(len(one) - high, len(one))}
    places: dict[str, list[int]] = {}
    for at in range(len(two) - high - 1, low - 1, -1):
        places.setdefault(two[at], []).append(at)
    # The ends of the best subsequences of every length so far, and how each was reached.
    ends: list[int] = []
    tails: list[tuple] = []
    for at in range(low, len(one) - high):
        for place in places.get(one[at], ()):
            length = bisect_left(ends, place)
            step = (at, tails[length - 1] if length else None)
            ends[length : length + 1] = [place]
            tails[length : length + 1] = [step]
    step = tails[-1] if tails else None
    while step:
        found.add(step[0])
        step = step[1]
    return found


def repeats(lines: list[Line], shared: set[int]) -> bool:
    """Whether the shared lines are most of a page: then the other page is a copy and says nothing about the site."""
    return 5 * sum(len(lines[at].text) for at in shared) >= 4 * sum(len(line.text) for line in lines)


def main_text(lines: list[Line], others: list[list[Line]]) -> str:
    """The page's lines without what it shares with the first of ``others`` that is no copy of it, outside its article."""
    has_article = any(line.in_article for line in lines)
    found = (shared_lines([s.text for s in lines], [s.text for s in other]) for other in others)
    shared = next((s for s in found if not repeats(lines, s)), set())
    kept = [line.text for at, line in enumerate(lines) if line.in_article or not (has_article or at in shared)]
    return "\n".join(kept)


def extract_articles(pages: DataFrame, *, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """(id, url, text) for every page: the main text, its lines joined by line ends, empty if there is none.

    Character references are decoded and white space inside a line becomes one blank.  A null page gives an empty
    text.  Pages are range-partitioned by host and path, so a site of any size is spread over many tasks; the first
    and last page of a task have only one neighbour.  Pages without a host, or alone on theirs, are judged by their
    markup.
    """
    url = F.col(url_column)
    source = pages.select(
        F.col(id_column).alias("id"),
        url.alias("url"),
        F.regexp_extract(url, r"^[^/]*//([^/?#]*)", 1).alias("host"),
        F.regexp_extract(url, r"^[^/]*//[^/?#]*([^?#]*)", 1).alias("path"),
        F.col(html_column).alias("html"),
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row in range(batch.num_rows):
                own, url, host, path, html = (batch[name][row].as_py() for name in ("id", "url", "host", "path", "html"))
                yield own, url, host, path or "", text_lines(html or "")

    def nearest(page: tuple, others: list[tuple | None]) -> list[list[Line]]:
        near = [other for other in others if other and page[2] and other[2] == page[2]]
        return [o[4] for o in sorted(near, key=lambda o: -len(commonprefix([page[3], o[3]])))]

    def copied(page: tuple, other: tuple | None) -> bool:
        return bool(other) and repeats(page[4], shared_lines([s.text for s in page[4]], [s.text for s in other[4]]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # ``apart`` is the last page before a run of copies, so that each of them still meets another text.
        apart, before, rows, size = None, None, [], 0

        def batch() -> pa.RecordBatch:
            ids, urls, texts = zip(*rows, strict=True)
            arrays = [pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(texts, pa.string())]
            return pa.RecordBatch.from_arrays(arrays, names=["id", "url", "text"])

        pages_read = read(batches)
        page = next(pages_read, None)
        while page:
            after = next(pages_read, None)
            text = main_text(page[4], nearest(page, [before, after, apart]))
            rows.append((page[0], page[1], text))
            size += len(text)
            if size > 1 << 22:
                yield batch()
                rows, size = [], 0
            if not copied(page, before):
                apart = before
            before, page = page, after
        if rows:
            yield batch()

    ordered = source.repartitionByRange("host", "path", "id").sortWithinPartitions("host", "path", "id")
    return ordered.mapInArrow(compare, "id long, url string, text string")
