"""Main text of web pages.

Every page is compared with pages of different content from the directories above
it on the same host: both are aligned line by line along their longest common
subsequence, and lines that they share are site furniture and deleted. A page that
holds the same article under another URL is no comparison, be it an exact copy or
one with other furniture, such as a print view.

The lines compared are those of the marked article (``<article>``, ``<main>``), or of
the whole page if what is marked is only a small part of its text, such as a teaser.
Articles quote each other and share short lines, so inside a marked one only lines
that nearly all comparisons share are furniture. Menus, headers, footers, sidebars,
notices, adverts, forms, scripts, styles and reader comments are left out beforehand
where the markup names them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriframe.llm.scratch import Scratch

# Elements that never hold main text.
FURNITURE = {
    "aside", "button", "dialog", "footer", "form", "head", "header", "iframe", "menu", "nav", "noscript", "object",
    "script", "select", "style", "svg", "template", "textarea", "title",
}

# Classes, ids and roles that mark an element as furniture.
FURNITURE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disclaimer", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice",
    "popup", "promo", "related", "search", "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "widget",
}

# Words that may stand beside them in a compound such as "site-header"; any other word ("related-work") makes it content.
BESIDE_NAMES = {
    "area", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "form", "global", "google", "inner",
    "item", "items", "left", "link", "links", "list", "main", "mobile", "outer", "page", "panel", "posts", "primary", "reader",
    "right", "secondary", "section", "site", "slot", "sticky", "top", "unit", "user", "wrap", "wrapper",
}

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q",
    "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

# Elements that end an open paragraph, since none can stand inside one.
ENDS_PARAGRAPH = HEADINGS | {
    "address", "article", "aside", "blockquote", "center", "details", "dialog", "div", "dl", "fieldset", "figcaption", "figure",
    "footer", "form", "header", "hgroup", "hr", "li", "dd", "dt", "main", "menu", "nav", "ol", "p", "pre", "search", "section",
    "summary", "table", "ul",
}

_CELLS = {"td", "th", "caption"}
_ROW_GROUPS = {"thead", "tbody", "tfoot", "caption", "colgroup"}

# Elements whose start ends an open one of these kinds, unless one of the last kinds was opened in between.
ENDS_SIBLING = {
    "li": ({"li"}, {"ul", "ol", "menu", "table", *_CELLS}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl", "table", *_CELLS})),
    **dict.fromkeys(("td", "th"), (_CELLS, {"table", "tr"})),
    "tr": ({"tr", "caption", "colgroup"}, {"table"}),
    **dict.fromkeys(_ROW_GROUPS, (_ROW_GROUPS, {"table"})),
}

IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}

# Share of a page's remaining text that a comparison must leave; one that leaves less holds the same article.
LEAST_LEFT = 0.05

# A line of a marked article is furniture if this share of the compared pages has it, and at least so many of them.
SHARING = 0.9
LEAST_SHARING = 6

# Share of a marked article's text that another page may have in common with it without being a version of it.
MOST_COMMON = 0.5

# Orders in which a directory names its first and last content.
SAMPLES = 4

# Share of a page's text, furniture left out, that a marked article must hold.
LEAST_MARKED = 0.2


def _is_furniture(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    if tag in FURNITURE:
        return True
    if tag in ("html", "body", "article", "main"):
        return False
    for key, value in attrs:
        # The id of a heading is usually made from its words.
        if value and (key in ("class", "role") or (key == "id" and tag not in HEADINGS)):
            for name in value.lower().split():
                parts = {part for part in re.split(r"[_-]+", name) if part and not part.isdigit()}
                if parts & FURNITURE_NAMES and parts <= FURNITURE_NAMES | BESIDE_NAMES:
                    return True
    return False


class _Blocks(HTMLParser):
    """Text blocks of a page, those inside the marked article apart.

    Elements whose end tag is left out end where HTML says so.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.article: list[str] = []
        self.others: list[str] = []
        self.lines: list[str] = []
        self._text: list[str] = []
        # Open elements and whether each is furniture; only the outermost furniture is marked.
        self._open: list[tuple[str, bool]] = []
        self._skipped = False
        self._articles = 0

    def _end_block(self) -> None:
        line = " ".join("".join(self._text).split())
        self._text.clear()
        if line:
            self.lines.append(line)
            (self.article if self._articles else self.others).append(line)

    def _close(self, start: int, end: int | None = None) -> None:
        """Take elements off the open ones."""
        for tag, furniture in self._open[start:end]:
            self._skipped &= not furniture
            self._articles -= tag in ("article", "main")
        del self._open[start:end]

    def _find(self, tags: set[str], inside: set[str]) -> int | None:
        """Place of the innermost open element of these kinds within the innermost of the others."""
        for place in range(len(self._open) - 1, -1, -1):
            if self._open[place][0] in tags:
                return place
            if self._open[place][0] in inside:
                return None
        return None

    def _end_implied(self, tag: str) -> None:
        if self._open and self._open[-1][0] == "head" and tag not in IN_HEAD:
            self._close(len(self._open) - 1)
        if tag in ENDS_PARAGRAPH:
            place = self._find({"p"}, {"button", "object", "table", *_CELLS})
            if place is not None:
                self._close(place)
        if tag in ENDS_SIBLING:
            place = self._find(*ENDS_SIBLING[tag])
            if place is not None:
                self._close(place)

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE and not self._skipped:
            self._end_block()
        self._end_implied(tag)
        if tag in VOID:
            return
        furniture = not self._skipped and _is_furniture(tag, attrs)
        if furniture:
            self._end_block()
            self._skipped = True
        self._open.append((tag, furniture))
        self._articles += tag in ("article", "main")

    def handle_endtag(self, tag):
        if tag not in INLINE and not self._skipped:
            self._end_block()
        in_table = tag in ("table", "tr") or tag in _CELLS or tag in _ROW_GROUPS
        place = self._find({tag}, {"table"} if in_table else {"table", *_CELLS} if tag not in ("article", "main", "body", "html") else set())
        if place is not None:
            # The end of inline markup leaves blocks open that began inside it.
            self._close(place, place + 1 if tag in INLINE else None)

    def handle_data(self, data):
        if self._open and self._open[-1][0] == "head" and data.strip():
            self._close(len(self._open) - 1)
        if not self._skipped:
            self._text.append(data)

    def close(self):
        super().close()
        self._end_block()


def page_lines(html: str) -> tuple[list[str], bool]:
    """Blocks of the marked article and true, or those of the whole page if it marks none worth the name."""
    blocks = _Blocks()
    blocks.feed(html)
    blocks.close()
    article, others = (sum(map(len, lines)) for lines in (blocks.article, blocks.others))
    if article and article >= LEAST_MARKED * (article + others):
        return blocks.article, True
    return blocks.lines, False


def shared_lines(lines: list, other: list) -> set[int]:
    """Places in ``lines`` of their longest common subsequence with ``other``."""
    places = defaultdict(list)
    for number, line in enumerate(other):
        places[line].append(number)
    # Longest increasing run of places in the other page; equal lines are tried from the last place on.
    ends: list[int] = []
    tips: list[tuple] = []
    for number, line in enumerate(lines):
        for place in reversed(places.get(line, ())):
            length = bisect_left(ends, place)
            tip = (number, tips[length - 1] if length else None)
            if length == len(ends):
                ends.append(place)
                tips.append(tip)
            else:
                ends[length] = place
                tips[length] = tip
    shared, tip = set(), tips[-1] if tips else None
    while tip:
        shared.add(tip[0])
        tip = tip[1]
    return shared


def without_shared_lines(lines: list[str], other: list[str]) -> list[str]:
    """``lines`` without their longest common subsequence with ``other``."""
    shared = shared_lines(lines, other)
    return [line for number, line in enumerate(lines) if number not in shared]


def furniture_of_page(sizes: list[int], found: list[set[int]]) -> set[int]:
    """Places of the lines that a page has in common with any other page, but for versions of its own text.

    ``found`` holds the places shared with each of the others. Pages that share
    the least come first, so copies of the article are met when the furniture is
    gone and nearly all that is left would go with them.
    """
    left = set(range(len(sizes)))
    for shared in sorted(found, key=lambda places: (sum(sizes[n] for n in places), sorted(places))):
        rest = left - shared
        if sum(sizes[n] for n in rest) >= LEAST_LEFT * sum(sizes[n] for n in left):
            left = rest
    return set(range(len(sizes))) - left


def furniture_of_article(sizes: list[int], found: list[set[int]], compared: int) -> set[int]:
    """Places of the lines of a marked article that nearly all of the ``compared`` pages share, versions of it not counted."""
    others = [shared for shared in found if sum(sizes[n] for n in shared) <= MOST_COMMON * sum(sizes)]
    least = max(LEAST_SHARING, SHARING * (compared - len(found) + len(others)))
    return {place for place, pages in Counter(n for shared in others for n in shared).items() if pages >= least}


def _parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of every page to be compared, with the size and a hash of each."""
    for batch in batches:
        pages = [page_lines(html.as_py() or "") for html in batch.column("html")]
        lines = [lines for lines, _ in pages]
        # 63 bits, so that a hash fits a signed column.
        hashes = [[xxhash.xxh3_64_intdigest(line) >> 1 for line in page] for page in lines]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("page_id"), batch.column("url"), pa.array([marked for _, marked in pages], pa.bool_()),
                pa.array(lines, pa.list_(pa.string())), pa.array([list(map(len, page)) for page in lines], pa.list_(pa.int32())),
                pa.array(hashes, pa.list_(pa.int64())),
            ],
            ["page_id", "url", "marked", "lines", "sizes", "hashes"],
        )


def _align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of the furniture among the lines of every page."""
    for batch in batches:
        furniture = []
        for marked, sizes, hashes, others, compared in zip(
            *(batch.column(name).to_pylist() for name in ("marked", "sizes", "hashes", "others", "compared"))
        ):
            found = [shared_lines(hashes, other) for other in others]
            furniture.append(sorted(furniture_of_article(sizes, found, compared) if marked else furniture_of_page(sizes, found)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("folder"), batch.column("content"), pa.array(furniture, pa.list_(pa.int32()))], ["folder", "content", "furniture"]
        )


def _comparisons(pages: DataFrame) -> DataFrame:
    """Pages to compare with for every directory: ``folder, named``, an array of contents and their line hashes.

    Each directory of a host names the contents that come first and last in SAMPLES
    orders by hash, so exact copies count once and altered copies hardly fill all
    places. A page is compared with those of each directory above it, which are a
    fixed number per directory, whatever the number of its pages.
    """
    parts = F.split("folder", "/")
    above = F.explode(F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/")))
    page = F.struct("content", "hashes")
    orders = [F.xxhash64("content", F.lit(order)) for order in range(SAMPLES)]
    ends = pages.select(above.alias("above"), "content", "hashes").groupBy("above").agg(
        F.array(*[end(page, order) for order in orders for end in (F.min_by, F.max_by)]).alias("named")
    )
    folders = pages.select("folder").distinct().select("folder", above.alias("above"))
    return folders.join(ends, "above").groupBy("folder").agg(F.array_distinct(F.flatten(F.collect_list("named"))).alias("named"))


def _furniture(pages: DataFrame) -> DataFrame:
    """Places of furniture lines, for every directory and content that has any: ``folder, content, furniture``."""
    pages = pages.where("folder IS NOT NULL").select("folder", "content", "marked", "sizes", "hashes")
    others = F.filter("named", lambda page: page["content"] != F.col("content"))
    sharing = F.filter("others", lambda page: F.arrays_overlap(page["hashes"], "hashes"))
    return (
        pages.join(_comparisons(pages), "folder")
        .withColumn("others", others)
        .withColumn("compared", F.size("others"))
        .withColumn("others", F.transform(sharing, lambda page: page["hashes"]))
        .where(F.size("others") > 0)
        .select("folder", "content", "marked", "sizes", "hashes", "others", "compared")
        .mapInArrow(_align, "folder string, content long, furniture array<int>")
        .where(F.size("furniture") > 0)
        .dropDuplicates(["folder", "content"])
    )


def main_texts(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page.

    Takes ``page_id``, ``url`` and ``html``. Returns one row per input row:
    ``page_id``, ``url`` and ``text``, the blocks in page order joined by one
    space, with character references decoded and white space inside a block
    reduced to single spaces. The text is empty if there is none, as for a null
    html. Pages without url, or alone on their host, keep all lines that the markup
    does not exclude. Repeated rows give the same text each.
    """
    rows = pages.select("page_id", "url", "html")
    schema = f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, marked boolean, lines array<string>, sizes array<int>, hashes array<long>"
    # The directory of a page: its address without scheme, query and last part.
    address = F.regexp_replace("url", r"^[a-zA-Z]+://|/*([?#].*)?$", "")
    folder = F.when(F.contains(address, F.lit("/")), F.regexp_replace(address, "/[^/]*$", "")).otherwise(address)
    with Scratch(pages.sparkSession, "page-lines") as scratch:
        parsed = scratch.keep(rows.mapInArrow(_parse, schema)).withColumns({"folder": folder, "content": F.xxhash64("marked", "hashes")})
        furniture = scratch.keep(_furniture(parsed))
    own = F.filter("lines", lambda line, place: ~F.array_contains("furniture", place))
    return parsed.join(furniture, ["folder", "content"], "left").select(
        "page_id", "url", F.array_join(F.when(F.col("furniture").isNull(), F.col("lines")).otherwise(own), " ").alias("text")
    )
