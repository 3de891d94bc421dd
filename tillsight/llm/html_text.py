"""The visible text of web pages, laid out as a browser would: blocks, lists and table columns."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|</(?P<end>[a-zA-Z][^\s/>]*)[^>]*>"""
    r"""|<(?P<start>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s/][^\s/=]*)(?:\s*=\s*("[^"]*"?|'[^']*'?|\S*))?""")
_HIDING = re.compile(r"(?<![\w-])(?:display\s*:\s*none|(?:content-)?visibility\s*:\s*hidden)", re.I)
_SPAN = re.compile(r"""colspan\s*=\s*["']?(\d{1,2})\b""", re.I)
_BLANKS = re.compile(r"[ \t\n\r\f]+")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_UNSEEN = frozenset("head script style template noscript iframe object svg math audio video canvas datalist".split())
#: All that can stand in a page's head; anything else ends it.
_IN_HEAD = frozenset("base basefont bgsound link meta title noscript noframes script style template".split())
_RAW = frozenset("script style textarea title xmp iframe noscript".split())
#: Blocks set off by an empty line, and blocks that only start a line of their own.
_SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol menu dl table pre blockquote figure hr".split())
_LINES = frozenset(
    "div section article aside header footer main nav address form fieldset legend li dt dd tr caption figcaption details "
    "summary option body html center".split())
_CELLS = frozenset(("td", "th"))
_ROWS = _CELLS | {"tr"}
_GROUPS = frozenset(("thead", "tbody", "tfoot"))
#: What a start tag closes if it is open, and the elements beyond which it closes nothing.
_CLOSES = {
    "li": (frozenset(("li",)), frozenset(("ul", "ol", "menu", "table"))),
    "dt": (frozenset(("dt", "dd")), frozenset(("dl", "table"))),
    "dd": (frozenset(("dt", "dd")), frozenset(("dl", "table"))),
    "option": (frozenset(("option",)), frozenset(("select",))),
    "tr": (_ROWS, frozenset(("table",))),
    "td": (_CELLS, frozenset(("tr", "table"))),
    "th": (_CELLS, frozenset(("tr", "table"))),
} | {group: (_ROWS | _GROUPS, frozenset(("table",))) for group in _GROUPS}
_CLOSE_P = (frozenset(("p",)), _CELLS | {"table", "caption", "button", "object"})
WIDEST_COLUMN = 40


def _hides(attributes: str) -> bool:
    """Whether a tag with these attributes hides its element."""
    lowered = attributes.lower()
    return ("hid" in lowered or "none" in lowered) and any(
        name == "hidden" or name == "style" and _HIDING.search(value) for name, value in _ATTRIBUTE.findall(lowered))


class _Flow:
    """Lines of text in the making."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self._line: list[str] = []
        self._space = False
        self._gap = False
        self.indents: list[str] = []
        self._marker = ""

    def text(self, text: str, kept: bool) -> None:
        if kept:
            first, *others = text.split("\n")
            self._put(first)
            for line in others:
                self.end_line(kept=True)
                self._put(line)
            return
        words = _BLANKS.sub(" ", text)
        self._space |= words.startswith(" ")
        if stripped := words.strip(" "):
            self._put((" " if self._space and self._line else "") + stripped)
            self._space = words.endswith(" ")

    def _put(self, text: str) -> None:
        if text:
            self._line.append(text)

    def end_line(self, kept: bool = False) -> None:
        self._space = False
        if not self._line and not kept:
            return
        if self._gap and self.lines:
            self.lines.append("")
        self._gap = False
        indent = "".join(self.indents)
        if self._marker:
            indent = indent[: -len(self._marker)] + self._marker
            self._marker = ""
        self.lines.append((indent + "".join(self._line)).rstrip())
        self._line = []

    def gap(self) -> None:
        self.end_line()
        self._gap = True

    def item(self, marker: str) -> None:
        self.end_line()
        self.indents.append(" " * len(marker))
        self._marker = marker


def _aligned(rows: list[list[list[str]]]) -> Iterator[str]:
    """The lines of a table whose cells are lists of lines."""
    widths: dict[int, int] = {}
    for row in rows:
        for column, cell in enumerate(row):
            widths[column] = max(widths.get(column, 0), *(min(len(line), WIDEST_COLUMN) for line in cell), 0)
    for row in rows:
        for number in range(max(map(len, row), default=0)):
            yield "  ".join(
                (cell[number] if number < len(cell) else "").ljust(widths[column]) for column, cell in enumerate(row)).rstrip()


class _Page:
    """Builds the tree as a stack of open elements and lays out text on the way."""

    def __init__(self) -> None:
        self.flows = [_Flow()]
        self.tables: list[list[list[list[str]]]] = []
        self.cells: list[tuple[list[list[str]], int]] = []
        self.numbers: list[int | None] = []
        self.open: list[tuple[str, bool]] = []
        self.count: Counter[str] = Counter()
        self.hidden = 0

    def start(self, tag: str, attributes: str) -> None:
        if tag not in _IN_HEAD:
            self._end_head()
        if tag in _CLOSES:
            self._close_within(*_CLOSES[tag])
        elif tag in _SPACED or tag in _LINES:
            self._close_within(*_CLOSE_P)
        if tag in _CELLS and self.count["table"] and not self._inside("tr", "table"):
            self.start("tr", "")
        hides = tag in _UNSEEN or _hides(attributes)
        if not self.hidden and not hides:
            self._show(tag, attributes)
        if tag not in _VOID:
            self.open.append((tag, hides))
            self.count[tag] += 1
            self.hidden += hides

    def _end_head(self) -> None:
        """Close the head, whose end tag may be left out, if nothing in it is open."""
        if self.open and self.open[-1][0] == "head":
            self._pop()

    def _inside(self, tag: str, limit: str) -> bool:
        return next((name for name, _ in reversed(self.open) if name in (tag, limit)), limit) == tag

    def _show(self, tag: str, attributes: str) -> None:
        flow = self.flows[-1]
        if tag == "br":
            flow.end_line(kept=True)
        elif tag in _CELLS and self.tables:
            span = _SPAN.search(attributes)
            if not self.tables[-1]:
                self.tables[-1].append([])
            row = self.tables[-1][-1]
            self.cells.append((row, len(row)))
            row.extend([[]] * (max(1, int(span[1])) if span else 1))
            self.flows.append(_Flow())
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag == "li":
            number = self.numbers[-1] if self.numbers else None
            if number is not None:
                self.numbers[-1] = number + 1
            flow.item("- " if number is None else f"{number}. ")
        elif tag in _SPACED:
            # a list inside a list stays close to its item
            flow.end_line() if tag in ("ul", "ol", "menu") and self.numbers else flow.gap()
            if tag in ("ul", "ol", "menu"):
                self.numbers.append(1 if tag == "ol" else None)
            elif tag == "table":
                self.tables.append([])
        elif tag in _LINES:
            flow.end_line()

    def end(self, tag: str) -> None:
        if self.count[tag]:
            limit = frozenset(("table",)) if tag != "table" else frozenset()
            self._close_within(frozenset((tag,)), limit)

    def _close_within(self, wanted: frozenset[str], limit: frozenset[str]) -> None:
        """Close everything up to the outermost wanted element inside ``limit``."""
        if not any(self.count[tag] for tag in wanted):
            return
        at = None
        for place in range(len(self.open) - 1, -1, -1):
            name = self.open[place][0]
            if name in wanted:
                at = place
                if len(wanted) == 1:
                    break
            elif name in limit:
                break
        while at is not None and len(self.open) > at:
            self._pop()

    def _pop(self) -> None:
        tag, hides = self.open.pop()
        self.count[tag] -= 1
        self.hidden -= hides
        if self.hidden or hides:
            return
        if tag in _CELLS and self.cells:
            cell = self.flows.pop()
            cell.end_line()
            row, column = self.cells.pop()
            row[column] = cell.lines
        elif tag == "table" and self.tables:
            flow = self.flows[-1]
            for line in _aligned(self.tables.pop()):
                flow.text(line, kept=True)
                flow.end_line()
            flow.gap()
        elif tag == "li" and self.flows[-1].indents:
            self.flows[-1].end_line()
            self.flows[-1].indents.pop()
        elif tag in _SPACED or tag in _LINES:
            if tag in ("ul", "ol", "menu") and self.numbers:
                self.numbers.pop()
            close = tag in _LINES or tag in ("ul", "ol", "menu") and self.numbers
            self.flows[-1].end_line() if close else self.flows[-1].gap()

    def text(self, text: str) -> None:
        if self.hidden and text.strip(" \t\n\r\f"):
            self._end_head()
        if text and not self.hidden:
            self.flows[-1].text(unescape(text), kept=self.count["pre"] > 0 or self.count["textarea"] > 0)

    def finish(self) -> str:
        while self.open:
            self._pop()
        self.flows[0].end_line()
        return "\n".join(self.flows[0].lines).strip("\n")


def visible_text(html: str) -> str:
    """What a reader sees of a page.

    Missing end tags are implied, hidden elements leave nothing. Blocks stand on
    lines of their own, paragraphs, headings, lists and tables apart from their
    surroundings. List items have a dash or their number and are indented by
    depth; the cells of a table column are aligned.
    """
    page, at = _Page(), 0
    while found := _MARKUP.search(html, at):
        page.text(html[at : found.start()])
        at = found.end()
        if found["start"]:
            tag = found["start"].lower()
            page.start(tag, found["rest"])
            if tag in _RAW:
                close = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
                page.text(html[at : close.start() if close else len(html)] if tag != "title" else "")
                page.end(tag)
                at = close.end() if close else len(html)
        elif found["end"]:
            page.end(found["end"].lower())
    page.text(html[at:])
    return page.finish()


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the visible ``text`` of every row of ``pages``.

    Null or empty HTML gives an empty text; markup that never ends counts as
    text. Repeated rows stay repeated.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array([visible_text(h) for h in batch.column("html").to_pylist()], pa.string())],
                ["page_id", "url", "text"])

    return pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    ).mapInArrow(render, "page_id long, url string, text string")
