"""The visible text of HTML pages, laid out as a browser would show it.

A tree is built first, with the tags that HTML lets authors leave out, and then
rendered: hidden elements fall out, blocks start lines, paragraphs and headings
stand between blank lines, list items get their marks and indents, and the cells
of a table are aligned in columns.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuppa.llm.shared import text_steps

_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_HIDDEN = set("head script style template noscript title datalist object iframe canvas audio video".split())
#: Elements that may stand in a head; any other ends it.
_IN_HEAD = set("base link meta title noscript noframes style script template".split())
_FOREIGN = {"svg", "math"}
#: Parts of drawings and formulas that describe them and are not shown.
_DESCRIPTIONS = set("title desc metadata annotation annotation-xml".split())
_SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())  # blank lines around them
_BLOCKS = _SPACED | set("html body div article section nav header footer main aside address form fieldset li dt dd "
                        "hr caption figcaption details summary legend option tr".split())
#: Elements whose content has nothing to do with a list around them.
_CELLS = {"td", "th", "caption", "table"}
#: Elements that a start tag ends if they are open, and the elements beyond which it does not look.
_IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"} | _CELLS), "dt": ({"dt", "dd"}, {"dl"} | _CELLS), "dd": ({"dt", "dd"}, {"dl"} | _CELLS),
    "option": ({"option"}, {"select"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "caption"}, {"table"}), "body": ({"head"}, set()),
} | {t: ({"thead", "tbody", "tfoot", "caption"}, {"table"}) for t in ("thead", "tbody", "tfoot")}
_NOT_DISPLAYED = re.compile(r"(?:^|[;\s])display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"(?:.*[;\s])?visibility\s*:\s*(visible|initial|hidden|collapse)", re.I | re.S)
#: Cells with longer lines are not padded: layout tables hold whole articles.
_PADDED = 40
#: Tables nested deeper are rendered as plain blocks.
_TABLE_DEPTH = 20


class Node:
    """An element with its attributes and children (elements and text)."""

    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str | None]) -> None:
        self.tag, self.attrs, self.children = tag, attrs, []

    def visible(self) -> bool:
        a = self.attrs
        return not (self.tag in _HIDDEN or a and ("hidden" in a or a.get("style") and _NOT_DISPLAYED.search(a["style"])))


class TreeBuilder(HTMLParser):
    """Builds the tree; unmatched end tags are ignored and open elements end with the page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self._open, self._count = [self.root], Counter()

    def _end(self, tags: set[str], barriers: set[str]) -> None:
        if not any(self._count[t] for t in tags):
            return
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i].tag in tags:
                for node in self._open[i:]:
                    self._count[node.tag] -= 1
                del self._open[i:]
                return
            if self._open[i].tag in barriers:
                return

    def _end_head(self) -> None:
        """End a head that is open without an element open in it."""
        if self._open[-1].tag == "head":
            self._end({"head"}, set())

    def _in_foreign(self) -> bool:
        return any(self._count[t] for t in _FOREIGN)

    def _start(self, tag: str, attrs: dict[str, str | None]) -> None:
        if tag in _DESCRIPTIONS and self._in_foreign():
            attrs = attrs | {"hidden": None}
        node = Node(tag, attrs)
        self._open[-1].children.append(node)
        if tag not in _VOID:
            self._open.append(node)
            self._count[tag] += 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD:
            self._end_head()
        if tag in _BLOCKS and tag not in ("option", "tr"):
            self._end({"p"}, {"table", "td", "th", "button"})
        if tag in _IMPLIED_ENDS:
            self._end(*_IMPLIED_ENDS[tag])
        if tag in ("td", "th") and self._open[-1].tag in ("table", "thead", "tbody", "tfoot"):
            self._start("tr", {})
        self._start(tag, dict(attrs))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if self._in_foreign() and self._open[-1].tag == tag:  # elsewhere the slash means nothing in HTML
            self._end({tag}, set())

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag("br", [])
        self._end({tag}, set() if tag == "table" else {"table"})

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self._end_head()
        self._open[-1].children.append(data)


def drop_concealed_text(root: Node) -> None:
    """Take the text out of elements with hidden visibility, but not out of parts that are made visible again.

    The elements stay, as they keep their place on the page.
    """
    waiting = [(root, False)]
    while waiting:
        node, concealed = waiting.pop()
        own = _VISIBILITY.match(node.attrs.get("style") or "")
        if own:
            concealed = own[1].lower() in ("hidden", "collapse")
        if concealed:
            node.children = [c for c in node.children if isinstance(c, Node) and c.tag != "br"]
        waiting += [(c, concealed) for c in node.children if isinstance(c, Node)]


def width(text: str) -> int:
    """Columns that a text takes in a fixed-width font: two for wide characters, none for combining marks."""
    if text.isascii():
        return len(text)
    return sum(0 if unicodedata.combining(c) else 1 + (unicodedata.east_asian_width(c) in "WF") for c in text)


class Page:
    """Lines of text as they are written, with white space collapsed outside ``pre``."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self._line: list[str] = []
        self._space = self._blank = False
        self.indent, self.mark, self.pre = 0, "", 0

    def write(self, text: str) -> None:
        if self.pre:
            first, *rest = text.split("\n")
            self._put(first)
            for line in rest:
                self.end_line(keep=True)
                self._put(line)
            return
        words = text.split()
        if not words:
            self._space = self._space or bool(text)
            return
        joined = " ".join(words)
        self._put((" " if self._line and (self._space or text[0].isspace()) else "") + joined)
        self._space = text[-1].isspace()

    def _put(self, text: str) -> None:
        if not text:
            return
        if not self._line:
            if self._blank and self.lines:
                self.lines.append("")
            self._blank = False
            mark, self.mark = self.mark, ""
            self._line.append(" " * max(0, self.indent - 2 * bool(mark)) + mark)
        self._line.append(text)

    def end_line(self, keep: bool = False, blank: bool = False) -> None:
        """Finish the line; ``keep`` keeps an empty one, ``blank`` leaves a blank line before the next text."""
        if self._line or keep:
            self.lines.append("".join(self._line).rstrip())
            self._line = []
        self._space = False
        self._blank = self._blank or blank


def _table_lines(table: Node, depth: int) -> list[str]:
    """The rows of a table with aligned columns; text outside its cells comes first."""
    rows, loose, waiting = [], [], list(reversed(table.children))
    while waiting:
        child = waiting.pop()
        if isinstance(child, Node) and child.visible():
            if child.tag == "tr":
                rows.append([c for c in child.children if isinstance(c, Node) and c.tag in ("td", "th") and c.visible()])
                loose += [c for c in child.children if not isinstance(c, Node) or c.tag not in ("td", "th")]
            elif child.tag in ("thead", "tbody", "tfoot"):
                waiting += reversed(child.children)
            else:
                loose.append(child)
        elif isinstance(child, str):
            loose.append(child)
    cells = _grid(rows, depth)
    widths: Counter = Counter()
    for row in cells:
        column = 0
        for lines, span in row:
            if span == 1:
                widths[column] = max(widths[column], *(w for w in map(width, lines) if w <= _PADDED), 0)
            column += span
    out = render(loose, depth + 1)
    for row in cells:
        for i in range(max((len(lines) for lines, _ in row), default=0)):
            parts, column = [], 0
            for lines, span in row:
                text = lines[i] if i < len(lines) else ""
                room = sum(widths[c] for c in range(column, column + span)) + 2 * (span - 1)
                parts.append(text + " " * (room - width(text)))
                column += span
            out.append("  ".join(parts).rstrip())
    return out


def _grid(rows: list[list[Node]], depth: int) -> list[list[tuple[list[str], int]]]:
    """Lines and column span of each row's cells, with empty cells where one from a row above reaches down."""
    grid, held = [], {}  # held: how many more rows each column is taken
    for row in rows:
        placed, column, taken = [], 0, {}
        for cell in row:
            while held.get(column):
                placed.append(([], 1))
                column += 1
            span, down = _span(cell, "colspan"), _span(cell, "rowspan")
            placed.append((render(cell.children, depth + 1), span))
            if down > 1:
                taken |= dict.fromkeys(range(column, column + span), down)
            column += span
        held = {c: n - 1 for c, n in (held | taken).items() if n > 1}
        grid.append(placed)
    return grid


def _span(cell: Node, attribute: str) -> int:
    value = (cell.attrs.get(attribute) or "1").strip()
    return min(1000, max(1, int(value))) if value.isascii() and value.isdigit() and len(value) < 6 else 1


def render(children: list[Node | str], depth: int = 0) -> list[str]:
    """Lines of visible text. Walks with a stack of its own, so nesting may be as deep as it likes."""
    page = Page()
    lists: list[int | None] = []  # the next number of each open list; None for bullets
    waiting: list = [(child, False) for child in reversed(children)]
    while waiting:
        node, done = waiting.pop()
        if isinstance(node, str):
            page.write(node)
            continue
        tag = node.tag
        if done:
            page.end_line(blank=tag in _SPACED and not (tag in ("ul", "ol") and len(lists) > 1))
            if tag in ("ul", "ol"):
                lists.pop()
                page.indent -= 2
            elif tag in ("dd", "blockquote"):
                page.indent -= 2
            elif tag == "li":
                page.mark = ""
            page.pre -= tag == "pre"
            continue
        if not node.visible():
            continue
        if tag == "br":
            page.end_line(keep=True)
            continue
        if tag in _BLOCKS:
            page.end_line(blank=tag in _SPACED and not (tag in ("ul", "ol") and lists))
            if tag == "table" and depth < _TABLE_DEPTH:
                page.pre += 1
                for line in _table_lines(node, depth):
                    page.write(line)
                    page.end_line(keep=True)
                page.pre -= 1
                page.end_line(blank=True)
                continue
            if tag in ("ul", "ol"):
                lists.append(1 if tag == "ol" else None)
                page.indent += 2
            elif tag in ("dd", "blockquote"):
                page.indent += 2
            elif tag == "li":
                number = lists[-1] if lists else None
                page.mark = "- " if number is None else f"{number}. "
                if number is not None:
                    lists[-1] = number + 1
            page.pre += tag == "pre"
            waiting.append((node, True))
        elif tag in ("td", "th", "text"):  # cells outside a table, and labels of a drawing
            page.write(" ")
        waiting += [(child, False) for child in reversed(node.children)]
    page.end_line()
    return page.lines


def visible_text(html: str | None) -> str:
    """The visible text of one page; broken markup never raises, and null or empty pages are empty."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    if html and "visibility" in html.lower():
        drop_concealed_text(builder.root)
    return "\n".join(render(builder.root.children)).strip("\n")


def with_text(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``text`` of every page, one row per row of ``pages``; other columns are ignored.

    Null and empty html gives an empty text, and an empty table an empty result.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches, "html"):
            texts = [visible_text(html) for html in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["page_id"], pa.array(texts, pa.string())], ["page_id", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("html").cast("string")).mapInArrow(
        extract, "page_id long, text string")
