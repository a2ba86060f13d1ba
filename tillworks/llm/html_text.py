"""Extract the visible text of web pages, laid out as in a text-mode browser.

Block elements start on a new line, and blank lines surround paragraphs, headings, lists and tables.
List items get a marker and an indent. Table cells are padded to align their columns. Whitespace is
collapsed except in preformatted text. Navigation and footers are visible, so they are retained.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.corpus import sanitize_text
from tillworks.llm.html_tree import (
    CELLS,
    LISTS,
    ROW_GROUPS,
    SPACED_BLOCKS,
    Element,
    build_tree,
)
from tillworks.llm.tasks import map_batches

COLUMN_GAP = 2

# Limit the padding a page can generate. An oversized cell shifts the rest of its own row instead of
# widening the column, and cells beyond MAX_TABLE_WIDTH are separated only by COLUMN_GAP.
MAX_COLUMN_WIDTH = 80
MAX_TABLE_WIDTH = 1000
MAX_COLUMN_SPAN = 64

_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_INTEGER = re.compile(r"\s*([+-]?[0-9]{1,9})")


def extract_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id`` and the visible ``text`` of the full ``html`` for each row.

    Omits scripts, styles, comments, templates, closed ``details`` and anything hidden by the
    ``hidden`` attribute or an inline ``style``; stylesheets are not applied. A null or empty page
    produces empty text, and malformed markup is parsed as in browsers. Rows are rendered
    independently, regardless of id, without a shuffle. Empty input produces an empty result.
    """

    def render_batch(batch: pa.RecordBatch) -> tuple:
        return batch["page_id"], [
            render_html(html) for html in batch["html"].to_pylist()
        ]

    html_df = pages.select(
        F.col("page_id").cast("long"), sanitize_text("html").alias("html")
    )
    return map_batches(html_df, render_batch, "page_id long, text string")


def render_html(html: str) -> str:
    return "\n".join(_render_lines(build_tree(html)))


class _LineBuffer:
    """Accumulates rendered lines, deferring blank lines and spaces until more text is written."""

    def __init__(self, in_item: bool):
        self.lines: list[str] = []
        self._in_item = in_item
        self._line: list[str] = []
        self._owes_space = self._owes_gap = False

    def add_children(
        self, element: Element, markers: Iterator[str] | None = None
    ) -> None:
        for child in element.children:
            self._add(child, element, markers)

    def end_line(self, needs_gap: bool = False) -> None:
        if self._line:
            self._break_line()
        self._owes_gap |= needs_gap

    def _add(
        self, node: Element | str, parent: Element, markers: Iterator[str] | None
    ) -> None:
        if isinstance(node, str):
            (
                self._add_preformatted(node)
                if parent.preformatted
                else self._add_words(node)
            )
        elif node.tag == "br":
            self._break_line()
        elif node.block or node.tag == "table":
            self._add_block(node, markers)
        else:
            self.add_children(node, markers)

    def _add_block(self, element: Element, markers: Iterator[str] | None) -> None:
        needs_gap = element.tag in SPACED_BLOCKS and not (
            self._in_item and element.tag in LISTS
        )
        self.end_line(needs_gap)
        if element.tag == "li":
            marker = next(markers, "- ") if markers else "- "
            for line_idx, line in enumerate(_render_lines(element)):
                self._add_line(
                    line and (" " * len(marker) if line_idx else marker) + line
                )
        elif element.tag == "table":
            for line in _render_table(list(self._rows(element))):
                self._add_line(line)
        else:
            self.add_children(
                element,
                _ordered_list_markers(element) if element.tag in LISTS else markers,
            )
        self.end_line(needs_gap)

    def _rows(self, element: Element) -> Iterator[list[Element]]:
        """Yield each row's cells. Captions and content outside cells render above the table."""
        cells = []
        for child in sorted(
            element.children, key=lambda node: _get_tag(node) == "tfoot"
        ):
            if _get_tag(child) in CELLS:
                cells.append(child)
            elif _get_tag(child) in ROW_GROUPS or _get_tag(child) == "tr":
                yield from self._rows(child)
            else:
                self._add(child, element, None)
        if element.tag == "tr":
            yield cells

    def _add_words(self, text: str) -> None:
        text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        if words := text.strip(" "):
            needs_space = self._line and (self._owes_space or text.startswith(" "))
            self._write(" " + words if needs_space else words)
        self._owes_space = text.endswith(" ")

    def _add_preformatted(self, text: str) -> None:
        for line_idx, line in enumerate(text.split("\n")):
            if line_idx:
                self._break_line()
            if line:
                self._write(" " + line if self._line and self._owes_space else line)
        self._owes_space = False

    def _add_line(self, line: str) -> None:
        self.end_line()
        self._write(line)
        self._break_line()

    def _write(self, text: str) -> None:
        if self._owes_gap and self.lines and self.lines[-1]:
            self.lines.append("")
        self._owes_gap = False
        self._line.append(text)

    def _break_line(self) -> None:
        if self._line or self.lines:
            self.lines.append("".join(self._line))
        self._line = []


class _Cell(NamedTuple):
    first_column: int
    next_column: int
    lines: list[str]


def _render_lines(element: Element) -> list[str]:
    buffer = _LineBuffer(in_item=element.tag == "li")
    buffer.add_children(element)
    buffer.end_line()
    while buffer.lines and not buffer.lines[-1]:
        buffer.lines.pop()
    return buffer.lines


def _ordered_list_markers(element: Element) -> Iterator[str]:
    """Yield ordered list markers, honoring ``start``, ``reversed`` and each item's ``value``."""
    if element.tag != "ol":
        return
    items = [
        child for child in element.children if _get_tag(child) == "li" and child.block
    ]
    step = -1 if "reversed" in element.attributes else 1
    ordinal = _get_int_attribute(element, "start", 1 if step > 0 else len(items))
    for item in items:
        ordinal = _get_int_attribute(item, "value", ordinal)
        yield f"{ordinal}. "
        ordinal += step
    yield from (f"{n}. " for n in count(ordinal, step))


def _render_table(rows: list[list[Element]]) -> Iterator[str]:
    grid = list(_place_cells(rows))
    widths: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for cell in (cell for row in grid for cell in row if cell.lines):
        width = min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH) + COLUMN_GAP
        widths[cell.next_column].append((cell.first_column, width))
    offsets = [0]
    for column in range(1, max(widths, default=0)):
        end_offsets = (
            offsets[start] + width for start, width in widths.get(column, ())
        )
        offsets.append(min(max([offsets[-1], *end_offsets]), MAX_TABLE_WIDTH))

    for row in grid:
        height = max((len(cell.lines) for cell in row), default=0)
        line_parts = [[] for _ in range(height)]
        line_widths = [0] * height
        for cell in row:
            for line_idx, line in enumerate(cell.lines):
                if line:
                    min_padding = COLUMN_GAP if line_parts[line_idx] else 0
                    padding = max(
                        offsets[cell.first_column] - line_widths[line_idx], min_padding
                    )
                    line_parts[line_idx].append(" " * padding + line)
                    line_widths[line_idx] += padding + _display_width(line)
        yield from map("".join, line_parts)


def _place_cells(rows: list[list[Element]]) -> Iterator[list[_Cell]]:
    """Assign columns to each cell, skipping those occupied by a ``rowspan`` from an earlier row."""
    next_free_row: dict[int, int] = {}
    for row_idx, row in enumerate(rows):
        column, placed_cells = 0, []
        for cell in row:
            while next_free_row.get(column, 0) > row_idx:
                column += 1
            colspan = min(
                max(_get_int_attribute(cell, "colspan", 1), 1), MAX_COLUMN_SPAN
            )
            rowspan = _get_int_attribute(cell, "rowspan", 1) or len(rows)
            if rowspan > 1:
                spanned_columns = range(column, min(column + colspan, MAX_TABLE_WIDTH))
                next_free_row |= dict.fromkeys(spanned_columns, row_idx + rowspan)
            placed_cells.append(_Cell(column, column + colspan, _render_lines(cell)))
            column += colspan
        yield placed_cells


def _display_width(line: str) -> int:
    """Return the number of columns a line occupies in a monospace font."""
    if line.isascii():
        return len(line)
    return sum(
        2 if east_asian_width(c) in "WF" else 1 for c in line if not combining(c)
    )


def _get_tag(node: Element | str) -> str | None:
    return None if isinstance(node, str) else node.tag


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
