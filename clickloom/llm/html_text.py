"""Render HTML pages as plain text, preserving the on-screen layout.

All visible text is kept, including menus and footers. Block elements start new lines, blank lines separate paragraphs
and headings, list items get markers and indents, preformatted text keeps its whitespace, and table columns are aligned.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, count
from typing import NamedTuple
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.batches import split_batches
from clickloom.llm.html_style import StyleSheet
from clickloom.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    METADATA,
    ROW_GROUPS,
    Element,
    parse,
    tags,
)

# Tags that a browser's default stylesheet hides, gives margins, or treats as preformatted.
_HIDDEN_TAGS = METADATA | tags(
    "audio canvas datalist defs desc head iframe metadata noembed noframes rp video"
)
_MARGIN_TAGS = HEADINGS | tags("blockquote dl figure hr ol p pre table ul")
_PREFORMATTED_TAGS = tags("listing pre textarea xmp")
_LIST_TAGS = tags("dir menu ol ul")
_LINE_BREAK_TAGS = BLOCKS | tags("caption option")
_INDENTS = {"blockquote": "  ", "dd": "  "}

_CELL_GAP = 2
# Limit padding so that it cannot bloat the output: wider cells overflow their column, and extra columns are not padded.
_MAX_COLUMN_WIDTH = 80
_MAX_ALIGNED_COLUMNS = 64

_WHITE_SPACE = re.compile("[\t\n\f ]{2,}|[\t\n\f]")


def extract_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the ``text`` rendered from each row's ``html``, in one pass without a shuffle.

    Null or empty HTML yields an empty string, and malformed markup is accepted. Rows are rendered independently, so
    null ids and duplicate rows are preserved and empty input yields empty output. Other columns are ignored.
    """
    input_df = pages.select(F.col("page_id").cast("bigint"), "url", "html")
    return input_df.mapInArrow(
        _render_batches, "page_id BIGINT, url STRING, text STRING"
    )


def render(page: str) -> str:
    """Render one HTML page as text, applying inline styles and stylesheet rules with tag, class and id selectors."""
    root, css = parse(page)
    buffer = _TextBuffer()
    _Renderer(StyleSheet(css)).draw_children(root, buffer, _Context())
    return "\n".join(buffer.finish())


def _render_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html"):
        texts = pa.array(
            map(render, batch["html"].fill_null("").to_pylist()), pa.string()
        )
        yield batch.drop_columns(["html"]).append_column("text", texts)


class _Context(NamedTuple):
    """Rendering state inherited by an element. ``markers`` supplies the bullets or numbers of the enclosing list."""

    visible: bool = True
    preformatted: bool = False
    markers: "_Markers | None" = None


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]
    align: str


class _Markers:
    def __init__(self, element: Element):
        self._ordered = element.tag == "ol"
        self._step = -1 if "reversed" in element.attributes else 1
        item_count = sum(child.tag == "li" for child in _child_elements(element))
        self._number = (
            _parse_int_attribute(element, "start", item_count if self._step < 0 else 1)
            - self._step
        )

    def next(self, item: Element) -> str:
        self._number = _parse_int_attribute(item, "value", self._number + self._step)
        return f"{self._number}. " if self._ordered else "- "


class _TextBuffer:
    """Accumulates output lines. Breaks are deferred until more text follows, so adjacent margins collapse to the largest."""

    def __init__(self) -> None:
        self.indents: list[str] = []
        self._lines: list[list[str]] = []
        self._breaks, self._space = 0, False

    def gap(self, breaks: int) -> None:
        self._breaks = max(self._breaks, breaks)

    def new_line(self) -> None:
        self._breaks += 1

    def flow(self, text: str) -> None:
        text = _WHITE_SPACE.sub(" ", text)
        self._space |= text.startswith(" ")
        self.put(text.strip(" "))
        self._space |= text.endswith(" ")

    def put_lines(self, lines: Iterable[str]) -> None:
        for line_index, line in enumerate(lines):
            self._breaks += line_index > 0
            self.put(line)

    def put(self, text: str) -> None:
        if not text:
            return
        if self._breaks or not self._lines:
            self._lines.extend(
                [] for _ in range(self._breaks - 1 if self._lines else 0)
            )
            self._lines.append(list(self.indents))
            self.indents[:] = [" " * len(indent) for indent in self.indents]
        elif self._space:
            self._lines[-1].append(" ")
        self._lines[-1].append(text)
        self._breaks, self._space = 0, False

    def finish(self) -> list[str]:
        return ["".join(parts) for parts in self._lines]


class _Renderer:
    def __init__(self, sheet: StyleSheet):
        self._sheet = sheet

    def draw_children(
        self, element: Element, buffer: _TextBuffer, context: _Context
    ) -> None:
        children = element.children
        if element.tag == "details" and "open" not in element.attributes:
            children = [
                child for child in _child_elements(element) if child.tag == "summary"
            ][:1]
        for child in children:
            self._draw(child, buffer, context)

    def _draw(
        self, node: Element | str, buffer: _TextBuffer, context: _Context
    ) -> None:
        if isinstance(node, str):
            if context.visible and context.preformatted:
                buffer.put_lines(node.split("\n"))
            elif context.visible:
                buffer.flow(node)
            return
        style = self._style(node)
        if style["display"] == "none":
            return
        if node.tag == "br":
            buffer.new_line()
            return
        is_nested_list = node.tag in _LIST_TAGS and context.markers is not None
        is_block = not style["display"].startswith(("inline", "contents"))
        margin = is_block * (
            2 if node.tag in _MARGIN_TAGS and not is_nested_list else 1
        )
        indent = _INDENTS.get(node.tag, "")
        if node.tag == "li" and is_block:
            indent = context.markers.next(node) if context.markers else "- "
        buffer.gap(margin)
        buffer.indents.append(indent)
        draw = self._draw_table if node.tag == "table" else self.draw_children
        draw(node, buffer, _inherit_context(context, node, style))
        buffer.indents.pop()
        buffer.gap(margin)

    def _draw_table(
        self, table: Element, buffer: _TextBuffer, context: _Context
    ) -> None:
        for child in table.children:
            if (
                isinstance(child, str)
                or child.tag not in ROW_GROUPS
                and child.tag != "tr"
            ):
                self._draw(child, buffer, context)
        grid: list[list[_Cell]] = []
        rowspan_ends: dict[int, int] = {}
        for row_index, (row, row_context) in enumerate(self._rows(table, context)):
            grid.append([])
            column = 0
            for cell, style in self._shown(row, CELLS):
                column = next(
                    candidate
                    for candidate in count(column)
                    if rowspan_ends.get(candidate, 0) <= row_index
                )
                span = min(
                    max(_parse_int_attribute(cell, "colspan", 1), 1),
                    _MAX_ALIGNED_COLUMNS,
                )
                content = _TextBuffer()
                self.draw_children(
                    cell,
                    content,
                    _inherit_context(row_context, cell, style)._replace(markers=None),
                )
                align = style.get(
                    "text-align", cell.attributes.get("align", "").lower()
                )
                grid[-1].append(_Cell(column, span, content.finish(), align))
                spanned_cols = range(column, min(column + span, _MAX_ALIGNED_COLUMNS))
                rowspan_ends.update(
                    dict.fromkeys(
                        spanned_cols,
                        row_index + _parse_int_attribute(cell, "rowspan", 1),
                    )
                )
                column += span
        buffer.gap(1)
        buffer.put_lines(_format_table(grid))

    def _rows(
        self, parent: Element, context: _Context
    ) -> Iterator[tuple[Element, _Context]]:
        children = self._shown(parent, ROW_GROUPS | {"tr"})
        for child, style in sorted(
            children, key=lambda entry: {"thead": -1, "tfoot": 1}.get(entry[0].tag, 0)
        ):
            child_context = _inherit_context(context, child, style)
            yield from (
                [(child, child_context)]
                if child.tag == "tr"
                else self._rows(child, child_context)
            )

    def _shown(
        self, parent: Element, tag_names: frozenset[str]
    ) -> list[tuple[Element, dict[str, str]]]:
        styled_children = (
            (child, self._style(child))
            for child in _child_elements(parent)
            if child.tag in tag_names
        )
        return [
            (child, style)
            for child, style in styled_children
            if style["display"] != "none"
        ]

    def _style(self, element: Element) -> dict[str, str]:
        tag, attributes = element.tag, element.attributes
        if tag in _HIDDEN_TAGS:
            return {"display": "none"}
        is_hidden = (
            "hidden" in attributes or tag == "dialog" and "open" not in attributes
        )
        default_style = {
            "display": (
                "none"
                if is_hidden
                else "block" if tag in _LINE_BREAK_TAGS else "inline"
            )
        }
        return default_style | self._sheet.style_of(element)


def _inherit_context(
    context: _Context, element: Element, style: dict[str, str]
) -> _Context:
    visible = {"visible": True, "hidden": False, "collapse": False}.get(
        style.get("visibility"), context.visible
    )
    preformatted = context.preformatted or element.tag in _PREFORMATTED_TAGS
    if "white-space" in style:
        preformatted = style["white-space"].startswith(("pre", "break"))
    return _Context(
        visible,
        preformatted,
        _Markers(element) if element.tag in _LIST_TAGS else context.markers,
    )


def _format_table(grid: list[list[_Cell]]) -> Iterator[str]:
    """Yield the lines of a table, padding each cell to the width of the columns it spans."""
    widths = [0] * _MAX_ALIGNED_COLUMNS
    for cell in sorted(
        (cell for row in grid for cell in row if cell.lines), key=lambda cell: cell.span
    ):
        if (end := cell.column + cell.span) <= _MAX_ALIGNED_COLUMNS:
            required_width = (
                min(max(map(_display_width, cell.lines)), _MAX_COLUMN_WIDTH) + _CELL_GAP
            )
            widths[end - 1] += max(required_width - sum(widths[cell.column : end]), 0)
    offsets = list(accumulate(widths, initial=0))
    for row in grid:
        by_line = defaultdict(list)
        for cell in row:
            for line_index, text in enumerate(cell.lines):
                by_line[line_index].append((cell, text))
        for entries in by_line.values():
            parts, cursor = [], -_CELL_GAP
            for cell, text in (entry for entry in entries if entry[1]):
                left, right = (
                    offsets[min(col, _MAX_ALIGNED_COLUMNS)]
                    for col in (cell.column, cell.column + cell.span)
                )
                padding = max(right - left - _CELL_GAP - _display_width(text), 0)
                start = max(
                    left
                    + {"right": padding, "center": padding // 2}.get(cell.align, 0),
                    cursor + _CELL_GAP,
                )
                parts += [" " * (start - max(cursor, 0)), text]
                cursor = start + _display_width(text)
            yield "".join(parts)


def _display_width(text: str) -> int:
    """Return the monospace display width of a string."""
    if text.isascii():
        return len(text)
    return sum(
        0 if combining(char) else 2 if east_asian_width(char) in "WF" else 1
        for char in text
    )


def _child_elements(parent: Element) -> Iterator[Element]:
    return (child for child in parent.children if isinstance(child, Element))


def _parse_int_attribute(element: Element, name: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(name, ""))
    return int(match[1]) if match else default
