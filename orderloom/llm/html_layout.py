"""Render an HTML element tree as plain text, like a text browser without line wrapping."""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

from orderloom.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    PREFORMATTED_TAGS,
    Element,
)

# Blocks with a blank line above and below. Other blocks only start and end a line.
SPACED_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | PREFORMATTED_TAGS
    | {"blockquote", "dl", "figure", "hr", "p", "table"}
)
LINE_BREAK_TAGS = BLOCK_TAGS | {"caption", "option"}
INDENTS = {"blockquote": "  ", "dd": "  "}
BULLET = "* "
COLUMN_GAP = 2
# CSS display values that do not start a new line.
INLINE_DISPLAY_VALUES = ("inline", "contents", "ruby", "table-cell")
# Padding alone could make the output quadratic in the page size, so the next two limits cap it
# without dropping text. A table is left unaligned if it needs more than this many spaces per
# character or cell.
MAX_PADDING = 64
# Indentation of nested blocks stops growing at this width.
MAX_INDENT = 256

# A trampolined generator: instead of recursing, it yields sub-generators to run before it resumes.
Steps = Iterator["Steps"]

_SPACES = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")


def render_lines(root: Element) -> list[str]:
    """Render an element's content as lines of text, with no limit on nesting depth."""
    buffer = _LineBuffer()
    stack = [buffer.add_all(root)]
    while stack:
        if child_steps := next(stack[-1], None):
            stack.append(child_steps)
        else:
            stack.pop()
    buffer.end_line()
    return buffer.lines


class _LineBuffer:
    """Holds the completed lines and the current line. Table cell buffers omit blank lines."""

    def __init__(self, is_cell: bool = False) -> None:
        self.is_cell = is_cell
        self.lines: list[str] = []
        self.pieces: list[str] = []
        # Blank lines pending before the next text, and the prefixes for its line and later lines.
        self.gap = 0
        self.lead = self.indent = ""
        # The next item number and step for each open list, or None for an unordered list.
        self.numbers: list[tuple[int, int] | None] = []

    def add_all(self, parent: Element) -> Steps:
        for child in parent.children:
            if not isinstance(child, str):
                yield self.add(child)
            elif parent.preformatted:
                self.add_verbatim(child)
            else:
                self.add_words(child)

    def add_words(self, text: str) -> None:
        if "  " in text or not text.isprintable():
            text = _SPACES.sub(" ", text)
        if not self.pieces or self.pieces[-1].endswith(" "):
            text = text.removeprefix(" ")
        if text:
            self.pieces.append(text)

    def add_verbatim(self, text: str) -> None:
        for line_idx, line in enumerate(text.split("\n")):
            if line_idx:
                self.break_line()
            if line:
                self.pieces.append(line)

    def add(self, element: Element) -> Steps:
        tag, display = element.tag, element.display
        if tag == "br":
            self.break_line()
        elif tag != "table" and (
            display.startswith(INLINE_DISPLAY_VALUES)
            if display
            else tag not in LINE_BREAK_TAGS
        ):
            margin = " " if display == "table-cell" else ""
            self.add_words(margin)
            yield from self.add_all(element)
            self.add_words(margin)
        else:
            gap = int(tag in SPACED_TAGS and not (tag in LIST_TAGS and self.numbers))
            self.end_line(gap)
            yield from self.add_block(element)
            self.end_line(gap)

    def add_block(self, element: Element) -> Steps:
        if element.tag == "table":
            yield from self.add_table(element)
        elif element.tag in LIST_TAGS:
            start, step = (
                (len(element.parts), -1) if "reversed" in element.attributes else (1, 1)
            )
            numbering = (_get_int_attribute(element, "start", start), step)
            self.numbers.append(numbering if element.tag == "ol" else None)
            yield from self.add_all(element)
            self.numbers.pop()
        else:
            if (
                element.tag == "pre"
                and element.children
                and isinstance(element.children[0], str)
            ):
                element.children[0] = element.children[0].removeprefix("\n")
            is_item = element.tag == "li"
            marker = (
                self.next_marker(element) if is_item else INDENTS.get(element.tag, "")
            )
            prefix = self.lead
            indent = self.indent
            n_lines_before = len(self.lines)
            self.lead = prefix[:MAX_INDENT] + marker
            self.indent = indent[:MAX_INDENT] + " " * len(marker)
            yield from self.add_all(element)
            self.end_line()
            self.lead, self.indent = (
                prefix if n_lines_before == len(self.lines) else indent
            ), indent

    def next_marker(self, item: Element) -> str:
        if not self.numbers or self.numbers[-1] is None:
            return BULLET
        number, step = self.numbers[-1]
        number = _get_int_attribute(item, "value", number)
        self.numbers[-1] = (number + step, step)
        return f"{number}. "

    def add_table(self, table: Element) -> Steps:
        """Render a table, placing the caption and any other non-cell content above the rows."""
        yield from self.add_all(table)
        self.end_line()
        rows = [[] for _ in table.parts]
        for cells, row in zip(rows, table.parts, strict=True):
            for cell in row.parts:
                cell_buffer = _LineBuffer(is_cell=True)
                yield cell_buffer.add_all(cell)
                cell_buffer.end_line()
                spans = max(
                    _get_int_attribute(cell, "colspan", 1), 1
                ), _get_int_attribute(cell, "rowspan", 1)
                cells.append(_Cell(cell_buffer.lines, *spans))
        if lines := _render_table(rows):
            self.pieces.append(lines[0])
            self.end_line()
            self.lines += (
                [self.indent + line for line in lines[1:]] if self.indent else lines[1:]
            )

    def break_line(self) -> None:
        self.gap += not self.pieces
        self.end_line()

    def end_line(self, gap: int = 0) -> None:
        if line := "".join(self.pieces).replace("\N{NO-BREAK SPACE}", " ").rstrip():
            if self.lines and not self.is_cell:
                self.lines += [""] * self.gap
            self.lines.append(self.lead + line)
            self.gap, self.lead = 0, self.indent
        self.pieces.clear()
        self.gap = max(self.gap, gap)


@dataclass(slots=True)
class _Cell:
    """A table cell spanning ``span`` columns and ``height`` rows (0 means all remaining rows)."""

    lines: list[str]
    span: int
    height: int
    column: int = 0


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _render_table(rows: list[list[_Cell]]) -> list[str]:
    """Render rows in aligned columns, falling back to a fixed gap between cells."""
    cells = [cell for row in rows for cell in row]
    lines = []
    if all(len(row) < 2 for row in rows) and all(cell.height == 1 for cell in cells):
        for cell in cells:
            lines += cell.lines
        return lines

    n_chars = sum(len(line) - line.count(" ") for cell in cells for line in cell.lines)
    offsets = _column_offsets(rows, MAX_PADDING * (n_chars + len(cells)))
    for row in rows:
        height = max((len(cell.lines) for cell in row), default=0)
        fragments = [[] for _ in range(height)]
        line_widths = [0] * height
        for cell in row:
            for line_idx, line in enumerate(cell.lines):
                min_padding = COLUMN_GAP if fragments[line_idx] else 0
                padding = max(
                    offsets.get(cell.column, 0) - line_widths[line_idx], min_padding
                )
                fragments[line_idx].append(" " * padding + line)
                line_widths[line_idx] += padding + _display_width(line)
        lines += map("".join, fragments)
    return lines


def _column_offsets(rows: list[list[_Cell]], padding_budget: int) -> dict[int, int]:
    """Return each column's start offset, or an empty dict if alignment would exceed the budget."""
    active_spans, n_blanks = [], 0
    for row_idx, row in enumerate(rows):
        # Place each cell in the first column not occupied by a rowspan from an earlier row.
        active_spans = sorted(
            (span for span in active_spans if span[2] > row_idx), reverse=True
        )
        if (n_blanks := n_blanks + len(active_spans)) > padding_budget:
            return {}
        pending_spans, column = active_spans.copy(), 0
        for cell in row:
            while pending_spans and pending_spans[-1][0] <= column:
                column = max(column, pending_spans.pop()[1])
            cell.column, column = column, column + cell.span
            active_spans.append(
                (cell.column, column, row_idx + (cell.height or len(rows)))
            )

    non_empty = [cell for row in rows for cell in row if cell.lines]
    constraints = [
        (c.column + c.span, c.column, max(map(_display_width, c.lines)) + COLUMN_GAP)
        for c in non_empty
    ]
    offsets, max_offset = {}, 0
    for column, start_column, width in sorted(
        [*constraints, *((c.column, c.column, 0) for c in non_empty)]
    ):
        max_offset = offsets[column] = max(
            max_offset, offsets.get(start_column, 0) + width
        )
    visible_rows = ([cell for cell in row if cell.lines] for row in rows)
    area = sum(
        offsets[row[-1].column] * max(len(c.lines) for c in row)
        for row in visible_rows
        if row
    )
    return offsets if area <= padding_budget else {}


def _display_width(line: str) -> int:
    """Return the terminal width: combining marks count as 0, wide East Asian characters as 2."""
    if line.isascii():
        return len(line)
    base_chars = (char for char in line if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)
