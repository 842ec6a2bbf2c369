"""Visible text of web pages, laid out as a browser's reader would see it.

A small tree builder follows the rules by which HTML leaves tags out (a new
paragraph ends the one before, a cell ends a cell, a missing row begins by
itself) and skips what is not shown. What it opens and closes drives the layout:
blocks stand on lines of their own, paragraphs and headings between empty lines,
list items behind a mark, and the cells of a table in aligned columns, also where
cells span several columns or rows. All visible text is kept, menus and footers too.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements that are never shown.
UNSEEN = frozenset("title script style template noscript datalist iframe object audio video canvas noembed noframes".split())
#: Elements whose content is text up to their end tag.
RAW = frozenset("title script style textarea iframe noembed noframes xmp noscript".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Blocks, with the number of empty lines around them.
BLOCKS = dict.fromkeys(
    "address article aside body dd details dialog div dl dt fieldset figcaption figure footer form header hgroup hr html "
    "legend li main menu nav option section summary table tr caption center search".split(), 0,
) | dict.fromkeys("blockquote h1 h2 h3 h4 h5 h6 ol p pre ul xmp".split(), 1)
#: What a start tag ends when it is still open, and what keeps that from reaching further out.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "td": ({"td", "th", "caption"}, {"table"}), "th": ({"td", "th", "caption"}, {"table"}),
    "tr": ({"tr", "caption"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
}
_PARAGRAPH_ENDS = ({"p"}, {"td", "th", "caption", "table", "button", "object"})
_SCOPE = frozenset({"table", "td", "th"})
#: End tags that also end what is open in a cell or an inner table.
_THROUGH = frozenset("table tr tbody thead tfoot body html".split())
#: Controls that stand in a line of text but apart from the words around them.
APART = frozenset("button textarea select".split())
#: A column is as wide as its widest line, unless aligning it takes more spaces than this many times the table's text.
MOST_PADDING = 10
#: The greatest span of a cell that HTML allows, over columns and over rows.
MOST_ACROSS, MOST_DOWN = 1000, 65534

_GAP = r"[ \t\n\r\f]"
#: An attribute's name and its value in double quotes, in single quotes or without; a quote opens a value right after = only.
_ATTRIBUTE = (
    rf"([^ \t\n\r\f/>][^ \t\n\r\f/>=]*+)(?:{_GAP}*+=(?:{_GAP}*+(?:\"([^\"]*+)\"|'([^']*+)'|([^ \t\n\r\f>\"'][^ \t\n\r\f>]*+)|(?=>|\Z)))|(?!{_GAP}*+=))")
_ATTRIBUTES = re.compile(_ATTRIBUTE)
_TAG = re.compile(r"<(/?)([a-zA-Z][^ \t\n\r\f/>]*+)((?:[ \t\n\r\f/]++|" + re.sub(r"\((?=[\[\\])", "(?:", _ATTRIBUTE) + r")*+)>")
_MAY_HIDE = re.compile("hidden|style", re.I)
_UNSHOWN = re.compile(r"(?<![\w-])display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"(?<![\w-])visibility\s*:\s*(visible|hidden|collapse)", re.I)
_NUMBER = re.compile(r"[ \t\n\r\f]*\+?([0-9]+)")
_SPACE = re.compile(r"[ \t\n\r\f]+")


def _values(attributes: str) -> dict[str, str]:
    """A tag's attributes; of those with one name the first counts."""
    values: dict[str, str] = {}
    for name, *value in _ATTRIBUTES.findall(attributes):
        values.setdefault(name.lower(), unescape("".join(value)))
    return values


def _shown(attributes: str, veiled: bool) -> tuple[bool, bool]:
    """Whether a tag's attributes take its element away, and whether its text is invisible, given that of the text around it.

    What is inside an invisible element can be made visible again; what is inside an element that was taken away can't.
    """
    if not _MAY_HIDE.search(attributes):
        return False, veiled
    values = _values(attributes)
    style = values.get("style", "")
    stated = _VISIBILITY.findall(style)
    return "hidden" in values or bool(_UNSHOWN.search(style)), stated[-1].lower() != "visible" if stated else veiled


class Cell(NamedTuple):
    text: str
    across: int = 1
    down: int = 1


def _spans(attributes: str) -> tuple[int, int]:
    """How many columns and rows a cell takes; 0 rows means all that follow."""
    if "span" not in attributes.lower():
        return 1, 1
    values = _values(attributes)
    stated = lambda name: int(number[1][:6]) if (number := _NUMBER.match(values.get(name, ""))) else 1
    return min(stated("colspan") or 1, MOST_ACROSS), min(stated("rowspan") or MOST_DOWN, MOST_DOWN)


class _Flow:
    """Lines of text; ``gap`` is the number of line ends due before the next text."""

    def __init__(self) -> None:
        self.lines, self.line, self.gap, self.space = [], [], 0, False
        self.indent, self.mark = 0, ""

    def end_line(self, empty: int) -> None:
        if self.line:
            self.lines.append("".join(self.line).rstrip(" "))
            self.line = []
        self.gap, self.space = max(self.gap, empty), False

    def write(self, text: str) -> None:
        if not self.line:
            if self.lines:
                self.lines.extend([""] * self.gap)
            self.gap = 0
            mark, self.mark = self.mark, ""
            self.line.append("  " * max(0, self.indent - bool(mark)) + mark)
        self.line.append(text)

    def flowing(self, text: str) -> None:
        words = _SPACE.sub(" ", text)
        if words == " ":
            self.space = bool(self.line)
            return
        if (self.space or words[0] == " ") and self.line:
            words = " " + words.lstrip(" ")
        else:
            words = words.lstrip(" ")
        self.space = words[-1] == " "
        self.write(words.rstrip(" "))

    def exact(self, text: str) -> None:
        if self.space and self.line and text:
            self.line.append(" ")
        self.space = False
        for i, line in enumerate(text.split("\n")):
            if i:
                if not self.line:
                    self.write("")
                self.end_line(0)
            if line:
                self.write(line)

    def text(self) -> str:
        self.end_line(0)
        return "\n".join(self.lines)


def _placed(rows: list[list[Cell]]) -> list[list[tuple[int, int, list[str]]]]:
    """Per row, the first column, the column after the last one, and the lines of every cell.

    A cell goes to the next column that no cell from a row above reaches into.
    """
    placed, reaching = [], []  # reaching: first column, column after the last, first row below
    for r, row in enumerate(rows):
        at, passed, cells, starting = 0, 0, [], []
        reaching = [span for span in reaching if span[2] > r]
        for cell in row:
            while passed < len(reaching) and reaching[passed][0] <= at:
                at = max(at, reaching[passed][1])
                passed += 1
            cells.append((at, at + cell.across, cell.text.split("\n")))
            if cell.down > 1:
                starting.append((at, at + cell.across, r + cell.down))
            at += cell.across
        reaching = sorted(reaching + starting) if starting else reaching
        placed.append(cells)
    return placed


def _width(lengths: list[int], most: int) -> int:
    """The greatest of ``lengths`` to which all shorter ones can be filled up with ``most`` spaces."""
    width = total = 0
    for i, length in enumerate(sorted(lengths)):
        if length * i - total > most:
            break
        width, total = length, total + length
    return width


def _laid_out(rows: list[list[Cell]]) -> list[str]:
    """Rows of cells as lines with aligned columns, two spaces apart."""
    placed = _placed(rows)
    # Columns in which no cell begins take no room.
    number = {column: i for i, column in enumerate(sorted({cell[0] for row in placed for cell in row}))}
    ends = sorted(number)
    ending = defaultdict(list)
    for row in placed:
        for first, after, lines in row:
            ending[bisect_left(ends, after) - 1].append((number[first], lines))
    most = MOST_PADDING * sum(len(cell.text) for row in rows for cell in row)
    starts = [0]
    for i in range(len(number)):
        lengths = [len(line) - (starts[i] - starts[first]) for first, lines in ending[i] for line in lines]
        starts.append(starts[i] + max(0, _width([n for n in lengths if n > 0], most)) + 2)
    out = []
    for row in placed:
        for k in range(max((len(lines) for *_, lines in row), default=0)):
            line, length = [], 0
            for first, _, lines in row:
                if k < len(lines) and lines[k]:
                    gap = max(starts[number[first]] - length, 2 if length else 0)
                    line += [" " * gap, lines[k]]
                    length += gap + len(lines[k])
            out.append("".join(line).rstrip(" "))
    return out


class _Page:
    def __init__(self) -> None:
        self.open: list[tuple[str, bool, bool]] = []  # tag, whether it takes its content away, whether text before it is invisible
        self.places: dict[str, list[int]] = defaultdict(list)  # where each tag stands among the open ones
        self.flows = [_Flow()]
        self.tables: list[list[list[Cell]]] = []
        self.spans: list[tuple[int, int]] = []  # of the open cells
        self.lists: list[int | None] = []  # the next number, or None for marks
        self.unseen = self.exact = 0
        self.veiled = False

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS and tag not in ("option", "tr"):
            self._end_open(*_PARAGRAPH_ENDS)
        if tag in ENDS:
            self._end_open(*ENDS[tag])
        hides, veiled = _shown(attributes, self.veiled)
        hides |= tag in UNSEEN
        if tag in VOID:
            if not (self.unseen or hides) and tag in ("br", "hr"):
                flow = self.flows[-1]
                if tag == "br" and not flow.line:
                    flow.gap += bool(flow.lines) and flow.gap < 1
                flow.end_line(0)
            return
        self.places[tag].append(len(self.open))
        self.open.append((tag, hides, self.veiled))
        self.veiled = veiled
        self.unseen += hides
        if self.unseen:
            return
        flow = self.flows[-1]
        if tag in BLOCKS:
            flow.end_line(BLOCKS[tag] and not (tag in ("ul", "ol") and self.lists))
        flow.space |= tag in APART and bool(flow.line)
        self.exact += tag in ("pre", "xmp", "textarea")
        if tag in ("ul", "ol", "menu"):
            self.lists.append(1 if tag == "ol" else None)
            flow.indent += 1
        elif tag == "li":
            number = self.lists[-1] if self.lists else None
            flow.mark = "- " if number is None else f"{number}. "
            if number is not None:
                self.lists[-1] = number + 1
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            self.flows.append(_Flow())
            self.spans.append(_spans(attributes))

    def end(self, tag: str) -> None:
        if tag == "br":
            return self.start("br", "")
        at = self._last({tag})
        if at >= 0 and (tag in _THROUGH or at >= self._last(_SCOPE)):
            self._close_from(at)

    def _last(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element with one of these tags, or -1."""
        return max(self.places[tag][-1] if self.places[tag] else -1 for tag in tags)

    def _end_open(self, ends: set[str], within: set[str]) -> None:
        at = self._last(ends)
        if at > self._last(within):
            self._close_from(at)

    def _close_from(self, at: int) -> None:
        while len(self.open) > at:
            self._close()

    def _close(self) -> None:
        tag, hides, self.veiled = self.open.pop()
        self.places[tag].pop()
        if self.unseen:
            self.unseen -= hides
            return
        if tag in ("td", "th") and self.tables:
            cell = self.flows.pop().text()
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.tables[-1][-1].append(Cell(cell, *self.spans.pop()))
            return
        flow = self.flows[-1]
        if tag in BLOCKS:
            flow.end_line(BLOCKS[tag] and not (tag in ("ul", "ol") and len(self.lists) > 1))
        self.exact -= tag in ("pre", "xmp", "textarea")
        flow.space |= tag in APART and bool(flow.line)
        if tag in ("ul", "ol", "menu"):
            self.lists.pop()
            flow.indent -= 1
        elif tag == "li":
            flow.mark = ""
        elif tag == "table":
            for line in _laid_out(self.tables.pop()):
                flow.write(line)
                flow.end_line(0)

    def text(self, text: str) -> None:
        if text and not self.unseen and not self.veiled:
            text = unescape(text) if "&" in text else text
            (self.flows[-1].exact if self.exact else self.flows[-1].flowing)(text)


def visible_text(html: str | None) -> str:
    """The text that a page shows; a null or empty page shows none, and a tag cut off at the end is dropped."""
    html, page, at = html or "", _Page(), 0
    while (tag_at := html.find("<", at)) >= 0:
        page.text(html[at:tag_at])
        after = html[tag_at + 1 : tag_at + 3]
        if tag := _TAG.match(html, tag_at):
            at, name = tag.end(), tag[2].lower()
            if tag[1]:
                page.end(name)
                continue
            page.start(name, tag[3])
            if name in RAW:
                end = re.compile(f"</{re.escape(name)}(?=[\\s/>])", re.I).search(html, at)
                page.text(html[at : end.start() if end else len(html)])
                at = end.start() if end else len(html)
        elif html.startswith("<!--", tag_at):
            at = html.find("-->", tag_at + 4) + 3
            if at < 3:
                return _finished(page)
        elif after[:1] in ("!", "?") or (after[:1] == "/" and not after[1:].isalpha()):
            at = html.find(">", tag_at) + 1
            if at < 1:
                return _finished(page)
        elif after[:1].isascii() and after[:1].isalpha() or after[:1] == "/":
            return _finished(page)  # the page ends inside a tag
        else:
            page.text("&lt;")
            at = tag_at + 1
    page.text(html[at:])
    return _finished(page)


def _finished(page: _Page) -> str:
    while page.open:
        page._close()
    return page.flows[0].text()


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([visible_text(page.as_py()) for page in batch["html"]], pa.string())
        others = [i for i, name in enumerate(batch.schema.names) if name != "html"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(i) for i in others), texts], [*(batch.schema.names[i] for i in others), "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the visible text of ``html``, in place of ``html`` (and of an earlier ``text``).

    Repeated rows stay, and so do all other columns. A null or empty page has an empty text.
    """
    pages = pages.drop("text")
    schema = pages.drop("html").schema.add("text", "string")
    return pages.mapInArrow(_render, schema)
