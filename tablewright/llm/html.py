"""The visible text of HTML pages, laid out as a reader sees it.

Tags build a tree whose open branch is a stack: opening a tag closes those that it implies to
be over (a list item ends the one before, a block ends a paragraph), and closing one closes all
within it.  What is not displayed leaves no text.  Blocks start new lines, paragraphs and
headings keep a blank line, list items have a mark and an indent, and the cells of a table are
aligned in columns.  A page is read once, whatever its length or depth.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe noembed noframes xmp".split())
HIDDEN = frozenset("head script style template noscript iframe noembed noframes title datalist object audio video canvas svg".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure hr".split())
BLOCKS = SPACED | frozenset(
    "html body div article section nav header footer main aside address li dt dd form fieldset legend figcaption details summary caption option textarea center".split()
)
# Open elements that a tag ends, and those that keep it from looking further out.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "table", "td", "th"}),
    "dt": ({"dt", "dd"}, {"dl", "table", "td", "th"}),
    "dd": ({"dt", "dd"}, {"dl", "table", "td", "th"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"td", "th", "tr"}, {"table"}),
    "tbody": ({"td", "th", "tr", "thead", "tbody", "tfoot", "caption"}, {"table"}),
    "thead": ({"td", "th", "tr", "thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"td", "th", "tr", "thead", "tbody", "tfoot", "caption"}, {"table"}),
}
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
PARAGRAPH_ENDS = BLOCKS - {"html", "body", "option", "legend", "caption"}
APART = frozenset("button select td th".split())  # never read as one word with their neighbours
# An end tag reaches no further out than these; those of a table's own parts no further than the table.
CLOSED_OFF = frozenset({"td", "th", "caption", "table"})
TABLE_PARTS = frozenset("td th tr tbody thead tfoot caption".split())
WIDEST_COLUMN = 200
DEEPEST_INDENT = 32  # levels of lists; deeper ones are indented alike, so that nesting can't multiply a page

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*')*)>""")
_LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")
_MAY_HIDE = re.compile(r"(?i)hidden|style")
_ATTRIBUTE = re.compile(r"""([^\s/=][^\s/=]*+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s"']\S*)))?""")
_NOT_SHOWN = re.compile(r"(?i)(?:^|;)\s*display\s*:\s*none")
_VISIBILITY = re.compile(r"(?i)(?:^|;)\s*visibility\s*:\s*(visible|hidden|collapse)")


def shown(attributes: str) -> tuple[bool, bool | None]:
    """Whether a tag's attributes remove its element, and whether they make its text visible.

    Nothing inside a removed element is shown.  Visibility is None if the element takes that of the one
    around it, which elements inside may change again.
    """
    if not _MAY_HIDE.search(attributes):
        return False, None
    values: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), "".join(value))  # of repeated attributes the first counts
    style = unescape(values.get("style", ""))
    found = _VISIBILITY.findall(style)
    return "hidden" in values or bool(_NOT_SHOWN.search(style)), found[-1].lower() == "visible" if found else None


class Flow:
    """Lines of text that are being filled."""

    def __init__(self):
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.gap = self.space = False
        self.mark, self.indent = "", 0

    def add(self, text: str, keep_spaces: bool = False) -> None:
        if keep_spaces:
            first, *others = text.replace("\r\n", "\n").split("\n")
            self._write(first)
            for line in others:
                self.lines.append("".join(self.parts))
                self.parts = [line] if line else []
            return
        words = text.split()
        if not words:
            self.space |= bool(text)
            return
        if self.parts and (self.space or text[0].isspace()):
            self.parts.append(" ")
        self._write(" ".join(words))
        self.space = text[-1].isspace()

    def _write(self, text: str) -> None:
        if text and not self.parts:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap = False
            self.parts.append("  " * max(0, self.indent - bool(self.mark)) + self.mark)
            self.mark = ""
        if text:
            self.parts.append(text)

    def end_line(self, gap: bool = False) -> None:
        if self.parts:
            self.lines.append("".join(self.parts).rstrip())
            self.parts = []
        self.space = False
        self.gap |= gap

    def finish(self) -> list[str]:
        self.end_line()
        return self.lines


def aligned(rows: list[list[list[str]]], widest: int = WIDEST_COLUMN) -> list[str]:
    """Rows of cells, each a list of lines, as lines with aligned columns.

    Cells are padded to at most ``widest`` characters, so that one long cell can't multiply a page.
    """
    widths: dict[int, int] = {}
    for row in rows:
        for i, cell in enumerate(row[:-1]):
            widths[i] = max(widths.get(i, 0), *(min(len(line), widest) for line in cell), 0)
    lines = []
    for row in rows:
        for k in range(max(map(len, row), default=0)):
            parts = [(cell[k] if k < len(cell) else "").ljust(widths.get(i, 0)) for i, cell in enumerate(row)]
            lines.append("  ".join(parts).rstrip())
    return lines


class Page:
    """The open branch of a page's tree and the text so far."""

    def __init__(self, widest_column: int = WIDEST_COLUMN):
        self.widest_column = widest_column
        self.open: list[tuple[str, bool, bool]] = []  # tag, whether it is removed, whether its text is visible
        self.places: dict[str, list[int]] = {}  # of the open elements of each tag in ``open``
        self.flows = [Flow()]
        self.tables: list[list[list[list[str]]]] = []
        self.open_rows: list[int] = []  # of each open table
        self.lists: list[int | None] = []
        self.unseen = 0

    def _innermost(self, tags: frozenset[str] | set[str]) -> int:
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=-1)

    def start(self, tag: str, attributes: str) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in PARAGRAPH_ENDS and self.places.get("p"):
            self._end_implied({"p"}, {"td", "th", "table"})
        if tag in IMPLIED_ENDS:
            self._end_implied(*IMPLIED_ENDS[tag])
        if tag in ("td", "th") and self.tables and not self.open_rows[-1]:
            self.start("tr", "")
        if not self.unseen:
            self._lay_out(tag)
        if tag in VOID:
            return
        hides, visible = shown(attributes)
        hides |= tag in HIDDEN
        if visible is None:
            visible = not self.open or self.open[-1][2]
        self.unseen += hides
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, hides, visible))
        if tag == "table":
            self.tables.append([])
            self.open_rows.append(0)
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
            self.open_rows[-1] += 1
        elif tag in ("td", "th") and self.tables:
            self.flows.append(Flow())
        elif tag in ("ul", "ol"):
            self.lists.append(0 if tag == "ol" else None)

    def _lay_out(self, tag: str) -> None:
        flow = self.flows[-1]
        if tag == "br":
            flow.end_line() if flow.parts else flow.lines and flow.lines.append("")
        elif tag in BLOCKS:
            flow.end_line(tag in SPACED and not (tag in ("ul", "ol") and self.lists))
        flow.space |= tag in APART
        if tag == "li":
            if self.lists and self.lists[-1] is not None:
                self.lists[-1] += 1
            number = self.lists[-1] if self.lists else None
            flow.mark, flow.indent = "- " if number is None else f"{number}. ", max(1, min(len(self.lists), DEEPEST_INDENT))

    def end(self, tag: str) -> None:
        """Closes the innermost element of a tag, unless that lies outside the open cell or table."""
        outside = () if tag == "table" else {"table"} if tag in TABLE_PARTS else CLOSED_OFF
        if self._innermost({tag}) > self._innermost(set(outside)):
            while self._close() != tag:
                pass

    def _end_head(self) -> None:
        """What cannot stand in a head ends it, with or without its end tag."""
        if self.open and self.open[-1][0] == "head":
            self._close()

    def _end_implied(self, ends: set[str], keep: set[str]) -> None:
        """Closes the outermost of ``ends`` that lies inside all of ``keep``, and all within it."""
        border = self._innermost(keep)
        inside = [places[at] for places in map(self.places.get, ends) if places and (at := bisect_right(places, border)) < len(places)]
        while inside and len(self.open) > min(inside):
            self._close()

    def _close(self) -> str:
        tag, hides, _ = self.open.pop()
        self.places[tag].pop()
        if tag in ("td", "th") and self.tables:
            cell = self.flows.pop().finish()
            if self.tables[-1]:
                self.tables[-1][-1].append(cell)
        elif tag == "tr" and self.tables:
            self.open_rows[-1] -= 1
        elif tag == "table":
            self.open_rows.pop()
            flow = self.flows[-1]
            for line in aligned([row for row in self.tables.pop() if any(row)], self.widest_column):
                flow.add(line, keep_spaces=True)
                flow.end_line()
        elif tag in ("ul", "ol"):
            self.lists.pop()
            self.flows[-1].indent = min(len(self.lists), DEEPEST_INDENT)
        if not self.unseen and tag in BLOCKS:
            self.flows[-1].end_line(tag in SPACED and not (tag in ("ul", "ol") and self.lists))
        self.flows[-1].space |= tag in APART
        self.unseen -= hides
        return tag

    def text(self, text: str) -> None:
        if self.unseen and not text.isspace():
            self._end_head()
        if not self.unseen and (not self.open or self.open[-1][2]):
            self.flows[-1].add(unescape(text) if "&" in text else text, bool(self.places.get("pre")))

    def finish(self) -> str:
        while self.open:
            self._close()
        return "\n".join(self.flows[0].finish())


def visible_text(html: str, widest_column: int = WIDEST_COLUMN) -> str:
    """All text of a page that a browser would show; table columns are aligned up to ``widest_column``."""
    page, at, size, tag_form = Page(widest_column), 0, len(html), _TAG
    while at < size:
        mark = html.find("<", at)
        if mark < 0:
            page.text(html[at:])
            break
        if mark > at:
            page.text(html[at:mark])
        if html.startswith("<!--", mark):
            found = html.find("-->", mark + 4)
            at = size if found < 0 else found + 3
            continue
        if html.startswith(("<!", "<?"), mark):
            found = html.find(">", mark)
            at = size if found < 0 else found + 1
            continue
        if html.find(">", mark) < 0:
            page.text(html[mark:])
            break
        found = tag_form.match(html, mark)
        if not found and tag_form is _TAG and html[mark + 1 : mark + 2].strip("/").isalpha():
            tag_form = _LOOSE_TAG  # a quote is never closed: from here on a tag ends at the next bracket
            found = tag_form.match(html, mark)
        if not found:
            page.text("<")
            at = mark + 1
            continue
        at, tag = found.end(), found[2].lower()
        if found[1]:
            page.end(tag)
            continue
        page.start(tag, found[3])
        if tag in RAW:
            close = re.compile(rf"(?i)</{re.escape(tag)}\s*>").search(html, at)
            page.text(html[at : close.start() if close else size])
            page.end(tag)
            at = close.end() if close else size
    return page.finish()


def text_of(html: Column) -> Column:
    """The visible text of each page; null stays null."""

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([None if x is None else visible_text(x) for x in column.to_pylist()], pa.string())

    return extract(html)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page.

    A null page has a null text, an empty one an empty text; very long pages are read whole, in time
    that grows with their length.  Repeated rows are read each time,
    other columns are ignored and an empty table gives no rows.
    """
    return pages.select("page_id", "url", text_of(F.col("html")).alias("text"))
