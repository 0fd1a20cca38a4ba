"""All visible text of web pages, laid out as a browser would.

A tree builder supplies the end tags that HTML lets authors leave out, and
rules of visibility leave out what a browser doesn't show. Blocks start on
their own lines, paragraphs and headings stand apart, list items keep their
marks and depth, and table cells line up in columns.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text isn't shown.
UNSEEN = frozenset("audio canvas datalist head iframe noembed noframes noscript object script style svg template title video".split())
#: Elements whose content is text up to their end tag, whatever marks it has.
RAW = {tag: re.compile(rf"</{tag}(?=[ \t\n\f\r/>])", re.I)
       for tag in "textarea title iframe noembed noframes noscript script style xmp".split()}
#: Those of them in which character references count.
ESCAPABLE = frozenset(["textarea", "title"])
#: Elements that may stand in a head. Any other start tag ends it, and so does text.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Blocks with a line of their own, and those that also stand apart by a blank line.
LINES = frozenset(
    "address article aside body caption center dd details dialog div dl dt fieldset figcaption figure footer form header "
    "html legend li main nav option optgroup search section summary tbody td tfoot th thead tr".split())
APART = frozenset("blockquote h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul xmp".split())
#: A start tag ends the nearest open element of the first set, unless one of the second lies between.
PARAGRAPH_END = (frozenset(["p"]), frozenset("button table td th caption".split()))
ROW, CELL, TABLE = frozenset(["tr"]), frozenset(["td", "th"]), frozenset(["table"])
PARTS = frozenset(["thead", "tbody", "tfoot"])
IMPLIED = {tag: PARAGRAPH_END for tag in (LINES | APART) - {"li", "dd", "dt", "option", "optgroup", "caption"} - ROW - CELL - PARTS} | {
    "li": (frozenset(["li"]), frozenset("ul ol menu table td th".split())),
    "dd": (frozenset(["dd", "dt"]), frozenset("dl table td th".split())),
    "dt": (frozenset(["dd", "dt"]), frozenset("dl table td th".split())),
    "option": (frozenset(["option"]), frozenset(["select", "datalist"])),
    "td": (CELL, TABLE), "th": (CELL, TABLE), "tr": (ROW, TABLE), **{part: (PARTS, TABLE) for part in PARTS}}

LISTS = frozenset(["ul", "ol", "menu"])

SPACE = re.compile(r"[ \t\n\f\r]+")
GONE = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(hidden|collapse|visible)", re.I)
#: Elements that keep their white space.
KEPT = ("pre", "textarea", "xmp")
COMMENT_END = re.compile(r"(?<=<!--)-?>|--!?>")
UNCLOSED = re.compile(r"<[a-zA-Z/!?]")
#: Columns line up to this width. Longer cells stay whole and push the rest of their line.
COLUMN = 60
#: Lists are indented and lines start with spaces up to these widths, so that text grows with its page only.
DEEPEST, WIDEST = 40, 160
#: Cells may span this many columns, and so many columns of a table know which rows are taken.
COLUMNS = 1000


class Flow:
    """Lines of text under construction: of the page, or of one table cell."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.apart, self.depth, self.mark = False, 0, ""

    def add(self, text: str, kept: bool) -> None:
        if kept:
            first, *rest = text.split("\n")
            self.line.append(first)
            for line in rest:
                self.end(kept=True)
                self.line.append(line)
            return
        text = SPACE.sub(" ", text)
        if not self.line or self.line[-1][-1:] == " ":
            text = text.removeprefix(" ")
        if text:
            self.line.append(text)

    def end(self, kept: bool = False) -> None:
        text = "".join(self.line).rstrip(" ")
        self.line = []
        if text:
            if self.apart and self.lines:
                self.lines.append("")
            self.apart = False
            self.lines.append(" " * min(self.depth - len(self.mark), DEEPEST) + self.mark + text)
            self.mark = ""
        elif kept and self.lines:
            self.lines.append("")

    def gap(self) -> None:
        self.end()
        self.apart = True


class Table:
    """Cells of a table and the columns they begin in, past those that taller cells above still take."""

    def __init__(self):
        self.rows: list[list[tuple[int, int, Flow]]] = []
        self.taken = Counter()  # by column, the first row that is free again
        self.column = 0

    def row(self) -> None:
        self.rows.append([])
        self.column = 0

    def cell(self, width: int, height: int) -> Flow:
        if not self.rows:
            self.row()
        while self.column < COLUMNS and self.taken[self.column] >= len(self.rows):
            self.column += 1
        if height > 1:
            for column in range(self.column, min(self.column + width, COLUMNS)):
                self.taken[column] = len(self.rows) + height - 1
        self.rows[-1].append((self.column, width, Flow()))
        self.column += width
        return self.rows[-1][-1][2]

    def lines(self) -> list[str]:
        """Each column as wide as its widest cell, two spaces between columns."""
        widths = Counter()
        for row in self.rows:
            for column, width, cell in row:
                if width == 1 and cell.lines:
                    widths[column] = max(widths[column], min(COLUMN, max(map(len, cell.lines))))
        starts, at = {}, 0
        for column in sorted({column for row in self.rows for column, *_ in row} | widths.keys()):
            starts[column] = min(at, WIDEST)
            at += widths[column] + 2 if widths[column] else 0
        lines = []
        for row in self.rows:
            n, cells = 0, [(starts[column], cell.lines) for column, _, cell in row if cell.lines]
            while cells:
                parts, at = [], 0
                for start, texts in cells:
                    space = max(start - at, 2 if parts else 0)
                    parts.append(" " * space + texts[n])
                    at += len(parts[-1])
                line = "".join(parts).rstrip()
                text = line.lstrip(" ")
                lines.append(" " * min(len(line) - len(text), WIDEST) + text)
                n += 1
                cells = [cell for cell in cells if len(cell[1]) > n]
        return lines


def number(value: str | None, most: int, least: int = 1) -> int:
    """A number from ``least`` to ``most`` as an attribute gives it, else 1."""
    return min(max(int(value), least), most) if value and value.isascii() and value.isdigit() and len(value) < 9 else 1


class PageText(HTMLParser):
    """Builds the open elements of a page tag by tag and writes text into the flow that is on top.

    A page is fed whole, so what is still open at the end of the data stays so.
    """

    CDATA_CONTENT_ELEMENTS = RCDATA_CONTENT_ELEMENTS = ()  # parse_starttag reads them

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.count = Counter()
        self.hidden: list[int] = []  # depth at which each element lies that is hidden with all inside
        self.visible: list[tuple[int, bool]] = [(0, True)]  # depth of each element that says whether its text shows
        self.flows = [Flow()]
        self.tables: list[Table] = []
        self.lists: list[int | None] = []  # number of the next item, or none for a list of bullets
        self.depths: list[int] = []

    def parse_comment(self, i: int, report: bool = True) -> int:
        """The end of the comment at ``i``; one that isn't closed takes the rest of the page."""
        end = COMMENT_END.search(self.rawdata, i + 4)
        return end.end() if end else len(self.rawdata)

    def parse_starttag(self, i: int) -> int:
        """The end of the start tag at ``i``, and of the text after it if its element has nothing else."""
        at = super().parse_starttag(i)
        if at < 0 or self.lasttag not in RAW or self.open[-1:] != [self.lasttag]:
            return at
        end = RAW[self.lasttag].search(self.rawdata, at)
        stop = end.start() if end else len(self.rawdata)
        text = self.rawdata[at:stop]
        self.handle_data(unescape(text) if self.lasttag in ESCAPABLE else text)
        return stop

    def close_until(self, tags: frozenset[str], scope: frozenset[str]) -> None:
        if any(self.count[t] for t in tags):
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at] in tags:
                    while len(self.open) > at:
                        self.leave()
                    return
                if self.open[at] in scope:
                    return

    def leave_head(self) -> None:
        """End a head that what comes next can't stand in."""
        if self.open and self.open[-1] == "head":
            self.leave()

    def block(self, tag: str) -> None:
        """End the line before and after a block; lists inside lists don't stand apart."""
        if tag in APART and not (tag in LISTS and self.lists):
            self.flows[-1].gap()
        elif tag in LINES or tag in APART:
            self.flows[-1].end()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.leave_head()
        if tag in IMPLIED:
            self.close_until(*IMPLIED[tag])
        if self.hidden:
            if tag not in VOID:
                self.open.append(tag)
                self.count[tag] += 1
            return
        flow = self.flows[-1]
        if tag == "br":
            flow.end(kept=True)
        else:
            self.block(tag)
        if tag in VOID:
            return
        self.open.append(tag)
        self.count[tag] += 1
        given = dict(attrs)
        style = given.get("style") or ""
        if shows := VISIBILITY.findall(style):
            self.visible.append((len(self.open), shows[-1].lower() == "visible"))
        if tag in UNSEEN or "hidden" in given or GONE.search(style):
            self.hidden.append(len(self.open))
        elif tag in LISTS:
            self.lists.append(number(given.get("start"), 10**8, least=0) if tag == "ol" else None)
        elif tag == "li":
            item = self.lists[-1] if self.lists else None
            flow.mark = "- " if item is None else f"{item}. "
            self.depths.append(flow.depth)
            flow.depth += len(flow.mark)
            if item is not None:
                self.lists[-1] += 1
        elif tag == "table":
            self.tables.append(Table())
        elif tag == "tr" and self.tables:
            self.tables[-1].row()
        elif tag in CELL and self.tables:
            self.flows.append(self.tables[-1].cell(number(given.get("colspan"), COLUMNS), number(given.get("rowspan"), 65_534)))

    def leave(self) -> None:
        """End the innermost open element."""
        tag, depth = self.open.pop(), len(self.open) + 1
        self.count[tag] -= 1
        if self.visible[-1][0] == depth:
            self.visible.pop()
        if self.hidden:
            if self.hidden[-1] == depth:
                self.hidden.pop()
            return
        flow = self.flows[-1]
        if tag in LISTS and self.lists:
            self.lists.pop()
        self.block(tag)
        if tag == "li":
            flow.depth, flow.mark = self.depths.pop(), ""
        elif tag in CELL and self.tables and len(self.flows) > 1:
            self.flows.pop()
        elif tag == "table" and self.tables:
            lines = self.tables.pop().lines()
            if lines:
                flow.lines += [""] * bool(flow.lines) + lines
                flow.apart = True

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag(tag, [])
        elif tag not in VOID:
            self.close_until(frozenset([tag]), frozenset() if tag == "table" else TABLE if tag in CELL | ROW | PARTS else CELL | TABLE)

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\n\f\r"):
            self.leave_head()
        if not self.hidden and self.visible[-1][1]:
            self.flows[-1].add(data, any(self.count[tag] for tag in KEPT))

    def text(self) -> str:
        while self.open:
            self.leave()
        self.flows[0].end()
        return "\n".join(self.flows[0].lines).rstrip("\n")


def page_text(html: str | None) -> str:
    """The visible text of one page; empty for null and for pages that show none."""
    html = html or ""
    # What follows the last complete tag can't hold another tag. The parser would look for one again and again.
    last = html.rfind(">") + 1
    unclosed = UNCLOSED.search(html, last)
    page = PageText()
    page.feed(html[:unclosed.start()] if unclosed else html)
    page.close()
    return page.text()


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``text`` of every row of ``pages`` (``page_id``, ``html``; other columns are ignored).

    Null and empty pages give an empty text, repeated rows one each, and an empty table none.
    """

    def render(batches):
        for batch in batches:
            texts = pa.array([page_text(html.as_py()) for html in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], texts], names=["page_id", "text"])

    return pages.select(F.col("page_id").cast("long"), "html").mapInArrow(render, "page_id long, text string")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The visible text of all pages."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
