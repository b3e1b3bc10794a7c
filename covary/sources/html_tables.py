"""Read the tables inside the marked element of stored web pages.

Monthly weather history pages hold their daily observations in one element
whose ``aria-labelledby`` attribute is exactly ``History days``.  Inside it
sit seven tables (time, temp, dew_point, humidity, wind_speed, pressure,
precipitation), each with a header row followed by one row per day.

Parsing is the one step Spark cannot express with built-in functions: real
pages carry unclosed tags such as ``<br>`` that the XML functions reject.
The standard library's lenient ``html.parser`` runs inside ``mapInArrow`` on
the executors, one page at a time, and emits long-format cells; everything
after it (choosing pages, aligning tables, naming columns, typing values) is
plain DataFrame work.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK_ATTRIBUTE = "aria-labelledby"
MARK_VALUE = "History days"

STATUS_NULL = "null"
STATUS_NO_MARKER = "no_marker"
STATUS_OK = "ok"

# One row per page (table_idx NULL) carrying its status, then one row per td cell.
PARSED_SCHEMA = (
    "page_id long, area_id long, month string, fetched_at timestamp_ntz, "
    "status string, tables int, ragged boolean, "
    "table_idx int, row_idx int, col_idx int, value string"
)


class _MarkedTables(HTMLParser):
    """Collects the td texts of every table nested in the first marked element."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found = False
        self.done = False
        self._mark_tag: str | None = None
        self._mark_depth = 0
        self.tables: list[list[list[str]]] = []
        self._open: list[dict] = []

    # table state: {"idx": int, "row": list | None, "cell": list | None, "td": bool}
    def _close_cell(self, st: dict) -> None:
        if st["cell"] is not None:
            if st["td"]:
                if st["row"] is None:
                    st["row"] = []
                st["row"].append("".join(st["cell"]))
            st["cell"] = None

    def _close_row(self, st: dict) -> None:
        self._close_cell(st)
        if st["row"] is not None:
            self.tables[st["idx"]].append(st["row"])
            st["row"] = None

    def _close_table(self) -> None:
        st = self._open.pop()
        self._close_row(st)

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if not self.found:
            if any(k == MARK_ATTRIBUTE and v == MARK_VALUE for k, v in attrs):
                self.found = True
                self._mark_tag = tag
                self._mark_depth = 1
            return
        if tag == self._mark_tag:
            self._mark_depth += 1
        if tag == "table":
            self.tables.append([])
            self._open.append({"idx": len(self.tables) - 1, "row": None, "cell": None, "td": False})
        elif not self._open:
            return
        elif tag == "tr":
            self._close_row(self._open[-1])
            self._open[-1]["row"] = []
        elif tag in ("td", "th"):
            st = self._open[-1]
            self._close_cell(st)
            if st["row"] is None:
                st["row"] = []
            st["cell"] = []
            st["td"] = tag == "td"

    def handle_endtag(self, tag):
        if self.done or not self.found:
            return
        if tag == "table" and self._open and (tag != self._mark_tag or self._mark_depth > 1):
            self._close_table()
        elif tag == "tr" and self._open:
            self._close_row(self._open[-1])
        elif tag in ("td", "th") and self._open:
            self._close_cell(self._open[-1])
        if tag == self._mark_tag:
            self._mark_depth -= 1
            if self._mark_depth == 0:
                while self._open:
                    self._close_table()
                self.done = True

    def handle_data(self, data):
        if self.found and not self.done and self._open and self._open[-1]["cell"] is not None:
            self._open[-1]["cell"].append(data)

    def finish(self) -> None:
        self.close()
        while self._open:
            self._close_table()


def parse_marked_tables(html: str | None) -> tuple[str, list[list[list[str]]]]:
    """Status of one page and, when usable, its tables as rows of td texts.

    Texts keep their outer spaces; entities are decoded.
    """
    if html is None:
        return STATUS_NULL, []
    parser = _MarkedTables()
    parser.feed(html)
    parser.finish()
    if not parser.found:
        return STATUS_NO_MARKER, []
    return STATUS_OK, parser.tables


#: Pages that one task parses.
PAGES_PER_TASK = 1_000
#: Rows of a record batch of parsed cells; one page's cells are never split.
ROWS_PER_BATCH = 10_000

PAGE_COLUMNS = ["page_id", "area_id", "month", "fetched_at"]
_PARSED_TYPES = {
    "status": pa.string(), "tables": pa.int32(), "ragged": pa.bool_(),
    "table_idx": pa.int32(), "row_idx": pa.int32(), "col_idx": pa.int32(), "value": pa.string(),
}


def _page_rows(html: str | None) -> Iterator[tuple]:
    """The status row and the cell rows of one page, without the page's own columns."""
    status, tables = parse_marked_tables(html)
    if status != STATUS_OK:
        yield status, None, None, None, None, None, None
        return
    data_rows = {max(len(rows) - 1, 0) for rows in tables}
    yield status, len(tables), len(data_rows) > 1, None, None, None, None
    for t, rows in enumerate(tables):
        for r, cells in enumerate(rows):
            for c, value in enumerate(cells):
                yield status, None, None, t, r, c, value


def _parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parsed rows of the pages, in record batches that don't grow with the number of pages."""
    for batch in batches:
        pages, rows = [], []
        for page, html in enumerate(batch.column("html")):
            rows.extend(_page_rows(html.as_py()))
            pages.extend([page] * (len(rows) - len(pages)))
            if len(rows) >= ROWS_PER_BATCH or page == batch.num_rows - 1:
                own = [batch.column(c).take(pa.array(pages)) for c in PAGE_COLUMNS]
                parsed = [pa.array(values, kind) for values, kind in zip(zip(*rows), _PARSED_TYPES.values())]
                pages, rows = [], []
                yield pa.RecordBatch.from_arrays(own + parsed, [*PAGE_COLUMNS, *_PARSED_TYPES])


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse every stored page: one status row per page plus one row per td cell.

    ``pages`` needs page_id, area_id, month, fetched_at and html.  Status rows
    have a NULL ``table_idx``; cell rows repeat the page's metadata.
    """
    # Parsing is CPU-bound Python; spread the pages over all task slots first
    # (a page table is a few files, and one split would parse it in one task),
    # or over more tasks if there are many pages.
    tasks = max(pages.sparkSession.sparkContext.defaultParallelism, math.ceil(pages.count() / PAGES_PER_TASK))
    own = [F.col(c).cast(kind).alias(c) for c, kind in zip(PAGE_COLUMNS, ("long", "long", "string", "timestamp_ntz"))]
    return pages.select(*own, "html").repartition(tasks, "page_id").mapInArrow(_parse_partition, PARSED_SCHEMA)


def page_status(parsed: DataFrame) -> DataFrame:
    """The per-page status rows of :func:`parse_pages`."""
    return parsed.where(F.col("table_idx").isNull()).drop("table_idx", "row_idx", "col_idx", "value")


def page_cells(parsed: DataFrame) -> DataFrame:
    """The cell rows of :func:`parse_pages`."""
    return parsed.where(F.col("table_idx").isNotNull()).drop("status", "tables", "ragged")
