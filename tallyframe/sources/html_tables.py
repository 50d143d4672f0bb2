"""Stored HTML pages to table cells.

Spark has no HTML reader (``xpath`` needs well-formed XML), so each partition of pages is
parsed with the standard library's ``html.parser`` inside ``mapInPandas``; pages are
independent, so the work spreads over all tasks and nothing passes through the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import ship_to_workers

# Parsing runs in Python workers; ship this module with the task.
ship_to_workers(sys.modules[__name__])

CELL_SCHEMA = "page_id bigint, row_no int, col_no int, header string, value string"
# Cells are handed over in batches of about so many, however many pages a task reads.
_BATCH_CELLS = 20_000


def clean_cell_text(text: str) -> str:
    """Collapse runs of white space to one space and trim."""
    return " ".join(text.split())


class _FirstTableParser(HTMLParser):
    """Collects the header cells and body rows of the first table with a CSS class."""

    def __init__(self, css_class: str):
        super().__init__(convert_charrefs=True)
        self.css_class = css_class
        self.depth = 0  # table nesting depth inside the target table; 0 = outside
        self.done = False
        self.section = None
        self.headers: list[str] = []
        self.rows: list[list[tuple[str, str]]] = []
        self._row: list[tuple[str, str]] | None = None
        self._cell: list[str] | None = None
        self._cell_tag = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            if self.depth == 0:
                classes = (dict(attrs).get("class") or "").split()
                if self.css_class in classes:
                    self.depth = 1
            else:
                self.depth += 1
            return
        if self.depth != 1:
            return
        if tag in ("thead", "tbody", "tfoot"):
            self.section = tag
        elif tag == "tr":
            self._row = []
        elif tag in ("td", "th"):
            self._cell, self._cell_tag = [], tag
        elif tag == "br" and self._cell is not None:
            self._cell.append(" ")

    def handle_startendtag(self, tag, attrs):
        if tag == "br" and self.depth == 1 and self._cell is not None:
            self._cell.append(" ")
        else:
            self.handle_starttag(tag, attrs)

    def handle_data(self, data):
        if self.depth >= 1 and self._cell is not None:
            self._cell.append(data)

    def handle_endtag(self, tag):
        if self.done or self.depth == 0:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self.done = True
            return
        if self.depth != 1:
            return
        if tag in ("td", "th") and self._cell is not None:
            if self._row is not None:
                self._row.append((self._cell_tag, clean_cell_text("".join(self._cell))))
            self._cell = None
        elif tag == "tr" and self._row is not None:
            if self.section == "thead":
                self.headers.extend(text for kind, text in self._row if kind == "th")
            elif self.section == "tbody":
                self.rows.append(self._row)
            self._row = None
        elif tag in ("thead", "tbody", "tfoot"):
            self.section = None


def extract_table(html: str, css_class: str) -> list[tuple[int, int, str, str]]:
    """(row_no, col_no, header, value) of the first table with ``css_class``; body rows
    whose td count differs from the header count are skipped."""
    if not html:
        return []
    parser = _FirstTableParser(css_class)
    parser.feed(html)
    parser.close()
    headers = parser.headers
    out = []
    row_no = 0
    for row in parser.rows:
        cells = [text for kind, text in row if kind == "td"]
        if len(cells) != len(headers) or not headers:
            continue
        row_no += 1
        for col_no, (h, v) in enumerate(zip(headers, cells), start=1):
            out.append((row_no, col_no, h, v))
    return out


def table_cells(pages: DataFrame, css_class: str = "tData", id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per body cell of each page's first ``css_class`` table.

    Pages are dealt over all tasks before they are parsed: a Parquet file of many pages often
    has one row group, which a single task would read.
    """

    def frame(recs: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(recs, columns=["page_id", "row_no", "col_no", "header", "value"]).astype(
            {"page_id": "int64", "row_no": "int32", "col_no": "int32"}
        )

    def parse_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        recs = []
        for batch in batches:
            for pid, html in zip(batch[id_col], batch[html_col]):
                for row_no, col_no, header, value in extract_table(html, css_class):
                    recs.append((int(pid), row_no, col_no, header, value))
                if len(recs) >= _BATCH_CELLS:
                    yield frame(recs)
                    recs = []
        yield frame(recs)

    dealt = pages.select(id_col, html_col).repartition(F.col(id_col))
    return dealt.mapInPandas(parse_partition, CELL_SCHEMA)
