"""Listing rows from stored result pages.

A result page holds its listings as ``tr`` rows of ``td`` cells inside the ``tbody`` whose id is
``marketResults``. Spark has no HTML reader (``xpath`` needs well-formed XML and stored pages are
not), so pages are decoded by a small vectorized helper built on the standard library's
``html.parser``, running inside executors on Arrow batches of pages. Everything around it - page
selection, numbering, filtering, counting - is plain Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULTS_TBODY_ID = "marketResults"

# Pages whose parsed rows a Python worker holds at a time.
PAGES_AT_ONCE = 100

ROWS_TYPE = T.ArrayType(T.ArrayType(T.StringType()))


class _ListingParser(HTMLParser):
    """Collects the rows of the first ``tbody`` with the wanted id.

    Rows are ``row_tag`` elements and cells ``cell_tag`` elements (``tr`` and ``td`` by default).
    Cell text is all descendant text with entities decoded and nothing trimmed. An unclosed cell
    ends at the next cell, row or the end of the body; a row with only ``th`` cells is an empty
    list. Text inside ``script``/``style`` and rows of nested tables are ignored.
    """

    def __init__(self, tbody_id: str, row_tag: str = "tr", cell_tag: str = "td"):
        super().__init__(convert_charrefs=True)
        self.tbody_id = tbody_id
        self.row_tag = row_tag
        self.cell_tag = cell_tag
        self.state = "before"  # before -> inside -> done
        self.depth_table = 0  # nested tables inside the results body
        self.skip = 0  # inside script or style
        self.rows: list[list[str]] = []
        self.row: list[str] | None = None
        self.cell: list[str] | None = None

    def _close_cell(self):
        if self.cell is not None and self.row is not None:
            self.row.append("".join(self.cell))
        self.cell = None

    def _close_row(self):
        self._close_cell()
        if self.row is not None:
            self.rows.append(self.row)
        self.row = None

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1
            return
        if self.state == "before":
            if tag == "tbody" and dict(attrs).get("id") == self.tbody_id:
                self.state = "inside"
            return
        if self.state != "inside":
            return
        if tag == "table":
            self.depth_table += 1
            return
        if self.depth_table:
            return
        if tag == self.row_tag:
            self._close_row()
            self.row = []
        elif tag == self.cell_tag:
            self._close_cell()
            if self.row is None:
                self.row = []
            self.cell = []
        elif tag == "th":
            self._close_cell()
            if self.row is None:
                self.row = []

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip = max(0, self.skip - 1)
            return
        if self.state != "inside":
            return
        if tag == "table":
            if self.depth_table:
                self.depth_table -= 1
            else:
                self._close_row()
                self.state = "done"
            return
        if self.depth_table:
            return
        if tag == "tbody":
            self._close_row()
            self.state = "done"
        elif tag == self.row_tag:
            self._close_row()
        elif tag == self.cell_tag:
            self._close_cell()

    def handle_data(self, data):
        if self.state == "inside" and not self.skip and self.cell is not None:
            self.cell.append(data)


def parse_listing_rows(
    html: str | None, tbody_id: str = RESULTS_TBODY_ID, row_tag: str = "tr", cell_tag: str = "td"
) -> list[list[str]] | None:
    """The listing rows of one page, or None when the page has no results body."""
    if html is None:
        return None
    parser = _ListingParser(tbody_id, row_tag, cell_tag)
    parser.feed(html)
    parser.close()
    if parser.state == "before":
        return None
    if parser.state == "inside":
        parser._close_row()
    return parser.rows


def listing_rows_udf(tbody_id: str = RESULTS_TBODY_ID, row_tag: str = "tr", cell_tag: str = "td"):
    """A pandas UDF turning a column of pages into their rows.

    Parsed rows take many times the memory of their page, so they are handed back after every ``PAGES_AT_ONCE``
    pages, however many pages an Arrow batch has.
    """

    @F.pandas_udf(ROWS_TYPE)
    def rows_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            for start in range(0, len(html), PAGES_AT_ONCE):
                yield html.iloc[start:start + PAGES_AT_ONCE].map(
                    lambda page: parse_listing_rows(page, tbody_id, row_tag, cell_tag)
                )

    return rows_of


def page_rows(
    pages: DataFrame, html_col: str = "html", tbody_id: str = RESULTS_TBODY_ID, row_tag: str = "tr",
    cell_tag: str = "td",
) -> DataFrame:
    """Pages with their parsed listing rows as ``rows array<array<string>>`` (NULL: no results body).

    The container is the first ``tbody`` whose id is ``tbody_id``; rows are its ``row_tag`` elements
    and cells their ``cell_tag`` elements.
    """
    parse = listing_rows_udf(tbody_id, row_tag, cell_tag)
    return pages.withColumn("rows", parse(F.col(html_col))).drop(html_col)


def explode_rows(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per listing: ``row_no`` from 1 in page order, ``cells``, and ``page_rows`` (the page's count)."""
    keep = keep or ["snapshot_id"]
    return parsed.select(
        *keep,
        F.size(F.coalesce(F.col("rows"), F.array().cast(ROWS_TYPE))).cast("bigint").alias("page_rows"),
        F.posexplode("rows").alias("pos", "cells"),
    ).select(*keep, (F.col("pos") + 1).cast("bigint").alias("row_no"), "cells", "page_rows")
