"""Listing rows and the price screen kept up to date as stored result pages arrive.

Pages are parsed per micro-batch with the same plan as the batch jobs and appended with the Parquet
file sink. The sink commits each batch's files in its own log together with the stream checkpoint,
so after a stop or a lost executor a restart resumes at the first unfinished batch and readers of
the output folder never see a batch twice. Parsing a page needs nothing but the page, so late pages
(captured long before others) are handled like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedsmith.plans.listings import (
    SCREEN_CATEGORY, SCREEN_ZONES, extract_listing_rows, screen_rows, snapshot_selection,
)

LISTING_COLUMNS = ["snapshot_id", "row_no", "cells"]
SCREEN_COLUMNS = ["zone", "zone_name", "zone_order", "snapshot_id", "row_no", "quantity", "price", "line"]


def start_append(
    stream: DataFrame, out: str, checkpoint: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Start appending ``stream`` to the Parquet folder ``out/rows`` and return the running query.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process what is available, then
    stop); use e.g. ``{"processingTime": "1 minute"}`` to keep running, and ``query.stop()`` to end.
    """
    return (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint or f"{out}/_checkpoint")
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start(f"{out}/rows")
    )


def _append(stream: DataFrame, out: str, checkpoint: str | None, trigger: dict | None) -> DataFrame:
    """Start the append query (waiting for it without a trigger); return the stored output."""
    query = start_append(stream, out, checkpoint, trigger)
    if not trigger:
        query.awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{out}/rows")


def listing_rows_stream(pages: DataFrame) -> DataFrame:
    """The listing rows of a stream of pages."""
    return extract_listing_rows(pages).select(*LISTING_COLUMNS)


def price_screen_stream(
    pages: DataFrame, trade_zone: DataFrame, category: str = SCREEN_CATEGORY, zones: Sequence[str] = SCREEN_ZONES
) -> DataFrame:
    """The price screen of a stream of pages; ``trade_zone`` is a static table joined to each batch."""
    selected = snapshot_selection(pages, zones, category, None)
    rows = extract_listing_rows(selected, keep=["snapshot_id", "zone", "captured_at"])
    return screen_rows(rows, trade_zone).select(*SCREEN_COLUMNS)


def ingest_listing_rows(
    pages: DataFrame, out: str, checkpoint: str | None = None, trigger: dict | None = None
) -> DataFrame:
    """Append the listing rows of arriving pages under ``out/rows`` and return what is stored.

    Without ``trigger`` the available pages are processed and the call returns (``availableNow``);
    with one, e.g. ``{"processingTime": "1 minute"}``, the query keeps running in the background.
    """
    out = out.rstrip("/")
    return _append(listing_rows_stream(pages), out, checkpoint, trigger).select(*LISTING_COLUMNS)


def run_price_screen(
    pages: DataFrame, trade_zone: DataFrame, out: str, checkpoint: str | None = None,
    trigger: dict | None = None, category: str = SCREEN_CATEGORY, zones: Sequence[str] = SCREEN_ZONES,
) -> DataFrame:
    """Append the screen's passing rows of arriving pages under ``out/rows`` and return what is stored."""
    out = out.rstrip("/")
    stream = price_screen_stream(pages, trade_zone, category, zones)
    return _append(stream, out, checkpoint, trigger).select(*SCREEN_COLUMNS)
