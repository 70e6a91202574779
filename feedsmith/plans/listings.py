"""Listing plans over stored marketplace result pages.

``market_snapshot(snapshot_id, zone, category, search_text, captured_at, html)`` holds one stored
page per search. Pages are selected on their search columns *before* they are parsed, so page
filters reach the Parquet scan and only the selected pages are decoded. Numbers in cells are parsed
with native expressions; a cell that is not a whole number parses to NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.functions.text import join_cells, parse_whole_number
from feedsmith.operators.versions import newest_first_key
from feedsmith.sinks.text import write_listing_report
from feedsmith.sources.html_listings import RESULTS_TBODY_ID, explode_rows, page_rows

# Trade zones screened for underpriced listings, in screen order, and the screened category.
SCREEN_ZONES = ["4", "10", "11", "12", "13"]
SCREEN_CATEGORY = "23"
# Default zone, item and row count of an item search.
SEARCH_ZONE = "13"
SEARCH_TEXT = "Guthejeth fazöba futouqu"
SEARCH_ROWS = 20

# Cells compared by the price screen, as 1-based positions (negative: counted from the end).
QUANTITY_CELL = 5
PRICE_CELL = -1
REPORT_RULE = "----------------------"
REPORT_HEADING = "finding credit prices for zone: "


def snapshot_selection(
    snapshots: DataFrame, zones: Sequence[str] | None = None, category: str | None = None,
    search_text: str | None = None,
) -> DataFrame:
    """Pages produced by a search: zone in ``zones``, exact category and item text when given."""
    out = snapshots
    if zones is not None:
        out = out.where(F.col("zone").isin(list(zones)))
    if category is not None:
        out = out.where(F.col("category") == F.lit(category))
    if search_text is not None:
        out = out.where(F.col("search_text") == F.lit(search_text))
    return out


def extract_listing_rows(
    snapshots: DataFrame, keep: Sequence[str] = ("snapshot_id",), tbody_id: str = RESULTS_TBODY_ID,
    row_tag: str = "tr", cell_tag: str = "td",
) -> DataFrame:
    """Every page's listing rows: ``row_no`` from 1 in page order, ``cells`` as texts, ``page_rows``.

    The rows are the ``row_tag`` elements of the first ``tbody`` with id ``tbody_id``, the cells
    their ``cell_tag`` elements.
    """
    keep = list(keep)
    parsed = page_rows(snapshots.select(*keep, "html"), "html", tbody_id, row_tag, cell_tag)
    return explode_rows(parsed, keep)


def format_listing_lines(rows: DataFrame) -> DataFrame:
    """Each listing row as one report line (cells joined by `` | ``)."""
    return rows.select("snapshot_id", "row_no", join_cells("cells").alias("line"))


def head_rows(rows: DataFrame, n: int = SEARCH_ROWS) -> DataFrame:
    """The first ``n`` rows of each page; a negative ``n`` drops that many from the end.

    The page's row count comes with the parsed rows, so no extra shuffle is needed.
    """
    if n >= 0:
        return rows.where(F.col("row_no") <= F.lit(n))
    return rows.where(F.col("row_no") <= F.col("page_rows") + F.lit(n))


def head_per_snapshot(snapshots: DataFrame, n: int = SEARCH_ROWS) -> DataFrame:
    return head_rows(extract_listing_rows(snapshots), n).select("snapshot_id", "row_no", "cells")


def search_listings(
    snapshots: DataFrame, search_text: str, zone: str = SEARCH_ZONE, n: int = SEARCH_ROWS
) -> DataFrame:
    """First ``n`` rows of each page of an exact item search in a zone, as report lines."""
    pages = snapshot_selection(snapshots, [zone], None, search_text)
    return format_listing_lines(head_rows(extract_listing_rows(pages), n))


def cell_numbers(quantity_cell: int = QUANTITY_CELL, price_cell: int = PRICE_CELL) -> tuple:
    """Quantity and price columns: whole numbers from the given cells, commas removed from the price.

    A missing cell or text that is not a whole number gives NULL.
    """
    quantity = parse_whole_number(F.try_element_at("cells", F.lit(quantity_cell)))
    price = parse_whole_number(F.try_element_at("cells", F.lit(price_cell)), drop_commas=True)
    return quantity.alias("quantity"), price.alias("price")


def listing_numbers(rows: DataFrame, quantity_cell: int = QUANTITY_CELL, price_cell: int = PRICE_CELL) -> DataFrame:
    """Quantity (fifth cell) and price (last cell, commas removed) as whole numbers or NULL."""
    return rows.select("snapshot_id", "row_no", *cell_numbers(quantity_cell, price_cell))


def _numbers_with_cells(rows: DataFrame, quantity_cell: int = QUANTITY_CELL, price_cell: int = PRICE_CELL) -> DataFrame:
    return rows.select("*", *cell_numbers(quantity_cell, price_cell))


def screen_zone_prices(
    snapshots: DataFrame, trade_zone: DataFrame, category: str = SCREEN_CATEGORY,
    zones: Sequence[str] = SCREEN_ZONES, quantity_cell: int = QUANTITY_CELL, price_cell: int = PRICE_CELL,
) -> DataFrame:
    """Rows of category searches in the screened zones whose price does not exceed the quantity."""
    pages = snapshot_selection(snapshots, zones, category, None)
    rows = extract_listing_rows(pages, keep=["snapshot_id", "zone", "captured_at"])
    return screen_rows(rows, trade_zone, quantity_cell=quantity_cell, price_cell=price_cell)


def screen_rows(
    rows: DataFrame, trade_zone: DataFrame, with_time: bool = False, quantity_cell: int = QUANTITY_CELL,
    price_cell: int = PRICE_CELL,
) -> DataFrame:
    """The price test and zone labels applied to parsed rows carrying ``zone`` (and ``captured_at``).

    A row passes when both numbers parse and the price cell's value does not exceed the quantity
    cell's; with a five-cell row and the default cells, both are the same cell.
    """
    passed = _numbers_with_cells(rows, quantity_cell, price_cell).where(
        F.col("quantity").isNotNull() & F.col("price").isNotNull() & (F.col("price") <= F.col("quantity"))
    )
    cols = ["zone", "zone_name", "zone_order", "snapshot_id", "row_no", "quantity", "price", "line"]
    out = passed.join(trade_zone.select("zone", "zone_name", "zone_order"), "zone").withColumn(
        "line", join_cells("cells")
    )
    return out.select(*cols, "captured_at") if with_time else out.select(*cols)


def screened_rows(
    snapshots: DataFrame, trade_zone: DataFrame, category: str = SCREEN_CATEGORY,
    zones: Sequence[str] = SCREEN_ZONES,
) -> DataFrame:
    """The price screen's passing rows with their capture time, for the report."""
    pages = snapshot_selection(snapshots, zones, category, None)
    rows = extract_listing_rows(pages, keep=["snapshot_id", "zone", "captured_at"])
    return screen_rows(rows, trade_zone, with_time=True)


def report_zones(trade_zone: DataFrame, zones: Sequence[str] = SCREEN_ZONES) -> DataFrame:
    return trade_zone.where(F.col("zone").isin(list(zones))).select("zone", "zone_name", "zone_order")


def assemble_report(passed: DataFrame, zones: DataFrame) -> DataFrame:
    """One text block per zone: heading, rule, then the zone's lines by time, page and row.

    Each zone's block is returned as one value, so its lines meet in one group;
    :func:`write_report` writes the report files without gathering.
    """
    grouped = passed.groupBy("zone").agg(
        F.count(F.lit(1)).alias("lines"),
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("captured_at", "snapshot_id", "row_no", "line"))),
                lambda x: F.concat(x["line"], F.lit("\n")),
            ),
            "",
        ).alias("body"),
    )
    return zones.join(grouped, "zone", "left").select(
        "zone", "zone_order",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.concat(
            F.lit(REPORT_HEADING), F.col("zone_name"), F.lit("\n" + REPORT_RULE + "\n"), F.coalesce("body", F.lit(""))
        ).alias("text"),
    )


def listing_report(
    snapshots: DataFrame, trade_zone: DataFrame, category: str = SCREEN_CATEGORY,
    zones: Sequence[str] = SCREEN_ZONES,
) -> DataFrame:
    """The price screen as one text block per zone, headed by the zone's name.

    A zone without passing rows keeps its heading.
    """
    return assemble_report(screened_rows(snapshots, trade_zone, category, zones), report_zones(trade_zone, zones))


def write_report(
    snapshots: DataFrame, trade_zone: DataFrame, out: str, category: str = SCREEN_CATEGORY,
    zones: Sequence[str] = SCREEN_ZONES,
) -> DataFrame:
    """Write one report part per zone under ``out/report/zone=...``; return the blocks as rows.

    The passing rows are stored once under ``out/rows``; the files and the returned blocks are made
    from that copy.
    """
    spark = snapshots.sparkSession
    screened_rows(snapshots, trade_zone, category, zones).write.mode("errorifexists").parquet(f"{out}/rows")
    stored = spark.read.parquet(f"{out}/rows")
    wanted = report_zones(trade_zone, zones)
    write_listing_report(stored, wanted, REPORT_HEADING, REPORT_RULE, f"{out}/report")
    return assemble_report(stored, wanted)


def latest_snapshot_per_search(snapshots: DataFrame) -> DataFrame:
    """The newest page of each distinct (zone, category, search_text), NULLs equal; ties to the smallest id.

    One grouped aggregation computes both the page count and the newest page, partially on the
    map side, so a search repeated very often does not gather its pages in one task.
    """
    newest = newest_first_key(snapshots, "captured_at")
    best = snapshots.groupBy("zone", "category", "search_text").agg(
        F.count(F.lit(1)).alias("pages"),
        F.min(F.struct(newest.alias("k"), F.col("snapshot_id"), F.col("captured_at"))).alias("best"),
    )
    return best.select(
        "zone", "category", "search_text",
        F.col("best.snapshot_id").alias("snapshot_id"), F.col("best.captured_at").alias("captured_at"), "pages",
    )


def search_term_counts(snapshots: DataFrame) -> DataFrame:
    """Per (zone, exact search text): pages, pages without listing rows, and listing rows."""
    pages = page_rows(snapshots.where(F.col("search_text").isNotNull()).select("zone", "search_text", "html"))
    sized = pages.select("zone", "search_text", F.coalesce(F.array_size("rows"), F.lit(0)).alias("n"))
    return sized.groupBy("zone", "search_text").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.when(F.col("n") == 0, 1).otherwise(0)).cast("bigint").alias("empty_pages"),
        F.sum("n").cast("bigint").alias("rows"),
    )


def zone_price_quantiles(snapshots: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate price quartiles per (zone, category) of parsed listings, with exact row counts.

    ``percentile_approx`` keeps a bounded summary per group (rank error about 1/accuracy of the
    group size), merged partially before the shuffle.
    """
    rows = extract_listing_rows(snapshots, keep=["snapshot_id", "zone", "category"])
    priced = _numbers_with_cells(rows).where(F.col("price").isNotNull())
    q = priced.groupBy("zone", "category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return q.select(
        "zone", "category", "rows",
        F.col("q")[0].cast("bigint").alias("q25"), F.col("q")[1].cast("bigint").alias("q50"),
        F.col("q")[2].cast("bigint").alias("q75"),
    )


def approx_sellers_per_zone(snapshots: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct sellers (third cell, exact text) per zone, with the exact row count."""
    rows = extract_listing_rows(snapshots, keep=["snapshot_id", "zone"])
    sellers = rows.where(F.size("cells") >= 3).select("zone", F.col("cells")[2].alias("seller"))
    return sellers.groupBy("zone").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("seller", rsd).cast("bigint").alias("sellers"),
    )

