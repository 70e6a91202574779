"""Localization plans over the ``cells`` table of translation workbooks.

``sheet_cells(workbook, sheet_index, sheet_name, is_active, row_no, col_no, value)`` holds every
stored cell. Row 1 of a sheet holds the headings (``ID``, the source language, then target
languages), column A message ids, column B the source text, later columns translations.

Two consumers read the workbooks:

* the *remap* merges all sheets of a workbook into one translation per source text and language
  (later cells win, blanks never erase) and regroups them into one table per language, reporting
  gaps;
* the *bundles* turn the active sheet into one Qt Linguist document per locale.

Sheets and rows are joined on their coordinates, never on physical order, so the results do not
depend on how the cells were partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.functions.text import non_blank
from feedsmith.functions.xml import render_ts_message
from feedsmith.operators.ordinal import with_position
from feedsmith.operators.versions import first_per_group
from feedsmith.sinks.text import write_language_tables, write_ts_bundles

SOURCE_COL = 2
FIRST_TRANSLATION_COL = 3
HEADER_ROW = 1

# Document envelope of one translation bundle (Qt Linguist TS 2.1).
TS_HEADER = '<?xml version="1.0" encoding="utf-8"?>\n<!DOCTYPE TS>\n<TS version="2.1">\n<context>\n    <name></name>'
TS_FOOTER = "\n</context>\n</TS>"

SHEET = ["workbook", "sheet_index"]
# Row numbers of an active sheet generated per task.
ROW_CHUNK = 100_000


# --------------------------------------------------------------------------- remap

def translation_entries(cells: DataFrame) -> DataFrame:
    """Every non-blank translation cell labelled with its row's source text and column heading.

    Blank means NULL or ''; ``' '`` and ``'0'`` are text. Cells whose source is blank or whose
    heading is missing are dropped.
    """
    data = cells.where(
        (F.col("row_no") > HEADER_ROW) & (F.col("col_no") >= FIRST_TRANSLATION_COL) & non_blank("value")
    ).select(*SHEET, "row_no", "col_no", F.col("value").alias("translation"))
    sources = cells.where(
        (F.col("row_no") > HEADER_ROW) & (F.col("col_no") == SOURCE_COL) & non_blank("value")
    ).select(*SHEET, "row_no", F.col("value").alias("source"))
    headings = cells.where(
        (F.col("row_no") == HEADER_ROW) & (F.col("col_no") >= FIRST_TRANSLATION_COL) & F.col("value").isNotNull()
    ).select(*SHEET, "col_no", F.col("value").alias("language"))
    return (
        data.join(sources, [*SHEET, "row_no"])
        .join(headings, [*SHEET, "col_no"])
        .select("workbook", "sheet_index", "row_no", "col_no", "source", "language", "translation")
    )


def translation_memory(entries: DataFrame) -> DataFrame:
    """Per (workbook, source, language) the translation of the last entry in sheet, row, column order."""
    last = entries.groupBy("workbook", "source", "language").agg(
        F.max(F.struct("sheet_index", "row_no", "col_no", "translation")).alias("last")
    )
    return last.select("workbook", "source", "language", F.col("last.translation").alias("translation"))


def nested_translations(memory: DataFrame) -> DataFrame:
    """One row per translated source text with its language-to-translation map (keys sorted)."""
    return memory.groupBy("workbook", "source").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("language", "translation")))).alias("translations")
    )


def discovered_languages(entries: DataFrame, memory: DataFrame, mode: str = "first_key") -> DataFrame:
    """The remap's output languages per workbook: those its first translated source text has.

    The first text is the source of the first entry in (sheet, row, column) order; its languages
    are taken over all its occurrences in the workbook. A language the first text lacks is left out
    of the remap and of its gap report; ``mode="all"`` uses every language of the workbook instead.
    """
    if mode == "all":
        return memory.select("workbook", "language").distinct()
    if mode != "first_key":
        raise ValueError(f"unknown mode {mode!r}: use 'first_key' or 'all'")
    first = first_per_group(entries, ["workbook"], ["sheet_index", "row_no", "col_no"], ["source"])
    return memory.join(first, ["workbook", "source"]).select("workbook", "language").distinct()


def translation_grid(memory: DataFrame, languages: DataFrame) -> DataFrame:
    """Every translated source text under every discovered language of its workbook.

    The rows are the result itself (texts times the few languages of the workbook), joined on the
    workbook; the translation is NULL where the text lacks that language.
    """
    sources = memory.select("workbook", "source").distinct()
    return (
        sources.join(languages, "workbook")
        .join(memory, ["workbook", "source", "language"], "left")
        .select("workbook", "language", "source", "translation")
    )


def missing_translations(grid: DataFrame) -> DataFrame:
    """The remap's gap report: grid cells without a translation."""
    return grid.where(F.col("translation").isNull()).select("workbook", "source", "language")


def remap_translations(grid: DataFrame) -> DataFrame:
    """One table per (workbook, language), sorted by source text in code-point order, numbered from 1."""
    return with_position(grid, ["source"], by=["workbook", "language"], name="row_no").select(
        "workbook", "language", "row_no", "source", "translation"
    )


def translation_conflicts(entries: DataFrame, memory: DataFrame) -> DataFrame:
    """Source texts with more than one distinct translation into a language, and the one kept."""
    variants = (
        entries.select("workbook", "source", "language", "translation").distinct()
        .groupBy("workbook", "source", "language").agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") > 1)
    )
    return variants.join(memory, ["workbook", "source", "language"]).select(
        "workbook", "source", "language", "variants", F.col("translation").alias("kept")
    )


def translation_reuse(entries: DataFrame) -> DataFrame:
    """Per exact source text: workbooks containing it, languages covering it, and entries."""
    per_workbook = entries.groupBy("source", "workbook").agg(F.count(F.lit(1)).alias("n"))
    per_language = entries.select("source", "language").distinct().groupBy("source").agg(
        F.count(F.lit(1)).alias("languages")
    )
    totals = per_workbook.groupBy("source").agg(
        F.count(F.lit(1)).alias("workbooks"), F.sum("n").alias("entries")
    )
    return totals.join(per_language, "source").select(
        "source", "workbooks", "languages", F.col("entries").cast("bigint").alias("entries")
    )


def workbook_language_coverage(memory: DataFrame, languages: DataFrame) -> DataFrame:
    """Per workbook and language seen after merging: translated texts, all texts, discovered flag."""
    sources = memory.groupBy("workbook").agg(F.countDistinct("source").alias("sources"))
    translated = memory.groupBy("workbook", "language").agg(F.count(F.lit(1)).alias("translated"))
    flagged = languages.select("workbook", "language", F.lit(True).alias("discovered"))
    return (
        translated.join(sources, "workbook")
        .join(flagged, ["workbook", "language"], "left")
        .select(
            "workbook", "language", "sources", "translated",
            F.coalesce(F.col("discovered"), F.lit(False)).alias("discovered"),
        )
    )


# --------------------------------------------------------------------------- bundles

def active_cells(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("is_active"))


def active_sheet_rows(cells: DataFrame) -> DataFrame:
    """The active sheet as message records, one per row from 2 to the last stored row.

    Rows without cells are kept (id and source NULL); repeated ids are kept.
    """
    active = active_cells(cells)
    last = active.groupBy("workbook").agg(F.max("row_no").alias("last_row"))
    # Row numbers are generated in chunks spread over tasks, so a very long sheet is not
    # enumerated by one task.
    chunk = F.lit(ROW_CHUNK).cast("bigint")
    chunks = last.where(F.col("last_row") > HEADER_ROW).select(
        "workbook", "last_row",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("last_row") - 2) / chunk).cast("bigint")))
        .alias("chunk"),
    ).repartition("workbook", "chunk")
    first = F.lit(2).cast("bigint") + F.col("chunk") * chunk
    rows = chunks.select(
        "workbook", F.explode(F.sequence(first, F.least(F.col("last_row"), first + chunk - 1))).alias("row_no")
    )
    return rows.join(message_rows(cells), ["workbook", "row_no"], "left").select(
        "workbook", "row_no", "message_id", "source"
    )


def message_rows(cells: DataFrame) -> DataFrame:
    """Id and source text of the active sheet's rows that store at least one of them."""
    return (
        active_cells(cells).where((F.col("row_no") > HEADER_ROW) & F.col("col_no").isin(1, SOURCE_COL))
        .groupBy("workbook", "row_no")
        .agg(
            F.max(F.when(F.col("col_no") == 1, F.col("value"))).alias("message_id"),
            F.max(F.when(F.col("col_no") == SOURCE_COL, F.col("value"))).alias("source"),
        )
    )


def sheet_language_columns(cells: DataFrame, locale_map: DataFrame) -> DataFrame:
    """Language columns (B onward) of each active sheet with their locale.

    ``replaced`` marks a column whose heading occurs again in a later column of the same sheet:
    the later column supplies that language's bundle.
    """
    headings = active_cells(cells).where(
        (F.col("row_no") == HEADER_ROW) & (F.col("col_no") >= SOURCE_COL) & F.col("value").isNotNull()
    ).select("workbook", "col_no", F.col("value").alias("heading"))
    last = headings.groupBy("workbook", "heading").agg(F.max("col_no").alias("last_col"))
    locales = locale_map.select(F.col("language").alias("heading"), "locale")
    return (
        headings.join(last, ["workbook", "heading"])
        .join(locales, "heading", "left")
        .select("workbook", "col_no", "heading", "locale", (F.col("col_no") < F.col("last_col")).alias("replaced"))
    )


def unknown_locale_headers(columns: DataFrame) -> DataFrame:
    """Headings without a locale; their workbooks get no bundles."""
    return columns.where(F.col("locale").isNull()).select("workbook", "col_no", "heading")


def bundle_columns(columns: DataFrame) -> DataFrame:
    """The columns that produce bundles: not replaced, in workbooks whose headings all resolve."""
    bad = unknown_locale_headers(columns).select("workbook").distinct()
    return columns.where(~F.col("replaced")).join(bad, "workbook", "left_anti").select("workbook", "col_no", "locale")


def locale_bundle_messages(cells: DataFrame, locale_map: DataFrame) -> DataFrame:
    """Messages of each locale bundle: rows whose source and translation are both non-blank."""
    columns = bundle_columns(sheet_language_columns(cells, locale_map))
    values = active_cells(cells).where(F.col("row_no") > HEADER_ROW).select(
        "workbook", "col_no", "row_no", F.col("value").alias("translation")
    )
    rows = message_rows(cells).where(non_blank("source"))
    return (
        values.where(non_blank("translation"))
        .join(columns, ["workbook", "col_no"])
        .join(rows, ["workbook", "row_no"])
        .select("workbook", "locale", "row_no", "message_id", "source", "translation")
    )


def render_ts_messages(messages: DataFrame, escape: bool = True) -> DataFrame:
    """Each bundle message as its XML ``message`` element (values escaped unless asked, NULL id as None)."""
    element = render_ts_message("message_id", "source", "translation", escape)
    return messages.select("workbook", "locale", "row_no", element.alias("element"))


def bundle_list(cells: DataFrame, locale_map: DataFrame) -> DataFrame:
    """Every bundle to produce: ``(workbook, locale)`` of the valid workbooks' bundle columns."""
    return bundle_columns(sheet_language_columns(cells, locale_map)).select("workbook", "locale").distinct()


def assemble_bundles(elements: DataFrame, bundles: DataFrame) -> DataFrame:
    """One TS document per bundle of ``bundles``, even without messages.

    Messages are concatenated in row order inside the envelope. A bundle is returned as one value,
    so its messages meet in one group; :func:`write_bundles` writes the files without gathering.
    """
    grouped = elements.groupBy("workbook", "locale").agg(
        F.count(F.lit(1)).alias("messages"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("row_no", "element"))), lambda x: x["element"]), "")
        .alias("body"),
    )
    return bundles.join(grouped, ["workbook", "locale"], "left").select(
        "workbook", "locale",
        F.coalesce(F.col("messages"), F.lit(0)).cast("bigint").alias("messages"),
        F.concat(F.lit(TS_HEADER), F.coalesce(F.col("body"), F.lit("")), F.lit(TS_FOOTER)).alias("document"),
    )


def build_locale_bundles(cells: DataFrame, locale_map: DataFrame, escape: bool = True) -> DataFrame:
    """One TS document per (workbook, locale) of the valid workbooks, even without messages."""
    elements = render_ts_messages(locale_bundle_messages(cells, locale_map), escape)
    return assemble_bundles(elements, bundle_list(cells, locale_map))


def write_bundles(
    cells: DataFrame, locale_map: DataFrame, out: str, strict: bool = False, escape: bool = True
) -> DataFrame:
    """Validate the headings, then write one bundle file per workbook and locale under ``out``.

    The headings without a locale are written first to ``out/unknown_locale_headers``; their
    workbooks get no bundles, or, with ``strict``, nothing is written and the call fails. The
    rendered messages are stored once under ``out/messages`` and both the bundle files
    (``out/bundles/workbook=.../locale=...``) and the returned documents come from that copy.
    """
    spark = cells.sparkSession
    columns = sheet_language_columns(cells, locale_map)
    unknown = unknown_locale_headers(columns)
    unknown.write.mode("errorifexists").parquet(f"{out}/unknown_locale_headers")
    if strict:
        found = spark.read.parquet(f"{out}/unknown_locale_headers").limit(1).count()
        if found:
            raise ValueError(f"language headings without a locale; see {out}/unknown_locale_headers")
    bundles = bundle_columns(columns).select("workbook", "locale").distinct()
    render_ts_messages(locale_bundle_messages(cells, locale_map), escape).write.mode("errorifexists").parquet(
        f"{out}/messages"
    )
    stored = spark.read.parquet(f"{out}/messages")
    write_ts_bundles(stored, bundles, TS_HEADER, TS_FOOTER, f"{out}/bundles")
    return assemble_bundles(stored, bundles)


def write_remap(grid: DataFrame, out: str, fmt: str = "parquet") -> DataFrame:
    """Write one table per workbook and language, and the gap report, under ``out``.

    The grid is stored once under ``out/grid``; the language tables (``out/tables``, sorted by
    source) and the gaps (``out/missing``) are made from that copy. Returns the numbered rows, stored under
    ``out/numbered``: folder names cannot tell an empty language heading from a missing one.
    """
    spark = grid.sparkSession
    grid.write.mode("errorifexists").parquet(f"{out}/grid")
    stored = spark.read.parquet(f"{out}/grid")
    missing_translations(stored).write.mode("errorifexists").parquet(f"{out}/missing")
    remap_translations(stored).write.mode("errorifexists").parquet(f"{out}/numbered")
    table = spark.read.parquet(f"{out}/numbered").select("workbook", "language", "row_no", "source", "translation")
    write_language_tables(table, f"{out}/tables", fmt)
    return table
