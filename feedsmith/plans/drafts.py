"""Draft translations for the gaps in the newest version of each workbook.

``saved_cells`` holds the cells of every saved version of the workbooks, laid out as described in
``localization``, with ``version`` rising from save to save.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.functions.text import non_blank
from feedsmith.operators.similar_sets import distinct_words, set_key, similar_sets
from feedsmith.plans.localization import FIRST_TRANSLATION_COL, HEADER_ROW, SOURCE_COL, translation_entries
from feedsmith.plans.saved_versions import each_version, first_active_sheet
from feedsmith.session import fresh_subdir

# Share of the words of two source texts that must be common for one's translation to serve as a draft.
LEAST_CLOSENESS = 75


def _stored(df: DataFrame, path: str) -> DataFrame:
    """The rows written once, for plans that read them in several branches or choose a join by their size."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def known_translations(saved_cells: DataFrame) -> DataFrame:
    """Every translation that any version holds, and in how many workbooks: (language, source, translation, workbooks).

    Formulas refer to cells of their own sheet and are left out.
    """
    entries = translation_entries(each_version(saved_cells)).where(~F.col("translation").startswith("="))
    return (
        entries.select("language", "source", "translation", F.col("workbook.workbook").alias("workbook")).distinct()
        .groupBy("language", "source", "translation").agg(F.count(F.lit(1)).alias("workbooks"))
    )


def open_translations(saved_cells: DataFrame) -> DataFrame:
    """Texts without a translation on the active sheet of each workbook's newest version.

    One row (workbook, language, source) for each distinct source under each distinct heading of the sheet. The cells
    of these sheets are stored in a new work folder.
    """
    out = fresh_subdir(saved_cells.sparkSession, "newest-sheets")
    newest = _stored(saved_cells.groupBy("workbook").agg(F.max("version").alias("version")), f"{out}/versions")
    newest_cells = saved_cells.join(newest, ["workbook", "version"], "left_semi")
    sheet = _stored(first_active_sheet(newest_cells, ["workbook"]), f"{out}/cells")
    sources = sheet.where(
        (F.col("row_no") > HEADER_ROW) & (F.col("col_no") == SOURCE_COL) & non_blank("value")
    ).select("workbook", F.col("value").alias("source")).distinct()
    headings = sheet.where(
        (F.col("row_no") == HEADER_ROW) & (F.col("col_no") >= FIRST_TRANSLATION_COL) & non_blank("value")
    ).select("workbook", F.col("value").alias("language")).distinct()
    done = translation_entries(sheet).select("workbook", "language", "source")
    return sources.join(headings, "workbook").join(done, ["workbook", "language", "source"], "left_anti").select(
        "workbook", "language", "source"
    )


def draft_translations(saved_cells: DataFrame, percent: int = LEAST_CLOSENESS) -> DataFrame:
    """Every open translation with a draft from the closest text that was ever translated into the language.

    Texts are compared by their distinct words. Of equally close texts the same text comes first, then the
    translation that most workbooks share, then the smaller text and translation. Without a text that has
    ``percent`` of all words in common, ``matched_source``, ``draft`` and ``closeness`` are NULL.

    What several steps read is stored in a new work folder.
    """
    out = fresh_subdir(saved_cells.sparkSession, "drafts")
    gaps = _stored(open_translations(saved_cells), f"{out}/gaps")
    pick = F.min(F.struct((-F.col("workbooks")).alias("order"), F.col("source").alias("matched_source"), "translation"))
    best = known_translations(saved_cells).groupBy("language", "source").agg(pick.alias("best"))
    known = _stored(_with_words(best), f"{out}/known")

    wanted = _with_words(gaps.select("language", "source").distinct())
    wanted = _stored(wanted.join(known.select("language", "source", "best"), ["language", "source"], "left"), f"{out}/wanted")
    exact = wanted.where("best is not null").select("language", "source", "best", F.lit(1.0).alias("closeness"))
    others = wanted.where("best is null").drop("best")

    pairs = similar_sets(
        _stored(others.select("key", "words").dropDuplicates(["key"]), f"{out}/other-sets"),
        _stored(known.select("key", "words").dropDuplicates(["key"]), f"{out}/known-sets"), percent,
    )
    similar = _stored(others.select("language", "source", "key").join(pairs, "key").drop("key"), f"{out}/similar")
    by_words = (
        known.select("language", F.col("key").alias("match"), "best").join(similar, ["language", "match"], "left_semi")
        .groupBy("language", "match").agg(F.min("best").alias("best"))
    )
    nearest = F.min(F.struct((-F.col("closeness")).alias("distance"), "best")).alias("nearest")
    close = similar.join(by_words, ["language", "match"]).groupBy("language", "source").agg(nearest).select(
        "language", "source", "nearest.best", (-F.col("nearest.distance")).alias("closeness")
    )
    return gaps.join(exact.unionByName(close), ["language", "source"], "left").select(
        "workbook", "language", "source", "best.matched_source", F.col("best.translation").alias("draft"), "closeness"
    )


def _with_words(texts: DataFrame) -> DataFrame:
    """The texts that have words, with these and their key."""
    return texts.withColumn("words", distinct_words("source")).where(F.size("words") > 0).withColumn("key", set_key("words"))
