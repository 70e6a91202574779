"""Saved versions of workbooks: each version as a workbook of its own, and what changed between them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.plans.localization import bundle_list, locale_bundle_messages

PLACE_MARKER = "(%(?:n|[0-9]{1,2}))"
SHORTCUT = r"&[\p{L}\p{Nd}]"
TAG = r"(<[\p{L}/][^>]*>)"
OUTER_SPACE = "^[ \\t\\r\\n]*"


def each_version(saved_cells: DataFrame) -> DataFrame:
    """The cells with ``workbook`` naming one version: a struct of the workbook and its version."""
    return saved_cells.withColumn("workbook", F.struct("workbook", "version")).drop("version")


def first_active_sheet(cells: DataFrame, keys: Sequence[str] = ("workbook",)) -> DataFrame:
    """The cells of each workbook's active sheet, the first one in tab order if several are marked active."""
    active = cells.where("is_active")
    return active.join(active.groupBy(*keys).agg(F.min("sheet_index").alias("sheet_index")), [*keys, "sheet_index"])


def bundle_changes(saved_cells: DataFrame, locale_map: DataFrame) -> DataFrame:
    """Messages added, removed or retranslated in each locale bundle from one version of a workbook to the next.

    A version is compared with the nearest lower one that has bundles; versions without any, such as those with
    a heading that has no locale, are skipped. Messages are the same if their id and source are; of a repeated
    one the last row counts, so moved messages are no change. A locale that only one version has counts as an
    empty bundle in the other.

    Every message is handed to its own version's comparison and to the following one's, so both sides meet in
    one aggregation, whatever the number of versions.
    """
    cells = first_active_sheet(each_version(saved_cells))
    workbook, version = F.col("workbook.workbook"), F.col("workbook.version")
    own_versions = Window.partitionBy("name").orderBy("version")
    versions = (
        bundle_list(cells, locale_map).select(workbook.alias("name"), version.alias("version")).distinct()
        .withColumn("previous", F.lag("version").over(own_versions))
        .withColumn("next", F.lead("version").over(own_versions))
    )
    last = F.max(F.struct("row_no", "translation"))["translation"].alias("translation")
    messages = (
        locale_bundle_messages(cells, locale_map)
        .groupBy(workbook.alias("name"), version.alias("version"), "locale", "message_id", "source").agg(last)
        .join(versions, ["name", "version"])
    )
    newer = messages.where("previous is not null").select(
        "name", "version", F.col("previous").alias("previous_version"), "locale", "message_id", "source",
        F.lit(None).cast("string").alias("old"), F.col("translation").alias("new"),
    )
    older = messages.where("next is not null").select(
        "name", F.col("next").alias("version"), F.col("version").alias("previous_version"), "locale", "message_id",
        "source", F.col("translation").alias("old"), F.lit(None).cast("string").alias("new"),
    )
    # Translations in bundles are never NULL, so a NULL side lacks the message.
    both = newer.unionByName(older).groupBy(
        "name", "version", "previous_version", "locale", "message_id", "source"
    ).agg(F.max("old").alias("old_translation"), F.max("new").alias("new_translation"))
    change = F.when(F.col("old_translation").isNull(), "added").when(F.col("new_translation").isNull(), "removed")
    return both.where(~F.col("old_translation").eqNullSafe(F.col("new_translation"))).select(
        F.col("name").alias("workbook"), "version", "previous_version", "locale", "message_id", "source",
        change.otherwise("retranslated").alias("change"), "old_translation", "new_translation",
    )


def message_problems(source: Column, translation: Column) -> Column:
    """The names of what would break the interface if ``translation`` stood for ``source``.

    ``marker``: they have different place markers. ``shortcut``: only one has a keyboard shortcut; ``&&`` is a plain
    ampersand. ``markup``: their tags differ, order aside. ``space``: the white space at their starts or ends differs.
    ``formula``: only the translation would be taken for a formula.
    """
    def differs(of) -> Column:
        return of(source) != of(translation)

    checks = {
        "marker": differs(lambda t: F.array_sort(F.array_distinct(F.regexp_extract_all(t, F.lit(PLACE_MARKER))))),
        "shortcut": differs(lambda t: F.replace(t, F.lit("&&"), F.lit(" ")).rlike(SHORTCUT)),
        "markup": differs(lambda t: F.array_sort(F.regexp_extract_all(t, F.lit(TAG)))),
        "space": differs(lambda t: F.regexp_extract(t, OUTER_SPACE, 0))
        | differs(lambda t: F.regexp_extract(F.reverse(t), OUTER_SPACE, 0)),
        "formula": translation.startswith("=") & ~source.startswith("="),
    }
    return F.array_compact(F.array(*(F.when(found, F.lit(name)) for name, found in checks.items())))


def translation_checks(saved_cells: DataFrame, locale_map: DataFrame) -> DataFrame:
    """Every message of every version's bundles that would break the interface, once per problem.

    See :func:`message_problems`. Versions with a heading that has no locale have no bundles.
    """
    messages = locale_bundle_messages(first_active_sheet(each_version(saved_cells)), locale_map)
    problems = message_problems(F.col("source"), F.col("translation"))
    return messages.select(
        F.col("workbook.workbook").alias("workbook"), F.col("workbook.version").alias("version"), "locale", "row_no",
        F.explode(problems).alias("problem"), "source", "translation",
    )
