"""Properties that hold for any input: numbering, dedup, repartitioning, grid coverage, XML text."""

from __future__ import annotations

import xml.etree.ElementTree as ET

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedsmith import jobs
from feedsmith.operators.ordinal import with_position
from feedsmith.plans import localization

from result_rows import spark_rows


def test_positions_are_dense_and_ordered_with_a_hot_group(spark):
    n = 30_000
    # made-up rows: group 0 holds a third of them, orders tie and are sometimes NULL
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 11).alias("g"),
        F.when(F.col("id") % 17 == 0, F.lit(None)).otherwise((F.col("id") * 7) % 101).alias("k"),
        F.col("id"),
    ).repartition(9)
    numbered = with_position(df, ["k", "id"], by=["g"]).collect()
    groups: dict = {}
    for r in numbered:
        groups.setdefault(r["g"], []).append(r)
    for g, rows in groups.items():
        rows.sort(key=lambda r: r["position"])
        assert [r["position"] for r in rows] == list(range(1, len(rows) + 1)), g
        keys = [(r["k"] is not None, r["k"] or 0, r["id"]) for r in rows]
        assert keys == sorted(keys), g


def test_current_rows_are_input_rows(spark, tables_odd):
    current = jobs.current_assets(spark, tables_odd)
    raw = jobs.read_table(spark, tables_odd, "media_asset").select(*current.columns)
    assert current.exceptAll(raw.distinct()).count() == 0
    assert current.count() == raw.select("asset_kind", "asset_id").distinct().count()


def test_merge_survives_repartitioning(spark, tables_odd):
    cells = jobs.read_table(spark, tables_odd, "sheet_cells")
    results = []
    for parts in (1, 7):
        entries = localization.translation_entries(cells.repartition(parts))
        memory = localization.translation_memory(entries)
        grid = localization.translation_grid(memory, localization.discovered_languages(entries, memory))
        results.append((spark_rows(memory), spark_rows(grid)))
    assert results[0] == results[1]


def test_translated_and_missing_make_up_the_grid(spark, tables_odd):
    grid = jobs.translation_grid(spark, tables_odd)
    missing = jobs.missing_translations(spark, tables_odd)
    translated = grid.where(F.col("translation").isNotNull())
    assert translated.count() + missing.count() == grid.count()
    keys = grid.select("workbook", "source").distinct().count()
    languages = grid.groupBy("workbook").agg(F.countDistinct("language").alias("n"))
    sources = grid.groupBy("workbook").agg(F.countDistinct("source").alias("s"))
    assert grid.count() == languages.join(sources, "workbook").select(F.sum(F.col("n") * F.col("s"))).first()[0]
    assert keys > 0


def test_all_languages_mode_covers_every_translated_language(spark, tables_odd):
    entries = localization.translation_entries(jobs.read_table(spark, tables_odd, "sheet_cells"))
    memory = localization.translation_memory(entries)
    first = localization.discovered_languages(entries, memory)
    every = localization.discovered_languages(entries, memory, mode="all")
    assert first.exceptAll(every).count() == 0
    assert spark_rows(every) == spark_rows(memory.select("workbook", "language").distinct())


def test_stored_current_tables_give_the_same_feeds(spark, tables_odd, monkeypatch):
    names = ["watch_feed", "watch_related_feed", "content_index", "feeds_all_languages", "dangling_references"]
    stored = {n: spark_rows(getattr(jobs, n)(spark, tables_odd)) for n in names}
    monkeypatch.setattr(jobs.catalog, "stage_current", lambda assets, texts, folder: (assets, texts))
    assert stored == {n: spark_rows(getattr(jobs, n)(spark, tables_odd)) for n in names}


def test_active_sheet_rows_across_row_chunks(spark, monkeypatch):
    monkeypatch.setattr(localization, "ROW_CHUNK", 3)
    # made-up cells: a sparse sheet, a header-only sheet and a short one
    rows = [("w", 0, "S", True, r, c, f"v{r}{c}") for r in (1, 2, 5, 10) for c in (1, 2)]
    rows += [("x", 0, "S", True, 1, 1, "ID"), ("y", 0, "S", True, 4, 1, "m"), ("y", 1, "T", False, 9, 1, "no")]
    cells = spark.createDataFrame(
        rows, "workbook string, sheet_index long, sheet_name string, is_active boolean, row_no long, col_no long, "
        "value string",
    )
    got = sorted((r.workbook, r.row_no, r.message_id, r.source) for r in localization.active_sheet_rows(cells).collect())
    expected = [("w", n, f"v{n}1" if n in (2, 5, 10) else None, f"v{n}2" if n in (2, 5, 10) else None)
                for n in range(2, 11)]
    expected += [("y", n, "m" if n == 4 else None, None) for n in range(2, 5)]
    assert got == expected


WHOLE_TEXT = st.text(alphabet=list("0123456789+-, .\t_ ١xe"), max_size=12)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(WHOLE_TEXT, min_size=1, max_size=40))
def test_whole_number_parsing_matches_the_rule(spark, texts):
    import re

    from feedsmith.functions.text import parse_whole_number

    space = " \t\n\x0b\f\r"
    rule = re.compile(f"^[{space}]*[+-]?[0-9]+[{space}]*$")

    def expected(text, commas):
        text = text.replace(",", "") if commas else text
        if not rule.match(text):
            return None
        value = int(text.strip(space))
        return value if -(2**63) <= value < 2**63 else None

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, t string")
    got = df.select("id", parse_whole_number("t").alias("a"), parse_whole_number("t", drop_commas=True).alias("b"))
    for r in got.collect():
        assert (r["a"], r["b"]) == (expected(texts[r["id"]], False), expected(texts[r["id"]], True)), texts[r["id"]]


def test_whole_number_odd_texts(spark):
    from feedsmith.functions.text import parse_whole_number

    cases = {
        " 12 ": 12, "+5": 5, "-7": -7, "1,200": None, "1.5": None, "n/a": None, "": None, "1_000": None,
        "\u00a012": None, "\u0661\u0662": None, "9223372036854775807": 9223372036854775807, "9223372036854775808": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", parse_whole_number("t").alias("v")).collect()}
    assert got == cases


def test_positions_hold_when_partitions_are_merged(spark):
    # made-up wide rows under settings that make adaptive execution merge shuffle partitions
    settings_before = {k: spark.conf.get(k, None) for k in (
        "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.parallelismFirst",
        "spark.sql.shuffle.partitions",
    )}
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        n = 20_000
        df = spark.range(n).select(
            (F.col("id") % 3).alias("g"), ((F.col("id") * 7919) % n).alias("k"), F.repeat(F.lit("x"), 200).alias("pad")
        ).repartition(17)
        rows = with_position(df, ["k"], by=["g"]).select("g", "k", "position").collect()
    finally:
        for key, value in settings_before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    groups: dict = {}
    for r in rows:
        groups.setdefault(r["g"], []).append(r)
    for rs in groups.values():
        rs.sort(key=lambda r: r["k"])
        assert [r["position"] for r in rs] == list(range(1, len(rs) + 1))


VERSION_ROWS = st.lists(
    st.tuples(
        st.sampled_from(["vod", "aod"]),
        st.integers(min_value=1, max_value=4),
        st.sampled_from([None, 1, 2, 3]),
        st.sampled_from([None, "", "a", "b"]),
        st.integers(min_value=0, max_value=3),
    ),
    min_size=1, max_size=40,
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(VERSION_ROWS)
def test_latest_version_matches_a_plain_pick(spark, rows):
    import datetime as dt

    from feedsmith.operators.versions import latest_version

    # made-up versions: (kind, id, order, poster, hour of modification), with ties and NULLs
    data = [(k, i, o, p, dt.datetime(2026, 1, 1, h)) for k, i, o, p, h in rows]
    df = spark.createDataFrame(
        data, "asset_kind string, asset_id long, display_order long, poster string, modified_at timestamp_ntz"
    )
    got = {(r["asset_kind"], r["asset_id"]): tuple(r) for r in latest_version(
        df, ["asset_kind", "asset_id"], "modified_at", ["display_order", "poster"]
    ).select("asset_kind", "asset_id", "display_order", "poster", "modified_at").collect()}

    def rank(row):
        k, i, o, p, t = row
        return (-t.timestamp(), o is not None, o or 0, p is not None, p or "")

    expected = {}
    for row in data:
        key = row[:2]
        if key not in expected or rank(row) < rank(expected[key]):
            expected[key] = row
    assert got == {k: tuple(v) for k, v in expected.items()}


CELL_VALUES = st.sampled_from([None, "", " ", "0", "x", "y", "German", "French"])


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(
    st.tuples(st.integers(0, 1), st.integers(1, 4), st.integers(1, 5)), CELL_VALUES, min_size=1, max_size=40
))
def test_merge_matches_a_plain_overwrite(spark, grid):
    # made-up workbook cells: (sheet, row, column) -> value; row 1 holds the headings
    rows = [("w", s, f"S{s}", s == 0, r, c, v) for (s, r, c), v in grid.items()]
    cells = spark.createDataFrame(
        rows, "workbook string, sheet_index long, sheet_name string, is_active boolean, row_no long, col_no long, "
        "value string",
    )
    got = {(r["source"], r["language"]): r["translation"]
           for r in localization.translation_memory(localization.translation_entries(cells)).collect()}

    def blank(v):
        return v is None or v == ""

    expected = {}
    for s, r, c in sorted(grid):
        value = grid[(s, r, c)]
        if r == 1 or c < 3 or blank(value):
            continue
        source, heading = grid.get((s, r, 2)), grid.get((s, 1, c))
        if blank(source) or heading is None:
            continue
        expected[(source, heading)] = value
    assert got == expected


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.sampled_from(["English", "German", "French", "Klingon"]), min_size=1, max_size=4),
    st.dictionaries(st.tuples(st.integers(2, 5), st.integers(1, 5)), CELL_VALUES, max_size=25),
)
def test_bundle_messages_match_a_plain_loop(spark, headings, body):
    # made-up active sheet: headings from column B on, then body cells; one inactive sheet beside it
    locales = {"English": "en_US", "German": "de_DE", "French": "fr_FR"}
    cells = [("w", 0, "S", True, 1, 1, "ID")]
    cells += [("w", 0, "S", True, 1, c, h) for c, h in enumerate(headings, start=2)]
    cells += [("w", 0, "S", True, r, c, v) for (r, c), v in body.items()]
    cells += [("w", 1, "T", False, 2, 2, "other sheet")]
    df = spark.createDataFrame(
        cells, "workbook string, sheet_index long, sheet_name string, is_active boolean, row_no long, col_no long, "
        "value string",
    )
    locale_map = spark.createDataFrame(list(locales.items()), "language string, locale string")
    def order(t):
        return tuple((x is None, "" if x is None else x) for x in t)

    got = sorted(
        (tuple(r) for r in localization.locale_bundle_messages(df, locale_map)
         .select("locale", "row_no", "message_id", "source", "translation").collect()),
        key=order,
    )

    def blank(v):
        return v is None or v == ""

    expected = []
    if all(h in locales for h in headings):
        last_col = {h: c for c, h in enumerate(headings, start=2)}
        for heading, col in last_col.items():
            for r in range(2, 6):
                source, value = body.get((r, 2)), body.get((r, col))
                if not blank(source) and not blank(value):
                    expected.append((locales[heading], r, body.get((r, 1)), source, value))
    assert got == sorted(expected, key=order)
