"""Drafts for open translations and bundle changes between versions, against plain Python."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from feedsmith import jobs
from feedsmith.operators.similar_sets import similar_sets
from feedsmith.plans import drafts, saved_versions

CELLS = "workbook string, version long, sheet_index long, sheet_name string, is_active boolean, row_no long, col_no long, value string"


def sheets(rows: list[dict]) -> dict:
    """(workbook, version) -> sheet index -> its cells by (row, column), and the active sheet's index."""
    books: dict = defaultdict(lambda: defaultdict(dict))
    active: dict = {}
    for r in rows:
        key = r["workbook"], r["version"]
        books[key][r["sheet_index"]][r["row_no"], r["col_no"]] = r["value"]
        if r["is_active"]:
            active[key] = min(active.get(key, r["sheet_index"]), r["sheet_index"])
    return {key: (book, active.get(key)) for key, book in books.items()}


def entries(sheet: dict):
    for (row, col), value in sheet.items():
        if row > 1 and col > 2 and value and sheet.get((row, 2)) and sheet.get((1, col)) is not None:
            yield sheet[row, 2], sheet[1, col], value


def expected_drafts(rows: list[dict]) -> set[tuple]:
    books = sheets(rows)
    found_in: dict = defaultdict(set)
    for (workbook, _), (book, _) in books.items():
        for sheet in book.values():
            for source, language, translation in entries(sheet):
                if not translation.startswith("="):
                    found_in[language, source, translation].add(workbook)
    words = {s: frozenset(w for w in re.split("[ \t\r\n]+", s.lower()) if w) for _, s, _ in found_in}
    by_language = defaultdict(list)
    for (language, source, translation), workbooks in found_in.items():
        by_language[language].append((source, translation, len(workbooks)))
    out, drafted = set(), {}
    for workbook in {w for w, _ in books}:
        book, active = books[workbook, max(v for w, v in books if w == workbook)]
        sheet = book.get(active, {})
        done = {(s, language) for s, language, _ in entries(sheet)}
        for language in {v for (row, col), v in sheet.items() if row == 1 and col > 2 and v}:
            for source in {v for (row, col), v in sheet.items() if row > 1 and col == 2 and v}:
                if (source, language) in done:
                    continue
                if (language, source) not in drafted:
                    own = frozenset(w for w in re.split("[ \t\r\n]+", source.lower()) if w)
                    best = None
                    for known, translation, workbooks in by_language[language]:
                        either = own | words[known]
                        close = len(own & words[known]) / len(either) if either else 0
                        key = (-close, known != source, -workbooks, known, translation)
                        if close >= 0.75 and (best is None or key < best):
                            best = key
                    drafted[language, source] = (best[3], best[4], -best[0]) if best else (None, None, None)
                out.add((workbook, language, source, *drafted[language, source]))
    return out


def expected_changes(rows: list[dict], locales: dict[str, str]) -> set[tuple]:
    bundles: dict = defaultdict(dict)
    for (workbook, version), (book, active) in sheets(rows).items():
        sheet = book.get(active, {})
        columns = {v: col for (row, col), v in sorted(sheet.items(), key=lambda c: c[0][1]) if row == 1 and col > 1 and v is not None}
        if not columns or any(language not in locales for language in columns):
            continue
        found = {}
        for language, col in columns.items():
            for row in sorted({row for row, _ in sheet if row > 1}):
                if sheet.get((row, 2)) and sheet.get((row, col)):
                    found[locales[language], sheet.get((row, 1)), sheet[row, 2]] = sheet[row, col]
        bundles[workbook][version] = found
    out = set()
    for workbook, versions in bundles.items():
        order = sorted(versions)
        for before, after in zip(order, order[1:], strict=False):
            old, new = versions[before], versions[after]
            for key in old.keys() | new.keys():
                if old.get(key) != new.get(key):
                    change = "added" if key not in old else "removed" if key not in new else "retranslated"
                    out.add((workbook, after, before, *key, change, old.get(key), new.get(key)))
    return out


@pytest.fixture(params=["tables_tiny", "tables_odd"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_drafts_are_the_closest_known_translations(spark, tables):
    found = jobs.draft_translations(spark, tables).collect()
    expected = expected_drafts(pq.read_table(os.path.join(tables, "saved_cells.parquet")).to_pylist())
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert any(r.draft for r in found) and any(r.draft is None for r in found)


def test_bundle_changes_are_those_of_comparing_whole_bundles(spark, tables):
    found = jobs.bundle_changes(spark, tables).collect()
    locales = {r["language"]: r["locale"] for r in pq.read_table(os.path.join(tables, "locale_map.parquet")).to_pylist()}
    expected = expected_changes(pq.read_table(os.path.join(tables, "saved_cells.parquet")).to_pylist(), locales)
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert {r.change for r in found} == {"added", "removed", "retranslated"}


def book(name: str, version: int, rows: list[list[str | None]], sheet: int = 0, active: bool = True) -> list[tuple]:
    return [(name, version, sheet, "s", active, r, c, v) for r, row in enumerate(rows, 1) for c, v in enumerate(row, 1) if v is not None]


def test_ties_between_drafts(spark):
    """Made-up sheets: the same text wins, then the translation of most workbooks, then the smallest."""
    head = ["ID", "English", "French"]
    cells = [
        *book("a", 1, [head, ["1", "Open the file", "x1"], ["2", "open the FILE", "x2"], ["3", "Save all", "=B2"], ["4", " ", "z"]]),
        *book("b", 1, [head, ["1", "open the FILE", "x2"], ["2", "Open the file", "x0"]]),
        *book("c", 1, [head, ["1", "old", "gone"]]),
        *book("c", 2, [head, ["1", "Open the file"], ["2", "file the open"], ["3", "open file"], ["4", "Save all"], ["5", " "], ["6", "old"]]),
        *book("c", 2, [head, ["1", "hidden"]], sheet=1),
    ]
    found = {r.source: (r.matched_source, r.draft, r.closeness) for r in drafts.draft_translations(
        spark.createDataFrame(cells, CELLS)).where("workbook = 'c'").collect()}
    assert found == {
        "Open the file": ("Open the file", "x0", 1.0), "file the open": ("open the FILE", "x2", 1.0),
        "open file": (None, None, None), "Save all": (None, None, None), " ": (None, None, None), "old": ("old", "gone", 1.0),
    }


def test_versions_without_bundles_are_skipped(spark):
    """Made-up sheets: version 2 has an unknown heading; in version 3 two rows change places."""
    head = ["ID", "English", "French"]
    cells = [
        *book("a", 1, [head, ["1", "one", "un"], [None, "two", "deux"], ["1", "one", "une"]]),
        *book("a", 2, [["ID", "English", "Klingon"], ["1", "one", "wa"]]),
        *book("a", 3, [head, [None, "two", "deux"], ["1", "one", "une"], ["3", "three", "trois"]]),
        *book("a", 5, [["ID", "English"], [None, "two"]]),
    ]
    locales = spark.createDataFrame([("English", "en"), ("French", "fr")], "language string, locale string")
    found = saved_versions.bundle_changes(spark.createDataFrame(cells, CELLS), locales).collect()
    assert sorted(tuple("" if v is None else v for v in r[1:]) for r in found) == [
        (3, 1, "en", "3", "three", "added", "", "three"), (3, 1, "fr", "3", "three", "added", "", "trois"),
        (5, 3, "en", "1", "one", "removed", "one", ""), (5, 3, "en", "3", "three", "removed", "three", ""),
        (5, 3, "fr", "", "two", "removed", "deux", ""), (5, 3, "fr", "1", "one", "removed", "une", ""),
        (5, 3, "fr", "3", "three", "removed", "trois", ""),
    ]


@pytest.mark.parametrize("percent", [50, 75, 100])
def test_similar_sets_are_those_of_all_pairs(spark, percent):
    import random

    rng = random.Random(percent)
    sets = {str(i): sorted(rng.sample("abcdefghij", rng.randint(1, 8))) for i in range(150)} | {"none": []}
    df = spark.createDataFrame(list(sets.items()), "key string, words array<string>")
    found = {(r.key, r.match): r.closeness for r in similar_sets(df, df, percent).collect()}
    expected = {}
    for a, own in sets.items():
        for b, other in sets.items():
            common, either = len({*own} & {*other}), len({*own} | {*other})
            if either and 100 * common >= percent * either:
                expected[a, b] = common / either
    assert found == expected


def problems(source: str, translation: str) -> set[str]:
    def outer(text: str) -> tuple:
        return text[:len(text) - len(text.lstrip(" \t\r\n"))], text[len(text.rstrip(" \t\r\n")):]

    def shortcut(text: str) -> bool:
        return any(c.isalpha() or c.isdecimal() for c in re.findall(r"&(?:&|(\w))", text) if c)

    def tags(text: str) -> list:
        return sorted(t for t in re.findall("<[^>]+>", text) if t[1] == "/" or t[1].isalpha())

    return {name for name, of in {
        "marker": lambda t: set(re.findall("%n|%[0-9][0-9]?", t)), "shortcut": shortcut, "markup": tags, "space": outer,
    }.items() if of(source) != of(translation)} | ({"formula"} if translation[:1] == "=" != source[:1] else set())


MESSAGES = [  # made-up sources and translations
    ("%1 of %2", "%2 von %1", set()), ("%1 of %2", "%1 von %1", {"marker"}), ("%n files", "%N files", {"marker"}),
    ("%123", "%12", set()), ("50% off", "50 %", set()), ("&Open", "\u00d6ffnen", {"shortcut"}), ("&Open", "&\u00d6ffnen", set()),
    ("A && B", "A und B", set()), ("A &&& B", "A &&&B", {"shortcut"}), ("&&Open", "&Open", {"shortcut"}),
    ("<b>x</b><br>", "<br><b>y</b>", set()), ("<b>x</b>", "<B>x</B>", {"markup"}), ("<b>x", "<b><b>x", {"markup"}),
    ("a < b > c", "a", set()), ("<a\nb>", "<a b>", {"markup"}), ("x ", "x", {"space"}), ("x\n", "x\n\n", {"space"}),
    (" ", "  ", {"space"}), ("x", "\u00a0x", set()), ("x", "=x", {"formula"}), ("=x", "=y", set()),
    ("%1 &a ", "=b", {"marker", "shortcut", "space", "formula"}),
]


def test_problems_of_single_messages(spark):
    cells = [("w", 1, 0, "s", True, 1, 3, "German")]
    for row, (source, translation, _) in enumerate(MESSAGES, 2):
        cells += [("w", 1, 0, "s", True, row, 2, source), ("w", 1, 0, "s", True, row, 3, translation)]
    locales = spark.createDataFrame([("German", "de_DE")], "language string, locale string")
    found = defaultdict(set)
    for r in saved_versions.translation_checks(spark.createDataFrame(cells, CELLS), locales).collect():
        found[r.row_no].add(r.problem)
    for row, (source, translation, expected) in enumerate(MESSAGES, 2):
        assert found[row] == expected == problems(source, translation), (source, translation)


@pytest.mark.parametrize("tables", ["tables_small", "tables_odd"])
def test_translation_checks_of_given_tables(spark, tables, request):
    path = request.getfixturevalue(tables)
    books = sheets(pq.read_table(os.path.join(path, "saved_cells.parquet")).to_pylist())
    locales = {r["language"]: r["locale"] for r in pq.read_table(os.path.join(path, "locale_map.parquet")).to_pylist()}
    expected = set()
    for (workbook, version), (book, active) in books.items():
        sheet = book.get(active, {})
        headings = {col: v for (row, col), v in sorted(sheet.items()) if row == 1 and col >= 2 and v is not None}
        if any(locales.get(v) is None for v in headings.values()):
            continue
        last = {v: col for col, v in headings.items()}
        for (row, col), translation in sheet.items():
            source = sheet.get((row, 2))
            if row > 1 and source and translation and last.get(headings.get(col)) == col:
                for problem in problems(source, translation):
                    expected.add((workbook, version, locales[headings[col]], row, problem, source, translation))
    found = jobs.translation_checks(spark, path).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)


def test_drafts_read_the_cells_once_for_all_later_steps(spark, tables_tiny):
    found = jobs.draft_translations(spark, tables_tiny)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not any("saved_cells" in file for file in found.inputFiles()) and plan.count("Join") <= 3


def test_drafts_from_empty_and_repeated_cells(spark):
    """Made-up sheets: cells that come twice, cells without a value or a workbook, and no cells at all."""
    head = ["ID", "English", "French", "German"]
    cells = [
        *book("a", 1, [head, ["1", "Save the file", "x", "y"], ["2", "Close"]]),
        *book("b", 1, [head, ["1", "save THE file"], ["2", "Save the file"], ["3", "the  file save", "z"]]),
        ("b", 1, 0, "s", True, 4, 3, None), (None, 1, 0, "s", True, 1, 3, "French"), (None, 1, 0, "s", True, 2, 2, "Lost"),
    ]
    expected = [
        ("a", "French", "Close", None, None, None), ("a", "German", "Close", None, None, None),
        ("b", "French", "Save the file", "Save the file", "x", 1.0), ("b", "French", "save THE file", "Save the file", "x", 1.0),
        ("b", "German", "Save the file", "Save the file", "y", 1.0), ("b", "German", "save THE file", "Save the file", "y", 1.0),
        ("b", "German", "the  file save", "Save the file", "y", 1.0),
    ]
    for rows in (cells, cells + cells):
        found = drafts.draft_translations(spark.createDataFrame(rows, CELLS)).collect()
        assert sorted(map(tuple, found), key=lambda r: r[:3]) == expected
    assert drafts.draft_translations(spark.createDataFrame([], CELLS)).collect() == []
