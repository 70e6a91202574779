"""The XLSX and SQLite readers on small files built here, with odd cells and rows."""

from __future__ import annotations

import datetime as dt
import os
import sqlite3
import zipfile

from feedsmith import jobs
from feedsmith.sources.sqlite import read_catalog_table
from feedsmith.sources.tables import CATALOG_SCHEMAS, read_table
from feedsmith.sources.workbooks import column_letters, column_number, moved_formula, read_workbook_cells

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _xlsx(path: str, sheets: list[tuple[str, str]], shared: list[str], active: int) -> None:
    """A minimal workbook: (name, sheetData xml) per sheet, a shared string table, the active tab."""
    entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
    rels = "".join(
        f'<Relationship Id="rId{i + 1}" Type="{REL}/worksheet" Target="/xl/worksheets/s{i + 1}.xml"/>'
        for i in range(len(sheets))
    ) + f'<Relationship Id="rIdS" Type="{REL}/sharedStrings" Target="sharedStrings.xml"/>'
    sst = "".join(shared)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("xl/workbook.xml", (
            f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><bookViews><workbookView activeTab="{active}"/></bookViews>'
            f"<sheets>{entries}</sheets></workbook>"
        ))
        book.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        book.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        for i, (_, data) in enumerate(sheets):
            book.writestr(f"xl/worksheets/s{i + 1}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{data}</sheetData></worksheet>')


def test_column_letters():
    assert [column_number(x) for x in ["A", "B", "Z", "AA", "AZ", "BA"]] == [1, 2, 26, 27, 52, 53]


def test_workbook_cells_with_odd_values(spark, tmp_path):
    root = str(tmp_path / "books")
    shared = [
        "<si><t>ID</t></si>",
        "<si><t>English</t></si>",
        "<si><r><t>Ger</t></r><r><rPr><b/></rPr><t>man</t></r></si>",  # rich text
        '<si><t xml:space="preserve"> </t></si>',
        "<si><t>Hello &amp; &lt;bye&gt;</t></si>",
        "<si><t>0</t><rPh><t>x</t></rPh></si>",  # phonetic run is not text
    ]
    first = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
        '<row r="3"><c r="A3"><v>0</v></c><c r="B3" t="s"><v>4</v></c><c r="C3"><v>0</v></c>'
        '<c r="D3" t="b"><v>0</v></c><c r="E3" t="b"><v>1</v></c><c r="F3"><v>2.5</v></c><c r="G3"><v>42</v></c></row>'
        '<row r="4"><c r="B4" t="inlineStr"><is><t>inline</t></is></c><c r="C4" t="s"><v>3</v></c>'
        '<c r="D4" t="s"><v>5</v></c><c r="E4"/><c r="AA4" t="str"><v>formula text</v></c></row>'
    )
    second = '<row><c><v>7</v></c><c t="s"><v>1</v></c></row>'  # no references: positions count up
    _xlsx(os.path.join(root, "team", "a.xlsx"), [("Main", first), ("Other", second)], shared, active=1)
    rows = {
        (r["workbook"], r["sheet_index"], r["row_no"], r["col_no"]): (r["value"], r["is_active"], r["sheet_name"])
        for r in read_workbook_cells(spark, root).collect()
    }
    book = "team/a.xlsx"
    assert rows[(book, 0, 1, 3)] == ("German", False, "Main")
    assert rows[(book, 0, 3, 1)][0] == "0"  # a numeric 0 in column A is an id
    assert rows[(book, 0, 3, 2)][0] == "Hello & <bye>"
    assert rows[(book, 0, 3, 3)][0] is None  # numeric 0 is blank outside column A
    assert rows[(book, 0, 3, 4)][0] is None  # FALSE is blank
    assert rows[(book, 0, 3, 5)][0] == "True"
    assert rows[(book, 0, 3, 6)][0] == "2.5"
    assert rows[(book, 0, 3, 7)][0] == "42"
    assert rows[(book, 0, 4, 2)][0] == "inline"
    assert rows[(book, 0, 4, 3)][0] == " "
    assert rows[(book, 0, 4, 4)][0] == "0"  # the text "0" is text
    assert (book, 0, 4, 5) not in rows  # a cell without a value has no row
    assert rows[(book, 0, 4, 27)][0] == "formula text"
    assert rows[(book, 1, 1, 1)] == ("7", True, "Other")
    assert rows[(book, 1, 1, 2)][0] == "English"
    assert (book, 0, 2, 1) not in rows
    assert len(rows) == 16


def test_sqlite_files_read_in_rowid_ranges(spark, tmp_path):
    root = tmp_path / "dbs"
    os.makedirs(root / "region")
    expected = []
    for f in range(3):
        path = str(root / "region" / f"c{f}.db") if f else str(root / f"c{f}.db")
        con = sqlite3.connect(path)
        con.execute("CREATE TABLE media_asset (asset_kind TEXT, asset_id INTEGER, title TEXT, modified_at TEXT)")
        rows = [
            ("vod" if i % 2 else "aod", i, None if i % 5 == 0 else f"t'{i}", f"2026-01-0{1 + i % 9} 10:00:0{i % 10}.000123")
            for i in range(f * 100, f * 100 + 37 + f)
        ]
        con.executemany("INSERT INTO media_asset VALUES (?, ?, ?, ?)", rows)
        con.execute("CREATE TABLE other (x INTEGER)")
        con.commit()
        con.close()
        name = os.path.relpath(path, root)
        expected += [(k, i, t, dt.datetime.fromisoformat(m), name) for k, i, t, m in rows]
    schema = "asset_kind string, asset_id bigint, title string, modified_at timestamp_ntz"
    df = read_catalog_table(spark, str(root), "media_asset", schema, rows_per_partition=10)
    assert df.rdd.getNumPartitions() > 3
    assert df.columns == ["asset_kind", "asset_id", "title", "modified_at", "catalog"]
    assert sorted(tuple(r) for r in df.collect()) == sorted(expected)
    whole = read_catalog_table(spark, str(root), "media_asset", schema)
    assert whole.count() == len(expected)


def test_formulas_are_read_as_written(spark, tmp_path):
    """With a stored result, without one, and shared by several cells."""
    root = str(tmp_path / "formulas")
    rows = (
        '<row r="1"><c r="A1" t="inlineStr"><is><t>ID</t></is></c><c r="B1" t="inlineStr"><is><t>English</t></is></c>'
        '<c r="C1" t="inlineStr"><is><t>French</t></is></c></row>'
        '<row r="2"><c r="B2" t="str"><f>A2&amp;" x"</f><v>old result</v></c><c r="C2"><f>B12</f></c></row>'
        '<row r="3"><c r="B3" t="inlineStr"><is><t>b</t></is></c><c r="C3"><f t="shared" ref="C3:C4" si="0">B3+$A$1</f><v>0</v></c></row>'
        '<row r="4"><c r="B4" t="inlineStr"><is><t>a</t></is></c><c r="C4"><f t="shared" si="0"/><v>0</v></c></row>'
    )
    _xlsx(os.path.join(root, "f.xlsx"), [("Main", rows)], [], active=0)
    cells = {(r.row_no, r.col_no): r.value for r in read_workbook_cells(spark, root).collect()}
    assert [cells[2, 2], cells[2, 3], cells[3, 3], cells[4, 3]] == ['=A2&" x"', "=B12", "=B3+$A$1", "=B4+$A$1"]
    out = str(tmp_path / "remapped")
    remapped = jobs.remap_workbook_files(spark, root, out)
    assert [tuple(r) for r in remapped.orderBy("row_no").collect()] == [
        ("f.xlsx", "French", 1, '=A2&" x"', "=B12"), ("f.xlsx", "French", 2, "a", "=B4+$A$1"), ("f.xlsx", "French", 3, "b", "=B3+$A$1"),
    ]
    assert os.path.isdir(os.path.join(out, "tables")) and spark.read.parquet(f"{out}/missing").count() == 0


def test_moved_formulas():
    assert moved_formula("SUM(A1:$B2)+C$3*LOG10(AZ9)", 2, 1) == "SUM(B3:$B4)+D$3*LOG10(BA11)"
    assert moved_formula("""'B2 x'!B2&"A1 "&Tab1!A1&A1b""", 1, 0) == """'B2 x'!B3&"A1 "&Tab1!A2&A1b"""
    assert [column_letters(n) for n in (1, 26, 27, 52, 53, 703)] == ["A", "Z", "AA", "AZ", "BA", "AAA"]


def test_merged_catalogs_hold_every_row_once(spark, tmp_path):
    """Two made-up catalogs that share genres, a movie and one of its texts."""
    root = tmp_path / "catalogs"
    root.mkdir()
    movie = ("vod", 1, None, None, None, 5, None, None, None, "p", None, None, "2026-01-01 00:00:00")
    newer = (*movie[:5], 6, *movie[6:12], "2026-02-01 00:00:00")
    series = ("tv_series", 1, *movie[2:])
    content = {
        "a": {
            "media_asset": [movie, movie, series], "asset_text": [("vod", 1, 25, "Old", None, None, "2026-01-01 00:00:00")],
            "asset_genre": [("vod", 1, 3), ("vod", 1, 9)], "vod_track": [(1, 1, 1, None, None), (2, 1, 0, None, None)],
            "object_relationship": [(1, 1, 0, 1, 0, None, "movie", None)],
        },
        "b": {
            "media_asset": [newer], "asset_text": [("vod", 1, 25, " New ", None, None, "2026-03-01 00:00:00"),
                                                   ("vod", 1, 99, "x", None, None, "2026-03-01 00:00:00")],
            "asset_genre": [("vod", 1, 3)], "vod_track": [(2, 1, 0, None, None)],
            "object_relationship": [(1, 1, 0, 1, 0, None, "movie", None), (2, 0, 1, 1, 0, None, "movie", None)],
        },
    }
    shared = {"genre": [(3, 25, 1, "watch", "g")], "gui_language": [(25, "English")]}
    for name, tables in content.items():
        con = sqlite3.connect(root / f"{name}.db")
        for table, schema in CATALOG_SCHEMAS.items():
            columns = [c.split()[0] for c in schema.split(", ")]
            con.execute(f"CREATE TABLE {table} ({', '.join(columns)})")
            rows = (tables | shared)[table]
            con.executemany(f"INSERT INTO {table} VALUES ({', '.join('?' * len(columns))})", rows)
        con.commit()
        con.close()
    out = str(tmp_path / "merged")
    found = jobs.merge_catalog_files(spark, str(root), out)
    assert sorted(map(tuple, found.collect())) == [("tv_series", 1, None, 0, 0, 0, 1), ("vod", 1, " New ", 1, 1, 2, 1)]
    assert {t: read_table(spark, out, t).count() for t in CATALOG_SCHEMAS} == {
        "media_asset": 3, "asset_text": 3, "asset_genre": 2, "genre": 1, "gui_language": 1, "vod_track": 2, "object_relationship": 2,
    }
