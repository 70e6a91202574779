"""Translation workbooks (XLSX files) decoded into the ``cells`` table.

``read_workbook_cells`` lists the files with Spark's ``binaryFile`` source, so each file is read by
one executor task and many files are read in parallel; a small decoder built on the standard
library (``zipfile`` and ``xml.etree``) turns one file into cell rows inside the task. The output
has one row per stored cell with a value::

    workbook, sheet_index (from 0 in tab order), sheet_name, is_active, row_no, col_no (from 1), value

Values are text: shared and inline strings (rich text runs joined), formulas as they are written
(``=B12``), never calculated and with or without a stored result, numbers printed plainly (``3`` rather than ``3.0``), booleans as ``True``. A numeric 0 and FALSE
count as blank in the workbooks' conventions, so outside column A they become NULL; the texts
``"0"`` and ``" "`` stay text. A cell without a value has no row.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELLS_SCHEMA = (
    "workbook string, sheet_index bigint, sheet_name string, is_active boolean, row_no bigint, col_no bigint, "
    "value string"
)

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")
_ROWS_PER_CHUNK = 50_000
# In a formula: quoted text and sheet names, which stay, or a reference to a cell with its fixed parts marked by $.
_FORMULA_REF = re.compile(
    r"""("[^"]*"|'[^']*')|(?<![A-Za-z0-9_.$])(\$?)([A-Z]{1,3})(\$?)([0-9]+)(?![A-Za-z0-9_.(])"""
)


def column_number(letters: str) -> int:
    """Spreadsheet column letters to a 1-based number: A is 1, Z is 26, AA is 27."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n


def column_letters(number: int) -> str:
    """The reverse of :func:`column_number`."""
    letters = ""
    while number > 0:
        number, last = divmod(number - 1, 26)
        letters = chr(ord("A") + last) + letters
    return letters


def moved_formula(formula: str, rows: int, columns: int) -> str:
    """A formula as it reads in a cell that lies so many rows and columns farther; fixed references stay."""
    def moved(ref: re.Match) -> str:
        text, fixed_column, letters, fixed_row, row = ref.groups()
        if text:
            return text
        letters = letters if fixed_column else column_letters(column_number(letters) + columns)
        row = row if fixed_row else str(int(row) + rows)
        return f"{fixed_column}{letters}{fixed_row}{row}"

    return _FORMULA_REF.sub(moved, formula)


def _formula(element: ET.Element, row_no: int, col_no: int, shared: dict[str | None, tuple[str, int, int]]) -> str:
    """A cell's formula; cells that share one store its text in the first of them only."""
    if element.get("t") == "shared":
        if element.text:
            shared[element.get("si")] = element.text, row_no, col_no
        elif element.get("si") in shared:
            text, row, col = shared[element.get("si")]
            return f"={moved_formula(text, row_no - row, col_no - col)}"
    return f"={element.text or ''}"


def _text_of(element: ET.Element) -> str:
    """All ``t`` texts of a string item or inline string (rich text runs joined), without phonetic runs."""
    phonetic = {id(t) for run in element.iter(f"{_MAIN}rPh") for t in run.iter(f"{_MAIN}t")}
    return "".join(t.text or "" for t in element.iter(f"{_MAIN}t") if id(t) not in phonetic)


def _shared_strings(book: zipfile.ZipFile, target: str | None) -> list[str]:
    if not target or target not in book.namelist():
        return []
    strings = []
    for _, element in ET.iterparse(book.open(target), events=("end",)):
        if element.tag == f"{_MAIN}si":
            strings.append(_text_of(element))
            element.clear()
    return strings


def _number_text(raw: str) -> str:
    """A stored number as text: whole numbers without a fraction, others as Python prints them."""
    try:
        number = float(raw)
    except ValueError:
        return raw
    if number.is_integer() and abs(number) < 2**63:
        return str(int(number))
    return repr(number)


def _is_zero(raw: str) -> bool:
    try:
        return float(raw) == 0.0
    except ValueError:
        return False


def _resolve(base: str, target: str) -> str:
    if target.startswith("/"):
        return target.lstrip("/")
    return posixpath.normpath(posixpath.join(base, target))


def decode_workbook(name: str, content: bytes) -> Iterator[tuple]:
    """Yield ``(workbook, sheet_index, sheet_name, is_active, row_no, col_no, value)`` for one file."""
    book = zipfile.ZipFile(io.BytesIO(content))
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): _resolve("xl", r.get("Target")) for r in rels.iter(f"{_PKG_REL}Relationship")}
    kinds = {r.get("Type", "").rsplit("/", 1)[-1]: _resolve("xl", r.get("Target"))
             for r in rels.iter(f"{_PKG_REL}Relationship")}
    strings = _shared_strings(book, kinds.get("sharedStrings"))
    view = workbook.find(f"{_MAIN}bookViews/{_MAIN}workbookView")
    active = int(view.get("activeTab", "0")) if view is not None else 0
    sheets = workbook.findall(f"{_MAIN}sheets/{_MAIN}sheet")
    for index, sheet in enumerate(sheets):
        sheet_name = sheet.get("name")
        target = targets.get(sheet.get(f"{_REL}id"))
        if target is None or target not in book.namelist():
            continue
        row_no = 0
        shared: dict[str | None, tuple[str, int, int]] = {}
        for _, element in ET.iterparse(book.open(target), events=("end",)):
            if element.tag != f"{_MAIN}row":
                continue
            row_no = int(element.get("r", row_no + 1))
            col_no = 0
            for cell in element.iter(f"{_MAIN}c"):
                ref = _CELL_REF.match(cell.get("r", ""))
                col_no = column_number(ref.group(1)) if ref else col_no + 1
                kind = cell.get("t", "n")
                formula = cell.find(f"{_MAIN}f")
                if formula is not None:
                    value = _formula(formula, row_no, col_no, shared)
                elif kind == "inlineStr":
                    inline = cell.find(f"{_MAIN}is")
                    if inline is None:
                        continue
                    value = _text_of(inline)
                else:
                    raw = cell.findtext(f"{_MAIN}v")
                    if raw is None:
                        continue
                    if kind == "s":
                        value = strings[int(raw)]
                    elif kind == "b":
                        value = "True" if raw.strip() == "1" else ("False" if col_no == 1 else None)
                    elif kind == "n":
                        value = _number_text(raw) if col_no == 1 or not _is_zero(raw) else None
                    else:  # dates and errors are kept as stored
                        value = raw
                yield (name, index, sheet_name, index == active, row_no, col_no, value)
            element.clear()


def _decode_batches(root: str):
    prefix = root.rstrip("/") + "/"

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["workbook", "sheet_index", "sheet_name", "is_active", "row_no", "col_no", "value"]
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                name = path.split(prefix, 1)[1] if prefix in path else path.rsplit("/", 1)[-1]
                rows: list[tuple] = []
                for row in decode_workbook(name, content):
                    rows.append(row)
                    if len(rows) >= _ROWS_PER_CHUNK:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=columns)

    return decode


def read_workbook_cells(spark: SparkSession, root: str, glob: str = "*.xlsx") -> DataFrame:
    """Every stored cell of every workbook file under ``root`` (searched recursively).

    ``workbook`` is the file's path relative to ``root``. Files are not split: one task decodes one
    file, and a partition holds as many files as ``spark.sql.files.maxPartitionBytes`` allows.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
        .select(F.regexp_replace("path", "^file:", "").alias("path"), "content")
    )
    root_path = root[len("file:"):] if root.startswith("file:") else root
    return files.mapInPandas(_decode_batches(root_path), CELLS_SCHEMA)
