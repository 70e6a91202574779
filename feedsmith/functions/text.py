"""Small text predicates and parsers as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: optional surrounding white space, an optional sign, ASCII digits.
WHOLE_NUMBER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"

# Separator between the cells of one listing line.
CELL_SEPARATOR = " | "


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """NULL or the empty string; ``' '`` and ``'0'`` are text, not blank."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def non_blank(c: str | Column) -> Column:
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def parse_whole_number(c: str | Column, drop_commas: bool = False) -> Column:
    """Text to bigint when it is a whole number, else NULL (decimals, ``n/a``, overflow, NULL)."""
    c = _col(c)
    if drop_commas:
        c = F.replace(c, F.lit(","), F.lit(""))
    stripped = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), stripped.try_cast("bigint"))

def join_cells(cells: str | Column, sep: str = CELL_SEPARATOR) -> Column:
    """Cell texts joined into one report line; an empty list gives ''."""
    return F.array_join(_col(cells), sep)
