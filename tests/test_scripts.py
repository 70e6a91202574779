"""Texts in an unusual script for their language, against the scripts of another Unicode library."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
import regex

from feedsmith import jobs
from feedsmith.plans.scripts import misfiled_texts
from feedsmith.sources.tables import Tables

SCRIPTS = ("arabic", "cyrillic", "devanagari", "greek", "han", "hangul", "hebrew", "hiragana", "katakana", "latin", "thai")
LETTERS = {s: regex.compile(rf"[\p{{L}}&&\p{{Script={s}}}]", regex.V1) for s in SCRIPTS}


def script(text: str | None) -> str | None:
    counts = {s: len(letter.findall(text or "")) for s, letter in LETTERS.items()}
    best = min(SCRIPTS, key=lambda s: (-counts[s], s))
    return best if counts[best] else None


def expected(rows) -> set[tuple]:
    found = [
        (r.asset_kind, r.asset_id, r.language_id, field, script(r[field]), r[field])
        for r in rows for field in ("title", "description") if script(r[field])
    ]
    usual = defaultdict(Counter)
    for row in found:
        usual[row[2]][row[4]] += 1
    return {row for row in found if 10 * usual[row[2]][row[4]] < usual[row[2]].total()}


@pytest.mark.parametrize("tables", ["tables_small", "tables_odd"])
def test_misfiled_texts_of_given_tables(spark, tables, request):
    path = request.getfixturevalue(tables)
    found = jobs.misfiled_texts(spark, path).collect()
    wanted = expected(Tables(spark, path).current_texts.collect())
    assert set(map(tuple, found)) == wanted and len(found) == len(wanted)


def test_ties_shared_letters_and_a_tenth(spark, tmp_path):
    """Made-up texts: exactly a tenth is usual, less is not; digits, marks and shared letters have no script."""
    texts = [("\u0434\u043e\u043c", None)] * 60 + [("abc", "12 %!")] * 7 + [("\u03b1\u03b2 1", "")]
    texts += [("\u0434a", "\u30fc"), (None, "\U00020000\U00020001 a \u0434")]
    rows = [("vod", i, 25, *t) for i, t in enumerate(texts)] + [("vod", 0, 26, "abc", "abc")]
    table = spark.createDataFrame(rows, "asset_kind string, asset_id long, language_id long, title string, description string")
    found = misfiled_texts(table, str(tmp_path / "work")).collect()
    assert {(r.asset_id, r.field, r.script) for r in found} == {(67, "title", "greek"), (69, "description", "han")}
    assert {tuple(r) for r in found} == expected(table.collect())
