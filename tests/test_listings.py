"""Listing jobs against plain-Python versions of the same rules, and page parsing on built pages."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pandas as pd
import pytest

from feedsmith import jobs
from feedsmith.sources.html_listings import PAGES_AT_ONCE, listing_rows_udf, parse_listing_rows

from result_rows import assert_same_rows, norm_value, sort_key, spark_rows

WHOLE = re.compile(r"^[ \t\n\x0b\f\r]*[+-]?[0-9]+[ \t\n\x0b\f\r]*$")


def whole_number(text):
    if text is None or not WHOLE.match(text):
        return None
    value = int(text.strip(" \t\n\x0b\f\r"))
    return value if -(2**63) <= value < 2**63 else None


def spark_rows_like(rows):
    """Plain Python rows normalised and sorted like collected Spark rows."""
    return sorted((tuple(norm_value(v) for v in r) for r in rows), key=sort_key)


# A made-up result page with the oddities stored pages have.
ODD_PAGE = """<html><head><script>var x = "<tbody id='marketResults'><tr><td>fake</td></tr>";</script></head>
<body>
<table><tbody id="decoy"><tr><td>decoy 1</td><td>2</td></tr></tbody></table>
<table id="results"><thead><tr><th>Id</th><th>Item</th></tr></thead>
<tbody id="marketResults">
<tr><th>Listing</th><th>Item</th></tr>
<tr><td>101</td><td><a href="#">Iron &amp; <b>Ore</b></a></td><td>Sel&#39;ler</td><td>13</td><td>1,200</td><td> 1,150 </td></tr>
<tr><td>102<td>Wood<td>x<td>4<td>5<td>n/a
<tr><td>103</td><td>  spaced  </td><td>&lt;tag&gt;</td></tr>
<tr></tr>
<tr><td>104</td><script>document.write("<td>no</td>")</script><td>7</td></tr>
</tbody></table>
<table><tbody id="marketResults"><tr><td>second body</td></tr></tbody></table>
</body></html>"""


def test_odd_page_rows():
    assert parse_listing_rows(ODD_PAGE) == [
        [],
        ["101", "Iron & Ore", "Sel'ler", "13", "1,200", " 1,150 "],
        ["102", "Wood", "x", "4", "5", "n/a\n"],
        ["103", "  spaced  ", "<tag>"],
        [],
        ["104", "7"],
    ]


def test_parsed_rows_are_handed_back_in_small_batches():
    pages = pd.Series([f'<tbody id="marketResults"><tr><td>{i}</td></tr></tbody>' for i in range(2 * PAGES_AT_ONCE + 1)])
    batches = list(listing_rows_udf().func(iter([pages])))
    assert [len(b) for b in batches] == [PAGES_AT_ONCE, PAGES_AT_ONCE, 1]
    assert [rows for b in batches for rows in b] == [[[str(i)]] for i in range(len(pages))]


def test_pages_without_results():
    assert parse_listing_rows("<html><body><p>No results</p></body></html>") is None
    assert parse_listing_rows('<table><tbody id="marketResults"></tbody></table>') == []
    assert parse_listing_rows(None) is None


def test_built_pages_parse_back(spark):
    # made-up listings, escaped the way a page would carry them
    rows = [
        ["1", "Ore & Gem", "<seller>", "13", "10", "9"],
        ["2", "", "quote \" and ' apostrophe", "4", "1", "1,000"],
        ["3", "ünïcödé 漢字", "x"],
    ]

    def escape(text):
        return text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace('"', "&quot;")

    body = "".join("<tr>" + "".join(f"<td>{escape(c)}</td>" for c in row) + "</tr>" for row in rows)
    page = f'<table><tbody id="marketResults">{body}</tbody></table>'
    assert parse_listing_rows(page) == rows


@pytest.fixture(scope="module")
def parsed(spark, tables_small):
    pages = {r["snapshot_id"]: r for r in jobs.read_table(spark, tables_small, "market_snapshot").collect()}
    rows = {sid: parse_listing_rows(p["html"]) or [] for sid, p in pages.items()}
    return pages, rows


def test_extract_rows_number_every_row(spark, tables_small, parsed):
    _, rows = parsed
    expected = [(sid, i + 1, tuple(cells)) for sid, rs in rows.items() for i, cells in enumerate(rs)]
    assert_same_rows(spark_rows(jobs.extract_listing_rows(spark, tables_small)), sorted(expected), "extract")


@pytest.mark.parametrize("n", [20, 0, 3, -2])
def test_head_per_snapshot(spark, tables_small, parsed, n):
    _, rows = parsed
    expected = [
        (sid, i + 1, tuple(cells))
        for sid, rs in rows.items()
        for i, cells in enumerate(rs[:n] if n >= 0 else rs[: max(0, len(rs) + n)])
    ]
    got = jobs.head_per_snapshot(spark, tables_small, n)
    assert_same_rows(spark_rows(got), spark_rows_like(expected), f"head {n}")


def test_search_listings_for_each_item(spark, tables_small, parsed):
    pages, rows = parsed
    searches = sorted({(p["zone"], p["search_text"]) for p in pages.values() if p["search_text"] is not None})
    for zone, text in searches[:3]:
        expected = [
            (sid, i + 1, " | ".join(cells))
            for sid, p in pages.items() if p["zone"] == zone and p["search_text"] == text
            for i, cells in enumerate(rows[sid][:20])
        ]
        got = jobs.search_listings(spark, tables_small, search_text=text, zone=zone)
        assert_same_rows(spark_rows(got), spark_rows_like(expected), f"search {text!r}")


def test_listing_numbers(spark, tables_small, parsed):
    _, rows = parsed
    expected = [
        (sid, i + 1, whole_number(cells[4]) if len(cells) >= 5 else None,
         whole_number(cells[-1].replace(",", "")) if cells else None)
        for sid, rs in rows.items() for i, cells in enumerate(rs)
    ]
    assert_same_rows(spark_rows(jobs.listing_numbers(spark, tables_small)), spark_rows_like(expected), "numbers")


def test_screen_and_report(spark, tables_small, parsed, tmp_path):
    pages, rows = parsed
    zones = {r["zone"]: r for r in jobs.read_table(spark, tables_small, "trade_zone").collect()}
    passed = []
    for sid, p in pages.items():
        if p["zone"] not in ("4", "10", "11", "12", "13") or p["category"] != "23":
            continue
        for i, cells in enumerate(rows[sid]):
            quantity = whole_number(cells[4]) if len(cells) >= 5 else None
            price = whole_number(cells[-1].replace(",", "")) if cells else None
            if quantity is not None and price is not None and price <= quantity:
                z = zones[p["zone"]]
                passed.append((z["zone"], z["zone_name"], z["zone_order"], sid, i + 1, quantity, price,
                               " | ".join(cells), p["captured_at"]))
    got = jobs.screen_zone_prices(spark, tables_small)
    assert_same_rows(spark_rows(got), spark_rows_like([r[:8] for r in passed]), "screen")
    report = {r["zone"]: r for r in jobs.listing_report(spark, tables_small, out=str(tmp_path / "r")).collect()}
    for zone in ("4", "10", "11", "12", "13"):
        lines = sorted((r for r in passed if r[0] == zone), key=lambda r: (r[8], r[3], r[4]))
        text = f"finding credit prices for zone: {zones[zone]['zone_name']}\n----------------------\n"
        text += "".join(r[7] + "\n" for r in lines)
        assert report[zone]["text"] == text
        assert report[zone]["lines"] == len(lines)


def test_search_term_counts(spark, tables_small, parsed):
    pages, rows = parsed
    counts = defaultdict(lambda: [0, 0, 0])
    for sid, p in pages.items():
        if p["search_text"] is None:
            continue
        c = counts[(p["zone"], p["search_text"])]
        c[0] += 1
        c[1] += 0 if rows[sid] else 1
        c[2] += len(rows[sid])
    expected = [(z, t, *c) for (z, t), c in counts.items()]
    assert_same_rows(spark_rows(jobs.search_term_counts(spark, tables_small)), spark_rows_like(expected), "terms")


def test_price_quantiles_within_rank_error(spark, tables_small, parsed):
    pages, rows = parsed
    prices = defaultdict(list)
    for sid, p in pages.items():
        for cells in rows[sid]:
            price = whole_number(cells[-1].replace(",", "")) if cells else None
            if price is not None:
                prices[(p["zone"], p["category"])].append(price)
    got = {(r["zone"], r["category"]): r for r in jobs.zone_price_quantiles(spark, tables_small).collect()}
    assert set(got) == set(prices)
    for key, values in prices.items():
        values.sort()
        n = len(values)
        assert got[key]["rows"] == n
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            value = got[key][name]
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (key, name)
            target = q * n
            assert min(abs(r - target) for r in ranks) <= math.ceil(0.01 * n) + 1, (key, name)


def test_approx_sellers_close_to_exact(spark, tables_small, parsed):
    pages, rows = parsed
    sellers, counts = defaultdict(set), defaultdict(int)
    for sid, p in pages.items():
        for cells in rows[sid]:
            if len(cells) >= 3:
                sellers[p["zone"]].add(cells[2])
                counts[p["zone"]] += 1
    got = {r["zone"]: r for r in jobs.approx_sellers_per_zone(spark, tables_small).collect()}
    assert set(got) == set(sellers)
    for zone, names in sellers.items():
        assert got[zone]["rows"] == counts[zone]
        assert abs(got[zone]["sellers"] - len(names)) <= max(1, 0.05 * len(names))


def test_nested_translations_match_memory(spark, tables_small):
    memory = defaultdict(dict)
    for r in jobs.translation_memory(spark, tables_small).collect():
        memory[(r["workbook"], r["source"])][r["language"]] = r["translation"]
    got = {(r["workbook"], r["source"]): dict(r["translations"]) for r in jobs.nested_translations(spark, tables_small).collect()}
    assert got == dict(memory)


def test_extract_rows_on_odd_pages(spark, tables_odd):
    pages = jobs.read_table(spark, tables_odd, "market_snapshot").collect()
    expected = [
        (p["snapshot_id"], i + 1, tuple(cells))
        for p in pages for i, cells in enumerate(parse_listing_rows(p["html"]) or [])
    ]
    assert_same_rows(spark_rows(jobs.extract_listing_rows(spark, tables_odd)), spark_rows_like(expected), "odd")


def test_other_container_and_cell_tags(spark):
    from feedsmith.plans.listings import extract_listing_rows

    # made-up page: the wanted body has another id and its cells are header cells
    page = (
        '<table><tbody id="marketResults"><tr><td>not this</td></tr></tbody></table>'
        '<table><tbody id="summary"><tr><th>a</th><th>b &amp; c</th></tr><tr><th>d</th></tr></tbody></table>'
    )
    pages = spark.createDataFrame([("p1", page)], "snapshot_id string, html string")
    got = extract_listing_rows(pages, tbody_id="summary", cell_tag="th").select("row_no", "cells").collect()
    assert [(r["row_no"], r["cells"]) for r in got] == [(1, ["a", "b & c"]), (2, ["d"])]
