"""Price histories and zone margins, against plain Python on the given pages and on small made-up ones."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedsmith import jobs
from feedsmith.plans import prices
from feedsmith.plans.listings import extract_listing_rows, listing_numbers
from feedsmith.sources.html_listings import PAGES_AT_ONCE
from feedsmith.sources.tables import read_table


def plain_offers(spark, snapshots) -> list[tuple]:
    rows = extract_listing_rows(snapshots)
    numbers = {(r.snapshot_id, r.row_no): r for r in listing_numbers(rows).collect()}
    pages = {r.snapshot_id: r for r in snapshots.drop("html").collect()}
    out = []
    for r in rows.collect():
        n = numbers[r.snapshot_id, r.row_no]
        item = r.cells[1].strip(" ").lower() if len(r.cells) > 1 else ""
        if item and n.quantity and n.quantity > 0 and n.price is not None and n.price >= 0:
            page = pages[r.snapshot_id]
            out.append((page.zone, item, page.captured_at, r.snapshot_id, r.cells[0], n.price / n.quantity, r.row_no))
    return out


def expected_history(offers: list[tuple]) -> set[tuple]:
    days: dict = defaultdict(lambda: (set(), []))
    for zone, item, at, _, listing, price, _ in offers:
        days[zone, item, at.date()][0].add(listing)
        days[zone, item, at.date()][1].append(price)
    out, before = set(), {}
    for (zone, item, day), (listings, found) in sorted(days.items(), key=lambda d: d[0]):
        out.add((zone, item, day, len(listings), min(found), *before.get((zone, item), (None, None))))
        before[zone, item] = day, min(found)
    return out


def expected_margins(offers: list[tuple]) -> set[tuple]:
    latest: dict = {}
    for zone, item, at, page, _, price, _ in offers:
        key = (-at.timestamp(), page, price)
        latest[item, zone] = min(latest.get((item, zone), key), key)
    zones = defaultdict(list)
    for (item, zone), (_, _, price) in latest.items():
        zones[item].append((price, zone))
    out = set()
    for item, found in zones.items():
        if len(found) > 1:
            buy, sell = min(found), min(found, key=lambda f: (-f[0], f[1]))
            out.add((item, buy[1], buy[0], sell[1], sell[0], sell[0] - buy[0], len(found)))
    return out


def expected_bargains(offers: list[tuple], days: int = 30, share: float = 0.5) -> set[tuple]:
    by_item = defaultdict(list)
    for _, item, at, _, _, price, _ in offers:
        by_item[item].append((at.date(), price))
    usual, out = {}, set()
    for zone, item, at, page, _, price, row in offers:
        day = at.date()
        if (item, day) not in usual:
            before = sorted(p for d, p in by_item[item] if day - dt.timedelta(days) <= d < day)
            usual[item, day] = (before[(len(before) - 1) // 2], len(before)) if before else (0, 0)
        if price < share * usual[item, day][0]:
            out.add((page, row, zone, item, day, price, *usual[item, day]))
    return out


@pytest.mark.parametrize("tables", ["tables_small", "tables_odd"])
def test_given_pages(spark, tables, request):
    path = request.getfixturevalue(tables)
    offers = plain_offers(spark, read_table(spark, path, "market_snapshot"))
    history, margins = jobs.item_price_history(spark, path).collect(), jobs.cross_zone_margins(spark, path).collect()
    assert set(map(tuple, history)) == expected_history(offers) and len(history) == len(expected_history(offers))
    assert set(map(tuple, margins)) == expected_margins(offers) and len(margins) == len(expected_margins(offers))
    bargains = jobs.bargain_listings(spark, path).collect()
    assert set(map(tuple, bargains)) == expected_bargains(offers) and len(bargains) == len(expected_bargains(offers))


def page(number: str, zone: str, day: int, *rows: tuple) -> tuple:
    body = "".join(f"<tr><td>{i}</td><td>{item}</td><td>s</td><td>{zone}</td><td>{n}</td><td>{p}</td></tr>" for i, item, n, p in rows)
    return number, zone, dt.datetime(2026, 3, day, 23, 59), f'<table><tbody id="marketResults">{body}</tbody></table>'


def test_gaps_ties_and_rows_that_are_no_offers(spark):
    """Made-up pages: copies of a listing, a page without an offer for the item, equal prices."""
    pages = [
        page("a", "4", 1, ("1", " Sword ", 2, 10), ("2", "sword", 1, 7), ("3", "", 1, 1), ("4", "sword", 0, 5)),
        page("b", "4", 1, ("1", "SWORD", 2, 10)),
        page("c", "4", 9, ("9", "sword", 4, "1,000"), ("8", "shield", 1, 3)),
        page("d", "10", 5, ("5", "sword", 1, 250), ("6", "sword", 1, "n/a")),
        page("e", "10", 6, ("7", "shield", 1, 3)),
    ]
    snapshots = spark.createDataFrame(pages, "snapshot_id string, zone string, captured_at timestamp_ntz, html string")
    first, fifth, ninth = (dt.date(2026, 3, d) for d in (1, 5, 9))
    assert sorted(map(tuple, prices.item_price_history(snapshots).where("item = 'sword'").collect()), key=str) == sorted([
        ("4", "sword", first, 2, 5.0, None, None), ("4", "sword", ninth, 1, 250.0, first, 5.0),
        ("10", "sword", fifth, 1, 250.0, None, None),
    ], key=str)
    assert sorted(map(tuple, prices.cross_zone_margins(snapshots).collect())) == [
        ("shield", "10", 3.0, "10", 3.0, 0.0, 2), ("sword", "10", 250.0, "10", 250.0, 0.0, 2),
    ]


def test_bargains_look_back_a_month_in_all_zones(spark, tmp_path):
    """Made-up pages: prices of the same day and of 31 days before do not count, exactly half is no bargain."""
    pages = [
        page("a", "4", 1, ("1", "sword", 1, 1000)),
        page("b", "4", 2, ("1", "sword", 1, 10), ("1", "sword", 1, 10)),
        page("c", "10", 3, ("2", "Sword", 1, 30), ("3", "sword", 1, 40)),
        page("d", "4", 31, ("4", "sword", 1, 5), ("5", "sword", 2, 9)),
    ]
    pages.append(("e", "4", dt.datetime(2026, 4, 1), page("", "4", 1, ("6", "sword", 1, 4), ("7", "shield", 1, 0))[3]))
    snapshots = spark.createDataFrame(pages, "snapshot_id string, zone string, captured_at timestamp_ntz, html string")
    found = sorted(map(tuple, prices.bargain_listings(snapshots, str(tmp_path / "work")).collect()))
    second, third, last, april = dt.date(2026, 3, 2), dt.date(2026, 3, 3), dt.date(2026, 3, 31), dt.date(2026, 4, 1)
    assert found == [
        ("b", 1, "4", "sword", second, 10.0, 1000.0, 1), ("b", 2, "4", "sword", second, 10.0, 1000.0, 1),
        ("d", 1, "4", "sword", last, 5.0, 30.0, 5), ("d", 2, "4", "sword", last, 4.5, 30.0, 5),
        ("e", 1, "4", "sword", april, 4.0, 10.0, 6),
    ]
    assert third not in {row[4] for row in found}


def test_every_page_keeps_its_own_offers_when_many_are_parsed_together(spark):
    """The pages are made up for this test."""
    def page(i: int) -> str:
        cells = "".join(f"<td>{c}</td>" for c in (i, "Ore", "x", "y", 1, i))
        return f'<tbody id="marketResults"><tr>{cells}</tr></tbody>'

    n = 2 * PAGES_AT_ONCE + 1
    pages = spark.createDataFrame(
        [(str(i), "1", dt.datetime(2026, 1, 1), page(i)) for i in range(n)],
        "snapshot_id string, zone string, captured_at timestamp, html string",
    ).coalesce(1)
    found = prices.offers(pages).select("snapshot_id", "unit_price").collect()
    assert sorted((int(r.snapshot_id), r.unit_price) for r in found) == [(i, float(i)) for i in range(n)]


def made_by(plan, kind: str) -> int:
    """Rows that the nodes of one kind made in a plan that has run."""
    own = plan.metrics().apply("numOutputRows").value() if plan.nodeName().startswith(kind) else 0
    return own + sum(made_by(plan.children().apply(i), kind) for i in range(plan.children().size()))


@pytest.mark.parametrize("days", [1, 7, 30])
def test_usual_prices_are_medians_of_the_days_before(spark, days):
    """Made-up offers around 1970, with repeated prices, gaps and an item that most offers are for."""
    rng = random.Random(days)
    start = dt.date(1969, 11, 20)
    rows = [(rng.choice(["ore"] * 8 + ["axe", "bow"]), start + dt.timedelta(rng.choice([0, 3, *range(20, 90)])), rng.randint(0, 9) / 4)
            for _ in range(600)] + [(None, start, 1.0), ("ore", None, 1.0), ("rare", start, 2.0)]
    expected = set()
    for item, day in {(i, d) for i, d, _ in rows if i and d}:
        before = sorted(p for i, d, p in rows if i == item and d and day - dt.timedelta(days) <= d < day)
        if before:
            expected.add((item, day, len(before), before[(len(before) - 1) // 2]))
    found = prices.usual_prices(spark.createDataFrame(rows, "item string, day date, unit_price double"), days)
    found = found.select("item", "day", "history", "usual_price").collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)


def test_prices_are_not_copied_for_every_day_that_looks_back_on_them(spark):
    offers = spark.range(60).select(
        F.lit("ore").alias("item"), F.date_add(F.lit(dt.date(2026, 1, 1)), F.col("id").cast("int")).alias("day"),
        F.col("id").cast("double").alias("unit_price"),
    )
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        usual = prices.usual_prices(offers).select("item", "day", "usual_price")
        assert len(usual.collect()) == 59
        # At most four spans look back on a price, and the days of the spans come out once.
        assert made_by(usual._jdf.queryExecution().executedPlan(), "Generate") <= 60 * 4 + 100
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
