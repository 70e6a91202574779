"""Hand-worked cases on tiny catalogs, sheets and pages built here (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F
from feedsmith.plans import catalog
from feedsmith.sources.tables import CATALOG_SCHEMAS

T0 = dt.datetime(2026, 1, 1)


def asset(kind, asset_id, series_id=None, episode_number=None, order=None, cell=None, category=None,
          showcase_type=None, poster="p", when=T0):
    return (kind, asset_id, None, series_id, episode_number, order, cell, category, showcase_type,
            poster, poster, poster, when)


def text(kind, asset_id, title, language=25, description=None, when=T0):
    return (kind, asset_id, language, title, description, None, when)


def frames(spark, assets, texts, tags=(), genres=()):
    def df(name, rows):
        return spark.createDataFrame(list(rows), CATALOG_SCHEMAS[name])

    current = catalog.current_assets(df("media_asset", assets))
    current_text = catalog.current_texts(df("asset_text", texts))
    return current, current_text, df("asset_genre", tags), df("genre", genres)


def test_showcase_rules_and_title_ties(spark):
    assets = [
        asset("showcase", 1, order=1, category="watch", showcase_type="home"),
        asset("showcase", 2, order=2, category="ad", showcase_type="home"),
        asset("showcase", 3, order=3, category="application", showcase_type="home"),
        asset("showcase", 4, order=4, category=None, showcase_type="home"),
        asset("showcase", 5, order=5, category="watch", showcase_type="Home"),
    ]
    texts = [text("showcase", i, f"t{i}") for i in range(2, 6)]
    texts += [text("showcase", 1, "b"), text("showcase", 1, "a")]
    a, t, _, _ = frames(spark, assets, texts)
    rows = catalog.showcase_feed(a, t).collect()
    assert [(r["showcase_id"], r["title"], r["position"]) for r in rows] == [(1, "a", 1)]


def test_listen_item_in_two_genres_and_genre_missing_in_language(spark):
    assets = [asset("aod", 1, order=1), asset("aod", 2, order=2)]
    texts = [text("aod", 1, "song"), text("aod", 2, "other")]
    tags = [("aod", 1, 10), ("aod", 1, 11), ("aod", 2, 12)]
    genres = [(10, 25, 1, "listen", "A"), (11, 25, 2, "listen", "B"), (12, 24, 1, "listen", "C")]
    a, t, g, genre = frames(spark, assets, texts, tags, genres)
    rows = catalog.listen_feed(a, t, g, genre).orderBy("position").collect()
    assert [(r["genre_id"], r["aod_id"], r["title"]) for r in rows] == [(10, 1, "song"), (11, 1, "song")]


def _watch(spark, assets, texts, tags, genres=((1, 25, 1, "watch", "W"),)):
    a, t, g, genre = frames(spark, assets, texts, tags, genres)
    return catalog.watch_feed(a, t, g, genre).orderBy("position").collect()


def test_episodes_of_a_series_form_one_group(spark):
    assets = [asset("tv_series", 9, order=5, poster="s"), asset("tv_episode", 1, 9, 1), asset("tv_episode", 2, 9, 2)]
    texts = [text("tv_series", 9, "Series"), text("tv_episode", 1, "e1"), text("tv_episode", 2, "e2")]
    rows = _watch(spark, assets, texts, [("tv_episode", 1, 1), ("tv_episode", 2, 1)])
    got = [(r["content_id"], r["series_id"], r["title"], r["poster_small"]) for r in rows]
    assert got == [("0", "9", "Series", "s")]


def test_series_text_without_series_row_is_ignored(spark):
    assets = [asset("tv_episode", 1, 8, 3, poster="e")]
    texts = [text("tv_series", 8, "Series"), text("tv_episode", 1, "episode")]
    rows = _watch(spark, assets, texts, [("tv_episode", 1, 1)])
    assert [(r["title"], r["poster_small"]) for r in rows] == [("episode", "e")]


def test_empty_series_title_does_not_fall_back(spark):
    assets = [asset("tv_series", 9, order=1, poster=None), asset("tv_episode", 1, 9, 1, poster="e")]
    texts = [text("tv_series", 9, ""), text("tv_episode", 1, "episode")]
    rows = _watch(spark, assets, texts, [("tv_episode", 1, 1)])
    assert [(r["title"], r["poster_small"]) for r in rows] == [("", "e")]


def test_movie_and_series_with_one_id_share_a_group(spark):
    assets = [asset("vod", 7, order=1, poster="m"), asset("tv_series", 7, order=2), asset("tv_episode", 3, 7, 1)]
    texts = [text("vod", 7, "movie"), text("tv_series", 7, "series"), text("tv_episode", 3, "ep")]
    rows = _watch(spark, assets, texts, [("vod", 7, 1), ("tv_episode", 3, 1)])
    assert [(r["group_key"], r["content_type"], r["title"]) for r in rows] == [("7", "movie", "movie")]


def test_episodes_without_series_id_collapse(spark):
    assets = [asset("tv_episode", 1, None, 1), asset("tv_episode", 2, None, 2)]
    texts = [text("tv_episode", 1, "a"), text("tv_episode", 2, "b")]
    rows = _watch(spark, assets, texts, [("tv_episode", 1, 1), ("tv_episode", 2, 1)])
    assert [(r["content_id"], r["series_id"], r["group_key"]) for r in rows] == [("0", None, None)]


def test_null_orders_come_first(spark):
    assets = [asset("vod", 1, order=2), asset("vod", 2, order=None), asset("vod", 3, order=1)]
    texts = [text("vod", i, f"m{i}") for i in (1, 2, 3)]
    rows = _watch(spark, assets, texts, [("vod", i, 1) for i in (1, 2, 3)])
    assert [r["content_id"] for r in rows] == ["2", "3", "1"]


def test_no_movie_gives_an_empty_synopsis(spark):
    assets = [asset("tv_series", 9, order=1), asset("tv_episode", 1, 9, 1)]
    texts = [text("tv_series", 9, "S"), text("tv_episode", 1, "e")]
    a, t, g, genre = frames(spark, assets, texts, [("tv_episode", 1, 1)], [(1, 25, 1, "watch", "W")])
    assert catalog.watch_synopsis_feed(a, t, g, genre).count() == 0


CELLS = (
    "workbook string, sheet_index long, sheet_name string, is_active boolean, row_no long, col_no long, "
    "value string"
)


def sheet(spark, cells):
    """(sheet, row, column, value) cells of workbook ``w``; sheet 0 is active."""
    return spark.createDataFrame([("w", s, f"S{s}", s == 0, r, c, v) for s, r, c, v in cells], CELLS)


def test_later_sheets_win_and_blanks_never_erase(spark):
    from feedsmith.plans import localization

    cells = []
    for s, value in enumerate(["Oui", "Si", ""]):
        cells += [(s, 1, 1, "ID"), (s, 1, 2, "English"), (s, 1, 3, "French"), (s, 2, 2, "Yes"), (s, 2, 3, value)]
    cells += [(0, 3, 2, "No"), (0, 3, 3, "")]
    memory = localization.translation_memory(localization.translation_entries(sheet(spark, cells)))
    assert [(r["source"], r["translation"]) for r in memory.collect()] == [("Yes", "Si")]
    entries = localization.translation_entries(sheet(spark, cells))
    grid = localization.translation_grid(memory, localization.discovered_languages(entries, memory))
    assert "No" not in {r["source"] for r in localization.missing_translations(grid).collect()}


def test_languages_come_from_the_first_text(spark):
    from feedsmith.plans import localization

    cells = [(0, 1, 2, "English"), (0, 1, 3, "French"), (0, 1, 4, "Russian"),
             (0, 2, 2, "Yes"), (0, 2, 3, "Oui"), (0, 3, 2, "No"), (0, 3, 3, "Non"), (0, 3, 4, "Net")]
    entries = localization.translation_entries(sheet(spark, cells))
    memory = localization.translation_memory(entries)
    first = localization.discovered_languages(entries, memory)
    every = localization.discovered_languages(entries, memory, mode="all")
    assert sorted(r["language"] for r in first.collect()) == ["French"]
    assert localization.missing_translations(localization.translation_grid(memory, first)).count() == 0
    gaps = localization.missing_translations(localization.translation_grid(memory, every)).collect()
    assert [(r["source"], r["language"]) for r in gaps] == [("Yes", "Russian")]


def test_a_later_blank_column_replaces_an_earlier_one(spark):
    from feedsmith.plans import localization

    cells = [(0, 1, 1, "ID"), (0, 1, 2, "English"), (0, 1, 3, "French"), (0, 1, 4, "French"),
             (0, 2, 1, "m1"), (0, 2, 2, "Yes"), (0, 2, 3, "Oui"), (0, 2, 4, "")]
    locales = spark.createDataFrame([("English", "en_US"), ("French", "fr_FR")], "language string, locale string")
    messages = localization.locale_bundle_messages(sheet(spark, cells), locales).collect()
    assert [(r["locale"], r["message_id"], r["translation"]) for r in messages] == [("en_US", "m1", "Yes")]
    built = localization.build_locale_bundles(sheet(spark, cells), locales)
    bundles = {r["locale"]: r["messages"] for r in built.collect()}
    assert bundles == {"en_US": 1, "fr_FR": 0}


def test_page_rows_heads_and_price_screen(spark):
    from feedsmith.plans import listings
    from feedsmith.sources.html_listings import parse_listing_rows

    assert parse_listing_rows(
        '<tbody id="marketResults"><tr><th>h</th></tr><tr><td> a<b>&amp;</b></td></tr></tbody>'
    ) == [[], [" a&"]]
    rows = "".join(f"<tr><td>{i}</td></tr>" for i in range(5))
    pages = spark.createDataFrame([("p", f'<table><tbody id="marketResults">{rows}</tbody></table>')],
                                  "snapshot_id string, html string")
    parsed = listings.extract_listing_rows(pages)
    assert [listings.head_rows(parsed, n).count() for n in (20, 2, 0, -1)] == [5, 2, 0, 4]
    prices = ["999", "1,000", "1,001", "n/a"]
    body = "".join(f"<tr><td>1</td><td>x</td><td>s</td><td>4</td><td>1000</td><td>{p}</td></tr>" for p in prices)
    body += "<tr><td>9</td><td>x</td><td>1,000</td></tr>"
    page = f'<table><tbody id="marketResults">{body}</tbody></table>'
    snapshots = spark.createDataFrame(
        [("p", "4", "23", None, T0, page)],
        "snapshot_id string, zone string, category string, search_text string, captured_at timestamp_ntz, html string",
    )
    zones = spark.createDataFrame([("4", "Copper", 1)], "zone string, zone_name string, zone_order long")
    passed = listings.screen_zone_prices(snapshots, zones).orderBy("row_no").collect()
    assert [(r["row_no"], r["price"]) for r in passed] == [(1, 999), (2, 1000)]


def test_episodes_without_a_series_are_spread_over_the_tasks(spark):
    assets = [asset("tv_episode", i, series_id=(0, None, 7)[i % 3]) for i in range(1, 121)]  # there is no series 7
    a, t, _, _ = frames(spark, assets, [text("tv_episode", i, f"t{i}") for i in range(1, 121)])
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = catalog.episode_series_view(a, t).select("episode_id", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(r["episode_id"] for r in rows) == list(range(1, 121))
    tasks = [r["task"] for r in rows]
    assert max(tasks.count(task) for task in set(tasks)) < 60


def test_synopsis_of_movie_zero_takes_in_the_episodes_of_series(spark):
    assets = [asset("vod", 0, order=1), asset("vod", 5, order=2), asset("tv_series", 7), asset("tv_series", 8)]
    assets += [asset("tv_episode", i, series_id=7 + i % 2, episode_number=i) for i in range(10, 20)]
    texts = [text(a[0], a[1], f"{a[0]} {a[1]}") for a in assets]
    tags = [(a[0], a[1], 1) for a in assets if a[0] != "tv_series"]
    a, t, g, genre = frames(spark, assets, texts, tags, [(1, 25, 1, "watch", "W")])
    rows = catalog.synopsis_all_movies(a, t, g, genre).collect()
    assert sorted((r["movie_id"], r["content_id"], r["series_id"], r["title"]) for r in rows) == [
        (0, "0", "0", "vod 0"), (0, "0", "7", "tv_series 7"), (0, "0", "8", "tv_series 8"), (5, "5", "0", "vod 5"),
    ]


def test_episodes_of_series_are_dealt_out_before_movies_look_for_them(spark):
    a, t, g, genre = frames(spark, [asset("vod", 1)], [text("vod", 1, "m")], [("vod", 1, 1)], [(1, 25, 1, "watch", "W")])
    plan = catalog.synopsis_all_movies(a, t, g, genre)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join Inner, .*share#\d+ = share#\d+", plan)


def test_episodes_of_a_large_series_are_looked_up_in_shares(spark):
    assets = [asset("tv_series", 9, order=5, poster="s"), asset("tv_series", 8, order=6, poster="t")]
    assets += [asset("tv_episode", i, 8 if i == 1 else 9, i, poster="e") for i in range(1, 12)]
    texts = [text("tv_series", 9, "Series")] + [text("tv_episode", i, f"e{i}") for i in range(1, 12)]
    a, t, *_ = frames(spark, assets, texts, [], [])
    rows = catalog.episode_series_view(a, t, together=3).select("episode_id", "poster_small", "title").collect()
    assert sorted(map(tuple, rows)) == [(1, "t", "e1")] + [(i, "s", "Series") for i in range(2, 12)]
    assert [(r["large_id"], r["shares"]) for r in catalog._series_shares(a, (), 3).collect()] == [(9, 4)]
