"""The catalog inventory, against plain Python over the given tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from feedsmith.plans import inventory
from feedsmith.plans.inventory import catalog_inventory
from feedsmith.sources.tables import CATALOG_SCHEMAS, Tables


@pytest.mark.parametrize("tables", ["tables_tiny", "tables_odd"])
def test_inventory_counts_what_belongs_to_each_object(spark, tables, request):
    t = Tables(spark, request.getfixturevalue(tables))
    shown = {r.language_id for r in t.gui_language.collect()}
    defined = {r.genre_id for r in t.genre.collect()}
    titles, texts, genres, tracks, links = {}, defaultdict(set), defaultdict(set), defaultdict(set), defaultdict(int)
    for r in t.current_texts.collect():
        key = r.asset_kind, r.asset_id
        if r.language_id == 25:
            titles[key] = r.title
        if r.language_id in shown:
            texts[key].add(r.language_id)
    for r in t.asset_genre.collect():
        if r.genre_id in defined:
            genres[r.asset_kind, r.asset_id].add(r.genre_id)
    for r in t.vod_track.collect():
        tracks["vod", r.vod_id].add(r.track_id)
    for r in t.object_relationship.collect():
        if r.object_series_id == 0:
            links["vod", r.object_content_id] += 1
        elif r.object_content_id == 0:
            links["tv_series", r.object_series_id] += 1
    expected = {
        (*key, titles.get(key), len(texts[key]), len(genres[key]), len(tracks[key]), links[key])
        for key in ((r.asset_kind, r.asset_id) for r in t.current_assets.collect())
    }
    found = catalog_inventory(t).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)


def test_texts_are_merged_in_more_tasks_the_more_there_are(spark, tables_tiny, monkeypatch):
    monkeypatch.setattr(inventory, "TEXT_BYTES", 1000)
    parts = 1 + os.path.getsize(os.path.join(tables_tiny, "asset_text.parquet")) // 1000
    plan = catalog_inventory(Tables(spark, tables_tiny))._jdf.queryExecution().optimizedPlan().toString()
    assert parts > 8 and "RepartitionByExpression [asset_kind" in plan and f", {parts}\n" in plan


def test_only_titles_of_the_listed_language_are_read(spark, tables_tiny):
    plan = catalog_inventory(Tables(spark, tables_tiny))._jdf.queryExecution().executedPlan().toString()
    texts = [line for line in plan.splitlines() if "FileScan" in line and "title" in line]
    assert texts and not any("description" in line or "artist_name" in line for line in texts)


def test_titles_of_equally_new_texts(spark, tmp_path):
    """Made-up texts: copies, missing titles and keys, and versions that differ in their descriptions only."""
    old, new = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    texts = [
        ("vod", 1, 25, "b", "a", None, new), ("vod", 1, 25, "a", "z", "z", new), ("vod", 1, 25, "0", None, None, old),
        ("vod", 2, 25, "a", "a", None, new), ("vod", 2, 25, None, "z", None, new), ("vod", 2, 7, "other", "a", None, new),
        ("vod", 3, 25, "same", "a", None, new), ("vod", 3, 25, "same", "b", None, new), ("vod", 3, 25, "same", "b", None, new),
        ("vod", 4, 7, "other", None, None, None), ("vod", None, 25, "lost", None, None, new), ("vod", 9, None, "lost", None, None, new),
    ]
    given = {
        "asset_text": texts, "gui_language": [(7, "French"), (25, "English")],
        "media_asset": [("vod", i, *[None] * 10, new) for i in (1, 2, 3, 4, 5)],
    }
    for name, schema in CATALOG_SCHEMAS.items():
        spark.createDataFrame(given.get(name, []), schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = catalog_inventory(Tables(spark, str(tmp_path))).orderBy("asset_id").collect()
    assert [(r.asset_id, r.title, r.texts) for r in found] == [(1, "a", 1), (2, None, 2), (3, "same", 1), (4, None, 1), (5, None, 0)]
