"""Feeds of several catalogs built in one job equal each catalog's feeds built alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedsmith import jobs
from feedsmith.plans import catalog
from feedsmith.sources.tables import read_table

from result_rows import spark_rows

CATALOG_TABLES = ["media_asset", "asset_text", "asset_genre", "genre", "gui_language", "object_relationship"]
SCOPE = ["catalog"]


@pytest.fixture(scope="module")
def two_catalogs(spark, tables_small, tables_odd):
    """Two catalogs whose ids overlap, tagged and stored together."""
    out = {}
    for name in CATALOG_TABLES:
        a = read_table(spark, tables_small, name).withColumn("catalog", F.lit("a"))
        b = read_table(spark, tables_odd, name).withColumn("catalog", F.lit("b"))
        out[name] = a.unionByName(b)
    return out


def _alone(df, name):
    return spark_rows(df.where(F.col("catalog") == name).drop("catalog"))


def test_scoped_watch_and_listen_feeds(spark, two_catalogs, tables_small, tables_odd):
    t = two_catalogs
    assets = catalog.current_assets(t["media_asset"], SCOPE)
    texts = catalog.current_texts(t["asset_text"], SCOPE)
    watch = catalog.watch_feed(assets, texts, t["asset_genre"], t["genre"], 25, SCOPE)
    listen = catalog.listen_feed(assets, texts, t["asset_genre"], t["genre"], 25, SCOPE)
    showcase = catalog.showcase_feed(assets, texts, 25, SCOPE)
    synopsis = catalog.watch_synopsis_feed(assets, texts, t["asset_genre"], t["genre"], 25, SCOPE)
    for name, path in (("a", tables_small), ("b", tables_odd)):
        assert _alone(watch, name) == spark_rows(jobs.watch_feed(spark, path))
        assert _alone(listen, name) == spark_rows(jobs.listen_feed(spark, path))
        assert _alone(showcase, name) == spark_rows(jobs.showcase_feed(spark, path))
        assert _alone(synopsis, name) == spark_rows(jobs.watch_synopsis_feed(spark, path))


def test_scoped_quality_reports(spark, two_catalogs, tables_small, tables_odd):
    from feedsmith.plans import quality

    t = two_catalogs
    assets = catalog.current_assets(t["media_asset"], SCOPE)
    texts = catalog.current_texts(t["asset_text"], SCOPE)
    reports = {
        "dangling_references": quality.dangling_references(
            assets, texts, t["asset_genre"], t["genre"], t["object_relationship"], SCOPE),
        "orphan_episodes": quality.orphan_episodes(assets, SCOPE),
        "id_collision_report": quality.id_collision_report(
            assets, texts.where(F.col("language_id") == 25), t["asset_genre"], t["genre"], 25, SCOPE),
        "untranslated_assets": quality.untranslated_assets(assets, texts, 25, SCOPE),
        "translation_coverage": quality.translation_coverage(assets, texts, t["gui_language"], SCOPE),
        "series_episode_counts": quality.series_episode_counts(assets, texts, SCOPE),
        "export_duplicate_audit": quality.export_duplicate_audit(
            t["media_asset"], t["asset_text"], t["asset_genre"], assets, texts, SCOPE),
    }
    for name, path in (("a", tables_small), ("b", tables_odd)):
        for report, df in reports.items():
            assert _alone(df, name) == spark_rows(getattr(jobs, report)(spark, path)), (report, name)
