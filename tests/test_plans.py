"""Plan shape: no Cartesian products or row-at-a-time Python, filters reaching the scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from feedsmith import jobs

CATALOG_JOBS = [
    "current_assets", "current_texts", "localized_titles", "genre_memberships", "episode_series_view",
    "movie_preview_tracks", "ads_by_language", "content_index", "showcase_feed", "listen_feed", "watch_feed",
    "video_union", "first_watch_movie", "watch_synopsis_feed", "synopsis_all_movies", "feeds_all_languages",
    "genre_feed_sizes", "related_link_targets", "related_per_object", "watch_related_feed", "feed_item_xml",
    "dangling_references", "orphan_episodes", "id_collision_report", "untranslated_assets",
    "translation_coverage", "series_episode_counts", "export_duplicate_audit", "watch_feed_changes",
    "listen_feed_changes",
]
WORKBOOK_JOBS = [
    "translation_entries", "translation_memory", "nested_translations", "discovered_languages",
    "translation_grid", "missing_translations", "translation_conflicts", "translation_reuse",
    "workbook_language_coverage", "active_sheet_rows", "sheet_language_columns", "unknown_locale_headers",
    "locale_bundle_messages", "render_ts_messages",
]
PAGE_JOBS = [
    "extract_listing_rows", "format_listing_lines", "head_per_snapshot", "search_listings", "listing_numbers",
    "screen_zone_prices", "snapshot_selection", "latest_snapshot_per_search", "search_term_counts",
    "zone_price_quantiles", "approx_sellers_per_zone",
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", CATALOG_JOBS + WORKBOOK_JOBS + PAGE_JOBS)
def test_no_cartesian_product_or_row_udf(spark, tables_tiny, name):
    plan = plan_of(getattr(jobs, name)(spark, tables_tiny))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan
    if name not in PAGE_JOBS:
        assert "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_language_and_kind_filters_reach_the_scans(spark, tables_tiny):
    # the feed's rows before numbering: the part of the job that reads the exports
    from feedsmith.plans import catalog

    _, assets, texts = jobs._catalog(spark, tables_tiny, 25)
    plan = plan_of(catalog.showcase_rows(assets, texts, 25))
    pushed = re.findall(r"PushedFilters: \[(.*)\]", plan)
    assert any("EqualTo(language_id,25)" in p and "EqualTo(asset_kind,showcase)" in p for p in pushed)
    assert any("EqualTo(asset_kind,showcase)" in p for p in pushed if "language_id" not in p)


def test_page_filters_run_before_parsing(spark, tables_tiny):
    plan = plan_of(jobs.search_listings(spark, tables_tiny, search_text="Iron Ore", zone="13"))
    pushed = re.findall(r"PushedFilters: \[(.*)\]", plan)
    assert any("EqualTo(zone,13)" in p and "EqualTo(search_text,Iron Ore)" in p for p in pushed)


def test_scans_read_only_needed_columns(spark, tables_tiny):
    plan = plan_of(jobs.translation_entries(spark, tables_tiny))
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert schemas and all("sheet_name" not in s and "is_active" not in s for s in schemas)


def test_as_of_filter_reaches_the_scans(spark, tables_tiny):
    from feedsmith.plans import catalog
    from feedsmith.plans.history import as_of

    t = jobs.Tables(spark, tables_tiny)
    since = "2026-05-01 00:00:00"
    assets = catalog.current_assets(as_of(t.media_asset, since))
    texts = catalog.current_texts(as_of(t.asset_text, since))
    plan = plan_of(catalog.watch_candidates(assets, texts, t.asset_genre, t.genre, 25))
    pushed = re.findall(r"PushedFilters: \[(.*)\]", plan)
    assert any("LessThanOrEqual(modified_at" in p for p in pushed)
