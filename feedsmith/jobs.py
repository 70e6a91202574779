"""One entry point per query: ``job(spark, path, **parameters) -> DataFrame``.

``path`` is the folder holding the tables as ``<name>.parquet``. Each job reads what it needs and
returns a DataFrame; nothing is collected. Jobs that number rows or write outputs run those writes
when called and return a DataFrame over the stored result. Single-language jobs filter the text export on the
language before merging versions, so the predicate reaches the Parquet scan. Jobs that write take an
``out`` folder (default: a new folder under the session's checkpoint folder).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.plans import (
    catalog, drafts, export, history, inventory, listings, localization, prices, quality, reach, related,
    saved_versions, scripts,
)
from feedsmith.plans.catalog import DEFAULT_LANGUAGE
from feedsmith.session import fresh_subdir
from feedsmith.sources.sqlite import CATALOG_COLUMN, read_catalog_databases
from feedsmith.sources.tables import (
    ASSET_TEXT_COLUMNS, CATALOG_SCHEMAS, MEDIA_ASSET_COLUMNS, Tables, read_table, read_table_stream,
)
from feedsmith.sources.workbooks import read_workbook_cells
from feedsmith.streaming import changes
from feedsmith.streaming import listings as listing_streams


# The kinds that the watch feed and the synopsis are made of.
VIDEO_KINDS = ("vod", "tv_episode", "tv_series")


def _catalog(
    spark: SparkSession, path: str, language_id: int | None = None, stage: bool = False, kinds: Sequence[str] = (),
):
    """The tables, the current assets and the current texts (of one language and some kinds when given).

    With ``stage`` the current tables are merged once and stored in a new work folder, split by
    kind, for jobs whose plans read several kinds in several branches. Language and kind are part of the
    keys, so the exports are filtered before they are merged.
    """
    t = Tables(spark, path)
    if kinds:
        assets = catalog.current_assets(t.media_asset.where(F.col("asset_kind").isin(list(kinds))))
        texts = catalog.language_texts(t.asset_text.where(F.col("asset_kind").isin(list(kinds))), language_id)
    else:
        assets = t.current_assets
        texts = t.current_texts if language_id is None else catalog.language_texts(t.asset_text, language_id)
    if stage:
        assets, texts = catalog.stage_current(assets, texts, fresh_subdir(spark, "current"))
    return t, assets, texts


# --------------------------------------------------------------------------- catalog

def current_assets(
    spark: SparkSession, path: str, out: str | None = None, batch_id: int | None = None,
    buckets: int = changes.DEFAULT_BUCKETS,
) -> DataFrame:
    """One current row per catalog object: the latest version of each (kind, id), stored under ``out``.

    Later exports are merged into the same table by calling this again with the same ``out``. An ``out``
    needs a ``batch_id`` of the export's own: a run repeated after a stop is then applied once.
    """
    batch = read_table(spark, path, "media_asset").select(*MEDIA_ASSET_COLUMNS)
    return _merged(batch, out, batch_id, "current-assets", catalog.ASSET_KEY, catalog.ASSET_TIE_COLUMNS, buckets)


def current_texts(
    spark: SparkSession, path: str, out: str | None = None, batch_id: int | None = None,
    buckets: int = changes.DEFAULT_BUCKETS,
) -> DataFrame:
    """One current text per object and language, stored and extended as in :func:`current_assets`."""
    batch = read_table(spark, path, "asset_text").select(*ASSET_TEXT_COLUMNS)
    return _merged(batch, out, batch_id, "current-texts", catalog.TEXT_KEY, catalog.TEXT_TIE_COLUMNS, buckets)


def _merged(
    batch: DataFrame, out: str | None, batch_id: int | None, name: str, keys: Sequence[str],
    tie_columns: Sequence[str], buckets: int,
) -> DataFrame:
    if out is not None and batch_id is None:
        raise ValueError("an out folder needs a batch_id, which tells a new export from a repeated one")
    out = out or fresh_subdir(batch.sparkSession, name)
    return changes.merge_batch(batch, batch_id or 0, out, keys, "modified_at", tie_columns, buckets)


def localized_titles(spark: SparkSession, path: str) -> DataFrame:
    """Current objects with their current text in each language they have one for."""
    _, assets, texts = _catalog(spark, path)
    return catalog.localized_titles(assets, texts)


def genre_memberships(spark: SparkSession, path: str) -> DataFrame:
    """Each tagged object's genres that exist in each language the object has text in."""
    t, assets, texts = _catalog(spark, path)
    return catalog.genre_memberships(assets, texts, t.asset_genre, t.genre)


def episode_series_view(spark: SparkSession, path: str) -> DataFrame:
    """Every current episode in each of its text languages, with series fields inherited."""
    _, assets, texts = _catalog(spark, path, stage=True)
    return catalog.episode_series_view(assets, texts).select(
        "episode_id", "language_id", "content_id", "series_id", "series_found", "display_order",
        "poster_small", "poster_medium", "poster_large", "title", "description",
    )


def movie_preview_tracks(spark: SparkSession, path: str) -> DataFrame:
    """Every current movie with each preview track; movies without one keep a NULL row."""
    t, assets, _ = _catalog(spark, path)
    return catalog.movie_preview_tracks(assets, t.vod_track)


def ads_by_language(spark: SparkSession, path: str) -> DataFrame:
    """Each current ad repeated for every interface language, with an empty title."""
    t, assets, _ = _catalog(spark, path)
    return catalog.ads_by_language(assets, t.gui_language)


def content_index(spark: SparkSession, path: str) -> DataFrame:
    """Distinct linkable content per language: movies, audio, games, episodes or series, ads."""
    t, assets, texts = _catalog(spark, path, stage=True)
    return catalog.content_index(assets, texts, t.gui_language)


def showcase_feed(spark: SparkSession, path: str, language_id: int = DEFAULT_LANGUAGE) -> DataFrame:
    """The home-screen tiles of one language, numbered for display."""
    _, assets, texts = _catalog(spark, path, language_id)
    return catalog.showcase_feed(assets, texts, language_id)


def listen_feed(spark: SparkSession, path: str, language_id: int = DEFAULT_LANGUAGE) -> DataFrame:
    """Audio items under each listen genre of one language, numbered by genre and item order."""
    t, assets, texts = _catalog(spark, path, language_id)
    return catalog.listen_feed(assets, texts, t.asset_genre, t.genre, language_id)


def watch_feed(spark: SparkSession, path: str, language_id: int = DEFAULT_LANGUAGE) -> DataFrame:
    """Movies, standalone episodes and series under each watch genre, one row per genre and group."""
    t, assets, texts = _catalog(spark, path, language_id, stage=True, kinds=VIDEO_KINDS)
    return catalog.watch_feed(assets, texts, t.asset_genre, t.genre, language_id)


def video_union(spark: SparkSession, path: str, language_id: int = DEFAULT_LANGUAGE) -> DataFrame:
    """Distinct watch candidates of movies and episodes before grouping."""
    t, assets, texts = _catalog(spark, path, language_id, stage=True, kinds=VIDEO_KINDS)
    return catalog.video_union(catalog.watch_candidates(assets, texts, t.asset_genre, t.genre, language_id))


def first_watch_movie(spark: SparkSession, path: str, language_id: int = DEFAULT_LANGUAGE) -> DataFrame:
    """The first movie of the watch feed of one language (no row when there is none)."""
    t, assets, texts = _catalog(spark, path, language_id, stage=True, kinds=VIDEO_KINDS)
    return catalog.first_watch_movie(assets, texts, t.asset_genre, t.genre, language_id)


def watch_synopsis_feed(spark: SparkSession, path: str, language_id: int = DEFAULT_LANGUAGE) -> DataFrame:
    """Detail rows of the watch feed's first movie: its genres with posters, title and description."""
    t, assets, texts = _catalog(spark, path, language_id, stage=True, kinds=VIDEO_KINDS)
    return catalog.watch_synopsis_feed(assets, texts, t.asset_genre, t.genre, language_id)


def synopsis_all_movies(spark: SparkSession, path: str, language_id: int = DEFAULT_LANGUAGE) -> DataFrame:
    """Synopsis rows of every movie shown in the watch feed, tagged with the movie."""
    t, assets, texts = _catalog(spark, path, language_id, stage=True, kinds=VIDEO_KINDS)
    return catalog.synopsis_all_movies(assets, texts, t.asset_genre, t.genre, language_id)


def feeds_all_languages(spark: SparkSession, path: str) -> DataFrame:
    """The watch feed of every interface language, numbered per language."""
    t, assets, texts = _catalog(spark, path, stage=True, kinds=VIDEO_KINDS)
    return catalog.feeds_all_languages(assets, texts, t.asset_genre, t.genre, t.gui_language)


def genre_feed_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Rows each genre contributes to the watch and listen feeds, per interface language."""
    t, assets, texts = _catalog(spark, path, stage=True)
    return catalog.genre_feed_sizes(assets, texts, t.asset_genre, t.genre, t.gui_language)


def watch_feed_changes(
    spark: SparkSession, path: str, since: str = "2026-07-01 00:00:00", language_id: int = DEFAULT_LANGUAGE
) -> DataFrame:
    """Watch-feed rows added, removed or changed between ``since`` and the latest exports."""
    t = Tables(spark, path)
    return history.watch_feed_changes(t.media_asset, t.asset_text, t.asset_genre, t.genre, since, language_id)


def listen_feed_changes(
    spark: SparkSession, path: str, since: str = "2026-07-01 00:00:00", language_id: int = DEFAULT_LANGUAGE
) -> DataFrame:
    """Listen-feed rows added, removed or changed between ``since`` and the latest exports."""
    t = Tables(spark, path)
    return history.listen_feed_changes(t.media_asset, t.asset_text, t.asset_genre, t.genre, since, language_id)


# --------------------------------------------------------------------------- related content

def related_link_targets(spark: SparkSession, path: str, language_id: int = DEFAULT_LANGUAGE) -> DataFrame:
    """Every relationship link resolved to its content-index entry in one language."""
    t, assets, texts = _catalog(spark, path, language_id, stage=True)
    return related.related_link_targets(t.object_relationship, assets, texts, t.gui_language, language_id)


def content_reach(
    spark: SparkSession, path: str, language_id: int = DEFAULT_LANGUAGE, out: str | None = None
) -> DataFrame:
    """How many related links lead from the watch feed to each movie and series; stored step by step under ``out``."""
    t, assets, texts = _catalog(spark, path, language_id, stage=True)
    watch = catalog.watch_groups(catalog.watch_candidates(assets, texts, t.asset_genre, t.genre, language_id))
    resolved = related.related_link_targets(t.object_relationship, assets, texts, t.gui_language, language_id)
    return reach.content_reach(assets, watch, t.object_relationship, resolved, out or fresh_subdir(spark, "reach"))


def related_per_object(spark: SparkSession, path: str, language_id: int = DEFAULT_LANGUAGE, n: int = 4) -> DataFrame:
    """For each linked movie or series, its top related items resolved in one language."""
    t, assets, texts = _catalog(spark, path, language_id, stage=True)
    return related.related_per_object(t.object_relationship, assets, texts, t.gui_language, language_id, n)


def watch_related_feed(spark: SparkSession, path: str, language_id: int = DEFAULT_LANGUAGE, n: int = 4) -> DataFrame:
    """The related feed: the four link groups with the smallest keys, resolved in one language."""
    t, assets, texts = _catalog(spark, path, language_id, stage=True)
    return related.watch_related_feed(t.object_relationship, assets, texts, t.gui_language, language_id, n)


# --------------------------------------------------------------------------- export

def feed_item_xml(spark: SparkSession, path: str, language_id: int = DEFAULT_LANGUAGE) -> DataFrame:
    """Each showcase feed row rendered as its XML item element."""
    return export.feed_item_xml(showcase_feed(spark, path, language_id))


def export_feeds(
    spark: SparkSession, path: str, language_id: int = DEFAULT_LANGUAGE, out: str | None = None
) -> DataFrame:
    """Writes the five feeds of a language under ``out`` (default: a new folder in the work folder)."""
    t, assets, texts = _catalog(spark, path, language_id, stage=True)
    out = out or fresh_subdir(spark, "export-feeds")
    return export.export_feeds(
        assets, texts, t.asset_genre, t.genre, t.object_relationship, t.gui_language, out, language_id
    )


def export_feeds_all_languages(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Writes the five feeds of every interface language under ``out``."""
    t, assets, texts = _catalog(spark, path, stage=True)
    out = out or fresh_subdir(spark, "export-feeds-all")
    return export.export_feeds_all_languages(
        assets, texts, t.asset_genre, t.genre, t.object_relationship, t.gui_language, out
    )


def broken_feed_items(spark: SparkSession, path: str) -> DataFrame:
    """Every item of the five feeds, in every interface language, that would be published with an empty field."""
    t, assets, texts = _catalog(spark, path, stage=True)
    texts = catalog.interface_texts(texts, t.gui_language)
    return export.broken_feed_items(export.feed_rows(
        assets, texts, t.asset_genre, t.genre, t.object_relationship, t.gui_language, fresh_subdir(spark, "feed-rows"), None
    ))


def export_catalog_files(
    spark: SparkSession, root: str, out: str | None = None, pattern: str = "*.db", rows_per_partition: int = 0
) -> DataFrame:
    """Reads every SQLite catalog file under ``root`` and writes the five feeds of every catalog and
    interface language in one job; rows and documents carry the ``catalog`` (file) they come from.
    """
    out = out or fresh_subdir(spark, "catalog-files-export")
    tables = read_catalog_databases(spark, root, CATALOG_SCHEMAS, pattern, rows_per_partition)
    scope = [CATALOG_COLUMN]
    assets, texts = catalog.stage_current(
        catalog.current_assets(tables["media_asset"], scope), catalog.current_texts(tables["asset_text"], scope),
        f"{out}/current",
    )
    return export.export_feeds_all_languages(
        assets, texts, tables["asset_genre"], tables["genre"], tables["object_relationship"],
        tables["gui_language"], out, scope,
    )


def merge_catalog_files(
    spark: SparkSession, root: str, out: str | None = None, language_id: int = DEFAULT_LANGUAGE, pattern: str = "*.db",
    rows_per_partition: int = 0,
) -> DataFrame:
    """Merges every SQLite catalog file under ``root`` into one catalog under ``out`` and returns its inventory.

    ``out`` then holds the seven tables as the other jobs read them.
    """
    tables = read_catalog_databases(spark, root, CATALOG_SCHEMAS, pattern, rows_per_partition)
    merged = inventory.write_merged_catalog(tables, out or fresh_subdir(spark, "merged-catalog"))
    return inventory.catalog_inventory(merged, language_id)


# --------------------------------------------------------------------------- data quality

def dangling_references(spark: SparkSession, path: str) -> DataFrame:
    """References to no current object or genre, counted per source table and check."""
    t, assets, texts = _catalog(spark, path, stage=True)
    return quality.dangling_references(assets, texts, t.asset_genre, t.genre, t.object_relationship)


def orphan_episodes(spark: SparkSession, path: str) -> DataFrame:
    """Current episodes whose series is unknown or missing."""
    return quality.orphan_episodes(Tables(spark, path).current_assets)


def id_collision_report(spark: SparkSession, path: str, language_id: int = DEFAULT_LANGUAGE) -> DataFrame:
    """Watch-feed groups where objects of different kinds share a key and one survives."""
    t, assets, texts = _catalog(spark, path, language_id, stage=True)
    return quality.id_collision_report(assets, texts, t.asset_genre, t.genre, language_id)


def untranslated_assets(spark: SparkSession, path: str, language_id: int = DEFAULT_LANGUAGE) -> DataFrame:
    """Current feed objects with no current text in a language, so absent from its feeds."""
    _, assets, texts = _catalog(spark, path)
    return quality.untranslated_assets(assets, texts, language_id)


def translation_coverage(spark: SparkSession, path: str) -> DataFrame:
    """Share of current objects of each kind with text in each interface language."""
    t, assets, texts = _catalog(spark, path, stage=True)
    return quality.translation_coverage(assets, texts, t.gui_language)


def misfiled_texts(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Current titles and descriptions written in another script than their language usually is."""
    return scripts.misfiled_texts(Tables(spark, path).current_texts, out or fresh_subdir(spark, "scripts"))


def series_episode_counts(spark: SparkSession, path: str) -> DataFrame:
    """Episodes per series, with standalone and unknown-series buckets and language reach."""
    _, assets, texts = _catalog(spark, path, stage=True)
    return quality.series_episode_counts(assets, texts)


def export_duplicate_audit(spark: SparkSession, path: str) -> DataFrame:
    """Exact repeated rows and superseded versions per export table and kind."""
    t, assets, texts = _catalog(spark, path)
    return quality.export_duplicate_audit(t.media_asset, t.asset_text, t.asset_genre, assets, texts)


# --------------------------------------------------------------------------- streams

def asset_change_stream(
    spark: SparkSession, path: str, out: str | None = None, max_files_per_trigger: int | None = None,
    buckets: int = changes.DEFAULT_BUCKETS,
) -> DataFrame:
    """Streams ``media_asset`` into the current-asset table under ``out``; returns that table.

    Calling it again with the same ``out`` resumes from the saved progress.
    """
    out = out or fresh_subdir(spark, "asset-changes")
    stream = read_table_stream(spark, path, "media_asset", max_files_per_trigger).select(*MEDIA_ASSET_COLUMNS)
    return changes.run_change_stream(
        spark, stream, out, catalog.ASSET_KEY, "modified_at", catalog.ASSET_TIE_COLUMNS, buckets
    )


def text_change_stream(
    spark: SparkSession, path: str, out: str | None = None, max_files_per_trigger: int | None = None,
    buckets: int = changes.DEFAULT_BUCKETS,
) -> DataFrame:
    """Streams ``asset_text`` into the current-text table under ``out``; returns that table."""
    out = out or fresh_subdir(spark, "text-changes")
    stream = read_table_stream(spark, path, "asset_text", max_files_per_trigger).select(*ASSET_TEXT_COLUMNS)
    return changes.run_change_stream(
        spark, stream, out, catalog.TEXT_KEY, "modified_at", catalog.TEXT_TIE_COLUMNS, buckets
    )


def listing_stream_ingest(
    spark: SparkSession, path: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streams ``market_snapshot`` pages and appends their listing rows under ``out``."""
    out = out or fresh_subdir(spark, "listing-rows")
    pages = read_table_stream(spark, path, "market_snapshot", max_files_per_trigger)
    return listing_streams.ingest_listing_rows(pages, out)


def price_screen_stream(
    spark: SparkSession, path: str, out: str | None = None, max_files_per_trigger: int | None = None,
    category: str = listings.SCREEN_CATEGORY, zones: Sequence[str] = listings.SCREEN_ZONES,
) -> DataFrame:
    """Streams ``market_snapshot`` pages through the zone price screen; appends passing rows under ``out``."""
    out = out or fresh_subdir(spark, "price-screen")
    pages = read_table_stream(spark, path, "market_snapshot", max_files_per_trigger)
    return listing_streams.run_price_screen(
        pages, read_table(spark, path, "trade_zone"), out, category=category, zones=zones
    )


# --------------------------------------------------------------------------- localization

def _cells(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "sheet_cells")


def translation_entries(spark: SparkSession, path: str) -> DataFrame:
    """Every non-blank translation cell with its row's source text and column's language."""
    return localization.translation_entries(_cells(spark, path))


def translation_memory(spark: SparkSession, path: str) -> DataFrame:
    """One translation per workbook, source text and language; later cells win."""
    return localization.translation_memory(translation_entries(spark, path))


def nested_translations(spark: SparkSession, path: str) -> DataFrame:
    """Each translated source text of a workbook with its language-to-translation map."""
    return localization.nested_translations(translation_memory(spark, path))


def discovered_languages(spark: SparkSession, path: str) -> DataFrame:
    """The remap's output languages per workbook: those of its first translated text."""
    entries = translation_entries(spark, path)
    return localization.discovered_languages(entries, localization.translation_memory(entries))


def _grid(spark: SparkSession, path: str) -> DataFrame:
    entries = translation_entries(spark, path)
    memory = localization.translation_memory(entries)
    return localization.translation_grid(memory, localization.discovered_languages(entries, memory))


def translation_grid(spark: SparkSession, path: str) -> DataFrame:
    """Every translated source text under every discovered language, translation or NULL."""
    return _grid(spark, path)


def missing_translations(spark: SparkSession, path: str) -> DataFrame:
    """The remap's gap report: source texts lacking a discovered language."""
    return localization.missing_translations(_grid(spark, path))


def remap_translations(spark: SparkSession, path: str, out: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Writes one table per workbook and language, and the gap report, under ``out``."""
    out = out or fresh_subdir(spark, "remap-translations")
    return localization.write_remap(_grid(spark, path), out, fmt)


def translation_conflicts(spark: SparkSession, path: str) -> DataFrame:
    """Source texts given different translations into one language within a workbook."""
    entries = translation_entries(spark, path)
    return localization.translation_conflicts(entries, localization.translation_memory(entries))


def translation_reuse(spark: SparkSession, path: str) -> DataFrame:
    """How many workbooks and languages each source text appears in."""
    return localization.translation_reuse(translation_entries(spark, path))


def workbook_language_coverage(spark: SparkSession, path: str) -> DataFrame:
    """Translated texts per workbook and language heading after merging."""
    entries = translation_entries(spark, path)
    memory = localization.translation_memory(entries)
    return localization.workbook_language_coverage(memory, localization.discovered_languages(entries, memory))


def active_sheet_rows(spark: SparkSession, path: str) -> DataFrame:
    """The active sheet of each workbook as message records (id and source text)."""
    return localization.active_sheet_rows(_cells(spark, path))


def sheet_language_columns(spark: SparkSession, path: str) -> DataFrame:
    """Language columns of each active sheet with their locale and whether a later one replaces them."""
    return localization.sheet_language_columns(_cells(spark, path), read_table(spark, path, "locale_map"))


def unknown_locale_headers(spark: SparkSession, path: str) -> DataFrame:
    """Active-sheet language headings without a locale; their workbooks get no bundles."""
    return localization.unknown_locale_headers(sheet_language_columns(spark, path))


def locale_bundle_messages(spark: SparkSession, path: str) -> DataFrame:
    """The messages each locale bundle will contain, in sheet order."""
    return localization.locale_bundle_messages(_cells(spark, path), read_table(spark, path, "locale_map"))


def render_ts_messages(spark: SparkSession, path: str) -> DataFrame:
    """Each bundle message rendered as its XML message element."""
    return localization.render_ts_messages(locale_bundle_messages(spark, path))


def build_locale_bundles(
    spark: SparkSession, path: str, out: str | None = None, strict: bool = False, escape: bool = True
) -> DataFrame:
    """Validates the headings, then writes one bundle per workbook and locale under ``out``.

    With ``strict`` any heading without a locale stops the job before a bundle is written.
    """
    out = out or fresh_subdir(spark, "locale-bundles")
    return localization.write_bundles(
        _cells(spark, path), read_table(spark, path, "locale_map"), out, strict=strict, escape=escape
    )


def remap_workbook_files(spark: SparkSession, root: str, out: str | None = None, mode: str = "first_key") -> DataFrame:
    """Remaps every XLSX file under ``root`` as :func:`remap_translations` does a workbook of the cells table.

    Writes the decoded cells, one table per file and language and the gaps under ``out``; ``workbook`` is the file's
    path below ``root``.
    """
    out = out or fresh_subdir(spark, "remapped-files")
    read_workbook_cells(spark, root).write.mode("errorifexists").parquet(f"{out}/cells.parquet")
    entries = localization.translation_entries(read_table(spark, out, "cells"))
    memory = localization.translation_memory(entries)
    languages = localization.discovered_languages(entries, memory, mode)
    return localization.write_remap(localization.translation_grid(memory, languages), out)


# --------------------------------------------------------------------------- saved versions

def draft_translations(spark: SparkSession, path: str) -> DataFrame:
    """Every text still open in a workbook's newest version, with the closest known translation as its draft."""
    return drafts.draft_translations(_stored_cells(spark, path))


def bundle_changes(spark: SparkSession, path: str) -> DataFrame:
    """Messages added, removed or retranslated per locale bundle from one saved version to the next."""
    return saved_versions.bundle_changes(_stored_cells(spark, path), read_table(spark, path, "locale_map"))


def translation_checks(spark: SparkSession, path: str) -> DataFrame:
    """Translations in any saved version's bundles that would break the interface, once per problem."""
    return saved_versions.translation_checks(_stored_cells(spark, path), read_table(spark, path, "locale_map"))


def _stored_cells(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "saved_cells")


# --------------------------------------------------------------------------- listings

def _snapshots(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "market_snapshot")


def extract_listing_rows(spark: SparkSession, path: str) -> DataFrame:
    """Every stored page's listing rows, numbered in page order, as cell texts."""
    return listings.extract_listing_rows(_snapshots(spark, path)).select("snapshot_id", "row_no", "cells")


def format_listing_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every listing row as one report line."""
    return listings.format_listing_lines(listings.extract_listing_rows(_snapshots(spark, path)))


def head_per_snapshot(spark: SparkSession, path: str, n: int = listings.SEARCH_ROWS) -> DataFrame:
    """The first n listing rows of every stored page (negative n drops rows from the end)."""
    return listings.head_per_snapshot(_snapshots(spark, path), n)


def search_listings(
    spark: SparkSession, path: str, search_text: str = listings.SEARCH_TEXT, zone: str = listings.SEARCH_ZONE,
    n: int = listings.SEARCH_ROWS,
) -> DataFrame:
    """First rows of each page of an item search in a zone, as report lines."""
    return listings.search_listings(_snapshots(spark, path), search_text, zone, n)


def listing_numbers(spark: SparkSession, path: str) -> DataFrame:
    """Quantity and price parsed from every listing row; NULL where they do not parse."""
    return listings.listing_numbers(listings.extract_listing_rows(_snapshots(spark, path)))


def screen_zone_prices(
    spark: SparkSession, path: str, category: str = listings.SCREEN_CATEGORY,
    zones: Sequence[str] = listings.SCREEN_ZONES,
) -> DataFrame:
    """Rows of category searches whose price does not exceed the quantity, per screened zone."""
    return listings.screen_zone_prices(_snapshots(spark, path), read_table(spark, path, "trade_zone"), category, zones)


def listing_report(
    spark: SparkSession, path: str, category: str = listings.SCREEN_CATEGORY,
    zones: Sequence[str] = listings.SCREEN_ZONES, out: str | None = None,
) -> DataFrame:
    """Writes one report part per zone under ``out``."""
    out = out or fresh_subdir(spark, "listing-report")
    return listings.write_report(_snapshots(spark, path), read_table(spark, path, "trade_zone"), out, category, zones)


def snapshot_selection(
    spark: SparkSession, path: str, zones: Sequence[str] = listings.SCREEN_ZONES, category: str | None = None,
    search_text: str | None = None,
) -> DataFrame:
    """Stored pages picked by the search that produced them."""
    return listings.snapshot_selection(_snapshots(spark, path), zones, category, search_text).select(
        "snapshot_id", "zone", "category", "search_text", "captured_at"
    )


def latest_snapshot_per_search(spark: SparkSession, path: str) -> DataFrame:
    """The newest stored page of each distinct search, with the page count."""
    return listings.latest_snapshot_per_search(_snapshots(spark, path))


def search_term_counts(spark: SparkSession, path: str) -> DataFrame:
    """Searches per zone and item text, with pages that returned no rows."""
    return listings.search_term_counts(_snapshots(spark, path))


def zone_price_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Approximate price quartiles per zone and category, with exact row counts."""
    return listings.zone_price_quantiles(_snapshots(spark, path))


def approx_sellers_per_zone(spark: SparkSession, path: str) -> DataFrame:
    """Approximate distinct sellers per zone, with exact row counts."""
    return listings.approx_sellers_per_zone(_snapshots(spark, path))


def item_price_history(spark: SparkSession, path: str) -> DataFrame:
    """Each item's lowest unit price per zone and day, beside that of the last day it was on offer."""
    return prices.item_price_history(_snapshots(spark, path))


def cross_zone_margins(spark: SparkSession, path: str) -> DataFrame:
    """For each item, the zone where it is now cheapest and the zone where it sells highest."""
    return prices.cross_zone_margins(_snapshots(spark, path))


def bargain_listings(
    spark: SparkSession, path: str, days: int = prices.HISTORY_DAYS, share: float = prices.BARGAIN_SHARE,
    out: str | None = None,
) -> DataFrame:
    """Listings offered for less than ``share`` of their item's median price of the ``days`` before."""
    return prices.bargain_listings(_snapshots(spark, path), out or fresh_subdir(spark, "bargains"), days, share)
