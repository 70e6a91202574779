"""Data-quality reports over the catalog exports: dangling references, orphans, coverage, repeats.

Every report is a grouped aggregation or an anti/semi join over the current tables; none looks
at rows one at a time and none brings data to the Spark driver. Like the feeds, each report takes
an optional ``scope`` (for example ``["catalog"]``) that leads every key and the output columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.plans.catalog import (
    ASSET_KEY, DEFAULT_LANGUAGE, TEXT_KEY, Scope, _k, assets_of, texts_of, video_union, watch_candidates,
    watch_groups,
)
from feedsmith.sources.tables import ASSET_TEXT_COLUMNS, MEDIA_ASSET_COLUMNS

# Object kinds that appear in the feeds (ads are shown in every language and have no text).
FEED_KINDS = ["showcase", "aod", "vod", "tv_episode", "tv_series", "game"]


def dangling_references(
    assets: DataFrame, texts: DataFrame, asset_genre: DataFrame, genre: DataFrame, links: DataFrame,
    scope: Scope = (),
) -> DataFrame:
    """References that point to no current object or genre, counted per (table, check, missing id).

    Checks: genre tags of non-current objects ('object') or undefined genres ('genre'); current
    episodes whose series is not a current series ('series'); links whose target is no current
    object ``(id, 0)`` or current series ``(0, id)`` ('target'); current texts without a current
    object ('object'). Repeated source rows count each time.
    """
    keys = assets.select(*_k(scope, *ASSET_KEY))
    tag_object = (
        asset_genre.join(keys, _k(scope, *ASSET_KEY), "left_anti")
        .select(*scope, F.lit("asset_genre").alias("source_table"), F.lit("object").alias("check_name"),
                F.col("asset_id").alias("ref_id"))
    )
    tag_genre = (
        asset_genre.join(genre.select(*_k(scope, "genre_id")).distinct(), _k(scope, "genre_id"), "left_anti")
        .select(*scope, F.lit("asset_genre").alias("source_table"), F.lit("genre").alias("check_name"),
                F.col("genre_id").alias("ref_id"))
    )
    series_ids = assets_of(assets, "tv_series").select(*scope, F.col("asset_id").alias("series_id"))
    episode_series = (
        assets_of(assets, "tv_episode")
        .where(F.col("series_id").isNotNull() & (F.col("series_id") != 0))
        .join(series_ids, _k(scope, "series_id"), "left_anti")
        .select(*scope, F.lit("media_asset").alias("source_table"), F.lit("series").alias("check_name"),
                F.col("series_id").alias("ref_id"))
    )
    object_ids = assets.select(*scope, F.col("asset_id").alias("relation_content_id")).distinct().withColumn(
        "relation_series_id", F.lit(0).cast("bigint")
    )
    series_targets = series_ids.select(
        *scope, F.lit(0).cast("bigint").alias("relation_content_id"), F.col("series_id").alias("relation_series_id")
    )
    targets = object_ids.unionByName(series_targets).distinct()
    link_target = (
        links.join(targets, _k(scope, "relation_content_id", "relation_series_id"), "left_anti")
        .select(
            *scope,
            F.lit("object_relationship").alias("source_table"), F.lit("target").alias("check_name"),
            F.when(F.col("relation_series_id") == 0, F.col("relation_content_id"))
            .otherwise(F.col("relation_series_id")).alias("ref_id"),
        )
    )
    text_object = (
        texts.join(keys, _k(scope, *ASSET_KEY), "left_anti")
        .select(*scope, F.lit("asset_text").alias("source_table"), F.lit("object").alias("check_name"),
                F.col("asset_id").alias("ref_id"))
    )
    every = tag_object.unionByName(tag_genre).unionByName(episode_series).unionByName(link_target).unionByName(text_object)
    return every.groupBy(*_k(scope, "source_table", "check_name", "ref_id")).agg(F.count(F.lit(1)).alias("rows"))


def orphan_episodes(assets: DataFrame, scope: Scope = ()) -> DataFrame:
    """Current episodes with a NULL series ('null_series') or an unknown non-zero series ('missing_series')."""
    series_ids = assets_of(assets, "tv_series").select(
        *scope, F.col("asset_id").alias("series_id"), F.lit(True).alias("known")
    )
    episodes = assets_of(assets, "tv_episode").select(
        *scope, F.col("asset_id").alias("episode_id"), "series_id", "episode_number"
    )
    tagged = episodes.join(series_ids, _k(scope, "series_id"), "left")
    reason = (
        F.when(F.col("series_id").isNull(), F.lit("null_series"))
        .when((F.col("series_id") != 0) & F.col("known").isNull(), F.lit("missing_series"))
    )
    return tagged.select(*scope, "episode_id", "series_id", reason.alias("reason"), "episode_number").where(
        F.col("reason").isNotNull()
    )


def id_collision_report(
    assets: DataFrame, texts: DataFrame, asset_genre: DataFrame, genre: DataFrame,
    language_id: int = DEFAULT_LANGUAGE, scope: Scope = (),
) -> DataFrame:
    """Watch-feed groups where several distinct objects share one group key, and the kind kept."""
    candidates = watch_candidates(assets, texts, asset_genre, genre, language_id, scope)
    union = video_union(candidates, keep_language=True, scope=scope).withColumn(
        "group_key", F.when(F.col("series_id") == F.lit("0"), F.col("content_id")).otherwise(F.col("series_id"))
    )
    counts = (
        union.select(*_k(scope, "language_id", "genre_id", "group_key", "content_type", "content_id", "series_id"))
        .distinct()
        .groupBy(*_k(scope, "language_id", "genre_id", "group_key")).agg(F.count(F.lit(1)).alias("candidates"))
        .where(F.col("candidates") > 1)
    )
    kept = watch_groups(candidates, scope).select(
        *_k(scope, "language_id", "genre_id", "group_key"), F.col("content_type").alias("kept_type")
    )
    on = [counts[c] == kept[c] for c in _k(scope, "language_id", "genre_id")]
    on.append(counts["group_key"].eqNullSafe(kept["group_key"]))
    return counts.join(kept, on).select(
        *[counts[c] for c in scope], counts["genre_id"], counts["group_key"], "candidates", "kept_type"
    )


def untranslated_assets(
    assets: DataFrame, texts: DataFrame, language_id: int = DEFAULT_LANGUAGE, scope: Scope = ()
) -> DataFrame:
    """Current feed objects without a current text in the language, with their other-language count."""
    per_object = texts.groupBy(*_k(scope, *ASSET_KEY)).agg(
        F.max(F.when(F.col("language_id") == F.lit(language_id), F.lit(1)).otherwise(F.lit(0))).alias("has"),
        F.count(F.when(F.col("language_id") != F.lit(language_id), F.lit(1))).alias("other_languages"),
    )
    return (
        assets.where(F.col("asset_kind").isin(FEED_KINDS)).select(*_k(scope, *ASSET_KEY))
        .join(per_object, _k(scope, *ASSET_KEY), "left")
        .where(F.coalesce(F.col("has"), F.lit(0)) == 0)
        .select(*scope, "asset_kind", "asset_id",
                F.coalesce("other_languages", F.lit(0)).cast("bigint").alias("other_languages"))
    )


def translation_coverage(
    assets: DataFrame, texts: DataFrame, gui_language: DataFrame, scope: Scope = ()
) -> DataFrame:
    """Share of current objects of each feed kind that have text in each interface language."""
    grid = gui_language.select(*_k(scope, "language_id")).distinct().select(
        *scope, F.explode(F.array(*[F.lit(k) for k in FEED_KINDS])).alias("asset_kind"), "language_id"
    )
    objects = assets.where(F.col("asset_kind").isin(FEED_KINDS)).groupBy(*_k(scope, "asset_kind")).agg(
        F.count(F.lit(1)).alias("objects")
    )
    with_text = (
        texts.where(F.col("asset_kind").isin(FEED_KINDS)).select(*_k(scope, *TEXT_KEY))
        .join(assets.select(*_k(scope, *ASSET_KEY)), _k(scope, *ASSET_KEY), "left_semi")
        .groupBy(*_k(scope, "asset_kind", "language_id")).agg(F.count(F.lit(1)).alias("with_text"))
    )
    return (
        grid.join(objects, _k(scope, "asset_kind"), "left")
        .join(with_text, _k(scope, "asset_kind", "language_id"), "left")
        .select(
            *scope, "asset_kind", "language_id",
            F.coalesce("objects", F.lit(0)).cast("bigint").alias("objects"),
            F.coalesce("with_text", F.lit(0)).cast("bigint").alias("with_text"),
        )
        .withColumn(
            "coverage",
            F.when(F.col("objects") == 0, F.lit(0.0)).otherwise(F.col("with_text") / F.col("objects")).cast("double"),
        )
    )


def series_episode_counts(assets: DataFrame, texts: DataFrame, scope: Scope = ()) -> DataFrame:
    """Episodes per series id (0 and NULL as their own rows), language reach, and whether the series exists."""
    episodes = assets_of(assets, "tv_episode").select(*scope, F.col("asset_id").alias("episode_id"), "series_id")
    counts = episodes.groupBy(*_k(scope, "series_id")).agg(F.count(F.lit(1)).alias("episodes"))
    reach = (
        episodes.join(
            texts_of(texts, "tv_episode").select(*scope, F.col("asset_id").alias("episode_id"), "language_id"),
            _k(scope, "episode_id"),
        )
        .select(*_k(scope, "series_id", "language_id")).distinct()
        .groupBy(*_k(scope, "series_id")).agg(F.count(F.lit(1)).alias("languages"))
    )
    series_ids = assets_of(assets, "tv_series").select(
        *[F.col(c).alias(f"__s_{c}") for c in scope], F.col("asset_id").alias("sid"), F.lit(True).alias("found")
    )
    same = [counts[c] == reach[c] for c in scope] + [counts["series_id"].eqNullSafe(reach["series_id"])]
    found = (F.col("series_id") == F.col("sid")) & (F.col("series_id") != 0)
    for c in scope:
        found = found & (F.col(c) == F.col(f"__s_{c}"))
    return (
        counts.join(reach, same, "left")
        .select(*[counts[c] for c in scope], counts["series_id"], "episodes",
                F.coalesce("languages", F.lit(0)).cast("bigint").alias("languages"))
        .join(series_ids, found, "left")
        .select(*scope, "series_id", "episodes", "languages", F.coalesce("found", F.lit(False)).alias("series_found"))
    )


def export_duplicate_audit(
    media_asset: DataFrame, asset_text: DataFrame, asset_genre: DataFrame,
    assets: DataFrame, texts: DataFrame, scope: Scope = (),
) -> DataFrame:
    """Per (table, kind): all rows, exact repeats, and distinct rows superseded by a newer version."""

    def audit(raw: DataFrame, columns: list[str], current: DataFrame | None, table: str) -> DataFrame:
        keys = _k(scope, "asset_kind")
        raw = raw.select(*scope, *columns)
        totals = raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
        distinct = raw.distinct()
        d_counts = distinct.groupBy(*keys).agg(F.count(F.lit(1)).alias("distinct_rows"))
        out = totals.join(d_counts, keys)
        if current is None:
            out = out.withColumn("current_rows", F.col("distinct_rows"))
        else:
            c_counts = current.groupBy(*keys).agg(F.count(F.lit(1)).alias("current_rows"))
            out = out.join(c_counts, keys, "left")
        return out.select(
            *scope, F.lit(table).alias("source_table"), "asset_kind", F.col("rows").cast("bigint").alias("rows"),
            (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeats"),
            (F.col("distinct_rows") - F.coalesce("current_rows", F.lit(0))).cast("bigint").alias("superseded"),
        )

    return (
        audit(media_asset, MEDIA_ASSET_COLUMNS, assets, "media_asset")
        .unionByName(audit(asset_text, ASSET_TEXT_COLUMNS, texts, "asset_text"))
        .unionByName(audit(asset_genre, [c for c in asset_genre.columns if c not in scope], None, "asset_genre"))
    )
