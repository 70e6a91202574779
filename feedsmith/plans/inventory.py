"""Many catalogs merged into one, and what it holds of each object."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.plans.catalog import ASSET_KEY, DEFAULT_LANGUAGE, current_assets, current_texts
from feedsmith.session import input_bytes
from feedsmith.sources.sqlite import CATALOG_COLUMN
from feedsmith.sources.tables import Tables

# Stored bytes of texts whose versions one task merges; it sorts them, which takes many times their stored size.
TEXT_BYTES = 4 << 20


def write_merged_catalog(tables: dict[str, DataFrame], out: str) -> Tables:
    """Write the rows of all catalogs as ``out/<table>.parquet``; a row that several of them hold is there once.

    The folder can be given to every job that reads catalog tables.
    """
    for name, rows in tables.items():
        rows.drop(CATALOG_COLUMN).distinct().write.mode("errorifexists").parquet(f"{out}/{name}.parquet")
    return Tables(next(iter(tables.values())).sparkSession, out)


def catalog_inventory(tables: Tables, language_id: int = DEFAULT_LANGUAGE) -> DataFrame:
    """Each current object's title in a language and how many texts, genres, tracks and links it has.

    Texts count in interface languages, genres if they are defined; only movies have tracks, only movies and series
    have links of their own. Everything that belongs to an object meets in one aggregation.
    """
    parts = 1 + input_bytes(tables.spark, f"{tables.path.rstrip('/')}/asset_text.parquet") // TEXT_BYTES
    # Of all texts only the titles of one language are listed. Of versions as new as each other the smallest title
    # comes first, so descriptions and artists choose no other title and stay behind.
    listed = {"title": F.when(F.col("language_id") == language_id, F.col("title"))}
    unread = {name: F.lit(None).cast("string") for name in ("description", "artist_name")}
    texts = current_texts(tables.asset_text.withColumns(listed | unread).repartition(parts, *ASSET_KEY))
    languages = tables.gui_language.select("language_id", F.lit(1).alias("shown")).distinct()
    genres = tables.asset_genre.select(*ASSET_KEY, "genre_id").distinct().join(
        tables.genre.select("genre_id").distinct(), "genre_id", "left_semi"
    )
    content, series = F.col("object_content_id"), F.col("object_series_id")
    owned = [
        current_assets(tables.media_asset).select(*ASSET_KEY, F.lit(1).alias("assets")),
        texts.join(languages, "language_id", "left").select(
            *ASSET_KEY, "title", F.col("shown").alias("texts"),
        ),
        genres.select(*ASSET_KEY, F.lit(1).alias("genres")),
        tables.vod_track.select(F.lit("vod").alias("asset_kind"), F.col("vod_id").alias("asset_id"), F.lit(1).alias("tracks")),
        tables.object_relationship.select(
            F.when(series == 0, "vod").when(content == 0, "tv_series").alias("asset_kind"),
            F.when(series == 0, content).otherwise(series).alias("asset_id"), F.lit(1).alias("links"),
        ),
    ]
    rows = owned[0]
    for more in owned[1:]:
        rows = rows.unionByName(more, allowMissingColumns=True)
    counts = ["texts", "genres", "tracks", "links"]
    return rows.groupBy(*ASSET_KEY).agg(
        F.max("assets").alias("assets"), F.max("title").alias("title"),
        *(F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in counts),
    ).where("assets = 1").select(*ASSET_KEY, "title", *counts)
