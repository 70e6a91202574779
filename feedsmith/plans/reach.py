"""How far into the related links of the catalog each movie and series lies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.operators.reach import steps_from
from feedsmith.plans.catalog import ASSET_KEY


def shown_assets(watch_groups: DataFrame) -> DataFrame:
    """The movies and series that rows of the watch feed show."""
    movie = F.col("content_type") == "movie"
    return watch_groups.select(
        F.when(movie, "vod").otherwise("tv_series").alias("asset_kind"),
        F.when(movie, F.col("content_id")).otherwise(F.col("series_id")).try_cast("bigint").alias("asset_id"),
    ).where("asset_id is not null").distinct()


def asset_links(links: DataFrame, resolved: DataFrame) -> DataFrame:
    """The links between movies and series among those that were ``resolved`` to content of a language.

    ``(id, 0)`` addresses a movie and ``(0, id)`` a series; a target must also have the content type of its
    address. Other links lead nowhere.
    """
    def address(side: str) -> list:
        content, series = F.col(f"{side}_content_id"), F.col(f"{side}_series_id")
        end = "from" if side == "object" else "to"
        return [
            F.when(series == 0, "vod").when(content == 0, "tv_series").alias(f"{end}_asset_kind"),
            F.when(series == 0, content).when(content == 0, series).alias(f"{end}_asset_id"),
        ]

    rows = links.join(resolved.select("relation_id"), "relation_id", "left_semi")
    return rows.select("content_type", *address("object"), *address("relation")).where(
        "from_asset_kind is not null and (to_asset_kind = 'vod' and content_type = 'movie' "
        "or to_asset_kind = 'tv_series' and content_type = 'tv')"
    ).drop("content_type").distinct()


def content_reach(
    assets: DataFrame, watch_groups: DataFrame, links: DataFrame, resolved: DataFrame, out: str
) -> DataFrame:
    """For each current movie and series the fewest links to follow from the watch feed; NULL if none lead there.

    Only current movies and series are stops on the way. The search is stored step by step under ``out``.
    """
    stops = assets.where(F.col("asset_kind").isin("vod", "tv_series")).select(*ASSET_KEY)
    known = asset_links(links, resolved)
    for end in ("from", "to"):
        known = known.join(stops.select(*(F.col(c).alias(f"{end}_{c}") for c in ASSET_KEY)),
                           [f"{end}_{c}" for c in ASSET_KEY], "left_semi")
    known.write.mode("errorifexists").parquet(f"{out}/links")
    starts = shown_assets(watch_groups).join(stops, ASSET_KEY, "left_semi")
    steps = steps_from(starts, assets.sparkSession.read.parquet(f"{out}/links"), ASSET_KEY, f"{out}/reached")
    return stops.join(steps, ASSET_KEY, "left").select(*ASSET_KEY, F.col("steps").alias("clicks"))
