"""Feeds as of a past time, and what changed in a feed since then.

The catalog exports keep every version of an object and its texts, stamped with ``modified_at``.
The current tables as of a time are the latest versions stamped at or before it (the time filter
reaches the Parquet scan). Building a feed from two such states and joining them on the feed's key
shows which rows a republished feed adds, drops or changes (:func:`feed_changes` works for any
feed with a key).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.plans.catalog import (
    DEFAULT_LANGUAGE, LISTEN_COLUMNS, WATCH_COLUMNS, current_assets, current_texts, listen_feed, watch_feed,
)


def as_of(versions: DataFrame, time: dt.datetime | str) -> DataFrame:
    """Versions stamped at or before ``time`` (a wall-clock time in the exports' own zone)."""
    return versions.where(F.col("modified_at") <= F.lit(time).cast(versions.schema["modified_at"].dataType))


def watch_feed_as_of(
    media_asset: DataFrame, asset_text: DataFrame, asset_genre: DataFrame, genre: DataFrame,
    time: dt.datetime | str | None, language_id: int = DEFAULT_LANGUAGE,
) -> DataFrame:
    """The watch feed as it would have been built at ``time`` (now when ``time`` is None)."""
    if time is not None:
        media_asset, asset_text = as_of(media_asset, time), as_of(asset_text, time)
    texts = current_texts(asset_text.where(F.col("language_id") == F.lit(language_id)))
    return watch_feed(current_assets(media_asset), texts, asset_genre, genre, language_id)


def listen_feed_as_of(
    media_asset: DataFrame, asset_text: DataFrame, asset_genre: DataFrame, genre: DataFrame,
    time: dt.datetime | str | None, language_id: int = DEFAULT_LANGUAGE,
) -> DataFrame:
    """The listen feed as it would have been built at ``time`` (now when ``time`` is None)."""
    if time is not None:
        media_asset, asset_text = as_of(media_asset, time), as_of(asset_text, time)
    texts = current_texts(asset_text.where(F.col("language_id") == F.lit(language_id)))
    return listen_feed(current_assets(media_asset), texts, asset_genre, genre, language_id)


def feed_changes(
    before: DataFrame, after: DataFrame, key: list[str], columns: list[str], carry: tuple[str, ...] = ("title",)
) -> DataFrame:
    """Rows of a feed added, removed or changed between two builds, matched on ``key`` (NULLs equal).

    A row is ``changed`` when any of ``columns`` differs (NULLs compare equal); a row that only moved
    is not reported. Each row carries its position and the ``carry`` columns before and after.
    """
    wanted = list(dict.fromkeys(["position", *key, *columns, *carry]))
    b = before.select(*[F.col(c).alias(f"b_{c}") for c in wanted])
    a = after.select(*[F.col(c).alias(f"a_{c}") for c in wanted])
    same_key = reduce(lambda x, y: x & y, [F.col(f"b_{k}").eqNullSafe(F.col(f"a_{k}")) for k in key])
    differs = reduce(lambda x, y: x | y, [~F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}")) for c in columns])
    change = (
        F.when(F.col("b_position").isNull(), F.lit("added"))
        .when(F.col("a_position").isNull(), F.lit("removed"))
        .when(differs, F.lit("changed"))
    )
    present = F.col("a_position").isNotNull()
    sides = (("b", "before"), ("a", "after"))
    carried = [F.col(f"{side}_{c}").alias(f"{c}_{label}") for c in carry for side, label in sides]
    return b.join(a, same_key, "full").withColumn("change", change).where(F.col("change").isNotNull()).select(
        *[F.when(present, F.col(f"a_{k}")).otherwise(F.col(f"b_{k}")).alias(k) for k in key],
        "change",
        F.col("b_position").alias("position_before"),
        F.col("a_position").alias("position_after"),
        *carried,
    )


def watch_feed_changes(
    media_asset: DataFrame, asset_text: DataFrame, asset_genre: DataFrame, genre: DataFrame,
    since: dt.datetime | str, language_id: int = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Watch-feed rows added, removed or changed between ``since`` and now, per (genre, group),
    with the title and content type before and after."""
    before = watch_feed_as_of(media_asset, asset_text, asset_genre, genre, since, language_id)
    after = watch_feed_as_of(media_asset, asset_text, asset_genre, genre, None, language_id)
    return feed_changes(before, after, ["genre_id", "group_key"], WATCH_COLUMNS, ("title", "content_type"))


def listen_feed_changes(
    media_asset: DataFrame, asset_text: DataFrame, asset_genre: DataFrame, genre: DataFrame,
    since: dt.datetime | str, language_id: int = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Listen-feed rows added, removed or changed between ``since`` and now, per (genre, audio item)."""
    before = listen_feed_as_of(media_asset, asset_text, asset_genre, genre, since, language_id)
    after = listen_feed_as_of(media_asset, asset_text, asset_genre, genre, None, language_id)
    return feed_changes(before, after, ["genre_id", "aod_id"], LISTEN_COLUMNS)
