"""Catalog plans: current versions, localized views and the showcase, listen and watch feeds.

Inputs are the versioned catalog exports: ``media_asset`` (one row per object version),
``asset_text`` (per-language text versions), ``asset_genre`` (genre tags), ``genre`` (one row per
genre and language) and ``gui_language`` (the interface languages). All feeds read the *current*
rows, i.e. the latest version per key.

Languages are carried as a column through every join, so the same plan serves one language (the
text scan is filtered first, and the filter reaches Parquet) or all interface languages at once.

Every plan takes an optional ``scope``: columns such as ``catalog`` that tell apart catalogs
loaded together (for example from many catalog files). Scope columns are prepended to every join,
group and numbering key, so one job builds the feeds of every catalog at once, each exactly as if
it ran alone; they also lead the output columns.

Content addressing follows the catalog convention ``(content_id, series_id)`` with 0 for "none":
a movie or standalone episode is ``(id, 0)``, an episode of a series ``(0, series)``. Feed group keys
are the content id when the series id is 0, else the series id, so ids of different kinds collide
on purpose, exactly as the downstream players expect.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.operators.ordinal import with_position
from feedsmith.operators.versions import first_per_group, latest_version
from feedsmith.sources.tables import ASSET_TEXT_COLUMNS, MEDIA_ASSET_COLUMNS

ASSET_KEY = ["asset_kind", "asset_id"]
TEXT_KEY = ["asset_kind", "asset_id", "language_id"]
DEFAULT_LANGUAGE = 25

# Showcase categories that never appear on the home screen.
EXCLUDED_SHOWCASE_CATEGORIES = ["ad", "application"]

SHOWCASE_COLUMNS = ["showcase_id", "section", "poster", "poster_small", "poster_medium", "poster_large", "title"]
LISTEN_COLUMNS = ["poster_small", "poster_medium", "poster_large", "title", "subheader"]
WATCH_COLUMNS = ["poster_small", "poster_medium", "poster_large", "title", "content_id", "series_id", "content_type"]


# --------------------------------------------------------------------------- current versions

# Versions tying on the latest time: the smallest by these columns (in order, NULLs first) wins.
ASSET_TIE_COLUMNS = [c for c in MEDIA_ASSET_COLUMNS if c not in ASSET_KEY and c != "modified_at"]
TEXT_TIE_COLUMNS = ["title", "description", "artist_name"]

Scope = Sequence[str]


def _k(scope: Scope, *columns: str) -> list[str]:
    """Key columns with the scope in front."""
    return [*scope, *columns]


def _same_scope(scope: Scope, prefix: str) -> Column | None:
    """Equality of the scope columns with their copies renamed ``prefix + name``."""
    if not scope:
        return None
    return reduce(lambda a, b: a & b, [F.col(c) == F.col(f"{prefix}{c}") for c in scope])


def _with_scope(cond: Column, scope: Scope, prefix: str) -> Column:
    same = _same_scope(scope, prefix)
    return cond if same is None else cond & same


def _renamed_scope(scope: Scope, prefix: str) -> list[Column]:
    return [F.col(c).alias(f"{prefix}{c}") for c in scope]


def current_assets(media_asset: DataFrame, scope: Scope = ()) -> DataFrame:
    """One row per (asset_kind, asset_id): the version with the latest ``modified_at``.

    Ties on the latest time keep the row smallest by the remaining columns in table order, NULLs
    first. Values are copied unchanged.
    """
    columns = _k(scope, *MEDIA_ASSET_COLUMNS)
    out = latest_version(media_asset.select(*columns), _k(scope, *ASSET_KEY), "modified_at", ASSET_TIE_COLUMNS)
    return out.select(*columns)


def current_texts(asset_text: DataFrame, scope: Scope = ()) -> DataFrame:
    """One row per (asset_kind, asset_id, language_id): the latest text version.

    Ties keep the smallest title, then description, then artist name (NULLs first, by code point).
    Texts in languages outside the interface list are kept.
    """
    columns = _k(scope, *ASSET_TEXT_COLUMNS)
    out = latest_version(asset_text.select(*columns), _k(scope, *TEXT_KEY), "modified_at", TEXT_TIE_COLUMNS)
    return out.select(*columns)


def stage_current(assets: DataFrame, texts: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Store the current assets and texts once under ``out``, partitioned by kind; return the copies.

    Plans that read several kinds (movies, episodes and series for the watch feed; every kind for
    the content index) would otherwise merge the versioned exports once per kind and branch, each
    time scanning the raw export. The stored copies hold one row per key and are split by
    ``asset_kind``, so a kind filter reads only that kind's files.
    """
    spark = assets.sparkSession
    stored = []
    for name, df in (("current_assets", assets), ("current_texts", texts)):
        df.write.mode("errorifexists").partitionBy("asset_kind").parquet(f"{out}/{name}")
        stored.append(spark.read.schema(df.schema).parquet(f"{out}/{name}").select(*df.columns))
    return stored[0], stored[1]


def language_texts(asset_text: DataFrame, languages: int | Iterable[int] | None, scope: Scope = ()) -> DataFrame:
    """Current texts of the given languages, filtering the raw export before the merge.

    The language is part of the text key, so filtering first gives the same rows as filtering the
    merged table, and the predicate is pushed into the scan.
    """
    if languages is None:
        return current_texts(asset_text, scope)
    if isinstance(languages, int):
        raw = asset_text.where(F.col("language_id") == F.lit(languages))
    else:
        raw = asset_text.where(F.col("language_id").isin(list(languages)))
    return current_texts(raw, scope)


def interface_texts(texts: DataFrame, gui_language: DataFrame, scope: Scope = ()) -> DataFrame:
    """Current texts in the interface languages only (language 99 and the like are dropped)."""
    return texts.join(
        F.broadcast(gui_language.select(*_k(scope, "language_id")).distinct()), _k(scope, "language_id"), "left_semi"
    ).select(*_k(scope, *ASSET_TEXT_COLUMNS))


def assets_of(assets: DataFrame, kind: str) -> DataFrame:
    return assets.where(F.col("asset_kind") == F.lit(kind))


def texts_of(texts: DataFrame, kind: str) -> DataFrame:
    return texts.where(F.col("asset_kind") == F.lit(kind))


# --------------------------------------------------------------------------- localized views

def localized_titles(assets: DataFrame, texts: DataFrame, scope: Scope = ()) -> DataFrame:
    """Current objects with their current text in each language they have (inner match)."""
    return (
        assets.select(*_k(scope, *ASSET_KEY), "poster_small")
        .join(texts, _k(scope, *ASSET_KEY))
        .select(*scope, "asset_kind", "asset_id", "language_id", "title", "description", "artist_name", "poster_small")
    )


def genre_memberships(
    assets: DataFrame, texts: DataFrame, asset_genre: DataFrame, genre: DataFrame, scope: Scope = ()
) -> DataFrame:
    """Each tagged current object's genres that exist in each language the object has text in."""
    tags = asset_genre.select(*_k(scope, *ASSET_KEY), "genre_id").distinct()
    genres = genre.select(
        *_k(scope, "genre_id", "language_id", "genre_type", "genre_name"), F.col("display_order").alias("genre_order")
    ).distinct()
    return (
        tags.join(assets.select(*_k(scope, *ASSET_KEY)), _k(scope, *ASSET_KEY), "left_semi")
        .join(texts.select(*_k(scope, *TEXT_KEY), "title"), _k(scope, *ASSET_KEY))
        .join(genres, _k(scope, "genre_id", "language_id"))
        .select(*scope, "asset_kind", "asset_id", "genre_id", "language_id", "genre_type", "genre_name",
                "genre_order", "title")
    )


# Episodes of one series that look for it together; a series with more is looked up in several tasks.
EPISODES_TOGETHER = 50_000


def _series_shares(assets: DataFrame, scope: Scope, together: int) -> DataFrame:
    """The series with more than ``together`` episodes, and how many shares their episodes are dealt out to.

    There are at most as many as ``together`` goes into the number of episodes, so the table is small.
    """
    counts = assets_of(assets, "tv_episode").where(F.col("series_id") != 0).groupBy(*_k(scope, "series_id")).count()
    return F.broadcast(counts.where(F.col("count") > together).select(
        *_renamed_scope(scope, "__l_"), F.col("series_id").alias("large_id"),
        F.ceil(F.col("count") / together).cast("int").alias("shares"),
    ))


def _series_key(series_id: Column, share: Column) -> Column:
    return F.concat(series_id.cast("string"), F.lit("/"), share.cast("string"))


def episode_series_view(
    assets: DataFrame, texts: DataFrame, scope: Scope = (), together: int = EPISODES_TOGETHER,
    tags: DataFrame | None = None,
) -> DataFrame:
    """Every current episode in every language it has text in, with series fields inherited.

    The series is the current ``tv_series`` asset whose id is the episode's series id (none for 0,
    NULL or a missing series); its text is looked up in the episode text's language. Order falls
    back to the episode number; posters, title and description fall back to the episode's only
    when the series value is NULL (an empty string is a value).

    An episode finds its series by a key that at most about ``together`` episodes have: large series are there once
    for every share of their episodes, and an episode without a series has a key of its own. ``tags`` (``episode_id``,
    ``genre_id``) gives a row for each tag instead, with its ``genre_id``; episodes without one then need no series.
    """
    large = _series_shares(assets, scope, together)

    def with_shares(rows: DataFrame, id_name: str, prefix: str = "") -> DataFrame:
        same = [F.col(f"{prefix}{c}") == F.col(f"__l_{c}") for c in scope]
        found = rows.join(large, reduce(lambda a, b: a & b, same, F.col(id_name) == F.col("large_id")), "left")
        return found.select(*rows.columns, F.coalesce("shares", F.lit(1)).alias("shares"))

    episodes = with_shares(assets_of(assets, "tv_episode").select(
        *scope, F.col("asset_id").alias("episode_id"), "series_id", "episode_number",
        "poster_small", "poster_medium", "poster_large", "cms_id",
    ), "series_id")
    own_share = F.pmod(F.xxhash64("episode_id"), F.col("shares"))
    episodes = episodes.withColumn(
        "series_key", F.when(F.col("series_id") != 0, _series_key(F.col("series_id"), own_share))
        .otherwise(F.concat(F.lit("episode "), F.col("episode_id")))
    ).drop("shares")
    ep_text = texts_of(texts, "tv_episode").select(
        *scope, F.col("asset_id").alias("episode_id"), "language_id", "title", "description"
    )
    series_texts = texts_of(texts, "tv_series").groupBy(*scope, F.col("asset_id").alias("s_id")).agg(
        F.collect_list(F.struct("language_id", "title", "description")).alias("s_texts")
    )
    series = with_shares(
        assets_of(assets, "tv_series").select(
            *scope, F.col("asset_id").alias("s_id"), F.col("display_order").alias("s_order"),
            F.col("poster_small").alias("s_poster_small"), F.col("poster_medium").alias("s_poster_medium"),
            F.col("poster_large").alias("s_poster_large"), F.lit(True).alias("s_found"),
        ).where(F.col("s_id") != 0).join(series_texts, _k(scope, "s_id"), "left"),
        "s_id",
    )
    series = series.withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).select(
        *scope, _series_key(F.col("s_id"), F.col("share")).alias("series_key"),
        "s_order", "s_poster_small", "s_poster_medium", "s_poster_large", "s_found", "s_texts",
    )
    joined = episodes.join(ep_text, _k(scope, "episode_id"))
    if tags is not None:
        joined = joined.join(tags, _k(scope, "episode_id"))
    in_language = F.filter("s_texts", lambda t: t["language_id"] == F.col("language_id"))
    joined = (
        joined.join(series, _k(scope, "series_key"), "left")
        .withColumn("s_text", F.get(in_language, F.lit(0)))
        .withColumn("s_title", F.col("s_text.title")).withColumn("s_description", F.col("s_text.description"))
    )
    return joined.select(
        *scope,
        "episode_id",
        "language_id",
        F.when(F.col("series_id") == 0, F.col("episode_id")).otherwise(F.lit(0)).cast("bigint").alias("content_id"),
        "series_id",
        F.coalesce(F.col("s_found"), F.lit(False)).alias("series_found"),
        F.coalesce("s_order", "episode_number").alias("display_order"),
        F.coalesce("s_poster_small", "poster_small").alias("poster_small"),
        F.coalesce("s_poster_medium", "poster_medium").alias("poster_medium"),
        F.coalesce("s_poster_large", "poster_large").alias("poster_large"),
        F.coalesce("s_title", "title").alias("title"),
        F.coalesce("s_description", "description").alias("description"),
        "cms_id",
        F.col("s_text").isNotNull().alias("series_text_found"),
        F.col("description").alias("episode_description"),
        F.col("s_description").alias("series_description"),
        *([] if tags is None else ["genre_id"]),
    )


def movie_preview_tracks(assets: DataFrame, vod_track: DataFrame, scope: Scope = ()) -> DataFrame:
    """Every current movie with each preview track; a movie without previews keeps one NULL row."""
    movies = assets_of(assets, "vod").select(*scope, F.col("asset_id").alias("vod_id"))
    previews = vod_track.where(F.col("is_preview") == 1).select(*_k(scope, "vod_id", "track_id", "duration_s"))
    return movies.join(previews, _k(scope, "vod_id"), "left").select(*_k(scope, "vod_id", "track_id", "duration_s"))


def ads_by_language(assets: DataFrame, gui_language: DataFrame, scope: Scope = ()) -> DataFrame:
    """Each current ad once per interface language, with its square poster and an empty title.

    The product is the result itself (ads times languages). Within a scope it is an equi-join on
    the scope; without one, the language list is a fixed dimension of a few rows that the planner
    broadcasts to the ads.
    """
    ads = assets_of(assets, "ad").select(*scope, F.col("asset_id").alias("ad_id"), "cms_id", "poster_small")
    languages = gui_language.select(*_k(scope, "language_id")).distinct()
    paired = ads.join(languages, list(scope)) if scope else ads.crossJoin(languages)
    return paired.select(*scope, "ad_id", "language_id", "cms_id", "poster_small", F.lit("").alias("title"))


def content_index(assets: DataFrame, texts: DataFrame, gui_language: DataFrame, scope: Scope = ()) -> DataFrame:
    """Distinct linkable content per language, see :func:`linkable_content`."""
    return linkable_content(assets, texts, gui_language, scope).distinct()


def linkable_content(assets: DataFrame, texts: DataFrame, gui_language: DataFrame, scope: Scope = ()) -> DataFrame:
    """Linkable content per language, a series once per episode: movies, audio, games, episodes/series and ads.

    Rows are ``(content_id, series_id, cms_id, poster_small, title, language_id, content_kind)``;
    episodes carry their series' poster and title when present and their own cms id.
    """
    simple = (
        assets.where(F.col("asset_kind").isin("vod", "aod", "game"))
        .select(*_k(scope, *ASSET_KEY), "cms_id", "poster_small")
        .join(texts.select(*_k(scope, *TEXT_KEY), "title"), _k(scope, *ASSET_KEY))
        .select(
            *scope,
            F.col("asset_id").alias("content_id"), F.lit(0).cast("bigint").alias("series_id"), "cms_id",
            "poster_small", "title", "language_id", F.col("asset_kind").alias("content_kind"),
        )
    )
    episodes = episode_series_view(assets, texts, scope).select(
        *scope, "content_id", "series_id", "cms_id", "poster_small", "title", "language_id",
        F.lit("tv_episode").alias("content_kind"),
    )
    ads = ads_by_language(assets, gui_language, scope).select(
        *scope,
        F.col("ad_id").alias("content_id"), F.lit(0).cast("bigint").alias("series_id"), "cms_id",
        "poster_small", "title", "language_id", F.lit("ad").alias("content_kind"),
    )
    return simple.unionByName(episodes).unionByName(ads)


# --------------------------------------------------------------------------- feeds

SHOWCASE_ORDER = ["display_order", "display_order_cell", "showcase_id"]
LISTEN_ORDER = ["genre_order", "display_order", "genre_id", "aod_id"]
WATCH_ORDER = ["genre_order", "display_order", "genre_id", "group_key"]


def _feed_columns(scope: Scope, language_id: int | None, columns: Sequence[str]) -> list[str]:
    """Output columns: the scope, the language when several are built, then the feed's own."""
    return [*scope, *([] if language_id is not None else ["language_id"]), *columns]


def showcase_rows(
    assets: DataFrame, texts: DataFrame, language_id: int | None = DEFAULT_LANGUAGE, scope: Scope = ()
) -> DataFrame:
    """Qualifying home-screen tiles with their text, ``language_id`` and order columns (not numbered).

    A tile qualifies when its type is exactly ``home`` and its category is set and is neither
    ``ad`` nor ``application`` (comparisons are exact, so ``Home`` does not qualify).
    """
    tiles = assets_of(assets, "showcase").where(
        (F.col("showcase_type") == F.lit("home"))
        & F.col("category").isNotNull()
        & ~F.col("category").isin(EXCLUDED_SHOWCASE_CATEGORIES)
    )
    tile_text = texts_of(texts, "showcase")
    if language_id is not None:
        tile_text = tile_text.where(F.col("language_id") == F.lit(language_id))
    return tiles.join(tile_text.select(*_k(scope, *TEXT_KEY), "title"), _k(scope, *ASSET_KEY)).select(
        *scope,
        "language_id",
        F.col("asset_id").alias("showcase_id"),
        F.col("category").alias("section"),
        F.col("poster_large").alias("poster"),
        "poster_small", "poster_medium", "poster_large", "title",
        "display_order", "display_order_cell",
    )


def showcase_feed(
    assets: DataFrame, texts: DataFrame, language_id: int | None = DEFAULT_LANGUAGE, scope: Scope = ()
) -> DataFrame:
    """Home-screen tiles with a current text in the language, numbered for display.

    With ``language_id=None`` the feed is built for every language in ``texts`` and carries
    ``language_id``; positions restart per language (and scope).
    """
    rows = showcase_rows(assets, texts, language_id, scope)
    ranked = with_position(rows, SHOWCASE_ORDER, by=_k(scope, "language_id"), few_groups=not scope)
    return ranked.select(*_feed_columns(scope, language_id, ["position", *SHOWCASE_COLUMNS]))


def _genres_of_type(genre: DataFrame, genre_type: str, scope: Scope = ()) -> DataFrame:
    return (
        genre.where(F.col("genre_type") == F.lit(genre_type))
        .select(*_k(scope, "genre_id", "language_id", "genre_type", "genre_name"),
                F.col("display_order").alias("genre_order"))
        .distinct()
    )


def _tags(asset_genre: DataFrame, kind: str, id_name: str, scope: Scope = ()) -> DataFrame:
    return (
        asset_genre.where(F.col("asset_kind") == F.lit(kind))
        .select(*scope, F.col("asset_id").alias(id_name), "genre_id")
        .distinct()
    )


def listen_rows(
    assets: DataFrame, texts: DataFrame, asset_genre: DataFrame, genre: DataFrame,
    language_id: int | None = DEFAULT_LANGUAGE, scope: Scope = (),
) -> DataFrame:
    """Audio items under each ``listen`` genre that exists in the language (not numbered).

    One row per (genre_id, aod_id): an item in two genres appears twice.
    """
    items = assets_of(assets, "aod").select(
        *scope, F.col("asset_id").alias("aod_id"), "display_order", "poster_small", "poster_medium", "poster_large"
    )
    item_text = texts_of(texts, "aod")
    if language_id is not None:
        item_text = item_text.where(F.col("language_id") == F.lit(language_id))
    item_text = item_text.select(
        *scope, F.col("asset_id").alias("aod_id"), "language_id", "title", F.col("artist_name").alias("subheader")
    )
    return (
        items.join(item_text, _k(scope, "aod_id"))
        .join(_tags(asset_genre, "aod", "aod_id", scope), _k(scope, "aod_id"))
        .join(_genres_of_type(genre, "listen", scope), _k(scope, "genre_id", "language_id"))
    )


def listen_feed(
    assets: DataFrame, texts: DataFrame, asset_genre: DataFrame, genre: DataFrame,
    language_id: int | None = DEFAULT_LANGUAGE, scope: Scope = (),
) -> DataFrame:
    """The listen feed numbered for display. With ``language_id=None`` every language of ``texts``
    is built and ``language_id`` is kept.
    """
    rows = listen_rows(assets, texts, asset_genre, genre, language_id, scope)
    ranked = with_position(rows, LISTEN_ORDER, by=_k(scope, "language_id"), few_groups=not scope)
    return ranked.select(*_feed_columns(scope, language_id, ["position", "genre_id", "aod_id", *LISTEN_COLUMNS]))


def group_key(content_id: Column, series_id: Column) -> Column:
    """Feed group: the content id when the series id is '0', else the series id (NULL stays NULL)."""
    return F.when(series_id == F.lit("0"), content_id).otherwise(series_id)


def watch_candidates(
    assets: DataFrame, texts: DataFrame, asset_genre: DataFrame, genre: DataFrame,
    language_id: int | None = DEFAULT_LANGUAGE, scope: Scope = (),
) -> DataFrame:
    """Movies and episodes tagged with a ``watch`` genre that exists in the text's language.

    Each row carries ``language_id``, ``genre_id``, ``genre_order``, ``genre_type``, ``genre_name``,
    the item order, posters, title, description, text ids and ``content_type``. Repeated tags never
    duplicate rows. Preview tracks do not affect the feed and are not joined.
    """
    watch_genres = _genres_of_type(genre, "watch", scope)
    if language_id is not None:
        texts = texts.where(F.col("language_id") == F.lit(language_id))
        watch_genres = watch_genres.where(F.col("language_id") == F.lit(language_id))

    movies = (
        assets_of(assets, "vod")
        .select(*scope, F.col("asset_id").alias("item_id"), "display_order", "poster_small", "poster_medium",
                "poster_large")
        .join(
            texts_of(texts, "vod").select(*scope, F.col("asset_id").alias("item_id"), "language_id", "title",
                                          "description"),
            _k(scope, "item_id"),
        )
        .join(_tags(asset_genre, "vod", "item_id", scope), _k(scope, "item_id"))
        .join(watch_genres, _k(scope, "genre_id", "language_id"))
        .select(
            *scope,
            F.lit("movie").alias("content_type"), "language_id", "genre_id", "genre_order", "genre_type", "genre_name",
            "display_order", "poster_small", "poster_medium", "poster_large", "title", "description",
            F.col("item_id").cast("string").alias("content_id"), F.lit("0").alias("series_id"),
        )
    )

    episodes = (
        episode_series_view(assets, texts, scope, tags=_tags(asset_genre, "tv_episode", "episode_id", scope))
        .join(watch_genres, _k(scope, "genre_id", "language_id"))
        .select(
            *scope,
            F.lit("tv").alias("content_type"), "language_id", "genre_id", "genre_order", "genre_type", "genre_name",
            "display_order", "poster_small", "poster_medium", "poster_large", "title",
            F.when(F.col("series_text_found"), F.col("series_description"))
            .otherwise(F.col("episode_description")).alias("description"),
            F.when(F.col("series_id") == 0, F.col("episode_id").cast("string")).otherwise(F.lit("0")).alias("content_id"),
            F.col("series_id").cast("string").alias("series_id"),
        )
    )
    out = movies.unionByName(episodes)
    return out.withColumn("group_key", group_key(F.col("content_id"), F.col("series_id")))


VIDEO_UNION_COLUMNS = [
    "content_type", "genre_id", "genre_order", "display_order", "poster_small", "poster_medium",
    "poster_large", "title", "content_id", "series_id",
]


def video_union(candidates: DataFrame, keep_language: bool = False, scope: Scope = ()) -> DataFrame:
    """Distinct watch candidates before grouping (the columns the watch feed groups and orders by)."""
    cols = [*scope, *(["language_id"] if keep_language else []), *VIDEO_UNION_COLUMNS]
    return candidates.select(*cols).distinct()


def watch_groups(candidates: DataFrame, scope: Scope = ()) -> DataFrame:
    """One row per (language, genre, group key): the candidate smallest by order, then columns."""
    return first_per_group(
        candidates,
        _k(scope, "language_id", "genre_id", "group_key"),
        ["display_order"],
        ["genre_order", "display_order", *WATCH_COLUMNS],
    )


def watch_feed(
    assets: DataFrame, texts: DataFrame, asset_genre: DataFrame, genre: DataFrame,
    language_id: int | None = DEFAULT_LANGUAGE, scope: Scope = (),
) -> DataFrame:
    """Movies, standalone episodes and series under each watch genre, one row per genre and group.

    Within a group the candidate smallest by item order (then feed columns, NULLs first) is kept;
    rows are numbered by genre order, item order, genre id and group key. With
    ``language_id=None`` every language of ``texts`` is built and ``language_id`` is kept.
    """
    groups = watch_groups(watch_candidates(assets, texts, asset_genre, genre, language_id, scope), scope)
    ranked = with_position(groups, WATCH_ORDER, by=_k(scope, "language_id"), few_groups=not scope)
    return ranked.select(*_feed_columns(scope, language_id, ["position", "genre_id", "group_key", *WATCH_COLUMNS]))


def first_watch_movies(groups: DataFrame, scope: Scope = ()) -> DataFrame:
    """Per language, the movie of the watch feed with the smallest position (no numbering needed)."""
    movies = groups.where(F.col("content_type") == F.lit("movie"))
    return first_per_group(
        movies, _k(scope, "language_id"), ["genre_order", "display_order", "genre_id", "group_key"],
        ["content_id", "genre_id"],
    )


def first_watch_movie(
    assets: DataFrame, texts: DataFrame, asset_genre: DataFrame, genre: DataFrame,
    language_id: int = DEFAULT_LANGUAGE, scope: Scope = (),
) -> DataFrame:
    """At most one row (per scope): the content id and genre of the first movie of the watch feed."""
    groups = watch_groups(watch_candidates(assets, texts, asset_genre, genre, language_id, scope), scope)
    return first_watch_movies(groups, scope).select(*scope, "content_id", "genre_id")


SYNOPSIS_COLUMNS = [
    "genre_id", "category", "content_type", "genre_name", "poster_small", "poster_medium",
    "title", "description", "content_id", "series_id",
]


# Shares that the episodes of series are dealt out to when movies look for their synopsis.
SERIES_SHARES = 200


def synopsis_rows(candidates: DataFrame, movies: DataFrame, scope: Scope = ()) -> DataFrame:
    """Synopsis rows for the movies in ``movies`` (columns ``language_id``, ``movie_id`` as text).

    Candidates whose content id equals the movie id (a standalone episode with the same id
    included) are grouped by group key, NULL keys together; the kept row is the smallest by
    content type ('movie' first), order, genre order, genre id, then the output columns.

    All episodes of series have the content id 0. They are dealt out to ``SERIES_SHARES`` shares, each of which
    looks for a movie 0, so that they don't meet in one task. Of few movies, hand over a broadcast table: then the
    candidates stay where they are.
    """
    series = F.col("content_id") == F.lit("0")
    share = F.when(series, F.pmod(F.xxhash64(*candidates.columns), F.lit(SERIES_SHARES))).otherwise(0).cast("int")
    shares = F.when(series, F.sequence(F.lit(0), F.lit(SERIES_SHARES - 1))).otherwise(F.array(F.lit(0)))
    wanted = movies.select(*scope, "language_id", F.col("movie_id").alias("content_id"))
    picked = candidates.withColumn("share", share).join(
        wanted.withColumn("share", F.explode(shares)), _k(scope, "language_id", "content_id", "share")
    ).withColumn("category", F.col("genre_type")).withColumn("movie_id", F.col("content_id"))
    return first_per_group(
        picked,
        _k(scope, "language_id", "movie_id", "group_key"),
        ["content_type", "display_order", "genre_order", "genre_id"],
        SYNOPSIS_COLUMNS,
    )


def watch_synopsis_feed(
    assets: DataFrame, texts: DataFrame, asset_genre: DataFrame, genre: DataFrame,
    language_id: int = DEFAULT_LANGUAGE, scope: Scope = (),
) -> DataFrame:
    """Detail rows for the first movie of the watch feed; empty when the feed has no movie.

    The watch candidates are computed once and feed both the first-movie pick and the synopsis;
    the pick is joined in (no value passes through the Spark driver).
    """
    candidates = watch_candidates(assets, texts, asset_genre, genre, language_id, scope)
    first = first_watch_movies(watch_groups(candidates, scope), scope).select(
        *scope, "language_id", F.col("content_id").alias("movie_id")
    )
    return synopsis_rows(candidates, F.broadcast(first), scope).select(*scope, *SYNOPSIS_COLUMNS)


def synopsis_all_movies(
    assets: DataFrame, texts: DataFrame, asset_genre: DataFrame, genre: DataFrame,
    language_id: int = DEFAULT_LANGUAGE, scope: Scope = (),
) -> DataFrame:
    """The synopsis rows of every movie shown in the watch feed, tagged with ``movie_id``."""
    candidates = watch_candidates(assets, texts, asset_genre, genre, language_id, scope)
    shown = (
        watch_groups(candidates, scope)
        .where(F.col("content_type") == F.lit("movie"))
        .select(*scope, "language_id", F.col("content_id").alias("movie_id"))
        .distinct()
    )
    rows = synopsis_rows(candidates, shown, scope)
    return rows.select(*scope, F.col("movie_id").cast("bigint").alias("movie_id"), *SYNOPSIS_COLUMNS)


def feeds_all_languages(
    assets: DataFrame, texts: DataFrame, asset_genre: DataFrame, genre: DataFrame, gui_language: DataFrame,
    scope: Scope = (),
) -> DataFrame:
    """The watch feed of every interface language in one job, positions restarting per language."""
    texts = interface_texts(texts, gui_language, scope)
    return watch_feed(assets, texts, asset_genre, genre, language_id=None, scope=scope)


def genre_feed_sizes(
    assets: DataFrame, texts: DataFrame, asset_genre: DataFrame, genre: DataFrame, gui_language: DataFrame,
    scope: Scope = (),
) -> DataFrame:
    """Rows each genre contributes to the watch and listen feeds, per interface language."""
    texts = interface_texts(texts, gui_language, scope)
    keys = _k(scope, "language_id", "genre_id")
    watch = (
        watch_groups(watch_candidates(assets, texts, asset_genre, genre, None, scope), scope)
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("watch_rows"))
    )
    items = assets_of(assets, "aod").select(*scope, F.col("asset_id").alias("aod_id"))
    listen = (
        items.join(texts_of(texts, "aod").select(*scope, F.col("asset_id").alias("aod_id"), "language_id"),
                   _k(scope, "aod_id"))
        .join(_tags(asset_genre, "aod", "aod_id", scope), _k(scope, "aod_id"))
        .join(_genres_of_type(genre, "listen", scope).select(*keys), _k(scope, "genre_id", "language_id"))
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("listen_rows"))
    )
    return (
        watch.join(listen, keys, "full")
        .select(
            *keys,
            F.coalesce("watch_rows", F.lit(0)).cast("bigint").alias("watch_rows"),
            F.coalesce("listen_rows", F.lit(0)).cast("bigint").alias("listen_rows"),
        )
    )
