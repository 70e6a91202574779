"""Loading the raw tables of the three families from a folder of Parquet files.

Each table is ``<path>/<name>.parquet`` (a file or a folder of part files). Reading goes through
``spark.read.parquet`` so that filters and column selections of the queries reach the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Catalog export columns, in table order (the order matters for tie-breaking).
MEDIA_ASSET_COLUMNS = [
    "asset_kind", "asset_id", "cms_id", "series_id", "episode_number", "display_order",
    "display_order_cell", "category", "showcase_type", "poster_small", "poster_medium",
    "poster_large", "modified_at",
]
ASSET_TEXT_COLUMNS = [
    "asset_kind", "asset_id", "language_id", "title", "description", "artist_name", "modified_at",
]

# Column types of the catalog tables, as stored in catalog exports of any format.
CATALOG_SCHEMAS = {
    "media_asset": (
        "asset_kind string, asset_id bigint, cms_id bigint, series_id bigint, episode_number bigint, "
        "display_order bigint, display_order_cell bigint, category string, showcase_type string, "
        "poster_small string, poster_medium string, poster_large string, modified_at timestamp_ntz"
    ),
    "asset_text": (
        "asset_kind string, asset_id bigint, language_id bigint, title string, description string, "
        "artist_name string, modified_at timestamp_ntz"
    ),
    "asset_genre": "asset_kind string, asset_id bigint, genre_id bigint",
    "genre": "genre_id bigint, language_id bigint, display_order bigint, genre_type string, genre_name string",
    "gui_language": "language_id bigint, language_name string",
    "vod_track": "track_id bigint, vod_id bigint, is_preview bigint, language_id bigint, duration_s bigint",
    "object_relationship": (
        "relation_id bigint, object_content_id bigint, object_series_id bigint, relation_content_id bigint, "
        "relation_series_id bigint, category string, content_type string, rank bigint"
    ),
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table named ``name`` stored under ``path``."""
    return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")


def read_table_stream(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read the table ``name`` under ``path`` as a stream of its Parquet files.

    A table stored as a folder is streamed file by file as files arrive in it; a table stored as one
    file is streamed from its parent folder, restricted to that file name. The schema is taken from
    the table as it is now, since a stream needs it up front.
    """
    location = f"{path.rstrip('/')}/{name}.parquet"
    from feedsmith.session import is_directory

    schema = spark.read.parquet(location).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, location):
        return reader.parquet(location)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(path.rstrip("/"))


class Tables:
    """Lazy access to the tables stored under one folder.

    Attribute access (``tables.media_asset``) reads the table of that name; the derived
    current-version tables are built once per instance so that every query of one job shares
    the same plan fragment (Spark then reuses the shuffle of the merge).
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.path, name)

    @cached_property
    def current_assets(self) -> DataFrame:
        from feedsmith.plans.catalog import current_assets

        return current_assets(read_table(self.spark, self.path, "media_asset"))

    @cached_property
    def current_texts(self) -> DataFrame:
        from feedsmith.plans.catalog import current_texts

        return current_texts(read_table(self.spark, self.path, "asset_text"))
