"""Keeping a current-version table up to date from a stream of versioned rows.

Rows of a versioned export (``media_asset``, ``asset_text``) arrive as a stream in any order and
split. Each micro-batch is reduced to one row per key, merged with the stored current rows of the
same keys, and written back. The merge keeps, per key, the row that is smallest under a total order
(latest time first, then the tie columns), so it is idempotent and order-free: a late, older
version never replaces a newer one, and applying a batch twice changes nothing.

The current table is stored partitioned by a hash bucket of the key. A batch rewrites only the
buckets it touches: the stored rows of those buckets are read (the bucket filter prunes the other
partitions), merged with the batch, staged under ``_changes/<stream id>`` and then published with a dynamic
partition overwrite. The first batch is written at once. The stream id comes from the checkpoint, because a
new checkpoint counts its batches from 0 again. The number of buckets is stored with the table and holds for
all runs.

A published batch is noted as applied and skipped when it comes again; its staged rows are removed. A run that
stops while it publishes may leave a bucket without its rows. They are still staged, and the replay of the batch
merges them with whatever the table holds by then. A stream replays such a batch by itself before the next one.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedsmith.operators.versions import latest_version
from feedsmith.session import any_path, create_file, path_exists, remove_folder

BUCKET = "bucket"
# Buckets of the current table; size it so one bucket holds a few GB (a batch rewrites whole buckets).
DEFAULT_BUCKETS = 256


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    """The storage bucket of a key: a stable hash of the key columns modulo ``buckets``."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


class VersionedUpsert:
    """A ``foreachBatch`` function merging each micro-batch into the current table at ``table_path``."""

    def __init__(
        self, table_path: str, keys: Sequence[str], time_col: str, tie_columns: Sequence[str],
        columns: Sequence[str], buckets: int = DEFAULT_BUCKETS, checkpoint: str | None = None,
    ):
        self.table_path = table_path.rstrip("/")
        self.keys = list(keys)
        self.time_col = time_col
        self.tie_columns = list(tie_columns)
        self.columns = list(columns)
        self.buckets = buckets
        self.checkpoint = checkpoint

    @property
    def current_path(self) -> str:
        return f"{self.table_path}/current"

    def current(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The current table; before its first rows, an empty one of ``schema``."""
        if not path_exists(spark, self.current_path):
            return spark.createDataFrame([], schema)
        return spark.read.parquet(self.current_path).select(*self.columns)

    def _stream_id(self, spark: SparkSession) -> str:
        """The id that Spark keeps in the stream's checkpoint; without a checkpoint all batches are one stream's."""
        if self.checkpoint is None:
            return "batches"
        return json.loads(spark.read.text(f"{self.checkpoint}/metadata").first()[0])["id"]

    def _table_buckets(self, spark: SparkSession) -> int:
        """The number of buckets of the table, stored before its first rows."""
        path = f"{self.table_path}/buckets"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            spark.range(1).select(F.lit(self.buckets).alias("buckets")).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path).first()[0]

    def _latest(self, df: DataFrame) -> DataFrame:
        latest = latest_version(df.select(*self.columns), self.keys, self.time_col, self.tie_columns)
        return latest.select(*self.columns)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = f"{self.table_path}/_changes/{self._stream_id(spark)}"
        applied = f"{changes}/applied/batch={batch_id}"
        if path_exists(spark, applied) or batch.isEmpty():
            return
        bucket = bucket_of(self.keys, self._table_buckets(spark))
        if path_exists(spark, self.current_path):
            self._merge(batch, bucket, f"{changes}/batch={batch_id}")
        else:
            self._publish(self._latest(batch).withColumn(BUCKET, bucket))
        create_file(spark, applied)

    def _merge(self, batch: DataFrame, bucket: Column, staged: str) -> None:
        """Merge the batch, and what stopped runs have staged of it, with the stored rows of the same buckets."""
        spark = batch.sparkSession
        left = spark.read.schema(batch.select(*self.columns).schema).option("recursiveFileLookup", "true")
        rows = batch.select(*self.columns)
        if any_path(spark, f"{staged}-*"):
            rows = rows.unionByName(left.parquet(f"{staged}-*"))
        # The batch reduced to one row per key is read twice (touched buckets, merge): keep it.
        changes = self._latest(rows).withColumn(BUCKET, bucket).persist()
        stage = f"{staged}-{uuid.uuid4().hex}"
        try:
            # At most `buckets` values: a bounded broadcast, and the filter that prunes partitions.
            touched = F.broadcast(changes.select(BUCKET).distinct())
            stored = spark.read.parquet(self.current_path).join(touched, BUCKET, "left_semi")
            merged = self._latest(stored.select(*self.columns).unionByName(changes.select(*self.columns)))
            merged.withColumn(BUCKET, bucket).write.parquet(stage)
        finally:
            changes.unpersist()
        self._publish(spark.read.parquet(stage))
        remove_folder(spark, stage)  # written above

    def _publish(self, rows: DataFrame) -> None:
        """Replace the buckets of ``rows`` in the current table.

        Range partitioning on (bucket, key) gives each task a contiguous slice: a task writes files for one or
        two buckets, and a large bucket is split over several tasks.
        """
        (
            rows.repartitionByRange(F.col(BUCKET), *[F.col(k) for k in self.keys])
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET)
            .parquet(self.current_path)
        )


def merge_batch(
    batch: DataFrame, batch_id: int, table_path: str, keys: Sequence[str], time_col: str,
    tie_columns: Sequence[str], buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Merge one stored export into the current table at ``table_path`` and return that table.

    ``batch_id`` names the export among those merged into the table; one that was merged before changes nothing.
    """
    upsert = VersionedUpsert(table_path, keys, time_col, tie_columns, batch.columns, buckets)
    upsert(batch, batch_id)
    return upsert.current(batch.sparkSession, batch.schema)


def start_change_stream(
    stream: DataFrame, table_path: str, keys: Sequence[str], time_col: str, tie_columns: Sequence[str],
    buckets: int = DEFAULT_BUCKETS, checkpoint: str | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Start applying ``stream`` to the current table at ``table_path``; return the running query.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process what is available, then
    stop); e.g. ``{"processingTime": "5 minutes"}`` keeps it running until ``query.stop()``.
    """
    table_path = table_path.rstrip("/")
    checkpoint = checkpoint or f"{table_path}/_checkpoint"
    upsert = VersionedUpsert(table_path, keys, time_col, tie_columns, stream.columns, buckets, checkpoint)
    return (
        stream.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def run_change_stream(
    spark: SparkSession, stream: DataFrame, table_path: str, keys: Sequence[str], time_col: str,
    tie_columns: Sequence[str], buckets: int = DEFAULT_BUCKETS, checkpoint: str | None = None,
) -> DataFrame:
    """Apply every row available in ``stream`` to the current table and return that table.

    Runs the stream until the available input is consumed (``availableNow``); calling it again with
    the same ``table_path`` resumes from the saved progress and applies only new input.
    """
    table_path = table_path.rstrip("/")
    upsert = VersionedUpsert(table_path, keys, time_col, tie_columns, stream.columns, buckets)
    start_change_stream(stream, table_path, keys, time_col, tie_columns, buckets, checkpoint).awaitTermination()
    return upsert.current(spark, stream.schema)
