"""Shared steps of the operators: Arrow batches in and out, and joins that pick a broadcast by size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.session import fresh_subdir

# Rows of one or two numbers that may be broadcast: at most some 32 MB.
BROADCAST_ROWS = 1_000_000


def map_rows(df: DataFrame, convert: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``convert`` to every Arrow batch of ``df``; batches without rows are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from convert(batch)

    return df.mapInArrow(run, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder of the shared work folder, and read from there."""
    path = f"{fresh_subdir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(df: DataFrame) -> DataFrame:
    """``df``, a stored table of a few numbers a row, marked for broadcast if it is small enough for that."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
