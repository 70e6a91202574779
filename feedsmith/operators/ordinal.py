"""Distributed ordinal numbering (``position`` columns) without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. Instead the rows are
range-partitioned on the ordering, sorted within partitions, and tagged with their partition id and
a per-partition increasing id. A small table of row counts per (partition, group) - bounded by the
number of partitions plus the number of groups - gives each segment its offset, and the position is
offset + index within the segment. Groups (``by``) may be arbitrarily large: a hot group spans
several range partitions instead of landing in one task.

The tagged rows are written once to a new folder under the session's work folder and both the
counts and the numbering read that copy. Computing the tags twice would not be safe: each
computation samples its own range bounds and adaptive execution may merge partitions differently,
so partition ids could disagree between the two.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.session import fresh_subdir


def _asc(c: str | Column) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def with_position(
    df: DataFrame,
    order: Sequence[str | Column],
    by: Sequence[str] = (),
    name: str = "position",
    few_groups: bool = False,
) -> DataFrame:
    """Add ``name`` numbering rows from 1 within each ``by`` group in ``order``.

    ``order`` should be a total order (append key columns to break ties); string items sort
    ascending with NULLs first, Column items are used as given (e.g. ``F.col("x").desc()``).

    The offset table has at most one row per range partition plus one per group. Without groups,
    or with ``few_groups`` (the caller knows the groups are a small dimension, such as interface
    languages), it is broadcast, so the numbered rows are not shuffled again for the join.
    """
    by = list(by)
    spark = df.sparkSession
    sort_exprs = [F.col(b).asc_nulls_first() for b in by] + [_asc(o) for o in order]
    folder = fresh_subdir(spark, "numbered") + "/rows"
    (
        df.repartitionByRange(*sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__rid", F.monotonically_increasing_id())
        .write.mode("errorifexists").parquet(folder)
    )
    tagged = spark.read.parquet(folder)
    segments = tagged.groupBy("__pid", *by).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__rid").alias("__first")
    )
    # One row per (range partition, group): tiny, so this window is cheap even unpartitioned.
    before = Window.partitionBy(*by).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1) if by else \
        Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = segments.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    # Renamed copies of the keys, so the join does not compare a column with itself.
    offsets = offsets.select(
        F.col("__pid").alias("__opid"),
        *[F.col(b).alias(f"__ob{i}") for i, b in enumerate(by)],
        "__offset",
        "__first",
    )
    cond = reduce(
        lambda a, b: a & b,
        [F.col("__pid") == F.col("__opid")] + [F.col(b).eqNullSafe(F.col(f"__ob{i}")) for i, b in enumerate(by)],
    )
    # The tags are stored values, so any join strategy is exact.
    if few_groups or not by:
        offsets = F.broadcast(offsets)
    joined = tagged.join(offsets, cond)
    position = (F.col("__offset") + F.col("__rid") - F.col("__first") + 1).cast("bigint")
    return joined.select(*[F.col(c) for c in df.columns], position.alias(name))
