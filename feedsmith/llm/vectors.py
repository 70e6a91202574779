"""Stored vectors as blocks: many vectors in one row, so a query set meets all rows block by block."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm.batches import stored

BLOCK_SCHEMA = "block string, longest double, width int, ids binary, vectors binary"
BLOCK_ARROW = pa.schema([
    ("block", pa.string()), ("longest", pa.float64()), ("width", pa.int32()), ("ids", pa.binary()),
    ("vectors", pa.binary()),
])
FOUND_SCHEMA = "query_id long, vec_id long, score {kind}"


def usable(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and vectors (double) of the rows whose vector is neither NULL nor holds NULL, NaN or infinity.

    Vectors of another length than most of the batch raise an error: they cannot be compared.
    """
    column = column.cast(pa.large_list(pa.float64()))
    flat = pc.list_flatten(column)
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = flat.to_numpy(zero_copy_only=False)
    good = np.ones(len(sizes), dtype=bool)
    good[np.repeat(np.arange(len(sizes)), sizes)[~np.isfinite(values)]] = False
    keep = np.flatnonzero(good & (sizes > 0))
    if not len(keep):
        return keep, np.zeros((0, 0))
    widths = np.unique(sizes[keep])
    if len(widths) > 1:
        raise ValueError(f"vectors of different lengths: {widths.tolist()}")
    return keep, values[np.repeat(good, sizes)].reshape(len(keep), int(widths[0]))


def blocks(
    vectors: DataFrame, id_column: str, vector_column: str, rows: int, levels: float | None = None
) -> DataFrame:
    """The usable vectors of each partition in blocks of up to ``rows``, stored; rows without an id are left out.

    With ``levels``, each component ``x`` becomes ``floor(levels * x)``. ``longest`` is the greatest length
    of a vector in the block.
    """

    def packed(part: int, number: int, ids: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        longest = float(np.sqrt((values * values).sum(axis=1).max()))
        return pa.RecordBatch.from_pylist([{
            "block": f"{part}-{number}", "longest": longest, "width": values.shape[1],
            "ids": ids.tobytes(), "vectors": values.tobytes(),
        }], schema=BLOCK_ARROW)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        ids, values = np.zeros(0, np.int64), None
        for batch in batches:
            keep, more = usable(batch.column(1))
            if not len(keep):
                continue
            more = more if levels is None else np.floor(levels * more)
            ids = np.concatenate([ids, batch.column(0).cast(pa.int64()).to_numpy(zero_copy_only=False)[keep]])
            values = more if values is None else np.concatenate([values, more])
            while len(ids) >= rows:
                yield packed(part, number, ids[:rows], values[:rows])
                ids, values, number = ids[rows:], values[rows:], number + 1
        if len(ids):
            yield packed(part, number, ids, values)

    some = vectors.where(F.col(id_column).isNotNull()).select(id_column, vector_column)
    return stored(some.mapInArrow(run, BLOCK_SCHEMA), "blocks")


def meet(held: DataFrame, passing: DataFrame) -> DataFrame:
    """Each block of ``held`` followed by every block of ``passing``, those with the longest vectors first.

    All of a held block's rows are in one partition, in order, with ``holder`` telling them from the
    next one's, so a task needs memory for one held and one passing block.
    """
    holders = held.select(F.col("block").alias("holder"))
    rows = held.select("*", F.col("block").alias("holder"), F.lit(0).alias("turn")).unionByName(
        passing.crossJoin(F.broadcast(holders)).withColumn("turn", F.lit(1))  # names of blocks, not rows
    )
    return rows.repartition("holder").sortWithinPartitions("holder", "turn", F.desc("longest"), "block")


def met_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
    """The rows of :func:`meet`: whether the block is a held one, its ids and its vectors."""
    for batch in batches:
        for row in range(batch.num_rows):
            r = {name: batch.column(i)[row] for i, name in enumerate(batch.schema.names)}
            width = r["width"].as_py()
            yield r["turn"].as_py() == 0, np.frombuffer(r["ids"].as_buffer(), np.int64), \
                np.frombuffer(r["vectors"].as_buffer(), np.float64).reshape(-1, width)


def found(query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(query, pa.int64()), pa.array(ids, pa.int64()), pa.array(scores)],
        ["query_id", "vec_id", "score"],
    )


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first, equal ones by ascending id."""
    if len(scores) > 4 * k:
        few = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return few[np.lexsort((ids[few], -scores[few]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query's rows (query_id, vec_id, score), numbered from 1."""
    order = F.struct((-F.col("score")).alias("low"), F.col("vec_id"))
    top = found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(order)), 1, k).alias("top"))
    return top.select("query_id", F.posexplode("top").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("hit.vec_id").alias("vec_id"),
        (-F.col("hit.low")).alias("score"),
    )


def spread(rows: int, most: int, spark: SparkSession) -> int:
    """Parts for ``rows``: of at most ``most`` each, and enough for every core unless they get very small."""
    return max(1, -(-rows // most), min(spark.sparkContext.defaultParallelism, rows // (most // 8)))
