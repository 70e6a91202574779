"""Deals rows into shards that all match the mixture of sources, by proportional stratified interleaving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.batches import sized, stored, text_or_empty
from feedsmith.operators.ordinal import with_position


def interleave(
    docs: DataFrame, shards: int = 8, seed: int = 17, id_column: str = "doc_id", text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Give each row a shard from 0 to ``shards - 1`` and a gapless slot from 0 there.

    Rows are shuffled by a seeded hash and ranked within their source; row ``r`` of a source of ``n``
    stands at ``(r - 1/2) / n``, all sources are merged in that order, and the order is cut into shards
    whose row counts differ by one at most. Each shard so has each source in its overall share, give or
    take at most one row for every source there is.

    Returns the id, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and ``slot``. A NULL text
    counts as empty, rows without a source are a source of their own, repeated rows are dealt like any
    other, and other columns are ignored. Texts are read once and never shuffled.
    """
    text = text_or_empty(text_column)
    rows = stored(docs.select(
        F.col(id_column).alias("id"),
        F.col(source_column).alias("source"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(F.lit(seed), F.col(id_column)).alias("draw"),
    ), "sized")
    total = rows.count()
    ranked = with_position(rows, ["draw", "id", "text_crc32"], by=["source"], name="rank")
    counts = stored(rows.groupBy(F.col("source").alias("counted")).agg(F.count(F.lit(1)).alias("n")), "sources")
    placed = ranked.join(sized(counts), F.col("source").eqNullSafe(F.col("counted"))).select(
        "id", "size", "text_crc32", "source", "draw", ((F.col("rank") - 0.5) / F.col("n")).alias("place")
    )
    order = with_position(placed, ["place", "source", "draw", "id", "text_crc32"], name="position")
    shard = F.expr(f"(position * {shards} - 1) div {max(total, 1)}")
    return order.withColumn("shard", shard.cast("int")).select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard",
        F.expr(f"position - 1 - (shard * {total}L) div {shards}").cast("long").alias("slot"),
    )
