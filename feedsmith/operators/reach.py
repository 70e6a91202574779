"""Breadth-first search over a table of links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def steps_from(starts: DataFrame, links: DataFrame, nodes: Sequence[str], out: str) -> DataFrame:
    """The fewest links that lead from any of ``starts`` to each node that can be reached: ``(*nodes, steps)``.

    ``nodes`` are the columns that name a node in ``starts``; ``links`` has them with ``from_`` and ``to_`` in
    front. Each step's new nodes are stored under ``out``, so a lost executor repeats one step at most, and only
    they are followed in the next. The search ends when a step finds nothing new; loops and repeated links
    change nothing. NULLs name no node.
    """
    spark = starts.sparkSession
    kinds = {f.name: f.dataType.simpleString() for f in starts.schema}
    schema = ", ".join(f"`{n}` {kinds[n]}" for n in nodes)
    links = links.withColumnsRenamed({f"from_{n}": n for n in nodes})
    found, step = starts.select(*nodes).dropna().distinct(), 0
    while True:
        found.write.mode("errorifexists").parquet(f"{out}/steps={step}")
        found = spark.read.schema(schema).parquet(f"{out}/steps={step}")
        reached = spark.read.schema(f"{schema}, steps bigint").parquet(out)
        if found.isEmpty():
            return reached
        following = links.join(found, list(nodes)).select(*(F.col(f"to_{n}").alias(n) for n in nodes)).dropna().distinct()
        found, step = following.join(reached, list(nodes), "left_anti"), step + 1
