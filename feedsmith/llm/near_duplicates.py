"""Near-duplicate groups by SuperMinHash: signatures, banding, verification on full sets, union.

1. Equal sets are one node; each is signed once (see ``superminhash``).
2. Bands of the signature are buckets. Two similar sets share one with a probability that ``band_rows`` keeps
   above 1 - 1e-6. Buckets with the same sets in them count once.
3. In each bucket, signatures that agree often enough for a similar pair are joined into a tree, so a bucket of
   ``n`` sets gives fewer than ``n`` candidate links. What the trees connect is a candidate group.
4. The groups' full sets are compared; only pairs that are similar by these link their documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.batches import map_rows, sized, stored
from feedsmith.llm.components import connected_components
from feedsmith.llm.jaccard_join import REGION_SETS, join_regions, part_regions
from feedsmith.llm.shingles import shingle_sets
from feedsmith.llm.superminhash import signatures
from feedsmith.llm.word_bpe import release_memory
from feedsmith.llm.words import mix, text_slices

PLACES = 200
# Signatures of one bucket that a task compares at once, at one byte a place; more are dealt out in pairs of blocks.
BUCKET_SETS = 50_000


def band_rows(percent: int, places: int = PLACES) -> int:
    """The most places a band may have for a pair of that similarity to share a band but for one case in a million."""
    fitting = [r for r in range(1, 17) if (1 - (percent / 100) ** r) ** (places // r) <= 1e-6]
    if not fitting:
        raise ValueError(f"{places} places are too few for a similarity of {percent} percent")
    return fitting[-1]


def signed(docs: DataFrame, width: int, percent: int, id_column: str, text_column: str) -> DataFrame:
    """Each row's id, number of shingles, the two keys of its set, its bands, and its signature at a byte a place."""
    kind = docs.schema[id_column].dataType.simpleString()
    rows = band_rows(percent)
    bands = PLACES // rows

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        release_memory()
        for row, texts in text_slices(batch.column(1)):
            sets = shingle_sets(texts, width)
            high, low = sets.keys()
            signs = signatures(sets.shingles, sets.sizes, PLACES)
            buckets = np.tile(np.arange(bands, dtype=np.uint64), (len(texts), 1))
            for i in range(rows):
                buckets = mix(buckets + signs[:, i:bands * rows:rows])
            bounds = np.arange(0, buckets.size + 1, bands, dtype=np.int32)
            sketch = (mix(signs) >> np.uint64(56)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[row:row + len(texts)], pa.array(sets.sizes), pa.array(high.view(np.int64)),
                 pa.array(low.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(buckets.reshape(-1).view(np.int64))),
                 pa.array([s.tobytes() for s in sketch], pa.binary())],
                ["id", "n_shingles", "key", "second", "bands", "sketch"],
            )

    return map_rows(
        docs.select(id_column, text_column), convert,
        f"id {kind}, n_shingles long, key long, second long, bands array<long>, sketch binary",
    )


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """The buckets that several nodes are in, one of those with equal members: rows (part, node).

    A ``part`` is a bucket or, where it has too many sets for one task, two of its blocks, so every pair meets.
    """
    spread = nodes.select("node", F.explode("bands").alias("bucket"))
    members = [F.bit_xor(F.xxhash64(F.lit(i), "node")).alias(f"members{i}") for i in range(2)]
    shared = spread.groupBy("bucket").agg(F.count(F.lit(1)).alias("sets"), *members).where("sets > 1")
    kept = stored(shared.groupBy("sets", "members0", "members1").agg(F.min("bucket").alias("bucket")), "buckets")
    blocks = F.when(F.col("sets") > BUCKET_SETS, F.ceil(2 * F.col("sets") / BUCKET_SETS)).otherwise(1).cast("int")
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    return (
        spread.join(sized(kept.select("bucket", blocks.alias("blocks"))), "bucket")
        .select("bucket", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("part"), "node")
    )


def trees(sketches: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links (from, to) that join all signatures that agree in at least ``least`` of their places, in trees."""
    left = np.arange(len(sketches))
    froms, tos, waiting = [], [], []
    while len(left):
        if not waiting:
            waiting.append(left[0])
            left = left[1:]
        at = waiting.pop()
        near = (sketches[left] == sketches[at]).mean(axis=1) >= least
        found = left[near]
        froms.append(np.full(len(found), at))
        tos.append(found)
        waiting.extend(found.tolist())
        left = left[~near]
    return np.concatenate(froms), np.concatenate(tos)


def candidate_links(members: DataFrame, percent: int) -> DataFrame:
    """Links between sets of a bucket whose signatures suggest ``percent``: rows (a, b) of (part, node, sketch)."""
    share = percent / 100
    least = share - 6 * math.sqrt(share * (1 - share) / PLACES)  # six standard deviations below
    kind = members.schema["node"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, nodes, sketches = None, [], []

        def linked() -> pa.RecordBatch:
            sides = trees(np.frombuffer(b"".join(sketches), np.uint8).reshape(len(nodes), -1), least)
            own = pa.array(nodes, node_type)
            return pa.RecordBatch.from_arrays([own.take(pa.array(side)) for side in sides], ["a", "b"])

        for batch in batches:
            node_type = batch.column(1).type
            for part, node, sketch in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if part != at:
                    if len(nodes) > 1:
                        yield linked()
                    at, nodes, sketches = part, [], []
                nodes.append(node)
                sketches.append(sketch)
        if len(nodes) > 1:
            yield linked()

    rows = members.select("part", "node", "sketch").repartition("part").sortWithinPartitions("part")
    return rows.mapInArrow(run, f"a {kind}, b {kind}")


def full_sets(docs: DataFrame, wanted: DataFrame, width: int, id_column: str, text_column: str) -> DataFrame:
    """The shingles of the ``wanted`` nodes (region, key, node), from the texts that have these keys."""
    kind = docs.schema[id_column].dataType.simpleString()

    def load(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, texts in text_slices(batch.column(3)):
            sets = shingle_sets(texts, width)
            part = batch.slice(row, len(texts)).select(["region", "key", "node"])
            # An id may have other texts besides the one that is wanted.
            right = np.flatnonzero(sets.keys()[0].view(np.int64) == part.column(1).to_numpy())
            found = [sets.shingles[sets.ends[t] - sets.sizes[t]:sets.ends[t]].tobytes() for t in right]
            columns = part.take(pa.array(right)).columns
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.binary())], ["region", "key", "node", "shingles"])

    texts = docs.select(F.col(id_column).alias("node"), F.col(text_column).alias("text"))
    rows = texts.join(wanted, "node").select("region", "key", "node", "text")
    return map_rows(rows, load, f"region string, key long, node {kind}, shingles binary")


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text",
    region_sets: int = REGION_SETS,
) -> DataFrame:
    """Group the rows of ``docs`` whose sets of ``width``-word shingles are similar, directly or through others.

    Two texts are linked when ``100 * shared >= percent * all`` of their distinct shingles; a text of fewer words
    is one shingle. Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the smallest id of
    its group) and ``kept``, whether that is its own. NULL, empty and blank texts have no shingles and are groups
    of their own. Long texts count whole. A row with a NULL id joins nothing and gets the group of its exact
    copies, if any; repeated rows get the same result each; other columns are ignored; an empty table gives no rows.
    """
    rows = stored(signed(docs, width, percent, id_column, text_column), "signed")
    first = F.min(F.struct("id", "bands", "sketch")).alias("first")
    nodes = stored(
        rows.where("n_shingles > 0 and id is not null").groupBy("key", "second").agg(first)
        .select("key", "second", F.col("first.id").alias("node"), "first.bands", "first.sketch"), "nodes",
    )
    members = shared_buckets(nodes).join(nodes.select("node", "sketch"), "node")
    regions = connected_components(candidate_links(members, percent))
    roots = regions.select(F.col("root").alias("node"), "root").distinct()
    regions = regions.unionByName(roots).select("node", F.col("root").cast("string").alias("region"))
    wanted = sized(stored(nodes.join(regions, "node").select("region", "key", "node"), "wanted"))
    sets = stored(full_sets(docs, wanted, width, id_column, text_column), "sets")
    sets, links = part_regions(sets, percent, region_sets)
    edges = join_regions(sets, percent)
    for more in links:
        edges = edges.unionByName(more)
    group_of = nodes.join(connected_components(edges), "node", "left").select(
        "key", "second", F.coalesce("root", "node").alias("group")
    )
    group = F.when(F.col("n_shingles") > 0, F.coalesce("group", "id")).otherwise(F.col("id"))
    return rows.select("id", "n_shingles", "key", "second").join(group_of, ["key", "second"], "left").select(
        F.col("id").alias(id_column), "n_shingles", group.alias("component_id"),
        F.col("id").eqNullSafe(group).alias("kept"),
    )
