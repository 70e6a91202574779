"""Links whole texts whose word shingles have a high Jaccard similarity, exactly, and groups them.

1. Equal sets are one node, so copies cost nothing from here on.
2. Unrelated texts are all at distance 1 from each other and from every pivot, which no metric can part.
   Signatures (see ``shingles``) leave them out: only sets that share enough of them go on. Of these, sets
   with too much text of their own to be similar to any other go, too. What still shares a signature,
   directly or through others, is a first region.
3. Regions are joined by pivots, Voronoi regions and triangle-inequality windows (see ``regions``). One too
   large for a task is first parted the same way by Spark, with pivots of its own, again and again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.llm.batches import map_rows, shuffle_partitions, sized, stored
from feedsmith.llm.components import connected_components
from feedsmith.llm.regions import PIVOTS, Region, memberships
from feedsmith.llm.shingles import SIGNATURE, Levels, shingle_sets
from feedsmith.llm.word_bpe import release_memory
from feedsmith.llm.words import text_slices

# Sets that one task joins at once; larger regions are parted before.
REGION_SETS = 5_000
# Signatures are sent in blocks of about this many bytes in all before they are dealt out.
SENT_BYTES = 8 << 20
MEMBER = "region string, key long, node {kind}, shingles binary"


def measured(docs: DataFrame, width: int, id_column: str, text_column: str) -> DataFrame:
    """Each row's id, its number of shingles and the two keys of its set."""
    kind = docs.schema[id_column].dataType.simpleString()

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        release_memory()
        for row, texts in text_slices(batch.column(1)):
            sets = shingle_sets(texts, width)
            high, low = sets.keys()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[row:row + len(texts)], pa.array(sets.sizes), pa.array(high.view(np.int64)),
                 pa.array(low.view(np.int64))], ["id", "n_shingles", "key", "second"],
            )

    return map_rows(docs.select(id_column, text_column), convert, f"id {kind}, n_shingles long, key long, second long")


def in_common(rows: DataFrame, sign: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """The signatures that different sets have in common: rows (sign, key, need, sets), one for each such set.

    ``sign`` makes 64-bit signatures and their entries of a batch. They travel in blocks, one per bucket of
    their range, so a row stands for thousands of them.
    """
    buckets = 4 * shuffle_partitions(rows.sparkSession)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def send() -> pa.RecordBatch:
            bucket, entries = (np.concatenate(x) for x in zip(*waiting, strict=True))
            waiting.clear()
            order = np.argsort(bucket, kind="stable")
            bucket, data = bucket[order], entries[order].tobytes()
            opens = np.flatnonzero(np.diff(bucket, prepend=-1))
            ends = np.append(opens[1:], len(bucket))
            blocks = [data[a * SIGNATURE.itemsize:b * SIGNATURE.itemsize] for a, b in zip(opens, ends, strict=True)]
            return pa.RecordBatch.from_arrays(
                [pa.array(bucket[opens], pa.int32()), pa.array(blocks, pa.binary())], ["bucket", "entries"]
            )

        for batch in batches:
            for signs, entries in sign(batch) if batch.num_rows else ():
                if len(signs):
                    waiting.append((((signs >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32), entries))
                if sum(e.nbytes for _, e in waiting) > SENT_BYTES:
                    yield send()
        if waiting:
            yield send()

    def common(bucket: int, blocks: list[bytes]) -> pa.RecordBatch:
        entries = np.frombuffer(b"".join(blocks), SIGNATURE)
        entries = entries[np.lexsort((entries["key"], entries["sign"]))]
        sign, key = entries["sign"], entries["key"]
        same = sign[1:] == sign[:-1]
        fresh = np.ones(len(sign), dtype=bool)
        fresh[1:] = ~same | (key[1:] != key[:-1])  # copies of a set sign alike
        entries = entries[fresh]
        sign = entries["sign"]
        opens = np.flatnonzero(np.append(True, sign[1:] != sign[:-1]))
        sets = np.diff(opens, append=len(sign))
        sets = np.repeat(sets, sets)
        some = entries[sets > 1]
        return pa.RecordBatch.from_arrays(
            [pa.array((bucket << 32) + some["sign"].astype(np.int64)), pa.array(some["key"].astype(np.int64)),
             pa.array(some["need"].astype(np.int32)), pa.array(sets[sets > 1])], ["sign", "key", "need", "sets"],
        )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, blocks = -1, []
        for batch in batches:
            for bucket, block in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if bucket != at and blocks:
                    yield common(at, blocks)
                    blocks = []
                at = bucket
                blocks.append(block)
        if blocks:
            yield common(at, blocks)

    dealt = rows.mapInArrow(deal, "bucket int, entries binary")
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        meet, "sign long, key long, need int, sets long"
    )


def shared_signatures(docs: DataFrame, width: int, percent: int, text_column: str) -> DataFrame:
    """Enough of the signatures that sets have in common to bring every similar pair together: rows (sign, key).

    Similar sets share at least ``need`` signatures. In one order for all sets, each can thus leave out its first
    ``need - 1``: the last one that a pair shares stays in both. The commonest come first, so that passages found
    in many documents do not tie those together.
    """
    def sign(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        levels = Levels(percent)
        release_memory()
        for _, texts in text_slices(batch.column(0)):
            sets = shingle_sets(texts, width)
            keys = sets.keys()[0]
            once = np.zeros(len(keys), dtype=bool)
            once[np.unique(keys, return_index=True)[1]] = True
            yield levels.signatures(sets, keys, once & (sets.sizes > 0))

    order = Window.partitionBy("key", F.col("sign") % 2).orderBy(F.desc("sets"), "sign")
    signatures = in_common(docs.select(text_column), sign).withColumn("place", F.row_number().over(order))
    return signatures.where("place >= need").select("sign", "key")


def supported(members: DataFrame, percent: int) -> DataFrame:
    """Keys of the sets that have ``percent`` of their shingles in common with all others together."""
    def sign(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for row in range(0, batch.num_rows, 1_000):
            sets = batch.column(1)[row:row + 1_000]
            shingles = np.frombuffer(b"".join(sets.to_pylist()), np.uint64)
            entries = np.zeros(len(shingles), SIGNATURE)
            entries["sign"] = shingles & np.uint64(0xFFFFFFFF)
            sizes = pc.binary_length(sets).to_numpy(zero_copy_only=False) // 8
            entries["key"] = np.repeat(batch.column(0)[row:row + 1_000].to_numpy().view(np.uint64), sizes)
            yield shingles, entries

    counts = in_common(members.select("key", "shingles"), sign).groupBy("key").agg(F.count(F.lit(1)).alias("common"))
    sizes = members.select("key", (F.octet_length("shingles") / 8).alias("n"))
    return sizes.join(counts, "key").where(F.col("common") * 100 >= F.col("n") * percent).select("key")


def first_regions(left: DataFrame) -> DataFrame:
    """Sets connected by the signatures (sign, key) that they share: rows (key, region)."""
    least = left.groupBy("sign").agg(F.min("key").alias("least"))
    edges = left.join(least, "sign").where("key != least").select(F.col("key").alias("a"), F.col("least").alias("b"))
    joined = connected_components(edges)
    roots = joined.select(F.col("root").alias("node"), "root").distinct()
    return joined.unionByName(roots).select(F.col("node").alias("key"), F.col("root").cast("string").alias("region"))


def part_regions(members: DataFrame, percent: int, limit: int) -> tuple[DataFrame, list[DataFrame]]:
    """Part every region of more than ``limit`` sets by pivots until none is left; also the links found on the way.

    A region that pivots do not part, because its sets are all close to each other, is cut into blocks, and
    each two blocks make a region, so every pair still meets.
    """
    done, links = [], []
    kind = members.schema["node"].dataType.simpleString()
    radius = 1 - percent / 100
    before = None
    while True:
        counts = stored(members.groupBy("region").count(), "regions")
        large = counts.where(F.col("count") > limit)
        total = large.agg(F.sum("count")).first()[0]
        if total is None:
            return (members if not done else _union([*done, members])), links
        large = sized(stored(large, "large"))
        done.append(members.join(large, "region", "left_anti"))
        members = members.join(large, "region")
        if before is not None and total > 0.8 * before:
            size = max(1, limit // 2)
            blocks = F.ceil(F.col("count") / size).cast("int")
            own = F.pmod(F.xxhash64("key"), blocks).cast("int")
            other = F.explode(F.sequence(F.lit(0), blocks - 1))
            paired = members.withColumn("blocks", blocks).withColumn("own", own).withColumn("other", other).select(
                F.concat_ws(".", "region", F.least("own", "other"), F.greatest("own", "other")).alias("region"),
                "key", "node", "shingles",
            )
            return _union([*done, paired]), links
        before = total
        picks = [F.min(F.struct(F.xxhash64(F.lit(i), "key"), "node", "shingles")).alias(f"p{i}") for i in range(PIVOTS)]
        pivots = stored(members.groupBy("region").agg(*picks), "pivots")
        with_pivots = members.drop("count").join(pivots, "region").select(
            "region", "key", "node", "shingles",
            *(F.col(f"p{i}.{name}").alias(f"{name}{i}") for i in range(PIVOTS) for name in ("node", "shingles")),
        )

        def part(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            columns = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
            rows, regions, pivot_of, near = [], [], [], []
            for row in range(batch.num_rows):
                own = np.frombuffer(columns["shingles"][row].as_buffer(), np.uint64)
                others = [np.frombuffer(columns[f"shingles{i}"][row].as_buffer(), np.uint64) for i in range(PIVOTS)]
                shared = np.array([np.isin(own, o, assume_unique=True).sum() for o in others])
                union = np.array([len(own) + len(o) for o in others]) - shared
                linked = np.append(100 * shared >= percent * union, False)
                for i in np.flatnonzero(memberships((1 - shared / union)[None], radius)[0] | linked):
                    rows.append(row)
                    regions.append(f"{columns['region'][row].as_py()}.{i}")
                    pivot_of.append(columns[f"node{i}"][row].as_py() if linked[i] else None)
                    near.append(bool(linked[i]))
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(regions, pa.string()), columns["key"].take(at), columns["node"].take(at),
                 columns["shingles"].take(at), pa.array(pivot_of, columns["node"].type), pa.array(near, pa.bool_())],
                ["region", "key", "node", "shingles", "pivot", "near"],
            )

        parted = stored(map_rows(with_pivots, part, f"{MEMBER.format(kind=kind)}, pivot {kind}, near boolean"), "parted")
        links.append(parted.where("near").select(F.col("node").alias("a"), F.col("pivot").alias("b")))
        # Where all sets are linked with their pivot, nothing is left to find.
        open_ = sized(stored(parted.groupBy("region").agg(F.min("near").alias("all")).where("not all").select("region"), "open"))
        members = parted.join(open_, "region", "left_semi").select("region", "key", "node", "shingles")


def _union(frames: list[DataFrame]) -> DataFrame:
    first, *others = (f.select("region", "key", "node", "shingles") for f in frames)
    for other in others:
        first = first.unionByName(other)
    return first


def join_regions(members: DataFrame, percent: int) -> DataFrame:
    """Links between similar sets of each region, enough of them to connect every group: rows (a, b)."""
    kind = members.schema["node"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, nodes, sets = None, [], []

        def joined() -> pa.RecordBatch:
            groups = Region(sets, percent).groups()
            some = np.flatnonzero(groups != np.arange(len(groups)))
            return pa.RecordBatch.from_arrays(
                [pa.array([nodes[i] for i in some], node_type), pa.array([nodes[i] for i in groups[some]], node_type)],
                ["a", "b"],
            )

        for batch in batches:
            node_type = batch.column(1).type
            for region, node, shingles in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if region != at:
                    if len(sets) > 1:
                        yield joined()
                    at, nodes, sets = region, [], []
                nodes.append(node)
                sets.append(np.frombuffer(shingles, np.uint64))
        if len(sets) > 1:
            yield joined()

    rows = members.select("region", "node", "shingles").repartition("region").sortWithinPartitions("region")
    return rows.mapInArrow(run, f"a {kind}, b {kind}")


def similar_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text",
    region_sets: int = REGION_SETS,
) -> DataFrame:
    """Group the rows of ``docs`` whose sets of ``width``-word shingles are similar, directly or through others.

    Two texts are linked when ``100 * shared >= percent * all`` of their distinct shingles; a text of fewer
    words is one shingle. Returns one row per input row: the id, ``n_shingles`` and ``component_id``, the
    smallest id of its group. NULL, empty and blank texts have no shingles and are groups of their own. A row
    with a NULL id joins nothing and gets the group of its exact copies, if any; repeated rows get the same
    result each; other columns are ignored. ``percent`` is above 50.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    rows = stored(measured(docs, width, id_column, text_column), "measured")
    nodes = rows.where("n_shingles > 0").groupBy("key", "second").agg(F.min("id").alias("node"))
    nodes = stored(nodes.where("node is not null"), "nodes")
    signatures = stored(shared_signatures(docs, width, percent, text_column), "signatures")
    wanted = sized(stored(nodes.join(signatures.select("key").distinct(), "key").select("key", "node"), "wanted"))

    def load(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, texts in text_slices(batch.column(2)):
            sets = shingle_sets(texts, width)
            part = batch.slice(row, len(texts))
            # An id may have other texts besides the one that is wanted.
            right = np.flatnonzero(sets.keys()[0].view(np.int64) == part.column(0).to_numpy())
            found = [sets.shingles[sets.ends[t] - sets.sizes[t]:sets.ends[t]].tobytes() for t in right]
            part = part.take(pa.array(right))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(found, pa.binary())], ["key", "node", "shingles"]
            )

    texts = docs.select(F.col(id_column).alias("node"), F.col(text_column).alias("text"))
    members = stored(map_rows(
        texts.join(wanted, "node").select("key", "node", "text"), load, f"key long, node {kind}, shingles binary"
    ), "members")
    left = sized(stored(supported(members, percent), "supported"))
    regions = sized(stored(first_regions(signatures.join(left, "key", "left_semi")), "regions"))
    members, links = part_regions(members.join(regions, "key"), percent, region_sets)
    edges = join_regions(members, percent)
    for more in links:
        edges = edges.unionByName(more)
    groups = connected_components(edges).select("node", "root")
    group_of = nodes.join(groups, "node", "left").select(
        "key", "second", F.coalesce("root", "node").alias("group")
    )
    return rows.join(group_of, ["key", "second"], "left").select(
        F.col("id").alias(id_column), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("group", "id")).otherwise(F.col("id")).alias("component_id"),
    )
