"""Approximate nearest neighbours by cosine, with a forest of sorted hash strings over each block of vectors.

A tree names every vector by a string of symbols; a symbol is the axis, and its side, that the vector lies
nearest to after a random rotation, so close vectors tend to share their first symbols. A query goes down
every tree to the longest prefix it shares with any vector there, then up in all trees at once, one symbol
at a time, until enough vectors share a prefix with it, or all that share its first symbol in some tree. Those are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedsmith.llm.vectors import FOUND_SCHEMA, best, blocks, found, meet, met_blocks, ranked

BLOCK_ROWS = 16_384
QUERY_ROWS = 1_024
FEWEST = 100


class Forest:
    """Hash strings of distinct unit vectors, as sorted numbers of ``depth`` digits, one array per tree."""

    def __init__(self, vectors: np.ndarray, trees: int, depth: int, seed: int):
        self.width = vectors.shape[1]
        self.base, self.depth = 2 * self.width, depth
        random = np.random.default_rng(seed)
        self.turns = np.stack([
            np.linalg.qr(random.normal(size=(self.width, self.width)))[0] for _ in range(trees * depth)
        ]).astype(np.float32)
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=1)
        self.sorted = np.take_along_axis(strings, self.order, axis=1)
        self.size = len(vectors)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """A number for each tree and vector."""
        vectors = vectors.astype(np.float32)
        strings = np.zeros((len(self.turns) // self.depth, len(vectors)), np.int64)
        rows = np.arange(len(vectors))
        for i, turn in enumerate(self.turns):
            turned = vectors @ turn
            axis = np.abs(turned).argmax(axis=1)
            strings[i // self.depth] = strings[i // self.depth] * self.base + 2 * axis + (turned[rows, axis] > 0)
        return strings

    def candidates(self, queries: np.ndarray, enough: int) -> Iterator[np.ndarray]:
        """For each query, the vectors that share the longest prefix length that ``enough`` of them share.

        The ascent ends at the first symbol, with fewer vectors if need be; only a query that shares it with less
        than ``FEWEST`` meets them all.
        """
        strings = self.strings(queries)
        steps = [self.base ** up for up in range(self.depth)]
        low = np.empty((len(steps), *strings.shape), np.int64)
        high = np.empty_like(low)
        for tree, keys in enumerate(self.sorted):
            for up, step in enumerate(steps):
                prefix = strings[tree] // step * step
                low[up, tree] = np.searchsorted(keys, prefix)
                high[up, tree] = np.searchsorted(keys, prefix + step)
        for q in range(len(queries)):
            for up in range(self.depth):
                least = enough if up < self.depth - 1 else min(enough, FEWEST)
                if (high[up, :, q] - low[up, :, q]).sum() < least:
                    continue
                marked = np.zeros(self.size, dtype=bool)
                for tree, (a, b) in enumerate(zip(low[up, :, q], high[up, :, q], strict=True)):
                    marked[self.order[tree, a:b]] = True
                if marked.sum() >= least:
                    yield np.flatnonzero(marked)
                    break
            else:
                yield np.arange(self.size)


class Block:
    """Vectors of one block, equal ones kept once with their ids in ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int, depth: int, seed: int):
        by_id = np.argsort(ids, kind="stable")
        _, first, group = np.unique(vectors[by_id], axis=0, return_index=True, return_inverse=True)
        members = np.argsort(group.ravel(), kind="stable")
        self.ids = ids[by_id][members]
        self.ends = np.cumsum(np.bincount(group.ravel()))
        self.vectors = vectors[by_id][first]
        self.lengths = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        self.forest = Forest(self.vectors / self.lengths[:, None], trees, depth, seed)

    def nearest(self, ids: np.ndarray, queries: np.ndarray, k: int, enough: int) -> Iterator[tuple]:
        lengths = np.sqrt((queries * queries).sum(axis=1))
        chosen = self.forest.candidates(queries / lengths[:, None], enough)
        for own, query, length, rows in zip(ids, queries, lengths, chosen, strict=True):
            rough = (self.vectors[rows] @ query) / self.lengths[rows]
            if len(rows) > k + 1:  # one may be the query itself
                rows = rows[rough >= np.partition(rough, len(rough) - k - 1)[len(rough) - k - 1] - 1e-9 * length]
            # Summed the same way for every row, so that equal vectors get equal scores in all blocks.
            scores = (self.vectors[rows] * query).sum(axis=1) / (self.lengths[rows] * length)
            starts = self.ends[rows - 1] * (rows > 0)
            takes = np.minimum(self.ends[rows] - starts, k + 1)
            at = np.repeat(starts - np.cumsum(takes) + takes, takes) + np.arange(takes.sum())
            members, scores = self.ids[at], np.repeat(scores, takes)
            other = members != own
            top = best(scores[other], members[other], k)
            yield np.full(len(top), own), members[other][top], scores[other][top]


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding",
    trees: int = 64, depth: int = 4, enough: int = 1_000, seed: int = 11,
) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries``, never the row with the query's own id.

    Returns query_id, rank (from 1), vec_id and score, the cosine of the original vectors; equal scores rank
    by id. Every block of vectors is searched, in each of them at least ``enough`` distinct vectors or all that share
    a first symbol with the query. Ids alone decide which block a vector is in, so the result is the same on any cluster.
    Rows with a NULL id or a vector that is NULL, empty, zero or not finite take no part; repeated query rows
    count once; other columns are ignored; vectors of different lengths raise an error.
    """
    def parts(df: DataFrame, rows: int) -> DataFrame:
        some = df.select(id_column, vector_column)
        count = -(-df.count() * 10 // (9 * rows))  # a tenth of room, since hashing does not deal evenly
        return some.repartition(max(1, count), id_column).sortWithinPartitions(id_column, vector_column)

    held = blocks(parts(vectors, BLOCK_ROWS), id_column, vector_column, BLOCK_ROWS)
    passing = blocks(parts(queries.dropDuplicates([id_column]), QUERY_ROWS), id_column, vector_column, QUERY_ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for is_held, ids, values in met_blocks(batches):
            some = values.any(axis=1)
            ids, values = ids[some], values[some]
            if is_held:
                block = Block(ids, values, trees, depth, seed) if len(ids) else None
            elif block is not None and len(ids):
                yield found(*map(np.concatenate, zip(*block.nearest(ids, values, k, enough), strict=True)))

    return ranked(meet(held, passing).mapInArrow(run, FOUND_SCHEMA.format(kind="double")), k)
