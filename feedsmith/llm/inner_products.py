"""Exact top-k search by inner product over vectors in descending order of length.

Queries are held in blocks while all vectors pass, the longest first. Both are rotated onto the main axes
of the longest vectors, so the first few coordinates carry most of a product; the rest is at most the
product of the two remainders' lengths (Cauchy-Schwarz). Only pairs whose bound reaches the query's k-th
best score so far are computed in full, and queries that even the next block's longest vector cannot
improve are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.vectors import FOUND_SCHEMA, best, blocks, found, meet, met_blocks, ranked, spread

BLOCK_ROWS = 4_096
QUERY_ROWS = 4_096
# Share of pairs above which a full product is cheaper than computing the pairs one by one.
DENSE = 0.02
EXACT = 2.0 ** 53


class TopProducts:
    """The best products of a block of queries with the vectors that have passed."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int, head: int, whole: bool):
        self.ids, self.queries, self.k, self.head = ids, queries, k, head
        self.kind = np.int64 if whole else np.float64  # of the scores
        self.lengths = np.sqrt((queries * queries).sum(axis=1))
        lowest = np.iinfo(np.int64).min if whole else -np.inf
        self.least = np.full(len(ids), lowest, self.kind)  # the k-th best score of each query
        self.top = [(np.zeros(0, np.int64), np.zeros(0, self.kind))] * len(ids)
        self.axes = None

    def turn(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first coordinates on the main axes, and the length of the remainder."""
        turned = vectors @ self.axes
        rest = turned[:, self.head:]
        return turned[:, :self.head], np.sqrt((rest * rest).sum(axis=1))

    def exact(self, queries: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Both as numbers whose products and sums are exact: doubles do up to 2**53, and are faster."""
        largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * vectors.shape[1]
        if self.kind == np.float64 or largest < EXACT:
            return queries, vectors
        return queries.astype(np.int64), vectors.astype(np.int64)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        if self.axes is None:
            self.axes = np.linalg.svd(vectors.T @ vectors)[0]
            self.turned = self.turn(self.queries)
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        slack = 1e-9 * self.lengths * lengths.max() + 1e-9
        live = np.flatnonzero(self.lengths * lengths.max() + slack >= self.least)
        if not len(live):
            return
        head, rest = self.turn(vectors)
        bound = self.turned[0][live] @ head.T
        bound += np.outer(self.turned[1][live], rest)
        hopeful = bound >= (self.least - slack)[live, None]
        if hopeful.mean() > DENSE:
            queries, vectors = self.exact(self.queries[live], vectors)
            scores = (queries @ vectors.T).astype(self.kind)
            hopeful &= scores >= self.least[live, None]
            rows, columns = np.nonzero(hopeful)
            scores = scores[rows, columns]
        else:
            rows, columns = np.nonzero(hopeful)
            pairs = self.exact(self.queries[live[rows]], vectors[columns])
            scores = np.einsum("ij,ij->i", *pairs).astype(self.kind)
        ends = np.searchsorted(rows, np.arange(len(live) + 1))
        for i, q in enumerate(live.tolist()):
            a, b = ends[i], ends[i + 1]
            if a < b:
                new = ids[columns[a:b]]
                other = new != self.ids[q]
                known, known_scores = self.top[q]
                all_ids = np.concatenate([known, new[other]])
                all_scores = np.concatenate([known_scores, scores[a:b][other]])
                top = best(all_scores, all_ids, self.k)
                self.top[q] = all_ids[top], all_scores[top]
                if len(top) == self.k:
                    self.least[q] = all_scores[top[-1]]

    def rows(self) -> pa.RecordBatch:
        sizes = [len(ids) for ids, _ in self.top]
        return found(
            np.repeat(self.ids, sizes), np.concatenate([i for i, _ in self.top]),
            np.concatenate([s for _, s in self.top]),
        )


def top_products(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding",
    levels: float | None = None, head: int = 16,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each of ``queries``, exactly.

    With ``levels``, components are taken as ``floor(levels * x)`` and whole-number products below 2**63 are
    exact. Returns query_id, rank (from 1), vec_id and score; equal scores rank by id; the row with the
    query's own id is no candidate. Rows with a NULL id or a vector that is NULL, empty or not finite take no
    part; repeated query rows count once; other columns are ignored; vectors of different lengths raise an error.
    """
    spark = vectors.sparkSession
    squares = F.aggregate(vector_column, F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    lengths = vectors.select(id_column, vector_column, squares.alias("squares"))
    parts = spread(vectors.count(), BLOCK_ROWS * 4, spark)
    ordered = lengths.repartitionByRange(parts, F.desc("squares")).sortWithinPartitions(F.desc("squares"))
    passing = blocks(ordered, id_column, vector_column, BLOCK_ROWS, levels)
    some = queries.dropDuplicates([id_column]).select(id_column, vector_column)
    held = blocks(
        some.repartition(spread(queries.count(), QUERY_ROWS, spark)), id_column, vector_column, QUERY_ROWS, levels
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = None
        for is_held, ids, values in met_blocks(batches):
            if is_held:
                if top is not None:
                    yield top.rows()
                top = TopProducts(ids, values, k, head, levels is not None)
            else:
                top.add(ids, values)
        if top is not None:
            yield top.rows()

    return ranked(meet(held, passing).mapInArrow(run, FOUND_SCHEMA.format(kind="double" if levels is None else "long")), k)
