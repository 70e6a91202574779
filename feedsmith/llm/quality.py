"""Scores the quality of whole texts with a kernel ridge classifier over document statistics.

Random Fourier features stand in for a Gaussian kernel, so fitting needs only sums over the labelled rows:
every partition adds up its part of the normal equations. Raw scores become probabilities by an isotonic
fit on labelled rows kept out of those sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.batches import map_rows, stored
from feedsmith.llm.word_bpe import release_memory
from feedsmith.llm.words import find_words, hash_words, mix, text_slices

# Labelled rows to fit on, at most about this many, taken by a hash of the id.
FIT_ROWS = 500_000
FIT_PARTS = 12
FEATURES = 384
RIDGE = 1e-3
# One labelled row in this many is kept for the isotonic fit.
CALIBRATE_EVERY = 4
SEED = 5

# Groups of characters whose share of a text is a statistic each.
MARKS = ["|", "!", "#$%&*", ".,;:?", "\n", "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "()[]{}<>/\\=+_@^~`\"'-"]
STATISTICS = 10 + len(MARKS)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of statistics for each text of a slice, all zero for a text without words."""
    words = find_words(texts)
    hashes = hash_words(words)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    bounds = (bounds - bounds[0]).tolist()
    first = words.first.tolist()
    triples = np.zeros(len(hashes), np.uint64)
    if len(hashes) > 2:
        triples[:-2] = mix(hashes[:-2] * np.uint64(3) + mix(hashes[1:-1] * np.uint64(5) + mix(hashes[2:])))
    groups = np.zeros((256, len(MARKS)))
    for i, marks in enumerate(MARKS):
        groups[list(marks.encode()), i] = 1
    rows = np.zeros((len(texts), STATISTICS))
    for t in range(len(texts)):
        a, b = first[t], first[t + 1]
        n = b - a
        if not n:
            continue
        counts = np.bincount(words.data[bounds[t]:bounds[t + 1]], minlength=256)
        size = bounds[t + 1] - bounds[t]
        shares = counts[counts > 0] / size
        sizes = words.ends[a:b] - words.starts[a:b]
        ordered = np.sort(hashes[a:b])
        runs = np.diff(np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1], [True]))))
        some = np.sort(triples[a:b - 2]) if n > 2 else ordered[:1]
        rows[t, :10] = (
            np.log1p(size), np.log1p(n), sizes.mean(), sizes.std(), counts[128:].sum() / size,
            -(shares * np.log2(shares)).sum(), np.log1p(len(runs)) / np.log1p(n), runs.max() / n,
            (hashes[a + 1:b] == hashes[a:b - 1]).mean() if n > 1 else 0.0,
            1 - (np.count_nonzero(some[1:] != some[:-1]) + 1) / len(some),
        )
        rows[t, 10:] = np.sqrt(counts @ groups / size)
    return rows


def statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and the statistics (binary doubles) of each whole text; a NULL text counts as empty."""
    kind = docs.schema[id_column].dataType.simpleString()

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        release_memory()
        for row, texts in text_slices(batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[row:row + len(texts)],
                 pa.array([r.tobytes() for r in text_statistics(texts)], pa.binary())], [id_column, "statistics"],
            )

    return map_rows(docs.select(id_column, text_column), convert, f"`{id_column}` {kind}, statistics binary")


@dataclass
class QualityModel:
    """Scales statistics, projects them, and maps the raw score to a probability."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray | None = None
    raw: np.ndarray | None = None
    probability: np.ndarray | None = None

    def features(self, rows: np.ndarray) -> np.ndarray:
        """Cosines whose products average to a Gaussian kernel of the scaled statistics."""
        random = np.random.default_rng(SEED)
        directions = random.normal(size=(STATISTICS, FEATURES)) / np.sqrt(STATISTICS)
        scaled = np.clip((rows - self.mean) / self.spread, -8, 8)
        waves = np.cos(scaled @ directions + random.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES)
        return np.column_stack([waves, np.ones(len(rows))])

    def raw_scores(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_scores(rows), self.raw, self.probability)


def unpack(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, STATISTICS)


def partition_sums(rows: DataFrame, sums) -> np.ndarray:
    """``sums(statistics, labels)`` added up in each partition, then over the few partitions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + sums(unpack(batch.column(0)), batch.column(1).to_numpy())
        if not isinstance(total, int):
            yield pa.RecordBatch.from_pylist([{"total": total.tobytes()}])

    parts = rows.select("statistics", "label").mapInArrow(run, "total binary").collect()
    return np.sum([np.frombuffer(p["total"], np.float64) for p in parts], axis=0)


def isotonic(raw: np.ndarray, positive: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing steps nearest to the shares of positives, over bins in order of their raw score."""
    steps: list[list[float]] = []  # positives, rows, sum of raw scores
    for x, p, n in zip(raw, positive, count, strict=True):
        steps.append([p, n, x * n])
        while len(steps) > 1 and steps[-2][0] * steps[-1][1] >= steps[-1][0] * steps[-2][1]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last, strict=True)]
    table = np.array(steps)
    return table[:, 2] / table[:, 1], (table[:, 0] + 0.5) / (table[:, 1] + 1)


def fit(
    stats: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "quality",
    fit_rows: int = FIT_ROWS,
) -> QualityModel | None:
    """Fit on the rows of :func:`statistics` that ``labels`` marks 1 or 0; other and NULL labels are ignored.

    Of more than ``fit_rows`` labelled rows, a share of about that many is used, chosen by a hash of the id.
    Returns None where either label is missing, since nothing can be learnt then.
    """
    marked = labels.where(F.col(label_column).isin(0, 1)).select(id_column, F.col(label_column).cast("double").alias("label"))
    share = min(1.0, fit_rows / max(1, marked.count()))
    draw = F.pmod(F.xxhash64(F.lit(SEED), id_column), F.lit(1 << 20))
    some = marked.where(draw < int(share * (1 << 20)))
    rows = stored(
        stats.join(some, id_column).select("statistics", "label", F.pmod(draw, F.lit(CALIBRATE_EVERY)).alias("fold"))
        .repartition(FIT_PARTS), "labelled",
    )
    if rows.agg(F.countDistinct("label")).first()[0] < 2:
        return None
    moments = partition_sums(rows, lambda x, y: np.concatenate([[len(x)], x.sum(axis=0), (x * x).sum(axis=0)]))
    mean = moments[1:1 + STATISTICS] / moments[0]
    spread = np.sqrt(np.maximum(moments[1 + STATISTICS:] / moments[0] - mean ** 2, 0))
    model = QualityModel(mean, np.where(spread > 1e-9, spread, 1.0))

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return (z.T @ np.column_stack([z, y])).ravel()

    learnt = rows.where("fold != 0")
    if learnt.isEmpty() or rows.where("fold = 0").isEmpty():
        learnt, held = rows, rows  # too few rows to keep some out
    else:
        held = rows.where("fold = 0")
    sums = partition_sums(learnt, equations).reshape(FEATURES + 1, FEATURES + 2)
    penalty = RIDGE * np.trace(sums[:, :-1]) / (FEATURES + 1) * np.eye(FEATURES + 1)
    model.weights = np.linalg.solve(sums[:, :-1] + penalty, sums[:, -1])

    def histogram(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        bins = np.clip((model.raw_scores(x) + 1) * 1000, 0, 2999).astype(int)
        return np.concatenate([np.bincount(bins, weights=y, minlength=3000), np.bincount(bins, minlength=3000)])

    positive, count = partition_sums(held, histogram).reshape(2, 3000)
    used = np.flatnonzero(count)
    model.raw, model.probability = isotonic((used + 0.5) / 1000 - 1, positive[used], count[used])
    return model


def score(stats: DataFrame, model: QualityModel | None, id_column: str = "doc_id") -> DataFrame:
    """The id and ``score``, the probability of label 1, of each row of :func:`statistics`; 1 without a model."""
    kind = stats.schema[id_column].dataType.simpleString()

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = unpack(batch.column(1))
        scores = np.ones(len(rows)) if model is None else model.scores(rows)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], [id_column, "score"])

    return map_rows(stats.select(id_column, "statistics"), convert, f"`{id_column}` {kind}, score double")


def keep_good(docs: DataFrame, model: QualityModel | None, least: float, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose whole text scores ``least`` or more, unchanged; all of them without a model."""
    if model is None:
        return docs
    place = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column(place)) if batch.num_rows else ():
                good = model.scores(text_statistics(texts)) >= least
                yield batch.slice(row, len(texts)).filter(pa.array(good))

    return docs.mapInArrow(run, docs.schema)
