"""Packs tokenized documents into sequences of a fixed length, shortest pack first over the length histogram.

Documents are cut at multiples of the sequence length, so only their last pieces need packing. The
histogram of piece lengths has at most one entry per length, however many documents there are: it is
packed on the driver, longest lengths first, each into the packs with the most room, as patterns with
counts. Pieces of one length then take the places of that length in order of their rank.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.llm.batches import map_rows, stored
from feedsmith.llm.word_bpe import word_bpe
from feedsmith.llm.words import text_slices

END_ID = 1


class Places(NamedTuple):
    """Places for pieces of one length: ranks from ``ranks[i]`` on go to sequences from ``sequences[i]`` on."""

    ranks: np.ndarray
    sequences: np.ndarray
    offsets: np.ndarray


def pack_histogram(histogram: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """Patterns as (how many sequences, the lengths in each), for a count of pieces by length."""
    room: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    rooms: list[int] = []  # the keys of ``room`` that have patterns, ascending

    def keep(left: int, count: int, lengths: list[int]) -> None:
        if not room[left]:
            bisect.insort(rooms, left)
        room[left].append((count, lengths))

    for length in sorted(histogram, reverse=True):
        pieces = histogram[length]
        while pieces:
            if not rooms or rooms[-1] < length:
                opened = -(-pieces // (size // length))
                keep(size - length, opened, [length])
                pieces -= opened
                continue
            left = rooms[-1]
            count, lengths = room[left].pop()
            if not room[left]:
                rooms.pop()
            placed = min(count, pieces)
            if count > placed:
                keep(left, count - placed, lengths)
            keep(left - length, placed, [*lengths, length])
            pieces -= placed
    return [p for left in rooms for p in room[left]]


def places(patterns: list[tuple[int, list[int]]]) -> dict[int, Places]:
    """For each length, where the pieces of each rank go."""
    rows: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    ranks: dict[int, int] = defaultdict(int)
    sequence = 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            rows[length].append((ranks[length], sequence, offset))
            ranks[length] += count
            offset += length
        sequence += count
    return {length: Places(*(np.array(c, np.int64) for c in zip(*r, strict=True))) for length, r in rows.items()}


def cut_pieces(docs: DataFrame, tokenizer: str, size: int, id_column: str, text_column: str) -> DataFrame:
    """Every document's pieces, each with its rank among the pieces of its length in the same input partition."""
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, part, seen = word_bpe(tokenizer), TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        end, step = np.array([END_ID], "<u4").tobytes(), 4 * size
        for batch in batches:
            for row, texts in text_slices(batch.column(1)) if batch.num_rows else ():
                encoded = bpe.encode_texts(texts)
                data, bounds = encoded.ids().tobytes(), (encoded.first * 4).tolist()
                owner, start, length, crc = [], [], [], []
                for t, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    ids = data[a:b] + end
                    for at in range(0, len(ids), step):
                        piece = ids[at:at + step]
                        owner.append(t)
                        start.append(at // 4)
                        length.append(len(piece) // 4)
                        crc.append(zlib.crc32(piece))
                lengths = np.array(length)
                order = np.argsort(lengths, kind="stable")
                ordered = lengths[order]
                ranks = np.empty(len(order), np.int64)
                ranks[order] = np.arange(len(order)) - np.searchsorted(ordered, ordered) + seen[ordered]
                seen += np.bincount(lengths, minlength=size + 1)
                tokens = encoded.counts()[owner] + 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.array(owner) + row)), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(crc, pa.int64()), pa.array(tokens),
                     pa.array(np.full(len(owner), part, np.int64)), pa.array(ranks)],
                    [id_column, "start", "length", "ids_crc32", "doc_tokens", "part", "rank"],
                )

    return docs.select(id_column, text_column).mapInArrow(
        run, f"`{id_column}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, part long, rank long"
    )


def pack(
    docs: DataFrame, tokenizer: str, size: int = 2048, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Place every token of ``docs``, each text followed by the end id, in sequences of at most ``size`` tokens.

    Returns one row per piece: the id, ``start`` and ``length`` in its document's ids, ``ids_crc32`` of
    the piece's ids as unsigned little-endian 32-bit numbers, ``doc_tokens``, ``sequence_id`` and
    ``offset`` there. A NULL or empty text is a piece of one end id; repeated rows and NULL ids are packed
    like any other; other columns are ignored; no rows give no pieces.
    """
    pieces = stored(cut_pieces(docs, tokenizer, size, id_column, text_column), "pieces")
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("pieces"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    by_length = places(pack_histogram(histogram, size))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "part", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("earlier"))
    ranked = pieces.join(offsets, ["length", "part"]).select(
        id_column, "start", "length", "ids_crc32", "doc_tokens", (F.col("rank") + F.col("earlier")).alias("rank")
    )
    kind = docs.schema[id_column].dataType.simpleString()

    def place(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lengths, ranks = batch.column(2).to_numpy(), batch.column(5).to_numpy()
        sequence, offset = np.empty(len(ranks), np.int64), np.empty(len(ranks), np.int64)
        order = np.argsort(lengths, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            at = by_length[int(lengths[rows[0]])]
            place = np.searchsorted(at.ranks, ranks[rows], "right") - 1
            sequence[rows] = at.sequences[place] + ranks[rows] - at.ranks[place]
            offset[rows] = at.offsets[place]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:5], pa.array(sequence), pa.array(offset)],
            [*batch.schema.names[:5], "sequence_id", "offset"],
        )

    return map_rows(
        ranked, place, f"`{id_column}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
        "sequence_id long, offset long",
    )
