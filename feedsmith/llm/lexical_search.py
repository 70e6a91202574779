"""Exact ranked search for words, with geometric blocks in every term's posting list.

Documents are held as vectors of term weights, some thousands at a time. Documents near each other follow one
another, and each term's posting list is cut in that order into blocks of similar documents. A block stores the
largest value of every coordinate that is ever asked for together with its term. No document of the block can
score higher than these values do, so a block is skipped only when its bound is below the item's worst hit so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.llm.batches import map_rows, stored
from feedsmith.llm.vectors import best
from feedsmith.llm.word_bpe import release_memory
from feedsmith.llm.words import text_slices

# Items searched in one pass over the documents; more take further passes.
PASS_ITEMS = 256
# Cells of the document vectors that a task holds at once, at four bytes each.
HELD_CELLS = 16 << 20
LEADERS = 64
BLOCK_DOCUMENTS = 32

# ASCII letters, in lower case, ASCII digits and all other characters beyond ASCII make up terms.
TERM_BYTES = bytes(
    b + 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
)


def split_terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


class Items(NamedTuple):
    """The items of one pass: ids, the numbers of their terms, and how often each has them."""

    ids: pa.Array
    terms: list[np.ndarray]
    repeats: list[np.ndarray]
    number: dict[bytes, int]

    @classmethod
    def read(cls, table: pa.Table) -> Items:
        ids, texts = (table.column(i).combine_chunks() for i in range(2))
        number: dict[bytes, int] = {}
        terms, repeats = [], []
        for text in texts.to_pylist():
            own = [number.setdefault(t, len(number)) for t in split_terms((text or "").encode())]
            distinct, counts = np.unique(np.array(own, np.int64), return_counts=True)
            terms.append(distinct)
            repeats.append(counts)
        return cls(ids, terms, repeats, number)


def forward_index(docs: DataFrame, number: dict[bytes, int], id_column: str, text_column: str) -> DataFrame:
    """Each document's id, its number of terms, and how often it has those that are asked for."""
    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        release_memory()
        for row, texts in text_slices(batch.column(1)):
            lengths, terms, counts = [], [], []
            for text in texts.cast(pa.large_binary()).to_pylist():
                words = split_terms(text)
                known = np.fromiter(map(number.get, words, repeat(-1)), np.int32, len(words))
                distinct, times = np.unique(known[known >= 0], return_counts=True)
                lengths.append(len(words))
                terms.append(distinct.tobytes())
                counts.append(times.astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[row:row + len(texts)].cast(pa.int64()), pa.array(lengths, pa.int64()),
                 pa.array(terms, pa.binary()), pa.array(counts, pa.binary())], ["id", "length", "terms", "counts"],
            )

    return map_rows(docs.select(id_column, text_column), convert, "id long, length long, terms binary, counts binary")


def term_weights(index: DataFrame, terms: int) -> tuple[np.ndarray, int, int]:
    """The weight of each term, the number of documents that have terms, and the number of all their terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(terms, np.int64)
        for batch in batches:
            holding += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=terms)
        some = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(holding[some])], ["term", "documents"])

    documents, length = index.where("length > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(terms, np.int64)
    counted = index.select("terms").mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents"))
    for term, number in counted.collect():  # one row for each term of a pass at most
        holding[term] = number
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()]
    return np.array(weights, np.float64), documents, length


class Shard:
    """Some documents with the blocks of every posting list."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, partners: list[np.ndarray]):
        order = similar_order(values)
        self.ids, self.values = ids[order], values[order]
        documents, terms = np.nonzero(self.values)
        by_term = np.argsort(terms, kind="stable")
        self.documents = documents[by_term]
        ends = np.cumsum(np.bincount(terms, minlength=len(partners)))
        self.starts: list[np.ndarray] = []  # of each term's blocks
        self.highest: list[np.ndarray] = []  # of each block, by the term's partners
        self.ends = ends
        for term, end in enumerate(ends.tolist()):
            begin = int(ends[term - 1]) if term else 0
            starts = np.arange(begin, end, BLOCK_DOCUMENTS)
            self.starts.append(starts)
            own = self.values[np.ix_(self.documents[begin:end], partners[term])] if begin < end else None
            self.highest.append(None if own is None else np.maximum.reduceat(own, starts - begin, axis=0))


def similar_order(values: np.ndarray) -> np.ndarray:
    """The rows so that similar ones are close: by their nearest leader, the leaders chained by similarity."""
    lengths = np.sqrt(np.einsum("ij,ij->i", values, values))
    leaders = np.unique(np.linspace(0, len(values) - 1, LEADERS).astype(int))
    near = values @ values[leaders].T / np.maximum(np.outer(lengths, lengths[leaders]), 1)
    between, chain = near[leaders], [0]
    left = np.arange(1, len(leaders))
    while len(left):
        following = int(between[chain[-1], left].argmax())
        chain.append(int(left[following]))
        left = np.delete(left, following)
    place = np.argsort(chain)
    nearest = near.argmax(axis=1)
    return np.lexsort((-near.max(axis=1), place[nearest]))


class Search:
    """The best documents of every item among those that have passed."""

    def __init__(self, items: Items, weights: np.ndarray, k: int):
        self.items, self.k = items, k
        self.factors = [weights[t] * r for t, r in zip(items.terms, items.repeats, strict=True)]
        asked: list[list[np.ndarray]] = [[] for _ in weights]
        for terms in items.terms:
            for term in terms.tolist():
                asked[term].append(terms)
        self.partners = [np.unique(np.concatenate(a)) for a in asked]
        # Where an item's terms are among the partners of each of them.
        self.columns = [[np.searchsorted(self.partners[t], terms) for t in terms.tolist()] for terms in items.terms]
        self.top = [(np.zeros(0, np.int64), np.zeros(0))] * len(items.terms)
        self.scored = 0  # documents whose score was computed, over all items

    def add(self, ids: np.ndarray, values: np.ndarray) -> None:
        shard = Shard(ids, values, self.partners)
        for item, terms in enumerate(self.items.terms):
            self._search(shard, item, terms)

    def _search(self, shard: Shard, item: int, terms: np.ndarray) -> None:
        factors, bounds, starts, ends = self.factors[item], [], [], []
        for term, columns in zip(terms.tolist(), self.columns[item], strict=True):
            if (highest := shard.highest[term]) is not None:
                bounds.append(highest[:, columns] @ factors)
                starts.append(shard.starts[term])
                ends.append(np.minimum(shard.starts[term] + BLOCK_DOCUMENTS, shard.ends[term]))
        if not bounds:
            return
        bounds, starts, ends = map(np.concatenate, (bounds, starts, ends))
        order = np.argsort(-bounds)
        seen = np.zeros(len(shard.ids), dtype=bool)
        at, step = 0, 4
        while at < len(order):
            known, scores = self.top[item]
            least = scores[-1] if len(known) == self.k else 1
            blocks = order[at:at + step]
            blocks = blocks[bounds[blocks] >= least]
            if not len(blocks):
                return  # and no later block has a higher bound
            rows = np.concatenate([shard.documents[a:b] for a, b in zip(starts[blocks], ends[blocks], strict=True)])
            rows = np.unique(rows[~seen[rows]])
            seen[rows] = True
            self.scored += len(rows)
            found = shard.values[np.ix_(rows, terms)] @ factors
            good = found >= least
            known, scores = np.append(known, shard.ids[rows[good]]), np.append(scores, found[good])
            top = best(scores, known, self.k)
            self.top[item] = known[top], scores[top]
            at, step = at + step, 2 * step

    def rows(self) -> pa.RecordBatch:
        items = np.repeat(np.arange(len(self.top)), [len(ids) for ids, _ in self.top])
        ids, scores = (np.concatenate(x) for x in zip(*self.top, strict=True))
        return pa.RecordBatch.from_arrays(
            [self.items.ids.take(pa.array(items)), pa.array(ids), pa.array(scores.astype(np.int64))],
            ["item", "id", "score"],
        )


def search_pass(docs: DataFrame, items: Items, k: int, id_column: str, text_column: str) -> DataFrame:
    """The best documents of each partition for every item: rows (item, id, score)."""
    index = stored(forward_index(docs, items.number, id_column, text_column), "terms")
    weights, documents, length = term_weights(index, len(items.number))
    held = max(1, HELD_CELLS // max(1, len(weights)))

    def vectors(batch: pa.RecordBatch) -> np.ndarray:
        terms, counts = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.int32) for i in (2, 3))
        sizes = np.fromiter(map(len, batch.column(2).to_pylist()), np.int64, batch.num_rows) // 4
        # Rare in short texts counts most: 25 percent of the divisor are fixed, 75 percent follow the text's length.
        share = 25 + 75 * batch.column(1).to_numpy() * documents // length
        times = counts.astype(np.int64)
        values = np.zeros((batch.num_rows, len(weights)), np.float32)  # whole numbers below a million
        rows = np.repeat(np.arange(batch.num_rows), sizes)
        values[rows, terms] = 1_000_000_000 * times // (1000 * times + 8 * share[rows])
        return values

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(items, weights, k)
        waiting: list[pa.RecordBatch] = []

        def add() -> None:
            batch = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
            search.add(batch.column(0).to_numpy(), vectors(batch))
            waiting.clear()

        for batch in batches:
            for row in range(0, batch.num_rows, held):
                part = batch.slice(row, held)
                if waiting and sum(b.num_rows for b in waiting) + part.num_rows > held:
                    add()
                waiting.append(part)
        if waiting:
            add()
        yield search.rows()

    kind = pa_name(items.ids.type)
    asked = index.where("id is not null and octet_length(terms) > 0")
    return asked.mapInArrow(run, f"item {kind}, id long, score long")


def pa_name(kind: pa.DataType) -> str:
    from pyspark.sql.pandas.types import from_arrow_type

    return from_arrow_type(kind).simpleString()


def ranked_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text",
    query_id: str = "item_id", query_text: str = "text", pass_items: int = PASS_ITEMS,
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for the words of each item's text, exactly.

    Terms are runs of ASCII letters, in lower case, ASCII digits and characters beyond ASCII. A term weighs more
    the fewer documents hold it; its share in a score grows with its occurrences, less so in long texts. All is
    whole-number arithmetic, so scores are the same on every machine. Returns the item's id, ``rank`` (from 1),
    the document's id and ``score``; equal scores rank by id, a whole number.

    NULL and empty texts have no terms, and items without any get no rows. Long texts count whole. A document
    without an id counts in the statistics but is no hit; repeated documents are hits each; of items that share an
    id, the smallest text is searched, and an item without an id is left out. Other columns are ignored; an empty
    table gives no rows.
    """
    spark = docs.sparkSession
    asked = queries.where(F.col(query_id).isNotNull()).groupBy(F.col(query_id).alias("item"))
    asked = stored(asked.agg(F.min(query_text).alias("words")), "items")
    passes = -(-asked.count() // pass_items)
    kind = docs.schema[id_column].dataType
    found = spark.createDataFrame([], f"item {asked.schema['item'].dataType.simpleString()}, id long, score long")
    for number in range(passes):
        items = Items.read(asked.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).toArrow())
        if items.number:
            found = found.unionByName(search_pass(docs, items, k, id_column, text_column))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("item").alias(query_id), "rank", F.col("id").cast(kind).alias(id_column), "score"
    )
