"""Exact token counts at every prefix of a text, for budget and truncation questions.

Words are encoded separately, so the count at a prefix is that of the whole words before it plus that of the begun
word. :meth:`WordBpe.walk` keeps the latter for every prefix of a word while it encodes it. Stored is by how much
the count changes with each byte; adding these steps up answers any budget, and nothing is encoded again.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedsmith.llm.batches import map_rows
from feedsmith.llm.word_bpe import KNOWN_WORDS, WordBpe, WordTable, word_bpe
from feedsmith.llm.words import find_words, hash_words, text_slices

STEP = np.int16
# White space beyond ASCII parts words, too, but is left to the tokenizer.
WIDE_SPACE = re.compile("([\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+)")


class Part(NamedTuple):
    """A piece of a word that is encoded by itself, and where it lies in the normalised bytes."""

    piece: str | int
    begin: int
    end: int


def clusters(word: str) -> Iterator[str]:
    """Characters with the marks that normalisation may join to them."""
    begin = 0
    for i in range(1, len(word)):
        c = word[i]
        if c < "\u0300" or not (unicodedata.combining(c) or "\u1160" <= c <= "\u11ff" or unicodedata.category(c)[0] == "M"):
            yield word[begin:i]
            begin = i
    yield word[begin:]


def word_parts(bpe: WordBpe, word: str) -> list[Part]:
    at, parts = 0, []
    for piece in bpe.pieces(word):
        size = len(piece) if isinstance(piece, str) else len(bpe.names[piece])
        parts.append(Part(piece, at, at + size))
        at += size
    return parts


def word_prefix_counts(bpe: WordBpe, word: str, known: dict[str, list[int]] | None = None) -> list[int]:
    """``counts[j]``: tokens of the first ``j`` characters of a word, for every ``j``.

    ``known`` has the counts of pieces that were walked before. What stands before a piece never depends on what
    follows it, so the count in the middle of a piece is that of the pieces before it and of its own prefix. A begun
    contraction, special token or joined character reads differently than when it is complete; these few prefixes
    are encoded from the piece before them on.
    """
    known = {} if known is None else known
    parts = word_parts(bpe, word)
    new = {p.piece for p in parts if isinstance(p.piece, str) and p.piece not in known}
    known.update((piece, counts[1:]) for piece, _, counts in bpe.walk(new, every_prefix=True))
    by_byte, sure, done = [0], [True], 0
    for part in parts:
        if isinstance(part.piece, str):
            whole = not (part.piece[0] == "'" and part.piece[1:].isalpha())
            by_byte += [done + c for c in known[part.piece]]
            done = by_byte[-1]
        else:
            whole = False
            by_byte += [done] * (part.end - part.begin - 1) + [done + 1]
            done += 1
        sure += [whole] * (part.end - part.begin - 1) + [True]
    counts, place, at, before = [0], 0, 0, 0
    char_at = {0: 0}  # where the normalised bytes of a character begin
    for cluster in clusters(word):
        begin = place
        place += len(normalised(bpe, cluster).encode())
        for i in range(1, len(cluster) + 1):
            if i == len(cluster) and place < len(sure) and sure[place]:
                counts.append(by_byte[place])
                continue
            while before + 1 < len(parts) and parts[before + 1].end <= begin:
                before += 1
            first = max(0, before - (parts[before].end > begin))
            while parts[first].begin not in char_at:  # it begins within a character's normalised form
                first -= 1
            start = parts[first].begin
            tail = bpe.encode_words([word[char_at[start]:at + i]])[0]
            counts.append(by_byte[start] + len(tail))
        at += len(cluster)
        char_at[place] = at
    return counts


@lru_cache(maxsize=100_000)
def _normalised(library: object, cluster: str) -> str:
    return library.normalizer.normalize_str(cluster)


def normalised(bpe: WordBpe, cluster: str) -> str:
    if any(t.startswith(cluster) for t in bpe.special) or cluster.isascii():
        return cluster.lower()
    return _normalised(bpe.library, cluster)


def latin_steps(word: bytes, parts: list[str], known: dict[str, list[int]]) -> tuple[int, ...]:
    """The steps of a word whose parts have a count for each of its bytes."""
    steps, at, done, last = [], 0, 0, 0
    for part in parts:
        for count in known[part]:
            at += 1
            if at < len(word) and word[at] & 0xC0 == 0x80:  # the character goes on
                steps.append(0)
            else:
                steps.append((done + count - last) & 0xFFFF)
                last = done + count
        done = last
    return tuple(steps)


class PrefixCounter:
    """Steps of the words that a Python worker has met."""

    def __init__(self, path: str):
        self.bpe = word_bpe(path)
        self.table = WordTable(1 << 16)

    def word_steps(self, words: list[str]) -> list[tuple[int, ...]]:
        """By how much the count changes with each byte of each word; a character's change is at its last byte."""
        latin = [self.bpe._latin_pieces(w) if self.bpe.latin else None for w in words]
        pieces = {p for parts in latin if parts for p in parts}
        known = {piece: counts[1:] for piece, _, counts in self.bpe.walk(pieces, every_prefix=True)}
        return [self._steps(word, parts, known) for word, parts in zip(words, latin, strict=True)]

    def _steps(self, word: str, parts: list[str] | None, known: dict[str, list[int]]) -> tuple[int, ...]:
        if parts:
            return latin_steps(word.encode(), parts, known)
        counts = [0]
        for i, text in enumerate(WIDE_SPACE.split(word)):
            done = counts[-1]
            counts += [done] * len(text) if i % 2 else [done + c for c in word_prefix_counts(self.bpe, text, known)[1:]]
        steps = np.diff(np.array(counts))
        if not word.isascii():
            by_byte = np.zeros(len(word.encode()), np.int64)
            by_byte[np.cumsum([len(c.encode()) for c in word]) - 1] = steps
            steps = by_byte
        return tuple(steps.astype(STEP).view(np.uint16).tolist())

    def steps(self, texts: pa.Array) -> np.ndarray:
        """The steps of all bytes of a slice of texts."""
        words = find_words(texts)
        keys = hash_words(words)
        if self.table.rows > KNOWN_WORDS or self.table.used > 16 * KNOWN_WORDS:
            self.table = WordTable(1 << 16)
        rows = self.table.find(keys)
        new = np.flatnonzero(rows < 0)
        if len(new):
            distinct, at = np.unique(keys[new], return_index=True)
            data, at = words.data.tobytes(), new[at]
            spans = zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)
            self.table.add(distinct, self.word_steps([data[a:b].decode() for a, b in spans]))
            rows[new] = self.table.find(keys[new])
        sizes = words.ends - words.starts
        before = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum())
        found = np.zeros(len(words.data), STEP)
        found[place + np.repeat(words.starts - before, sizes)] = self.table.ids.view(STEP)[
            place + np.repeat(self.table.starts[rows] - before, sizes)
        ]
        return found


@lru_cache(maxsize=1)
def prefix_counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def fitting_bytes(steps: np.ndarray, text: bytes | None, limit: int) -> int:
    """Bytes of the longest prefix with ``limit`` tokens at most; ``text`` tells where characters end."""
    fits = np.flatnonzero(np.cumsum(steps, dtype=np.int64) <= limit)
    kept = int(fits[-1]) + 1 if len(fits) else 0
    while text is not None and 0 < kept < len(text) and text[kept] & 0xC0 == 0x80:
        kept -= 1
    return kept


def prefix_counts(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id and text, ``n_tokens`` and ``steps``, from which :func:`cut_to` answers any budget.

    ``steps`` (binary) holds a signed 16-bit number for every UTF-8 byte of the text: by how much the number of
    tokens changes with it. NULL texts have none; NULL ids and repeated rows are kept; other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(tokenizer)
        for row, texts in text_slices(batch.column(1)):
            data = counter.steps(texts)
            ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)).tolist()
            own = [data[a:b] for a, b in zip([0, *ends], ends, strict=False)]
            yield pa.RecordBatch.from_arrays(
                [*(c[row:row + len(texts)] for c in batch.columns), pa.array([int(s.sum()) for s in own], pa.int64()),
                 pa.array([s.tobytes() for s in own], pa.binary())], [id_column, text_column, "n_tokens", "steps"],
            )

    return map_rows(
        docs.select(id_column, text_column), convert, f"`{id_column}` {kind}, `{text_column}` string, n_tokens long, steps binary"
    )


def cut_to(counts: DataFrame, limit: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and the longest prefix of each text of :func:`prefix_counts` that has ``limit`` tokens at most."""
    kind = counts.schema[id_column].dataType.simpleString()

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        cut = []
        for text, steps in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            data = None if text is None else text.encode()
            cut.append(None if data is None else data[:fitting_bytes(np.frombuffer(steps, STEP), data, limit)].decode())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cut, pa.string())], [id_column, text_column])

    return map_rows(counts.select(id_column, text_column, "steps"), convert, f"`{id_column}` {kind}, `{text_column}` string")


def count_tokens(
    docs: DataFrame, tokenizer: str, limit: int = 2048, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Tokens of each whole text, and where to cut the texts that have more than ``limit``.

    Returns one row per input row: the id, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` and
    ``fitting_bytes``, the length of the longest prefix that fits (the whole text if it does). A NULL text
    counts as empty; long texts count whole; a NULL id is kept; repeated rows give repeated results; other columns
    are ignored; an empty table gives no rows.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(tokenizer)
        for row, texts in text_slices(batch.column(1)):
            steps = counter.steps(texts)
            sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.cumsum(sizes)
            before = np.zeros(len(steps) + 1, np.int64)
            np.cumsum(steps, out=before[1:])
            counts = before[ends] - before[ends - sizes]
            fitting = sizes.copy()
            for t in np.flatnonzero(counts > limit).tolist():
                fitting[t] = fitting_bytes(steps[ends[t] - sizes[t]:ends[t]], texts[t].as_py().encode(), limit)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[row:row + len(texts)], pa.array(sizes), pa.array(counts), pa.array(counts > limit),
                 pa.array(fitting)],
                [id_column, "n_bytes", "n_tokens", "over_limit", "fitting_bytes"],
            )

    return map_rows(
        docs.select(id_column, text_column), convert,
        f"`{id_column}` {kind}, n_bytes long, n_tokens long, over_limit boolean, fitting_bytes long",
    )
