"""Words of whole texts as 64-bit numbers, computed for many documents at once.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage
return. Everything works on the UTF-8 bytes of an Arrow column, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text worked on at once; a longer text makes a slice of its own.
SLICE_BYTES = 2 << 20
CACHED_BYTES = 1 << 16
U64 = np.uint64
_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * U64(2) + U64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTES[_SPACE] = 0
_FOLDED = _BYTES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]
_BASE = U64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` holds words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over the output."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive rows of about ``size`` bytes each, with the first row's number; NULL becomes an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(texts):
        done = ends[row - 1] if row else 0
        after = max(row + 1, int(np.searchsorted(ends, done + size, "right")))
        yield row, texts[row:after]
        row = after


def find_words(texts: pa.Array) -> Words:
    """The words of each text of a large_string array without NULLs."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)  # a word ends where its text does
    edge[bounds] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:-1]
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(opens)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds))


def hash_words(words: Words, fold_case: bool = False) -> np.ndarray:
    """A 64-bit number for each word; ``fold_case`` takes A to Z as a to z."""
    table = _FOLDED if fold_case else _BYTES
    hashes = np.zeros(len(words.starts), np.uint64)
    gaps = np.diff(words.starts, append=len(words.data))
    # Each place has a factor of its own; powers of one number would let patterns such as abba baab cancel out.
    factors = mix(np.arange(1, int(gaps.max(initial=0)) + 2, dtype=np.uint64) * _BASE) | U64(1)
    word = 0
    while word < len(hashes):  # parts small enough for the processor's cache
        begin = int(words.starts[word])
        after = max(word + 1, int(np.searchsorted(words.starts, begin + CACHED_BYTES)))
        end = int(words.starts[after]) if after < len(hashes) else len(words.data)
        starts = words.starts[word:after] - begin
        place = np.arange(end - begin) - np.repeat(starts, gaps[word:after])
        hashes[word:after] = np.add.reduceat(table.take(words.data[begin:end]) * factors.take(place), starts)
        word = after
    return mix(hashes + (words.ends - words.starts).astype(np.uint64))
