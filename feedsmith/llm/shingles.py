"""Documents as sets of word shingles, and signatures that no two similar sets fail to share.

A set's shingles are dealt into classes by their hash. Two sets with a Jaccard similarity of ``percent``
differ in at most ``D`` shingles, so of ``D + m`` classes at least ``m`` are equal, whatever the sets are:
each class's content is a signature, and pairs that share fewer than ``m`` are not similar. ``D`` depends on
the sets' sizes, which lie in the same or in neighbouring levels; a set signs for its own level and the one
below.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from feedsmith.llm.words import find_words, hash_words, mix

U64 = np.uint64
SIGNATURE = np.dtype([("sign", "<u4"), ("key", "<u8"), ("need", "u1")])


class Sets(NamedTuple):
    """The sorted distinct shingles of each text: ``shingles[ends[t] - sizes[t]:ends[t]]``."""

    shingles: np.ndarray
    sizes: np.ndarray
    ends: np.ndarray

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Two 64-bit numbers that tell different sets apart; 0 for an empty set."""
        totals = []
        for salt in (U64(0x5851F42D4C957F2D), U64(0x14057B7EF767814F)):
            sums = np.zeros(len(self.shingles) + 1, np.uint64)
            np.cumsum(mix(self.shingles ^ salt), out=sums[1:])
            totals.append(sums[self.ends] - sums[self.ends - self.sizes])
        return totals[0], totals[1]


def shingle_sets(texts: pa.Array, width: int) -> Sets:
    """Runs of ``width`` words, A to Z as a to z; a text of fewer words has all of them as its one shingle."""
    words = find_words(texts)
    hashes = hash_words(words, fold_case=True)
    counts = np.diff(words.first)
    runs = np.zeros(len(hashes), np.uint64)
    last = max(0, len(hashes) - width + 1)
    for i in range(width):
        runs[:last] = mix(runs[:last] + hashes[i:i + last] + U64(i))
    parts = []
    for a, n in zip(words.first.tolist(), counts.tolist(), strict=False):
        if n >= width:
            some = np.sort(runs[a:a + n - width + 1])
            fresh = np.ones(len(some), dtype=bool)
            np.not_equal(some[1:], some[:-1], out=fresh[1:])
            parts.append(some[fresh])
        elif n:
            whole = np.full(1, n, np.uint64)
            for word in hashes[a:a + n]:
                whole = mix(whole * U64(3) + word)
            parts.append(whole)
        else:
            parts.append(runs[:0])
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    return Sets(np.concatenate(parts) if parts else runs[:0], sizes, np.cumsum(sizes))


class Levels:
    """Size levels for one similarity: sets of similar sizes are in the same or in neighbouring levels."""

    def __init__(self, percent: int):
        lows = [1]
        while lows[-1] < 1 << 40:
            lows.append(lows[-1] * 100 // percent + 1)
        self.lows = np.array(lows)
        high = self.lows[1:] - 1  # of two similar sets, the smaller has at most this size
        self.differences = (100 - percent) * (high + high * 100 // percent) // (100 + percent)
        self.needed = 2 + self.differences // 6  # equal classes that have content
        self.empty = 1 + self.differences // 16  # empty classes that a set may have besides
        self.classes = self.differences + self.needed + self.empty

    def signatures(self, sets: Sets, keys: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """64-bit signatures of the ``chosen`` sets and their entries (32 bits of it, key, equal ones needed).

        Equal classes without content tell nothing, so they are signed only by sets with unusually many.
        """
        own = np.searchsorted(self.lows, sets.sizes, "right") - 1
        signs, entries = [], []
        for down in (0, 1):
            level = own - down
            some = np.flatnonzero(chosen & (level >= 0) & (self.differences[np.maximum(level, 0)] > 0))
            if not len(some):
                continue
            level, sizes = level[some], sets.sizes[some]
            starts = np.cumsum(sizes) - sizes
            at = np.arange(sizes.sum()) + np.repeat(sets.ends[some] - sizes - starts, sizes)
            shingles, owner = sets.shingles[at], np.repeat(np.arange(len(some)), sizes)
            count = self.classes[level].astype(np.uint64)
            part = ((shingles >> U64(32)) * count[owner]) >> U64(32)  # ascending, as the shingles are
            opens = np.ones(len(part), dtype=bool)
            opens[1:] = (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])
            opens = np.flatnonzero(opens)
            content = np.add.reduceat(mix(shingles), opens)
            owner, part = owner[opens], part[opens]
            filled = np.bincount(owner, minlength=len(some))
            for i in np.flatnonzero(self.classes[level] - filled > self.empty[level]):
                missing = np.setdiff1d(np.arange(self.classes[level[i]], dtype=np.uint64), part[owner == i])
                owner, part = np.append(owner, np.full(len(missing), i)), np.append(part, missing)
                content = np.append(content, np.zeros(len(missing), np.uint64))
            sign = mix(content + mix(part * U64(64) + U64(1)) + mix(level[owner].astype(np.uint64) + U64(1 << 40)))
            entry = np.empty(len(sign), SIGNATURE)
            # The lowest bit tells a set's two levels apart.
            entry["sign"] = (sign & U64(0xFFFFFFFE)) | (level[owner] & 1).astype(np.uint64)
            entry["key"] = keys[some][owner]
            entry["need"] = np.minimum(self.needed[level[owner]], 255)
            signs.append(sign)
            entries.append(entry)
        if not signs:
            return np.zeros(0, np.uint64), np.zeros(0, SIGNATURE)
        return np.concatenate(signs), np.concatenate(entries)
