"""Joins the sets of one region exactly, by pivots in the metric space of Jaccard distance.

Every set belongs to its nearest pivot. Two sets within distance ``r`` of each other differ by at most ``r``
in their distance to any pivot, so a set also goes to each pivot that is at most ``2 r`` farther than its
nearest one; then no similar pair is parted, and the pivots' regions are joined on their own, recursively.
"""

from __future__ import annotations

import numpy as np

PIVOTS = 6


def distances(shared: np.ndarray, sizes: np.ndarray, size: int) -> np.ndarray:
    return 1 - shared / (sizes + size - shared)


def memberships(to_pivots: np.ndarray, radius: float) -> np.ndarray:
    """Which regions each set (a row) goes to: one for each pivot, then one for the sets far from all pivots.

    Unrelated sets are at distance 1 from every pivot, so windows alone would send them everywhere. Sets
    farther than ``far`` from all pivots have the last region to themselves, and only those within a
    radius of that border go to pivots, too.
    """
    far = 1 - 2 * radius
    nearest = to_pivots.min(axis=1, keepdims=True)
    inside = to_pivots <= np.where(nearest > far, far + radius, nearest + 2 * radius) + 1e-9
    return np.column_stack([inside, nearest > far])


class Region:
    """Sets of a region, linked into groups as similar pairs are found."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.radius = percent, 1 - percent / 100
        self.sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        self.values, self.items = np.unique(np.concatenate(sets), return_inverse=True)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.group = np.arange(len(sets))
        self.marked = np.zeros(len(self.values), dtype=bool)

    def shared(self, one: int, others: np.ndarray) -> np.ndarray:
        """Shingles that a set shares with each of ``others``."""
        own = self.items[self.starts[one]:self.starts[one] + self.sizes[one]]
        self.marked[own] = True
        if len(others) == len(self.sizes):
            found = np.add.reduceat(self.marked[self.items], self.starts, dtype=np.int64)
        else:
            sizes = self.sizes[others]
            begins = np.cumsum(sizes) - sizes
            at = np.arange(sizes.sum()) + np.repeat(self.starts[others] - begins, sizes)
            found = np.add.reduceat(self.marked[self.items[at]], begins, dtype=np.int64)
        self.marked[own] = False
        return found

    def compare(self, one: int, others: np.ndarray) -> np.ndarray:
        """Link a set with the similar ones of ``others``; returns the distances."""
        shared = self.shared(one, others)
        union = self.sizes[others] + self.sizes[one] - shared
        near = np.unique(self.group[others[100 * shared >= self.percent * union]])
        if len(near) > 1 or len(near) and near[0] != self.group[one]:
            near = np.append(near, self.group[one])
            self.group[np.isin(self.group, near)] = near.min()
        return distances(shared, self.sizes[others], int(self.sizes[one]))

    def join(self, members: np.ndarray) -> None:
        """Find the groups among ``members``; those already in one group need no more comparisons."""
        if (self.group[members] == self.group[members[0]]).all():
            return
        if len(members) > 2:
            pivots = members[np.unique(np.linspace(0, len(members) - 1, min(PIVOTS, len(members) - 1)).astype(int))]
            to_pivots = np.column_stack([self.compare(p, members) for p in pivots.tolist()])
            inside = memberships(to_pivots, self.radius)
            if inside.sum(axis=0).max() < 0.9 * len(members):
                for pivot in np.flatnonzero(inside.any(axis=0)):
                    self.join(members[inside[:, pivot]])
                return
        for i, one in enumerate(members[:-1].tolist()):
            later = members[i + 1:]
            later = later[self.group[later] != self.group[one]]
            sizes = self.sizes[later]
            fit = (100 * np.minimum(sizes, self.sizes[one]) >= self.percent * np.maximum(sizes, self.sizes[one]))
            if fit.any():
                self.compare(one, later[fit])

    def supported(self) -> np.ndarray:
        """Sets that have enough shingles in common with all others together to be similar to one of them."""
        kept = np.ones(len(self.sizes), dtype=bool)
        while True:
            of_kept = np.repeat(kept, self.sizes)
            often = np.bincount(self.items[of_kept], minlength=len(self.values)) > 1
            common = np.add.reduceat(often[self.items], self.starts, dtype=np.int64)
            after = kept & (100 * common >= self.percent * self.sizes)
            if (after == kept).all():
                return np.flatnonzero(kept)
            kept = after

    def groups(self) -> np.ndarray:
        """For each set, the first set of its group."""
        some = self.supported()
        if len(some) > 1:
            self.join(some)
        return self.group
