"""SuperMinHash signatures of sets, computed for many sets at once.

Every element draws a random permutation of the signature's places, one place after the other. At its
``j``-th place it offers ``j`` plus a fraction, and each place keeps its smallest offer. The places of one
element are thus never hit twice, which lowers the variance against independent hash functions. A set is
done as soon as every place has an offer from a step before: all later ones are larger.
"""

from __future__ import annotations

import numpy as np

from feedsmith.llm.words import mix

U64 = np.uint64
LOW = U64(0xFFFFFFFF)
OPEN = U64(0xFFFFFFFFFFFFFFFF)
STRIDE = 0x9E3779B97F4A7C15
# Permutations kept at once, in bytes; sets are signed in parts of about this size.
PERMUTED_BYTES = 64 << 20


def signatures(elements: np.ndarray, sizes: np.ndarray, places: int) -> np.ndarray:
    """One row of ``places`` numbers per set of distinct 64-bit ``elements``; an empty set has no offers.

    Of two sets, the expected share of equal places is their Jaccard similarity. ``places`` is at most 256.
    """
    ends = np.cumsum(sizes)
    out = np.full((len(sizes), places), OPEN, np.uint64)
    row = 0
    while row < len(sizes):
        done = ends[row - 1] if row else 0
        after = max(row + 1, int(np.searchsorted(ends, done + PERMUTED_BYTES // places, "right")))
        _sign(elements[done:ends[after - 1]], sizes[row:after], out[row:after])
        row = after
    return out


def _sign(elements: np.ndarray, sizes: np.ndarray, out: np.ndarray) -> None:
    places = out.shape[1]
    offers = out.reshape(-1)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    live = np.flatnonzero(sizes)
    order = rows = None
    for step in range(places):
        drawn = mix(elements + U64((step + 1) * STRIDE % (1 << 64)))
        pick = step + ((drawn >> U64(32)) * U64(places - step) >> U64(32)).astype(np.int64)
        if order is None:
            place = pick
        else:
            place = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, step]
        np.minimum.at(offers, owner * places + place, (drawn & LOW) + (U64(step) << U64(32)))
        filled = out[live].max(axis=1) < U64(step + 1) << U64(32)
        if filled.any():
            live = live[~filled]
            if not len(live):
                return
            going = np.isin(owner, live)
            elements, owner, pick = elements[going], owner[going], pick[going]
            if order is not None:
                order = order[going]
        if order is None:
            order = np.tile(np.arange(places, dtype=np.uint8), (len(elements), 1))
            order[np.arange(len(elements)), pick] = 0
        rows = np.arange(len(elements))
