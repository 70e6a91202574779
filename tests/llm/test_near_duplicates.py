"""Near-duplicate groups against a comparison of all pairs, on small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from feedsmith.llm import near_duplicates
from feedsmith.llm.superminhash import signatures

SCHEMA = "doc_id long, text string, node string, key int, bands string"


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1)))


def smallest_reachable(texts: dict[int, str | None], width: int, percent: int) -> dict[int, int]:
    sets = {i: shingles(t, width) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                one, other = sorted((find(a), find(b)))
                root[other] = one
    return {i: find(i) for i in texts}


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: families of edited copies, chains at the border of similarity, and odd ones."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    out: list[str | None] = [None, "", " \n ", "one", "One", "two words", "Two\tWORDS", "É é", "é é"]
    for family in range(12):
        text = rng.choices(words, k=rng.choice([8, 40, 150]))
        for _ in range(12):
            text = list(text)
            for _ in range(rng.randint(0, 1 + len(text) // 25)):
                text[rng.randrange(len(text))] = rng.choice(words)
            out.append(" ".join(text))
    out += [" ".join(rng.choices(words, k=30_000))] * 2
    order = list(range(len(out)))
    rng.shuffle(order)
    return {100 + i: out[at] for i, at in enumerate(order)}


@pytest.mark.parametrize(("width", "percent", "region_sets"), [(2, 80, 5_000), (5, 80, 5_000), (2, 90, 8)])
def test_groups_are_those_of_all_pairs(spark, texts, width, percent, region_sets, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_SETS", region_sets)
    rows = [(i, t, "x", 1, "y") for i, t in texts.items()]
    repeated = next(r for r in rows if r[1] == "one")
    docs = spark.createDataFrame([*rows, repeated, (None, "One", None, None, None), (None, "alone", None, None, None)], SCHEMA)
    found = near_duplicates.near_duplicate_groups(docs, width, percent, region_sets=region_sets).collect()
    expected = smallest_reachable(texts, width, percent)
    assert len(found) == len(rows) + 3
    for r in found:
        if r.doc_id is not None:
            assert (r.component_id, r.n_shingles) == (expected[r.doc_id], len(shingles(texts[r.doc_id], width)))
        assert r.kept == (r.doc_id == r.component_id)
    nameless = sorted(r.component_id or 0 for r in found if r.doc_id is None)
    assert nameless == [0, expected[repeated[0]]]


def test_no_documents_give_no_groups(spark):
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_equal_places_estimate_the_similarity():
    rng = np.random.default_rng(2)
    for size in (1, 20, 700):
        common = rng.integers(0, 1 << 63, (300, size), np.uint64)
        own = rng.integers(0, 1 << 63, (300, 2, size // 4), np.uint64)
        sets = np.stack([np.hstack([common, own[:, i]]) for i in range(2)], axis=1)
        signs = signatures(sets.ravel(), np.full(600, sets.shape[2]), 200).reshape(300, 2, 200)
        share = (signs[:, 0] == signs[:, 1]).mean()
        assert abs(share - size / (size + 2 * (size // 4))) < 0.01


def test_band_rows_find_similar_pairs_almost_always():
    for percent in (60, 80, 90):
        rows = near_duplicates.band_rows(percent)
        assert (1 - (percent / 100) ** rows) ** (near_duplicates.PLACES // rows) <= 1e-6
