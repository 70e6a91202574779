"""Ranked search against scoring every document for every item, on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedsmith.llm import lexical_search

DOCS = "doc_id long, text string, item string, id string, score int"
ITEMS = "item_id long, text string, length string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def every_score(docs: list[tuple], items: dict[int, str | None], k: int) -> list[tuple]:
    split = [(i, Counter(terms(t))) for i, t, *_ in docs]
    holding = Counter(t for _, own in split for t in own)
    n_docs, n_terms = sum(bool(own) for _, own in split), sum(own.total() for _, own in split)
    out = []
    for item, text in items.items():
        scores = []
        for i, own in split:
            share = 100 - 75 + 75 * own.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                * (1_000_000_000 * own[t] // (1000 * own[t] + 8 * share)) for t in terms(text)
            )
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    """Made-up texts on some subjects, with copies, a long one and odd ones."""
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("ka", "LO", "mé", "n1", "日") for b in range(60)]
    rows: list[str | None] = [None, "", " .,- ", "ka1", "KA1 ka1", "x_y é\xa0é", "ka1 " * 5_000]
    for _ in range(600):
        subject = rng.sample(words, 12)
        rows.append(rng.choice([" ", ", ", "\n"]).join(rng.choices(subject + words[:10], k=rng.randint(1, 60))))
    rows += rows[20:60]
    return [(i, t, "x", "y", 1) for i, t in enumerate(rows)] + [(None, "ka1 ka2", None, None, None)]


@pytest.fixture(scope="module")
def items(docs) -> dict[int, str | None]:
    rng = random.Random(6)
    odd = [None, "", "unknown", "ka1", "ka1 ka1 KA2", "é"]
    return dict(enumerate(odd + [" ".join((docs[rng.randrange(20, 600)][1] or "").split()[:15]) for _ in range(30)]))


@pytest.mark.parametrize(("pass_items", "parts"), [(256, 2), (10, 7)])
def test_hits_are_those_of_scoring_everything(spark, docs, items, pass_items, parts):
    found = lexical_search.ranked_documents(
        spark.createDataFrame(docs, DOCS).repartition(parts),
        spark.createDataFrame([(i, t, "x") for i, t in items.items()] + [(None, "ka1", None), (3, "ka1", None)], ITEMS),
        pass_items=pass_items,
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == every_score(docs, items, 10)


def test_blocks_are_skipped_and_no_hit_is_lost():
    rng = np.random.default_rng(1)
    subjects = rng.integers(0, 40, 20_000)
    values = np.where(rng.random((20_000, 120)) < 0.3, rng.integers(1, 1_000, (20_000, 120)), 0) * (
        np.arange(120)[None] // 3 == subjects[:, None])
    values = values.astype(np.float32)
    asked = [np.arange(3 * s, 3 * s + 3) for s in range(40)]
    ones = [np.ones(3, np.int64)] * 40
    items = lexical_search.Items(pa.array(range(40)), asked, ones, {bytes([i]): i for i in range(120)})
    search = lexical_search.Search(items, np.ones(120), 5)
    for part in range(0, 20_000, 500):
        search.add(np.arange(part, part + 500), values[part:part + 500])
    for (ids, scores), terms_ in zip(search.top, asked, strict=True):
        every = values[:, terms_].sum(axis=1)
        expected = np.lexsort((np.arange(20_000), -every))[:5]
        expected = expected[every[expected] > 0]
        assert ids.tolist() == expected.tolist() and scores.tolist() == every[expected].tolist()
    holding = sum((values[:, terms_] > 0).any(axis=1).sum() for terms_ in asked)
    assert search.scored < 0.7 * holding


@pytest.mark.parametrize("empty", ["documents", "items"])
def test_empty_tables_give_no_hits(spark, docs, empty):
    found = lexical_search.ranked_documents(
        spark.createDataFrame([] if empty == "documents" else docs[:20], DOCS),
        spark.createDataFrame([] if empty == "items" else [(1, "ka1", "x")], ITEMS),
    )
    assert found.collect() == []
