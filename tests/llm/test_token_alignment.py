"""Token alignment against whole-text encoding and a comparison of all token pairs, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from feedsmith.llm import token_alignment

SCHEMA = "doc_id long, text string, chapter string, pairs int, id string"


@pytest.fixture(scope="module")
def paths() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(7)
    parts = ["the", " ", "  ", "\n", "\t", " \n ", "ing", "É", "don't", "…", "12", "日本語", "😀", ".", ",", " a", "\x1c", "\xa0",
             "\u3000", "<s>", "<|endoftext|>", "<0x41>", "ﬁ", "é", "\r\n", "\x00", "\u180e", "word", " of", " x"]
    odd = [None, "", " ", "  ", "\n", "x", "x ", "x  ", " x", "a▁b", "▁", "same text", "same text", "語" * 3_000, "ab " * 20_000]
    return odd + ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(400)]


def expected_rows(paths: list[str], texts: list[str | None]) -> list[tuple]:
    tools = token_alignment.Tokenizers(*paths)
    found = []
    for text in texts:
        data = f" {text}".encode()
        a = tools.a.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = tools.b.encode(text) if text else []
        if b"".join(tools.bytes_a[i] for i in a) != data or b"".join(tools.bytes_b[i] for i in b) != data:
            found.append(None)
            continue
        spans = []
        for ids, sizes in ((a, tools.bytes_a), (b, tools.bytes_b)):
            at, own = 0, []
            for i in ids:
                own.append((at, at + len(sizes[i]), i))
                at += len(sizes[i])
            spans.append(own)
        links = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]]
        ends = sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]})
        groups, begin = [], 0
        for end in ends:
            groups.append("|".join(",".join(str(i) for p, q, i in own if begin <= p and q <= end) for own in spans))
            begin = end
        found.append((len(a), len(b), groups, links))
    return found


def test_rows_are_those_of_all_overlapping_tokens(spark, paths, texts):
    short = [t for t in texts if not t or len(t) < 1_000]
    expected = expected_rows(paths, short)
    uses = Counter(link for e in expected if e for link in e[3])
    best: dict[int, int] = {}
    for (_, b), n in uses.items():
        best[b] = max(best.get(b, 0), n)
    rows = [(i, t, "x", 1, "y") for i, t in enumerate(short)]
    found = token_alignment.align_tokens(spark.createDataFrame(rows, SCHEMA), *paths).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(short)))
    assert sum(e is not None for e in expected) > 300
    for r in found:
        if expected[r.doc_id] is None:
            assert tuple(r)[1:] == (0, 0, 0, 0, 0, 0, ""), short[r.doc_id]
            continue
        n_a, n_b, groups, links = expected[r.doc_id]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        assert tuple(r)[1:] == (
            n_a, n_b, len(groups), len(links), sum(uses[k] == best[k[1]] for k in links), sum(uses[k] for k in links), digest,
        ), short[r.doc_id]


def test_many_chapters_give_the_same_rows(spark, paths, texts):
    """Long texts, rows without an id and repeated rows included."""
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)] + [(None, "no id", None, None, None)] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    whole = sorted(map(str, token_alignment.align_tokens(docs.coalesce(1), *paths).collect()))
    parted = token_alignment.align_tokens(docs.repartition(40), *paths, chapter_windows=5)
    assert sorted(map(str, parted.collect())) == whole
    assert len(whole) == len(rows)


def test_long_texts_are_encoded_as_a_whole_text_is(paths, texts):
    tools = token_alignment.Tokenizers(*paths)
    chapter = token_alignment.Chapter(0, tools)
    for text in texts:
        if text and "▁" not in text:
            numbers, = chapter.numbered([text])
            a, b = chapter.counts[numbers, :2].sum(axis=0)
            assert (a, b) == (len(tools.a.encode(f" {text}", add_special_tokens=False).ids), len(tools.b.encode(text)))


def test_no_documents_give_no_rows(spark, paths):
    assert token_alignment.align_tokens(spark.createDataFrame([], SCHEMA), *paths).collect() == []
