"""Similarity joins and vector searches against brute force, and WARC records against their source."""

from __future__ import annotations

import gzip
import random
import time
import zlib

import numpy as np
import pytest

from feedsmith.llm import inner_products, jaccard_join, nearest, regions, warc
from feedsmith.llm.components import connected_components


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").lower().split()
    if len(words) < width:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + width]) for i in range(len(words) - width + 1))


def brute_groups(texts: dict[int, str | None], width: int, percent: int) -> dict[int, int]:
    sets = {i: shingles(t, width) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def near_copies(seed: int) -> dict[int, str | None]:
    """Made-up texts: families with a few to many changed words, a shared passage, copies and short texts."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=40)
    texts: list[str | None] = [None, "", " ", "one two", "One two", "one two three", "a b c d e f g", "a b c d e f g h"]
    for size in (12, 60, 200):
        for _ in range(3):
            base = rng.choices(words, k=size)
            for _ in range(12):
                text = list(base)
                for _ in range(rng.randint(0, max(1, size // 25))):
                    text[rng.randrange(size)] = rng.choice(words)
                texts.append(" ".join(text))
    texts += [" ".join(rng.choices(words, k=60) + passage) for _ in range(30)]
    texts += texts[10:14]
    return dict(enumerate(texts))


@pytest.mark.parametrize(("width", "percent", "region_sets"), [(4, 85, 5_000), (5, 80, 5_000), (4, 85, 6)])
def test_similar_groups_equal_brute_force(spark, width, percent, region_sets):
    texts = near_copies(width)
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in texts.items()], "doc_id long, text string, key string, node int")
    docs = docs.unionByName(docs.where("doc_id = 20")).repartition(5)
    rows = jaccard_join.similar_groups(docs, width, percent, region_sets=region_sets).collect()
    assert len(rows) == len(texts) + 1
    expected = brute_groups(texts, width, percent)
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert all(r.n_shingles == len(shingles(texts[r.doc_id], width)) for r in rows)


def test_similar_groups_without_ids_or_rows(spark):
    rows = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (None, "x y z u v w")], "doc_id long, text string")
    found = sorted((str(r.doc_id), str(r.component_id)) for r in jaccard_join.similar_groups(rows).collect())
    assert found == [("4", "4"), ("None", "4"), ("None", "None")]
    assert jaccard_join.similar_groups(rows.limit(0)).count() == 0


def test_components_of_long_paths(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 90), (90, 95), (7, 7), (None, 3)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {95: 90, 100: 90}


@pytest.fixture(scope="module")
def vectors() -> dict[int, list | None]:
    """Made-up vectors with copies, a zero vector, and some that no search can use."""
    rng = np.random.default_rng(5)
    rows = {i: v.tolist() for i, v in enumerate(rng.normal(size=(900, 16)) * rng.uniform(0.2, 3, size=(900, 1)))}
    for i in range(0, 120, 2):
        rows[i] = rows[0]
    return rows | {200: None, 201: [0.0] * 16, 202: [float("nan")] * 16, 203: [None] * 16, 220: []}


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], "vec_id long, embedding array<double>, score string")


def usable(vectors) -> tuple[np.ndarray, np.ndarray]:
    some = {i: v for i, v in vectors.items() if v and all(x is not None and np.isfinite(x) for x in v)}
    return np.array(list(some)), np.array(list(some.values()))


def test_top_products_equal_brute_force(spark, vectors):
    rows = table(spark, vectors).repartition(3)
    got = inner_products.top_products(rows, rows.where("vec_id % 20 = 0"), k=7, levels=64, head=4).collect()
    ids, values = usable(vectors)
    values = np.floor(64 * values)
    expected = set()
    for i in np.flatnonzero(ids % 20 == 0):
        scores = values @ values[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:7]
        expected |= {(ids[i], rank, ids[j], scores[j]) for rank, j in enumerate(order, 1)}
    assert {tuple(r) for r in got} == expected


def test_products_beyond_the_range_of_doubles_are_exact(spark):
    """Scores that differ in their last digit only."""
    rows = spark.createDataFrame(
        [(i, [float(2**27), float(2**27), float(i)]) for i in range(1, 9)] + [(100, [float(2**27), float(2**27), 1.0])],
        "vec_id long, embedding array<double>",
    )
    got = inner_products.top_products(rows, rows.where("vec_id = 100"), k=3, levels=1, head=1).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(i, 2**55 + i) for i in (8, 7, 6)]


def test_nearest_neighbours_find_most_and_score_exactly(spark, vectors):
    rows = table(spark, vectors).repartition(3)
    got = nearest.nearest_neighbours(rows, rows.where("vec_id % 20 = 0"), k=5, enough=150).collect()
    ids, values = usable(vectors)
    ids, values = ids[values.any(axis=1)], values[values.any(axis=1)]
    units = values / np.linalg.norm(values, axis=1, keepdims=True)
    hits = total = 0
    for i in np.flatnonzero(ids % 20 == 0):
        scores = units @ units[i]
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == ids[i])
        assert [m[0] for m in mine] == [1, 2, 3, 4, 5]
        assert np.allclose([m[2] for m in mine], [scores[ids == m[1]][0] for m in mine], atol=1e-12)
        best = [j for j in np.lexsort((ids, -np.round(scores, 12))) if j != i][:5]
        hits += len({m[1] for m in mine} & set(ids[best].tolist()))
        total += 5
    assert hits / total >= 0.9
    few = rows.where("vec_id < 4")
    assert nearest.nearest_neighbours(few, few, k=5).count() == 12


def test_neighbours_come_from_shared_prefixes_and_do_not_depend_on_partitions(spark):
    """Evenly spread vectors, too few for any prefix to be shared by as many as are asked for."""
    values = np.random.default_rng(8).normal(size=(800, 32))
    units = values / np.linalg.norm(values, axis=1, keepdims=True)
    met = [len(rows) for rows in nearest.Forest(units, trees=24, depth=4, seed=11).candidates(units[:50], 5_000)]
    assert all(nearest.FEWEST <= n < 700 for n in met)
    rows = table(spark, dict(enumerate(values.tolist())))
    found = [
        sorted(map(tuple, nearest.nearest_neighbours(some, some.where("vec_id % 40 = 0")).collect()))
        for some in (rows.coalesce(1), rows.repartition(7))
    ]
    assert found[0] == found[1] and len(found[0]) == 100


def test_derived_records_name_their_response(spark):
    page = "<html><title>A &amp; B</title><script>var x='<p>';</script><p>Hello <b>wörld</b><p>Bye<a href='/x?a=1&amp;b=2'>.</a>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-Note: one\r\n two\r\n\r\n" + page.encode("latin-1")
    record = (
        b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Date: 2026-01-02T03:04:05Z\r\n"
        b"WARC-Target-URI: http://a.example/\r\nWARC-Payload-Digest: sha1:ABC\r\nContent-Length: "
        + str(len(http)).encode() + b"\r\n\r\n" + http + b"\r\n\r\n"
    )
    rows = [(1, record), (2, None), (3, b"no record"), (4, record.replace(b"response", b"request")), (None, record)]
    got = warc.derived_records(spark.createDataFrame(rows, "page_id long, record binary")).collect()
    assert sorted((str(r.page_id), r.warc_type) for r in got) == [
        ("1", "conversion"), ("1", "metadata"), ("None", "conversion"), ("None", "metadata")]
    by_type = {r.warc_type: r for r in got if r.page_id == 1}
    for r in by_type.values():
        assert (r.refers_to, r.target_uri, r.payload_digest) == ("<urn:uuid:1>", "http://a.example/", "sha1:ABC")
        head, _, block = bytes(r.record).partition(b"\r\n\r\n")
        block = block.removesuffix(b"\r\n\r\n") if r.warc_type == "conversion" else block[:-4]
        assert f"Content-Length: {len(block)}".encode() in head and r.block_digest == warc.digest(block)
    assert bytes(by_type["conversion"].record).decode().endswith("\r\n\r\nA & B\nHello wörld\nBye.\r\n\r\n")
    fields = bytes(by_type["metadata"].record).decode()
    for line in ("title: A & B", "outlink: /x?a=1&b=2", "http-header-x-note: one two", f"conversion: {by_type['conversion'].record_id}"):
        assert f"{line}\r\n" in fields


def response(headers: str, body: bytes) -> warc.Response:
    http = b"HTTP/1.1 200 OK\r\n" + headers.encode() + b"\r\n\r\n" + body
    return warc.parse_response(
        b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: " + str(len(http)).encode()
        + b"\r\n\r\n" + http + b"\r\n\r\n"
    )


def test_encoded_bodies_are_decoded_and_other_types_give_no_text():
    page = "<title>Hé</title><p>one<p>two".encode()
    chunked = b"".join(b"%x;note\r\n%s\r\n" % (len(p), p) for p in (page[:9], page[9:])) + b"0\r\n\r\n"
    packed = gzip.compress(page)
    raw = zlib.compress(page)[2:-4]
    cases = [
        ("Content-Type: text/html", page, "Hé\none\ntwo"),
        ("Content-Type: text/html\r\nTransfer-Encoding: chunked", chunked, "Hé\none\ntwo"),
        ("Content-Type: text/html\r\nTransfer-Encoding: chunked", page, "Hé\none\ntwo"),
        ("Content-Type: text/html\r\nContent-Encoding: gzip", packed, "Hé\none\ntwo"),
        ("Content-Type: text/html\r\nContent-Encoding: gzip", page, "Hé\none\ntwo"),
        ("Content-Type: text/html\r\nContent-Encoding: deflate", raw, "Hé\none\ntwo"),
        ("Content-Type: text/html\r\nContent-Encoding: gzip", packed[:-12], None),
        ("Content-Type: text/html\r\nContent-Encoding: br", b"\x0b\x02", None),
        ("Content-Type: image/png", b"\x89PNG\r\n\x00", None),
        ("X: y", b"\x00\x01", None),
        ("X: y", page, "Hé\none\ntwo"),
        ("Content-Type: text/plain", b"a <b> c", "a <b> c"),
        ("Content-Type: text/html", b"", ""),
    ]
    for headers, body, text in cases:
        derived = {r["warc_type"]: r["record"] for r in warc.derive(response(headers, body))}
        if "gzip" in headers and text is None:
            assert derived["conversion"].decode("utf-8", "replace").partition("\r\n\r\n")[2].startswith("Hé")
            continue
        assert ("conversion" in derived) == (text is not None) == (b"conversion: " in derived["metadata"]), headers
        if text is not None:
            assert derived["conversion"].decode().partition("\r\n\r\n")[2] == text + "\r\n\r\n"


@pytest.mark.parametrize("broken", ["<title>", "<title ", "<a ", "<a href=", "<!--", "<script>", "</", "<p ", "</title", "href   "])
def test_broken_pages_take_no_longer(broken):
    """A megabyte of tags that are never closed."""
    started = time.monotonic()
    assert list(warc.derive(response("Content-Type: text/html", broken.encode() * (1_000_000 // len(broken)))))
    assert time.monotonic() - started < 5


def test_pivots_part_every_region(monkeypatch):
    """Two far families of similar sets, with few members each."""
    used = []
    monkeypatch.setattr(regions, "memberships", lambda d, r, own=regions.memberships: used.append(len(d)) or own(d, r))
    rng = np.random.default_rng(3)
    families = rng.integers(0, 1 << 62, (2, 40), np.uint64)
    sets = [np.sort(np.append(f[rng.permutation(40)[:38]], rng.integers(0, 1 << 62, 1, np.uint64))) for f in families for _ in range(4)]
    assert regions.Region(sets, 80).groups().tolist() == [0] * 4 + [4] * 4
    assert used[0] == 8
