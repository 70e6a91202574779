"""Links from the watch feed to movies and series, against a plain breadth-first search."""

from __future__ import annotations

from collections import defaultdict

import pytest

from feedsmith import jobs
from feedsmith.operators.reach import steps_from
from feedsmith.sources.tables import Tables


def search(starts: set, links: dict) -> dict:
    steps, frontier = dict.fromkeys(starts, 0), starts
    while frontier:
        frontier = {to for at in frontier for to in links[at]} - steps.keys()
        steps |= dict.fromkeys(frontier, max(steps.values()) + 1)
    return steps


@pytest.mark.parametrize("tables", ["tables_small", "tables_odd"])
def test_content_reach_is_that_of_a_plain_search(spark, tables, request):
    path = request.getfixturevalue(tables)
    t = Tables(spark, path)
    stops = {(r.asset_kind, r.asset_id) for r in t.current_assets.where("asset_kind in ('vod', 'tv_series')").collect()}
    starts = set()
    for r in jobs.watch_feed(spark, path).collect():
        if r.content_type == "movie" or r.series_id is not None:
            starts.add(("vod", int(r.content_id)) if r.content_type == "movie" else ("tv_series", int(r.series_id)))
    resolved = {r.relation_id for r in jobs.related_link_targets(spark, path).collect()}
    links = defaultdict(set)
    for r in t.object_relationship.collect():
        if r.relation_id in resolved:
            ends = [("vod", c) if s == 0 else ("tv_series", s) if c == 0 else None for c, s in (
                (r.object_content_id, r.object_series_id), (r.relation_content_id, r.relation_series_id))]
            fits = ends[1] and r.content_type == {"vod": "movie", "tv_series": "tv"}[ends[1][0]]
            if fits and stops.issuperset(ends):
                links[ends[0]].add(ends[1])
    expected = search(starts & stops, links)
    found = jobs.content_reach(spark, path).collect()
    assert {(r.asset_kind, r.asset_id): r.clicks for r in found} == {stop: expected.get(stop) for stop in stops}
    assert len(found) == len(stops)


def test_long_chains_loops_and_repeated_links(spark, tmp_path):
    chain = [(i, i + 1) for i in range(9)] + [(9, 3), (2, 2), (0, 5), (0, 5), (20, 21), (None, 1), (1, None)]
    found = steps_from(
        spark.createDataFrame([(0,), (0,), (None,)], "id long"),
        spark.createDataFrame(chain, "from_id long, to_id long"), ["id"], str(tmp_path / "steps"),
    )
    assert sorted(map(tuple, found.collect())) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 1), (6, 2), (7, 3), (8, 4), (9, 5)]
    nothing = steps_from(spark.createDataFrame([], "id long"), spark.createDataFrame(chain, "from_id long, to_id long"),
                         ["id"], str(tmp_path / "nothing"))
    assert nothing.collect() == []
