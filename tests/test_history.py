"""Feeds as of a time, and the changes since then, against a plain-Python diff."""

from __future__ import annotations

from feedsmith import jobs
from feedsmith.plans.history import watch_feed_as_of
from feedsmith.sources.tables import read_table

from result_rows import spark_rows

FEED_COLUMNS = ["poster_small", "poster_medium", "poster_large", "title", "content_id", "series_id", "content_type"]


def _tables(spark, path):
    return [read_table(spark, path, n) for n in ("media_asset", "asset_text", "asset_genre", "genre")]


def test_feed_as_of_now_is_the_watch_feed(spark, tables_odd):
    now = watch_feed_as_of(*_tables(spark, tables_odd), None)
    assert spark_rows(now) == spark_rows(jobs.watch_feed(spark, tables_odd))


def test_changes_match_a_plain_diff(spark, tables_small):
    since = "2026-05-01 00:00:00"
    before = {(r["genre_id"], r["group_key"]): r for r in watch_feed_as_of(*_tables(spark, tables_small), since).collect()}
    after = {(r["genre_id"], r["group_key"]): r for r in jobs.watch_feed(spark, tables_small).collect()}
    expected = set()
    for key in before.keys() | after.keys():
        b, a = before.get(key), after.get(key)
        if b is None:
            change = "added"
        elif a is None:
            change = "removed"
        elif any(b[c] != a[c] for c in FEED_COLUMNS):
            change = "changed"
        else:
            continue
        expected.add((key[0], key[1], change, b and b["position"], a and a["position"], b and b["title"],
                      a and a["title"]))
    got = {
        (r["genre_id"], r["group_key"], r["change"], r["position_before"], r["position_after"], r["title_before"],
         r["title_after"])
        for r in jobs.watch_feed_changes(spark, tables_small, since=since).collect()
    }
    assert got == expected
    assert got and {k[2] for k in got} <= {"added", "removed", "changed"}


def test_no_changes_since_the_last_version(spark, tables_odd):
    assert jobs.watch_feed_changes(spark, tables_odd, since="2027-01-01 00:00:00").count() == 0


def test_listen_changes_match_a_plain_diff(spark, tables_small):
    from feedsmith.plans.history import listen_feed_as_of

    since = "2026-05-01 00:00:00"
    before = {(r["genre_id"], r["aod_id"]): r for r in listen_feed_as_of(*_tables(spark, tables_small), since).collect()}
    after = {(r["genre_id"], r["aod_id"]): r for r in jobs.listen_feed(spark, tables_small).collect()}
    columns = ["poster_small", "poster_medium", "poster_large", "title", "subheader"]
    expected = set()
    for key in before.keys() | after.keys():
        b, a = before.get(key), after.get(key)
        if b is None:
            change = "added"
        elif a is None:
            change = "removed"
        elif any(b[c] != a[c] for c in columns):
            change = "changed"
        else:
            continue
        expected.add((*key, change, b and b["position"], a and a["position"]))
    got = {
        (r["genre_id"], r["aod_id"], r["change"], r["position_before"], r["position_after"])
        for r in jobs.listen_feed_changes(spark, tables_small, since=since).collect()
    }
    assert got == expected and got
