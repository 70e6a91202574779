"""Streams give the batch result whatever the arrival order, batch split, or restart."""

from __future__ import annotations

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedsmith import jobs
from feedsmith.streaming.changes import VersionedUpsert, run_change_stream
from feedsmith.plans.catalog import ASSET_KEY, ASSET_TIE_COLUMNS, current_assets
from feedsmith.sources.tables import ASSET_TEXT_COLUMNS, MEDIA_ASSET_COLUMNS

from result_rows import assert_same_rows, spark_rows


def _split_table(src: str, name: str, dest: str, parts: int, newest_first: bool = False) -> list:
    """Chunks of one stored table, newest rows first when asked (so older versions arrive late)."""
    table = pq.read_table(f"{src}/{name}.parquet")
    if newest_first:
        table = table.take(pc.sort_indices(table, sort_keys=[("modified_at", "descending")]))
    size = -(-table.num_rows // parts)
    os.makedirs(f"{dest}/{name}.parquet", exist_ok=True)
    return [table.slice(i * size, size) for i in range(parts)]


def _drop_file(dest: str, name: str, chunk, i: int) -> None:
    pq.write_table(chunk, f"{dest}/{name}.parquet/part-{i:03d}.parquet")
    time.sleep(0.05)  # distinct modification times keep the arrival order


def test_asset_stream_with_late_rows_and_restart_equals_current_assets(spark, tables_small, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "current")
    chunks = _split_table(tables_small, "media_asset", src, 4, newest_first=True)
    for i, chunk in enumerate(chunks[:2]):
        _drop_file(src, "media_asset", chunk, i)
    jobs.asset_change_stream(spark, src, out=out, max_files_per_trigger=1, buckets=8)
    for i, chunk in enumerate(chunks[2:], start=2):
        _drop_file(src, "media_asset", chunk, i)
    streamed = jobs.asset_change_stream(spark, src, out=out, max_files_per_trigger=1, buckets=8)
    expected = jobs.current_assets(spark, tables_small)
    assert_same_rows(spark_rows(streamed), spark_rows(expected.select(*streamed.columns)), "asset stream")


def test_text_stream_in_one_run_equals_current_texts(spark, tables_small, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "current")
    for i, chunk in enumerate(_split_table(tables_small, "asset_text", src, 3, newest_first=True)):
        _drop_file(src, "asset_text", chunk, i)
    streamed = jobs.text_change_stream(spark, src, out=out, max_files_per_trigger=1, buckets=8)
    expected = jobs.current_texts(spark, tables_small)
    assert_same_rows(spark_rows(streamed), spark_rows(expected.select(*streamed.columns)), "text stream")


def test_replayed_batch_changes_nothing(spark, tables_odd, tmp_path):
    raw = spark.read.parquet(f"{tables_odd}/media_asset.parquet").select(*MEDIA_ASSET_COLUMNS)
    upsert = VersionedUpsert(str(tmp_path / "t"), ASSET_KEY, "modified_at", ASSET_TIE_COLUMNS, MEDIA_ASSET_COLUMNS, 4)
    halves = raw.randomSplit([0.5, 0.5], seed=7)
    upsert(halves[0], 0)
    upsert(halves[1], 1)
    once = spark_rows(spark.read.parquet(upsert.current_path).select(*MEDIA_ASSET_COLUMNS))
    upsert(halves[1], 1)  # the same batch again, as after a restart before the commit
    upsert(halves[0], 2)  # and its older rows arriving once more, late
    again = spark_rows(spark.read.parquet(upsert.current_path).select(*MEDIA_ASSET_COLUMNS))
    assert once == again
    expected = jobs.current_assets(spark, tables_odd)
    assert_same_rows(again, spark_rows(expected.select(*MEDIA_ASSET_COLUMNS)), "replay")


def test_old_batches_that_come_again_bring_nothing_back(spark, tmp_path):
    """Also after a run that stopped between staging and publishing, and without staged copies left behind."""
    schema = "id long, modified_at timestamp_ntz, title string"

    def rows(day: int, ids: list[int]):
        made = spark.createDataFrame([(k, None, f"v{day}") for k in ids], schema)
        return made.withColumn("modified_at", F.lit(f"2024-01-0{day} 00:00:00").cast("timestamp_ntz"))

    upsert = VersionedUpsert(str(tmp_path / "t"), ["id"], "modified_at", ["title"], ["id", "modified_at", "title"], 2)
    old, new = rows(1, [1, 2, 3]), rows(5, [1, 4])
    for batch, number in ((old, 0), (new, 1), (old, 0), (rows(3, [1, 2]), 2)):
        upsert(batch, number)
    expected = [(1, "v5"), (2, "v3"), (3, "v1"), (4, "v5")]
    current = spark.read.parquet(upsert.current_path)
    assert sorted((r["id"], r["title"]) for r in current.collect()) == expected
    assert os.listdir(tmp_path / "t" / "_changes" / "batches") == ["applied"]

    publish = upsert._publish
    upsert._publish = lambda staged: (_ for _ in ()).throw(RuntimeError("stopped"))
    with pytest.raises(RuntimeError):
        upsert(rows(2, [3, 5]), 3)
    upsert._publish = publish
    upsert(rows(7, [5]), 4)
    upsert(rows(2, [3, 5]), 3)
    current = spark.read.parquet(upsert.current_path)
    assert sorted((r["id"], r["title"]) for r in current.collect()) == [*expected[:2], (3, "v2"), (4, "v5"), (5, "v7")]


def test_exports_merged_in_any_split_give_one_table(spark, tables_odd, tmp_path):
    raw = spark.read.parquet(f"{tables_odd}/media_asset.parquet").select(*MEDIA_ASSET_COLUMNS)
    expected = spark_rows(current_assets(raw).select(*MEDIA_ASSET_COLUMNS))
    for parts in (1, 3):
        for i in range(parts):
            part = raw.where(F.pmod(F.hash("modified_at"), F.lit(parts)) == i)
            part.write.parquet(f"{tmp_path}/{parts}-{i}/media_asset.parquet")
            for _ in range(2):  # the second run repeats the batch, as after a stop
                table = jobs.current_assets(spark, f"{tmp_path}/{parts}-{i}", f"{tmp_path}/out{parts}", i, buckets=4)
        assert_same_rows(spark_rows(table), expected, f"{parts} exports")
    with pytest.raises(ValueError):
        jobs.current_assets(spark, tables_odd, out=f"{tmp_path}/out1")


def test_new_checkpoint_and_bucket_count_keep_the_stored_rows(spark, tmp_path):
    schema, out = "id long, modified_at timestamp_ntz, title string", str(tmp_path / "current")
    for i, (day, ids, buckets) in enumerate([(1, range(40), 8), (2, [3, 50], 5)]):
        rows = spark.createDataFrame([(k, None, f"v{day}") for k in ids], schema)
        rows = rows.withColumn("modified_at", F.lit(f"2024-01-0{day} 00:00:00").cast("timestamp_ntz"))
        rows.write.parquet(f"{tmp_path}/in{i}")
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/in{i}")
        current = run_change_stream(
            spark, stream, out, ["id"], "modified_at", ["title"], buckets, checkpoint=f"{tmp_path}/progress{i}"
        )
    expected = {k: "v1" for k in range(40)} | {3: "v2", 50: "v2"}
    assert sorted((r["id"], r["title"]) for r in current.collect()) == sorted(expected.items())


def test_listing_stream_with_restart_equals_batch_rows(spark, tables_small, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "rows")
    table = pq.read_table(f"{tables_small}/market_snapshot.parquet")
    # late pages: the oldest captures arrive last
    table = table.take(pc.sort_indices(table, sort_keys=[("captured_at", "descending")]))
    os.makedirs(f"{src}/market_snapshot.parquet")
    size = -(-table.num_rows // 3)
    chunks = [table.slice(i * size, size) for i in range(3)]
    _drop_file(src, "market_snapshot", chunks[0], 0)
    jobs.listing_stream_ingest(spark, src, out=out, max_files_per_trigger=1)
    for i in (1, 2):
        _drop_file(src, "market_snapshot", chunks[i], i)
    streamed = jobs.listing_stream_ingest(spark, src, out=out, max_files_per_trigger=1)
    expected = jobs.extract_listing_rows(spark, tables_small)
    assert streamed.count() == streamed.select("snapshot_id", "row_no").distinct().count()
    assert_same_rows(spark_rows(streamed), spark_rows(expected), "listing stream")


def test_price_screen_stream_equals_batch_screen(spark, tables_small, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "screen")
    table = pq.read_table(f"{tables_small}/market_snapshot.parquet")
    os.makedirs(f"{src}/market_snapshot.parquet")
    pq.write_table(pq.read_table(f"{tables_small}/trade_zone.parquet"), f"{src}/trade_zone.parquet")
    size = -(-table.num_rows // 2)
    _drop_file(src, "market_snapshot", table.slice(0, size), 0)
    jobs.price_screen_stream(spark, src, out=out)
    _drop_file(src, "market_snapshot", table.slice(size, size), 1)
    streamed = jobs.price_screen_stream(spark, src, out=out)
    expected = jobs.screen_zone_prices(spark, tables_small)
    assert_same_rows(spark_rows(streamed), spark_rows(expected.select(*streamed.columns)), "screen stream")
    assert streamed.where(F.col("price") > F.col("quantity")).count() == 0


def test_continuous_screen_can_be_stopped_and_resumed(spark, tables_small, tmp_path):
    from feedsmith.sources.tables import read_table_stream
    from feedsmith.streaming.listings import price_screen_stream, start_append

    src, out = str(tmp_path / "src"), str(tmp_path / "screen")
    table = pq.read_table(f"{tables_small}/market_snapshot.parquet")
    os.makedirs(f"{src}/market_snapshot.parquet")
    _drop_file(src, "market_snapshot", table, 0)
    pq.write_table(pq.read_table(f"{tables_small}/trade_zone.parquet"), f"{src}/trade_zone.parquet")
    zones = jobs.read_table(spark, src, "trade_zone")
    query = start_append(
        price_screen_stream(read_table_stream(spark, src, "market_snapshot"), zones), out,
        trigger={"processingTime": "1 second"},
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    streamed = jobs.price_screen_stream(spark, src, out=out)  # resumes from the same progress
    expected = jobs.screen_zone_prices(spark, tables_small)
    assert_same_rows(spark_rows(streamed), spark_rows(expected.select(*streamed.columns)), "continuous screen")


def test_continuous_upsert_can_be_stopped_and_resumed(spark, tables_small, tmp_path):
    from feedsmith.sources.tables import read_table_stream
    from feedsmith.streaming.changes import start_change_stream

    src, out = str(tmp_path / "src"), str(tmp_path / "current")
    chunks = _split_table(tables_small, "asset_text", src, 2, newest_first=True)
    _drop_file(src, "asset_text", chunks[0], 0)
    stream = read_table_stream(spark, src, "asset_text").select(*ASSET_TEXT_COLUMNS)
    query = start_change_stream(
        stream, out, ["asset_kind", "asset_id", "language_id"], "modified_at", ["title", "description", "artist_name"],
        buckets=8, trigger={"processingTime": "1 second"},
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    _drop_file(src, "asset_text", chunks[1], 1)
    streamed = jobs.text_change_stream(spark, src, out=out, buckets=8)
    expected = jobs.current_texts(spark, tables_small)
    assert_same_rows(spark_rows(streamed), spark_rows(expected.select(*streamed.columns)), "continuous upsert")
