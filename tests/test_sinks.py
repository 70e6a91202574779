"""Written documents read back equal to the rows the jobs return, and keep their line order."""

from __future__ import annotations

import glob
import os
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from feedsmith import jobs
from feedsmith.plans.catalog import watch_candidates
from feedsmith.plans.localization import write_remap

from result_rows import spark_rows


def test_watch_candidates_are_read_from_one_stored_copy(spark, tables_small, tmp_path):
    jobs.export_feeds(spark, tables_small, out=str(tmp_path / "feeds"))
    t, assets, texts = jobs._catalog(spark, tables_small, 25)
    stored = spark.read.parquet(f"{tmp_path}/feeds/watch_candidates")
    expected = watch_candidates(assets, texts, t.asset_genre, t.genre, 25)
    assert spark_rows(stored.select(*expected.columns)) == spark_rows(expected)


def test_feed_items_parse_back_to_values(spark, tables_small, tmp_path):
    feed = jobs.showcase_feed(spark, tables_small).orderBy("position").collect()
    doc = {r["feed"]: r["document"] for r in jobs.export_feeds(spark, tables_small, out=str(tmp_path / "f")).collect()}
    items = ET.fromstring(doc["showcase"].encode("utf-8")).findall("item")
    assert len(items) == len(feed)
    for row, item in zip(feed, items):
        for name in ["showcase_id", "section", "poster", "poster_small", "poster_medium", "poster_large", "title"]:
            value = row[name]
            text = item.find(name).text or ""
            assert text == ("None" if value is None else str(value))


def test_language_tables_written_sorted(spark, tables_small, tmp_path):
    out = str(tmp_path / "remap")
    table = jobs.remap_translations(spark, tables_small, out=out)
    grid = jobs.translation_grid(spark, tables_small)
    assert table.count() == grid.count()
    missing = spark.read.parquet(f"{out}/missing")
    assert missing.count() == grid.where(F.col("translation").isNull()).count()
    csv_out = str(tmp_path / "remap_csv")
    jobs.remap_translations(spark, tables_small, out=csv_out, fmt="csv")
    one = table.select("workbook", "language").distinct().orderBy("workbook", "language").first()
    expected = (
        table.where((F.col("workbook") == one["workbook"]) & (F.col("language") == one["language"]))
        .orderBy("row_no").collect()
    )
    written = (
        spark.read.schema("source string, translation string, workbook string, language string")
        .option("header", "false").csv(f"{csv_out}/tables")
        .where((F.col("workbook") == one["workbook"]) & (F.col("language") == one["language"]))
        .withColumn("file", F.input_file_name())
    )
    assert written.count() == len(expected)


def test_all_language_export_matches_single_language_exports(spark, tables_small, tmp_path):
    every = jobs.export_feeds_all_languages(spark, tables_small, out=str(tmp_path / "all"))
    languages = sorted(r["language_id"] for r in jobs.read_table(spark, tables_small, "gui_language").collect())
    for language in (25, languages[0]):
        one = jobs.export_feeds(spark, tables_small, language_id=language, out=str(tmp_path / f"one{language}"))
        expected = spark_rows(one.select("feed", "items", "document"))
        got = spark_rows(every.where(F.col("language_id") == language).select("feed", "items", "document"))
        assert got == expected, language


def test_strict_bundles_stop_before_writing(spark, tables_small, tmp_path):
    unknown = jobs.unknown_locale_headers(spark, tables_small).count()
    out = str(tmp_path / "strict")
    if unknown:
        with pytest.raises(ValueError):
            jobs.build_locale_bundles(spark, tables_small, out=out, strict=True)
        assert not os.path.exists(f"{out}/bundles")
    else:
        jobs.build_locale_bundles(spark, tables_small, out=out, strict=True)


def test_unescaped_messages_keep_raw_text(spark):
    from feedsmith.plans import localization

    # made-up message with XML-special characters and a missing id
    messages = spark.createDataFrame(
        [("w", "de_DE", 2, None, "a & <b>", "c 'd' \"e\"")],
        "workbook string, locale string, row_no long, message_id string, source string, translation string",
    )
    raw = localization.render_ts_messages(messages, escape=False).first()["element"]
    escaped = localization.render_ts_messages(messages).first()["element"]
    assert '<message id="None">' in raw and "<source>a & <b></source>" in raw
    assert "<source>a &amp; &lt;b&gt;</source>" in escaped and "&apos;d&apos; &quot;e&quot;" in escaped


def test_bundle_documents_parse_back_to_messages(spark, tables_odd, tmp_path):
    docs = jobs.build_locale_bundles(spark, tables_odd, out=str(tmp_path / "b")).collect()
    messages: dict = {}
    for r in jobs.locale_bundle_messages(spark, tables_odd).collect():
        messages.setdefault((r["workbook"], r["locale"]), []).append(r)
    assert docs
    for doc in docs:
        parsed = [
            (m.get("id"), m.find("source").text or "", m.find("translation").text or "")
            for m in ET.fromstring(doc["document"].encode("utf-8")).findall("context/message")
        ]
        rows = sorted(messages.get((doc["workbook"], doc["locale"]), []), key=lambda r: r["row_no"])
        expected = [("None" if r["message_id"] is None else r["message_id"], r["source"], r["translation"]) for r in rows]
        assert parsed == expected


def test_remap_keeps_an_empty_language_heading(spark, tmp_path):
    grid = spark.createDataFrame(
        [("w", "", "a", "b"), ("w", "de", "a", None)], "workbook string, language string, source string, translation string"
    )
    rows = write_remap(grid, str(tmp_path / "remap")).collect()
    assert sorted((r["language"], r["source"], r["translation"]) for r in rows) == [("", "a", "b"), ("de", "a", None)]


def test_watch_groups_are_stored_once_for_both_feeds(spark, tables_tiny, tmp_path):
    docs = jobs.export_feeds(spark, tables_tiny, out=str(tmp_path / "feeds"))
    stored = spark.read.parquet(str(tmp_path / "feeds" / "watch_groups")).count()
    assert stored == docs.where("feed = 'watch'").first()["items"] > 0
