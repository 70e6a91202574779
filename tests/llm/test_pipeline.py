"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_one_document_stays_of_each_group_whatever_the_ids(spark):
    river = " ".join(f"river{i}" for i in range(60))
    stone = " ".join(f"stone{i}" for i in range(60))
    cloud = " ".join(f"cloud{i}" for i in range(60))
    rows = [
        (5, river), (5, stone), (5, stone),  # one id for two texts, one of them twice
        (7, river + " end"), (3, stone + " end"),
        (None, cloud), (None, cloud), (None, stone),
        (8, None), (9, None), (10, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_different(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [(5, river), (3, stone + " end"), (None, cloud), (8, None), (9, None), (10, "")]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, expected))
