"""Turns raw documents into packed training sequences: good, different, free of secrets, and tokenized.

``run(spark, path)`` applies the stages to ``<path>/documents.parquet``. Every stage but the last returns the
columns of ``documents``; each result is stored as Parquet in the shared work folder and read by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm import jaccard_join, packing, quality, secrets
from feedsmith.llm.batches import sized, stored, tokenizer_path
from feedsmith.llm.queries import LEAST_QUALITY
from feedsmith.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Leaves out the documents that a classifier learnt from ``labels`` rejects; without labels all stay."""
    stats = stored(quality.statistics(docs), "statistics")
    model = quality.fit(stats, read_table(spark, path, "labels"))
    return quality.keep_good(docs, model, LEAST_QUALITY)


def keep_different(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Keeps the document of the smallest id of each group of near duplicates.

    Similar are texts with at least 80 percent of their five-word shingles in common. A document is named by its
    id and its text, so different texts that share an id are told apart; documents without an id come last in
    their group. Of rows alike in both, one stays.
    """
    name = "name" + "_" * max(map(len, docs.columns))  # longer than any column that the documents have
    named = docs.withColumn(
        name, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    )
    groups = stored(jaccard_join.similar_groups(named, width=5, percent=80, id_column=name), "groups")
    dropped = groups.where(F.col(name) != F.col("component_id")).select(name).distinct()
    left = named.join(sized(stored(dropped, "dropped")), name, "left_anti")
    repeated = stored(groups.groupBy(name).count().where("count > 1").select(name), "repeated")
    if repeated.isEmpty():
        return left.select(docs.columns)
    names = sized(repeated)
    once = left.join(names, name, "left_semi").dropDuplicates([name])
    return left.join(names, name, "left_anti").select(docs.columns).unionByName(once.select(docs.columns))


def hide_secrets(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Replaces every credential in the texts by a mark and counts ``n_chars`` anew; rows without a text stay as they are."""
    clean = secrets.redact(docs)
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def pack_sequences(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Places all documents' tokens in sequences of 2,048; a row without a text has its end token only."""
    return packing.pack(docs, tokenizer_path(), size=2048)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_different),
    ("secret scans", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """The packed pieces of all documents that the stages keep."""
    docs = read_table(spark, path, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, path), name.replace(" ", "-").lower())
    return docs
