"""One job per operator over the stored tables: ``job(spark, path) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm import (
    inner_products, jaccard_join, lexical_search, near_duplicates, nearest, packing, quality, secrets, shards,
    token_alignment, token_codec, token_counts,
)
from feedsmith.llm.batches import stored, tokenizer_path
from feedsmith.sources.tables import read_table

LEAST_QUALITY = 0.7


def document_token_counts(spark: SparkSession, path: str) -> DataFrame:
    """Exact token count of every document, and which exceed 2,048 tokens."""
    return token_counts.count_tokens(read_table(spark, path, "documents"), tokenizer_path(), limit=2048)


def packed_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document's tokens placed in sequences of 2,048."""
    return packing.pack(read_table(spark, path, "documents"), tokenizer_path(), size=2048)


def document_secrets(spark: SparkSession, path: str) -> DataFrame:
    """Credentials in every document: counts by kind, all spans, and a digest of those of known form."""
    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    known = F.filter("spans", lambda s: s["kind"] != "entropy")
    return secrets.scan(read_table(spark, path, "documents")).select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(written(known).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
    )


def document_shards(spark: SparkSession, path: str) -> DataFrame:
    """Every document's place in eight shards of equal row counts and equal source mixture."""
    dealt = shards.interleave(read_table(spark, path, "documents"), shards=8)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_token_round_trip(spark: SparkSession, path: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return token_codec.encode(read_table(spark, path, "documents"), tokenizer_path(), decoded=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """The five nearest embeddings, by cosine, of every fiftieth one."""
    vectors = read_table(spark, path, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def top_embedding_products(spark: SparkSession, path: str) -> DataFrame:
    """The twenty highest inner products, over components in 64ths, of every twentieth embedding."""
    vectors = read_table(spark, path, "embeddings")
    return inner_products.top_products(vectors, vectors.where("vec_id % 20 = 0"), k=20, levels=64)


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """A quality score for every document, learnt from three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    stats = stored(quality.statistics(read_table(spark, path, "documents")), "statistics")
    model = quality.fit(stats, read_table(spark, path, "labels").where(~held_out))
    return quality.score(stats, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"),
    )


def similar_documents(spark: SparkSession, path: str) -> DataFrame:
    """The group of every document, linked by four-word shingles of at least 85 percent similarity."""
    return jaccard_join.similar_groups(read_table(spark, path, "documents"), width=4, percent=85)


def near_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """The group of every document, linked by two-word shingles of at least 80 percent similarity, and who stays."""
    return near_duplicates.near_duplicate_groups(read_table(spark, path, "documents"), width=2, percent=80)


def document_token_alignment(spark: SparkSession, path: str) -> DataFrame:
    """How a byte-level and a word-marking vocabulary cut every document, and how well their tokens match."""
    docs = read_table(spark, path, "documents")
    return token_alignment.align_tokens(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))


def benchmark_hits(spark: SparkSession, path: str) -> DataFrame:
    """The ten documents that rank highest for the words of each benchmark item."""
    return lexical_search.ranked_documents(read_table(spark, path, "documents"), read_table(spark, path, "benchmark"), k=10)
