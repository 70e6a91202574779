"""Pairs of similar sets of words without comparing all pairs: an index of every set's rarest words.

Two sets of which ``percent`` of all words are common share a word among the rarest few of each. Only these few
are indexed, so frequent words, which most sets hold, bring no pairs together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_words(text: str | Column) -> Column:
    """The sorted distinct words between spaces, tabs and line breaks, in lower case."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array_sort(F.array_distinct(F.array_remove(F.split(F.lower(text), "[ \\t\\r\\n]+"), "")))


def set_key(words: str) -> Column:
    """A key that only sets of the same words have in common."""
    return F.unhex(F.sha2(F.array_join(words, " "), 256))


def similar_sets(queries: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """For each of ``queries`` the ``known`` sets with at least ``percent`` of all words in common.

    Both hold distinct rows ``(key, words)``; sets without words match nothing. Returns ``(key, match,
    closeness)``: closeness is the number of common words divided by the number of words in either.
    """
    sizes = F.size("words")
    # Any order of the words finds every pair if both sides share it, so sets that are on both sides may count twice.
    both = queries.select("words").unionByName(known.select("words"))
    frequency = both.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("sets"))

    def index(sets: DataFrame, name: str) -> DataFrame:
        rarest = Window.partitionBy("key").orderBy("sets", "word")
        words = sets.select("key", sizes.alias("size"), F.explode("words").alias("word")).join(frequency, "word")
        least = F.floor((F.col("size") * percent + 99) / 100)  # common words that a set of this size needs
        return (
            words.withColumn("place", F.row_number().over(rarest))
            .where(F.col("place") <= F.col("size") - least + 1)
            .select("word", F.col("key").alias(name), F.col("size").alias(f"{name}_size"))
        )

    fitting = (
        (F.col("key_size") * 100 >= F.col("match_size") * percent)
        & (F.col("match_size") * 100 >= F.col("key_size") * percent)
    )
    pairs = index(queries, "key").join(index(known, "match"), "word").where(fitting).select("key", "match").distinct()
    common = F.size(F.array_intersect("words", "match_words"))
    either = F.size("words") + F.size("match_words") - common
    return (
        pairs.join(queries.select("key", "words"), "key")
        .join(known.select(F.col("key").alias("match"), F.col("words").alias("match_words")), "match")
        .where(common * 100 >= either * percent)
        .select("key", "match", (common / either).alias("closeness"))
    )
