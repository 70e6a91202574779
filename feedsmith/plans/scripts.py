"""Which scripts the catalog's texts are written in, and which texts are in an unusual one for their language."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

USUAL_SHARE = 0.1
NO_SCRIPT = ("COMMON", "INHERITED", "UNKNOWN")


def letter_scripts(text: Column) -> Column:
    """The Unicode script of every letter of ``text``, without letters that several scripts share."""
    letters = F.regexp_extract_all(text, F.lit(r"(\p{L})"))
    scripts = F.transform(
        letters, lambda c: F.java_method(F.lit("java.lang.Character$UnicodeScript"), F.lit("of"), F.ascii(c))
    )
    return F.filter(scripts, lambda s: ~s.isin(*NO_SCRIPT))


def main_script(scripts: Column) -> Column:
    """The commonest of ``scripts``, of equally common ones the first by name; NULL without any."""
    counted = F.transform(
        F.array_distinct(scripts),
        lambda s: F.struct((-F.size(F.filter(scripts, lambda x: x == s))).alias("low"), s.alias("name")),
    )
    return F.lower(F.array_min(counted)["name"])


def misfiled_texts(texts: DataFrame, out: str, usual_share: float = USUAL_SHARE) -> DataFrame:
    """Titles and descriptions of current ``texts`` in another script than is usual in their language.

    A script is usual in a language if at least ``usual_share`` of its texts are written in it. Texts without
    letters count nowhere. The texts are stored with their scripts under ``out``.
    """
    fields = F.explode(F.array(*(
        F.struct(F.lit(name).alias("field"), F.col(name).alias("text")) for name in ("title", "description")
    )))
    key = ["asset_kind", "asset_id", "language_id"]
    found = texts.select(*key, fields.alias("f")).select(*key, "f.*").withColumn("scripts", letter_scripts(F.col("text")))
    found.select(*key, "field", main_script(F.col("scripts")).alias("script"), "text").where(
        "script is not null"
    ).write.mode("errorifexists").parquet(f"{out}/scripts")
    stored = texts.sparkSession.read.parquet(f"{out}/scripts")
    counts = stored.groupBy("language_id", "script").agg(F.count(F.lit(1)).alias("n"))
    everything = F.sum("n").over(Window.partitionBy("language_id"))
    unusual = counts.withColumn("all", everything).where(F.col("n") / F.col("all") < usual_share)
    return stored.join(unusual, ["language_id", "script"], "left_semi").select(*key, "field", "script", "text")
