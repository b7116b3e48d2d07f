"""Collocations: phrases whose words occur together far more often than apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.phrase_counts import SAMPLE_SHARE, frequent_phrases
from tidewater.llm.stored import stored
from tidewater.session import table_path


def mine_collocations(
    docs: DataFrame,
    support: int = 30,
    inside_percent: int = 80,
    top: int = 2000,
    lang_col: str = "lang",
    text_col: str = "text",
    share: float = SAMPLE_SHARE,
) -> DataFrame:
    """Each language's ``top`` collocations: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of two to four words with ``a >= support`` occurrences is cut in two where it holds
    together worst. ``l`` and ``r`` are the occurrences of the two parts, and the score is two
    million times ``a / (l + r)``, rounded down. Phrases of which ``inside_percent`` hundredths
    or more lie inside one longer phrase are left out. ``n`` is the language's number of words.

    Null texts are empty, null languages are ``und``, repeated rows count each time, and other
    columns play no part. Equal scores rank by occurrences, then by the phrase's bytes.
    """
    counted = stored(frequent_phrases(docs, support, lang_col, text_col, share))
    phrases = counted.where("phrase IS NOT NULL")
    several = phrases.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))

    cuts = several.select("lang", "phrase", "a", "w", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = cuts.selectExpr("lang", "phrase", "a", "k", "array_join(slice(w, 1, k), ' ') AS lp", "array_join(slice(w, k + 1, 4), ' ') AS rp")
    left = phrases.select("lang", F.col("phrase").alias("lp"), F.col("n").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("rp"), F.col("n").alias("r"))
    scored = cuts.join(left, ["lang", "lp"]).join(right, ["lang", "rp"])
    scored = scored.withColumn("score", F.expr("(CAST(a AS decimal(20,0)) * 2000000) div (l + r)"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = several.where("words > 2").select("lang", "a", "w", "words", F.explode(F.expr("sequence(2, words - 1)")).alias("size"))
    inner = inner.select("lang", "a", "w", "size", F.explode(F.expr("sequence(1, words - size + 1)")).alias("at"))
    around = inner.groupBy("lang", F.expr("array_join(slice(w, at, size), ' ')").alias("phrase")).agg(F.max("a").alias("around"))
    own = weakest.join(around, ["lang", "phrase"], "left")
    own = own.where(F.col("around").isNull() | (100 * F.col("around") < inside_percent * F.col("a")))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = counted.where("phrase IS NULL").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in all documents."""
    return mine_collocations(spark.read.parquet(table_path(source_dir, "documents")))
