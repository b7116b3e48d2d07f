"""From raw documents to packed training sequences.

Every stage takes and returns a table of documents, except for the last one, which returns
the packed pieces. ``run`` stores each stage's result before the next one starts, so a lost
executor or a restart never goes back further than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.decontamination import find_benchmark_words, is_contaminated
from tidewater.llm.language_id import identify_languages
from tidewater.llm.ngram_join import similar_text_components
from tidewater.llm.packing import pack_documents
from tidewater.llm.personal_data import find_personal_data, redact
from tidewater.llm.stored import stored
from tidewater.operators.joins import bounded_broadcast
from tidewater.session import table_path


def _row_key() -> Column:
    """Tells rows apart even when their ids repeat or are null."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is in ``rejected``.

    Whole texts are only shuffled when there are too many keys to send them to every executor.
    """
    keys = rejected.select(F.col("row_key.doc_id").alias("key_id"), F.col("row_key.text_hash").alias("key_hash")).distinct()
    keys = bounded_broadcast(stored(keys))
    same = docs["doc_id"].eqNullSafe(keys["key_id"]) & (F.xxhash64(docs["text"]) == keys["key_hash"])
    return docs.join(keys, same, "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose language no evidence settles: empty, letterless or mixed ones."""
    found = identify_languages(docs.withColumn("row_key", _row_key()), id_col="row_key")
    return _without(docs, found.where(~F.col("accepted")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    groups = stored(similar_text_components(docs.withColumn("row_key", _row_key()), words=5, percent=80, id_col="row_key"))
    kept = _without(docs, groups.where(F.col("row_key") != F.col("component_id")))
    repeated = stored(groups.where("n_shingles > 0").groupBy("row_key").count().where("count > 1").select("row_key"))
    if repeated.isEmpty():
        return kept
    hashes = repeated.select(F.col("row_key.text_hash").alias("key_hash"))
    once = kept.join(hashes, F.xxhash64(kept["text"]) == hashes["key_hash"], "left_semi")
    return _without(kept, repeated).unionAll(once.dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents with a twentieth or more of their words inside benchmark passages."""
    benchmark = spark.read.parquet(table_path(source_dir, "benchmark"))
    found = find_benchmark_words(docs.withColumn("row_key", _row_key()), benchmark, id_col="row_key")
    return _without(docs, found.where(is_contaminated()))


def redact_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind."""
    # One struct holds the other columns, so none of their names can clash.
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(F.lit(0), *[docs[f"`{c}`"] for c in others]).alias("others"))
    clean = find_personal_data(packed, keep=("text", "others")).withColumn("text", redact(F.col("text"), F.col("spans")))
    columns = {c: F.col(c) if c in ("doc_id", "text") else F.col(f"others.`{c}`") for c in docs.columns}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.select(*[column.alias(c) for c, column in columns.items()])


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences of 1,024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir``."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir))
    return STAGES[-1][1](spark, docs, source_dir)
