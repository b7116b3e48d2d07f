"""Language identification by Bayesian evidence fusion.

Four kinds of evidence about a text's language are combined as log probabilities: the text
itself (a naive Bayes model over letter trigrams), the language that its markup declares, the
suffix of its address, and its host. How far declarations can be trusted is measured by
comparing them with the text evidence over the whole corpus. Host priors are smoothed towards
their address suffix, and those towards the corpus, so rare hosts borrow from common ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.stored import stored
from tidewater.llm.workers import map_batches
from tidewater.session import table_path

#: Labelled rows per language that train the text model; all rows are used where there are fewer.
TRAINING_ROWS = 1_000
#: Trigrams are hashed into so many buckets.
BUCKETS = 1 << 14
#: A text counts as at most so many independent trigrams, which keeps long texts from drowning other evidence.
MAX_TRIGRAMS = 60
#: Weight of the parent level, in rows, when a host or suffix prior is smoothed.
PARENT_ROWS = 20.0
MIN_CONFIDENCE = 0.6

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = _LETTER[128:] = True


def trigram_buckets(text: str | None) -> np.ndarray:
    """Hash buckets of the text's lower-cased byte trigrams that hold at least two letters' bytes."""
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    folded = _FOLD[data]
    letters = _LETTER[folded]
    if len(data) < 3:
        return np.empty(0, np.int64)
    a, b, c = folded[:-2], folded[1:-1], folded[2:]
    joined = (a << np.uint32(16) | b << np.uint32(8) | c) * np.uint32(2654435761)
    wanted = letters[1:-1] & (letters[:-2] | letters[2:])
    return (joined[wanted] >> np.uint32(32 - 14)).astype(np.int64)


def train_text_model(docs: DataFrame, text_col: str, declared_col: str, rows: int = TRAINING_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages in order, and the log probability of each trigram bucket in each of them.

    Fits on about ``rows`` labelled documents per language, chosen by a hash of their text.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(declared_col).alias("language")).where(
        F.col("language").isNotNull() & F.col("text").isNotNull()
    )
    sizes = {r["language"]: r["count"] for r in labelled.groupBy("language").count().collect()}
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, rows / n))]) if sizes else None
    languages = sorted(sizes)
    counts = np.ones((BUCKETS, max(1, len(languages))))
    if not languages:
        return languages, np.log(counts / counts.sum(0))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(draw < share[F.col("language")]).repartition(4)

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, language in zip(*(batch.column(i).to_pylist() for i in (0, 1))):
                own = totals.setdefault(language, np.zeros(BUCKETS, np.int64))
                own += np.bincount(trigram_buckets(text), minlength=BUCKETS)
        if totals:
            yield pa.RecordBatch.from_pydict(
                {"language": list(totals), "counts": [t.astype("<i8").tobytes() for t in totals.values()]}
            )

    for row in map_batches(sample, count, "language string, counts binary").collect():
        counts[:, languages.index(row["language"])] += np.frombuffer(row["counts"], "<i8")
    return languages, np.log(counts / counts.sum(0))


def _smoothed(counts: DataFrame, level: str, parent: Column, languages: list[str]) -> Column:
    total = sum((F.col(f"{level}_{i}") for i in range(len(languages))), F.lit(0.0))
    return F.array(*[(F.col(f"{level}_{i}") + PARENT_ROWS * F.get(parent, F.lit(i))) / (total + PARENT_ROWS) for i in range(len(languages))])


def identify_languages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    declared_col: str = "lang",
    host_col: str | None = "source",
    suffix_col: str | None = None,
    min_confidence: float = MIN_CONFIDENCE,
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """``id, language, confidence, text_language, accepted`` for every row.

    Missing evidence (a null declaration, host or suffix) is neutral. A null, empty or
    letterless text has no language and is not accepted, whatever its markup says. Ties go to
    the language that comes first in the alphabet. Repeated rows and null ids stay as they are;
    without any declared language, nothing is accepted.
    """
    languages, model = train_text_model(docs, text_col, declared_col, training_rows)
    id_type = docs.schema[id_col].dataType.simpleString()
    if not languages:
        unknown = [F.lit(None).cast(t).alias(n) for n, t in (("language", "string"), ("confidence", "double"), ("text_language", "string"))]
        return docs.select(id_col, *unknown, F.lit(False).alias("accepted"))
    evidence = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.col(declared_col).cast("string").alias("declared"),
        (F.col(host_col) if host_col else F.lit(None)).cast("string").alias("host"),
        (F.col(suffix_col) if suffix_col else F.lit(None)).cast("string").alias("suffix"),
    )

    def weigh(batches):
        for batch in batches:
            scores = []
            for text in batch.column(1):
                grams = trigram_buckets(text.as_py())
                scores.append((model[grams].mean(0) * min(len(grams), MAX_TRIGRAMS)).tolist() if len(grams) else None)
            columns = [batch.column(i) for i in (0, 2, 3, 4)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(scores, pa.list_(pa.float64()))], ["id", "declared", "host", "suffix", "scores"]
            )

    schema = f"id {id_type}, declared string, host string, suffix string, scores array<double>"
    scored = stored(
        map_batches(evidence, weigh, schema).withColumn(
            "best", F.array_position("scores", F.array_max("scores")).cast("int") - 1
        )
    )
    every = range(len(languages))

    def tally(level: str) -> list[Column]:
        return [F.count_if(F.col("best") == i).cast("double").alias(f"{level}_{i}") for i in every]

    seen = scored.where("best IS NOT NULL")
    corpus = seen.agg(*tally("c")).first()
    prior = F.array(*[F.lit((corpus[i] + 1.0) / (sum(corpus) + len(languages))) for i in every])
    agreed: dict[str, list[float]] = {
        r["declared"]: [(r[f"d_{i}"] + 0.5) / (corpus[i] + 0.5 * len(languages)) for i in every]
        for r in seen.where(F.col("declared").isin(languages)).groupBy("declared").agg(*tally("d")).collect()
    }
    said = F.lit(None).cast("array<double>")
    for name, chances in agreed.items():
        said = F.when(F.col("declared") == name, F.array(*map(F.lit, chances))).otherwise(said)

    suffixes = seen.groupBy(F.col("suffix").alias("_suffix")).agg(*tally("s"))
    suffixes = suffixes.select("_suffix", _smoothed(suffixes, "s", prior, languages).alias("suffix_prior"))
    hosts = seen.groupBy(F.col("host").alias("_host"), F.col("suffix").alias("_suffix")).agg(*tally("h"))
    hosts = hosts.join(suffixes.withColumnRenamed("_suffix", "_of"), F.col("_suffix").eqNullSafe(F.col("_of")))
    hosts = stored(hosts.select("_host", "_suffix", _smoothed(hosts, "h", F.col("suffix_prior"), languages).alias("host_prior")))
    joined = scored.join(
        hosts, scored["host"].eqNullSafe(hosts["_host"]) & scored["suffix"].eqNullSafe(hosts["_suffix"]), "left"
    ).withColumn("said", said)

    chance = F.transform(
        "scores",
        lambda score, i: score + F.log(F.get("host_prior", i)) + F.coalesce(F.log(F.get("said", i)), F.lit(0.0)),
    )
    fused = joined.withColumn("fused", chance).withColumn("top", F.array_max("fused"))
    mass = F.aggregate("fused", F.lit(0.0), lambda total, s: total + F.exp(s - F.col("top")))
    names = F.array(*map(F.lit, languages)).cast("array<string>")
    result = fused.select(
        F.col("id").alias(id_col),
        F.get(names, (F.array_position("fused", F.col("top")) - 1).cast("int")).alias("language"),
        F.when(F.col("top").isNotNull(), 1 / mass).alias("confidence"),
        F.get(names, F.col("best")).alias("text_language"),
    )
    return result.withColumn("accepted", F.coalesce(F.col("confidence") >= min_confidence, F.lit(False)))


def page_evidence(pages: DataFrame) -> DataFrame:
    """``page_id, text, declared, host, suffix`` of raw web pages (``page_id, url, html``)."""
    body = F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")
    host = F.lower(F.regexp_extract("url", r"(?i)^[a-z]+://([^/:?#]+)", 1))
    return pages.select(
        "page_id",
        body.alias("text"),
        F.nullif(F.lower(F.regexp_extract("html", r"""(?i)<html[^>]*\slang=["']?([a-z]{2})""", 1)), F.lit("")).alias("declared"),
        F.nullif(host, F.lit("")).alias("host"),
        F.nullif(F.regexp_extract(host, r"\.([a-z]+)$", 1), F.lit("")).alias("suffix"),
    )


def page_languages(pages: DataFrame) -> DataFrame:
    """Languages of raw web pages, from text, declared markup language, address suffix and host."""
    return identify_languages(page_evidence(pages), "page_id", "text", "declared", "host", "suffix")


def languages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Languages of all documents and all raw web pages; ``table`` tells them apart.

    Documents have no address: their source takes the place of the host, and their label that
    of the declared language. A row has either a ``doc_id`` or a ``page_id``.
    """
    documents = identify_languages(spark.read.parquet(table_path(source_dir, "documents")))
    pages = page_languages(spark.read.parquet(table_path(source_dir, "pages")))
    return documents.withColumn("table", F.lit("documents")).unionByName(
        pages.withColumn("table", F.lit("pages")), allowMissingColumns=True
    )
