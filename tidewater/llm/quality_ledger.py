"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps one bit per failed rule next to
the measurements behind it. Policies are named, versioned bit masks over the ledger, so a new
policy, or the question what a single rule costs, never reads the texts again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import table_path

_SPACE = "[ \\x09-\\x0D]+"
_SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def word_list(text: Column) -> Column:
    """Words between ASCII white space; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), _SPACE), lambda w: w != "")


def _covered(windows: Column) -> Column:
    """Words inside windows that occur at least twice, from the list of window hashes."""
    tagged = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(sorted_windows: Column) -> Column:
        def keep(w: Column, k: Column) -> Column:
            before = F.get(sorted_windows, k - 1)["h"]
            after = F.get(sorted_windows, k + 1)["h"]
            return F.coalesce(before == w["h"], F.lit(False)) | F.coalesce(after == w["h"], F.lit(False))

        return F.array_sort(F.transform(F.filter(sorted_windows, keep), lambda w: w["i"]))

    def union_length(starts: Column) -> Column:
        to_next = F.transform(
            starts, lambda s, k: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get(starts, k + 1) - s, F.lit(REPEAT_WINDOW)))
        )
        return F.aggregate(to_next, F.lit(0), lambda total, n: total + n)

    return _bind(tagged, lambda t: _bind(repeated(t), union_length))


def repeated_words(words: Column) -> Column:
    """Number of words inside five-word windows found twice or more in the list."""
    last = F.size(words) - REPEAT_WINDOW
    windows = F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(REPEAT_WINDOW)]),
    )
    count = _bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _covered(w)).otherwise(F.lit(0)))
    return F.when(last > 0, count).otherwise(F.lit(0))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike("[^ \\x09-\\x0D]"))
    return _bind(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls)))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of measurements per document, all taken from its whole text.

    A null text has no words. Words without case, such as numbers, are not upper case. Ids may repeat or be null; other columns are left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    plain = F.translate(text, _SYMBOLS, "")
    per_word = _bind(
        word_list(text),
        lambda w: F.struct(
            F.size(w).alias("n_words"),
            F.length(F.array_join(w, "")).alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: (x == F.upper(x)) & (x != F.lower(x)))).alias("n_upper_words"),
        ),
    )
    found = docs.select(
        F.col(id_col),
        per_word.alias("w"),
        (F.octet_length(text) - F.octet_length(plain)).alias("n_symbols"),
        duplicate_lines(text).alias("n_dup_lines"),
    )
    return found.select(
        id_col,
        *[F.col(f"w.{name}").cast("bigint").alias(name) for name in ("n_words", "word_chars")],
        *[F.col(name).cast("bigint").alias(name) for name in ("n_symbols", "n_dup_lines")],
        *[F.col(f"w.{name}").cast("bigint").alias(name) for name in ("n_repeat_words", "n_upper_words")],
    )


#: Each rule's failure condition over the measurements. A rule keeps its bit for good; new
#: rules are added at the end.
RULES: dict[str, Callable[[], Column]] = {
    "too_short": lambda: F.col("n_words") < 10,
    "repetitive": lambda: 100 * F.col("n_repeat_words") > 20 * F.col("n_words"),
    "symbol_heavy": lambda: 100 * F.col("n_symbols") > 5 * F.col("word_chars"),
    "odd_word_length": lambda: (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 20 * F.col("n_words")),
    "shouting": lambda: 2 * F.col("n_upper_words") > F.col("n_words"),
    "repeated_lines": lambda: 10 * F.col("n_dup_lines") > F.col("n_words"),
}
_BITS = {name: 1 << n for n, name in enumerate(RULES)}

#: Rules that each policy version enforces.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("too_short", "repetitive"),
    "prose-1": tuple(RULES),
}
CURRENT_POLICY = "prose-1"


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(_BITS[rule] for rule in POLICIES[policy])


def ledger(measurements: DataFrame) -> DataFrame:
    """The measurements with ``failures``: one bit for each rule that the document fails."""
    bits = [F.when(fails(), F.lit(_BITS[name])).otherwise(F.lit(0)) for name, fails in RULES.items()]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measurements.withColumn("failures", failures)


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy))) == 0


def ablations(entries: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """What each rule of a policy costs: documents it fails, and those that only it fails.

    One aggregation over the ledger's bits; an empty ledger gives zeros.
    """
    failed = F.col("failures").bitwiseAND(F.lit(mask(policy)))
    totals = entries.agg(
        *[F.count_if(failed.bitwiseAND(F.lit(_BITS[r])) != 0).alias(f"{r}_all") for r in POLICIES[policy]],
        *[F.count_if(failed == _BITS[r]).alias(f"{r}_alone") for r in POLICIES[policy]],
    )
    rows = [
        F.struct(F.lit(r).alias("rule"), F.col(f"{r}_all").alias("failed"), F.col(f"{r}_alone").alias("failed_alone"))
        for r in POLICIES[policy]
    ]
    return totals.select(F.inline(F.array(*rows)))


def quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger of all documents with the verdicts of the base and the current policy."""
    entries = ledger(measure(spark.read.parquet(table_path(source_dir, "documents"))))
    return entries.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes("base-1")).alias("base_failed"),
        (passes("base-1") & passes(CURRENT_POLICY)).alias("kept"),
        "failures",
    )
