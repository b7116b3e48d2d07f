"""Personal data and secrets in whole texts.

Four kinds are defined by format alone: e-mail addresses, IP addresses, payment cards and
phone numbers. Secrets (passwords, tokens, access keys) have no fixed format, so several weak
labelers vote on every code-like string and on every value assigned to a name that secrets go
by: its shape, a gazetteer of such names, and the signs around it. Expectation-maximisation over the counted vote patterns estimates
how reliable each labeler is, and a logistic span classifier is trained on the resulting
probabilities. Everything that touches texts or spans is a DataFrame expression.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import table_path

KINDS = ("email", "ip", "card", "phone")

# Runs are matched possessively from their first character, so very long runs take linear time.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# Runs with fewer digits can't be cards, and number tables are full of them.
_CARD = r"[0-9](?:[ -]?[0-9]){15,}+"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_CODE = r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: Names under which programs and notes keep secrets.
SECRET_NAMES = ("password", "passwd", "pwd", "secret", "token", "api_key", "apikey", "access_key", "credential")
#: Leading letters that providers give their access keys.
KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "sk-", "xoxb-")

_NAMED = rf"""(?i:{"|".join(SECRET_NAMES)})["']?\s{{0,4}}[=:>]{{1,3}}\s{{0,4}}"""
# A quoted value ends at its closing quote, any other at white space or a quote, without the punctuation after it.
_ASSIGNED = (
    rf"""(?<=[=:>\s"'])(?:(?<={_NAMED}")(?:\\.|[^"\\\n])++(?=")|(?<={_NAMED}')(?:\\.|[^'\\\n])++(?=')"""
    rf"""|(?<={_NAMED}["']?)[^\s"'=:>](?:[^\s"']*[^\s"'.,;:)\]}}])?)"""
)

_SPAN = "array<struct<start:int,end:int,value:string,before:string>>"


#: Items that are worked off one after another; longer lists are cut into such parts.
_PART = 64


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _parts(items: Column) -> Column:
    last = F.greatest(F.size(items) - 1, F.lit(0))
    return F.transform(F.sequence(F.lit(0), F.floor(last / _PART).cast("int")), lambda p: F.slice(items, p * _PART + 1, _PART))


def _running(steps: Column, merge) -> Column:
    """0 and the merged steps up to each one."""
    return F.aggregate(steps, F.array(F.lit(0)), lambda done, step: F.concat(done, F.array(merge(F.element_at(done, -1), step))))


def _matches(text: Column, pattern: str) -> Column:
    """All matches with their code point ranges and up to 24 characters in front of them.

    A list that grows is copied at every step, so matches are placed in short parts. Each part
    starts where the lengths of those before it end.
    """
    found = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
        F.split(text, pattern, -1).alias("gap"),
    )

    def width(match: Column) -> Column:
        return F.length(match["gap"]) + F.length(match["value"])

    def place(part: Column, start: Column) -> Column:
        placed = F.aggregate(
            part,
            F.struct(start.alias("at"), F.array().cast(_SPAN).alias("spans")),
            lambda done, m: F.struct(
                (done["at"] + width(m)).alias("at"),
                F.concat(
                    done["spans"],
                    F.array(
                        F.struct(
                            (done["at"] + F.length(m["gap"])).alias("start"),
                            (done["at"] + width(m)).alias("end"),
                            m["value"].alias("value"),
                            F.right(m["gap"], F.lit(24)).alias("before"),
                        )
                    ),
                ).alias("spans"),
            ),
        )
        return placed["spans"]

    def place_all(parts: Column) -> Column:
        widths = F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda sum_, m: sum_ + width(m)))
        starts = F.slice(_running(widths, lambda a, b: a + b), 1, F.size(parts))
        return F.flatten(F.zip_with(parts, starts, place))

    matches = F.filter(found, lambda m: m["value"].isNotNull())
    return _with(matches, lambda m: F.when(F.size(m) <= _PART, place(m, F.lit(0))).otherwise(_with(_parts(m), place_all)))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the check sum of payment cards."""
    digits = _digits(value)

    def weighed(i: Column) -> Column:
        doubled = F.substring(digits, -i, F.lit(1)).cast("int") * (2 - i % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + weighed(i))
    return total % 10 == 0


def base_spans(text: Column) -> dict[str, Column]:
    """Spans of the four formats; each kind's matches do not overlap, and invalid ones are dropped."""
    none = F.array().cast(_SPAN)
    has_digit = text.rlike("[0-9]")

    def scan(condition: Column, pattern: str, valid=None) -> Column:
        spans = _matches(text, pattern)
        return F.when(condition, F.filter(spans, lambda s: valid(s["value"])) if valid else spans).otherwise(none)

    return {
        "email": scan(F.contains(text, F.lit("@")), _EMAIL),
        "ip": scan(has_digit, _IP, lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "card": scan(
            has_digit, _CARD, lambda v: F.when(F.length(_digits(v)).between(16, 19), _luhn(v)).otherwise(F.lit(False))
        ),
        "phone": scan(F.contains(text, F.lit("+")), _PHONE, lambda v: F.length(_digits(v)).between(8, 15)),
    }


def _is_code(value: Column) -> Column:
    return value.rlike("^[A-Za-z0-9_+/-]{16,}$") & value.rlike("[0-9]") & value.rlike("[A-Za-z]")


def secret_candidates(text: Column) -> Column:
    """Strings that may be secrets.

    Values of any length and characters that are assigned to one of the names in
    ``SECRET_NAMES``, and code-like strings: 16 characters or more with a digit and a letter.
    """
    named = F.filter(
        _matches(text, f"{_ASSIGNED}|{_CODE}"), lambda s: _is_code(s["value"]) | s["before"].rlike(f"{_NAMED}[\"']?$")
    )
    codes = F.filter(_matches(text, _CODE), lambda s: _is_code(s["value"]))
    return F.when(text.rlike(_NAMED), named).when(text.rlike("[0-9]"), codes).otherwise(F.array().cast(_SPAN))


def votes(value: Column, before: Column) -> list[Column]:
    """Each labeler's vote on a candidate: 1 secret, 0 harmless, -1 no opinion.

    Shape and mixture judge code-like strings only; a password may look like any word.
    """
    names = "|".join(SECRET_NAMES)
    prefixes = "|".join(KEY_PREFIXES)
    is_code = _is_code(value)
    shape = F.when(~is_code, -1).when(value.rlike("^[0-9a-f]+$|^[0-9A-Z]+$"), 1).when(value.rlike("[/-].*[/-]|^[A-Za-z]+[0-9]{1,4}$"), 0)
    gazetteer = F.when(before.rlike(rf"(?i)(?:{names})\W*$") | value.rlike(f"^(?:{prefixes})"), 1)
    context = F.when(before.rlike("[=:]>?\\s*[\"']?$"), 1).when(before.rlike("[/.@]$"), 0)
    mixture = F.when(~is_code, -1).when(F.length(_digits(value)) * 6 >= F.length(value), 1).otherwise(0)
    return [F.coalesce(v, F.lit(-1)) for v in (shape, gazetteer, context, mixture)]


def estimate_reliability(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability of a secret for each vote pattern, by expectation-maximisation.

    ``patterns`` holds each distinct pattern with its count; there are at most three to the
    power of the number of labelers. The first guess is the share of positive votes.
    """
    chance = {p: (1 + p.count(1)) / (2 + p.count(1) + p.count(0)) for p, _ in patterns}
    for _ in range(rounds):
        total = sum(n for _, n in patterns)
        prior = (1 + sum(n * chance[p] for p, n in patterns)) / (2 + total)
        odds = {p: math.log(prior / (1 - prior)) for p, _ in patterns}
        for labeler in range(len(patterns[0][0]) if patterns else 0):
            weight = {(vote, secret): 1.0 for vote in (-1, 0, 1) for secret in (True, False)}
            weight[1, True] = weight[0, False] = 2.0
            for p, n in patterns:
                weight[p[labeler], True] += n * chance[p]
                weight[p[labeler], False] += n * (1 - chance[p])
            sums = {s: sum(weight[v, s] for v in (-1, 0, 1)) for s in (True, False)}
            for p in odds:
                odds[p] += math.log(weight[p[labeler], True] / sums[True])
                odds[p] -= math.log(weight[p[labeler], False] / sums[False])
        chance = {p: 1 / (1 + math.exp(-max(-30.0, min(30.0, o)))) for p, o in odds.items()}
    return chance


def _features(value: Column, before: Column) -> list[Column]:
    """Yes-or-no features of a span for the classifier."""
    cast = [vote == wanted for vote in votes(value, before) for wanted in (1, 0)]
    own = [F.length(value) >= 20, F.length(value) >= 32, value.rlike("[a-z].*[A-Z]|[A-Z].*[a-z]"), before.rlike("[\"']$")]
    return [c.cast("double") for c in (*cast, *own)]


def train_span_classifier(docs: DataFrame, text_col: str = "text") -> list[float] | None:
    """Weights and intercept of the secret classifier, learned from the votes in ``docs``.

    Spans are counted by vote pattern and feature values first, so the training set has a
    few hundred weighted rows at most, however large the corpus. None without any candidate.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    spans = docs.select(F.explode(secret_candidates(text)).alias("s")).select("s.value", "s.before")
    counted = (
        spans.select(
            F.array(*votes(F.col("value"), F.col("before"))).alias("votes"),
            F.array(*_features(F.col("value"), F.col("before"))).alias("features"),
        )
        .groupBy("votes", "features")
        .count()
        .collect()
    )
    if not counted:
        return None
    patterns: dict[tuple[int, ...], int] = {}
    for row in counted:
        patterns[tuple(row["votes"])] = patterns.get(tuple(row["votes"]), 0) + row["count"]
    chance = estimate_reliability(sorted(patterns.items()))
    rows = [
        (row["features"], float(secret), row["count"] * (p if secret else 1 - p))
        for row in counted
        for p in [chance[tuple(row["votes"])]]
        for secret in (1, 0)
    ]
    data = docs.sparkSession.createDataFrame(rows, "features array<double>, label double, weight double").coalesce(1)
    data = data.withColumn("features", array_to_vector("features"))
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=30).fit(data)
    return [*(float(c) for c in model.coefficients), float(model.intercept)]


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()
) -> DataFrame:
    """``id`` (and the columns in ``keep``) with ``spans``: kind, start, end, sorted by kind and start.

    Positions are code points, the end exclusive; ``secret`` spans follow the four formats. A
    null or empty text has no spans. Repeated rows and null ids stay as they are.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    weights = train_span_classifier(docs, text_col)
    kinds = base_spans(text)
    if weights:

        def is_secret(span: Column) -> Column:
            score = F.lit(weights[-1])
            for weight, feature in zip(weights, _features(span["value"], span["before"])):
                score = score + F.lit(weight) * feature
            return score > 0

        kinds["secret"] = F.filter(secret_candidates(text), is_secret)

    def tagged(kind: str) -> Column:
        named = (F.lit(kind).alias("kind"), "start", "end")
        return F.transform(kinds[kind], lambda s: F.struct(named[0], *[s[n].alias(n) for n in named[1:]]))

    return docs.select(id_col, *keep, F.concat(*map(tagged, kinds)).alias("spans"))


def span_list(spans: Column, kinds: tuple[str, ...] | None = None) -> Column:
    """Spans as ``kind:start:end``, joined by commas; only the given kinds, if any are given."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds)) if kinds else spans
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets.

    Overlapping spans become one gap, named after the span that starts first.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def cover(part: Column, start: Column) -> Column:
        """The text from ``start`` to the end of the part's spans, cut out once, with its gaps."""
        end = F.array_max(F.transform(part, lambda s: s["end"]))

        def fill(own: Column) -> Column:
            done = F.aggregate(
                part,
                F.struct(start.alias("at"), F.lit("").alias("out")),
                lambda done, s: F.struct(
                    F.greatest(done["at"], s["end"]).alias("at"),
                    F.when(
                        s["start"] >= done["at"],
                        F.concat(done["out"], F.substring(own, done["at"] - start + 1, s["start"] - done["at"]), F.lit("<"), s["kind"], F.lit(">")),
                    )
                    .otherwise(done["out"])
                    .alias("out"),
                ),
            )
            return done["out"]

        return _with(F.substring(text, start + 1, F.greatest(end - start, F.lit(0))), fill)

    def cover_all(parts: Column) -> Column:
        ends = F.transform(parts, lambda part: F.array_max(F.transform(part, lambda s: s["end"])))

        def join(starts: Column) -> Column:
            covered = F.zip_with(parts, F.slice(starts, 1, F.size(parts)), cover)
            return F.concat(F.array_join(covered, ""), F.substring(text, F.element_at(starts, -1) + 1, F.length(text)))

        return _with(_running(ends, lambda a, b: F.greatest(a, b)), join)

    return F.when(F.size(spans) > 0, _with(_with(ordered, _parts), cover_all)).otherwise(text)


def personal_data_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in all documents: counts by kind and the positions of all spans."""
    found = find_personal_data(spark.read.parquet(table_path(source_dir, "documents")))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS],
        F.sha2(span_list(F.col("spans"), KINDS), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )
