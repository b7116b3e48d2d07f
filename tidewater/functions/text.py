"""Message encoding and decoding: JSON bodies, broker envelopes and marker-delimited text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewater.functions.cast import col_of

BAD_RECORD = "_unparsed"


def text_schema(fields: Sequence[str], keep_bad_record: bool = False) -> StructType:
    """A JSON schema reading every field as text, optionally capturing unparseable input."""
    cols = [StructField(name, StringType()) for name in fields]
    if keep_bad_record:
        cols.append(StructField(BAD_RECORD, StringType()))
    return StructType(cols)


def parse_json_text(body: Column | str, fields: Sequence[str], keep_bad_record: bool = False) -> Column:
    """Parse a JSON object once, every field as text.

    Numbers and booleans arrive as their literal text and quoted numbers as the
    quoted text, so one later cast treats both alike. With ``keep_bad_record`` a
    body that is not a JSON object lands in the ``_unparsed`` field.
    """
    options = {"mode": "PERMISSIVE"}
    if keep_bad_record:
        options["columnNameOfCorruptRecord"] = BAD_RECORD
    return F.from_json(col_of(body), text_schema(fields, keep_bad_record), options)


def typed_fields(parsed: Column, types: Sequence[tuple[str, str]]) -> list[Column]:
    """Lenient casts of parsed text fields to their column types."""
    out = []
    for name, to in types:
        value = parsed.getField(name)
        out.append((value if to == "string" else value.try_cast(to)).alias(name))
    return out


def decode_json(df: DataFrame, body: str, types: Sequence[tuple[str, str]], keep: Sequence[str] = ()) -> DataFrame:
    """Decode a JSON text column into typed columns; a failed cast or missing field gives null."""
    parsed = parse_json_text(body, [n for n, _ in types])
    return df.select(*keep, *typed_fields(parsed, types))


def encode_messages(df: DataFrame, key: str, timestamp_format: str | None = None) -> DataFrame:
    """Each row as a message: ``key`` and a JSON object of all columns (nulls omitted)."""
    options = {"timestampFormat": timestamp_format} if timestamp_format else {}
    return df.select(
        F.col(key).cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns]), options).alias("value"),
    )


def body_text(body: Column | str) -> Column:
    """A binary message body as UTF-8 text."""
    return col_of(body).cast("string")


def between(text: Column | str, start: str, end: str) -> Column:
    """Text between the first ``start`` marker and the next ``end`` after it; null if either is missing."""
    t = col_of(text)
    begin = F.instr(t, start)
    after = t.substr(begin + F.lit(len(start)), F.length(t))
    stop = F.instr(after, end)
    return F.when((begin > 0) & (stop > 0), after.substr(F.lit(1), stop - F.lit(1)))


def decode_envelope(df: DataFrame) -> DataFrame:
    """Broker envelope fields in usable types: the body as text, the offset as a number,
    and the enqueue time both as a timestamp and as epoch seconds."""
    out = df
    if "body" in df.columns:
        out = out.withColumn("body", body_text("body"))
    if "offset" in df.columns:
        out = out.withColumn("offset", F.col("offset").try_cast("long"))
    if "enqueued_time" in df.columns:
        out = out.withColumn("enqueued_time", F.col("enqueued_time").cast("timestamp")).withColumn(
            "enqueued_epoch", F.unix_timestamp("enqueued_time")
        )
    return out
