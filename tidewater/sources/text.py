"""Delimited text that gives back exactly what was written.

Every value is its text form. Null is ``%N``; line breaks and percent signs inside values are
written as ``%0A``, ``%0D`` and ``%25``. So null, empty text and the text ``%N`` stay apart, a row
never spans lines, and readers can split large files anywhere between lines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NULL = "%N"
_ESCAPES = {"%": "%25", "\n": "%0A", "\r": "%0D"}
_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _escaped(value: Column) -> Column:
    for plain, code in _ESCAPES.items():
        value = F.replace(value, F.lit(plain), F.lit(code))
    return value


def _plain(value: Column) -> Column:
    # The percent sign comes last, so that no other code arises from it.
    for plain, code in reversed(_ESCAPES.items()):
        value = F.replace(value, F.lit(code), F.lit(plain))
    return value


def write_exact_text(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write rows as comma-separated text with a header line per file, in folders by ``partition_by``."""
    values = [F.col(c) if c in partition_by else _escaped(F.col(c).cast("string")).alias(c) for c in df.columns]
    df.select(values).write.options(**_DIALECT).partitionBy(*partition_by).csv(path)


def read_exact_text(spark: SparkSession, paths: Sequence[str], columns: Mapping[str, str]) -> DataFrame:
    """Read such files: ``columns`` gives names and types in the files' order; the name of each row's
    file is in ``source_file``.
    """
    schema = ", ".join(f"`{name}` string" for name in columns)
    rows = spark.read.options(**_DIALECT).schema(schema).csv(list(paths))
    values = [_plain(F.col(f"`{name}`")).cast(kind).alias(name) for name, kind in columns.items()]
    return rows.select(*values, F.col("_metadata.file_name").alias("source_file"))
