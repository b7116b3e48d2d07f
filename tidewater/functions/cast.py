"""Lenient casts: a value that does not convert becomes null instead of failing the job."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_cast(c: Column | str, to: str) -> Column:
    """Cast that yields null on failure (ANSI mode stays on for everything else)."""
    return col_of(c).try_cast(to)


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Text or number to decimal, rounded half up; overflow and bad text give null."""
    return try_cast(c, f"decimal({precision},{scale})")


def cast_and_rename(df: DataFrame, spec: Iterable[tuple[str, str, str]]) -> DataFrame:
    """One projection of ``(source column, target type, target name)`` triples, leniently cast."""
    return df.select([try_cast(src, to).alias(name) for src, to, name in spec])


def text_int(c: Column | str) -> Column:
    """Integer value of a text column, null when it is not an integer."""
    return try_cast(c, "int")


def map_values(c: Column | str, mapping: dict, default: Column | object = None) -> Column:
    """CASE recoding: each key of ``mapping`` becomes its value; other values become ``default``
    (the input itself when ``default`` is None)."""
    src = col_of(c)
    out = src if default is None else (default if isinstance(default, Column) else F.lit(default))
    for key, value in mapping.items():
        out = F.when(src == F.lit(key), F.lit(value)).otherwise(out)
    return out
