"""Conform rows landed in several historical layouts to one canonical schema.

Each source file belongs to a layout chosen by the period (``YYYY-MM``) in its
name. A layout that lacks a canonical column gets that column's sentinel value
instead of null, because later logic tells old layouts apart by the sentinels.
The whole conformance is one projection: no shuffle, and it runs per file split.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.cast import col_of


@dataclass(frozen=True)
class Layout:
    """A file layout that starts at ``first_period`` and lacks the ``missing`` columns."""

    name: str
    first_period: str
    missing: Mapping[str, object] = field(default_factory=dict)


def file_period(path: Column | str) -> Column:
    """``YYYY-MM`` taken from a file name such as ``yellow_tripdata_2016-07.csv``."""
    return F.regexp_extract(col_of(path), r"(\d{4})-(\d{2})", 0)


def layout_of(period: Column, layouts: Sequence[Layout]) -> Column:
    """Name of the layout whose period range holds ``period`` (layouts in time order)."""
    ordered = sorted(layouts, key=lambda lay: lay.first_period)
    expr = F.lit(ordered[0].name)
    for lay in ordered[1:]:
        expr = F.when(period >= F.lit(lay.first_period), F.lit(lay.name)).otherwise(expr)
    return expr


def period_layout(file_name: str, layouts: Sequence[Layout]) -> Layout:
    """The layout of one file, by the ``YYYY-MM`` in its name."""
    period = re.search(r"\d{4}-\d{2}", file_name)
    if not period:
        raise ValueError(f"no year and month in file name {file_name}")
    return max((lay for lay in layouts if lay.first_period <= period[0]), key=lambda lay: lay.first_period)


def conform(
    df: DataFrame,
    period: Column,
    layouts: Sequence[Layout],
    canonical: Sequence[tuple[str, str]],
    constants: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Project ``df`` onto ``canonical`` ``(name, type)`` columns in order.

    ``constants`` supplies computed columns (type tags, partition keys). Every other
    column is the source column cast to its canonical type, replaced by the layout's
    sentinel where the row's layout lacks it.
    """
    constants = dict(constants or {})
    layout = layout_of(period, layouts)
    out = []
    for name, dtype in canonical:
        if name in constants:
            out.append(constants[name].cast(dtype).alias(name))
            continue
        expr = F.col(name).cast(dtype)
        lacking = [lay for lay in layouts if name in lay.missing]
        for lay in lacking:
            expr = F.when(layout == F.lit(lay.name), F.lit(lay.missing[name]).cast(dtype)).otherwise(expr)
        out.append(expr.alias(name))
    return df.select(out)
