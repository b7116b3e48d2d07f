"""Consecutive numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task numbers at a time.
SLICE_ROWS = 20_000


def number_rows(df: DataFrame, groups: list[str], order: list[str], name: str, total_rows: int) -> DataFrame:
    """Add column ``name``: 0, 1, 2, ... within each group, without gaps.

    Each group is cut into hash slices, which are numbered in parallel from an offset taken
    from the slices' counts, so no group has to pass through one task. ``df`` is read twice
    and should be stored. Null group values form a group of their own.
    """
    slices = total_rows // SLICE_ROWS + 1
    cut = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    keys = [*groups, "_slice"]
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cut.groupBy(*keys).count().withColumn("_offset", F.coalesce(F.sum("count").over(before), F.lit(0)))
    offsets = offsets.select(*[F.col(k).alias(f"_at_{k}") for k in keys], "_offset")
    same = [cut[k].eqNullSafe(offsets[f"_at_{k}"]) for k in keys]
    own = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return cut.withColumn(name, own).join(offsets, same).withColumn(name, F.col(name) + F.col("_offset")).select(*df.columns, name)
