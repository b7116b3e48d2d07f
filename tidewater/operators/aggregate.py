"""General aggregates and top-k: counts, global statistics and ranked top rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def row_counts(df: DataFrame, cond: Column | None = None, col: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Row count, rows meeting ``cond`` and non-null values of ``col``, overall or per group."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    if cond is not None:
        aggs.append(F.count_if(F.coalesce(cond, F.lit(False))).cast("long").alias("matching_count"))
    if col is not None:
        aggs.append(F.count(F.col(col)).alias("non_null_count"))
    return df.groupBy(*by).agg(*aggs)


def global_stats(df: DataFrame, col: str) -> DataFrame:
    """Average, minimum, maximum and sum of one column, widened to double, in one pass."""
    x = F.col(col).cast("double")
    return df.agg(F.avg(x).alias("avg"), F.min(x).alias("min"), F.max(x).alias("max"), F.sum(x).alias("sum"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank", base: int = 1) -> DataFrame:
    """The first ``k`` rows in ``order`` numbered ``base``, ``base + 1``, ...

    Sort and limit plan as one top-k step (each task keeps its best k rows, then one
    task merges them); the numbering window runs over the k kept rows only.
    """
    top = df.orderBy(*order).limit(k)
    numbered = top.withColumn(rank_col, (F.row_number().over(Window.orderBy(*order)) + (base - 1)).cast("int"))
    return numbered.select(rank_col, *df.columns)


def rank_rows(df: DataFrame, col: str, k: int, descending: bool = True) -> DataFrame:
    """Rows with the ``k`` largest (or smallest) values of ``col`` and their 0-based position."""
    c = F.col(col)
    return top_k(df.where(c.isNotNull()), [c.desc() if descending else c.asc()], k, "position", base=0)
