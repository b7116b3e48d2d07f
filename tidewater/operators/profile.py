"""Profiling and data-quality operators.

Each profile is one aggregation pass over the data; per-column results are
computed side by side in a single ``agg`` and unpivoted afterwards, so profiling
k columns never scans the table k times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _unpivot_structs(row: DataFrame, structs: Sequence[Column]) -> DataFrame:
    return row.select(F.inline(F.array(*structs)))


def summary_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of each column (as doubles)."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").cast("long").alias("count"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"sd{i}").alias("stddev"),
            F.col(f"min{i}").alias("min"),
            F.col(f"max{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return _unpivot_structs(row, structs)


def value_counts(df: DataFrame, col: str, count_name: str = "row_count") -> DataFrame:
    """Distinct values of ``col`` (null included) with their frequencies."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))


def converts(c: Column, to: str) -> Column:
    """Whether text converts to type ``to`` once surrounding spaces are ignored."""
    return F.trim(c).try_cast(to).isNotNull()


def column_quality(df: DataFrame, cols: Sequence[str], numeric_type: str) -> DataFrame:
    """Per column: null values, blank values and values that do not convert to ``numeric_type``."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c)
        aggs += [
            F.count_if(x.isNull()).alias(f"nulls{i}"),
            F.count_if(F.trim(x) == F.lit("")).alias(f"blanks{i}"),
            F.count_if(~F.coalesce(converts(x, numeric_type), F.lit(False))).alias(f"bad{i}"),
        ]
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"nulls{i}").cast("long").alias("null_count"),
            F.col(f"blanks{i}").cast("long").alias("blank_count"),
            F.col(f"bad{i}").cast("long").alias("non_numeric_count"),
        )
        for i, c in enumerate(cols)
    ]
    return _unpivot_structs(row, structs)


def invalid_values(df: DataFrame, cols: Sequence[str], numeric_type: str) -> DataFrame:
    """Distinct non-null values per column that fail conversion, shown untrimmed, with counts."""
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols]))
    )
    bad = long.where(F.col("value").isNotNull() & ~converts(F.col("value"), numeric_type))
    return bad.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def duplicate_audit(df: DataFrame) -> DataFrame:
    """Total rows, distinct rows (nulls equal) and distinct rows without any null.

    One grouping over all columns feeds all three counts.
    """
    cols = df.columns
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    return groups.agg(
        F.coalesce(F.sum("__copies"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(complete).cast("long").alias("complete_distinct_rows"),
    )


def coverage_by_period(df: DataFrame, cond: Column, keys: Sequence[str], name: str) -> DataFrame:
    """Rows per group and how many of them satisfy ``cond``."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(F.coalesce(cond, F.lit(False))).cast("long").alias(name)
    )


def crosstab(df: DataFrame, row: str, col: str, values: Sequence, prefix: str) -> DataFrame:
    """Contingency table of two flags; missing combinations count 0."""
    table = df.groupBy(row).pivot(col, list(values)).count()
    return table.select(
        F.col(row), *[F.coalesce(F.col(str(v)), F.lit(0)).cast("long").alias(f"{prefix}{v}") for v in values]
    )


def count_violations(df: DataFrame, cond: Column, name: str = "violation_count") -> DataFrame:
    """Rows that break a rule, as a one-row count."""
    return df.agg(F.count_if(F.coalesce(cond, F.lit(False))).cast("long").alias(name))


class DataQualityError(RuntimeError):
    """A data-quality rule failed."""


def assert_no_violations(counts: DataFrame, name: str = "violation_count") -> int:
    """Return the violation count of a one-row ``count_violations`` result; raise if it is not 0."""
    n = counts.first()[name]
    if n:
        raise DataQualityError(f"{n} rows break the rule")
    return n


def rank_correlations(df: DataFrame, label: str, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of each column with ``label`` over rows where both are non-null.

    Undefined correlations (constant column, fewer than two rows) are null. Rows
    come out strongest first, ties by column name.
    """
    y = F.col(label).cast("double")
    row = df.agg(*[F.corr(F.col(c).cast("double"), y).alias(f"r{i}") for i, c in enumerate(cols)])
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.when(~F.isnan(F.col(f"r{i}")), F.col(f"r{i}")).alias("correlation"),
        )
        for i, c in enumerate(cols)
    ]
    return _unpivot_structs(row, structs).orderBy(F.col("correlation").desc_nulls_last(), F.col("column_name"))
