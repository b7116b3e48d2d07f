"""Shared plumbing of the end-to-end jobs: reading inputs and storing outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import configure, run_dir, table_path
from tidewater.sources.sinks import write_partitioned


def source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A landed input table, read in a UTC session."""
    configure(spark)
    return spark.read.parquet(table_path(source_dir, name))


def output_path(spark: SparkSession, source_dir: str, name: str) -> str:
    return run_dir(spark, source_dir, name)


def store_partitioned(
    spark: SparkSession, df: DataFrame, path: str, cols: Sequence[str]
) -> DataFrame:
    """Replace the whole table at ``path`` with ``df``, partitioned by ``cols``, and read it back.

    Partitions that ``df`` no longer has go as well; ``sinks.write_partitioned`` reloads
    single partitions.

    The read uses the written schema, so partition columns keep their types
    (text stays text) and the columns keep their order.
    """
    write_partitioned(df, path, cols, replace_partitions_only=False)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def store(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
