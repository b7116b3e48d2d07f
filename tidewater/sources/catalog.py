"""Catalog helpers: external tables over stored files, statistics and partition discovery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def register_table(
    spark: SparkSession,
    database: str,
    name: str,
    path: str,
    fmt: str = "parquet",
    schema: str | None = None,
    partition_by: Sequence[str] = (),
) -> str:
    """(Re)create ``database.name`` as an external table over the files at ``path``.

    With a declared ``schema`` the folder may still be empty, and partition columns keep their
    declared types instead of guessed ones.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    full = f"{database}.{name}"
    spark.sql(f"DROP TABLE IF EXISTS {_quote(full)}")
    columns = f"({schema}) " if schema else ""
    partitions = f"PARTITIONED BY ({', '.join(partition_by)}) " if partition_by else ""
    spark.sql(f"CREATE TABLE {_quote(full)} {columns}USING {fmt} {partitions}LOCATION '{path}'")
    return full


def register_partitioned_table(
    spark: SparkSession,
    database: str,
    name: str,
    path: str,
    fmt: str = "parquet",
    schema: str | None = None,
    partition_by: Sequence[str] = (),
) -> str:
    """External table over a directory-partitioned folder, with its partitions registered."""
    full = register_table(spark, database, name, path, fmt, schema, partition_by)
    recover_partitions(spark, full)
    return full


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Register partition folders that already exist on storage."""
    try:
        spark.catalog.recoverPartitions(table)
    except Exception as err:  # tables without partition columns have nothing to recover
        if "not partitioned" not in str(err).lower() and "NOT_A_PARTITIONED" not in str(err):
            raise


def analyze_table(spark: SparkSession, table: str) -> None:
    """Refresh cached file listings, then record row count and size statistics."""
    spark.sql(f"REFRESH TABLE {_quote(table)}")
    spark.sql(f"ANALYZE TABLE {_quote(table)} COMPUTE STATISTICS")


def table_statistics(spark: SparkSession, table: str) -> DataFrame:
    """The ``Statistics`` line that ``ANALYZE TABLE`` recorded for ``table``."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)}").where("col_name = 'Statistics'")


def save_table(df: DataFrame, name: str, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path`` and register it as ``name`` in one step."""
    df.write.mode("overwrite").format(fmt).option("path", path).saveAsTable(name)


def query_view(df: DataFrame, name: str, scope: str = "session") -> None:
    """Expose ``df`` to SQL as a session view or an application-wide global view."""
    if scope == "global":
        df.createOrReplaceGlobalTempView(name)
    else:
        df.createOrReplaceTempView(name)


def describe_table(spark: SparkSession, table: str) -> DataFrame:
    """Column names and types of a catalog table."""
    return spark.sql(f"DESCRIBE TABLE {_quote(table)}")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table as a DataFrame."""
    return spark.table(name)


def register_text_table(spark: SparkSession, database: str, name: str, path: str, schema: str, sep: str = ",") -> str:
    """(Re)create an external table over headerless delimited text with a declared schema."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    full = f"{database}.{name}"
    spark.sql(f"DROP TABLE IF EXISTS {_quote(full)}")
    spark.sql(
        f"CREATE TABLE {_quote(full)} ({schema}) USING csv OPTIONS (header 'false', sep '{sep}', nullValue '\\\\N', escape '\"') LOCATION '{path}'"
    )
    return full


def copy_table(df: DataFrame, target: str, path: str | None = None, overwrite: bool = False) -> None:
    """Copy rows into an existing table by column name, or into a new table with the rows' schema.

    ``overwrite`` replaces the rows of an existing table instead of adding to them.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(target):
        df.select(*spark.table(target).columns).write.insertInto(target, overwrite=overwrite)
    elif path:
        df.write.option("path", path).saveAsTable(target)
    else:
        df.write.saveAsTable(target)


def load_partition(spark: SparkSession, df: DataFrame, table: str, path: str, spec: dict[str, str]) -> None:
    """Write one partition's rows (``spec``: partition column -> value) and attach it to the table.

    Rewriting the same partition replaces only its folder.
    """
    folder = path.rstrip("/") + "/" + "/".join(f"{k}={v}" for k, v in spec.items())
    df.drop(*spec.keys()).write.mode("overwrite").parquet(folder)
    clause = ", ".join(f"{k} = '{v}'" for k, v in spec.items())
    spark.sql(f"ALTER TABLE {_quote(table)} ADD IF NOT EXISTS PARTITION ({clause}) LOCATION '{folder}'")
