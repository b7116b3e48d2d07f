"""File sources: Parquet, delimited text and LIBSVM, plus the file layout of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType



def read_parquet(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a (possibly directory-partitioned) Parquet table; a given schema skips inference."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType | str,
    sep: str = ",",
    header: bool = True,
) -> DataFrame:
    """Delimited text with a declared schema applied by position; bad values become null."""
    return spark.read.csv(path, schema=schema, sep=sep, header=header, mode="PERMISSIVE")


def read_stored_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Headerless text as ``sinks.write_csv`` stores it, with null and empty text apart."""
    return spark.read.options(nullValue="\\N", escape='"').schema(schema).csv(path)


def read_csv_strings(
    spark: SparkSession, path: str | Sequence[str], names: Sequence[str], sep: str = ","
) -> DataFrame:
    """Delimited text with every column read as a string, renamed by position."""
    return spark.read.csv(path, sep=sep, header=True, inferSchema=False).toDF(*names)


def read_csv_inferred(spark: SparkSession, path: str | Sequence[str], sep: str = ",") -> DataFrame:
    """Delimited text with column types inferred by a pass over the data."""
    return spark.read.csv(path, sep=sep, header=True, inferSchema=True)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Labelled sparse vectors as ``(label, features)``."""
    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", str(num_features))
    return reader.load(path)


def as_text(df: DataFrame) -> DataFrame:
    """Every column as its text form: what a headerless text landing of the rows holds."""
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])


def file_layout(spark: SparkSession, path: str, glob: str = "*.parquet") -> DataFrame:
    """One row per data file under ``path`` with its size; the listing runs on the cluster."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(F.col("path").alias("file_path"), F.col("length").alias("file_bytes"))
    )


def path_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the data files under ``path`` (or of the file itself), from the listing alone."""
    total = file_layout(spark, path, glob="*").agg(F.sum("file_bytes").alias("b")).first()["b"]
    return int(total or 0)


def input_bytes(df: DataFrame) -> DataFrame:
    """Total size of the files a file-based DataFrame reads, as one ``input_bytes`` row."""
    files = df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"),
    ).groupBy("file_path").agg(F.max("file_size").alias("file_size"))
    return files.agg(F.coalesce(F.sum("file_size"), F.lit(0)).cast("long").alias("input_bytes"))


def read_layouts(
    spark: SparkSession,
    paths_by_layout: dict[str, Sequence[str]],
    schemas: dict[str, StructType | str],
    sep: str = ",",
) -> DataFrame:
    """Files landed in several layouts: one multi-path CSV read per layout with that
    layout's positional schema, stacked by column name (columns a layout lacks are null).

    Grouping the files per layout keeps it to one scan per layout, however many
    monthly files there are; the file name is kept in ``source_file``.
    """
    frames = []
    for layout, paths in paths_by_layout.items():
        if not paths:
            continue
        frame = spark.read.csv(list(paths), schema=schemas[layout], sep=sep, header=True, mode="PERMISSIVE")
        frames.append(frame.withColumn("source_file", F.col("_metadata.file_name")))
    if not frames:
        raise ValueError("no input files")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def read_documents(
    spark: SparkSession, path: str, sampling_ratio: float = 1.0, where: str | None = None
) -> DataFrame:
    """JSON documents with a schema inferred from a sample of them, optionally filtered."""
    docs = spark.read.option("samplingRatio", str(sampling_ratio)).json(path)
    return docs.where(where) if where else docs
