"""Streaming sources: files replayed as a stream and event-broker topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewater.session import configure

# State of deduplication and windowed aggregation lives in RocksDB, which keeps it
# on local disk of the executors instead of the JVM heap, so large state does not
# exhaust memory; it is checkpointed to the stream's checkpoint folder.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def configure_streaming(spark: SparkSession) -> SparkSession:
    """UTC session settings plus the RocksDB state store, unless a store was chosen already."""
    configure(spark)
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    return spark


def stream_files(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    fmt: str = "parquet",
    name_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Files in ``folder`` as a stream, oldest first; each file is read exactly once.

    ``name_glob`` picks some files of the folder; ``max_files_per_trigger`` caps the
    files per micro-batch.
    """
    configure_streaming(spark)
    reader = spark.readStream.schema(schema).format(fmt)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def stream_table(
    spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The landed table ``<name>.parquet`` in ``source_dir`` replayed as a stream.

    The table may be one file or a folder of part files.
    """
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    table = spark.read.parquet(path)
    is_one_file = all(file.endswith(f"/{name}.parquet") for file in table.inputFiles())
    folder, name_glob = (source_dir, f"{name}.parquet") if is_one_file else (path, None)
    return stream_files(spark, folder, table.schema, name_glob=name_glob, max_files_per_trigger=max_files_per_trigger)


def stream_broker(
    spark: SparkSession,
    options: dict[str, str],
    fmt: str = "kafka",
    max_per_trigger: int | None = None,
) -> DataFrame:
    """A broker source (Kafka by default) from its earliest offset, capped per trigger."""
    configure_streaming(spark)
    reader = spark.readStream.format(fmt).option("startingOffsets", "earliest")
    for key, value in options.items():
        reader = reader.option(key, value)
    if max_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
    return reader.load()
