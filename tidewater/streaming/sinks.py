"""Idempotent streaming sinks.

Micro-batches may be replayed after a failure (``foreachBatch`` is at-least-once),
so every sink here makes a replay harmless:

* ``KeyedStore`` keeps a keyed table as a log of per-batch folders. A batch
  writes only its own folder (``batch_id=N``), so a replay overwrites exactly what
  the first attempt wrote. Readers reduce the log to one row per key by an
  ordering (newest event, or newest batch). The per-batch write touches only the
  rows of that batch, never the whole table.
* ``append_parquet`` uses Spark's file sink, whose commit log gives exactly-once
  output together with the checkpoint.
* ``replace_jdbc_table`` writes a complete-mode result into a database table by
  truncate-and-insert, so a replay writes the same rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

from tidewater.sources.jdbc import write_jdbc

BATCH = "batch_id"


def await_done(query: StreamingQuery) -> None:
    """Block until an available-now query has consumed its input, re-raising its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


class KeyedStore:
    """A keyed table fed by micro-batches: one row per key after reduction.

    ``order`` names the columns that decide which row of a key is current (largest
    wins, nulls lowest); include ``batch_id`` to let later batches win.
    """

    def __init__(self, path: str, keys: Sequence[str], order: Sequence[str]):
        self.path = path
        self.keys = list(keys)
        self.order = list(order)
        self.schema = None

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        self.schema = rows.schema
        (
            rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(self.path)
        )

    def writer(self, prepare=None):
        """A ``foreachBatch`` function writing each (optionally prepared) batch."""

        def write(batch: DataFrame, batch_id: int) -> None:
            self.write_batch(prepare(batch) if prepare else batch, batch_id)

        return write

    def expect(self, rows: DataFrame, prepare=None) -> None:
        """Record the row schema a stream writes, so an empty store reads as an empty table."""
        self.schema = (prepare(rows) if prepare else rows).schema

    def read(self, spark: SparkSession, columns: Sequence[str]) -> DataFrame:
        """The current row of every key (map-side partial reduction, then one shuffle)."""
        if self.schema is not None:
            with_batch = StructType([*self.schema.fields, StructField(BATCH, LongType())])
            log = spark.read.schema(with_batch).parquet(self.path)
        else:
            log = spark.read.parquet(self.path)
        values = [c for c in columns if c not in self.keys]
        winner = F.max_by(
            F.struct(*[F.col(c) for c in values]), F.struct(*[F.col(c) for c in self.order])
        ).alias("__current")
        reduced = log.groupBy(*self.keys).agg(winner)
        return reduced.select(*[F.col(k) for k in self.keys], *[F.col(f"__current.{c}").alias(c) for c in values]).select(
            *columns
        )


def compact_store(spark: SparkSession, store: KeyedStore, columns: Sequence[str], new_path: str) -> KeyedStore:
    """Fold a keyed store's per-batch folders into one folder at ``new_path``.

    The current row of every key is written once, under the largest batch id seen,
    with its ordering columns, so reads of the new store scan one folder per key
    instead of the whole batch history and return the same rows. Streams continue
    by writing later batches to the new store. The old folders are left in place.
    """
    values = [c for c in columns if c not in store.keys]
    keep = list(dict.fromkeys([*store.keys, *values, *[o for o in store.order if o != BATCH]]))
    log = spark.read.parquet(store.path)
    winner = F.max_by(F.struct(*[F.col(c) for c in keep if c not in store.keys]), F.struct(*[F.col(o) for o in store.order]))
    current = log.groupBy(*store.keys).agg(winner.alias("__current"))
    latest = log.agg(F.max(BATCH).alias("b")).first()["b"]
    rows = current.select(
        *store.keys, *[F.col(f"__current.{c}").alias(c) for c in keep if c not in store.keys]
    )
    compacted = KeyedStore(new_path, store.keys, store.order)
    compacted.write_batch(rows, int(latest if latest is not None else 0))
    return compacted


def run_to_store(
    stream: DataFrame,
    store: KeyedStore,
    checkpoint: str,
    output_mode: str = "update",
    prepare=None,
    query_name: str | None = None,
) -> None:
    """Feed ``stream`` into ``store`` until the available input is consumed."""
    store.expect(stream, prepare)
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    await_done(writer.foreachBatch(store.writer(prepare)).trigger(availableNow=True).start())


def append_parquet(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Append a stream to a Parquet table (exactly once with the checkpoint) and wait.

    The table is readable by batch queries while the stream runs: readers see only
    files the sink has committed.
    """
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    await_done(writer.trigger(availableNow=True).start(path))


def replace_jdbc_table(url: str, table: str):
    """A ``foreachBatch`` function replacing a database table with each complete result."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_jdbc(batch, url, table, mode="overwrite", max_writers=4)

    return write


def run_to_jdbc(stream: DataFrame, url: str, table: str, checkpoint: str) -> None:
    """Keep a database table equal to a streaming aggregate (complete mode)."""
    query = (
        stream.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(replace_jdbc_table(url, table))
        .trigger(availableNow=True)
        .start()
    )
    await_done(query)


def publish_stream(
    stream: DataFrame,
    topic: str,
    checkpoint: str,
    key: str | None = None,
    bootstrap_servers: str | None = None,
) -> None:
    """Publish every row of a stream as a JSON message (optionally keyed) and wait.

    With ``bootstrap_servers`` the messages go to a Kafka topic; otherwise the topic
    is a Parquet folder of ``key``/``value`` rows written exactly once.
    """
    cols = [F.col(c) for c in stream.columns]
    messages = stream.select(
        (F.col(key).cast("string") if key else F.lit(None).cast("string")).alias("key"),
        F.to_json(F.struct(*cols)).alias("value"),
    )
    writer = messages.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if bootstrap_servers:
        query = (
            writer.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .start()
        )
    else:
        query = writer.format("parquet").start(topic)
    await_done(query)


BATCH_LOG_SCHEMA = StructType([StructField("batch_rows", LongType())])


def count_batches(stream: DataFrame, log_path: str, checkpoint: str) -> None:
    """Log the row count of every non-empty micro-batch under its batch id (replays overwrite)."""
    store = KeyedStore(log_path, [BATCH], [BATCH])

    def write(batch: DataFrame, batch_id: int) -> None:
        counted = batch.agg(F.count(F.lit(1)).alias("batch_rows")).where(F.col("batch_rows") > 0)
        store.write_batch(counted, batch_id)

    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    await_done(query)


def batch_counts(spark: SparkSession, log_path: str) -> DataFrame:
    """Rows per logged micro-batch and the running total up to it (one row per batch)."""
    log = spark.read.schema(StructType([*BATCH_LOG_SCHEMA.fields, StructField(BATCH, LongType())])).parquet(log_path)
    running = F.sum("batch_rows").over(Window.orderBy(BATCH).rowsBetween(Window.unboundedPreceding, 0))
    return log.select(BATCH, "batch_rows", running.alias("total_rows"))
