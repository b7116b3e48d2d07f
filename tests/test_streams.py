"""Streams over several files, one file per trigger: results equal the batch result,
also after a restart from the checkpoint and with redelivered and late rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tidewater.plans import books
from tidewater.streaming.sinks import KeyedStore
from tidewater.streaming.sources import stream_files, stream_table

MESSAGE_SCHEMA = (
    "body binary, partition string, offset string, sequence_number bigint, enqueued_time timestamp, "
    "publisher string, partition_key string"
)


def _message(seq: int, pickup: str, passengers, locn: str = "7", part: str = "0") -> tuple:
    body = {
        "vendor_id": 1,
        "pickup_datetime": pickup,
        "dropoff_datetime": pickup,
        "passenger_count": passengers,
        "pickup_locn_id": locn,
        "dropoff_locn_id": "8",
        "total_amount": "10.5",
    }
    return (json.dumps(body).encode(), part, str(seq), seq, dt.datetime(2017, 3, 6, 0, 0, seq), None, part)


def _land(spark, rows, folder: str) -> None:
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_keyed_store_replay_of_a_batch_changes_nothing(spark, scratch):
    store = KeyedStore(f"{scratch}/store", ["k"], ["batch_id"])
    store.write_batch(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), 0)
    store.write_batch(spark.createDataFrame([("a", 5)], "k string, v int"), 1)
    store.write_batch(spark.createDataFrame([("a", 5)], "k string, v int"), 1)
    assert sorted(store.read(spark, ["k", "v"]).collect()) == [("a", 5), ("b", 2)]


def test_book_upserts_stream_ignores_late_changes(spark, scratch):
    schema = (
        "change_id bigint, book_id string, change_type string, book_author string, book_name string, "
        "book_pub_year int, book_price float, changed_at timestamp, ttl_seconds int"
    )
    t = dt.datetime(2025, 6, 1)
    files = [
        [(1, "b1", "upsert", "new", "x", 2000, 1.0, t + dt.timedelta(hours=5), None)],
        [(2, "b1", "upsert", "late", "x", 2000, 1.0, t, None), (2, "b1", "upsert", "late", "x", 2000, 1.0, t, None)],
        [(3, "b2", "insert", "two", "y", 1999, None, t, 0), (4, None, "upsert", "nobody", "z", 1, 1.0, t, 0)],
    ]
    for rows in files:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
    stream = stream_files(spark, f"{scratch}/feed", schema, max_files_per_trigger=1)
    out = books.stream_book_upserts(spark, stream, f"{scratch}/store", f"{scratch}/ckpt")
    assert sorted((r.book_id, r.book_author) for r in out.collect()) == [("b1", "new"), ("b2", "two")]


def test_compacted_store_reads_the_same_rows(spark, scratch):
    from tidewater.streaming.sinks import compact_store

    store = KeyedStore(f"{scratch}/store", ["k"], ["t"])
    store.write_batch(spark.createDataFrame([("a", 1, 5), ("b", 2, 1)], "k string, v int, t int"), 0)
    store.write_batch(spark.createDataFrame([("a", 9, 3), ("c", 4, 2)], "k string, v int, t int"), 1)
    store.write_batch(spark.createDataFrame([("b", 7, 8)], "k string, v int, t int"), 2)
    before = sorted(store.read(spark, ["k", "v"]).collect())
    compacted = compact_store(spark, store, ["k", "v"], f"{scratch}/compacted")
    assert sorted(compacted.read(spark, ["k", "v"]).collect()) == before == [("a", 1), ("b", 7), ("c", 4)]
    assert spark.read.parquet(f"{scratch}/compacted").select("batch_id").distinct().collect()[0][0] == 2


@pytest.mark.parametrize("table", ["incidents", "trip_messages", "book_changes"])
def test_tables_stored_as_folders_stream_like_single_files(spark, small_dir, scratch, table):
    rows = spark.read.parquet(f"{small_dir}/{table}.parquet")
    rows.repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    counts = []
    for place, folder in enumerate((small_dir, scratch)):
        query = (
            stream_table(spark, folder, table)
            .writeStream.format("parquet")
            .option("checkpointLocation", f"{scratch}/checkpoint{place}")
            .trigger(availableNow=True)
            .start(f"{scratch}/out{place}")
        )
        query.awaitTermination()
        counts.append(spark.read.parquet(f"{scratch}/out{place}").count())
    assert counts == [rows.count()] * 2
