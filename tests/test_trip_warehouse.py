"""Monthly text files and month-wise upkeep of the trip warehouse, on a few invented trips."""

from __future__ import annotations

import os
import shutil
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidewater.operators.conform import period_layout
from tidewater.plans import trip_warehouse
from tidewater.plans.taxi import YELLOW_LAYOUTS, Lookups, conform_yellow
from tidewater.plans.trip_warehouse import YELLOW_FILE_COLUMNS, TripWarehouse, file_columns, load_yellow_files, partition_counts
from tidewater.sources.text import read_exact_text, write_exact_text

# Vendor texts that delimited text tends to lose or change.
ODD = [None, "", " ", " CMT ", 'say "hi"', '"', "a,b", "two\nlines", "cr\r\nlf", "%N", "%0A", "%250A", "\\", "\\N", "#", "é"]
NAMES = ["yellow_tripdata_2014-12.csv", "yellow_tripdata_2015-01.csv", "yellow_tripdata_2016-07.csv", "yellow_tripdata_2017-01.csv"]


def _trips(spark, names: list[str], vendors: list):
    time = datetime(2016, 5, 1, 12, 0, 0, 123456)
    rows = []
    for name in names:
        missing = period_layout(name, YELLOW_LAYOUTS).missing
        for i, vendor in enumerate(vendors):
            values = {"string": "Y", "timestamp": time, "int": i, "double": i / 3}
            row = {c: None if c in missing else values[kind] for c, kind in YELLOW_FILE_COLUMNS.items()}
            rows.append((*(row | {"vendor_id": vendor}).values(), name))
    return spark.createDataFrame(rows, ", ".join(f"{c} {k}" for c, k in {**YELLOW_FILE_COLUMNS, "source_file": "string"}.items()))


def _land(trips, folder: str) -> None:
    """A folder of text per month; the landing process may well name folders like files."""
    for name in {r.source_file for r in trips.select("source_file").collect()}:
        layout = period_layout(name, YELLOW_LAYOUTS)
        rows = trips.where(F.col("source_file") == name).withColumns({"unused_1": F.lit("x"), "unused_2": F.lit(None).cast("string")})
        write_exact_text(rows.select(*file_columns(layout)).coalesce(1), f"{folder}/{layout.name}")


def test_text_gives_back_every_value(spark, scratch):
    trips = _trips(spark, NAMES[:1], ODD)
    columns = file_columns(YELLOW_LAYOUTS[0])
    write_exact_text(trips.select(*columns), f"{scratch}/text")
    back = read_exact_text(spark, [f"{scratch}/text"], columns).drop("source_file")
    assert back.count() == len(ODD) and back.exceptAll(trips.select(*columns)).isEmpty()


def test_files_need_a_month_in_their_name():
    assert [period_layout(n, YELLOW_LAYOUTS).name for n in NAMES] == ["A", "B", "C", "D"]
    with pytest.raises(ValueError):
        period_layout("yellow.csv", YELLOW_LAYOUTS)


def _named_files(spark, trips, scratch: str) -> str:
    """Text files under their monthly names, in one folder."""
    os.makedirs(f"{scratch}/files", exist_ok=True)
    _land(trips, f"{scratch}/{uuid.uuid4().hex}")
    for folder, _, names in os.walk(scratch):
        for part in names:
            if part.startswith("part-") and part.endswith(".csv"):
                name = next(n for n in NAMES if period_layout(n, YELLOW_LAYOUTS).name == os.path.basename(folder))
                shutil.copyfile(f"{folder}/{part}", f"{scratch}/files/{name}")
    return f"{scratch}/files"


def test_a_month_loaded_again_leaves_the_others_alone(spark, scratch):
    trips = _trips(spark, NAMES, ODD)
    table = f"test_trips.yellow_{uuid.uuid4().hex}"
    folder = _named_files(spark, trips, scratch)
    loaded = load_yellow_files(spark, folder, table, f"{scratch}/table")
    expected = conform_yellow(trips)
    assert loaded.dtypes == expected.dtypes and loaded.count() == expected.count() and loaded.exceptAll(expected).isEmpty()
    assert spark.sql(f"SHOW PARTITIONS {table}").count() == len(NAMES)

    files = {r.f for r in loaded.select(F.input_file_name().alias("f")).distinct().collect()}
    again = load_yellow_files(spark, folder, table, f"{scratch}/table", months=["2016-07"])
    now = {r.f for r in again.select(F.input_file_name().alias("f")).distinct().collect()}
    assert again.count() == expected.count() and again.exceptAll(expected).isEmpty()
    assert all("trip_month=07" in f for f in files ^ now) and files ^ now


def test_an_arriving_month_refreshes_one_partition(spark, scratch, small_dir):
    lookups = Lookups(spark.read.parquet(f"{small_dir}/taxi_zones.parquet"), spark.read.parquet(f"{small_dir}/code_lists.parquet"))
    warehouse = TripWarehouse(spark, f"{scratch}/warehouse", lookups)
    whole = TripWarehouse(spark, f"{scratch}/whole", lookups)
    green = spark.read.parquet(f"{small_dir}/green_trips.parquet")
    yellow = _trips(spark, NAMES, [*ODD, *ODD[:4]])
    late = F.col("source_file") == NAMES[1]
    for built, rows in ((whole, yellow), (warehouse, yellow.where(~late))):
        built.load("green", green)
        built.load("yellow", rows)
    before = spark.createDataFrame(warehouse.files().collect(), warehouse.files().schema)
    warehouse.load("yellow", yellow.where(late))
    warehouse.load("yellow", yellow.where(late))
    warehouse.load("yellow", yellow.limit(0))
    counts = partition_counts(warehouse.unified(), before, warehouse.files()).collect()
    assert [(r.taxi_type, r.trip_year, r.trip_month) for r in counts if r.refreshed] == [("yellow", "2015", "01")]
    assert warehouse.unified().count() == whole.unified().count() and warehouse.unified().exceptAll(whole.unified()).isEmpty()


def test_only_arriving_trips_are_rebalanced(spark, scratch, small_dir, monkeypatch):
    write, dealt = trip_warehouse.write_partitioned, {}

    def recorded(rows, path, cols, rebalance=True):
        dealt[os.path.basename(path)] = rebalance
        write(rows, path, cols, rebalance=rebalance)

    monkeypatch.setattr(trip_warehouse, "write_partitioned", recorded)
    lookups = Lookups(spark.read.parquet(f"{small_dir}/taxi_zones.parquet"), spark.read.parquet(f"{small_dir}/code_lists.parquet"))
    warehouse = TripWarehouse(spark, f"{scratch}/warehouse", lookups)
    warehouse.load("yellow", _trips(spark, NAMES, [*ODD, *ODD]))
    assert dealt == {"canonical_yellow": True, "curated_yellow": False, "unified": False}
    files = warehouse.files().groupBy("trip_year", "trip_month").count().collect()
    assert len(files) == len(NAMES) and all(r["count"] == 1 for r in files)
