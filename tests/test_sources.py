"""Round trips through every source and sink: write, read back, compare."""

from __future__ import annotations

import pytest
from tidewater.plans.common import store_partitioned
from tidewater.sources import catalog, files


def _rows(spark):
    return spark.createDataFrame(
        [(i, f"k{i % 3}", float(i) / 2 if i % 4 else None) for i in range(40)], "id bigint, key string, value double"
    )


def test_layouts_read_once_per_layout_and_stack_by_name(spark, scratch):
    # Two made-up monthly layouts: the older one has coordinates, the newer one zone ids.
    old = "vendor,pickup_longitude,total\nMTR,-73.9,10.5\nFLT,,3.0\n"
    new = "vendor,pickup_location_id,total\n1,132,7.25\n"
    with open(f"{scratch}/trips_2014-01.csv", "w") as fh:
        fh.write(old)
    with open(f"{scratch}/trips_2017-01.csv", "w") as fh:
        fh.write(new)
    df = files.read_layouts(
        spark,
        {"A": [f"{scratch}/trips_2014-01.csv"], "D": [f"{scratch}/trips_2017-01.csv"]},
        {
            "A": "vendor string, pickup_longitude double, total double",
            "D": "vendor string, pickup_location_id int, total double",
        },
    )
    rows = sorted(df.select("source_file", "vendor", "pickup_longitude", "pickup_location_id", "total").collect(), key=str)
    assert [r.source_file for r in rows] == ["trips_2014-01.csv", "trips_2014-01.csv", "trips_2017-01.csv"]
    assert {r.vendor: (r.pickup_longitude, r.pickup_location_id) for r in rows} == {
        "MTR": (-73.9, None),
        "FLT": (None, None),
        "1": (None, 132),
    }


def test_envelope_decoding(spark):
    import datetime as dt

    from tidewater.functions.text import decode_envelope

    df = spark.createDataFrame([(b"{}", "42", dt.datetime(2017, 3, 6, 0, 0, 1))], "body binary, offset string, enqueued_time timestamp")
    row = decode_envelope(df).first()
    assert (row.body, row.offset, row.enqueued_epoch) == ("{}", 42, 1488758401)


def test_text_reads_views_and_saved_tables(spark, scratch):
    with open(f"{scratch}/t.csv", "w") as fh:
        fh.write("a,b\n1,x\n2,\n")
    strings = files.read_csv_strings(spark, f"{scratch}/t.csv", ["n", "s"])
    assert [f.dataType.simpleString() for f in strings.schema] == ["string", "string"]
    inferred = files.read_csv_inferred(spark, f"{scratch}/t.csv")
    assert inferred.schema["a"].dataType.simpleString() == "int"
    catalog.query_view(inferred, "t_view")
    assert spark.sql("SELECT sum(a) AS s FROM t_view").first().s == 3
    catalog.query_view(inferred, "t_global", scope="global")
    assert spark.sql("SELECT count(*) AS c FROM global_temp.t_global").first().c == 2
    spark.sql("CREATE DATABASE IF NOT EXISTS roundtrip_db")
    catalog.save_table(inferred, "roundtrip_db.saved_t", f"{scratch}/saved")
    assert catalog.describe_table(spark, "roundtrip_db.saved_t").count() >= 2
    assert spark.read.parquet(f"{scratch}/saved").count() == 2


def test_a_full_rebuild_leaves_no_old_partitions(spark, scratch):
    rows = spark.range(10).selectExpr("id", "CAST(id % 3 AS INT) AS part")
    store_partitioned(spark, rows, f"{scratch}/table", ["part"])
    rebuilt = store_partitioned(spark, rows.where("part = 1"), f"{scratch}/table", ["part"])
    assert rebuilt.select("part").distinct().collect() == [(1,)]
