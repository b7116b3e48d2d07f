"""Column expressions on small hand-built rows, including their edge values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tidewater.functions.cast import to_decimal
from tidewater.functions.text import between, parse_json_text, typed_fields
from tidewater.functions.time import (
    day_name,
    day_of_week,
    duration_minutes,
    hhmm_ceil_hour,
    hhmm_round_hour,
    is_rush_hour,
    is_weekend,
    parse_timestamp,
    time_bucket,
    year_start,
)


def test_time_bucket_edges(spark):
    df = spark.createDataFrame([(h,) for h in [0, 3, 4, 7, 8, 11, 12, 16, 19, 20, 23, None]], "h int")
    got = {r.h: r.b for r in df.select("h", time_bucket("h").alias("b")).collect()}
    assert got[0] == "00-TO-04" and got[3] == "00-TO-04"
    assert got[4] == "04-TO-08" and got[7] == "04-TO-08"
    assert got[11] == "08-TO-12" and got[12] == "12-TO-16"
    assert got[19] == "16-TO-20" and got[20] == "20-TO-24" and got[23] == "20-TO-24"
    assert got[None] is None


def test_clock_rounding(spark):
    df = spark.createDataFrame([(t,) for t in [0, 51, 1200, 1249, 1250, 2351, 2355]], "t int")
    rows = {r.t: (r.up, r.half) for r in df.select("t", hhmm_ceil_hour("t").alias("up"), hhmm_round_hour("t").alias("half")).collect()}
    assert rows[0] == (0, 0)
    assert rows[51] == (1, 1)
    assert rows[1249][1] == 12 and rows[1250][1] == 13
    assert rows[2351][0] == 24 and rows[2355][1] == 24


def test_twelve_hour_parse_and_day_names(spark):
    texts = [
        "05/08/2013 12:11:01 AM",
        "05/08/2013 12:11:01 PM",
        "05/08/2013 01:00:00 PM",
        "13/40/2013 01:00:00 PM",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_timestamp("t").alias("ts"))
    got = {r.t: r.ts for r in df.collect()}
    assert got["05/08/2013 12:11:01 AM"].hour == 0
    assert got["05/08/2013 12:11:01 PM"].hour == 12
    assert got["05/08/2013 01:00:00 PM"].hour == 13
    assert got["13/40/2013 01:00:00 PM"] is None and got[None] is None

    week = spark.createDataFrame([(dt.datetime(2024, 1, 7 + i, 12),) for i in range(7)], "ts timestamp")
    names = week.select(day_of_week("ts").alias("n"), day_name("ts").alias("name"), is_weekend("ts").alias("w")).collect()
    assert [r.n for r in names] == [1, 2, 3, 4, 5, 6, 7]
    assert [r.name for r in names] == ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
    assert [r.w for r in names] == [1, 0, 0, 0, 0, 0, 1]


def test_rush_hour_and_duration(spark):
    rows = [
        (dt.datetime(2024, 1, 8, 7, 0), dt.datetime(2024, 1, 8, 7, 30, 30)),
        (dt.datetime(2024, 1, 8, 11, 0), dt.datetime(2024, 1, 8, 9, 0)),
        (dt.datetime(2024, 1, 8, 19, 59), None),
        (dt.datetime(2024, 1, 13, 8, 0), dt.datetime(2024, 1, 13, 10, 0)),
    ]
    df = spark.createDataFrame(rows, "a timestamp, b timestamp").select(
        is_rush_hour("a").alias("rush"), duration_minutes("a", "b").alias("m"), year_start("a").alias("y")
    )
    out = df.collect()
    assert [r.rush for r in out] == [1, 0, 1, 0]
    assert out[0].m == 30.5 and out[1].m == -120.0 and out[2].m is None and out[3].m == 120.0
    assert out[0].y == dt.date(2024, 1, 1)


def test_decimal_rounds_half_up_and_rejects_overflow(spark):
    df = spark.createDataFrame([(" 29.91 ",), ("1.0005",), ("100",), ("29.91s",), ("",), (None,)], "s string")
    got = [r.d for r in df.select(to_decimal("s", 5, 3).alias("d")).collect()]
    assert got == [Decimal("29.910"), Decimal("1.001"), None, None, None, None]


def test_between_markers(spark):
    # Envelope text made up for the test.
    body = "{deviceId=dev-1,enqueuedTime=2026-04-01T00:00:00Z,sequenceNumber=3,content={\"a\":1},systemProperties={x=1}}"
    df = spark.createDataFrame([(body,), ("no markers here",)], "b string")
    out = df.select(
        between("b", "=", ",").alias("dev"),
        between("b", "enqueuedTime=", ",sequenceNumber=").alias("ts"),
        between("b", ",content=", ",systemProperties=").alias("c"),
    ).collect()
    assert out[0].dev == "dev-1" and out[0].ts == "2026-04-01T00:00:00Z" and out[0].c == '{"a":1}'
    assert out[1].dev is None and out[1].ts is None and out[1].c is None


def test_json_fields_accept_quoted_numbers_and_flag_bad_bodies(spark):
    # Bodies made up for the test; the last two are deliberately broken.
    bodies = ['{"n": 2, "x": "1.5"}', '{"n": "3"}', '{"n": 2,', '[1, 2]']
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    parsed = parse_json_text("b", ["n", "x"], keep_bad_record=True)
    out = df.select(*typed_fields(parsed, [("n", "int"), ("x", "double")]), parsed.getField("_unparsed").isNotNull().alias("bad")).collect()
    assert (out[0].n, out[0].x, out[0].bad) == (2, 1.5, False)
    assert (out[1].n, out[1].x, out[1].bad) == (3, None, False)
    assert out[2].bad and out[3].bad


def test_week_of_year_and_json_decoding(spark):
    from tidewater.functions.text import decode_json
    from tidewater.functions.time import week_of_year

    df = spark.createDataFrame([(dt.datetime(2021, 1, 3, 12), '{"a": "7", "b": 2.5}')], "ts timestamp, j string")
    assert df.select(week_of_year("ts").alias("w")).first().w == 53
    row = decode_json(df, "j", [("a", "int"), ("b", "double"), ("c", "string")]).first()
    assert (row.a, row.b, row.c) == (7, 2.5, None)
