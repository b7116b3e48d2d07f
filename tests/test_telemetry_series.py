"""Moving averages, forecasts and clusters on invented readings and trips."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tidewater.plans.telemetry_series import forecast_temperature, keep_moving_averages, moving_averages, timed_readings
from tidewater.plans.trip_clusters import trip_clusters

START = datetime(2026, 4, 1, tzinfo=timezone.utc)
SCHEMA = "sequence_number bigint, device_id string, telemetry_ts string, temperature double, humidity double, pressure double"


def _reading(number: int, device: str | None, hours: float, temperature: float | None = 20.0) -> tuple:
    time = (START + timedelta(hours=hours)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return number, device, time, temperature, None, float(number % 7)


@pytest.fixture(scope="module")
def readings() -> list:
    draw = random.Random(2)
    rows = [_reading(i, draw.choice(["a", "a", "b"]), draw.randrange(0, 400) / 4, draw.choice([None, 999.0, 21.3, 19.9])) for i in range(150)]
    return rows + [(900, "a", "not a time", 1.0, 1.0, 1.0), (901, "a", None, 1.0, 1.0, 1.0)]


def _expected(readings: list) -> dict:
    times = {r[0]: datetime.strptime(r[2], "%Y-%m-%dT%H:%M:%S.%fZ") for r in readings if r[2] and r[2][0] == "2"}
    out = {}
    for r in readings:
        if r[0] in times:
            window = [o for o in readings if o[0] in times and o[1] == r[1] and timedelta(0) <= times[r[0]] - times[o[0]] < timedelta(hours=24)]
            known = [o[3] for o in window if o[3] is not None]
            out[r[0]] = (len(window), sum(known) / len(known) if known else None)
    return out


def _averages(rows) -> dict:
    return {r.sequence_number: (r.reading_count, r.avg_temperature) for r in rows}


def test_averages_stay_right_in_any_order_and_after_restarts(spark, readings, scratch):
    expected = {k: (n, pytest.approx(t) if t is not None else None) for k, (n, t) in _expected(readings).items()}
    for seed in range(2):
        parts = list(readings)
        random.Random(seed).shuffle(parts)
        source, path = f"{scratch}/in{seed}", f"{scratch}/out{seed}"
        for at in range(0, len(parts), 60):
            spark.createDataFrame(parts[at : at + 60], SCHEMA).coalesce(1).write.mode("append").parquet(source)
            stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
            found = keep_moving_averages(spark, stream, path)
        assert _averages(found.collect()) == expected


def test_late_readings_rewrite_only_the_windows_they_fall_into(spark, scratch):
    rows = [_reading(i, "a", 10 * i) for i in range(8)] + [_reading(50, "b", 12)]
    for batch in (rows, [_reading(99, "a", 15, 26.0)]):
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        keep_moving_averages(spark, spark.readStream.schema(SCHEMA).parquet(f"{scratch}/in"), f"{scratch}/out")
    rewritten = spark.read.parquet(f"{scratch}/out/averages").where("batch_id = 1").collect()
    assert {r.sequence_number for r in rewritten} == {2, 3, 99}


def test_a_reading_exactly_one_window_earlier_is_out(spark):
    rows = timed_readings(spark.createDataFrame([_reading(1, "a", 0), _reading(2, "a", 24), _reading(3, "a", 24)], SCHEMA))
    counts = {r.sequence_number: r.reading_count for r in moving_averages(rows.withColumn("is_new", F.lit(True))).collect()}
    assert counts == {1: 1, 2: 2, 3: 2}


def test_forecasts_follow_the_cycle_and_ignore_later_values(spark):
    def swing(hour: float) -> float:
        return 3.0 * (1 - abs(hour % 24 - 12) / 6)

    rows = [_reading(d * 10_000 + i, f"d{d}", i / 2, 15 + d + swing(i / 2)) for d in range(4) for i in range(480)]
    rows += [_reading(90_000 + i, "d1", i * 3 + 0.1, 999.0) for i in range(40)] + [_reading(99_999, "new", 239, 1.0)]
    found = {r.sequence_number: r for r in forecast_temperature(spark.createDataFrame(rows, SCHEMA)).collect()}
    errors = sorted(abs(r.forecast - r.temperature) for r in found.values() if r.temperature < 900)
    assert errors[len(errors) * 9 // 10] < 0.5 and 99_999 not in found
    changed = [(*r[:3], -50.0, *r[4:]) if r[0] in found else r for r in rows]
    again = forecast_temperature(spark.createDataFrame(changed, SCHEMA)).collect()
    assert {r.sequence_number: r.forecast for r in again} == {k: r.forecast for k, r in found.items()}
    assert forecast_temperature(spark.createDataFrame([], SCHEMA)).count() == 0


def test_clusters_are_the_means_of_their_nearest_trips(spark):
    draw = random.Random(4)
    centres = [(1.0, 5.0), (3.0, 15.0), (8.0, 30.0), (20.0, 60.0)]
    trips = [(draw.gauss(d, 0.2), draw.gauss(m, 0.5)) for d, m in centres for _ in range(100)]
    trips += [(None, 4.0), (float("nan"), 4.0)]
    found = trip_clusters(spark.createDataFrame(trips, "trip_distance double, duration_minutes double")).collect()
    assert [(r.cluster, r.trip_count) for r in found] == [(i, 100) for i in range(4)]
    for r, (distance, minutes) in zip(found, centres):
        assert r.center_distance == pytest.approx(distance, rel=0.1) and r.center_minutes == pytest.approx(minutes, rel=0.05)


@pytest.mark.parametrize("points", [[], [(1.0, 2.0)], [(1.0, 2.0)] * 5, [(1.0, 2.0), (1.0, 3.0), (1.0, 3.0)]])
def test_few_distinct_trips_give_few_clusters(spark, points):
    found = trip_clusters(spark.createDataFrame(points, "trip_distance double, duration_minutes double")).collect()
    assert sorted((r.center_distance, r.center_minutes, r.trip_count) for r in found) == sorted((*p, points.count(p)) for p in set(points))
