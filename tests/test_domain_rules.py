"""Domain rules on small hand-built rows: layout sentinels, era-dependent code joins,
duplicate zone ids, weather codes, departure hours and incident time parsing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidewater.plans import flights, taxi

YELLOW_RAW = (
    "source_file string, vendor_id string, pickup_datetime timestamp, dropoff_datetime timestamp, "
    "passenger_count int, trip_distance double, pickup_longitude double, pickup_latitude double, "
    "rate_code_id int, store_and_fwd_flag string, dropoff_longitude double, dropoff_latitude double, "
    "pickup_location_id int, dropoff_location_id int, payment_type string, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double"
)
T = dt.datetime(2016, 3, 1, 23, 59, 58)


def _yellow(file, vendor, payment, pu_id=None, lon=-73.5, surcharge=0.3):
    return (file, vendor, T, T, 1, 1.0, lon, 40.7, 1, "N", -73.6, 40.8, pu_id, 56, payment, 5.0, 0.0, 0.5, 0.0, 0.0, surcharge, 6.0)


def _lookups(spark):
    # Lookup rows made up for the test; zone 56 is listed twice.
    zones = spark.createDataFrame(
        [(56, "East", "Zone A", "Boro"), (56, "East", "Zone A2", "Boro"), (132, "South", "Airport", "Air")],
        "location_id int, borough string, zone string, service_zone string",
    )
    codes = spark.createDataFrame(
        [
            ("taxi_vendor", 1, "MTR", "Metro"),
            ("taxi_vendor", 2, "FLT", "Fleet"),
            ("payment_type", 1, "CARD", "Credit card"),
            ("payment_type", 3, "NOCH", "No charge"),
            ("rate_code", 1, None, "Standard"),
            ("trip_month", 3, "Mar", "March"),
            ("trip_month", 7, "Jul", "July"),
            ("trip_month", 1, "Jan", "January"),
        ],
        "list_name string, code int, abbreviation string, description string",
    )
    return taxi.Lookups(zones, codes)


def test_yellow_layouts_get_sentinels_not_nulls(spark):
    raw = spark.createDataFrame(
        [
            _yellow("yellow_tripdata_2014-12.csv", "MTR", "CARD", lon=0.0, surcharge=None),
            _yellow("yellow_tripdata_2015-01.csv", "1", "1", lon=None),
            _yellow("yellow_tripdata_2016-07.csv", "2", "3", pu_id=132, lon=None),
            _yellow("yellow_tripdata_2017-01.csv", "2", "3", pu_id=None, lon=None),
        ],
        YELLOW_RAW,
    )
    rows = {r.trip_year + r.trip_month: r for r in taxi.conform_yellow(raw).collect()}
    a, b, c, d = rows["201412"], rows["201501"], rows["201607"], rows["201701"]
    assert (a.pickup_location_id, a.pickup_longitude, a.improvement_surcharge) == (0, "0.0", 0.0)
    assert (b.pickup_location_id, b.pickup_longitude, b.improvement_surcharge) == (0, None, 0.3)
    assert (c.pickup_location_id, c.pickup_longitude, c.dropoff_latitude) == (132, "", "")
    assert (d.pickup_location_id, d.pickup_longitude) == (None, "")
    assert a.trip_month == "12" and a.taxi_type == "yellow"


def test_codes_join_by_abbreviation_before_2015_and_by_number_after(spark):
    raw = spark.createDataFrame(
        [
            _yellow("yellow_tripdata_2014-03.csv", "MTR", "card "),
            _yellow("yellow_tripdata_2014-03.csv", "1", "CARD"),
            _yellow("yellow_tripdata_2016-07.csv", "2", "3", pu_id=132),
            _yellow("yellow_tripdata_2016-07.csv", "4", "NOCH", pu_id=132),
        ],
        YELLOW_RAW,
    )
    out = taxi.curate_yellow(taxi.conform_yellow(raw), _lookups(spark)).collect()
    by = {(r.trip_year, r.vendor_id, r.payment_type): r for r in out}
    pre = by[("2014", 1, None)]
    assert pre.vendor_description == "Metro" and pre.payment_type_description is None
    assert ("2014", None, 1) in by  # '1' is no abbreviation; 'CARD' is
    post = by[("2016", 2, 3)]
    assert post.payment_type_description == "No charge" and post.pickup_zone == "Airport"
    assert ("2016", 4, None) in by  # unlisted vendor keeps its number; text payment is no code
    assert {r.dropoff_zone for r in out if r.trip_year == "2016"} == {"Zone A", "Zone A2"}  # both listings of zone 56
    assert {r.dropoff_zone for r in out if r.trip_year == "2014"} == {None}  # sentinel id 0 has no zone
    assert len(out) == 6
    assert all(r.month_name_full in ("March", "July") for r in out)


def test_unify_pads_yellow_and_drops_dates(spark):
    raw = spark.createDataFrame([_yellow("yellow_tripdata_2016-07.csv", "2", "3", pu_id=132)] * 2, YELLOW_RAW)
    lookups = _lookups(spark)
    yellow = taxi.curate_yellow(taxi.conform_yellow(raw), lookups)
    green = taxi.curate_green(
        taxi.conform_green(
            spark.createDataFrame([], "source_file string").select(
                "source_file", *[F.lit(None).cast(t).alias(n) for n, t in taxi.GREEN_CANONICAL if n not in ("taxi_type", "trip_year", "trip_month")]
            )
        ),
        lookups,
    )
    view = taxi.unify(yellow, green)
    assert view.columns == taxi.UNIFIED_COLUMNS and len(view.columns) == 51
    rows = view.collect()
    assert len(rows) == 2  # zone 56 listed twice; the repeated raw row collapses
    assert all((r.ehail_fee, r.trip_type, r.trip_type_description) == (0.0, 0, "") for r in rows)


def test_weather_codes_and_hours(spark):
    # Weather readings made up for the test, one per code and edge value.
    rows = [
        (1.0, 2.0, 1, 1, 0, "", "", ""),
        (1.0, 2.0, 1, 1, 51, "M", "M", "T"),
        (1.0, 2.0, 1, 1, 2351, " 7 ", "29.91s", "100"),
        (1.0, 2.0, 1, 1, 2351, None, "30.001", "0.0049"),
    ]
    df = spark.createDataFrame(
        rows, "latitude double, longitude double, month int, day int, time int, wind_speed string, sea_level_pressure string, hourly_precip string"
    )
    got = {(r.hour, r.wind_speed, r.sea_level_pressure, r.hourly_precip) for r in flights.clean_weather(df).collect()}
    assert got == {
        (0, Decimal("0.000"), Decimal("0.000"), Decimal("0.000")),
        (1, Decimal("0.000"), Decimal("29.920"), Decimal("0.050")),
        (24, None, Decimal("30.001"), Decimal("0.005")),
        (24, Decimal("7.000"), None, None),
    }


def test_flight_departure_hours_and_labels(spark):
    cols = "year int, month int, day_of_month int, day_of_week int, carrier_cd string, crs_dep_tm int, dep_delay int, dep_delay_15 int, crs_arr_tm int, arr_delay int, arr_delay_15 int, cancelled int, origin_airport_cd string, dest_airport_cd string"
    rows = [
        (2015, 1, 1, 4, "QA", 1249, 0, 0, 1400, 0, 0, 0, "AAA", "BBB"),
        (2015, 1, 1, 4, "QA", 1250, 20, 1, 1400, 0, 0, 0, "AAA", "BBB"),
        (2015, 1, 1, 4, "QA", 2355, 20, 1, 100, 0, 0, 0, "AAA", "BBB"),
        (2015, 1, 1, 4, "QA", 2355, 20, 1, 100, 0, 0, 0, "AAA", "BBB"),
        (2015, 1, 1, 4, "QA", 900, None, None, 1000, None, None, 1, "AAA", "BBB"),
    ]
    out = sorted((r.dep_hour, r.dep_delay_15) for r in flights.clean_flights(spark.createDataFrame(rows, cols)).collect())
    assert out == [(12, 0), (13, 1), (24, 1)]
    split = {r.delay_status: r.flight_count for r in flights.delay_split(spark.createDataFrame(rows, cols)).collect()}
    assert split == {"on_time": 1, "delayed": 3}
