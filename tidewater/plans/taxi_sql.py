"""The taxi results stated in plain SQL (DuckDB dialect) over the landed tables.

Tests run these statements in DuckDB against the same Parquet files and compare
them with the Spark jobs in ``tidewater.plans.taxi``. Timestamps are read in UTC.
"""

from __future__ import annotations

_CANONICAL_YELLOW = r"""
y AS (
  SELECT *, regexp_extract(source_file, '(\d{4})-(\d{2})', 0) AS period FROM yellow_trips
),
yc AS (
  SELECT 'yellow' AS taxi_type, vendor_id, pickup_datetime, dropoff_datetime, store_and_fwd_flag, rate_code_id,
    CASE WHEN period < '2016-07' THEN 0 ELSE pickup_location_id END AS pickup_location_id,
    CASE WHEN period < '2016-07' THEN 0 ELSE dropoff_location_id END AS dropoff_location_id,
    CASE WHEN period >= '2016-07' THEN '' ELSE CAST(pickup_longitude AS VARCHAR) END AS pickup_longitude,
    CASE WHEN period >= '2016-07' THEN '' ELSE CAST(pickup_latitude AS VARCHAR) END AS pickup_latitude,
    CASE WHEN period >= '2016-07' THEN '' ELSE CAST(dropoff_longitude AS VARCHAR) END AS dropoff_longitude,
    CASE WHEN period >= '2016-07' THEN '' ELSE CAST(dropoff_latitude AS VARCHAR) END AS dropoff_latitude,
    passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    CASE WHEN period < '2015-01' THEN 0.0 ELSE improvement_surcharge END AS improvement_surcharge,
    total_amount, payment_type,
    substr(period, 1, 4) AS trip_year, substr(period, 6, 2) AS trip_month
  FROM y
)"""

_CANONICAL_GREEN = r"""
g AS (
  SELECT *, regexp_extract(source_file, '(\d{4})-(\d{2})', 0) AS period FROM green_trips
),
gc AS (
  SELECT 'green' AS taxi_type, vendor_id, pickup_datetime, dropoff_datetime, store_and_fwd_flag, rate_code_id,
    CASE WHEN period < '2016-07' THEN 0 ELSE pickup_location_id END AS pickup_location_id,
    CASE WHEN period < '2016-07' THEN 0 ELSE dropoff_location_id END AS dropoff_location_id,
    CASE WHEN period >= '2016-07' THEN '' ELSE CAST(pickup_longitude AS VARCHAR) END AS pickup_longitude,
    CASE WHEN period >= '2016-07' THEN '' ELSE CAST(pickup_latitude AS VARCHAR) END AS pickup_latitude,
    CASE WHEN period >= '2016-07' THEN '' ELSE CAST(dropoff_longitude AS VARCHAR) END AS dropoff_longitude,
    CASE WHEN period >= '2016-07' THEN '' ELSE CAST(dropoff_latitude AS VARCHAR) END AS dropoff_latitude,
    passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
    CASE WHEN period < '2015-01' THEN 0.0 ELSE improvement_surcharge END AS improvement_surcharge,
    total_amount, payment_type, trip_type,
    substr(period, 1, 4) AS trip_year, substr(period, 6, 2) AS trip_month
  FROM g
)"""


def _parts(col: str, prefix: str, with_date: bool) -> str:
    u = f"timezone('UTC', {col})"
    parts = [
        f"CAST(year({u}) AS INTEGER) AS {prefix}_year",
        f"CAST(month({u}) AS INTEGER) AS {prefix}_month",
        f"CAST(day({u}) AS INTEGER) AS {prefix}_day",
        f"CAST(hour({u}) AS INTEGER) AS {prefix}_hour",
        f"CAST(minute({u}) AS INTEGER) AS {prefix}_minute",
        f"CAST(second({u}) AS INTEGER) AS {prefix}_second",
    ]
    if with_date:
        parts.append(f"CAST({u} AS DATE) AS {prefix}_date")
    return ", ".join(parts)


_LISTS = """
vend AS (SELECT code, abbreviation, description FROM code_lists WHERE list_name = 'taxi_vendor'),
pay AS (SELECT code, abbreviation, description FROM code_lists WHERE list_name = 'payment_type'),
rate AS (SELECT code, description FROM code_lists WHERE list_name = 'rate_code'),
ttype AS (SELECT code, description FROM code_lists WHERE list_name = 'trip_type'),
mon AS (SELECT code, abbreviation, description FROM code_lists WHERE list_name = 'trip_month')"""

_CURATED_YELLOW = f"""
ycur AS (
  SELECT DISTINCT yc.taxi_type,
    CAST(coalesce(va.code, vc.code, CASE WHEN yc.trip_year >= '2015' THEN TRY_CAST(yc.vendor_id AS INTEGER) END) AS INTEGER) AS vendor_id,
    yc.pickup_datetime, yc.dropoff_datetime, yc.store_and_fwd_flag, yc.rate_code_id,
    yc.pickup_location_id, yc.dropoff_location_id,
    yc.pickup_longitude, yc.pickup_latitude, yc.dropoff_longitude, yc.dropoff_latitude,
    yc.passenger_count, yc.trip_distance, yc.fare_amount, yc.extra, yc.mta_tax, yc.tip_amount, yc.tolls_amount,
    yc.improvement_surcharge, yc.total_amount,
    CAST(coalesce(pa.code, pc.code, CASE WHEN yc.trip_year >= '2015' THEN TRY_CAST(yc.payment_type AS INTEGER) END) AS INTEGER) AS payment_type,
    coalesce(va.abbreviation, vc.abbreviation) AS vendor_abbreviation,
    coalesce(va.description, vc.description) AS vendor_description,
    mon.abbreviation AS month_name_short, mon.description AS month_name_full,
    coalesce(pa.description, pc.description) AS payment_type_description,
    rate.description AS rate_code_description,
    pz.borough AS pickup_borough, pz.zone AS pickup_zone, pz.service_zone AS pickup_service_zone,
    dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, dz.service_zone AS dropoff_service_zone,
    {_parts('yc.pickup_datetime', 'pickup', True)},
    {_parts('yc.dropoff_datetime', 'dropoff', True)},
    yc.trip_year, yc.trip_month
  FROM yc
  LEFT JOIN vend va ON yc.trip_year < '2015' AND yc.vendor_id = va.abbreviation
  LEFT JOIN vend vc ON yc.trip_year >= '2015' AND yc.vendor_id = CAST(vc.code AS VARCHAR)
  LEFT JOIN pay pa ON yc.trip_year < '2015' AND yc.payment_type = pa.abbreviation
  LEFT JOIN pay pc ON yc.trip_year >= '2015' AND yc.payment_type = CAST(pc.code AS VARCHAR)
  LEFT JOIN mon ON TRY_CAST(yc.trip_month AS INTEGER) = mon.code
  LEFT JOIN rate ON yc.rate_code_id = rate.code
  LEFT JOIN taxi_zones pz ON yc.pickup_location_id = pz.location_id
  LEFT JOIN taxi_zones dz ON yc.dropoff_location_id = dz.location_id
)"""

_CURATED_GREEN = f"""
gcur AS (
  SELECT gc.taxi_type, gc.vendor_id, gc.pickup_datetime, gc.dropoff_datetime, gc.store_and_fwd_flag, gc.rate_code_id,
    gc.pickup_location_id, gc.dropoff_location_id,
    gc.pickup_longitude, gc.pickup_latitude, gc.dropoff_longitude, gc.dropoff_latitude,
    gc.passenger_count, gc.trip_distance, gc.fare_amount, gc.extra, gc.mta_tax, gc.tip_amount, gc.tolls_amount,
    gc.ehail_fee, gc.improvement_surcharge, gc.total_amount, gc.payment_type, gc.trip_type,
    vend.abbreviation AS vendor_abbreviation, vend.description AS vendor_description,
    mon.abbreviation AS month_name_short, mon.description AS month_name_full,
    pay.description AS payment_type_description, rate.description AS rate_code_description,
    pz.borough AS pickup_borough, pz.zone AS pickup_zone, pz.service_zone AS pickup_service_zone,
    dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, dz.service_zone AS dropoff_service_zone,
    ttype.description AS trip_type_description,
    {_parts('gc.pickup_datetime', 'pickup', False)},
    {_parts('gc.dropoff_datetime', 'dropoff', False)},
    gc.trip_year, gc.trip_month
  FROM gc
  LEFT JOIN vend ON gc.vendor_id = vend.code
  LEFT JOIN pay ON gc.payment_type = pay.code
  LEFT JOIN rate ON gc.rate_code_id = rate.code
  LEFT JOIN ttype ON gc.trip_type = ttype.code
  LEFT JOIN mon ON TRY_CAST(gc.trip_month AS INTEGER) = mon.code
  LEFT JOIN taxi_zones pz ON gc.pickup_location_id = pz.location_id
  LEFT JOIN taxi_zones dz ON gc.dropoff_location_id = dz.location_id
)"""

_UNIFIED = """
trips AS (
  SELECT taxi_type, vendor_id, pickup_datetime, dropoff_datetime, store_and_fwd_flag, rate_code_id,
    pickup_location_id, dropoff_location_id, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
    passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    0.0 AS ehail_fee, improvement_surcharge, total_amount, payment_type, 0 AS trip_type,
    vendor_abbreviation, vendor_description, month_name_short, month_name_full, payment_type_description,
    rate_code_description, pickup_borough, pickup_zone, pickup_service_zone, dropoff_borough, dropoff_zone,
    dropoff_service_zone, '' AS trip_type_description,
    pickup_year, pickup_month, pickup_day, pickup_hour, pickup_minute, pickup_second,
    dropoff_year, dropoff_month, dropoff_day, dropoff_hour, dropoff_minute, dropoff_second,
    trip_year, trip_month
  FROM ycur
  UNION ALL
  SELECT DISTINCT * FROM gcur
)"""

CANONICAL_YELLOW_SQL = f"WITH {_CANONICAL_YELLOW} SELECT * FROM yc"
CANONICAL_GREEN_SQL = f"WITH {_CANONICAL_GREEN} SELECT * FROM gc"
CURATED_YELLOW_SQL = f"WITH {_CANONICAL_YELLOW}, {_LISTS}, {_CURATED_YELLOW} SELECT * FROM ycur"
CURATED_GREEN_SQL = f"WITH {_CANONICAL_GREEN}, {_LISTS}, {_CURATED_GREEN} SELECT * FROM gcur"
_TRIPS_CTE = f"WITH {_CANONICAL_YELLOW}, {_CANONICAL_GREEN}, {_LISTS}, {_CURATED_YELLOW}, {_CURATED_GREEN}, {_UNIFIED}"
UNIFIED_TRIPS_SQL = f"{_TRIPS_CTE} SELECT * FROM trips"


def over_trips(select: str) -> str:
    """A statement over the unified trip view (named ``trips``)."""
    return f"{_TRIPS_CTE} {select}"


TRIP_PARTITION_COUNTS_SQL = f"""WITH {_CANONICAL_YELLOW}, {_CANONICAL_GREEN}
SELECT taxi_type, trip_year, trip_month, count(*) AS row_count
FROM (SELECT taxi_type, trip_year, trip_month FROM yc UNION ALL SELECT taxi_type, trip_year, trip_month FROM gc)
GROUP BY ALL"""

TRIPS_BY_TYPE_SQL = over_trips("SELECT taxi_type, count(*) AS trip_count FROM trips GROUP BY taxi_type")
REVENUE_BY_TYPE_SQL = over_trips("SELECT taxi_type, sum(total_amount) AS revenue FROM trips GROUP BY taxi_type")
REVENUE_SHARE_SQL = over_trips(
    "SELECT taxi_type, revenue, revenue / sum(revenue) OVER () AS revenue_share "
    "FROM (SELECT taxi_type, sum(total_amount) AS revenue FROM trips GROUP BY taxi_type)"
)
YEARLY_TREND_SQL = over_trips(
    "SELECT taxi_type, CAST(trip_year AS INTEGER) AS trip_year, count(*) AS trip_count FROM trips "
    "WHERE TRY_CAST(trip_year AS INTEGER) BETWEEN 2014 AND 2016 GROUP BY ALL"
)
MONTHLY_TREND_SQL = over_trips(
    "SELECT taxi_type, CAST(trip_month AS INTEGER) AS trip_month, count(*) AS trip_count FROM trips "
    "WHERE trip_year = '2016' GROUP BY ALL"
)
AVG_DISTANCE_BY_TYPE_SQL = over_trips(
    "SELECT taxi_type, round(avg(trip_distance), 2) AS avg_trip_distance FROM trips GROUP BY taxi_type"
)
AVG_AMOUNT_BY_TYPE_SQL = over_trips(
    "SELECT taxi_type, round(avg(total_amount), 2) AS avg_total_amount FROM trips GROUP BY taxi_type"
)
TIPLESS_TRIPS_SQL = over_trips(
    "SELECT taxi_type, count(*) AS trip_count FROM trips WHERE tip_amount = 0 GROUP BY taxi_type"
)
NO_CHARGE_TRIPS_SQL = over_trips(
    "SELECT taxi_type, count(*) AS trip_count FROM trips "
    "WHERE payment_type_description = 'No charge' AND total_amount = 0 GROUP BY taxi_type"
)
TRIPS_BY_PAYMENT_SQL = over_trips(
    "SELECT payment_type_description, count(*) AS trip_count FROM trips GROUP BY payment_type_description"
)
HOURLY_TREND_SQL = over_trips(
    "SELECT pickup_hour, count(*) AS trip_count FROM trips "
    "WHERE taxi_type = 'yellow' AND trip_year = '2016' GROUP BY pickup_hour"
)
TOP_ROUTES_SQL = over_trips(
    """SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, pickup_zone, dropoff_zone) AS INTEGER) AS rank,
  pickup_zone, dropoff_zone, trip_count
FROM (SELECT pickup_zone, dropoff_zone, count(*) AS trip_count FROM trips
      WHERE taxi_type = 'yellow' AND trip_year = '2016'
        AND pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL
        AND pickup_zone <> 'NV' AND dropoff_zone <> 'NV'
      GROUP BY ALL)
QUALIFY rank <= 3"""
)
LOCATION_COVERAGE_BY_MONTH_SQL = over_trips(
    "SELECT taxi_type, trip_year, trip_month, count(*) AS trip_count, "
    "CAST(sum(CASE WHEN pickup_location_id > 0 THEN 1 ELSE 0 END) AS BIGINT) AS located_count "
    "FROM trips GROUP BY ALL"
)
PUBLISH_TRIP_REPORTS_SQL = over_trips(
    "SELECT taxi_type, CAST(trip_year AS INTEGER) AS trip_year, count(*) AS trip_count FROM trips GROUP BY ALL"
)
TRIPS_BY_HOUR_SQL = over_trips(
    "SELECT taxi_type, CAST(trip_year AS INTEGER) AS trip_year, pickup_hour, count(*) AS trip_count FROM trips GROUP BY ALL"
)
TRIP_SUMMARY_STATS_SQL = over_trips(
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
        f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min, "
        f"CAST(max({c}) AS DOUBLE) AS max FROM trips"
        for c in ["trip_distance", "fare_amount", "tip_amount", "total_amount", "passenger_count"]
    )
)
PAYMENT_VALUE_COUNTS_SQL = "SELECT payment_type, count(*) AS row_count FROM yellow_trips GROUP BY payment_type"
TRIP_DUPLICATE_AUDIT_SQL = """SELECT count(*) AS total_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM yellow_trips)) AS distinct_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM yellow_trips) d WHERE COLUMNS(*) IS NOT NULL) AS complete_distinct_rows
FROM yellow_trips"""
DEDUPE_TRIPS_SQL = "SELECT DISTINCT * FROM yellow_trips"
TAXI_TRIP_ELT_SQL = """SELECT CASE WHEN h IS NULL THEN NULL
    ELSE lpad(CAST(h // 4 * 4 AS VARCHAR), 2, '0') || '-TO-' || lpad(CAST(h // 4 * 4 + 4 AS VARCHAR), 2, '0') END AS time_bucket,
  count(*) AS trip_count
FROM (SELECT hour(timezone('UTC', pickup_datetime)) AS h FROM yellow_trips
      WHERE (pickup_datetime IS NOT NULL OR dropoff_datetime IS NOT NULL) AND passenger_count <> 0)
GROUP BY ALL"""
LOAD_REFERENCE_DATA_SQL = """SELECT 'taxi_zone' AS table_name, count(*) AS row_count FROM taxi_zones
UNION ALL
SELECT list_name AS table_name, count(*) AS row_count FROM code_lists
WHERE list_name IN ('taxi_vendor', 'payment_type', 'rate_code', 'trip_type', 'trip_month', 'carrier')
GROUP BY list_name"""

VALID_TRIPS_SQL = """SELECT dropoff_time_long, trip_distance, pickup_location_id AS pickup_locn_id,
  dropoff_location_id AS dropoff_locn_id, rate_code_id, store_and_fwd_flag, payment_type, fare_amount AS fare, extra,
  dropoff_time_long - pickup_time_long AS duration, hour(pickup_datetime) AS pickup_hour,
  dayofweek(pickup_datetime) + 1 AS pickup_day, day(pickup_datetime) AS pickup_day_month,
  minute(pickup_datetime) AS pickup_minute, week(pickup_datetime) AS week_of_year, month(pickup_datetime) AS pickup_month
FROM (SELECT *, CAST(floor(epoch(pickup_datetime)) AS BIGINT) AS pickup_time_long,
  CAST(floor(epoch(dropoff_datetime)) AS BIGINT) AS dropoff_time_long FROM yellow_trips)
WHERE fare_amount > 0 AND fare_amount < 5000 AND dropoff_time_long > pickup_time_long"""
