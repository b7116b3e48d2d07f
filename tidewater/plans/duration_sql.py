"""The duration-dataset results stated in plain SQL (DuckDB dialect) over the landed tables."""

from __future__ import annotations

from tidewater.plans.taxi_sql import over_trips

_DATASET = """
SELECT taxi_type, vendor_id, pickup_location_id, dropoff_location_id, rate_code_id, payment_type,
  passenger_count, trip_distance,
  CAST(hour(timezone('UTC', pickup_datetime)) AS INTEGER) AS pickup_hour,
  CAST(dayofweek(timezone('UTC', pickup_datetime)) + 1 AS INTEGER) AS pickup_day_of_week,
  CAST(dayofweek(timezone('UTC', pickup_datetime)) IN (0, 6) AS INTEGER) AS is_weekend,
  CAST(dayofweek(timezone('UTC', pickup_datetime)) NOT IN (0, 6)
       AND (hour(timezone('UTC', pickup_datetime)) BETWEEN 7 AND 10
            OR hour(timezone('UTC', pickup_datetime)) BETWEEN 16 AND 19) AS INTEGER) AS is_rush_hour,
  round((floor(epoch(dropoff_datetime)) - floor(epoch(pickup_datetime))) / 60.0, 2) AS duration_minutes
FROM trips
WHERE pickup_datetime >= TIMESTAMPTZ '2016-07-01 00:00:00+00'"""


def over_dataset(select: str) -> str:
    return over_trips(f", d0 AS ({_DATASET}), ds AS (SELECT * FROM d0 WHERE duration_minutes BETWEEN 0 AND 120) {select}")


BUILD_DURATION_DATASET_SQL = over_dataset("SELECT * FROM ds")
WEEKEND_RUSH_CROSSTAB_SQL = over_dataset(
    """SELECT is_weekend, count(*) FILTER (WHERE is_rush_hour = 0) AS rush_0, count(*) FILTER (WHERE is_rush_hour = 1) AS rush_1
FROM ds GROUP BY is_weekend"""
)
UNKNOWN_LOCATION_VIOLATIONS_SQL = over_dataset(
    """SELECT count(*) FILTER (WHERE pickup_location_id IS NULL OR dropoff_location_id IS NULL
  OR pickup_location_id = 0 OR dropoff_location_id = 0) AS violation_count FROM ds"""
)
_NUMERIC = [
    "vendor_id", "pickup_location_id", "dropoff_location_id", "rate_code_id", "payment_type", "passenger_count",
    "trip_distance", "pickup_hour", "pickup_day_of_week", "is_weekend", "is_rush_hour",
]
DURATION_CORRELATIONS_SQL = over_dataset(
    "SELECT column_name, CASE WHEN isnan(r) THEN NULL ELSE r END AS correlation FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, corr(CAST({c} AS DOUBLE), duration_minutes) AS r FROM ds" for c in _NUMERIC
    )
    + ")"
)
CATEGORY_INDEX_SQL = over_dataset(
    """SELECT column_name, value, frequency,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) - 1 AS INTEGER) AS category_index
FROM (
  SELECT column_name, value, count(*) AS frequency FROM (
    SELECT 'taxi_type' AS column_name, CAST(taxi_type AS VARCHAR) AS value FROM ds
    UNION ALL SELECT 'vendor_id', CAST(vendor_id AS VARCHAR) FROM ds
    UNION ALL SELECT 'rate_code_id', CAST(rate_code_id AS VARCHAR) FROM ds
    UNION ALL SELECT 'payment_type', CAST(payment_type AS VARCHAR) FROM ds
    UNION ALL SELECT 'pickup_location_id', CAST(pickup_location_id AS VARCHAR) FROM ds
  ) WHERE value IS NOT NULL GROUP BY 1, 2
)"""
)
