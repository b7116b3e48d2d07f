"""The trip-stream and telemetry results stated in plain SQL (DuckDB dialect) over the landed tables."""

from __future__ import annotations

_TRIP_TYPES = [
    ("vendor_id", "INTEGER"),
    ("pickup_datetime", "TIMESTAMPTZ"),
    ("dropoff_datetime", "TIMESTAMPTZ"),
    ("passenger_count", "INTEGER"),
    ("trip_distance", "FLOAT"),
    ("rate_code_id", "INTEGER"),
    ("store_and_fwd_flag", "VARCHAR"),
    ("pickup_locn_id", "VARCHAR"),
    ("dropoff_locn_id", "VARCHAR"),
    ("payment_type", "INTEGER"),
    ("fare_amount", "FLOAT"),
    ("extra", "FLOAT"),
    ("mta_tax", "FLOAT"),
    ("tip_amount", "FLOAT"),
    ("tolls_amount", "FLOAT"),
    ("improvement_surcharge", "FLOAT"),
    ("total_amount", "FLOAT"),
]


def _field(name: str, typ: str) -> str:
    raw = f"json_extract_string(b, '$.{name}')"
    if typ == "VARCHAR":
        return f"{raw} AS {name}"
    if typ == "TIMESTAMPTZ":
        return f"timezone('UTC', TRY_CAST({raw} AS TIMESTAMP)) AS {name}"
    return f"TRY_CAST(trim({raw}) AS {typ}) AS {name}"


_TRIPS = f"""
m AS (SELECT DISTINCT partition, sequence_number, enqueued_time, decode(body) AS b FROM trip_messages),
ok AS (SELECT * FROM m WHERE CASE WHEN json_valid(b) THEN json_type(b) = 'OBJECT' ELSE false END),
trips AS (
  SELECT partition, sequence_number, enqueued_time, {", ".join(_field(n, t) for n, t in _TRIP_TYPES)}
  FROM ok
)"""


def over_trips(select: str) -> str:
    return f"WITH {_TRIPS} {select}"


INGEST_TRIP_MESSAGES_SQL = over_trips("SELECT * FROM trips")
ENRICH_TRIP_STREAM_SQL = over_trips(
    """SELECT t.partition, t.sequence_number, t.pickup_datetime, t.pickup_locn_id, t.dropoff_locn_id,
  t.passenger_count, t.total_amount, p.borough AS pickup_borough, p.zone AS pickup_zone,
  d.borough AS dropoff_borough, d.zone AS dropoff_zone
FROM trips t
JOIN taxi_zones p ON TRY_CAST(trim(t.pickup_locn_id) AS INTEGER) = p.location_id
JOIN taxi_zones d ON TRY_CAST(trim(t.dropoff_locn_id) AS INTEGER) = d.location_id"""
)
STREAM_PICKUP_PASSENGERS_SQL = over_trips(
    "SELECT pickup_locn_id, CAST(sum(passenger_count) AS BIGINT) AS passenger_count FROM trips GROUP BY 1"
)
STREAM_VENDOR_AVG_TOTAL_SQL = over_trips(
    "SELECT vendor_id, avg(CAST(total_amount AS DOUBLE)) AS avg_total_amount FROM trips GROUP BY 1"
)
STREAM_DAILY_TOTALS_SQL = over_trips(
    """SELECT vendor_id, CAST(timezone('UTC', pickup_datetime) AS DATE) AS trip_date,
  CAST(sum(passenger_count) AS BIGINT) AS passenger_count, sum(CAST(trip_distance AS DOUBLE)) AS trip_distance,
  sum(CAST(total_amount AS DOUBLE)) AS total_amount
FROM trips GROUP BY 1, 2"""
)
STREAM_TRIP_SUMMARY_SQL = over_trips(
    """SELECT vendor_id, CAST(timezone('UTC', pickup_datetime) AS DATE) AS trip_date, count(*) AS trip_count,
  CAST(sum(passenger_count) AS BIGINT) AS passenger_count, sum(CAST(trip_distance AS DOUBLE)) AS trip_distance,
  sum(CAST(total_amount AS DOUBLE)) AS total_amount
FROM trips GROUP BY 1, 2"""
)
STREAM_SLIDING_PICKUPS_SQL = over_trips(
    """SELECT pickup_locn_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end,
  CAST(sum(passenger_count) AS BIGINT) AS passenger_count
FROM (
  SELECT pickup_locn_id, passenger_count,
    unnest([floor(epoch(pickup_datetime) / 5) * 5, floor(epoch(pickup_datetime) / 5) * 5 - 5]) AS ws
  FROM trips WHERE pickup_datetime IS NOT NULL
)
GROUP BY 1, ws"""
)

_READINGS = """
m AS (SELECT DISTINCT sequence_number, enqueued_time, body FROM device_messages),
cut AS (
  SELECT sequence_number, enqueued_time, body,
    instr(body, '=') AS e1,
    instr(body, 'enqueuedTime=') AS t1,
    instr(body, ',content=') AS c1
  FROM m
),
cut2 AS (
  SELECT *,
    CASE WHEN e1 > 0 THEN instr(substr(body, e1 + 1), ',') ELSE 0 END AS e2,
    CASE WHEN t1 > 0 THEN instr(substr(body, t1 + 13), ',sequenceNumber=') ELSE 0 END AS t2,
    CASE WHEN c1 > 0 THEN instr(substr(body, c1 + 9), ',systemProperties=') ELSE 0 END AS c2
  FROM cut
),
parsed AS (
  SELECT sequence_number, enqueued_time,
    substr(body, e1 + 1, e2 - 1) AS device_id,
    substr(body, t1 + 13, t2 - 1) AS telemetry_ts,
    substr(body, c1 + 9, c2 - 1) AS content
  FROM cut2 WHERE e1 > 0 AND e2 > 0 AND t1 > 0 AND t2 > 0 AND c1 > 0 AND c2 > 0
),
readings AS (
  SELECT sequence_number, enqueued_time, device_id, telemetry_ts,
    CASE WHEN json_valid(content) THEN TRY_CAST(trim(json_extract_string(content, '$.temperature')) AS DOUBLE) END AS temperature,
    CASE WHEN json_valid(content) THEN json_extract_string(content, '$.temperature_unit') END AS temperature_unit,
    CASE WHEN json_valid(content) THEN TRY_CAST(trim(json_extract_string(content, '$.humidity')) AS DOUBLE) END AS humidity,
    CASE WHEN json_valid(content) THEN json_extract_string(content, '$.humidity_unit') END AS humidity_unit,
    CASE WHEN json_valid(content) THEN TRY_CAST(trim(json_extract_string(content, '$.pressure')) AS DOUBLE) END AS pressure,
    CASE WHEN json_valid(content) THEN json_extract_string(content, '$.pressure_unit') END AS pressure_unit,
    substr(telemetry_ts, 1, 4) AS telemetry_year, substr(telemetry_ts, 6, 2) AS telemetry_month,
    substr(telemetry_ts, 9, 2) AS telemetry_day, substr(telemetry_ts, 12, 2) AS telemetry_hour,
    substr(telemetry_ts, 15, 2) AS telemetry_minute
  FROM parsed
)"""


def over_readings(select: str) -> str:
    return f"WITH {_READINGS} {select}"


INGEST_DEVICE_TELEMETRY_SQL = over_readings("SELECT * FROM readings")
DEVICE_CURRENT_STATE_SQL = over_readings(
    """SELECT device_id, telemetry_ts, sequence_number, temperature, humidity, pressure FROM readings
WHERE TRY_CAST(telemetry_ts AS TIMESTAMPTZ) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_id
  ORDER BY TRY_CAST(telemetry_ts AS TIMESTAMPTZ) DESC, sequence_number DESC) = 1"""
)
SENSOR_PEAKS_SQL = over_readings(
    """SELECT max(temperature) AS max_temperature, max(humidity) AS max_humidity, max(pressure) AS max_pressure,
  max(temperature) FILTER (WHERE device_id = 'sensor-hq-0001') AS device_max_temperature FROM readings"""
)
DEVICE_STATS_SQL = over_readings(
    "SELECT device_id, count(*) AS reading_count, avg(temperature) AS avg_temperature FROM readings GROUP BY 1"
)
SENSOR_ANOMALIES_SQL = over_readings(
    """SELECT sequence_number, measure, device_id, telemetry_ts, value, device_median, median_deviation
FROM (SELECT *, median(abs(value - device_median)) OVER (PARTITION BY device_id, measure) AS median_deviation
  FROM (SELECT *, median(value) OVER (PARTITION BY device_id, measure) AS device_median
    FROM (SELECT sequence_number, device_id, telemetry_ts, unnest(['temperature', 'humidity', 'pressure']) AS measure,
        unnest([temperature, humidity, pressure]) AS value FROM readings) WHERE value IS NOT NULL))
WHERE median_deviation > 0 AND abs(value - device_median) > 6 * median_deviation"""
)
