"""The flight and weather results stated in plain SQL (DuckDB dialect) over the landed tables."""

from __future__ import annotations

_CLEAN_WEATHER = """
w AS (
  SELECT DISTINCT latitude, longitude, month, day, CAST(ceil(time / 100) AS INTEGER) AS hour,
    TRY_CAST(CASE WHEN wind_speed IN ('', 'M') THEN '0' ELSE trim(wind_speed) END AS DECIMAL(5,3)) AS wind_speed,
    TRY_CAST(CASE WHEN sea_level_pressure = '' THEN '0' WHEN sea_level_pressure = 'M' THEN '29.92'
                  ELSE trim(sea_level_pressure) END AS DECIMAL(5,3)) AS sea_level_pressure,
    TRY_CAST(CASE WHEN hourly_precip = '' THEN '0' WHEN hourly_precip = 'T' THEN '0.05'
                  ELSE trim(hourly_precip) END AS DECIMAL(5,3)) AS hourly_precip
  FROM weather_readings
)"""

_CLEAN_FLIGHTS = """
f AS (
  SELECT DISTINCT origin_airport_cd, month, day_of_month, day_of_week,
    CAST((crs_dep_tm + 50) // 100 AS INTEGER) AS dep_hour, carrier_cd, dest_airport_cd, dep_delay_15
  FROM flights WHERE dep_delay_15 IS NOT NULL
)"""

_VIEW = """
v AS (
  SELECT DISTINCT f.origin_airport_cd, o.airport_id AS origin_airport_id, o.airport_nm AS origin_airport_nm,
    o.airport_lat AS origin_lat, o.airport_long AS origin_long,
    f.month AS flight_month, f.day_of_month AS flight_day_of_month, f.day_of_week AS flight_day_of_week,
    f.dep_hour AS flight_dep_hour, f.carrier_cd, c.code AS carrier_indx, c.description AS carrier_nm,
    f.dest_airport_cd, d.airport_id AS dest_airport_id, d.airport_nm AS dest_airport_nm, f.dep_delay_15,
    w.wind_speed, w.sea_level_pressure, w.hourly_precip
  FROM f
  LEFT JOIN (SELECT * FROM code_lists WHERE list_name = 'carrier') c ON f.carrier_cd = c.abbreviation
  LEFT JOIN airports o ON f.origin_airport_cd = o.airport_cd
  LEFT JOIN airports d ON f.dest_airport_cd = d.airport_cd
  LEFT JOIN w ON w.latitude = o.airport_lat AND w.longitude = o.airport_long AND w.month = f.month
             AND w.day = f.day_of_month AND w.hour = f.dep_hour
)"""

CLEAN_WEATHER_SQL = f"WITH {_CLEAN_WEATHER} SELECT * FROM w"
CLEAN_FLIGHTS_SQL = f"WITH {_CLEAN_FLIGHTS} SELECT * FROM f"
FLIGHT_WEATHER_VIEW_SQL = f"WITH {_CLEAN_WEATHER}, {_CLEAN_FLIGHTS}, {_VIEW} SELECT * FROM v"
_FEATURES = [
    "origin_airport_id", "flight_month", "flight_day_of_month", "flight_day_of_week", "flight_dep_hour",
    "carrier_indx", "dest_airport_id", "wind_speed", "sea_level_pressure", "hourly_precip",
]
DELAY_MODEL_INPUT_SQL = (
    f"WITH {_CLEAN_WEATHER}, {_CLEAN_FLIGHTS}, {_VIEW} SELECT DISTINCT CAST(dep_delay_15 AS DOUBLE) AS label, "
    + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _FEATURES)
    + " FROM v WHERE dep_delay_15 IS NOT NULL AND "
    + " AND ".join(f"{c} IS NOT NULL" for c in _FEATURES)
)
DELAY_SPLIT_SQL = """SELECT CASE WHEN dep_delay_15 = 1 THEN 'delayed' ELSE 'on_time' END AS delay_status,
  count(*) AS flight_count FROM flights WHERE dep_delay_15 IN (0, 1) GROUP BY 1"""
DELAYS_BY_CALENDAR_SQL = """SELECT 'month' AS grain, month, CAST(NULL AS INTEGER) AS day_of_week,
  CAST(NULL AS INTEGER) AS day_of_month, count(*) AS delayed_count FROM flights WHERE dep_delay_15 = 1 GROUP BY month
UNION ALL
SELECT 'month_weekday', month, day_of_week, NULL, count(*) FROM flights WHERE dep_delay_15 = 1 GROUP BY month, day_of_week
UNION ALL
SELECT 'month_day', month, NULL, day_of_month, count(*) FROM flights WHERE dep_delay_15 = 1 GROUP BY month, day_of_month"""
TOP_DELAYED_CARRIERS_SQL = """SELECT CAST(row_number() OVER (ORDER BY delayed_count DESC, carrier_cd) AS INTEGER) AS rank,
  carrier_cd, delayed_count
FROM (SELECT carrier_cd, count(*) AS delayed_count FROM flights WHERE dep_delay_15 = 1 GROUP BY carrier_cd)
QUALIFY rank <= 10"""
WEATHER_COLUMN_QUALITY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count,
  count(*) FILTER (WHERE trim({c}) = '') AS blank_count,
  count(*) FILTER (WHERE TRY_CAST(trim({c}) AS DECIMAL(5,3)) IS NULL) AS non_numeric_count FROM weather_readings"""
    for c in ["wind_speed", "sea_level_pressure", "hourly_precip"]
)
INVALID_WEATHER_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, {c} AS value, count(*) AS row_count FROM weather_readings
WHERE {c} IS NOT NULL AND TRY_CAST(trim({c}) AS DECIMAL(5,3)) IS NULL GROUP BY {c}"""
    for c in ["wind_speed", "sea_level_pressure", "hourly_precip"]
)
FLIGHT_DUPLICATE_AUDIT_SQL = """SELECT count(*) AS total_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM flights)) AS distinct_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM flights) d WHERE COLUMNS(*) IS NOT NULL) AS complete_distinct_rows
FROM flights"""
