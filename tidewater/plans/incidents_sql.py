"""The incident results stated in plain SQL (DuckDB dialect) over the landed tables."""

from __future__ import annotations

RAW = (
    "case_id, case_nbr, case_dt_tm, block, iucr, primary_type, description, location_description, arrest_made, "
    "was_domestic, beat, district, ward, community_area, fbi_code, x_coordinate, y_coordinate, case_year, "
    "updated_dt, latitude, longitude, location_coords"
)

_CURATED = f"""
p AS (
  SELECT *, timezone('UTC', try_strptime(case_dt_tm, '%m/%d/%Y %I:%M:%S %p')) AS case_timestamp FROM incidents
),
cur AS (
  SELECT {RAW}, case_timestamp,
    CAST(month(timezone('UTC', case_timestamp)) AS INTEGER) AS case_month,
    CAST(day(timezone('UTC', case_timestamp)) AS INTEGER) AS case_day_of_month,
    CAST(hour(timezone('UTC', case_timestamp)) AS INTEGER) AS case_hour,
    CAST(dayofweek(timezone('UTC', case_timestamp)) + 1 AS INTEGER) AS case_day_of_week_nbr,
    dayname(timezone('UTC', case_timestamp)) AS case_day_of_week_name,
    CASE WHEN case_timestamp IS NOT NULL THEN TRY_CAST(trim(latitude) AS DECIMAL(10,7)) END AS latitude_dec,
    CASE WHEN case_timestamp IS NOT NULL THEN TRY_CAST(trim(longitude) AS DECIMAL(10,7)) END AS longitude_dec
  FROM p
)"""

CURATED_INCIDENTS_SQL = f"WITH {_CURATED} SELECT * FROM cur"
INGESTED_INCIDENTS_SQL = (
    f"WITH {_CURATED} SELECT {RAW}, case_timestamp, case_month, case_day_of_month, case_hour, "
    "case_day_of_week_nbr FROM cur"
)
INCIDENTS_BY_YEAR_SQL = (
    "SELECT TRY_CAST(case_year AS INTEGER) AS case_year, count(*) AS incident_count FROM incidents GROUP BY 1"
)
INCIDENTS_BY_TYPE_SQL = "SELECT primary_type, count(*) AS incident_count FROM incidents GROUP BY 1"
INCIDENTS_BY_YEAR_TYPE_SQL = (
    "SELECT TRY_CAST(case_year AS INTEGER) AS case_year, primary_type, count(*) AS incident_count "
    "FROM incidents GROUP BY 1, 2"
)
INCIDENT_TREND_SQL = f"""WITH {_CURATED}
SELECT primary_type, make_date(year(timezone('UTC', case_timestamp)), 1, 1) AS year_start, count(*) AS incident_count
FROM cur WHERE primary_type IN ('THEFT', 'ASSAULT', 'NARCOTICS') AND case_timestamp IS NOT NULL
GROUP BY 1, 2"""
INCIDENTS_MATCHING_SQL = """SELECT primary_type, TRY_CAST(case_year AS INTEGER) AS case_year, count(*) AS incident_count
FROM incidents WHERE primary_type LIKE '%THEFT%' OR primary_type LIKE '%VIOLATION%'
GROUP BY 1, 2"""
UPSERT_INCIDENTS_BY_CASE_SQL = f"""SELECT {RAW} FROM incidents WHERE case_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY case_id
  ORDER BY try_strptime(updated_dt, '%m/%d/%Y %I:%M:%S %p') DESC NULLS LAST,
  {", ".join(c + " DESC NULLS LAST" for c in RAW.split(", "))}
) = 1"""
