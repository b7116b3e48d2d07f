"""Flight delay data engineering: weather and flight cleansing, the flight-weather view,
model input rows, and delay reports.

Weather readings arrive as text with codes for missing (``M``) and trace (``T``)
values; cleansing turns them into decimals by hour. Flights keep labelled rows and
a departure hour. The view joins each flight to its carrier, both airports and the
origin's weather in the departure hour; several readings in one hour each yield a
row, as the readings are distinct observations.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.cast import map_values, to_decimal
from tidewater.functions.time import hhmm_ceil_hour, hhmm_round_hour
from tidewater.operators.joins import fits_broadcast, lookup_join, role_join
from tidewater.operators.profile import column_quality, duplicate_audit, invalid_values
from tidewater.operators.aggregate import top_k
from tidewater.plans.common import output_path, source
from tidewater.sources.catalog import read_table, register_text_table
from tidewater.sources.files import read_stored_csv
from tidewater.sources.sinks import write_csv, write_libsvm

WEATHER_READINGS = ["wind_speed", "sea_level_pressure", "hourly_precip"]
READING_TYPE = "decimal(5,3)"

# Replacement values for coded weather text, per reading: '' (blank), 'M' (missing), 'T' (trace).
WEATHER_CODES = {
    "wind_speed": {"": "0", "M": "0"},
    "sea_level_pressure": {"": "0", "M": "29.92"},
    "hourly_precip": {"": "0", "T": "0.05"},
}

MODEL_FEATURES = [
    "origin_airport_id",
    "flight_month",
    "flight_day_of_month",
    "flight_day_of_week",
    "flight_dep_hour",
    "carrier_indx",
    "dest_airport_id",
    "wind_speed",
    "sea_level_pressure",
    "hourly_precip",
]


def decode_reading(text: Column, codes: dict[str, str]) -> Column:
    """A coded reading as decimal(5,3): codes replaced, other text converted (spaces ignored)."""
    return to_decimal(map_values(text, codes, default=F.trim(text)), 5, 3)


def clean_weather(weather: DataFrame) -> DataFrame:
    """Distinct hourly readings per place and day, as decimals."""
    return weather.select(
        "latitude",
        "longitude",
        "month",
        "day",
        hhmm_ceil_hour("time").alias("hour"),
        *[decode_reading(F.col(c), WEATHER_CODES[c]).alias(c) for c in WEATHER_READINGS],
    ).distinct()


def clean_flights(flights: DataFrame) -> DataFrame:
    """Distinct labelled flights in eight columns with the departure rounded to an hour."""
    labelled = flights.where(F.col("dep_delay_15").isNotNull())
    return labelled.select(
        "origin_airport_cd",
        "month",
        "day_of_month",
        "day_of_week",
        hhmm_round_hour("crs_dep_tm").alias("dep_hour"),
        "carrier_cd",
        "dest_airport_cd",
        "dep_delay_15",
    ).distinct()


def carriers_of(codes: DataFrame) -> DataFrame:
    """The carrier code list as (carrier_cd, carrier_indx, carrier_nm)."""
    return codes.where(F.col("list_name") == "carrier").select(
        F.col("abbreviation").alias("carrier_cd"), F.col("code").alias("carrier_indx"), F.col("description").alias("carrier_nm")
    )


def flight_weather_view(flights: DataFrame, weather: DataFrame, airports: DataFrame, carriers: DataFrame) -> DataFrame:
    """Cleansed flights with carrier, both airports and the origin's weather in the departure hour.

    Carriers and airports are small fixed lookups (broadcast after a size check);
    the weather side grows with the covered days, so the five-key weather join is
    left to the planner (a shuffle join, or a broadcast when the statistics allow).

    ``flights`` and ``weather`` arrive distinct (as ``clean_flights`` and
    ``clean_weather`` return them) and repeated lookup rows are removed here; every
    join then keeps all flight columns and adds values that differ between matches,
    so the rows stay distinct without a final deduplication of the whole view.
    """
    carriers = carriers.distinct()
    airports = airports.distinct()
    with_carrier = lookup_join(
        flights, carriers.withColumnRenamed("carrier_cd", "__carrier_cd"), F.col("carrier_cd") == F.col("__carrier_cd")
    ).drop("__carrier_cd")
    roles = {
        "origin": (
            "origin_airport_cd",
            {"airport_id": "origin_airport_id", "airport_nm": "origin_airport_nm", "airport_lat": "origin_lat", "airport_long": "origin_long"},
        ),
        "dest": ("dest_airport_cd", {"airport_id": "dest_airport_id", "airport_nm": "dest_airport_nm"}),
    }
    with_airports = role_join(with_carrier, airports, "airport_cd", roles, broadcast_dim=fits_broadcast(airports))
    w = weather.select(
        F.col("latitude").alias("__lat"),
        F.col("longitude").alias("__long"),
        F.col("month").alias("__month"),
        F.col("day").alias("__day"),
        F.col("hour").alias("__hour"),
        *WEATHER_READINGS,
    )
    cond = (
        (F.col("origin_lat") == F.col("__lat"))
        & (F.col("origin_long") == F.col("__long"))
        & (F.col("month") == F.col("__month"))
        & (F.col("day_of_month") == F.col("__day"))
        & (F.col("dep_hour") == F.col("__hour"))
    )
    joined = with_airports.join(w, cond, "left")
    renamed = joined.select(
        "origin_airport_cd",
        "origin_airport_id",
        "origin_airport_nm",
        "origin_lat",
        "origin_long",
        F.col("month").alias("flight_month"),
        F.col("day_of_month").alias("flight_day_of_month"),
        F.col("day_of_week").alias("flight_day_of_week"),
        F.col("dep_hour").alias("flight_dep_hour"),
        "carrier_cd",
        "carrier_indx",
        "carrier_nm",
        "dest_airport_cd",
        "dest_airport_id",
        "dest_airport_nm",
        "dep_delay_15",
        *WEATHER_READINGS,
    )
    return renamed


def delay_model_input(view: DataFrame) -> DataFrame:
    """Label and ten features as doubles; distinct rows without any null."""
    cols = [F.col("dep_delay_15").cast("double").alias("label")] + [F.col(c).cast("double").alias(c) for c in MODEL_FEATURES]
    return view.select(*cols).distinct().na.drop(how="any")


# ---------------------------------------------------------------- reports and profiles


def delay_split(flights: DataFrame) -> DataFrame:
    """Delayed and on-time flight counts; unlabelled flights are left out."""
    status = F.when(F.col("dep_delay_15") == 1, "delayed").when(F.col("dep_delay_15") == 0, "on_time")
    return (
        flights.where(F.col("dep_delay_15").isin(0, 1))
        .groupBy(status.alias("delay_status"))
        .agg(F.count(F.lit(1)).alias("flight_count"))
    )


def delays_by_calendar(flights: DataFrame) -> DataFrame:
    """Delayed flights per month, per month and weekday, and per month and day.

    One grouping-sets aggregation computes all three grains in a single pass.
    """
    delayed = flights.where(F.col("dep_delay_15") == 1)
    grains = [[F.col("month")], [F.col("month"), F.col("day_of_week")], [F.col("month"), F.col("day_of_month")]]
    grouped = delayed.groupingSets(grains, "month", "day_of_week", "day_of_month").agg(
        F.count(F.lit(1)).alias("delayed_count"),
        F.grouping("day_of_week").alias("__g_week"),
        F.grouping("day_of_month").alias("__g_day"),
    )
    grain = (
        F.when(F.col("__g_week") == 0, "month_weekday").when(F.col("__g_day") == 0, "month_day").otherwise("month")
    )
    return grouped.select(grain.alias("grain"), "month", "day_of_week", "day_of_month", "delayed_count")


def top_delayed_carriers(flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` carriers with the most delayed flights, ties by carrier code."""
    counts = flights.where(F.col("dep_delay_15") == 1).groupBy("carrier_cd").agg(F.count(F.lit(1)).alias("delayed_count"))
    return top_k(counts, [F.col("delayed_count").desc(), F.col("carrier_cd").asc()], k)


def weather_column_quality(weather: DataFrame) -> DataFrame:
    """Null, blank and non-numeric counts of the three weather readings."""
    return column_quality(weather, WEATHER_READINGS, READING_TYPE)


def invalid_weather_values(weather: DataFrame) -> DataFrame:
    """Distinct weather texts that do not convert to readings, with their frequency."""
    return invalid_values(weather, WEATHER_READINGS, READING_TYPE)


# ---------------------------------------------------------------- jobs


def weather_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_weather(source(spark, source_dir, "weather_readings"))


def flights_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_flights(source(spark, source_dir, "flights"))


def view_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return flight_weather_view(
        flights_of(spark, source_dir),
        weather_of(spark, source_dir),
        source(spark, source_dir, "airports"),
        carriers_of(source(spark, source_dir, "code_lists")),
    )


def _csv_job(build, name: str, schema_cols: list[str] | None = None):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        rows = build(spark, source_dir)
        path = f"{output_path(spark, source_dir, name)}/{uuid.uuid4().hex}"
        write_csv(rows, path)
        return read_stored_csv(spark, path, rows.schema)

    return job


clean_weather_job = _csv_job(weather_of, "weather_clean")
clean_weather_job.__name__ = "clean_weather_job"
clean_weather_job.__doc__ = "Cleanse weather readings and store them as headerless comma-separated files."
clean_flights_job = _csv_job(flights_of, "flights_clean")
clean_flights_job.__name__ = "clean_flights_job"
clean_flights_job.__doc__ = "Cleanse flights and store them as headerless comma-separated files."


def build_flight_weather_view_job(spark: SparkSession, source_dir: str, database: str = "flight_data") -> DataFrame:
    """Materialize the flight-weather view as headerless text and register it as a table."""
    view = view_of(spark, source_dir)
    path = f"{output_path(spark, source_dir, 'flight_weather_view')}/{uuid.uuid4().hex}"
    write_csv(view, path)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in view.schema)
    return read_table(spark, register_text_table(spark, database, "flight_weather", path, ddl))


def model_input_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return delay_model_input(view_of(spark, source_dir))


def build_delay_model_input_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model input rows, also exported as LIBSVM labelled vectors (features 1..10)."""
    base = f"{output_path(spark, source_dir, 'delay_model_input')}/{uuid.uuid4().hex}"
    rows = model_input_of(spark, source_dir)
    rows.write.parquet(f"{base}/rows")
    stored = spark.read.parquet(f"{base}/rows")
    write_libsvm(stored, "label", MODEL_FEATURES, f"{base}/libsvm")
    return stored


def delay_split_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return delay_split(source(spark, source_dir, "flights"))


def delays_by_calendar_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return delays_by_calendar(source(spark, source_dir, "flights"))


def top_delayed_carriers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_delayed_carriers(source(spark, source_dir, "flights"))


def weather_column_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather_column_quality(source(spark, source_dir, "weather_readings"))


def invalid_weather_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return invalid_weather_values(source(spark, source_dir, "weather_readings"))


def flight_duplicate_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_audit(source(spark, source_dir, "flights"))
