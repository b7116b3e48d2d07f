"""Time series over device telemetry: moving averages kept up to date by a stream, and forecasts."""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.plans.common import output_path, store
from tidewater.plans.telemetry import MEASURES, parse_envelopes, readings, readings_of
from tidewater.session import kept_dir
from tidewater.streaming.sinks import BATCH, KeyedStore, await_done
from tidewater.streaming.sources import stream_table

AVERAGE_COLUMNS = ["sequence_number", "device_id", "telemetry_time", "reading_count", *[f"avg_{m}" for m in MEASURES]]
_SUM = "decimal(38,12)"


def timed_readings(reading_rows: DataFrame) -> DataFrame:
    """Readings with a valid time: sequence number, device, ``telemetry_time`` and the measures."""
    time = F.try_to_timestamp(F.col("telemetry_ts")).alias("telemetry_time")
    return reading_rows.select("sequence_number", "device_id", time, *MEASURES).where("telemetry_time IS NOT NULL")


def moving_averages(rows: DataFrame, hours: int = 24) -> DataFrame:
    """Means over the readings of each device in the ``hours`` up to each of its readings.

    Readings at the same time are in each other's windows; the one exactly ``hours`` earlier is
    not. Each mean is the difference of two running totals, so a window costs the same however
    many readings it holds. Totals are exact decimals: the order of arrival cannot alter them.
    ``new_count`` is the number of window rows with ``is_new``.
    """
    order = Window.partitionBy("device_id").orderBy(F.unix_micros("telemetry_time"))
    until = order.rangeBetween(Window.unboundedPreceding, 0)
    before = order.rangeBetween(Window.unboundedPreceding, -hours * 3_600_000_000)

    def within(total: Column) -> Column:
        return total.over(until) - F.coalesce(total.over(before), F.lit(0))

    def mean(name: str) -> Column:
        value = F.col(name).try_cast(_SUM)
        count = within(F.count(value))
        return F.when(count > 0, within(F.sum(value)).cast("double") / count).alias(f"avg_{name}")

    return rows.select(
        "sequence_number",
        "device_id",
        "telemetry_time",
        within(F.count("*")).alias("reading_count"),
        *[mean(m) for m in MEASURES],
        within(F.count(F.when(F.col("is_new"), 1))).alias("new_count"),
    )


def keep_moving_averages(spark: SparkSession, reading_stream: DataFrame, path: str, hours: int = 24) -> DataFrame:
    """Follow a stream of readings and keep each one's moving averages in a keyed table.

    A micro-batch reads back only the days around its own readings and rewrites only rows whose
    window has gained a reading, so late readings correct what was stored before. Both tables
    are logs of batch folders: a replayed batch writes its own folders again, and a restart goes
    on after the last completed batch.
    """
    kept = f"{path}/readings"
    averages = KeyedStore(f"{path}/averages", ["sequence_number"], [BATCH])
    rows = timed_readings(reading_stream)
    days = hours // 24 + (hours % 24 > 0)
    day = F.to_date("telemetry_time")

    def update(batch: DataFrame, batch_id: int) -> None:
        own = batch.withColumn("day", day).withColumn(BATCH, F.lit(batch_id).cast("long"))
        own.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH, "day").parquet(kept)
        known = batch.sparkSession.read.schema(own.schema).parquet(kept).where(F.col(BATCH) <= batch_id)
        mine = known.where(F.col(BATCH) == batch_id).select("device_id", "day").distinct()
        # Windows that hold a new reading end up to ``days`` later and begin ``days`` before that.
        around = mine.select("device_id", F.explode(F.expr(f"sequence(date_sub(day, {days}), date_add(day, {days}))")).alias("day")).distinct()
        scope = known.join(around, ["device_id", "day"]).withColumn("is_new", F.col(BATCH) == batch_id)
        changed = moving_averages(scope, hours).where("new_count > 0").drop("new_count")
        averages.write_batch(changed, batch_id)

    query = rows.writeStream.option("checkpointLocation", f"{path}/checkpoint").foreachBatch(update).trigger(availableNow=True).start()
    await_done(query)
    averages.schema = moving_averages(spark.createDataFrame([], rows.schema).withColumn("is_new", F.lit(True)), hours).drop("new_count").schema
    return averages.read(spark, AVERAGE_COLUMNS)


def sensor_moving_averages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moving averages over the last 24 hours, kept in one place so that a later run goes on from there."""
    stream = readings(parse_envelopes(stream_table(spark, source_dir, "device_messages")))
    return keep_moving_averages(spark, stream, kept_dir(spark, source_dir, "moving_averages"))


# ---------------------------------------------------------------- forecasts


def _median(rows: DataFrame, keys: list[str], value: Column, name: str) -> DataFrame:
    """Medians to a tenth of a degree; counting equal values first keeps busy devices small."""
    counts = rows.groupBy(*keys, F.round(value, 1).alias("value")).agg(F.count("*").alias("n"))
    return counts.groupBy(*keys).agg(F.percentile("value", 0.5, F.col("n")).alias(name))


def forecast_temperature(reading_rows: DataFrame, days: int = 3) -> DataFrame:
    """Forecast the last ``days`` of each device's temperature from the readings before them.

    The forecast is the device's own level plus a daily cycle that all devices share. Both are
    medians, so spikes do no harm, and both come from grouped aggregation over all devices at
    once. The cycle is drawn straight between the middles of the hours. Devices without earlier
    readings are left out.
    """
    rows = timed_readings(reading_rows).where("temperature IS NOT NULL").select("sequence_number", "device_id", "telemetry_time", "temperature")
    latest = rows.agg(F.max("telemetry_time")).first()[0]
    if latest is None:
        return rows.withColumn("forecast", F.lit(0.0))
    is_training = F.col("telemetry_time") <= F.lit(latest - timedelta(days=days))
    training = rows.where(is_training).withColumn("hour", F.hour("telemetry_time"))
    rough = _median(training, ["device_id"], F.col("temperature"), "rough")
    cycle = _median(training.join(rough, "device_id"), ["hour"], F.col("temperature") - F.col("rough"), "swing")
    swings = {r.hour: r.swing for r in cycle.collect()}
    hourly = F.array(*[F.lit(float(swings.get(h, 0.0))) for h in range(24)])

    # Half an hour back, the whole hour and the rest tell the two middles and the way between them.
    minute = (F.hour("telemetry_time") * 60 + F.minute("telemetry_time") + 1410) % 1440
    first, share = F.floor(minute / 60).cast("int"), minute % 60 / 60
    swing = F.get(hourly, first) * (1 - share) + F.get(hourly, (first + 1) % 24) * share
    level = _median(training, ["device_id"], F.col("temperature") - swing, "level")
    later = rows.where(~is_training).join(level, "device_id")
    return later.select("sequence_number", "device_id", "telemetry_time", "temperature", (F.col("level") + swing).alias("forecast"))


def forecast_device_temperature_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the forecasts of the last three days to a table and read it back."""
    path = f"{output_path(spark, source_dir, 'temperature_forecast')}/{uuid.uuid4().hex}"
    return store(spark, forecast_temperature(readings_of(spark, source_dir)), path)
