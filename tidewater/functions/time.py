"""Calendar and clock columns built from built-in Spark expressions (all in UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.cast import col_of

TWELVE_HOUR_FORMAT = "MM/dd/yyyy hh:mm:ss a"


def parse_timestamp(text: Column | str, fmt: str = TWELVE_HOUR_FORMAT) -> Column:
    """Text to timestamp with a pattern; text that does not match gives null."""
    return F.try_to_timestamp(col_of(text), F.lit(fmt))


def time_parts(ts: Column | str, prefix: str, with_date: bool = True) -> list[Column]:
    """Year, month, day, hour, minute, second (and date) of a timestamp as ``<prefix>_<part>``."""
    c = col_of(ts)
    parts = [
        F.year(c).alias(f"{prefix}_year"),
        F.month(c).alias(f"{prefix}_month"),
        F.dayofmonth(c).alias(f"{prefix}_day"),
        F.hour(c).alias(f"{prefix}_hour"),
        F.minute(c).alias(f"{prefix}_minute"),
        F.second(c).alias(f"{prefix}_second"),
    ]
    if with_date:
        parts.append(F.to_date(c).alias(f"{prefix}_date"))
    return parts


def day_of_week(ts: Column | str) -> Column:
    """Day of week, 1 for Sunday through 7 for Saturday."""
    return F.dayofweek(col_of(ts))


def week_of_year(ts: Column | str) -> Column:
    """ISO week number."""
    return F.weekofyear(col_of(ts))


def day_name(ts: Column | str) -> Column:
    """English weekday name ('Sunday' .. 'Saturday')."""
    return F.date_format(col_of(ts), "EEEE")


def year_start(ts: Column | str) -> Column:
    """1 January of the timestamp's year."""
    return F.make_date(F.year(col_of(ts)), F.lit(1), F.lit(1))


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole epoch seconds between two timestamps."""
    return F.unix_timestamp(col_of(end)) - F.unix_timestamp(col_of(start))


def duration_minutes(start: Column | str, end: Column | str, scale: int = 2) -> Column:
    """Minutes between two timestamps from whole seconds, rounded half up."""
    return F.round(duration_seconds(start, end) / F.lit(60.0), scale)


def is_weekend(ts: Column | str) -> Column:
    """1 on Saturday or Sunday, else 0 (null for a null timestamp)."""
    return day_of_week(ts).isin(1, 7).cast("int")


def is_rush_hour(ts: Column | str) -> Column:
    """1 on weekdays in hours 7..10 or 16..19 inclusive, else 0."""
    c = col_of(ts)
    hour = F.hour(c)
    rush = (~day_of_week(c).isin(1, 7)) & (hour.between(7, 10) | hour.between(16, 19))
    return rush.cast("int")


def time_bucket(hour: Column | str, width: int = 4) -> Column:
    """Half-open hour bucket such as '04-TO-08'; a null hour stays null."""
    h = col_of(hour)
    lo = F.floor(h / width) * width
    return F.concat(
        F.lpad(lo.cast("string"), 2, "0"), F.lit("-TO-"), F.lpad((lo + width).cast("string"), 2, "0")
    )


def hhmm_ceil_hour(hhmm: Column | str) -> Column:
    """Hour of an HHMM clock reading, rounded up (2351 gives 24, 0 gives 0)."""
    return F.ceil(col_of(hhmm) / F.lit(100)).cast("int")


def hhmm_round_hour(hhmm: Column | str) -> Column:
    """Hour of an HHMM clock reading, rounded half up (1250 gives 13, 2355 gives 24)."""
    return F.floor((col_of(hhmm) + F.lit(50)) / F.lit(100)).cast("int")


def period_keys(text: Column | str) -> list[Column]:
    """Year, month, day, hour and minute cut by position from ISO-8601 text."""
    c = col_of(text)
    return [
        F.substring(c, 1, 4).alias("year"),
        F.substring(c, 6, 2).alias("month"),
        F.substring(c, 9, 2).alias("day"),
        F.substring(c, 12, 2).alias("hour"),
        F.substring(c, 15, 2).alias("minute"),
    ]
