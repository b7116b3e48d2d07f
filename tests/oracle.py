"""Compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = [
    "yellow_trips",
    "green_trips",
    "taxi_zones",
    "code_lists",
    "incidents",
    "books",
    "book_changes",
    "trip_messages",
    "device_messages",
    "flights",
    "weather_readings",
    "airports",
]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, digits: int = 6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str, digits: int = 6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall())


def diff(spark_rows: Counter, sql_rows: Counter, limit: int = 5) -> str:
    extra = list((spark_rows - sql_rows).items())[:limit]
    missing = list((sql_rows - spark_rows).items())[:limit]
    return f"only in spark: {extra}\nonly in sql: {missing}"


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    a = rows_of_spark(df, digits)
    b = rows_of_sql(con, sql, digits)
    assert sum(a.values()) == sum(b.values()), f"row counts {sum(a.values())} vs {sum(b.values())}\n{diff(a, b)}"
    assert a == b, diff(a, b)
