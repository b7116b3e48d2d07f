"""Monthly upkeep of the trip warehouse: text files become table partitions, and a month that
arrives, or arrives again, brings only its own partitions up to date.

Every stage is partitioned by the month in the file's name. No stage looks across months, so the
partitions of one month follow from that month's rows and the lookups alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.conform import Layout, period_layout
from tidewater.plans.taxi import (
    MONTH_PART_BYTES,
    UNIFIED_COLUMNS,
    VIEW_PARTITIONS,
    YELLOW_CANONICAL,
    YELLOW_LAYOUTS,
    Lookups,
    conform_green,
    conform_yellow,
    curate_green,
    curate_yellow,
    distinct_by_month,
    unify,
)
from tidewater.session import configure
from tidewater.sources.catalog import analyze_table, read_table, recover_partitions, register_partitioned_table
from tidewater.sources.files import file_layout
from tidewater.sources.sinks import write_partitioned
from tidewater.sources.text import read_exact_text

MONTH = ["trip_year", "trip_month"]

#: Columns of the landed yellow files in their order; a file lacks those that its layout lacks.
YELLOW_FILE_COLUMNS = {
    "vendor_id": "string",
    "pickup_datetime": "timestamp",
    "dropoff_datetime": "timestamp",
    "passenger_count": "int",
    "trip_distance": "double",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
    "dropoff_longitude": "double",
    "dropoff_latitude": "double",
    "rate_code_id": "int",
    "store_and_fwd_flag": "string",
    "pickup_location_id": "int",
    "dropoff_location_id": "int",
    "payment_type": "string",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
}
#: Trailing columns without meaning in the files of some layouts.
TRAILING = {"C": ["unused_1", "unused_2"]}


def file_columns(layout: Layout) -> dict[str, str]:
    """Names and types of a yellow layout's columns, trailing ones included."""
    own = {name: kind for name, kind in YELLOW_FILE_COLUMNS.items() if name not in layout.missing}
    return own | dict.fromkeys(TRAILING.get(layout.name, []), "string")


def read_yellow_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Monthly yellow files as raw trips; the year and month in a file's name tell its layout.

    There is one scan per layout, however many months there are.
    """
    by_layout: dict[str, list[str]] = {}
    for path in paths:
        by_layout.setdefault(period_layout(path.rsplit("/", 1)[-1], YELLOW_LAYOUTS).name, []).append(path)
    columns = {**YELLOW_FILE_COLUMNS, "source_file": "string"}
    rows = spark.createDataFrame([], ", ".join(f"{name} {kind}" for name, kind in columns.items()))
    for layout in YELLOW_LAYOUTS:
        if layout.name in by_layout:
            files = read_exact_text(spark, by_layout[layout.name], file_columns(layout))
            rows = rows.unionByName(files.drop(*TRAILING.get(layout.name, [])), allowMissingColumns=True)
    return rows


def load_yellow_files(spark: SparkSession, folder: str, table: str, path: str, months: Sequence[str] | None = None) -> DataFrame:
    """Load the monthly text files in ``folder`` into the partitioned table ``database.name``.

    ``months`` (like ``2016-07``) limits the load to these months' files. Loading a month again
    replaces its partition; the files of other months are left as they are. The table is
    registered on first use, and its statistics are recorded after each load.
    """
    configure(spark)
    found = [r.file_path for r in file_layout(spark, folder, glob="*.csv").select("file_path").collect()]
    chosen = [f for f in found if months is None or any(m in f.rsplit("/", 1)[-1] for m in months)]
    write_partitioned(conform_yellow(read_yellow_files(spark, chosen)), path, MONTH)
    if spark.catalog.tableExists(table):
        recover_partitions(spark, table)
    else:
        schema = ", ".join(f"{name} {kind}" for name, kind in YELLOW_CANONICAL)
        register_partitioned_table(spark, *table.split("."), path, schema=schema, partition_by=MONTH)
    analyze_table(spark, table)
    return read_table(spark, table)


class TripWarehouse:
    """Canonical, curated and unified trip tables in the folders below ``path``."""

    def __init__(self, spark: SparkSession, path: str, lookups: Lookups):
        self.spark = configure(spark)
        self.path = path
        self.lookups = lookups

    def load(self, taxi_type: str, raw: DataFrame) -> None:
        """Bring all three stages up to date for the months that ``raw`` holds.

        ``raw`` must hold these months' files whole. Their partitions are replaced, so a file
        that arrives again doubles nothing; all other partitions keep their files.
        """
        is_yellow = taxi_type == "yellow"
        canonical = (conform_yellow if is_yellow else conform_green)(raw)
        months = canonical.select(*MONTH).distinct().collect()
        if not months:
            return
        lookups = self.lookups if is_yellow else self.lookups.without_copies()
        canonical = self._replace(canonical, f"canonical_{taxi_type}", MONTH, months)
        parts = 1 + self._largest_month(f"canonical_{taxi_type}") // MONTH_PART_BYTES

        def distinct(trips: DataFrame) -> DataFrame:
            return distinct_by_month(trips, parts)

        # From here on each month's rows lie in few tasks, unless lookups too large to broadcast deal them out anew.
        dealt_anew = not (lookups.small_zones and lookups.small_codes)
        curated = curate_yellow(canonical, lookups, distinct) if is_yellow else curate_green(canonical, lookups)
        curated = self._replace(curated, f"curated_{taxi_type}", MONTH, months, rebalance=dealt_anew)
        none = curated.limit(0)
        unified = unify(curated, none.withColumns(_green_only(none))) if is_yellow else distinct(curated.select(*UNIFIED_COLUMNS))
        self._replace(unified, "unified", VIEW_PARTITIONS, months, rebalance=False)

    def _largest_month(self, name: str) -> int:
        """Stored bytes of the table's largest month."""
        folder = F.regexp_extract("file_path", "^(.*)/", 1)
        sizes = file_layout(self.spark, f"{self.path}/{name}").groupBy(folder).agg(F.sum("file_bytes").alias("size"))
        return sizes.agg(F.max("size")).first()[0] or 0

    def _replace(self, rows: DataFrame, name: str, partition_by: list[str], months: list, rebalance: bool = True) -> DataFrame:
        """Replace the partitions of ``rows`` and read the stored months back."""
        path = f"{self.path}/{name}"
        write_partitioned(rows, path, partition_by, rebalance=rebalance)
        stored = self.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
        return stored.where(F.concat("trip_year", F.lit("-"), "trip_month").isin([f"{m.trip_year}-{m.trip_month}" for m in months]))

    def unified(self) -> DataFrame:
        """The unified trips of all months."""
        stored = self.spark.read.option("basePath", f"{self.path}/unified").parquet(f"{self.path}/unified")
        types = {"trip_year": F.col("trip_year").cast("string"), "trip_month": F.lpad(F.col("trip_month").cast("string"), 2, "0")}
        return stored.withColumns(types).select(*UNIFIED_COLUMNS)

    def files(self) -> DataFrame:
        """Files of the unified table with their partition: ``file_path, taxi_type, trip_year, trip_month``."""
        path = F.col("file_path")
        parts = [F.regexp_extract(path, f"{name}=([^/]*)", 1).alias(name) for name in VIEW_PARTITIONS]
        return file_layout(self.spark, f"{self.path}/unified").select("file_path", *parts)


def _green_only(rows: DataFrame) -> dict:
    """Typed stand-ins for the columns that only green trips have."""
    kinds = {"ehail_fee": "double", "trip_type": "int", "trip_type_description": "string"}
    return {name: F.lit(None).cast(kind) for name, kind in kinds.items() if name not in rows.columns}


def partition_counts(unified: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Trips per partition, and whether its files differ between two listings of the table."""
    changed = after.join(before.select("file_path"), "file_path", "left_anti").select(*VIEW_PARTITIONS).distinct()
    counts = unified.groupBy(*VIEW_PARTITIONS).agg(F.count("*").alias("trip_count"))
    marked = counts.join(changed.withColumn("is_new", F.lit(True)), VIEW_PARTITIONS, "left")
    return marked.select(*VIEW_PARTITIONS, "trip_count", F.coalesce("is_new", F.lit(False)).alias("refreshed"))
