"""Taxi trip warehouse: raw monthly layouts -> canonical trips -> curated trips -> unified view.

Yellow and green cab trips land in monthly files whose layout changed over the
years. ``conform_*`` maps every layout to one canonical table per cab type,
``curate_*`` adds code and zone descriptions plus calendar parts, and
``unify`` stacks both types into the 51-column view all trip reports read.

The plan stays one lazy DataFrame from raw files to a report. Lookups are small
code lists and a zone table; they are broadcast after a size check, so the joins
add no shuffle. The only shuffles are the whole-row deduplications the view
requires and the final aggregations (which combine partially before shuffling).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.functions.time import time_parts
from tidewater.operators.conform import Layout, conform, file_period
from tidewater.operators.joins import era_join, era_keyed_dimension, fits_broadcast, lookup_join, role_join
from tidewater.operators.profile import duplicate_audit, summary_stats, value_counts
from tidewater.operators.aggregate import top_k
from tidewater.plans.common import output_path, source, store_partitioned
from tidewater.session import table_path
from tidewater.sources.files import path_bytes
from tidewater.sources.sinks import MIB

COORDINATES = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]

# Canonical yellow table: 24 columns in stored order.
YELLOW_CANONICAL = [
    ("taxi_type", "string"),
    ("vendor_id", "string"),
    ("pickup_datetime", "timestamp"),
    ("dropoff_datetime", "timestamp"),
    ("store_and_fwd_flag", "string"),
    ("rate_code_id", "int"),
    ("pickup_location_id", "int"),
    ("dropoff_location_id", "int"),
    ("pickup_longitude", "string"),
    ("pickup_latitude", "string"),
    ("dropoff_longitude", "string"),
    ("dropoff_latitude", "string"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("payment_type", "string"),
    ("trip_year", "string"),
    ("trip_month", "string"),
]

# Canonical green table: 26 columns; integer codes, plus ehail_fee and trip_type.
GREEN_CANONICAL = [
    ("taxi_type", "string"),
    ("vendor_id", "int"),
    ("pickup_datetime", "timestamp"),
    ("dropoff_datetime", "timestamp"),
    ("store_and_fwd_flag", "string"),
    ("rate_code_id", "int"),
    ("pickup_location_id", "int"),
    ("dropoff_location_id", "int"),
    ("pickup_longitude", "string"),
    ("pickup_latitude", "string"),
    ("dropoff_longitude", "string"),
    ("dropoff_latitude", "string"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("ehail_fee", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("payment_type", "int"),
    ("trip_type", "int"),
    ("trip_year", "string"),
    ("trip_month", "string"),
]

_NO_IDS = {"pickup_location_id": 0, "dropoff_location_id": 0}
_NO_COORDS = {c: "" for c in COORDINATES}

# Yellow layouts by first month: coordinates until 2016-06, zone ids from 2016-07,
# improvement surcharge from 2015-01.
YELLOW_LAYOUTS = [
    Layout("A", "0000-00", {**_NO_IDS, "improvement_surcharge": 0.0}),
    Layout("B", "2015-01", dict(_NO_IDS)),
    Layout("C", "2016-07", dict(_NO_COORDS)),
    Layout("D", "2017-01", dict(_NO_COORDS)),
]

# Green layouts by first month (green data starts 2013-08).
GREEN_LAYOUTS = [
    Layout("A", "0000-00", {**_NO_IDS, "improvement_surcharge": 0.0}),
    Layout("B", "2015-01", dict(_NO_IDS)),
    Layout("C", "2015-07", dict(_NO_IDS)),
    Layout("D", "2016-07", dict(_NO_COORDS)),
    Layout("E", "2017-01", dict(_NO_COORDS)),
]

LOOKUP_COLUMNS = [
    "vendor_abbreviation",
    "vendor_description",
    "month_name_short",
    "month_name_full",
    "payment_type_description",
    "rate_code_description",
    "pickup_borough",
    "pickup_zone",
    "pickup_service_zone",
    "dropoff_borough",
    "dropoff_zone",
    "dropoff_service_zone",
]


def _time_columns(with_date: bool) -> list[str]:
    names = []
    for end in ("pickup", "dropoff"):
        names += [f"{end}_{p}" for p in ("year", "month", "day", "hour", "minute", "second")]
        if with_date:
            names.append(f"{end}_date")
    return names


def _trip_keys(source_file: str = "source_file") -> dict:
    period = file_period(source_file)
    return {"trip_year": F.substring(period, 1, 4), "trip_month": F.substring(period, 6, 2)}


def conform_yellow(raw: DataFrame) -> DataFrame:
    """Raw yellow trips of any layout -> the 24-column canonical yellow table."""
    constants = {"taxi_type": F.lit("yellow"), **_trip_keys()}
    return conform(raw, file_period("source_file"), YELLOW_LAYOUTS, YELLOW_CANONICAL, constants)


def conform_green(raw: DataFrame) -> DataFrame:
    """Raw green trips of any layout -> the 26-column canonical green table."""
    constants = {"taxi_type": F.lit("green"), **_trip_keys()}
    return conform(raw, file_period("source_file"), GREEN_LAYOUTS, GREEN_CANONICAL, constants)


class Lookups:
    """The zone table and the code lists, with their broadcast decision made once."""

    def __init__(self, zones: DataFrame, codes: DataFrame, small: tuple[bool, bool] | None = None):
        self.zones = zones
        self.codes = codes
        self.small_zones, self.small_codes = small or (fits_broadcast(zones), fits_broadcast(codes))

    def without_copies(self) -> "Lookups":
        """The same lookups with exact repeated rows removed (a repeat adds no description)."""
        return Lookups(self.zones.distinct(), self.codes.distinct(), (self.small_zones, self.small_codes))

    def code_list(self, name: str) -> DataFrame:
        return self.codes.where(F.col("list_name") == name).select("code", "abbreviation", "description")

    def join_code(self, fact: DataFrame, list_name: str, fact_code: Column, values: dict) -> DataFrame:
        dim = self.code_list(list_name)
        side = dim.select(F.col("code").alias(f"__{list_name}_code"), *[F.col(s).alias(d) for s, d in values.items()])
        return lookup_join(fact, side, fact_code == F.col(f"__{list_name}_code"), broadcast_dim=self.small_codes).drop(
            f"__{list_name}_code"
        )

    def join_zones(self, fact: DataFrame) -> DataFrame:
        cols = {"borough": "borough", "zone": "zone", "service_zone": "service_zone"}
        roles = {
            end: (f"{end}_location_id", {s: f"{end}_{d}" for s, d in cols.items()}) for end in ("pickup", "dropoff")
        }
        return role_join(fact, self.zones, "location_id", roles, broadcast_dim=self.small_zones)


#: A month of trips is split over one more task for each so many bytes of stored input.
MONTH_PART_BYTES = 128 * MIB


def distinct_by_month(trips: DataFrame, parts: int) -> DataFrame:
    """Distinct trips, each month's in at most ``parts`` tasks, ready to be written by month.

    One shuffle serves both the comparison and the write. The part of a trip is a hash of all
    its values, so equal trips meet in one task.
    """
    tasks = max(int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions")), 16 * parts)
    dealt = trips.withColumn("__part", F.pmod(F.xxhash64(*trips.columns), F.lit(parts)))
    return dealt.repartition(tasks, "trip_year", "trip_month", "__part").distinct().drop("__part")


def curate_yellow(canonical: DataFrame, lookups: Lookups, distinct=DataFrame.distinct) -> DataFrame:
    """Canonical yellow trips with descriptions and calendar parts, one row per distinct result.

    Before 2015 vendor and payment are abbreviations; from 2015 they are numeric
    codes written as text. Both eras join the same code list through one
    equi-join on ``(era, key text)``.

    The rows are deduplicated once the vendor and payment codes are resolved,
    before the month, rate and zone lookups and the calendar parts are added: those
    keep every column they receive and add only values determined by it, so
    distinct inputs stay distinct and the result equals deduplicating the finished
    rows, while the shuffle carries about half as many columns. ``distinct`` does that step.
    """
    era = F.when(F.col("trip_year") < F.lit("2015"), F.lit("abbreviation")).otherwise(F.lit("code"))
    vendors = era_keyed_dimension(lookups.code_list("taxi_vendor"), "code", "abbreviation", ["abbreviation", "description"])
    payments = era_keyed_dimension(lookups.code_list("payment_type"), "code", "abbreviation", ["description"])
    out = era_join(
        canonical,
        vendors,
        "vendor_id",
        era,
        "__vendor_code",
        {"abbreviation": "vendor_abbreviation", "description": "vendor_description"},
        broadcast_dim=lookups.small_codes,
    )
    out = era_join(
        out,
        payments,
        "payment_type",
        era,
        "__payment_code",
        {"description": "payment_type_description"},
        broadcast_dim=lookups.small_codes,
    )
    from_code_era = era == F.lit("code")
    vendor = F.coalesce(F.col("__vendor_code"), F.when(from_code_era, F.col("vendor_id").try_cast("int")))
    payment = F.coalesce(F.col("__payment_code"), F.when(from_code_era, F.col("payment_type").try_cast("int")))
    coded = []
    for c, _ in YELLOW_CANONICAL:
        if c == "vendor_id":
            coded.append(vendor.cast("int").alias("vendor_id"))
        elif c == "payment_type":
            coded.append(payment.cast("int").alias("payment_type"))
        else:
            coded.append(F.col(c))
    coded += [F.col("vendor_abbreviation"), F.col("vendor_description"), F.col("payment_type_description")]
    unique = distinct(out.select(coded))

    lookups = lookups.without_copies()
    out = lookups.join_code(
        unique, "trip_month", F.col("trip_month").try_cast("int"), {"abbreviation": "month_name_short", "description": "month_name_full"}
    )
    out = lookups.join_code(out, "rate_code", F.col("rate_code_id"), {"description": "rate_code_description"})
    out = lookups.join_zones(out)
    select = [F.col(c) for c, _ in YELLOW_CANONICAL if c not in ("trip_year", "trip_month")]
    select += [F.col(c) for c in LOOKUP_COLUMNS]
    select += time_parts("pickup_datetime", "pickup") + time_parts("dropoff_datetime", "dropoff")
    select += [F.col("trip_year"), F.col("trip_month")]
    return out.select(select)


def curate_green(canonical: DataFrame, lookups: Lookups) -> DataFrame:
    """Canonical green trips with descriptions and calendar parts; repeats stay."""
    out = lookups.join_code(
        canonical, "taxi_vendor", F.col("vendor_id"), {"abbreviation": "vendor_abbreviation", "description": "vendor_description"}
    )
    out = lookups.join_code(out, "payment_type", F.col("payment_type"), {"description": "payment_type_description"})
    out = lookups.join_code(out, "rate_code", F.col("rate_code_id"), {"description": "rate_code_description"})
    out = lookups.join_code(out, "trip_type", F.col("trip_type"), {"description": "trip_type_description"})
    out = lookups.join_code(
        out, "trip_month", F.col("trip_month").try_cast("int"), {"abbreviation": "month_name_short", "description": "month_name_full"}
    )
    out = lookups.join_zones(out)
    base = [c for c, _ in GREEN_CANONICAL if c not in ("trip_year", "trip_month")]
    select = [F.col(c) for c in base] + [F.col(c) for c in LOOKUP_COLUMNS] + [F.col("trip_type_description")]
    select += time_parts("pickup_datetime", "pickup", with_date=False)
    select += time_parts("dropoff_datetime", "dropoff", with_date=False)
    select += [F.col("trip_year"), F.col("trip_month")]
    return out.select(select)


UNIFIED_COLUMNS = (
    [c for c, _ in GREEN_CANONICAL if c not in ("trip_year", "trip_month")]
    + LOOKUP_COLUMNS
    + ["trip_type_description"]
    + _time_columns(with_date=False)
    + ["trip_year", "trip_month"]
)


def unify(curated_yellow: DataFrame, curated_green: DataFrame, green_distinct: bool = False) -> DataFrame:
    """Union of distinct curated yellow and distinct curated green trips in the 51 view columns.

    Curated yellow rows are already distinct, and dropping the two date columns
    (functions of the timestamps) cannot create new duplicates, so only the green
    side is deduplicated here, unless ``green_distinct`` says it already is.
    """
    yellow = curated_yellow.select(
        *[
            (
                F.lit(0.0).alias(c)
                if c == "ehail_fee"
                else F.lit(0).alias(c)
                if c == "trip_type"
                else F.lit("").alias(c)
                if c == "trip_type_description"
                else F.col(c)
            )
            for c in UNIFIED_COLUMNS
        ]
    )
    green = curated_green.select(*UNIFIED_COLUMNS)
    return yellow.unionByName(green if green_distinct else green.distinct())


def lookups_of(spark: SparkSession, source_dir: str) -> Lookups:
    return Lookups(source(spark, source_dir, "taxi_zones"), source(spark, source_dir, "code_lists"))


def canonical_yellow(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform_yellow(source(spark, source_dir, "yellow_trips"))


def canonical_green(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform_green(source(spark, source_dir, "green_trips"))


def build_trips_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The unified trip view, as one lazy plan over the raw trip files and lookups.

    Green trips are deduplicated as canonical rows (26 columns) before curation:
    with repeated lookup rows removed, curation maps distinct rows to distinct rows,
    so this equals deduplicating the 51-column curated rows at half the shuffle width.
    Each month lies in few tasks, so the view can be written by month as it is.
    """
    lookups = lookups_of(spark, source_dir)
    parts = {c: 1 + path_bytes(spark, table_path(source_dir, f"{c}_trips")) // MONTH_PART_BYTES for c in ("yellow", "green")}
    yellow = curate_yellow(canonical_yellow(spark, source_dir), lookups, lambda t: distinct_by_month(t, parts["yellow"]))
    green = curate_green(distinct_by_month(canonical_green(spark, source_dir), parts["green"]), lookups.without_copies())
    view = unify(yellow, green, green_distinct=True)
    # Lookups too large to broadcast deal the trips out anew.
    return view if lookups.small_zones and lookups.small_codes else view.hint("rebalance", *VIEW_PARTITIONS)


VIEW_PARTITIONS = ["taxi_type", "trip_year", "trip_month"]
_STORED_VIEWS: dict[tuple[str, str], tuple[str, object]] = {}


def store_trips_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the unified view in full and store it partitioned by taxi type, year and month.

    Each rebuild goes to a new folder, so a plan still reading an older copy is never
    disturbed. The stored copy becomes the view every later report of this
    application reads: the whole-row deduplication runs once, and reports get
    partition pruning (trip year, taxi type) and column pruning from Parquet.
    """
    view = build_trips_view(spark, source_dir)
    path = f"{output_path(spark, source_dir, 'trips_unified')}/{uuid.uuid4().hex}"
    view.write.partitionBy(*VIEW_PARTITIONS).parquet(path)
    _STORED_VIEWS[(spark.sparkContext.applicationId, source_dir)] = (path, view.schema)
    return spark.read.schema(view.schema).parquet(path).select(*UNIFIED_COLUMNS)


def trips_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The unified view stored in this application, built and stored on first use."""
    stored = _STORED_VIEWS.get((spark.sparkContext.applicationId, source_dir))
    if stored is None:
        return store_trips_view(spark, source_dir)
    path, schema = stored
    return spark.read.schema(schema).parquet(path).select(*UNIFIED_COLUMNS)


def trips_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """The unified view for a single pass: the stored copy if there is one, else its lazy plan.

    A caller that needs few columns of few months then neither waits for the whole view to be
    written nor reads the other months' trips, as its filter reaches the raw trip files.
    """
    if (spark.sparkContext.applicationId, source_dir) in _STORED_VIEWS:
        return trips_view(spark, source_dir)
    return build_trips_view(spark, source_dir)


# ---------------------------------------------------------------- jobs that store tables


def load_yellow_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform raw yellow trips and store them partitioned by trip year and month."""
    path = output_path(spark, source_dir, "yellow_canonical")
    return store_partitioned(spark, canonical_yellow(spark, source_dir), path, ["trip_year", "trip_month"])


def load_green_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform raw green trips and store them partitioned by trip year and month."""
    path = output_path(spark, source_dir, "green_canonical")
    return store_partitioned(spark, canonical_green(spark, source_dir), path, ["trip_year", "trip_month"])


def curate_yellow_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curate canonical yellow trips and store them partitioned by trip year and month."""
    curated = curate_yellow(canonical_yellow(spark, source_dir), lookups_of(spark, source_dir))
    path = output_path(spark, source_dir, "yellow_curated")
    return store_partitioned(spark, curated, path, ["trip_year", "trip_month"])


def curate_green_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curate canonical green trips and store them partitioned by trip year and month."""
    curated = curate_green(canonical_green(spark, source_dir), lookups_of(spark, source_dir))
    path = output_path(spark, source_dir, "green_curated")
    return store_partitioned(spark, curated, path, ["trip_year", "trip_month"])


def unify_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the unified view in full, stored by taxi type, trip year and month."""
    return store_trips_view(spark, source_dir)


def trip_partition_counts(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Rows per taxi type, trip year and month of the canonical tables."""
    keys = ["taxi_type", "trip_year", "trip_month"]
    both = yellow.select(*keys).unionByName(green.select(*keys))
    return both.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))


def trip_partition_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_partition_counts(canonical_yellow(spark, source_dir), canonical_green(spark, source_dir))



# ---------------------------------------------------------------- reports over the unified view


def _count(name: str = "trip_count"):
    return F.count(F.lit(1)).alias(name)


def trips_by_type(trips: DataFrame) -> DataFrame:
    """Trips per taxi type."""
    return trips.groupBy("taxi_type").agg(_count())


def revenue_by_type(trips: DataFrame) -> DataFrame:
    """Sum of trip totals per taxi type (null totals ignored; refunds count as they are)."""
    return trips.groupBy("taxi_type").agg(F.sum("total_amount").alias("revenue"))


def revenue_share(trips: DataFrame) -> DataFrame:
    """Revenue per type and its share of all revenue (a window over the per-type rows only).

    The share is null when all revenue sums to zero.
    """
    per_type = revenue_by_type(trips)
    total = F.sum("revenue").over(Window.partitionBy())
    return per_type.select("taxi_type", "revenue", F.try_divide("revenue", total).alias("revenue_share"))


def yearly_trend(trips: DataFrame, lo: int = 2014, hi: int = 2016) -> DataFrame:
    """Trips per taxi type and year for years ``lo`` to ``hi`` inclusive."""
    year = F.col("trip_year").try_cast("int")
    return (
        trips.where(year.between(lo, hi))
        .groupBy("taxi_type", year.alias("trip_year"))
        .agg(_count())
    )


def monthly_trend(trips: DataFrame, year: int = 2016) -> DataFrame:
    """Trips per taxi type and month of one year (a partition filter on the stored view)."""
    return (
        trips.where(F.col("trip_year") == F.lit(str(year)))
        .groupBy("taxi_type", F.col("trip_month").try_cast("int").alias("trip_month"))
        .agg(_count())
    )


def avg_distance_by_type(trips: DataFrame) -> DataFrame:
    """Mean trip distance per taxi type, rounded half up to 2 decimals."""
    return trips.groupBy("taxi_type").agg(F.round(F.avg("trip_distance"), 2).alias("avg_trip_distance"))


def avg_amount_by_type(trips: DataFrame) -> DataFrame:
    """Mean trip total per taxi type, rounded half up to 2 decimals."""
    return trips.groupBy("taxi_type").agg(F.round(F.avg("total_amount"), 2).alias("avg_total_amount"))


def tipless_trips(trips: DataFrame) -> DataFrame:
    """Trips with a zero tip per taxi type (null tips do not count)."""
    return trips.where(F.col("tip_amount") == 0).groupBy("taxi_type").agg(_count())


def no_charge_trips(trips: DataFrame) -> DataFrame:
    """No-charge trips with a zero total per taxi type."""
    cond = (F.col("payment_type_description") == F.lit("No charge")) & (F.col("total_amount") == 0)
    return trips.where(cond).groupBy("taxi_type").agg(_count())


def trips_by_payment(trips: DataFrame) -> DataFrame:
    """Trips per payment description, trips without one forming their own group."""
    return trips.groupBy("payment_type_description").agg(_count())


def hourly_trend(trips: DataFrame, taxi_type: str = "yellow", year: int = 2016) -> DataFrame:
    """Trips of one taxi type and year per pickup hour (null hours as their own group)."""
    cond = (F.col("taxi_type") == F.lit(taxi_type)) & (F.col("trip_year") == F.lit(str(year)))
    return trips.where(cond).groupBy("pickup_hour").agg(_count())


def trips_by_hour(trips: DataFrame) -> DataFrame:
    """Mart table: trips per taxi type, year and pickup hour (null hours form a group)."""
    return trips.groupBy(
        "taxi_type", F.col("trip_year").try_cast("int").alias("trip_year"), "pickup_hour"
    ).agg(_count())


def trips_by_type_year(trips: DataFrame) -> DataFrame:
    """Trips per taxi type and year (year as an integer)."""
    return trips.groupBy("taxi_type", F.col("trip_year").try_cast("int").alias("trip_year")).agg(_count())


def top_routes(trips: DataFrame, year: int = 2016, k: int = 3, taxi_type: str = "yellow") -> DataFrame:
    """The ``k`` busiest (pickup zone, dropoff zone) pairs; ties by zone names ascending."""
    zones_known = (
        F.col("pickup_zone").isNotNull()
        & F.col("dropoff_zone").isNotNull()
        & (F.col("pickup_zone") != F.lit("NV"))
        & (F.col("dropoff_zone") != F.lit("NV"))
    )
    cond = (F.col("taxi_type") == F.lit(taxi_type)) & (F.col("trip_year") == F.lit(str(year))) & zones_known
    pairs = trips.where(cond).groupBy("pickup_zone", "dropoff_zone").agg(_count())
    order = [F.col("trip_count").desc(), F.col("pickup_zone").asc(), F.col("dropoff_zone").asc()]
    return top_k(pairs, order, k)


def location_coverage_by_month(trips: DataFrame) -> DataFrame:
    """Trips per taxi type, year and month, and how many carry a real pickup zone id."""
    located = F.sum(F.when(F.col("pickup_location_id") > 0, 1).otherwise(0)).cast("long")
    return trips.groupBy("taxi_type", "trip_year", "trip_month").agg(_count(), located.alias("located_count"))


SUMMARY_COLUMNS = ["trip_distance", "fare_amount", "tip_amount", "total_amount", "passenger_count"]


def trip_summary_stats(trips: DataFrame, cols=tuple(SUMMARY_COLUMNS)) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of the main numeric columns."""
    return summary_stats(trips, list(cols))


def _report_job(report):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return report(trips_view(spark, source_dir))

    job.__name__ = f"{report.__name__}_job"
    job.__doc__ = f"{report.__name__} over the unified trip view built from ``source_dir``."
    return job


trips_by_type_job = _report_job(trips_by_type)
revenue_by_type_job = _report_job(revenue_by_type)
revenue_share_job = _report_job(revenue_share)
yearly_trend_job = _report_job(yearly_trend)
monthly_trend_job = _report_job(monthly_trend)
avg_distance_by_type_job = _report_job(avg_distance_by_type)
avg_amount_by_type_job = _report_job(avg_amount_by_type)
tipless_trips_job = _report_job(tipless_trips)
no_charge_trips_job = _report_job(no_charge_trips)
trips_by_payment_job = _report_job(trips_by_payment)
hourly_trend_job = _report_job(hourly_trend)
top_routes_job = _report_job(top_routes)
location_coverage_by_month_job = _report_job(location_coverage_by_month)
trip_summary_stats_job = _report_job(trip_summary_stats)
trips_by_hour_job = _report_job(trips_by_hour)


# ---------------------------------------------------------------- raw-trip profiling


def payment_value_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw yellow payment texts (exact, null included) with their row counts."""
    return value_counts(source(spark, source_dir, "yellow_trips"), "payment_type")


def trip_duplicate_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_audit(source(spark, source_dir, "yellow_trips"))


def dedupe_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return source(spark, source_dir, "yellow_trips").distinct()
