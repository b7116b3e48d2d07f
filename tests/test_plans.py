"""Physical plans: built-in expressions only, hash joins instead of nested loops, and
filters and projections that reach the Parquet scan."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.plans import taxi
from tidewater.plans.common import source

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas")
LOOP_NODES = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_curation_uses_hash_joins_and_no_python(spark, small_dir):
    lookups = taxi.lookups_of(spark, small_dir)
    plan = plan_of(taxi.curate_yellow(taxi.canonical_yellow(spark, small_dir), lookups))
    assert "BroadcastHashJoin" in plan
    assert not any(node in plan for node in LOOP_NODES + PYTHON_NODES)


def test_trip_view_shuffles_each_trip_once(spark, small_dir):
    plan = plan_of(taxi.build_trips_view(spark, small_dir))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # One for the yellow trips and one for the green ones, both by month.
    assert sum("hashpartitioning(trip_year" in line for line in exchanges) == 2
    assert not any("trip_distance" in line for line in exchanges)


def test_distinct_trips_of_a_month_meet_in_one_task(spark):
    nan = float("nan")
    rows = [("2016", "07", v) for v in (0.0, -0.0, None, None, nan, nan, 1.5)] + [("2016", "08", 1.5), (None, None, 1.5)] * 2
    trips = spark.createDataFrame(rows, "trip_year string, trip_month string, fare double").repartition(3)
    for parts in (1, 5):
        out = taxi.distinct_by_month(trips, parts)
        assert sorted(str((*r[:2], r[2] and abs(r[2]))) for r in out.collect()) == sorted(
            str((*r[:2], r[2])) for r in [*rows[:1], *rows[2:3], *rows[4:5], *rows[6:9]]
        )


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    trips = source(spark, small_dir, "yellow_trips").where(F.col("trip_distance") > 5).select("payment_type")
    plan = plan_of(trips)
    assert "PushedFilters: [IsNotNull(trip_distance), GreaterThan(trip_distance,5.0)]" in plan
    assert "ReadSchema: struct<trip_distance:double,payment_type:string>" in plan


def test_reports_prune_partitions_of_the_stored_view(spark, small_dir):
    plan = plan_of(taxi.monthly_trend(taxi.trips_view(spark, small_dir)))
    assert "PartitionFilters: [isnotnull(trip_year" in plan and "= 2016" in plan
    assert "ReadSchema: struct<>" in plan


def test_top_routes_plans_one_top_k_over_two_pruned_columns(spark, small_dir):
    plan = plan_of(taxi.top_routes(taxi.trips_view(spark, small_dir)))
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<pickup_zone:string,dropoff_zone:string>" in plan
    assert "(taxi_type" in plan and "= yellow)" in plan


def test_lookups_above_the_bound_are_not_broadcast(spark):
    from tidewater.operators.joins import lookup_join

    fact = spark.range(100).withColumn("k", F.col("id") % 3)
    dim = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "code long, name string")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = plan_of(lookup_join(fact, dim, F.col("k") == F.col("code"), max_rows=10))
        large = plan_of(lookup_join(fact, dim, F.col("k") == F.col("code"), max_rows=2))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" in small
    assert "BroadcastHashJoin" not in large and "SortMergeJoin" in large
