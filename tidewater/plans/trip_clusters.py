"""Natural clusters of trips by duration and distance."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.duration import LABEL, dataset_of

SCHEMA = "cluster int, center_distance double, center_minutes double, trip_count bigint"
POINT = ["trip_distance", LABEL]


def trip_clusters(trips: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Centre and size of ``k`` k-means clusters, numbered by rising duration, then distance.

    Both coordinates are divided by their standard deviation, so miles and minutes weigh the
    same. Equal trips are fitted as one weighted point, which keeps the fit small. Trips without
    a distance are left out; fewer than ``k`` distinct points give fewer clusters.
    """
    spark = trips.sparkSession
    usable = trips.select(*[F.col(c).cast("double").alias(c) for c in POINT]).where("trip_distance IS NOT NULL AND NOT isnan(trip_distance)")
    # 0 when all values are equal, null for a single trip.
    spread = usable.agg(*[F.stddev_samp(c).alias(c) for c in POINT]).first()
    unit = [spread[c] or 1.0 for c in POINT]
    points = usable.groupBy(*POINT).agg(F.count("*").cast("double").alias("trips"))
    scaled = points.select(*POINT, "trips", *[(F.col(c) / u).alias(f"scaled_{i}") for i, (c, u) in enumerate(zip(POINT, unit))])
    vectors = VectorAssembler(inputCols=["scaled_0", "scaled_1"], outputCol="point").transform(scaled).persist()
    try:
        distinct = vectors.limit(k).count()
        if not distinct:
            return spark.createDataFrame([], SCHEMA)
        if distinct == 1:
            found = vectors.withColumn("cluster", F.lit(0))
        else:
            fit = KMeans(k=distinct, featuresCol="point", predictionCol="cluster", weightCol="trips", seed=seed, tol=1e-7, maxIter=300)
            found = fit.fit(vectors).transform(vectors)
        means = [(F.sum(F.col(c) * F.col("trips")) / F.sum("trips")).alias(c) for c in POINT]
        centres = found.groupBy("cluster").agg(*means, F.sum("trips").cast("bigint").alias("trip_count")).collect()
    finally:
        vectors.unpersist()
    ordered = sorted(centres, key=lambda r: (r[LABEL], r["trip_distance"]))
    rows = [(i, r["trip_distance"], r[LABEL], r["trip_count"]) for i, r in enumerate(ordered)]
    return spark.createDataFrame(rows, SCHEMA)


def trip_clusters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four clusters of all recent trips by distance and duration."""
    return trip_clusters(dataset_of(spark, source_dir))
