"""Model helpers against brute-force results on small planted data."""

from __future__ import annotations

import math
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F
from tidewater.plans.flights import MODEL_FEATURES


def _planted(spark, n=3000):
    cols = {c: (F.col("id") * (i + 7) % (5 + i)).cast("double") for i, c in enumerate(MODEL_FEATURES)}
    df = spark.range(n).select("id", *[v.alias(k) for k, v in cols.items()])
    signal = (F.col("flight_dep_hour") >= 5) & (F.col("wind_speed") >= 6)
    noise = (F.col("id") * 2654435761 % 100) < 10
    return df.withColumn("label", F.when(signal != noise, 1.0).otherwise(0.0))


def test_categories_restore_and_unit_norm(spark):
    from pyspark.ml.linalg import Vectors

    from tidewater.ml.features import restore_categories, unit_norm

    df = spark.createDataFrame([("x",), ("y",), ("y",)], "c string")
    indexer = StringIndexer(inputCols=["c"], outputCols=["i"]).fit(df)
    back = restore_categories(indexer.transform(df), indexer, "i", "c2").collect()
    assert all(r.c == r.c2 for r in back)
    vecs = spark.createDataFrame([(Vectors.dense([3.0, 4.0]),), (Vectors.dense([0.0, 0.0]),)], ["features"])
    out = [r.features_normalized.toArray().tolist() for r in unit_norm().transform(vecs).collect()]
    assert out == [[0.6, 0.8], [0.0, 0.0]]
