"""General aggregates, top-k and recoding on small hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.functions.cast import map_values
from tidewater.operators.aggregate import global_stats, rank_rows, row_counts, top_k


def _prices(spark):
    return spark.createDataFrame(
        [("a", 3.0), ("b", None), ("c", 9.5), ("d", 9.5), ("e", -1.0)], "id string, price double"
    )


def test_counts_and_stats(spark):
    counts = row_counts(_prices(spark), F.col("price") > 0, "price").first()
    assert (counts.row_count, counts.matching_count, counts.non_null_count) == (5, 3, 4)
    stats = global_stats(_prices(spark), "price").first()
    assert (stats.min, stats.max, stats.sum) == (-1.0, 9.5, 21.0) and stats.avg == 21.0 / 4


def test_top_k_breaks_ties_by_the_given_order(spark):
    top = top_k(_prices(spark), [F.col("price").desc_nulls_last(), F.col("id")], 2).collect()
    assert [(r.rank, r.id) for r in top] == [(1, "c"), (2, "d")]
    ranked = rank_rows(_prices(spark), "price", 10, descending=False).collect()
    assert [r.position for r in ranked] == [0, 1, 2, 3] and ranked[0].id == "e"


def test_map_values_with_and_without_default(spark):
    df = spark.createDataFrame([("M",), ("T",), ("3",), (None,)], "v string")
    out = df.select(
        map_values("v", {"M": "0", "T": "0.05"}).alias("keep"),
        map_values("v", {"M": "0"}, default="other").alias("dflt"),
    ).collect()
    assert [r.keep for r in out] == ["0", "0.05", "3", None]
    assert [r.dflt for r in out] == ["0", "other", "other", "other"]
