"""Connected components of a link table, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.stored import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the smallest node around each node: larger neighbours, or the others."""
    if larger:
        around = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        keep = F.col("b") > F.col("a")
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        keep = F.lit(True)
    least = around.groupBy(F.col("a").alias("_a")).agg(F.least(F.min("b"), F.first("a")).alias("m"))
    moved = around.join(least, F.col("a") == F.col("_a")).where(keep).select("m", F.col("b").alias("n"))
    if not larger:
        moved = moved.unionAll(least.select("m", F.col("_a").alias("n")))
    return moved.where("m <> n").select(F.col("n").alias("a"), F.col("m").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``; the root is the smallest node.

    Self-links, repeated and reversed links do no harm. No node's neighbours are ever
    gathered, so hubs with any number of links are fine. Nodes without a link are left out.
    """
    current = stored(links.where("a <> b").select("a", "b").distinct())
    state = None
    while True:
        current = stored(_star(_star(current, True), False))
        now = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    roots = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionAll(roots.select(F.col("root").alias("node"), "root").distinct())
