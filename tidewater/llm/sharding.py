"""Balanced shards: parts with equal row counts that keep linked documents together.

Documents with equal texts are linked; a shard is their label. Linked groups get their first
labels whole: large ones one by one, the many small ones laid end to end over the room that is
left, so that at most one group is cut at each border between two shards. The members of a cut
group then move to a shard that has room for all of them, first to the one that already holds
most, until nothing moves any more. Documents without links fill the remaining places, which
makes the row counts of any two shards differ by one at most.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.numbering import SLICE_ROWS, number_rows
from tidewater.llm.stored import stored
from tidewater.session import table_path

SHARDS = 40
#: Groups with more rows than this part of a shard are placed one by one; there are at most so many per shard.
LARGE_PART = 50
_GROUP = ["text_hash", "text_crc32", "size"]


def place_large(sizes: list[int], free: list[int]) -> list[dict[int, int]]:
    """Rows per shard for each group, largest groups first; takes the places from ``free``.

    A group goes to the tightest shard that holds all of it. One that fits nowhere fills the
    emptiest shards, so it is spread over as few as possible.
    """
    placed = []
    for left in sizes:
        places: dict[int, int] = {}
        while left:
            fitting = [s for s, n in enumerate(free) if n >= left]
            shard = min(fitting, key=lambda s: free[s]) if fitting else max(range(len(free)), key=lambda s: free[s])
            places[shard] = min(left, free[shard])
            free[shard] -= places[shard]
            left -= places[shard]
        placed.append(places)
    return placed


def unite(groups: list[dict[int, int]], free: list[int]) -> None:
    """Move the members of cut groups together, in place, until nothing moves any more.

    Places that a group leaves are free for the next one.
    """
    moved = True
    while moved:
        moved = False
        for places in groups:
            size = sum(places.values())
            roomy = [s for s in range(len(free)) if free[s] + places.get(s, 0) >= size]
            if len(places) > 1 and roomy:
                target = max(roomy, key=lambda s: (places.get(s, 0), free[s]))
                for shard, n in places.items():
                    free[shard] += n
                free[target] -= size
                places.clear()
                places[target] = size
                moved = True


def _lay_out(groups: DataFrame, free: list[int]) -> DataFrame:
    """``places`` (shard, n) of every group, laid end to end over the shards' shares of the rows."""
    count, size = groups.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    edges = [0, *(room * size // max(1, sum(free)) for room in accumulate(free))]
    cut = groups.withColumn("_slice", F.pmod(F.xxhash64(*_GROUP), F.lit(count // SLICE_ROWS + 1)))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cut.groupBy("_slice").agg(F.sum("n").alias("rows"))
    offsets = offsets.select(F.col("_slice").alias("_at"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    ahead = F.sum("n").over(Window.partitionBy("_slice").orderBy(*_GROUP).rowsBetween(Window.unboundedPreceding, 0))
    ranges = cut.withColumn("end", ahead).join(offsets, F.col("_slice") == F.col("_at")).withColumn("end", F.col("end") + F.col("offset"))
    shares = F.array(*[F.struct(F.lit(s).alias("shard"), F.lit(a).cast("bigint").alias("a"), F.lit(b).cast("bigint").alias("b")) for s, (a, b) in enumerate(zip(edges, edges[1:]))])
    places = F.transform(
        shares,
        lambda s: F.struct(s["shard"].alias("shard"), (F.least("end", s["b"]) - F.greatest(F.col("end") - F.col("n"), s["a"])).alias("n")),
    )
    return ranges.select(*_GROUP, F.filter(places, lambda p: p["n"] > 0).alias("places"))


def _settle(linked: DataFrame, capacity: list[int]) -> tuple[DataFrame, list[int]]:
    """``places`` of every linked group, and the places that they leave free in each shard."""
    free = list(capacity)
    is_large = F.col("n") > max(capacity) // LARGE_PART
    large = sorted(linked.where(is_large).collect(), key=lambda r: (-r["n"], *r))
    known = list(zip(large, place_large([r["n"] for r in large], free)))
    laid = stored(_lay_out(linked.where(~is_large), free))
    for row in laid.select(F.explode("places").alias("p")).groupBy("p.shard").agg(F.sum("p.n").alias("n")).collect():
        free[row["shard"]] -= row["n"]
    cut = sorted(laid.where(F.size("places") > 1).collect())
    known += [(row, {p["shard"]: p["n"] for p in row["places"]}) for row in cut]
    unite([places for _, places in known], free)
    rows = [(*[row[c] for c in _GROUP], sorted(places.items())) for row, places in known]
    return laid.where(F.size("places") == 1).unionAll(linked.sparkSession.createDataFrame(rows, laid.schema)), free


def assign_shards(
    docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, size, text_crc32, shard, slot`` for every row; slots count from 0 in each shard.

    ``size`` is the UTF-8 length plus 16. A null text counts as an empty one. Repeated rows
    take a place each; null ids are kept; other columns are left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id_col),
            (F.octet_length(text) + 16).cast("bigint").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        )
    )
    total = rows.count()
    capacity = [total // shards + (s < total % shards) for s in range(shards)]
    order = [id_col, "text_hash", "size"]
    linked = stored(rows.groupBy(*_GROUP).agg(F.count("*").alias("n")).where("n > 1"))
    settled, free = _settle(linked, capacity)
    rest = F.array(*[F.struct(F.lit(s).alias("shard"), F.lit(n).cast("bigint").alias("n")) for s, n in enumerate(free)])
    places = settled.select(*[F.col(c).alias(f"_{c}") for c in _GROUP], "places")
    grouped = rows.join(places, [rows[c] == places[f"_{c}"] for c in _GROUP], "left")
    pool = grouped.select(
        *rows.columns, "places", *[F.when(F.col("places").isNotNull(), F.col(c)).alias(f"_{c}") for c in _GROUP]
    )
    ranked = number_rows(stored(pool), [f"_{c}" for c in _GROUP], order, "rank", total)
    found = F.aggregate(
        F.coalesce("places", rest),
        F.struct(F.col("rank").cast("bigint").alias("left"), F.lit(-1).alias("shard")),
        lambda at, place: F.when(at["shard"] >= 0, at)
        .when(at["left"] < place["n"], F.struct(at["left"].alias("left"), place["shard"].alias("shard")))
        .otherwise(F.struct((at["left"] - place["n"]).alias("left"), at["shard"].alias("shard"))),
        lambda at: at["shard"],
    )
    located = stored(ranked.select(id_col, "size", "text_crc32", "text_hash", found.alias("shard")))
    return number_rows(located, ["shard"], order, "slot", total).drop("text_hash")


def shards_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards whose row counts differ by one at most."""
    placed = assign_shards(spark.read.parquet(table_path(source_dir, "documents")))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
