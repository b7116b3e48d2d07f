"""Near-duplicate texts by an n-gram Jaccard join with vertical partitioning.

All word shingles are put in one global order: rare ones first, the frequent ones at the end.
How often they occur is taken from a table of fixed size that adds up hashed shingles over the
whole corpus; shingles that share a counter only come a little later. Two texts can only be
similar enough if they share a shingle among the first few of each, so only those are shuffled
to find candidates. The shingle hashes of candidates are then cut into fragments by ranges of the
hash; each fragment counts the overlap of a pair by itself, and the partial counts are summed
per pair.

Large groups of copies never produce all their pairs. Texts with equal shingle sets are one
node. In each bucket every text is first compared with one hub only, the most typical member.
Only texts that are still in different components after that are compared with each other, if
the places of their common shingle in the global order leave room for enough overlap. So every
link between components is found, while links inside one are not repeated. Before whole sets
are compared, small parity sketches rule out the pairs that differ too much.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.components import connected_components
from tidewater.llm.shingles import mix, shingle_sets
from tidewater.llm.stored import stored
from tidewater.llm.workers import map_batches
from tidewater.operators.joins import fits_broadcast
from tidewater.session import table_path

#: Ranges of the hash whose overlaps are counted by themselves.
FRAGMENTS = 8
#: Binary logarithm of the number of shingle counters. It shapes the order, never the result.
COUNTER_BITS = 22
#: Texts that one task looks through for a shingle's hub; the texts of larger buckets are dealt out.
HUB_TEXTS = 20_000
_BLOCK_SHINGLES = 2_000_000
_COUNTER_PARTS = 64


def _signature(grams: np.ndarray) -> int:
    """One signed 64-bit number that identifies a shingle set."""
    if not len(grams):
        return 0
    places = np.arange(1, len(grams) + 1, dtype=np.uint64)
    return int(mix(np.array([(mix(grams) * (places | np.uint64(1))).sum(dtype=np.uint64)])).view(np.int64)[0])


def _sketch(grams: np.ndarray) -> bytes:
    """Parities of the set's shingles, dealt by hash over at least twice as many bits."""
    bits = 64 << max(0, (2 * len(grams) - 1) // 64).bit_length()
    return np.packbits(np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1, bitorder="little").tobytes()


def _least_difference(a: bytes, b: bytes) -> int:
    """A lower bound of the shingles that only one of two sets has."""
    x, y = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    return int(np.bitwise_count(np.bitwise_xor.reduce(y.reshape(-1, len(x))) ^ x).sum())


def _profile(docs: DataFrame, words: int, id_type: str) -> DataFrame:
    """Set size, signature and sketch of every text, and rows with each task's shingle counters."""

    def profile(batches):
        seen: set[int] = set()
        block: list[np.ndarray] = []
        size = 0

        counters = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in batches:
            sizes, signatures, sketches = [], [], []
            for grams in shingle_sets(batch.column(1), words):
                sizes.append(len(grams))
                signatures.append(_signature(grams))
                sketches.append(_sketch(grams))
                if len(grams) and signatures[-1] not in seen:
                    seen.add(signatures[-1])
                    block.append(grams)
                    size += len(grams)
                    if size >= _BLOCK_SHINGLES:
                        counters += _counters(block)
                        block, size = [], 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(signatures, pa.int64()),
                    pa.array(sketches, pa.binary()),
                    pa.nulls(len(sizes), pa.int32()),
                ],
                names,
            )
        if seen:
            counters += _counters(block)
            for part, counts in enumerate(np.split(np.minimum(counters, 65535).astype("<u2"), _COUNTER_PARTS)):
                nothing = [pa.nulls(1, t) for t in (batch.schema.field(0).type, pa.int64(), pa.int64())]
                yield pa.RecordBatch.from_arrays([*nothing, pa.array([counts.tobytes()]), pa.array([part], pa.int32())], names)

    names = ["id", "n", "sig", "bits", "part"]
    return map_batches(docs, profile, f"id {id_type}, n bigint, sig bigint, bits binary, part int")


def _counters(sets: list[np.ndarray]) -> np.ndarray:
    """How many of the sets' shingles fall on each counter."""
    grams = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    return np.bincount((grams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=1 << COUNTER_BITS).astype(np.uint32)


def _shingle_counts(parts: DataFrame) -> np.ndarray:
    """The counters ``part, bits`` of all tasks added up, part by part on the executors."""

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), "<u2").astype(np.uint32)
        for part, counts in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([counts.tobytes()])], ["part", "bits"])

    total = np.zeros((_COUNTER_PARTS, (1 << COUNTER_BITS) // _COUNTER_PARTS), np.uint32)
    for row in map_batches(parts.repartition("part"), add, "part int, bits binary").collect():
        total[row.part] = np.frombuffer(row.bits, np.uint32)
    return total.ravel()


def _leading_shingles(docs: DataFrame, words: int, percent: int, counts: np.ndarray) -> DataFrame:
    """The first shingles of each set: as many as two similar sets must share one of."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)
    # A counter far above the mean holds a frequent shingle.
    mean = float(counts.mean())
    frequent = mean + 5 * mean**0.5 + 5

    def lead(batches):
        texts = shared.value
        seen: set[int] = set()
        for batch in batches:
            out: list[list[np.ndarray]] = [[] for _ in range(6)]
            for grams in shingle_sets(batch.column(1), words):
                signature = _signature(grams)
                if not len(grams) or signature in seen:
                    continue
                seen.add(signature)
                n = len(grams)
                count = n - (percent * n + 99) // 100 + 1
                weight = texts[grams >> np.uint64(64 - COUNTER_BITS)].astype(np.int64)
                first = np.argsort(weight, kind="stable")[:count]
                groups = weight[first] // HUB_TEXTS + 1
                salt = np.where(groups > 1, signature % groups, -1)
                typical = 1000 * np.count_nonzero(weight > frequent) // n
                for column, values in zip(out, (grams[first].view(np.int64), signature, n, salt, typical)):
                    column.append(np.broadcast_to(values, count))
                out[5].append(np.arange(count))
            columns = [np.concatenate(c) if c else np.empty(0, np.int64) for c in out]
            types = (pa.int64(), pa.int64(), *[pa.int32()] * 4)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c).cast(t) for c, t in zip(columns, types)], ["gram", "sig", "n", "salt", "typical", "place"]
            )

    return map_batches(docs, lead, "gram bigint, sig bigint, n int, salt int, typical int, place int")


def _with_partners(rows: DataFrame, percent: int) -> DataFrame:
    """The leading shingles, each once per set, without those whose bucket holds no possible partner.

    A set that shares its first shingle with another at ``place`` has only the shingles from there
    on in common with it, which bounds the size of a similar set. In order of size, one look at the
    sets before and at the next one tells whether any can be near enough. A bucket that is dealt
    out over several tasks stays whole, since partners may be elsewhere.
    """
    by_size = Window.partitionBy("gram", "salt").orderBy("n", "sig")
    before = by_size.rowsBetween(Window.unboundedPreceding, -1)
    largest = F.expr(f"(({100 + percent}L * (n - place)) div {percent}) - n")
    smaller = (F.max(largest).over(before) >= F.col("n")) & (F.min("n").over(before) <= largest)
    possible = (F.col("salt") >= 0) | smaller | (F.lead("n").over(by_size) <= largest)
    again = F.lag("sig").over(by_size) == F.col("sig")
    marked = rows.withColumn("possible", possible).withColumn("again", F.coalesce(again, F.lit(False)))
    return marked.where("possible AND NOT again").drop("possible", "again")


def _close_enough(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs that their sketches cannot rule out; no similar pair is ever lost."""
    a, b = (sketches.select(F.col("sig").alias(side), F.col("sketch").alias(f"sketch_{side}")) for side in "ab")
    both = pairs.join(a, "a").join(b, "b").select("a", "b", "na", "nb", "sketch_a", "sketch_b")

    def keep(batches):
        for batch in batches:
            near = []
            for na, nb, x, y in zip(*(batch.column(i).to_pylist() for i in range(2, 6))):
                needed = -(-percent * (na + nb) // (100 + percent))
                near.append(_least_difference(x, y) <= na + nb - 2 * needed)
            yield batch.select(["a", "b", "na", "nb"]).filter(pa.array(near, pa.bool_()))

    return map_batches(both, keep, "a bigint, b bigint, na int, nb int")


def _compare(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """``a, b, na, nb, common`` for the given pairs ``a, b, na, nb`` of shingle sets.

    Both texts of a pair send each fragment of their set to the pair's own group, so a text
    with very many partners is spread over as many groups. Each fragment counts its part of the
    overlap, and the parts are summed per pair.
    """
    pair = ("a", "b", "na", "nb")
    pairs = stored(pairs)
    sides = pairs.select(F.col("a").alias("sig"), *pair).unionAll(pairs.select(F.col("b").alias("sig"), *pair))
    wanted = stored(sides.join(nodes, "sig").withColumnRenamed("id", "_id"))
    if fits_broadcast(wanted):
        wanted = F.broadcast(wanted)
    texts = docs.join(wanted, F.col("id").eqNullSafe(F.col("_id"))).select("text", "sig", *pair)

    def cut(batches):
        last, cuts = None, []
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, whole.num_rows, 500)):
            rows, numbers, parts = [], [], []
            for row, signature in enumerate(batch.column(1).to_pylist()):
                text = batch.column(0)[row]
                if last != (signature, text):
                    last = (signature, text)
                    grams = next(shingle_sets([text], words))
                    edges = np.searchsorted(grams, np.arange(1, FRAGMENTS, dtype=np.uint64) * np.uint64((1 << 64) // FRAGMENTS))
                    own = _signature(grams) == signature
                    cuts = [(i, _pack(part)) for i, part in enumerate(np.split(grams, edges)) if own and len(part)]
                for number, part in cuts:
                    rows.append(row)
                    numbers.append(number)
                    parts.append(part)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).take(pa.array(rows, pa.int64())) for i in range(1, 6)), pa.array(numbers, pa.int32()), pa.array(parts, pa.binary())],
                ["sig", *pair, "fragment", "grams"],
            )

    def overlap(batches):
        for batch in batches:
            common = [len(np.intersect1d(_unpack(x), _unpack(y), True)) for x, y in batch.column(4).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(4)), pa.array(common, pa.int64())], [*pair, "common"])

    sizes = "a bigint, b bigint, na int, nb int"
    fragments = map_batches(texts, cut, f"sig bigint, {sizes}, fragment int, grams binary")
    met = fragments.groupBy(*pair, "fragment").agg(F.collect_set(F.struct("sig", "grams")).alias("sides")).where(F.size("sides") == 2)
    partial = map_batches(met.select(*pair, "sides.grams"), overlap, f"{sizes}, common bigint")
    return partial.groupBy(*pair).agg(F.sum("common").alias("common"))


def _pack(grams: np.ndarray) -> bytes:
    """Six bytes of each hash in a fragment; the fragment's number stands for the leading bits."""
    return ((grams << np.uint64(3)) >> np.uint64(16)).view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return wide.view(np.uint64).ravel()


def similar_text_components(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, n_shingles, component_id`` for every row of ``docs``.

    Two texts are linked when their sets of distinct ``words``-word shingles have a Jaccard
    similarity of ``percent`` hundredths or more. ``component_id`` is the smallest id that
    links lead to, the document's own included. A shorter text has its whole word sequence as
    its only shingle; a text without words is linked with nothing. Repeated rows are copies of
    each other. Null ids are never the smallest while another id exists.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    profiles = stored(_profile(docs, words, id_type))
    sets = profiles.where("n IS NOT NULL").select("id", "n", "sig")
    nodes = stored(sets.where("n > 0").groupBy("sig").agg(F.min("id").alias("id")))

    sketches = profiles.where("n > 0").groupBy("sig").agg(F.max("bits").alias("sketch"))

    bucket = Window.partitionBy("gram", "salt")
    counts = _shingle_counts(profiles.where("part IS NOT NULL").select("part", "bits"))
    rows = _with_partners(_leading_shingles(docs, words, percent, counts), percent)
    hub = F.max(F.struct("typical", "sig", "n", "place")).over(bucket)
    several = (F.min("sig").over(bucket) != F.max("sig").over(bucket)) | (F.col("salt") >= 0)
    buckets = stored(
        rows.withColumn("hub", hub).withColumn("several", several).where("several").select("gram", "sig", "n", "place", "salt", "hub")
    )
    top = buckets.where("salt >= 0").groupBy("gram").agg(F.max("hub").alias("top"))
    buckets = buckets.join(top, "gram", "left").select("gram", "sig", "n", "place", F.coalesce("top", "hub").alias("hub"))

    def plausible(n: Column, place: Column, m: Column, other: Column) -> Column:
        """Whether enough shingles are left after the first common one, at these places."""
        return (100 + percent) * F.least(n - place, m - other) >= percent * (n + m)

    may_link = plausible(F.col("n"), F.col("place"), F.col("hub.n"), F.col("hub.place"))
    first = buckets.where(may_link & (F.col("hub.sig") != F.col("sig")))
    first = first.select(F.col("hub.sig").alias("a"), F.col("sig").alias("b"), F.col("hub.n").alias("na"), F.col("n").alias("nb"))
    linked = 100 * F.col("common") >= percent * (F.col("na") + F.col("nb") - F.col("common"))
    roots = stored(connected_components(_compare(_close_enough(first.distinct(), sketches, percent), docs, nodes, words).where(linked).select("a", "b")))

    members = buckets.join(roots.withColumnRenamed("node", "sig"), "sig", "left").withColumn("root", F.coalesce("root", "sig"))
    earlier = F.lag("gram").over(Window.partitionBy("sig").orderBy("place"))
    members = members.withColumn("before", F.coalesce(earlier, "sig"))
    members = stored(members.select("gram", "sig", "n", "place", "before", "root", (F.col("hub.sig") == F.col("sig")).alias("is_hub")))
    main = members.groupBy("gram").agg(
        F.max_by("root", "is_hub").alias("main"), (F.min("root") != F.max("root")).alias("mixed")
    )
    mixed = members.join(main.where("mixed").select("gram", "main"), "gram")
    others = mixed.where("root <> main").select("gram", *[F.col(c).alias(f"o_{c}") for c in ("sig", "n", "place", "before", "root")])
    may_link = plausible(F.col("n"), F.col("place"), F.col("o_n"), F.col("o_place"))
    other = F.struct(F.col("o_sig").alias("sig"), F.col("o_n").alias("n"))
    # After an equal shingle this is not the pair's first common one; another bucket has that.
    is_first = F.col("before") != F.col("o_before")
    rest = (
        mixed.join(others, "gram")
        .where((F.col("root") != F.col("o_root")) & is_first & may_link)
        .select(F.greatest(F.struct("sig", "n"), other).alias("x"), F.least(F.struct("sig", "n"), other).alias("y"))
        .select(F.col("x.sig").alias("a"), F.col("y.sig").alias("b"), F.col("x.n").alias("na"), F.col("y.n").alias("nb"))
        .distinct()
    )
    more = _compare(_close_enough(rest, sketches, percent), docs, nodes, words).where(linked).select("a", "b")
    roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionAll(more))

    whole = nodes.join(roots.withColumnRenamed("node", "sig"), "sig", "left").withColumn("root", F.coalesce("root", "sig"))
    smallest = whole.groupBy("root").agg(F.min("id").alias("component_id"))
    named = stored(whole.join(smallest, "root").select(F.col("sig").alias("_sig"), "component_id"))
    joined = sets.join(named, (F.col("sig") == F.col("_sig")) & (F.col("n") > 0), "left")
    return joined.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )


def similar_texts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of all documents that share 85 % of their four-word shingles."""
    return similar_text_components(spark.read.parquet(table_path(source_dir, "documents")), words=4, percent=85)
