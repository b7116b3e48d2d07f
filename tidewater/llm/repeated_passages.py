"""Removal of long passages that occur more than once in a corpus, by suffix arrays.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts somewhere else. To
bring equal strings together without sorting the whole corpus, every string is filed under
the smallest hash among the short pieces inside it: equal strings share it, and neighbouring
strings mostly do, so a text falls into a few runs of string starts. Runs whose hash occurs
nowhere else are done. The others are shuffled by hash, and each task sorts the suffixes of
its runs in two stages and compares the common prefixes of neighbours.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shingles import mix
from tidewater.llm.stored import stored
from tidewater.llm.suffixes import share_prefix, suffix_order
from tidewater.llm.workers import map_batches
from tidewater.session import table_path

LENGTH = 400
#: Bytes of the pieces whose smallest hash files a string.
PIECE = 48
#: Text whose suffixes are sorted together; a single hash's runs are never divided.
SORT_BYTES = 2 << 20
#: Runs of a hash that occurs more often are compared string by string, spread over all tasks.
CROWDED = 5_000
_END = b"\xff"
_FACTORS = mix(np.arange(1, PIECE // 8 + 1, dtype=np.uint64)) | np.uint64(1)


def runs(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each run of strings of ``length`` bytes: smallest piece hash, first start, last start + 1,
    and whether a piece with that hash recurs inside ``data``, which must have ``length`` bytes."""
    starts = len(data) - length + 1
    words = np.ndarray((len(data) - 7,), "<u8", buffer=data, strides=(1,))
    count = len(data) - PIECE + 1
    hashes = np.zeros(count, np.uint64)
    for i, factor in enumerate(_FACTORS):
        hashes = (hashes ^ (hashes >> np.uint64(29))) + words[8 * i : 8 * i + count] * factor
    hashes = mix(hashes)
    width = length - PIECE + 1
    padded = np.full(-(-count // width) * width, ~np.uint64(0))
    padded[:count] = hashes
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(behind[:starts], ahead[width - 1 : width - 1 + starts])
    edges = np.flatnonzero(np.diff(least)) + 1
    first = np.concatenate([[0], edges])
    least = least[first]
    small, times = np.unique(hashes[hashes <= least.max()], return_counts=True)
    return least, first, np.concatenate([edges, [starts]]), times[np.searchsorted(small, least)] > 1


def repeated_starts(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, the starts of its strings of ``length`` bytes that occur again in any piece."""
    data = _END.join(pieces) + _END * 8
    begins = np.cumsum([0] + [len(p) + 1 for p in pieces])
    wanted = np.zeros(len(data), bool)
    for begin, piece in zip(begins.tolist(), pieces):
        wanted[begin : begin + len(piece) - length + 1] = True
    order = suffix_order(data, length)
    order = order[wanted[order]]
    alike = share_prefix(data, order[:-1], order[1:], length)
    again = np.zeros(len(data), bool)
    again[order[:-1][alike]] = True
    again[order[1:][alike]] = True
    return [np.flatnonzero(again[b : b + len(p)]) for b, p in zip(begins.tolist(), pieces)]


def _ranges(starts: np.ndarray, length: int) -> list[int]:
    """Byte ranges covered by strings at sorted ``starts``, as a flat list start, end, ..."""
    if not len(starts):
        return []
    cuts = np.flatnonzero(np.diff(starts) > length)
    return np.column_stack([starts[np.r_[0, cuts + 1]], starts[np.r_[cuts, len(starts) - 1]] + length]).ravel().tolist()


def _shared_runs(texts: DataFrame, length: int) -> DataFrame:
    """``key, runs`` for each distinct text with runs whose hash also occurs elsewhere."""

    def file(batches):
        seen = set()
        for batch in batches:
            keys, rows = [], ([], [], [], [])
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = text.as_py().encode()
                if (key, len(data)) in seen:
                    continue
                seen.add((key, len(data)))
                found = runs(data, length)
                keys.append(np.full(len(found[0]), key, np.int64))
                for column, values in zip(rows, found):
                    column.append(values)
            if keys:
                least, first, last, recurs = map(np.concatenate, rows)
                columns = [least.view(np.int64), np.concatenate(keys), first.astype(np.int32), last.astype(np.int32), recurs]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["least", "key", "first", "last", "recurs"])

    filed = stored(map_batches(texts, file, "least bigint, key bigint, first int, last int, recurs boolean"))
    place = F.struct("key", "first")
    common = filed.groupBy("least").agg(F.min(place).alias("lo"), F.max(place).alias("hi"), F.count("*").alias("times"), F.max("recurs").alias("recurs"))
    common = common.where("lo <> hi OR recurs").select("least", "times")
    return filed.join(common, "least").groupBy("key").agg(F.collect_set(F.struct("first", "last", "least", "times")).alias("runs"))


def _compare_runs(texts: DataFrame, length: int) -> DataFrame:
    """``key, ranges`` from suffix arrays over all runs that share a hash."""

    def cut(batches):
        for batch in batches:
            for key, text, found in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                data = text.as_py().encode()
                found = [r for r in found if r["times"] <= CROWDED]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([r["least"] for r in found], pa.int64()),
                        pa.array([key] * len(found), pa.int64()),
                        pa.array([r["first"] for r in found], pa.int32()),
                        pa.array([data[r["first"] : r["last"] + length - 1] for r in found], pa.binary()),
                    ],
                    ["least", "key", "first", "piece"],
                )

    def compare(batches):
        def finish(rows):
            found = [
                (key, _ranges(starts + first, length))
                for (_, key, first, _), starts in zip(rows, repeated_starts([r[3] for r in rows], length))
                if len(starts)
            ]
            return pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in found], pa.int64()), pa.array([r for _, r in found], pa.list_(pa.int64()))], ["key", "ranges"]
            )

        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if size >= SORT_BYTES and row[0] != rows[-1][0]:
                    yield finish(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield finish(rows)

    pieces = map_batches(texts, cut, "least bigint, key bigint, first int, piece binary")
    together = pieces.repartition("least").sortWithinPartitions("least")
    return map_batches(together, compare, "key bigint, ranges array<bigint>")


def _count_strings(texts: DataFrame, length: int) -> DataFrame:
    """``key, ranges`` for runs of crowded hashes: equal strings are counted by their digest."""

    def spell(batches):
        for batch in batches:
            for key, text, found in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                data = text.as_py().encode()
                starts = [i for r in found if r["times"] > CROWDED for i in range(r["first"], r["last"])]
                digests = [hashlib.blake2b(data[i : i + length], digest_size=16).digest() for i in starts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key] * len(starts), pa.int64()), pa.array(starts, pa.int64()), pa.array(digests, pa.binary())],
                    ["key", "start", "digest"],
                )

    crowded = texts.where(F.exists("runs", lambda r: r["times"] > CROWDED))
    strings = map_batches(crowded, spell, "key bigint, start bigint, digest binary")
    place = F.struct("key", "start")
    again = strings.groupBy("digest").agg(F.min(place).alias("lo"), F.max(place).alias("hi")).where("lo <> hi").select("digest")
    return strings.join(again, "digest").select("key", F.array("start", F.col("start") + length).alias("ranges"))


def remove_repeated_passages(
    docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, n_bytes, n_removed, n_spans, kept_sha256`` for every row of ``docs``.

    Texts are UTF-8 bytes; strings never cross documents, but may overlap and may recur inside
    one document. All copies of a string go. Null texts are empty. A text that occurs in several
    rows goes whole if it has ``length`` bytes (a multiple of 8, at least 56). Null ids are kept.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text, F.octet_length(text)).alias("key"))
    profiles = stored(rows.select("id", "key", F.octet_length("text").cast("bigint").alias("n_bytes"), F.sha2("text", 256).alias("sha")))
    distinct = profiles.groupBy("key", "n_bytes").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = stored(distinct.where(F.col("n_bytes") >= length))

    shared = _shared_runs(rows.where(F.octet_length("text") >= length).select("key", "text"), length)
    chosen = stored(shared.join(distinct.select("key", F.col("id").alias("_id")), "key").withColumnRenamed("key", "_key"))
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key"))
    texts = stored(rows.join(chosen, same).select("key", "text", "runs"))

    found = _compare_runs(texts, length)
    if not texts.where(F.exists("runs", lambda r: r["times"] > CROWDED)).isEmpty():
        found = found.unionAll(_count_strings(texts, length))
    ranges = found.groupBy("key").agg(F.flatten(F.collect_list("ranges")).alias("ranges"))

    def strip(batches):
        for batch in batches:
            removed, spans, digests = [], [], []
            for text, flat in zip(batch.column(1), batch.column(2).to_pylist()):
                data, kept, at, gone, count = text.as_py().encode(), hashlib.sha256(), 0, 0, 0
                for start, end in sorted(zip(flat[::2], flat[1::2])):
                    if start > at or not count:
                        kept.update(data[at:start])
                        count += 1
                        at = start
                    gone += max(0, end - at)
                    at = max(at, end)
                kept.update(data[at:])
                removed.append(gone)
                spans.append(count)
                digests.append(kept.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digests)],
                ["key", "n_removed", "n_spans", "kept"],
            )

    partly = texts.select("key", "text").join(ranges, "key").select("key", "text", "ranges")
    partly = map_batches(partly, strip, "key bigint, n_removed bigint, n_spans bigint, kept string")
    single = distinct.where("copies = 1").select("key")
    whole = distinct.where("copies > 1").select(
        "key", F.col("n_bytes").alias("n_removed"), F.lit(1).cast("bigint").alias("n_spans"), F.sha2(F.lit(""), 256).alias("kept")
    )
    changed = stored(partly.join(single, "key", "left_semi").unionAll(whole).withColumnRenamed("key", "_key"))
    joined = profiles.join(changed, (F.col("key") == F.col("_key")) & (F.col("n_bytes") >= length), "left")
    return joined.select(
        F.col("id").alias(id_col),
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept", "sha").alias("kept_sha256"),
    )


def repeated_passages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What removing passages of 400 bytes that recur in the corpus leaves of every document."""
    return remove_repeated_passages(spark.read.parquet(table_path(source_dir, "documents")))
