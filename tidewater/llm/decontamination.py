"""Benchmark decontamination: find benchmark passages inside training documents.

The search is a Wu-Manber multi-pattern search over words. Each pattern is a window of
consecutive benchmark words. A shift table over blocks of two words tells how far the
search may jump without missing a pattern; where it may not jump, the block that ends there
selects a bucket of patterns, the block in front narrows the bucket, and a direct word by
word comparison confirms the occurrence. Most document words are never looked at.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.stored import stored
from tidewater.llm.workers import map_batches
from tidewater.session import table_path

WINDOW_WORDS = 13
#: Benchmark text searched in one pass; larger benchmarks are searched in several passes.
PASS_BYTES = 2 << 20
#: Share of a document's words inside benchmark passages from which it counts as contaminated.
MIN_SHARE = 0.05

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def words(text: str | None) -> list[str]:
    """Words of a text: runs of ASCII letters, digits and all characters beyond ASCII."""
    return _WORD.findall(text.translate(_LOWER)) if text else []


class PatternSearch:
    """Shift tables and buckets for patterns of one length."""

    def __init__(self, patterns: dict[tuple[str, ...], list[int]], length: int):
        self.length = length
        self.block = min(2, length)
        self.most = length - self.block + 1
        self.shift: dict = {}
        self.buckets: dict = {}
        for pattern, owners in patterns.items():
            for end in range(self.block, length + 1):
                key = self._key(pattern, end)
                self.shift[key] = min(self.shift.get(key, self.most), length - end)
            prefixes = self.buckets.setdefault(self._key(pattern, length), {})
            prefixes.setdefault(pattern[: self.block], []).append((pattern, owners))

    def _key(self, sequence, end: int):
        return (sequence[end - 2], sequence[end - 1]) if self.block == 2 else sequence[end - 1]

    def occurrences(self, text: list[str]):
        """``(start, owners)`` of every occurrence, in order."""
        end, size, most, shift, length = self.length, len(text), self.most, self.shift, self.length
        pairs = self.block == 2
        while end <= size:
            key = (text[end - 2], text[end - 1]) if pairs else text[end - 1]
            step = shift.get(key, most)
            if step:
                end += step
                continue
            start = end - length
            for pattern, owners in self.buckets[key].get(tuple(text[start : start + self.block]), ()):
                if tuple(text[start:end]) == pattern:
                    yield start, owners
            end += 1


def build_searches(items: list[str | None], window: int = WINDOW_WORDS) -> list[PatternSearch]:
    """One search per pattern length: ``window`` words, or fewer for shorter items."""
    by_length: dict[int, dict[tuple[str, ...], list[int]]] = {}
    for number, text in enumerate(items):
        item = words(text)
        if item:
            length = min(window, len(item))
            patterns = by_length.setdefault(length, {})
            for pattern in {tuple(item[i : i + length]) for i in range(len(item) - length + 1)}:
                patterns.setdefault(pattern, []).append(number)
    return [PatternSearch(patterns, length) for length, patterns in by_length.items()]


class Benchmark:
    """A block of benchmark items; its searches are built once per worker process."""

    def __init__(self, rows: list, window: int):
        self.names = [row[0] for row in rows]
        self.texts = [row[1] for row in rows]
        self.window = window

    @cached_property
    def searches(self) -> list[PatternSearch]:
        return build_searches(self.texts, self.window)


def find(text: list[str], searches: list[PatternSearch]) -> tuple[list[int], set[int]]:
    """Merged hit ranges as a flat list ``start, end, start, end, ...``, and the items found."""
    hits, found = [], set()
    for search in searches:
        for start, owners in search.occurrences(text):
            hits.append((start, start + search.length))
            found.update(owners)
    return merge_ranges(hits), found


def merge_ranges(ranges) -> list[int]:
    flat: list[int] = []
    for start, end in sorted(ranges):
        if flat and start <= flat[-1]:
            flat[-1] = max(flat[-1], end)
        else:
            flat += (start, end)
    return flat


def _passes(benchmark: DataFrame, id_col: str, text_col: str, pass_bytes: int) -> tuple[int, Iterator[list]]:
    """Number of parts, and the parts: lists of rows with about ``pass_bytes`` of text at most.

    Each part is collected when its turn comes.
    """
    size = benchmark.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = -(-size // pass_bytes) or 1
    rows = benchmark.select(F.col(id_col).cast("string"), F.col(text_col)).where(F.col(text_col).isNotNull())
    if parts == 1:
        return 1, iter([rows.collect()])
    part = F.pmod(F.xxhash64(text_col), F.lit(2 * parts))
    return 2 * parts, (rows.where(part == p).collect() for p in range(2 * parts))


def find_benchmark_words(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Per document: ``id, n_words, hits, items``.

    ``hits`` lists the merged word ranges covered by benchmark windows (start, end, start,
    ...), ``items`` the ids of the items they belong to, as text; items without an id are
    searched but not listed. Null and wordless texts have no words and no hits. Every row of
    ``docs`` gives one row. A benchmark larger than ``pass_bytes`` is searched part by part,
    and the finds of each row are united by a key of its own.
    """
    count, parts = _passes(benchmark, item_col, item_text_col, pass_bytes)
    narrow = docs.select(F.col(id_col).alias("key"), text_col)
    if count > 1:
        narrow = stored(docs.select(F.struct(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row")).alias("key"), text_col))
    schema = f"key {narrow.schema['key'].dataType.simpleString()}, n_words bigint, hits array<bigint>, items array<string>"

    def scan(part: list) -> DataFrame:
        shared = narrow.sparkSession.sparkContext.broadcast(Benchmark(part, window))

        def search(batches):
            names, searches = shared.value.names, shared.value.searches
            for batch in batches:
                counts, hits, found = [], [], []
                for text in batch.column(1):
                    text = words(text.as_py())
                    ranges, owners = find(text, searches)
                    counts.append(len(text))
                    hits.append(ranges)
                    found.append(sorted({names[o] for o in owners if names[o] is not None}))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array(counts, pa.int64()),
                        pa.array(hits, pa.list_(pa.int64())),
                        pa.array(found, pa.list_(pa.string())),
                    ],
                    ["key", "n_words", "hits", "items"],
                )

        return map_batches(narrow, search, schema)

    if count == 1:
        return scan(next(parts)).withColumnRenamed("key", id_col)
    finds = [stored(scan(part)) for part in parts]
    united = (
        reduce(DataFrame.unionAll, finds)
        .groupBy("key", "n_words")
        .agg(
            F.flatten(F.collect_list("hits")).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
    )

    def merge(batches):
        for batch in batches:
            hits = [merge_ranges(zip(h[::2], h[1::2])) for h in batch.column(2).to_pylist()]
            yield batch.set_column(2, "hits", pa.array(hits, pa.list_(pa.int64())))

    return map_batches(united, merge, schema).select(F.col("key.id").alias(id_col), "n_words", "hits", "items")


def hit_words(hits: str = "hits") -> Column:
    """Number of words inside the ranges of a ``hits`` column."""
    signed = F.transform(hits, lambda edge, i: F.when(i % 2 == 1, edge).otherwise(-edge))
    return F.aggregate(signed, F.lit(0).cast("bigint"), lambda total, edge: total + edge)


def is_contaminated(min_share: float = MIN_SHARE) -> Column:
    """Whether benchmark passages cover at least ``min_share`` of a document's words."""
    return (hit_words() > 0) & (hit_words() >= F.col("n_words") * F.lit(min_share))


def contamination_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark words and items found in every document, with a digest of the item ids."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    benchmark = spark.read.parquet(table_path(source_dir, "benchmark"))
    return find_benchmark_words(docs, benchmark).select(
        "doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
