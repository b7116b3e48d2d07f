"""Packing of documents into as few training sequences as possible, cutting only overlong ones.

One pass over the texts notes every piece's length and number among the equally long pieces of
its task. Counts by length are all that the packing plan needs (``sequence_plan``); the plan then
says for the k-th piece of a length which sequence it goes to and where it lies in there. So the
packing is global, yet no task or driver ever holds more than counts.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.sequence_plan import GROUPS, Pattern, plan_sequences
from tidewater.llm.stored import stored
from tidewater.llm.subwords import ID_BLOCK_BYTES, PieceIds, blocks, loaded, read_vocabulary
from tidewater.llm.workers import map_batches
from tidewater.session import table_path

SEQUENCE_TOKENS = 2048
#: Id that ends every document.
END_ID = 0


def _number_equal(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Each piece's number among those of its length, counting on from ``seen``, which is updated."""
    order = np.argsort(lengths, kind="stable")
    ordered = lengths[order]
    first = np.searchsorted(ordered, ordered)
    number = np.empty(len(lengths), np.int64)
    number[order] = np.arange(len(lengths)) - first + seen[ordered]
    seen += np.bincount(lengths, minlength=len(seen))
    return number


def _pieces(docs: DataFrame, spec: str, most: int, end_id: int) -> DataFrame:
    """All pieces with their lengths, and their numbers among equally long ones of a task."""
    names = ["id", "piece", "start", "length", "ids_crc32", "part", "number"]

    def cut(batches):
        encoder = loaded(PieceIds, spec)
        part = TaskContext.get().partitionId()
        seen = np.zeros(most + 1, np.int64)
        for batch in batches:
            for first, rows in blocks(batch.column(1), ID_BLOCK_BYTES):
                texts = batch.slice(first, rows)
                ids, counts = encoder.encode(texts.column(1))
                ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
                counts = counts + 1
                pieces = -(-counts // most)
                doc = np.repeat(np.arange(rows), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                # The first piece takes what full pieces leave over.
                head = counts - (pieces - 1) * most
                start = np.where(piece > 0, head[doc] + (piece - 1) * most, 0)
                length = np.where(piece > 0, most, head[doc])
                at = (np.cumsum(counts) - counts)[doc] + start
                sums = [zlib.crc32(ids[a : a + n]) for a, n in zip(at.tolist(), length.tolist())]
                columns = [start, length, np.array(sums, np.int64), np.full(len(doc), part), _number_equal(length, seen)]
                yield pa.RecordBatch.from_arrays(
                    [texts.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), *(pa.array(c, pa.int64()) for c in columns)], names
                )

    id_type = docs.schema["id"].dataType.simpleString()
    return map_batches(docs, cut, f"id {id_type}, piece int, " + ", ".join(f"{n} bigint" for n in names[2:]))


def _places(patterns: list[Pattern]) -> np.ndarray:
    """Rows ``length, first number, pieces per sequence, first sequence, offset`` by length and number."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for copies, inside in patterns:
        offset = 0
        for length, times in inside:
            number = used.get(length, 0)
            rows.append((length, number, times, sequence, offset))
            used[length] = number + copies * times
            offset += length * times
        sequence += copies
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_into_fewest(
    docs: DataFrame,
    vocabulary: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    groups: int = GROUPS,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: its place in the document and in its sequence.

    ``vocabulary`` is the path of a BPE vocabulary as ``tokenizers`` JSON. Every document ends
    with ``end_id``; a null text is empty and still has that id. Only documents longer than a
    sequence are cut, into full pieces after a first one that may be shorter. Repeated rows are
    packed like any others, null ids are kept, and other columns are left out. An empty table
    gives no pieces. ``ids_crc32`` is the checksum of the ids as little-endian 32-bit numbers.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = stored(_pieces(texts, read_vocabulary(vocabulary), sequence_tokens, end_id))
    by_part = pieces.groupBy("part", "length").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_part.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = _places(plan_sequences(counts, sequence_tokens, groups))

    def place(batches):
        # Numbers of one length stay below 2 ** 48, so one sorted key finds a piece's row.
        keys = (places[:, 0] << 48) + places[:, 1]
        for batch in batches:
            length, number = (batch.column(i).to_numpy() for i in (3, 5))
            _, first, times, sequence, offset = places[np.searchsorted(keys, (length << 48) + number, "right") - 1].T
            own = number - first
            found = [pa.array(sequence + own // times), pa.array(offset + own % times * length)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *found], names)

    names = [id_col, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    numbered = pieces.join(offsets, ["part", "length"]).select(
        "id", "piece", "start", "length", "ids_crc32", (F.col("number") + F.col("before")).alias("number")
    )
    id_type = docs.schema[id_col].dataType.simpleString()
    return map_batches(numbered, place, f"`{id_col}` {id_type}, piece int, " + ", ".join(f"`{n}` bigint" for n in names[2:]))


def fewest_sequences_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into as few sequences of at most 2,048 tokens as possible."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    return pack_into_fewest(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
