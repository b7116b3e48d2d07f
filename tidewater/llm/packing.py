"""Packing of documents into training sequences of even attention cost.

The cost of a piece of ``n`` tokens is estimated as ``n + n * n / quadratic_unit``: the
linear part stands for the layers that work token by token, the quadratic part for
attention inside the piece. Documents are taken in descending cost, and each goes to the
cheapest sequence that still has room for it. A document that no sequence can hold whole is
cut over the roomiest ones, so every sequence fills up.

Every block of documents is packed by itself where it is read: nothing is shuffled, and no
task holds more than one block. Capacities are chosen so that they add up to the block's
tokens: full sequences, then ones whose length is a power of two, which need no padding.
"""

from __future__ import annotations

import heapq
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.subwords import ID_BLOCK_BYTES, PieceIds, blocks, loaded, read_vocabulary
from tidewater.llm.workers import map_batches
from tidewater.session import table_path

SEQUENCE_TOKENS = 1024
#: Piece length at which attention costs as much as the linear layers.
QUADRATIC_UNIT = 4096
#: Id that ends every document.
END_ID = 0


def capacities(tokens: int, longest: int) -> list[int]:
    """Sequence lengths that add up to ``tokens``: full ones, then falling powers of two."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(lengths: list[int], longest: int = SEQUENCE_TOKENS, unit: int = QUADRATIC_UNIT) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` for documents of these lengths."""
    room = capacities(sum(lengths), longest)
    size = list(room)
    cost = [0.0] * len(room)
    cheapest = [(0.0, -r, s) for s, r in enumerate(room)]
    heapq.heapify(cheapest)
    roomiest = [(-r, s) for s, r in enumerate(room)]
    heapq.heapify(roomiest)
    pieces = []

    def put(doc: int, start: int, length: int, seq: int) -> None:
        pieces.append((doc, start, length, seq, size[seq] - room[seq]))
        room[seq] -= length
        cost[seq] += length + length * length / unit
        if room[seq]:
            heapq.heappush(cheapest, (cost[seq], -room[seq], seq))
            heapq.heappush(roomiest, (-room[seq], seq))

    def top(heap: list, current) -> tuple | None:
        while heap and heap[0] != current(heap[0][-1]):
            heapq.heappop(heap)
        return heap[0] if heap else None

    for doc in sorted(range(len(lengths)), key=lambda d: -lengths[d]):
        start, left = 0, lengths[doc]
        while left:
            widest = -top(roomiest, lambda s: (-room[s], s))[0]
            if widest <= left:
                seq = heapq.heappop(roomiest)[1]
                put(doc, start, widest, seq)
                start, left = start + widest, left - widest
                continue
            aside = []
            while True:
                seq = top(cheapest, lambda s: (cost[s], -room[s], s))[2]
                entry = heapq.heappop(cheapest)
                if room[seq] >= left:
                    break
                aside.append(entry)
            put(doc, start, left, seq)
            left = 0
            for entry in aside:
                heapq.heappush(cheapest, entry)
    return pieces


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: where its tokens lie in the document and in its sequence.

    ``vocabulary`` is the path of a byte-level BPE vocabulary as ``tokenizers`` JSON. Every
    document ends with id 0; a null text is empty and still has that id. Repeated rows are
    packed like any others, null ids are kept, and other columns are left out.
    ``ids_crc32`` is the checksum of a piece's ids as little-endian unsigned 32-bit numbers.
    """
    spec = read_vocabulary(vocabulary)
    id_type = docs.schema[id_col].dataType.simpleString()
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def packed(batches):
        encoder = loaded(PieceIds, spec)
        next_sequence = TaskContext.get().partitionId() << 36
        for batch in batches:
            for first, rows in blocks(batch.column(1), ID_BLOCK_BYTES):
                part = batch.slice(first, rows)
                ids, counts = encoder.encode(part.column(1))
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, END_ID).astype("<u4")
                counts = counts + 1
                begins = np.cumsum(counts) - counts
                pieces = np.array(pack(counts.tolist(), sequence_tokens), dtype=np.int64).reshape(-1, 5)
                doc, start, length, seq, offset = pieces.T
                at = begins[doc] + start
                sums = [zlib.crc32(ids[a : a + n]) for a, n in zip(at.tolist(), length.tolist())]
                columns = [start, length, np.array(sums, dtype=np.int64), counts[doc], seq + next_sequence, offset]
                next_sequence += int(seq.max()) + 1
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(doc)), *(pa.array(c) for c in columns)], names
                )

    schema = f"`{id_col}` {id_type}, " + ", ".join(f"`{n}` bigint" for n in names[1:])
    return map_batches(docs.select(id_col, text_col), packed, schema)


def pack_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
