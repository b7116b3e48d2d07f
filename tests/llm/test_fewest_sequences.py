"""Packing into as few sequences as possible: plans of random lengths, and round trips of texts."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewater.llm.fewest_sequences import pack_into_fewest
from tidewater.llm.sequence_plan import configurations, plan_sequences

TEXTS = [None, "", "one", "two words", "two words", "word " * 5000, "x y " * 300, "é\n\n <|endoftext|>", *(f"row {i} " * (i % 40) for i in range(200))]


@pytest.mark.parametrize("seed", range(40))
def test_plans_place_every_piece_once(seed):
    draw = random.Random(seed)
    capacity = draw.choice([1, 8, 100, 2048])
    lengths = [min(capacity, 1 + int(capacity * draw.random() ** draw.choice([1, 3]))) for _ in range(draw.choice([0, 1, 5, 2000]))]
    patterns = plan_sequences(dict(Counter(lengths)), capacity, groups=draw.choice([3, 400]))
    placed: Counter = Counter()
    for copies, inside in patterns:
        assert copies > 0 and sum(length * times for length, times in inside) <= capacity
        for length, times in inside:
            placed[length] += copies * times
    assert placed == Counter(lengths)


def test_configurations_find_the_perfect_mix():
    # 30 + 30 + 40 fills a sequence exactly; taking the longest first would not.
    chosen = configurations([40, 30], [1000, 2000], 100)
    assert [(n, held.tolist()) for n, held in chosen if n] == [(1000, [1, 2])]


def test_plans_come_close_to_the_least_possible():
    draw = random.Random(5)
    counts = Counter(min(2048, max(1, int(draw.lognormvariate(6, 1)))) for _ in range(20_000))
    least = -(-sum(length * n for length, n in counts.items()) // 2048)
    assert sum(copies for copies, _ in plan_sequences(dict(counts), 2048)) <= 1.005 * least


@pytest.mark.parametrize("most,name", [(2048, "byte_bpe_50k.json"), (16, "byte_bpe_50k.json"), (16, "word_bpe_49k.json")])
def test_pieces_rebuild_every_document(spark, most, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    rows = [(i, t, "x", -1) for i, t in enumerate(TEXTS)] + [(None, "no id", "y", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, piece string, length int").repartition(3)
    pieces = pack_into_fewest(docs, path, most).collect()
    for number, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((p for p in pieces if p.doc_id == number), key=lambda p: p.piece)
        lengths = [(len(ids) - 1) % most + 1] + [most] * ((len(ids) - 1) // most)
        assert [(p.piece, p.length) for p in own] == list(enumerate(lengths))
        for p in own:
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start : p.start + p.length], "<u4"))
        assert [p.start for p in own] == [sum(lengths[:k]) for k in range(len(lengths))]
    assert sum(p.doc_id is None for p in pieces) >= 1
    sequences: dict = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= most


def test_an_empty_table_has_no_pieces(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert pack_into_fewest(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0
