"""Operators that compare documents with each other, against brute force on small corpora."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tidewater.llm import licenses, ngram_join, repeated_passages, sharding
from tidewater.llm.components import connected_components
from tidewater.llm.suffixes import suffix_order

SCHEMA = "doc_id bigint, text string, size string, rank int"


@pytest.fixture(scope="module")
def texts() -> list:
    """Invented word salad with exact copies, near copies, shared passages and odd rows."""
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(400)]
    base = [draw.choices(words, k=120) for _ in range(12)]
    out = [" ".join(b) for b in base] + [" ".join(base[0])] * 5
    for k in range(30):
        near = list(base[1])
        for _ in range(1 + k % 5):
            near[draw.randrange(120)] = draw.choice(words)
        out.append(" ".join(near))
    out += [" ".join(draw.choices(words, k=60) + base[2][:90]), " ".join(base[3][:80]) + "\n" + " ".join(base[3][:80])]
    return out + [None, "", " \n", "two words", "Two  WORDS", "ab" * 600, "a" * 900]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)


def _roots(links, nodes):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80), (1, 60)])
def test_similar_texts_equal_all_pairs(docs, texts, words, percent):
    sets = []
    for text in texts:
        parts = (text or "").lower().split()
        sets.append({tuple(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))} if parts else set())
    nodes = range(len(texts))
    links = [(a, b) for a in nodes for b in nodes if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root = _roots(links, nodes)
    rows = ngram_join.similar_text_components(docs, words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), root[i]) for i in nodes}


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(50, 51), (51, 50), (60, 60)]
    rows = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.root for r in rows} == {i: 0 for i in range(41)} | {50: 50, 51: 50}


def test_suffix_order_is_lexicographic():
    draw = random.Random(3)
    for _ in range(200):
        data = bytes(draw.choices(b"ab\xffc"[: draw.randint(1, 4)], k=draw.randint(1, 50)))
        assert suffix_order(data, 64).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


@pytest.mark.parametrize("crowded", [5000, 1])
def test_repeated_passages_equal_a_string_count(docs, texts, crowded, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    for row in repeated_passages.remove_repeated_passages(docs).collect():
        own = data[row.doc_id]
        gone = {k for i in range(len(own) - 399) if seen[own[i : i + 400]] > 1 for k in range(i, i + 400)}
        assert (row.n_bytes, row.n_removed) == (len(own), len(gone)), row.doc_id
        assert row.n_spans == sum(k - 1 not in gone for k in gone)


def test_shards_are_even_and_keep_copies_together(docs, texts):
    rows = sharding.assign_shards(docs, shards=4).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all({r.slot for r in rows if r.shard == s} == set(range(n)) for s, n in sizes.items())
    copies = [i for i, t in enumerate(texts) if t == texts[0]]
    assert len({r.shard for r in rows if r.doc_id in copies}) == 1


def _shards_by_text(spark, texts: list[str], shards: int) -> dict[str, Counter]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    held: dict[str, Counter] = {}
    sizes = Counter()
    for row in sharding.assign_shards(docs, shards=shards).collect():
        held.setdefault(texts[row.doc_id], Counter())[row.shard] += 1
        sizes[row.shard] += 1
    assert sum(sizes.values()) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    return held


def test_a_third_of_all_rows_fills_as_few_shards_as_possible(spark):
    held = _shards_by_text(spark, ["same"] * 1400 + [f"pair {i // 2}" for i in range(600)] + [f"single {i}" for i in range(2200)], 40)
    assert len(held.pop("same")) == 14
    assert all(len(shards) == 1 for shards in held.values())


def test_copies_stay_together_when_every_text_has_one(spark):
    held = _shards_by_text(spark, [f"pair {i // 2}" for i in range(4040)], 40)
    assert sum(len(shards) > 1 for shards in held.values()) <= 20
    held = _shards_by_text(spark, [f"pair {i // 2}" for i in range(2400)], 4)
    assert all(len(shards) == 1 for shards in held.values())


def test_files_inherit_the_nearest_license(spark):
    files = [
        (1, "LICENSE", "Released under the MIT License."),
        (2, "lib/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        (3, "lib/deep/er/code.txt", "no notice"),
        (4, "app/code.txt", None),
        (5, "lib/own.txt", "text\nLicensed under the Apache License, Version 2.0.\nmore"),
        (6, None, "no notice"),
    ]
    rows = licenses.scan_licenses(spark.createDataFrame(files, "doc_id int, path string, text string")).collect()
    assert {r.doc_id: (r.license, r.origin, r.license_dir) for r in rows} == {
        1: ("MIT", "own", None),
        2: ("GPL-3.0", "own", None),
        3: ("GPL-3.0", "inherited", "lib"),
        4: ("MIT", "inherited", ""),
        5: ("Apache-2.0", "own", None),
        6: (None, None, None),
    }


def test_whole_license_texts_and_headers(spark):
    texts = dict(licenses.full_texts())
    files = [(f"{name}/LICENSE", f"Copyright (c) 2020 A. Author\n\n{text}", name) for name, text in texts.items()]
    files += [(f"{name}/src/code.c", "int x;", name) for name in texts]
    header = "/*\n * Copyright 2020 A. Author\n *\n * " + texts["BSD-2-Clause"].replace("\n", "\n * ") + "\n */\nint x;"
    files += [
        ("MIT/src/own.c", header, "BSD-2-Clause"),
        ("MIT/closed/LICENSE", "All rights reserved. You may not copy, change or pass on any part of the program.", "unknown"),
        ("MIT/closed/code.c", "int x;", "unknown"),
    ]
    rows = licenses.scan_licenses(spark.createDataFrame([(i, *f[:2]) for i, f in enumerate(files)], "doc_id int, path string, text string"))
    assert {r.path: r.license for r in rows.collect()} == {path: name for path, _, name in files}


def test_empty_corpora(docs):
    none = docs.limit(0)
    assert ngram_join.similar_text_components(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert sharding.assign_shards(none).count() == 0
    assert licenses.scan_licenses(none, path_col="size").count() == 0
