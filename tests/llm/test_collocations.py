"""Collocations against a direct count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tidewater.llm import phrase_counts
from tidewater.llm.collocations import mine_collocations


def _expected(rows, support, inside, top):
    counts: dict = defaultdict(Counter)
    totals: Counter = Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        several = [p for p in f if len(p) > 1 and f[p] >= support]
        found = []
        for p in several:
            longer = [q for q in several if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * f[q] >= inside * f[p] for q in longer):
                continue
            score, _, l, r = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return out


@pytest.fixture(scope="module")
def rows() -> list:
    """Invented sentences with set phrases, odd white space and words beyond ASCII."""
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdé", k=2)) for _ in range(25)]
    phrases = ["New  York\tcity hall", "as well as", "Ünder the Sea", "a a a a a", "one two three four five"]
    out = [(None, None), ("en", ""), (None, " .,; "), ("en", "a " * 3000), ("en", "\x1c \x1f x")]
    for i in range(400):
        parts = [draw.choice(phrases) if draw.random() < 0.2 else draw.choice(words) + draw.choice(["", "", "", ",", ".", "\n", "\x0b"]) for _ in range(30)]
        out.append((draw.choice(["en", "de", None]), " ".join(parts)))
    return out + out[50:60] * 2


@pytest.mark.parametrize("share,support,inside,top", [(1 / 32, 8, 80, 2000), (1.0, 30, 80, 15), (0.0, 5, 50, 100)])
def test_collocations_equal_a_direct_count(spark, rows, share, support, inside, top):
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "lang string, text string, n int, phrase string").repartition(3)
    found = mine_collocations(docs, support, inside, top, share=share).collect()
    assert sorted(map(tuple, found)) == sorted(_expected(rows, support, inside, top))


def test_long_texts_are_cut_where_phrases_end(spark, rows, monkeypatch):
    whole = ". ".join(t or "" for _, t in rows)
    chunks = list(phrase_counts._chunks([whole], ["en"]))
    monkeypatch.setattr(phrase_counts, "_CHUNK", 1000)
    parts = list(phrase_counts._chunks([whole], ["en"]))
    assert len(parts) > 10 and b"".join(p for p, _ in parts) == chunks[0][0]


def test_an_empty_table_has_no_collocations(spark):
    assert mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
