"""The history of books against a plain replay of their events."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tidewater.plans.book_history import book_events, version_history

START = datetime(2025, 1, 1)
BOOKS = "book_id string, book_author string, book_name string, book_pub_year int, book_price float, written_at timestamp, ttl_seconds int"
CHANGES = (
    "change_id bigint, book_id string, change_type string, book_author string, book_name string, "
    "book_pub_year int, book_price float, changed_at timestamp, ttl_seconds int"
)


def _rows(seed: int) -> tuple[list, list]:
    draw = random.Random(seed)
    values = lambda: (draw.choice([None, "a", "b"]), draw.choice([None, "x"]), draw.choice([None, 1990, 2000]), draw.choice([None, 1.5]))
    at = lambda: START + timedelta(hours=draw.randrange(30))
    books = [(draw.choice("klm"), *values(), at(), 0) for _ in range(8)]
    changes = [(i, draw.choice(["k", "l", "m", "n", None]), draw.choice(["upsert", "patch", "delete", "insert"]), *values(), at(), None) for i in range(120)]
    return books, changes


def _replayed(books: list, changes: list) -> set:
    first = lambda v: (v is not None, v or 0 if not isinstance(v, str) else v)
    events = [(b[0], b[5], 0, (first(b[3]), (b[1] is not None, b[1] or ""), (b[2] is not None, b[2] or ""), first(b[4])), "upsert", b[1:5]) for b in books]
    events += [(c[1], c[7], 1, (c[0],), c[2], c[3:7]) for c in changes if c[1] is not None]
    out = set()
    for key in {e[0] for e in events}:
        state, states = None, {}
        for _, at, _, _, kind, values in sorted((e for e in events if e[0] == key), key=lambda e: e[1:4]):
            if kind == "delete":
                state = None
            elif kind == "patch":
                state = tuple(new if new is not None else old for new, old in zip(values, state or (None,) * 4))
            elif kind == "upsert" or state is None:
                state = tuple(values)
            states[at] = state
        last, since = None, None
        for at, state in [*sorted(states.items()), (None, None)]:
            if state != last or at is None:
                if last is not None:
                    out.add((key, since, at, *last))
                last, since = state, at
    return out


def test_versions_equal_a_replay_of_all_events(spark):
    for seed in range(3):
        books, changes = _rows(seed)
        twice = changes + changes[::3]
        random.Random(seed).shuffle(twice)
        found = version_history(book_events(spark.createDataFrame(books, BOOKS), spark.createDataFrame(twice, CHANGES))).collect()
        assert len(found) == len(set(map(tuple, found))) and set(map(tuple, found)) == _replayed(books, changes)


def test_no_events_have_no_history(spark):
    assert version_history(book_events(spark.createDataFrame([], BOOKS), spark.createDataFrame([], CHANGES))).count() == 0
