"""A packing plan computed from the histogram of piece lengths.

Pieces of equal length are interchangeable, so the plan only says how many sequences hold which
lengths. Its size depends on the number of distinct lengths, never on the number of documents.

Large lengths are rounded up within groups of equal cardinality. For the few rounded sizes,
column generation finds the configurations that cover all pieces with the fewest sequences.
Actual lengths then take the places of the rounded ones, which leaves some room, and all
remaining pieces go by best fit into the fullest sequence that can hold them.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np

#: Groups of the large lengths. More groups waste less room but take longer to optimise.
GROUPS = 400
#: Pieces longer than this share of a sequence are large.
LARGE_SHARE = 0.4

#: Sequences that hold the same lengths: how many there are, and ``(length, pieces of it)``.
Pattern = tuple[int, tuple[tuple[int, int], ...]]


def group_lengths(counts: dict[int, int], groups: int) -> list[list[tuple[int, int]]]:
    """Cut the descending lengths into groups of equal cardinality: ``(length, count)`` lists."""
    total = sum(counts.values())
    if len(counts) <= groups:
        return [[(length, counts[length])] for length in sorted(counts, reverse=True)]
    out: list[list[tuple[int, int]]] = []
    room = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                out.append([])
                room = -(-total // groups)
            taken = min(left, room)
            out[-1].append((length, taken))
            left, room = left - taken, room - taken
    return out


def _best_configuration(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits: its value and how often it holds each size."""
    value = np.zeros(capacity + 1)
    choices = []
    while True:
        better, choice = value.copy(), np.full(capacity + 1, -1)
        for i, (size, own) in enumerate(zip(sizes.tolist(), values.tolist())):
            tried = value[: capacity + 1 - size] + own
            gain = tried > better[size:] + 1e-12
            better[size:][gain] = tried[gain]
            choice[size:][gain] = i
        if (choice < 0).all():
            break
        value = better
        choices.append(choice)
    held, room = np.zeros(len(sizes), np.int64), capacity
    for choice in reversed(choices):
        if choice[room] >= 0:
            held[choice[room]] += 1
            room -= int(sizes[choice[room]])
    return float(value[capacity]), held


def configurations(sizes: list[int], demands: list[int], capacity: int) -> list[tuple[int, np.ndarray]]:
    """``(sequences, pieces of each size)`` that use up the demands almost, with very few sequences.

    The linear programme's solution is rounded down, so up to one sequence per size is missing.
    """
    size = np.array(sizes, np.int64)
    basis = np.diag(capacity // size).astype(float)
    amount = np.array(demands, float) / np.diag(basis)
    for _ in range(100 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(size)))
        value, held = _best_configuration(size, prices, capacity)
        if value <= 1 + 1e-9:
            break
        change = np.linalg.solve(basis, held.astype(float))
        ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        out = int(np.argmin(ratio))
        step = ratio[out]
        amount = np.maximum(amount - step * change, 0)
        amount[out] = step
        basis[:, out] = held
    return [(int(n + 1e-6), basis[:, i].round().astype(np.int64)) for i, n in enumerate(amount) if n + 1e-6 >= 1]


def _substitute(chosen: list[tuple[int, np.ndarray]], groups: list[list[tuple[int, int]]]) -> tuple[list[Pattern], dict[int, int]]:
    """Give the configurations' places to actual lengths of their groups; also what is left over."""
    waiting = [[list(member) for member in reversed(group)] for group in groups]
    patterns: list[Pattern] = []
    for copies, held in chosen:
        places = []
        for group, times in enumerate(held.tolist()):
            for _ in range(times):
                run, need = [], copies
                while need and waiting[group]:
                    length, count = waiting[group][-1]
                    taken = min(need, count)
                    run.append((length, taken))
                    need -= taken
                    waiting[group][-1][1] -= taken
                    if taken == count:
                        waiting[group].pop()
                places.append(run + [(0, need)] * (need > 0))
        edges = sorted({0, *(int(e) for run in places for e in np.cumsum([n for _, n in run]))})
        for start, end in zip(edges, edges[1:]):
            inside: dict[int, int] = defaultdict(int)
            for run in places:
                ends = np.cumsum([n for _, n in run])
                length = run[int(np.searchsorted(ends, start, "right"))][0]
                if length:
                    inside[length] += 1
            patterns.append((end - start, tuple(inside.items())))
    left: dict[int, int] = defaultdict(int)
    for group in waiting:
        for length, count in group:
            left[length] += count
    return patterns, left


def _best_fit(patterns: list[Pattern], counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Put the remaining pieces, longest first, each into the fullest sequence with room for it."""
    by_room: dict[int, list[Pattern]] = defaultdict(list)
    for copies, inside in patterns:
        by_room[capacity - sum(length * n for length, n in inside)].append((copies, inside))
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for room in [*sorted(r for r in by_room if r >= length), capacity]:
            most = room // length
            sources = by_room.pop(room, [])
            if room == capacity and left:
                sources.append((-(-left // most), ()))
            for copies, inside in sources:
                filled = min(copies, left // most)
                left -= filled * most
                parts = [(filled, most)]
                if filled < copies and left:
                    parts.append((1, left))
                    left = 0
                parts.append((copies - sum(n for n, _ in parts), 0))
                for n, more in parts:
                    if n:
                        by_room[room - more * length].append((n, (*inside, (length, more)) if more else inside))
            if not left:
                break
    return [pattern for group in by_room.values() for pattern in group if pattern[1]]


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> list[Pattern]:
    """Sequences of at most ``capacity`` tokens for ``counts[length]`` pieces of each length."""
    counts = {length: n for length, n in counts.items() if n}
    whole = counts.pop(capacity, 0)
    large = {length: n for length, n in counts.items() if length > LARGE_SHARE * capacity}
    small = {length: n for length, n in counts.items() if length not in large}
    patterns: list[Pattern] = []
    if large:
        members = group_lengths(large, groups)
        # Groups may begin with the same length; they are one size then.
        merged: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for group in members:
            merged[group[0][0]] += group
        sizes = list(merged)
        chosen = configurations(sizes, [sum(n for _, n in merged[s]) for s in sizes], capacity)
        patterns, left = _substitute(chosen, [merged[s] for s in sizes])
        for length, n in left.items():
            small[length] = small.get(length, 0) + n
    patterns = _best_fit(patterns, small, capacity)
    return [(whole, ((capacity, 1),))] * (whole > 0) + patterns
