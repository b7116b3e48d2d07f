"""Suffix order of a byte string by two-stage sorting, to a given depth."""

from __future__ import annotations

import numpy as np


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """For every suffix, whether it is smaller than the suffix that starts one byte later."""
    step = np.zeros(len(text), np.int8)
    step[:-1] = np.sign(text[1:].astype(np.int16) - text[:-1])
    step[-1] = -1
    decides = np.where(step != 0, np.arange(len(text)), len(text) - 1)
    decides = np.minimum.accumulate(decides[::-1])[::-1]
    return step[decides] > 0


def suffix_order(data: bytes, depth: int) -> np.ndarray:
    """Start positions of all suffixes, sorted by their first ``depth`` bytes at least.

    Only suffixes smaller than their successor are sorted directly, bucket by bucket. A scan
    over the buckets in ascending order then puts every other suffix in place: it follows from
    the place of its successor, which is always found first. Suffixes that agree on ``depth``
    bytes stand next to each other in any order.
    """
    text = np.frombuffer(data, np.uint8)
    if not len(text):
        return np.empty(0, np.int64)
    direct = np.flatnonzero(_smaller_than_next(text))
    pairs = text[direct].astype(np.uint16) << 8 | text[direct + 1]
    by_pair = np.argsort(pairs, kind="stable")
    direct, pairs = direct[by_pair], pairs[by_pair]
    edges = np.flatnonzero(np.diff(pairs, prepend=-1, append=1 << 16)) if len(pairs) else np.zeros(1, np.int64)
    sorted_here: list[list[np.ndarray]] = [[] for _ in range(256)]
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        bucket = direct[start:end]
        if end - start > 1:
            bucket = np.array(sorted(bucket.tolist(), key=lambda i: data[i : i + depth]), np.int64)
        sorted_here[pairs[start] >> 8].append(bucket)

    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([len(text) - 1]))
    order = []

    def induce(found: np.ndarray, byte: int) -> np.ndarray | None:
        """Place the predecessors that are larger than the suffixes in ``found``."""
        before = found[found > 0] - 1
        first = text[before]
        same = before[first == byte]
        larger = first > byte
        before, first = before[larger], first[larger]
        grouped = np.argsort(first, kind="stable")
        before, first = before[grouped], first[grouped]
        cuts = np.flatnonzero(np.diff(first)) + 1
        for part in np.split(before, cuts) if len(before) else ():
            induced[text[part[0]]].append(part)
        return same

    for byte in range(256):
        waiting = induced[byte]
        while waiting:
            found = np.concatenate(waiting)
            order.append(found)
            same = induce(found, byte)
            waiting = [same] if len(same) else []
        if sorted_here[byte]:
            found = np.concatenate(sorted_here[byte])
            order.append(found)
            induce(found, byte)
    return np.concatenate(order)


def share_prefix(data: bytes, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether the suffixes at ``a`` and ``b`` agree on their first ``length`` bytes (a multiple of 8)."""
    words = np.ndarray((len(data) - 7,), "<u8", buffer=data, strides=(1,))
    alike = np.arange(len(a))
    for at in range(0, length, 8):
        alike = alike[words[a[alike] + at] == words[b[alike] + at]]
    result = np.zeros(len(a), bool)
    result[alike] = True
    return result
