"""Hashed word shingles of whole texts, computed for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += np.uint64(32)
_BASE = 0x9E3779B97F4A7C15 | 5

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < size:
        size = max(size, 1 << 20)
        inverse = pow(_BASE, -1, 1 << 64)
        for name, base in (("_powers", _BASE), ("_inverses", inverse)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            globals()[name] = np.cumprod(table, dtype=np.uint64)
    return _powers, _inverses


def word_hashes(data: np.ndarray, space: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start position of every word in a UTF-8 byte array, with A-Z lower-cased.

    ``space`` tells for each byte value whether it separates words.
    """
    visible = ~space[data]
    edge = np.diff(visible, prepend=False, append=False).nonzero()[0]
    starts, ends = edge[::2], edge[1::2]
    powers, inverses = _tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLD[data] + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64)), starts


def shingle_sets(texts: pa.Array, words: int):
    """Yield, for each text in order, the sorted distinct hashes of its shingles.

    A text with fewer words than a shingle has its whole word sequence as the only one. Null
    texts and texts without words have none.
    """
    factors = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    blobs: list[bytes] = []
    size = 0

    def flush():
        data = np.frombuffer(b"\n".join(blobs) + b"\n", np.uint8)
        hashes, starts = word_hashes(data)
        lengths = np.array([len(b) + 1 for b in blobs])
        last = np.searchsorted(starts, np.cumsum(lengths))
        padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
        rolled = sum(padded[i : len(hashes) + i] * factors[i] for i in range(words))
        first = 0
        for end in last.tolist():
            count = end - first
            if count >= words:
                yield np.unique(mix(rolled[first : end - words + 1]))
            elif count:
                short = (hashes[first:end] * factors[:count]).sum(dtype=np.uint64)
                yield mix(np.array([short + np.uint64(count)], np.uint64))
            else:
                yield np.empty(0, np.uint64)
            first = end

    for text in texts:
        blobs.append((text.as_py() or "").encode())
        size += len(blobs[-1])
        if size >= 1 << 20:
            yield from flush()
            blobs, size = [], 0
    if blobs:
        yield from flush()
