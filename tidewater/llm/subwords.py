"""Fast whole-text tokenization inside Arrow functions.

A text is cut in front of single spaces, where subword tokenizers start a new word anyway,
so equal pieces are encoded once per worker instead of once per occurrence. Texts whose
runs of white space make such cuts unsafe are cut only between a visible character and a
space that is followed by a visible character.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tidewater.llm.workers import kept

#: Piece lengths kept per worker before the memory starts afresh.
MAX_KEPT_PIECES = 1_000_000
#: Pieces whose ids a worker keeps, and their characters.
MAX_KEPT_IDS = 800_000
MAX_KEPT_CHARACTERS = 16 << 20
#: Text bytes handled at once; larger Arrow batches are worked off in parts of this size.
BLOCK_BYTES = 16 << 20
#: The same where all ids are needed, which take several times the text's memory.
ID_BLOCK_BYTES = 8 << 20
#: Text bytes encoded at once for such a block, since the pieces take many times the memory of the ids.
ENCODED_BYTES = 2 << 20

_CUT = "\x01"
_WHITE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
_UNSAFE = rf"\x01|{_WHITE} ({_WHITE}|\z)"
_SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")

#: The split pattern of byte-level BPE vocabularies with 50 k entries.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES):
    """``(start, length)`` row ranges of about ``block_bytes`` text bytes each."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64)
    number = np.cumsum(sizes) // block_bytes
    edges = np.flatnonzero(np.diff(number)) + 1
    starts = np.concatenate([[0], edges]) if len(sizes) else np.array([], dtype=np.int64)
    for start, end in zip(starts, [*edges, len(sizes)]):
        yield int(start), int(end - start)


def cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pieces of all texts in order, and the number of pieces of each text (nulls have none)."""
    texts = pc.fill_null(texts, "")
    parts = pc.split_pattern(pc.replace_substring(texts, " ", _CUT + " "), _CUT)
    unsafe = np.flatnonzero(pc.match_substring_regex(texts, _UNSAFE).to_numpy(zero_copy_only=False))
    if not len(unsafe):
        return parts.flatten(), np.asarray(pc.list_value_length(parts), dtype=np.int64)
    counts = np.asarray(pc.list_value_length(parts), dtype=np.int64).copy()
    out, done = [], 0
    for row in unsafe:
        row = int(row)
        out.append(parts.slice(done, row - done).flatten())
        own = _SAFE_CUT.split(texts[row].as_py())
        counts[row], done = len(own), row + 1
        out.append(pa.array(own, pa.string()))
    out.append(parts.slice(done).flatten())
    return pa.concat_arrays(out), counts


class PieceLengths:
    """Token counts by a tokenizer of the ``tokenizers`` library, given as its JSON text."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.kept: dict[str, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        pieces, per_text = cut(texts)
        coded = pieces.dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self.kept) > MAX_KEPT_PIECES:
            self.kept.clear()
        new = [w for w in words if w not in self.kept]
        for batch in _by_bytes(new):
            encoded = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            self.kept.update(zip(batch, map(len, encoded)))
        lengths = np.fromiter((self.kept[w] for w in words), np.int64, len(words))
        total = np.concatenate([[0], np.cumsum(lengths[np.asarray(coded.indices)])])
        ends = np.cumsum(per_text)
        return total[ends] - total[ends - per_text]


class PieceIds:
    """Token ids of a BPE vocabulary given as the JSON text of ``tokenizers``.

    Ordinary pieces of a byte-level vocabulary go through a merge engine built from the same
    vocabulary; pieces that hold an added token's text go through the tokenizer itself, and so
    do all texts if the vocabulary normalizes or splits text in another way.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        described = json.loads(spec)
        self.is_byte_level = _is_byte_level(described)
        if not self.is_byte_level:
            return
        self.added = [t["content"] for t in described["added_tokens"]]
        to_byte = _byte_alphabet()
        ranks = {
            bytes(to_byte[c] for c in token): rank
            for token, rank in described["model"]["vocab"].items()
            if token not in self.added
        }
        self.merges = tiktoken.Encoding(
            "corpus", pat_str=_BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._forget()

    def _forget(self) -> None:
        self.kept: dict[str, int] = {}
        self.characters = 0
        self.ids = np.empty(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)

    def _encode(self, piece: str) -> list[int]:
        if any(token in piece for token in self.added):
            return self.tokenizer.encode(piece, add_special_tokens=False).ids
        return self.merges.encode_ordinary(piece)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the number of ids of each text."""
        if not self.is_byte_level:
            whole = [self.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts.to_pylist()]
            return np.array([i for ids in whole for i in ids], np.uint32), np.array([len(ids) for ids in whole], np.int64)
        parts = [self._encode_block(texts.slice(first, rows)) for first, rows in blocks(texts, ENCODED_BYTES)]
        if not parts:
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        ids, counts = zip(*parts)
        return np.concatenate(ids), np.concatenate(counts)

    def _encode_block(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces, per_text = cut(texts)
        coded = pieces.dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self.kept) > MAX_KEPT_IDS or self.characters > MAX_KEPT_CHARACTERS:
            self._forget()
        fresh: list[int] = []
        fresh_ends: list[int] = []
        first = len(self.kept)
        base = int(self.ends[first])
        for word in words:
            if word not in self.kept:
                self.kept[word] = len(self.kept)
                self.characters += len(word)
                fresh += self._encode(word)
                fresh_ends.append(base + len(fresh))
        self.ids = _written(self.ids, base, fresh)
        self.ends = _written(self.ends, first + 1, fresh_ends)
        known = np.fromiter((self.kept[w] for w in words), np.int32, len(words))
        ends = self.ends
        starts, sizes = ends[known], ends[known + 1] - ends[known]
        at = np.asarray(coded.indices)
        lengths = sizes[at]
        total = np.concatenate([[0], np.cumsum(lengths)])
        take = np.repeat((starts[at] - total[:-1]).astype(np.int32), lengths)
        take += np.arange(total[-1], dtype=np.int32)
        last = np.cumsum(per_text)
        return self.ids[take], total[last] - total[last - per_text]


def _written(kept: np.ndarray, at: int, values: list[int]) -> np.ndarray:
    """``kept`` with ``values`` from place ``at`` on, in a longer array if they need one."""
    if at + len(values) > len(kept):
        kept = np.concatenate([kept[:at], np.empty(at + 2 * len(values), kept.dtype)])
    kept[at : at + len(values)] = values
    return kept


def _is_byte_level(described: dict) -> bool:
    """Whether the vocabulary leaves text as it is and splits it by the byte-level pattern."""
    split = described["pre_tokenizer"] or {}
    model = described["model"]
    return (
        described["normalizer"] is None
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space")
        and not model.get("dropout")
        and not model.get("ignore_merges")
        and not model.get("end_of_word_suffix")
        and not model.get("continuing_subword_prefix")
    )


def _by_bytes(pieces: list[str], most: int = 1 << 17):
    """Consecutive batches of pieces with about ``most`` characters each."""
    batch, size = [], 0
    for piece in pieces:
        batch.append(piece)
        size += len(piece)
        if size >= most:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _byte_alphabet() -> dict[str, int]:
    """Printable stand-in character of each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def loaded(kind: type, spec: str):
    """One encoder per worker process and vocabulary, so the tasks of a job share encoded pieces."""
    key = (kind, spec)
    if key not in kept:
        kept[key] = kind(spec)
    return kept[key]


def read_vocabulary(path: str) -> str:
    """A vocabulary file's text (a few MB), which then travels with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
