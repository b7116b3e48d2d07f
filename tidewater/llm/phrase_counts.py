"""Exact counts of all frequent phrases of a corpus, mined from a sample and its negative border.

A phrase can only be frequent if the phrases without its first and without its last word are. A
sample of the documents proposes frequent phrases. One pass over all documents then counts every
phrase whose two shorter ones were proposed: the proposals themselves and their negative border.
Whenever a phrase of the border turns out to be frequent, longer ones may have been missed, and a
further pass counts just those, until the border is closed. So the sample only saves time.

Tasks look proposals up in a bit filter of bounded size. Phrases that it lets through by mistake are
counted too and do no harm.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shingles import mix, word_hashes
from tidewater.llm.stored import stored
from tidewater.llm.workers import map_batches

#: Share of the documents that proposes phrases.
SAMPLE_SHARE = 1 / 32
#: Share of the documents in which the text of frequent phrases is looked up first.
SPELLED_SHARE = 1 / 16
#: Bits of a filter for each phrase in it, and the binary logarithm of its bits at most (16 MB).
BITS_PER_PHRASE = 16
MOST_FILTER_BITS = 27
MOST_WORDS = 4
#: Language of documents that name none.
UNKNOWN = "und"

_CHUNK = 1 << 20
_KEPT_GRAMS = 3_000_000
_END = re.compile(rb"[.,;:!?\n\x0b\x0c\r]")
_ENDS = np.zeros(256, bool)
_ENDS[[*b".,;:!?\n\x0b\x0c\r"]] = True
_SPACE = _ENDS.copy()
_SPACE[[*b" \t"]] = True
_FACTORS = mix(np.arange(1, MOST_WORDS * MOST_WORDS + 1, dtype=np.uint64)).reshape(MOST_WORDS, -1) | np.uint64(1)


def _chunks(texts: list[str | None], languages: list[str | None]):
    """Bytes of about a megabyte that end where a phrase must end, with the length of each language run."""
    parts: list[bytes] = []
    runs: list[tuple[str, int]] = []
    size = 0
    for text, language in zip(texts, languages):
        data = (text or "").encode().lower()
        while data:
            end = _END.search(data, _CHUNK) if len(data) > 2 * _CHUNK else None
            part, data = (data[: end.end()], data[end.end() :]) if end else (data + b"\n", b"")
            parts.append(part)
            runs.append((language or UNKNOWN, len(part)))
            size += len(part)
            if size >= _CHUNK:
                yield b"".join(parts), runs
                parts, runs, size = [], [], 0
    if parts:
        yield b"".join(parts), runs


class _Chunk:
    """Hashes of all phrases in a piece of text; the two lowest bits hold the number of words less one."""

    def __init__(self, data: bytes, runs: list[tuple[str, int]]):
        codes = np.frombuffer(data, np.uint8)
        self.words, self.starts = word_hashes(codes, _SPACE)
        self.piece = np.cumsum(_ENDS[codes], dtype=np.int32)[self.starts]
        last = np.searchsorted(self.starts, np.cumsum([length for _, length in runs]))
        self.run_sizes = np.diff(last, prepend=0)
        keys = [int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest(), "little") for language, _ in runs]
        self.language = np.repeat(np.array(keys, np.uint64), self.run_sizes)

    def grams(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the phrase of ``words`` words that starts at each word, and whether there is one."""
        count = max(0, len(self.words) - words + 1)
        total = self.language[:count].copy()
        for j in range(words):
            total += self.words[j : j + count] * _FACTORS[words - 1, j]
        return mix(total) & ~np.uint64(3) | np.uint64(words - 1), self.piece[:count] == self.piece[words - 1 :]


def _shifts(bits: int) -> tuple[int, int]:
    """Where the two numbers of ``bits`` bits begin that stand for a phrase."""
    return 64 - bits, 64 - 2 * bits


def _holds(table: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Whether the filter lets each phrase through; it never stops one that was put in."""
    bits = len(table).bit_length() + 5
    found = np.ones(len(grams), bool)
    for shift in _shifts(bits):
        place = grams >> np.uint64(shift) & np.uint64((1 << bits) - 1)
        found &= (table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found


def _filter(phrases: DataFrame) -> Broadcast:
    """The filter of the phrases in column ``gram``, put together by the executors and sent to all of them."""
    bits = min(MOST_FILTER_BITS, max(16, (BITS_PER_PHRASE * phrases.count()).bit_length()))
    places = [F.shiftrightunsigned("gram", shift).bitwiseAND((1 << bits) - 1) for shift in _shifts(bits)]
    each = phrases.select(F.explode(F.array(*places)).alias("place"))
    words = each.groupBy(F.shiftright("place", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(place & 63)))").alias("bits"))
    found = words.toArrow()
    table = np.zeros(1 << bits - 6, np.uint64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return phrases.sparkSession.sparkContext.broadcast(table)


def _count(docs: DataFrame, known: Broadcast | None, earlier: list[Broadcast]) -> DataFrame:
    """``gram, n``: counts of the phrases whose shorter ones are in ``known`` and in no earlier filter.

    Without ``known``, all phrases count. Single words count in the first pass only.
    """
    def candidates(chunk: _Chunk):
        grams, exists = chunk.grams(1)
        if not earlier:
            yield grams
        for words in range(2, MOST_WORDS + 1):
            shorter = grams
            grams, exists = chunk.grams(words)
            if known is not None:
                both = _holds(known.value, shorter)
                exists &= both[: len(grams)] & both[1 : len(grams) + 1]
                for old in earlier:
                    both = _holds(old.value, shorter)
                    exists &= ~(both[: len(grams)] & both[1 : len(grams) + 1])
            yield grams[exists]

    def count(batches):
        kept: list[np.ndarray] = []
        size = 0

        def counted():
            grams, counts = np.unique(np.concatenate(kept), return_counts=True)
            for at in range(0, len(grams), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(grams[at : at + 100_000].view(np.int64)), pa.array(counts[at : at + 100_000])], ["gram", "n"])

        for batch in batches:
            for data, runs in _chunks(batch.column(1).to_pylist(), batch.column(0).to_pylist()):
                for grams in candidates(_Chunk(data, runs)):
                    kept.append(grams)
                    size += len(grams)
                if size >= _KEPT_GRAMS:
                    yield from counted()
                    kept, size = [], 0
        if size:
            yield from counted()

    # Tasks have added up their own phrases, so adding again before the shuffle would gain nothing.
    return map_batches(docs, count, "gram bigint, n bigint").repartition("gram").groupBy("gram").agg(F.sum("n").alias("n"))


def _spelled(docs: DataFrame, wanted: Broadcast) -> DataFrame:
    """``gram, lang, phrase, words``: the text of the phrases that the filter holds.

    Rows without a ``gram`` have a language's number of words in ``words``.
    """

    def spell(batches):
        for batch in batches:
            totals: dict[str, int] = {}
            names: dict[int, tuple[str, str]] = {}
            for data, runs in _chunks(batch.column(1).to_pylist(), batch.column(0).to_pylist()):
                chunk = _Chunk(data, runs)
                for (language, _), size in zip(runs, chunk.run_sizes.tolist()):
                    totals[language] = totals.get(language, 0) + size
                run = np.repeat(np.arange(len(runs)), chunk.run_sizes)
                ends = np.flatnonzero(np.diff(_SPACE[np.frombuffer(data, np.uint8)].astype(np.int8), append=1) == 1) + 1
                for words in range(1, MOST_WORDS + 1):
                    grams, exists = chunk.grams(words)
                    at = np.flatnonzero(exists)
                    at = at[_holds(wanted.value, grams[at])]
                    unique, first = np.unique(grams[at], return_index=True)
                    at = at[first]
                    for gram, start, end, r in zip(*(x.tolist() for x in (unique.view(np.int64), chunk.starts[at], ends[at + words - 1], run[at]))):
                        if gram not in names:
                            names[gram] = (runs[r][0], b" ".join(data[start:end].split()).decode())
            rows = [(gram, *name, gram % 4 + 1) for gram, name in names.items()]
            rows += [(None, language, None, n) for language, n in totals.items()]
            types = (pa.int64(), pa.string(), pa.string(), pa.int64())
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["gram", "lang", "phrase", "words"])

    return map_batches(docs, spell, "gram bigint, lang string, phrase string, words bigint")


def frequent_phrases(docs: DataFrame, support: int, lang_col: str = "lang", text_col: str = "text", share: float = SAMPLE_SHARE) -> DataFrame:
    """``lang, phrase, words, n``: all phrases of up to four words that occur ``support`` times in a language.

    Words are separated by spaces and tabs, and phrases end at punctuation and line ends; A-Z are
    lower-cased. Overlapping occurrences count. A row without a phrase has the language's number
    of words. Null texts are empty and null languages are ``und``. ``share`` of the documents
    propose phrases; it alters the time taken, never the result. Phrases are counted by 62-bit
    hashes; two of a billion phrases share one with a chance of about one in ten.
    """
    docs = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    # A phrase must occur twice in the sample, or half as often as its share of the support.
    lowered = max(2, int(support * share / 2))
    known = stored(_count(docs.sample(share, seed=0), None, []).where(F.col("n") >= lowered).select("gram"))
    filters: list[Broadcast] = []
    frequent = None
    while True:
        filters.append(_filter(known))
        found = stored(_count(docs, filters[-1], filters[:-1]).where(F.col("n") >= support))
        frequent = found if frequent is None else frequent.unionAll(found)
        failed = found.where(F.col("gram").bitwiseAND(3) < MOST_WORDS - 1).select("gram").join(known, "gram", "left_anti")
        if failed.isEmpty():
            break
        known = stored(known.unionAll(failed))
    for used in filters:
        used.unpersist()

    # A small part of the documents holds nearly all frequent phrases; only the others are looked for everywhere.
    near = stored(_spelled(docs.sample(SPELLED_SHARE, seed=1), _filter(frequent.select("gram"))).where("gram IS NOT NULL").dropDuplicates(["gram"]))
    rest = stored(_spelled(docs, _filter(stored(frequent.select("gram").join(near, "gram", "left_anti")))))
    names = near.unionAll(rest.where("gram IS NOT NULL")).dropDuplicates(["gram"])
    phrases = names.join(frequent, "gram").select("lang", "phrase", F.col("words").cast("int"), "n")
    totals = rest.where("gram IS NULL").groupBy("lang").agg(F.sum("words").alias("n"))
    return phrases.unionAll(totals.select("lang", F.lit(None).cast("string"), F.lit(0), "n"))
