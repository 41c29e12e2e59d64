"""The words of whole text columns, in windows of bounded size however long a text is."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.words import _BYTE_CODE, FOLD, mix, sequence_hash

WINDOW_BYTES = 64 << 10
# Different words a task counts before it hands them on.
_HELD_WORDS = 200_000


class Words(NamedTuple):
    """Some consecutive words of a column; ``starts`` and ``ends`` are places in ``data``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    hashes: np.ndarray  # 64 bits; never 0

    def text(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]].tobytes()


def words_in(column: pa.Array, gaps: np.ndarray) -> Iterator[Words]:
    """The words of all texts in order: runs of bytes for which ``gaps`` (a table of 256) is false.

    A-Z count as a-z. A null is an empty text. A word longer than a window is hashed by itself,
    always in the same way, so that equal words have equal hashes wherever they lie.
    """
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + n + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    lo, end = int(offsets[0]), int(offsets[-1])
    while lo < end:
        hi = min(lo + WINDOW_BYTES, end)
        if hi < end:
            hi = _cut(data, offsets, gaps, lo, hi)
        window = FOLD[data[lo:hi]]
        inside = ~gaps[window]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        a, b = np.searchsorted(offsets, [lo + 1, hi])
        heads = offsets[a:b] - lo  # a text ends the word of the one before it
        opens[heads] = inside[heads]
        closes[heads - 1] = inside[heads - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        if hi - lo > WINDOW_BYTES:  # one long word
            hashes = np.array([xxhash.xxh3_64_intdigest(window[s:e].tobytes()) for s, e in zip(starts, ends)], np.uint64)
        else:
            hashes = sequence_hash(_BYTE_CODE[window], starts, ends)
        yield Words(window, starts, ends, np.searchsorted(offsets, starts + lo, "right") - 1, np.maximum(hashes, np.uint64(1)))
        lo = hi


def _cut(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray, lo: int, hi: int) -> int:
    """The last place up to ``hi`` where no word is cut, or else the end of the word that fills the window."""
    spaces = np.flatnonzero(gaps[data[lo:hi]])
    row = offsets[np.searchsorted(offsets, hi, "right") - 1]
    last = max(int(row), lo + int(spaces[-1]) + 1 if len(spaces) else lo)
    if last > lo:
        return last
    end = int(offsets[np.searchsorted(offsets, lo, "right")])
    while hi < end:
        spaces = np.flatnonzero(gaps[data[hi:min(hi + WINDOW_BYTES, end)]])
        if len(spaces):
            return hi + int(spaces[0])
        hi += WINDOW_BYTES
    return end


def breaks_before(words: Words, breaks: np.ndarray) -> tuple[np.ndarray, int]:
    """For each word the number of bytes in ``breaks`` (a table of 256) before it in its window, and that of the whole window."""
    upto = np.cumsum(breaks[words.data])
    return upto[words.starts], int(upto[-1])


def words_by_language(batch: pa.RecordBatch, gaps: np.ndarray) -> Iterator[tuple[Words, list[str], np.ndarray, np.ndarray]]:
    """The words of a batch (lang, text), the names of the languages, each word's place among them, and its id.

    Ids are hashes that differ between languages and are never 0. No language counts as ``und``.
    """
    coded = batch.column("lang").fill_null("und").dictionary_encode()
    names, of_row = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    salts = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in names], np.uint64)
    for words in words_in(batch.column("text"), gaps):
        lang = of_row[words.row]
        yield words, names, lang, np.maximum(mix(words.hashes ^ salts[lang]), np.uint64(1))


def word_counts(docs: DataFrame, gaps: np.ndarray) -> DataFrame:
    """How often each word occurs in each language: word_id, lang, word, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            for words, names, lang, ids in words_by_language(batch, gaps):
                found, first, n = np.unique(ids, return_index=True, return_counts=True)
                for key, i, more in zip(found.tolist(), first.tolist(), n.tolist()):
                    if key in held:
                        held[key][2] += more
                    else:
                        held[key] = [names[lang[i]], words.text(i), more]
                if len(held) > _HELD_WORDS:
                    yield _word_rows(held)
                    held = {}
        yield _word_rows(held)

    rows = docs.select("lang", "text").mapInArrow(count, "word_id long, lang string, word string, n long")
    return rows.groupBy("word_id", "lang", "word").agg(F.sum("n").alias("n"))


def _word_rows(held: dict[int, list]) -> pa.RecordBatch:
    langs, words, counts = zip(*held.values()) if held else ((), (), ())
    ids = np.fromiter(held, np.uint64, len(held)).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(langs, pa.string()), pa.array(words, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())],
                                      ["word_id", "lang", "word", "n"])
