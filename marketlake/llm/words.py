"""Words, lines and shingles of whole batches of texts as NumPy arrays.

The functions work on the raw UTF-8 bytes of an Arrow string column, many texts at
once, so no Python object is made per word. A word is a run of bytes other than the
ASCII white space 0x20 and 0x09-0x0D. Hashes are 64 bits wide and the same on every
machine and in every run.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes handled at once; a longer text is handled alone.
CHUNK_BYTES = 64 << 10

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finaliser of splitmix64)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_FOLDED_CODE = _BYTE_CODE[FOLD]
_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64, kept for the next call."""
    held = _powers.get(name)
    if held is None or len(held) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        held = _powers[name] = np.multiply.accumulate(steps)
    return held[:n]


def sequence_hash(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each slice codes[start:end]; equal slices have equal hashes wherever they lie."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _power("up", _ODD, len(codes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("down", _ODD_INVERSE, len(codes) + 1)[starts])


def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, with the memory that the work on each has freed handed back to the system.

    A Python worker lives on after its task; what its allocators kept would be missing for the next.
    """
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()
        if trim:
            trim(0)


class Texts(NamedTuple):
    """Some texts of a batch: rows lo to hi, their bytes, where each begins, and their words."""

    lo: int
    hi: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray  # of words, as byte positions
    ends: np.ndarray
    first: np.ndarray  # text i has the words first[i] to first[i + 1]

    def word_hashes(self, fold: bool) -> np.ndarray:
        """One hash per word; with ``fold``, A-Z count as a-z."""
        return sequence_hash((_FOLDED_CODE if fold else _BYTE_CODE)[self.data], self.starts, self.ends)


def texts_of(column: pa.Array) -> Iterator[Texts]:
    """The texts of a string column in chunks of bounded size; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + n + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + CHUNK_BYTES, "right")) - 1)
        yield _split(lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
        lo = hi


def _split(lo: int, hi: int, data: np.ndarray, offsets: np.ndarray) -> Texts:
    inside = ~IS_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    heads = offsets[:-1][np.diff(offsets) > 0]  # a text ends the word of the one before it
    opens[heads] = inside[heads]
    tails = offsets[1:][np.diff(offsets) > 0] - 1
    closes[tails] = inside[tails]
    starts = np.flatnonzero(opens)
    return Texts(lo, hi, data, offsets, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def shingles(words: np.ndarray, first: np.ndarray, k: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``k`` words of each text, and where each text's hashes begin.

    A text of fewer words has its whole sequence as one shingle, or none if not ``short``.
    """
    counts = np.diff(first)
    made = np.where(counts >= k, counts - k + 1, (counts > 0) & short)
    ends = np.minimum(np.arange(len(words)) + k, np.repeat(first[1:], counts))
    chosen = np.arange(len(words)) < np.repeat(first[:-1] + made, counts)
    starts = np.flatnonzero(chosen)
    return sequence_hash(words, starts, ends[chosen]), np.concatenate([[0], np.cumsum(made)])


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """An Arrow list column from flat values and the offsets of the rows."""
    if values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))
