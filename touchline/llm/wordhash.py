"""Words of whole text columns as numpy arrays of 64-bit hashes.

The text of an Arrow column is one contiguous byte buffer. Words, their hashes and the
hashes of every run of k words are computed on that buffer with array operations, so no
Python code runs per word. Hashes are polynomial prefix sums modulo 2**64: the hash of
any span is the difference of two prefixes times an inverse power.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

# White space that separates words: space and the five control characters 9 to 13.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Case folding of A-Z only; all other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# For loose matching every ASCII byte that is neither letter nor digit separates words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15
_powers = {b: (np.ones(1, np.uint64), np.ones(1, np.uint64)) for b in (_BASE, 0xD1B54A32D192ED03)}


def _power_tables(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and its inverse modulo 2**64 for i up to n at least."""
    up, down = _powers[base]
    if len(up) <= n:
        size = 1 << (n + 1).bit_length()
        make = lambda b: np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]).cumprod(dtype=np.uint64)
        up, down = _powers[base] = make(base), make(pow(base, -1, 1 << 64))
    return up, down


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    up, down = _power_tables(base, len(values))
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], dtype=np.uint64, out=prefix[1:])
    length = (ends - starts).astype(np.uint64)
    return mix((prefix[ends] - prefix[starts]) * down[starts] + length)


@dataclass
class Words:
    """The words of some consecutive texts; text i has words first[i] to first[i + 1]."""

    row: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.offsets) - 1

    def hashes(self, base: int = _BASE) -> np.ndarray:
        return _span_hashes(self.data.astype(np.uint64) + np.uint64(1), self.starts, self.ends, base)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts), np.diff(self.first))


def runs(hashes: np.ndarray, k: int, base: int = _BASE, at: np.ndarray | None = None) -> np.ndarray:
    """Hash of each run of k consecutive words, by the index of its first word, or of those that begin `at` given words."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    at = np.arange(n) if at is None else at
    return _span_hashes(hashes, at, at + k, base)


def inside(first: np.ndarray, k: int) -> np.ndarray:
    """Which runs of k words lie within one text, by the index of the first word."""
    n = int(first[-1]) - k + 1
    if n <= 0:
        return np.zeros(0, bool)
    ends = np.repeat(first[1:], np.diff(first))[:n]
    return np.arange(n) + k <= ends


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about a megabyte: (first row, bytes, offsets)."""
    row, n = 0, len(offsets) - 1
    while row < n:
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[to]], offsets[row : to + 1] - offsets[row]
        row = to


def words(column: pa.Array, space: np.ndarray = SPACE, fold: np.ndarray | None = None) -> Iterator[Words]:
    """The words of each text, in blocks of whole texts.

    space: which bytes separate words; fold: a byte table applied before hashing.
    """
    for row, data, offsets in blocks(*buffers(column)):
        if fold is not None:
            data = fold[data]
        blank = space[data]
        before, after = np.ones(len(data), bool), np.ones(len(data), bool)
        before[1:], after[:-1] = blank[:-1], blank[1:]
        before[offsets[:-1][offsets[:-1] < len(data)]] = True
        after[offsets[1:][offsets[1:] > 0] - 1] = True
        starts, ends = np.flatnonzero(~blank & before), np.flatnonzero(~blank & after) + 1
        yield Words(row, data, offsets, starts, ends, np.searchsorted(starts, offsets))
