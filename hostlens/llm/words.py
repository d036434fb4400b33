"""Hashing the words of Arrow text columns, a block of documents at a time.

Words are maximal runs of bytes other than space and the control characters
tab to carriage return; A-Z count as a-z. Hashes have 64 bits and depend on
the words alone, not on the white space between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Working on a block takes about 45 times its bytes, in each task.
BLOCK_BYTES = 1 << 19

_RNG = np.random.default_rng(20240229)
#: A random odd number for each byte; ANY_CASE gives A-Z those of a-z.
EXACT = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
ANY_CASE = EXACT.copy()
ANY_CASE[65:91] = EXACT[97:123]
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=12)
def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base % 2**64, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64; made for the next power of two and kept."""
    return _powers(base, 1 << max(n, 1).bit_length())[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n+1 offsets of its rows; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about `limit` bytes of text each; a longer row stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def range_hashes(raw: np.ndarray, begins: np.ndarray, ends: np.ndarray, byte_code: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges begins[i] to ends[i]: equal bytes give equal hashes, wherever they stand."""
    sums, shifts = running_sums(raw, byte_code)
    return mix((sums[ends] - sums[begins]) * shifts[begins])


def running_sums(raw: np.ndarray, byte_code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and shifts such that (sums[e] - sums[b]) * shifts[b] is a polynomial of the bytes b to e alone."""
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(byte_code[raw] * powers(_BASE, len(raw)), out=sums[1:])
    return sums, powers(_BASE_INVERSE, len(raw) + 1)


@dataclass
class WordBlock:
    """Word hashes of consecutive rows, and the bytes where the words begin and end.

    Row r of the block has the words bounds[r] to bounds[r+1].
    """

    first_row: int
    hashes: np.ndarray
    bounds: np.ndarray
    begins: np.ndarray
    ends: np.ndarray

    def rows(self) -> Iterator[tuple[int, np.ndarray]]:
        for r in range(len(self.bounds) - 1):
            yield self.first_row + r, self.hashes[self.bounds[r] : self.bounds[r + 1]]


def word_blocks(column: pa.Array) -> Iterator[WordBlock]:
    data, offsets = text_bytes(column)
    for first, last in blocks(offsets):
        yield word_block(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], first)


def word_block(raw: np.ndarray, starts_at: np.ndarray, first_row: int, between: np.ndarray = SPACE) -> WordBlock:
    """The words of rows that begin at `starts_at`; `between` says which bytes separate words."""
    inside = ~between[raw]
    new_row = np.zeros(len(raw) + 1, bool)
    new_row[starts_at] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    begins = np.flatnonzero(after & (~before | new_row))
    ends = np.flatnonzero(before & (~after | new_row))
    return WordBlock(first_row, range_hashes(raw, begins, ends, ANY_CASE), np.searchsorted(begins, starts_at), begins, ends)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` words, in text order; fewer words count as one run."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : len(words) - size + 1 + k]
    return mix(total + np.uint64(size))
