"""Arrow string columns as numpy arrays: slices of bounded size, words and hashes.

A text column reaches a Python worker as one byte buffer plus offsets.  The
helpers here find words and hash them on that buffer as a whole, so no Python
object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``limit`` text bytes, or of one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and each row's offsets in them; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(offsets), np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def is_space(data: np.ndarray) -> np.ndarray:
    """ASCII white space: blank, tab, line feed, vertical tab, form feed, return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each row's range, empty ranges included."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    inverse = np.uint64(pow(int(_ODD), -1, 2**64))
    up, down = np.full(size, _ODD, np.uint64), np.full(size, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class PrefixHash:
    """Polynomial hashes of any range of bytes, or of words given as hashes, from one running sum."""

    def __init__(self, data: np.ndarray):
        size = max(SLICE_BYTES, 1 << len(data).bit_length())
        up, self._down = _powers(size)
        self._sum = np.zeros(len(data) + 1, np.uint64)
        codes = _BYTE_CODES[data] if data.dtype == np.uint8 else data
        np.cumsum(codes * up[:len(data)], out=self._sum[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sum[ends] - self._sum[starts]) * self._down[starts]

    def windows(self, length: int) -> np.ndarray:
        """The hash of every window of ``length`` bytes."""
        n = len(self._sum) - length
        return (self._sum[length:] - self._sum[:n]) * self._down[:n] if n > 0 else np.zeros(0, np.uint64)


def scramble(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half the output bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class Words(NamedTuple):
    """The words of a slice in text order; ``offsets`` are each row's first words."""

    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray
    hash: np.ndarray

    def rows(self) -> np.ndarray:
        """Each word's row number."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def find_words(data: np.ndarray, offsets: np.ndarray, prefix: PrefixHash | None = None) -> Words:
    """Maximal runs of bytes that are not ASCII white space, never across rows."""
    prefix = prefix or PrefixHash(data)
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(is_space(data), out=inside[1:-1])
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cut = offsets[inside[offsets] & inside[offsets + 1]]  # a row ends inside a run
    starts[cut] = ends[cut] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    return Words(start, end, np.searchsorted(start, offsets), scramble(prefix.ranges(start, end)))


def pair_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of an ordered pair of hashes."""
    return scramble(left * _ODD + right)


def full_windows(offsets: np.ndarray, length: int) -> np.ndarray:
    """Which items start a window of ``length`` items that stays in their row."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1]) >= length


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` items lie in a window of ``length`` that begins at a marked item."""
    change = np.zeros(size + length + 1, np.int32)
    at = np.flatnonzero(starts)
    change[at] += 1
    change[at + length] -= 1
    return np.cumsum(change[:size]) > 0


def covered_between(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` items lie in any of the ranges ``starts`` to ``ends``, end exclusive."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change[:size]) > 0
