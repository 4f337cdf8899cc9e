"""Sorted suffixes of a byte buffer, compared by hashes.

Polynomial hashes of prefixes tell whether two byte ranges are equal, so a
binary search finds how far two suffixes agree.  A merge sort that compares
this way needs a logarithmic number of hash comparisons per pair of suffixes.
"""

from __future__ import annotations

import numpy as np

from .buffers import PrefixHash

VERIFIED_AT_ONCE = 1 << 16


def common_extension(prefix: PrefixHash, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
    """How many bytes, up to ``length``, agree from each pair of positions on."""
    agreed = np.zeros(len(left), np.int64)
    for step in (1 << s for s in reversed(range(length.bit_length()))):
        at = np.flatnonzero(agreed + step <= length)
        a, b = left[at] + agreed[at], right[at] + agreed[at]
        agreed[at[prefix.ranges(a, a + step) == prefix.ranges(b, b + step)]] += step
    return agreed


def sort_suffixes(data: np.ndarray, prefix: PrefixHash, at: np.ndarray, length: int) -> np.ndarray:
    """The positions ``at`` by the ``length`` bytes that follow each; equal ones stay in their order.

    Every position must have ``length`` bytes after it, eight or more.  The
    first eight are sorted as numbers; suffixes that agree in them are merged.
    """
    head = np.zeros(len(at), np.uint64)
    for i in range(8):
        head = head << np.uint64(8) | data[at + i]
    order = np.argsort(head, kind="stable")
    at, head = at[order], head[order]
    first = np.searchsorted(head, head)
    last = np.searchsorted(head, head, side="right")
    width = 1
    while True:
        here = np.flatnonzero(last - first > width)
        if not len(here):
            return at
        base, end = first[here], last[here]
        run, place = np.divmod(here - base, width)
        start = np.minimum(base + (run ^ 1) * width, end)
        low, high = start.copy(), np.minimum(start + width, end)
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            other, own = at[middle], at[here[open_]]
            agreed = common_extension(prefix, other, own, length)
            equal, step = agreed == length, np.minimum(agreed, length - 1)
            before = np.where(equal, run[open_] % 2 == 1, data[other + step] < data[own + step])
            low[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
        merged = at.copy()
        merged[base + (run & ~1) * width + place + low - start] = at[here]
        at, width = merged, 2 * width


def repeats_previous(data: np.ndarray, prefix: PrefixHash, ordered: np.ndarray, length: int) -> np.ndarray:
    """Which sorted suffixes agree with the one before them in ``length`` bytes, checked on the bytes themselves."""
    same = np.zeros(len(ordered), bool)
    same[1:] = prefix.ranges(ordered[1:], ordered[1:] + length) == prefix.ranges(ordered[:-1], ordered[:-1] + length)
    found, span = np.flatnonzero(same), np.arange(length)
    for i in range(0, len(found), VERIFIED_AT_ONCE):
        some = found[i:i + VERIFIED_AT_ONCE]
        same[some] = (data[ordered[some][:, None] + span] == data[ordered[some - 1][:, None] + span]).all(axis=1)
    return same
