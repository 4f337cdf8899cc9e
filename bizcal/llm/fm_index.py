"""A compressed full-text index over word numbers, for counting and locating phrases.

The index holds the last column of the sorted suffixes as a wavelet tree.  Its
ranks extend a phrase by one word to the left, so a search never looks at the
text, and walk from a suffix to the one before it, until its position is known.
"""

from __future__ import annotations

import numpy as np

#: Every so many positions, a suffix keeps its place in the text.
SAMPLE = 16


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order.  The last symbol must occur only once."""
    n, bits = len(symbols), int(symbols.max()).bit_length()
    span = 63 // bits
    padded, key = np.append(symbols, np.zeros(span, np.int64)), np.zeros(n, np.int64)
    for i in range(span):
        key = key << bits | padded[i:i + n]
    order, rank, slots = np.argsort(key), np.empty(n, np.int64), np.arange(n)
    key, at = key[order], order
    while True:
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        members = np.diff(np.append(first, len(key)))
        rank[at] = np.repeat(slots[first], members)
        slots = slots[np.repeat(members > 1, members)]
        if not len(slots):
            return order
        at = order[slots]
        key = rank[at] << 32 | rank[at + span]  # equal so far, so neither has reached the last symbol
        by = np.argsort(key)
        order[slots] = at = at[by]
        key, span = key[by], 2 * span


class WaveletTree:
    """Ranks of numbers below ``2**bits`` in a sequence: one bit of every number per level."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for shift in reversed(range(bits)):
            one = (values >> shift & 1).astype(bool)
            ones = np.zeros(len(values) + 1, np.int32)
            np.cumsum(one, out=ones[1:])
            self.levels.append((shift, ones, len(values) - int(ones[-1])))
            values = np.concatenate((values[~one], values[one]))

    def place(self, values: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the next ``values`` from ``at`` on stand once equal numbers are together."""
        for shift, ones, zeros in self.levels:
            before = ones[at]
            at = np.where(values >> shift & 1, zeros + before, at - before)
        return at

    def read(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers at ``at``, and their places as above."""
        values = np.zeros(len(at), np.int64)
        for _, ones, zeros in self.levels:
            before = ones[at]
            one = ones[at + 1] > before
            values, at = values << 1 | one, np.where(one, zeros + before, at - before)
        return values, at


class FmIndex:
    """Phrases in a sequence of numbers from 1 to ``alphabet``; 0 is a break that no phrase crosses.

    The sequence must begin and end with a break.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int):
        pause = symbols == 0
        pauses = int(pause.sum())
        order = suffix_order(np.where(pause, np.cumsum(pause), symbols + pauses))
        self.size, bits = len(symbols), alphabet.bit_length()
        self.tree = WaveletTree(symbols[order - 1].astype(np.int32), bits)
        numbers = np.arange(alphabet + 1)
        smaller = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=alphabet + 1))))[:-1]
        self.shift = smaller - self.tree.place(numbers, np.zeros(alphabet + 1, np.int64))
        kept = (np.arange(len(symbols)) % SAMPLE == 0) | np.append(True, pause[:-1])  # no walk crosses a break
        self.known = kept[order]
        self.rank = np.cumsum(self.known)
        self.positions = order[self.known]

    def search(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each phrase ``words[start:start + length]``, read from its end."""
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), self.size)
        open_, step = np.flatnonzero(lengths > 0), 1
        while len(open_):
            word = words[starts[open_] + lengths[open_] - step]
            low[open_] = first = self.tree.place(word, low[open_]) + self.shift[word]
            high[open_] = last = self.tree.place(word, high[open_]) + self.shift[word]
            open_, step = open_[(first < last) & (lengths[open_] > step)], step + 1
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text positions of sorted suffixes."""
        found, rows, steps = np.empty(len(rows), np.int64), rows.copy(), 0
        open_ = np.arange(len(rows))
        while len(open_):
            here = rows[open_]
            known = self.known[here]
            found[open_[known]] = self.positions[self.rank[here[known]] - 1] + steps
            open_, steps = open_[~known], steps + 1
            word, place = self.tree.read(here[~known])
            rows[open_] = place + self.shift[word]
        return found
