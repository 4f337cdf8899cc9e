"""Quality rules on how much of a text repeats itself.

Rolling hashes of several lengths of word windows show which stretches occur
more than once in the same text; the rules limit the share of characters inside
them and inside repeated lines.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .buffers import (
    PrefixHash, covered, find_words, full_windows, pair_hash, scramble, sums, text_bytes, text_slices,
)
from .own_names import keep_columns

#: Largest share of word characters that may lie in repeated windows, by words per window.
WINDOW_SHARES = {5: 0.15, 7: 0.13, 10: 0.10}
#: Largest share of word characters that may lie in lines equal to an earlier line.
LINE_SHARE = 0.30
SYMBOLS = b"#*$%&|<>"

#: The column that holds the measures; unlikely to clash with one of the table's own.
COLUMN = "_repetition"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars")


def found_twice(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = np.diff(keys[order]) == 0
    out = np.zeros(len(keys), bool)
    out[order] = same[1:] | same[:-1]
    return out


def seen_before(keys: np.ndarray) -> np.ndarray:
    """Which keys equal an earlier one."""
    out = np.ones(len(keys), bool)
    out[np.unique(keys, return_index=True)[1]] = False
    return out


def measure(texts: pa.Array, lengths: tuple[int, ...]) -> dict[str, np.ndarray]:
    """``MEASURES`` and, per window length n, ``dup_chars_n`` of each text."""
    data, offsets = text_bytes(texts)
    prefix = PrefixHash(data)
    words = find_words(data, offsets, prefix)
    row = words.rows()
    letters = np.concatenate(([0], np.cumsum(data & 0xC0 != 0x80)))  # code points, for text offsets
    chars = letters[words.end] - letters[words.start]
    table = np.zeros(256, bool)
    table[list(SYMBOLS)] = True
    out = {"n_words": np.diff(words.offsets), "word_chars": sums(chars, words.offsets),
           "n_symbols": sums(table[data], offsets)}

    breaks = np.union1d(np.flatnonzero(data == 10) + 1, offsets)
    starts, ends = breaks[:-1], breaks[1:]
    first, last = np.searchsorted(words.start, starts), np.searchsorted(words.start, ends)
    full = last > first
    starts, ends, first, last = starts[full], ends[full], first[full], last[full]
    ends = ends - (data[ends - 1] == 10)
    line_row = row[first]
    keys = pair_hash(line_row.astype(np.uint64), prefix.ranges(starts, ends) + (ends - starts).astype(np.uint64))
    again = seen_before(keys)
    in_words = np.concatenate(([0], np.cumsum(chars)))
    line_chars = (in_words[last] - in_words[first])[again]
    count = lambda rows, weights=None: np.bincount(rows, weights, len(texts)).astype(np.int64)
    out |= {"n_dup_lines": count(line_row[again]), "dup_line_chars": count(line_row[again], line_chars)}

    def window_keys(at: np.ndarray, length: int) -> np.ndarray:
        keys = row[at].astype(np.uint64)
        for step in range(length):
            keys = keys * np.uint64(0x9E3779B97F4A7C15) + words.hash[at + step]
        return scramble(keys)

    at = np.flatnonzero(full_windows(words.offsets, 3))
    repeated = np.zeros(len(row), bool)
    repeated[at[found_twice(window_keys(at, 3))]] = True
    out["n_repeat_words"] = sums(covered(repeated, 3, len(row)), words.offsets)
    for length in lengths:
        at = np.flatnonzero(repeated & full_windows(words.offsets, length))  # a repeated window starts with one
        longer = np.zeros(len(row), bool)
        longer[at[found_twice(window_keys(at, length))]] = True
        out[f"dup_chars_{length}"] = sums(covered(longer, length, len(row)) * chars, words.offsets)
    return out


def repetition_measures(docs: DataFrame, lengths: tuple[int, ...] = tuple(WINDOW_SHARES),
                        text_column: str = "text") -> DataFrame:
    """All columns of ``docs`` and a struct ``COLUMN`` with the measures of each whole text.

    ``lengths`` are window lengths of 3 words or more.  Words are runs of
    characters that are not ASCII white space.  A null text has no words.
    Rows are measured where they are read; nothing is shuffled.
    """
    docs = docs.drop(COLUMN)
    names = [*MEASURES, *(f"dup_chars_{n}" for n in lengths)]
    schema = T.StructType([*docs.schema.fields, T.StructField(
        COLUMN, T.StructType([T.StructField(n, T.LongType()) for n in names]))])

    def rows(batches):
        for batch in text_slices(batches, text_column):
            found = measure(batch.column(text_column), lengths)
            struct = pa.StructArray.from_arrays([pa.array(found[n], pa.int64()) for n in names], names)
            yield pa.RecordBatch.from_arrays([*batch.columns, struct], schema.names)

    return docs.mapInArrow(rows, schema)


def repeats_too_much(shares: Mapping[int, float] = WINDOW_SHARES, line_share: float = LINE_SHARE) -> F.Column:
    """True where repeated windows or lines hold more than their share of word characters."""
    chars = F.col(f"{COLUMN}.word_chars")
    bad = F.col(f"{COLUMN}.dup_line_chars") > line_share * chars
    for length, share in shares.items():
        bad = bad | (F.col(f"{COLUMN}.dup_chars_{length}") > share * chars)
    return bad


def too_short_or_repetitive(min_words: int = 50) -> F.Column:
    """True for texts under ``min_words`` or with over half their words in repeated 3-word windows."""
    words = F.col(f"{COLUMN}.n_words")
    return (words < min_words) | (100 * F.col(f"{COLUMN}.n_repeat_words") > 50 * words)


def keep_by_repetition(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass every rule, unchanged; null and empty texts go."""
    return keep_columns(docs, lambda plain, names: repetition_measures(plain, text_column=names[text_column])
                        .filter(~too_short_or_repetitive() & ~repeats_too_much()))
