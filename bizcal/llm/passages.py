"""Removal of word passages that an earlier document holds, found by doubling windows.

Short windows are looked up first, at sampled places: of the short windows
inside each full one, the one with the smallest hash.  Equal passages choose
equal places, so nothing is missed.  Only windows that hold a short one found in
several documents are extended to twice its length and looked up again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .buffers import Words, covered, find_words, full_windows, pair_hash, text_bytes
from .shared_keys import ALONE, ASKED, LATER, answered, first_holders, marks_of, questions, text_blocks, with_answers

NO_ID = np.iinfo(np.int64).max


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all windows of ``length`` items, from windows of 1, 2, 4 ... items."""
    size = 1
    while size < length:
        step = min(size, length - size)
        hashes = pair_hash(hashes[:-step], hashes[step:]) if len(hashes) > step else hashes[:0]
        size += step
    return hashes


def window_minima(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of every ``length`` neighbours."""
    size = 1
    while size < length:
        step = min(size, length - size)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        size += step
    return values


class Passages:
    """The windows of a block's documents, level by level."""

    def __init__(self, docs: pa.Table, window: int):
        docs = docs.sort_by([("id", "ascending"), ("text", "ascending")]).combine_chunks()
        self.id_column, self.window = docs["id"], window
        self.data, offsets = text_bytes(docs["text"].combine_chunks())
        self.words: Words = find_words(self.data, offsets)
        ids = docs["id"].fill_null(NO_ID).to_numpy()[self.words.rows()]
        self.at = np.flatnonzero(full_windows(self.words.offsets, window) & (ids != NO_ID))
        self.ids = ids[self.at]
        short = (window + 1) // 2
        self.short = window_minima(window_hashes(self.words.hash, short), window - short + 1)[self.at]

    def first_level(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return first_holders(self.short, self.ids)

    def extend(self, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep windows whose short one is in several documents; their full hashes."""
        keys, _, several = self.first_level()
        alive = (several | (marks != ALONE))[np.searchsorted(keys, self.short)] if len(keys) else np.zeros(0, bool)
        self.at, self.ids = self.at[alive], self.ids[alive]
        self.full = window_hashes(self.words.hash, self.window)[self.at]
        return first_holders(self.full, self.ids)

    def removed_words(self, short_marks: np.ndarray, marks: np.ndarray) -> np.ndarray:
        """Which words lie in a window that a document with a smaller id holds too."""
        keys, first, _ = self.extend(short_marks)
        starts = np.zeros(len(self.words.hash), bool)
        if len(keys):
            key = np.searchsorted(keys, self.full)
            starts[self.at[(marks[key] == LATER) | (first[key] < self.ids)]] = True
        return covered(starts, self.window, len(starts))


def remove_passages(docs: DataFrame, window: int = 13, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``n_removed`` and ``kept``: the words left, joined by blanks.

    A word goes if it lies in a window of ``window`` words that also starts in
    a document with a smaller id; windows are judged on the input.  Words are
    runs of characters that are not ASCII white space, compared by 64-bit
    hashes.  Null and empty texts have no words.  Documents with a null id are
    kept whole and remove nothing; documents with the same id do not remove
    each other's words.
    """
    blocks, count = text_blocks(docs, id_column, text_column)

    def ask_short(texts: pa.Table) -> pa.Table:
        keys, ids, _ = Passages(texts, window).first_level()
        return questions(texts["block"][0].as_py(), keys, ids, count)

    def ask_full(texts: pa.Table, answers: pa.Table) -> pa.Table:
        keys, ids, _ = Passages(texts, window).extend(marks_of(answers))
        return questions(texts["block"][0].as_py(), keys, ids, count)

    def clean(texts: pa.Table, answers: pa.Table) -> pa.Table:
        level = answers["bucket"].to_numpy() >= count
        passages = Passages(texts, window)
        gone = passages.removed_words(marks_of(answers.filter(pa.array(~level))), marks_of(answers.filter(pa.array(level))))
        words, raw = passages.words, passages.data.tobytes()
        kept = []
        for a, b in zip(words.offsets[:-1], words.offsets[1:]):
            left = a + np.flatnonzero(~gone[a:b])
            kept.append(b" ".join(map(raw.__getitem__, map(slice, words.start[left].tolist(), words.end[left].tolist()))))
        total = np.concatenate(([0], np.cumsum(gone)))
        return pa.table([passages.id_column, pa.array(np.diff(words.offsets), pa.int64()),
                         pa.array(total[words.offsets[1:]] - total[words.offsets[:-1]], pa.int64()),
                         pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept"])

    short = answered(blocks.groupBy("block").applyInArrow(ask_short, ASKED))
    full = answered(with_answers(blocks, short, ask_full, ASKED))
    both = short.union(full.selectExpr("block", f"bucket + {count} AS bucket", "marks"))
    return with_answers(blocks, both, clean, "id long, n_words long, n_removed long, kept string").withColumnRenamed("id", id_column)
