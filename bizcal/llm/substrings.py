"""Removal of byte strings that occur earlier in the corpus, by sorted suffixes.

Every window of bytes has an anchor, its short string with the smallest hash.
Neighbouring windows with the same anchor form a piece, and equal windows have
equal anchors.  Blocks of documents first exchange hashes of anchors and pieces.
This settles pieces that an earlier document holds as a whole, and those whose
anchor occurs in no other piece.  The windows of the rest, mostly where copied
text begins and ends, are sorted as suffixes, and the blocks exchange one hash
for each distinct window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .buffers import PrefixHash, covered, full_windows, pair_hash, scramble, text_bytes
from .passages import window_minima
from .shared_keys import ANSWERED, ASKED, LATER, answer, answered, first_holders, marks_of, questions, text_blocks, with_answers
from .storage import stored
from .suffixes import repeats_previous, sort_suffixes

BLOCK_BYTES = 2 << 20


def differing(asked: pa.Table) -> pa.Table:
    """Marks the anchors that have different pieces."""
    keys = [np.frombuffer(x, np.uint64) for x in asked["keys"].to_pylist()]
    flat, pieces = np.concatenate(keys), np.concatenate([np.frombuffer(x, np.int64) for x in asked["ids"].to_pylist()])
    distinct, _, several = first_holders(flat, pieces)
    marks = several[np.searchsorted(distinct, flat)].astype(np.uint8)
    parts = np.split(marks, np.cumsum([len(k) for k in keys])[:-1])
    return pa.table([asked["block"], asked["bucket"], pa.array([p.tobytes() for p in parts], pa.binary())], ["block", "bucket", "marks"])


def moved(asked: pa.Table, by: int) -> pa.Table:
    """The same questions in buckets with higher numbers."""
    return asked.set_column(1, "bucket", pa.array(asked["bucket"].to_numpy() + by, pa.int64()))


class Pieces:
    """The pieces of a block's documents, ordered by document id and place."""

    def __init__(self, docs: pa.Table, length: int):
        docs = docs.sort_by([("id", "ascending"), ("text", "ascending")]).combine_chunks()
        self.id_column, self.length = docs["id"], length
        self.data, self.offsets = text_bytes(docs["text"].combine_chunks())
        self.prefix = PrefixHash(self.data)
        known = self.offsets[len(docs) - docs["id"].null_count]  # documents without an id come last
        at = np.flatnonzero(full_windows(self.offsets, length)[:known])
        short = length // 4
        hashes = scramble(self.prefix.ranges(np.arange(max(0, len(self.data) - short + 1)), np.arange(short, max(short, len(self.data) + 1))))
        placed = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
        anchor = (window_minima(placed, length - short + 1)[at] & np.uint64(2**32 - 1)).astype(np.int64)
        begins = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (np.diff(at) > 1))) if len(at) else at
        self.start, self.windows = at[begins], np.diff(np.append(begins, len(at)))
        self.anchor = hashes[anchor[begins]]
        self.piece = pair_hash(self.anchor, self.prefix.ranges(self.start, self.start + self.windows + length - 1))
        self.row_ids = docs["id"].fill_null(0).to_numpy()
        self.ids = self.ids_at(self.start)
        self.pieces, self.first, self.which = np.unique(self.piece, return_index=True, return_inverse=True)
        self.anchors, held, self.several = first_holders(self.anchor, self.piece.view(np.int64))
        self.held = np.where(self.several, 0, held)

    def ids_at(self, at: np.ndarray) -> np.ndarray:
        return self.row_ids[np.searchsorted(self.offsets, at, side="right") - 1]

    def ask(self, block: int, buckets: int) -> pa.Table:
        """Which anchors have other pieces, and which pieces an earlier document holds."""
        return pa.concat_tables([questions(block, self.anchors, self.held, buckets),
                                 moved(questions(block, self.pieces, self.ids[self.first], buckets), buckets)])

    def settle(self, anchor_marks: np.ndarray, piece_marks: np.ndarray) -> None:
        """Find the pieces that occur earlier, and sort the windows of those that remain open."""
        earlier = self.first[self.which] != np.arange(len(self.piece))
        if len(self.pieces):
            earlier |= piece_marks[self.which] == LATER
        mixed = (self.several | (anchor_marks > 0))[np.searchsorted(self.anchors, self.anchor)] if len(self.anchors) else earlier
        self.repeated = windows_of(self.start[earlier], self.windows[earlier])
        at = windows_of(self.start[mixed & ~earlier], self.windows[mixed & ~earlier])
        self.suffixes = sort_suffixes(self.data, self.prefix, at, self.length)
        self.again = repeats_previous(self.data, self.prefix, self.suffixes, self.length)
        self.fresh = self.suffixes[~self.again]
        self.hashes = scramble(self.prefix.ranges(self.fresh, self.fresh + self.length))

    def ask_windows(self, block: int, buckets: int) -> pa.Table:
        """Which of the sorted distinct windows an earlier document holds."""
        keys, ids, _ = first_holders(self.hashes, self.ids_at(self.fresh))
        return questions(block, keys, ids, buckets)

    def removed(self, window_marks: np.ndarray) -> np.ndarray:
        """Which bytes lie in a window that occurs earlier."""
        starts = np.zeros(len(self.data), bool)
        starts[self.repeated] = True
        if len(self.fresh):
            later = window_marks[np.searchsorted(np.unique(self.hashes), self.hashes)] == LATER
            starts[self.suffixes[self.again | later[np.cumsum(~self.again) - 1]]] = True
        return covered(starts, self.length, len(starts))


def windows_of(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The positions of all windows of some pieces, in order."""
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())


def remove_substrings(docs: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``: the UTF-8 bytes left, as binary.

    A byte goes if it lies in a string of ``length`` bytes (32 or more) that
    also starts earlier: in a document with a smaller id, or further ahead in
    the same one.  Strings are judged on the input and may overlap; ``n_spans``
    counts the maximal runs removed.  Documents with the same id count as one,
    in the order of their texts, but no string crosses from one to the next.
    Documents with a null id are kept whole and remove nothing.  Null texts are
    empty.
    """
    if length < 32:
        raise ValueError("length must be 32 or more")
    blocks, count = text_blocks(docs, id_column, text_column, BLOCK_BYTES)

    def ask(texts: pa.Table) -> pa.Table:
        return Pieces(texts, length).ask(texts["block"][0].as_py(), count)

    def reply(asked: pa.Table) -> pa.Table:
        return (differing if asked["bucket"][0].as_py() < count else answer)(asked)

    def settled(texts: pa.Table, answers: pa.Table) -> tuple[Pieces, np.ndarray]:
        level = answers["bucket"].to_numpy() // count
        marks = [marks_of(answers.filter(pa.array(level == i))) for i in range(3)]
        pieces = Pieces(texts, length)
        pieces.settle(marks[0], marks[1])
        return pieces, marks[2]

    def ask_windows(texts: pa.Table, answers: pa.Table) -> pa.Table:
        return settled(texts, answers)[0].ask_windows(texts["block"][0].as_py(), count)

    def clean(texts: pa.Table, answers: pa.Table) -> pa.Table:
        pieces, marks = settled(texts, answers)
        gone, offsets = pieces.removed(marks), pieces.offsets
        rows = [(gone[a:b], pieces.data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        return pa.table([pieces.id_column, pa.array(np.diff(offsets), pa.int64()), pa.array([int(g.sum()) for g, _ in rows], pa.int64()),
                         pa.array([int(g[:1].sum() + (g[1:] & ~g[:-1]).sum()) for g, _ in rows], pa.int64()),
                         pa.array([d[~g].tobytes() for g, d in rows], pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    first = stored(blocks.groupBy("block").applyInArrow(ask, ASKED).groupBy("bucket").applyInArrow(reply, ANSWERED), "pieces")
    windows = answered(with_answers(blocks, first, ask_windows, ASKED))
    both = first.union(windows.selectExpr("block", f"bucket + {2 * count} AS bucket", "marks"))
    return with_answers(blocks, both, clean, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_column)
