"""Benchmark texts inside training documents, found by a full-text index per shard.

Each task indexes its documents in shards of bounded size and searches every
window of benchmark words in the index.  The places found are merged into spans
to remove.  Documents are never shuffled or compared with each other.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .buffers import Words, covered_between, find_words, sums, text_bytes, text_slices
from .fm_index import FmIndex
from .storage import stored

#: Benchmark text that is searched in one pass over the documents, and document text in one index.
PHRASE_BYTES, SHARD_BYTES = 4 << 20, 4 << 20

#: Letters and digits as they are compared, blanks for all other ASCII characters.
_SPELLED = np.full(256, 32, np.uint8)
for _kept in (range(48, 58), range(97, 123), range(128, 256)):
    _SPELLED[_kept] = _kept
_SPELLED[65:91] = np.arange(97, 123)

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
                      T.StructField("items", T.ArrayType(T.StringType())), T.StructField("spans", SPANS)])


def spelled_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Runs of letters and digits, ASCII capitals as small letters, and the bytes of all texts."""
    data, offsets = text_bytes(texts)
    return find_words(_SPELLED[data], offsets), data


class Phrases(NamedTuple):
    """Windows of benchmark items over one sequence of word numbers; ``vocabulary`` holds the words' hashes."""

    vocabulary: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    names: np.ndarray


def phrases_of(items: pa.Table, window: int) -> Phrases:
    """All windows of ``window`` words; an item of fewer words is one window, one without words has none."""
    words, _ = spelled_words(items["text"].combine_chunks())
    vocabulary, numbers = np.unique(words.hash, return_inverse=True)
    sizes = np.diff(words.offsets)
    windows = np.where(sizes > 0, np.maximum(sizes - window, 0) + 1, 0)
    owner = np.repeat(np.arange(len(sizes)), windows)
    starts = words.offsets[owner] + np.arange(len(owner)) - (np.cumsum(windows) - windows)[owner]
    names, item = np.unique(np.array(items["item"].to_pylist(), object), return_inverse=True)
    return Phrases(vocabulary, numbers + 1, starts, np.minimum(sizes, window)[owner], item[owner], names)


def indexed(words: Words, vocabulary: np.ndarray) -> tuple[FmIndex, np.ndarray]:
    """An index of all words in ``vocabulary``, and the word at each of its positions.

    Other words cannot be part of a phrase: each run of them is one break, as is the end of a text.
    """
    number = np.searchsorted(vocabulary, words.hash)
    at = np.flatnonzero(np.append(vocabulary, 0)[number] == words.hash)
    new = np.zeros(len(words.hash) + 1, bool)
    new[words.offsets] = True
    new = new[at] | (np.diff(at, prepend=-2) > 1)
    place = np.arange(len(at)) + np.cumsum(new)
    symbols, word = np.zeros((2, len(at) + int(new.sum()) + 1), np.int64)
    symbols[place], word[place] = number[at] + 1, at
    return FmIndex(symbols, len(vocabulary)), word


def occurrences(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """First word and phrase number of every place where a phrase occurs."""
    index, word = indexed(words, phrases.vocabulary)
    low, high = index.search(phrases.words, phrases.starts, phrases.lengths)
    count = np.maximum(high - low, 0)
    phrase = np.repeat(np.arange(len(count)), count)
    rows = np.arange(len(phrase)) - (np.cumsum(count) - count - low)[phrase]
    return word[index.locate(rows)], phrase


def find_in_shard(texts: pa.Array, phrases: Phrases, earlier: pa.Array | None = None) -> pa.StructArray:
    """``FOUND`` for each text; what an ``earlier`` search found is merged in."""
    words, data = spelled_words(texts)
    rows, offsets = len(texts), words.offsets
    at, phrase = occurrences(words, phrases)
    first, last = at, at + phrases.lengths[phrase]
    row = np.searchsorted(offsets, at, side="right") - 1
    pairs = np.unique(row * len(phrases.names) + phrases.items[phrase]) if len(at) else at
    row, names = pairs // max(1, len(phrases.names)), phrases.names[pairs % max(1, len(phrases.names))]

    character = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    begin, end = character[words.start], character[words.end]
    text_start = character[text_bytes(texts)[1]]
    if earlier is not None:
        lists, listed = earlier.field("spans"), earlier.field("items")
        base = np.repeat(text_start[:-1], np.diff(lists.offsets))
        spans = lists.flatten()
        first = np.append(first, np.searchsorted(begin, base + spans.field("start").to_numpy()))
        last = np.append(last, np.searchsorted(begin, base + spans.field("end").to_numpy()))
        row = np.append(row, np.repeat(np.arange(rows), np.diff(listed.offsets)))
        names = np.append(names, np.array(listed.flatten().to_pylist(), object))
        by = sorted(set(zip(row.tolist(), names.tolist())))
        row, names = np.array([r for r, _ in by], np.int64), np.array([n for _, n in by], object)

    hit = covered_between(first, last, len(words.hash))
    edge = np.zeros(len(hit) + 1, bool)
    edge[offsets] = True
    opens = np.flatnonzero(hit & (edge[:-1] | ~np.append(False, hit[:-1])[:len(hit)]))
    closes = np.flatnonzero(hit & (edge[1:] | ~np.append(hit[1:], False)[:len(hit)]))
    owner = np.searchsorted(offsets, opens, side="right") - 1
    listed = lambda owner, values: pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)), pa.int32()), values)
    spans = pa.StructArray.from_arrays([pa.array(begin[opens] - text_start[owner], pa.int64()),
                                        pa.array(end[closes] - text_start[owner], pa.int64())], ["start", "end"])
    return pa.StructArray.from_arrays([pa.array(np.diff(offsets), pa.int64()), pa.array(sums(hit, offsets)),
                                       listed(row, pa.array(names, pa.string())), listed(owner, spans)], FOUND.names)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text: str = "text", keep_text: bool = False,
                       phrase_bytes: int = PHRASE_BYTES) -> DataFrame:
    """Per row of ``docs`` its id, ``n_words``, ``n_hit``, ``items`` and ``spans``, and with ``keep_text`` its ``text``.

    A window is ``window`` consecutive words of a benchmark item; an item of
    fewer words is one window.  Words are runs of letters and digits, where
    every character beyond ASCII counts as a letter and ASCII capitals as small
    ones.  ``n_hit`` counts the words inside any occurrence of a window,
    ``spans`` holds the character ranges of their runs (end exclusive), and
    ``items`` the ids of the items found, as sorted strings.

    Null and empty texts have no words.  Items with the same id count as one,
    and so do all items without an id, as ``(none)``.  Rows are never merged,
    so repeated and null document ids are fine.  A benchmark of more than
    ``phrase_bytes`` is searched in several passes over the documents.
    """
    items = benchmark.select(F.coalesce(F.col(item_column).cast("string"), F.lit("(none)")).alias("item"), F.col(item_text).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // phrase_bytes
    part = F.pmod(F.xxhash64("item", "text"), F.lit(passes))
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    for number in range(passes):
        phrases = phrases_of(items.filter(part == number).toArrow(), window)
        again, carry = number > 0, keep_text or number < passes - 1
        schema = T.StructType([found.schema["id"], *([found.schema["text"]] if carry else []), T.StructField("found", FOUND)])

        def search(batches, phrases=phrases, again=again, schema=schema):
            for batch in text_slices(batches, limit=SHARD_BYTES):
                result = find_in_shard(batch.column("text"), phrases, batch.column("found") if again else None)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in schema.names[:-1]), result], schema.names)

        found = found.mapInArrow(search, schema)
        if number < passes - 1:
            found = stored(found, "contamination")
    return found.select(F.col("id").alias(id_column), *(["text"] if keep_text else []), "found.*")


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the characters of sorted, separate ``spans``."""
    start = F.struct(F.lit("").alias("kept"), F.lit(0).cast("long").alias("at"))
    step = lambda done, span: F.struct(
        F.concat(done["kept"], F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))).alias("kept"),
        span["end"].alias("at"))
    return F.aggregate(spans, start, step, lambda done: F.concat(done["kept"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
