"""Stretches of text that repeat with a fixed period, such as loops of a model or a template.

Documents are cut into overlapping tiles, longer ones for longer periods.  A
tile compares its words with themselves some words further on, from regular
boundaries to both sides.  What it finds may be part of a longer run, so the
fragments are gathered by document and period and stitched where they overlap.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .buffers import PrefixHash, Words, covered_between, find_words, scramble, text_bytes, text_slices

SHORTEST, REPEATS = 24, 3
#: Words of the smallest tiles; periods under an eighth of a tile are sought in it.
TILE = 1 << 16
#: Texts beyond this size have their tiles dealt out to other tasks.
LONG_TEXT = 8 << 20
#: Distance between the boundaries from which the shortest periods are sought.
STEP = 8

TILES = "id {id}, text_hash long, n long, first long, low long, high long, words binary"
FRAGMENTS = "id {id}, text_hash long, period long, start long, end long"


@lru_cache(maxsize=2)
def smallest_factors(size: int) -> np.ndarray:
    """The smallest prime factor of every number below ``size``."""
    factors = np.arange(size)
    for p in range(2, int(size**0.5) + 1):
        if factors[p] == p:
            factors[p * p::p] = np.minimum(factors[p * p::p], p)
    return factors


def agreement(prefix: PrefixHash, left: np.ndarray, right: np.ndarray, limit: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words agree from each pair of places on, or before it, up to ``limit``."""
    agreed = np.zeros(len(left), np.int64)
    for step in (1 << s for s in reversed(range(int(limit.max(initial=0)).bit_length()))):
        at = np.flatnonzero(agreed + step <= limit)
        a, b = (p[at] - agreed[at] - step if back else p[at] + agreed[at] for p in (left, right))
        agreed[at[prefix.ranges(a, a + step) == prefix.ranges(b, b + step)]] += step
    return agreed


def has_shorter_period(prefix: PrefixHash, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Whether one period from ``at`` on repeats a part of itself; the words must agree for half a period more."""
    shorter, rest, factors = np.zeros(len(at), bool), period.copy(), smallest_factors(1 << int(period.max(initial=1)).bit_length())
    while len(open_ := np.flatnonzero((rest > 1) & ~shorter)):
        factor = factors[rest[open_]]
        moved = at[open_] + period[open_] // factor
        shorter[open_] = prefix.ranges(at[open_], at[open_] + period[open_]) == prefix.ranges(moved, moved + period[open_])
        rest[open_] //= factor
    return shorter


def fragments(words: np.ndarray, longest: int) -> np.ndarray:
    """``period``, ``start`` and ``end`` of all stretches with a repeat of ``STEP`` words or more, one row each.

    Periods of up to a third of ``longest`` are sought octave by octave: the
    words from every boundary on are compared with those a period later.
    """
    prefix, found, step = PrefixHash(words), [np.zeros((3, 0), np.int64)], STEP
    while step == STEP or REPEATS * step <= longest:
        windows = prefix.windows(step)
        boundary = np.repeat(windows[::step], step)
        at = step + np.flatnonzero(windows[step:] == boundary[:len(windows) - step])
        period = at % step + step
        if step == STEP:
            near = np.flatnonzero(windows == boundary[:len(windows)])
            near = near[near % step > 0]
            at, period = np.append(at, near), np.append(period, near % step)
        at = at - period
        whole = ~has_shorter_period(prefix, at, period)
        at, period = at[whole], period[whole]
        start = at - agreement(prefix, at, at + period, at, back=True)
        end = at + period + agreement(prefix, at, at + period, len(words) - at - period)
        found.append(np.unique(np.stack([period, start, end]), axis=1))
        step *= 2
    return np.concatenate(found, axis=1)


def cut(batches):
    """Tiles of each text: the whole text for the longest periods, shorter tiles for shorter ones."""
    def tiles(n: int, size: int):
        low = 1
        while size < n:
            yield from ((first, min(n, first + size), low, size // 8) for first in range(0, n - size // 4, size - size // 4))
            low, size = size // 8, 2 * size
        yield 0, n, low, n // REPEATS + 1

    for batch, size in batches:
        data, offsets = text_bytes(batch.column("text"))
        words = find_words(data, offsets)
        counts = np.diff(words.offsets)
        rows = [(row, n, *tile) for row, n in enumerate(counts.tolist()) if n >= SHORTEST for tile in tiles(n, size)]
        row, n, first, last, low, high = np.array(rows, np.int64).reshape(-1, 6).T
        start = words.offsets[row]
        binary = [words.hash[a:b].tobytes() for a, b in zip(start + first, start + last)]
        yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row)), batch.column("text_hash").take(pa.array(row)), *map(pa.array, (n, first, low, high)),
                                          pa.array(binary, pa.binary())], ["id", "text_hash", "n", "first", "low", "high", "words"])


def solve(tiles):
    """Fragments of runs in each tile; those that end inside it must be long enough."""
    for batch in tiles:
        parts = [np.frombuffer(w, np.uint64) for w in batch.column("words").to_pylist()]
        ends = scramble(np.arange(1, len(parts) + 1, dtype=np.uint64))  # one word after each tile that is nowhere else
        words = np.concatenate([x for part, end in zip(parts, ends) for x in (part, [end])] or [np.zeros(0, np.uint64)]).astype(np.uint64)
        sizes = np.array([len(p) for p in parts], np.int64)
        opens = np.cumsum(sizes + 1) - sizes - 1
        n, first, low, high = (batch.column(c).to_numpy() for c in ("n", "first", "low", "high"))
        period, start, end = fragments(words, int(sizes.max(initial=0)))
        tile = np.searchsorted(opens, start, side="right") - 1
        start, end = start - opens[tile] + first[tile], end - opens[tile] + first[tile]
        cut_off = ((start == first[tile]) & (start > 0)) | ((end == first[tile] + sizes[tile]) & (end < n[tile]))
        kept = (low[tile] <= period) & (period < high[tile]) & (cut_off | (end - start >= np.maximum(SHORTEST, REPEATS * period)))
        tile = pa.array(tile[kept])
        yield pa.RecordBatch.from_arrays([batch.column("id").take(tile), batch.column("text_hash").take(tile), *(pa.array(x[kept]) for x in (period, start, end))],
                                         ["id", "text_hash", "period", "start", "end"])


def stitched(pieces: DataFrame) -> DataFrame:
    """One row per run: fragments of one document and period that share a whole period are one."""
    same = Window.partitionBy("id", "text_hash", "period").orderBy("start", "end")
    reached = F.max("end").over(same.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(F.col("start") + F.col("period") <= reached, 0).otherwise(1)
    return (pieces.withColumn("_new", new).withColumn("_run", F.sum("_new").over(same.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("id", "text_hash", "period", "_run").agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"))
            .filter(F.col("length") >= F.greatest(F.lit(SHORTEST), REPEATS * F.col("period"))))


def joined_words(data: np.ndarray, words: Words, kept: np.ndarray) -> pa.Array:
    """Each row's kept words with one blank between them."""
    at = np.flatnonzero(kept)
    offsets = np.searchsorted(at, words.offsets)
    sizes = words.end[at] - words.start[at] + 1
    last = offsets[1:][np.diff(offsets) > 0] - 1
    sizes[last] -= 1
    ends = np.concatenate(([0], np.cumsum(sizes)))
    text = np.append(data, np.uint8(32))[np.repeat(words.start[at] - ends[:-1], sizes) + np.arange(ends[-1])]
    text[np.delete(ends[1:], last) - 1] = 32
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(ends[offsets].astype(np.int64)), pa.py_buffer(text)).cast(pa.string())


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", tile: int = TILE, long_text: int = LONG_TEXT) -> DataFrame:
    """Per row of ``docs`` its id, ``n_words``, ``runs`` and ``collapsed``: the text with every run cut to one period.

    A run is a stretch of 24 words or more that repeats its first ``period``
    words at least three times, the last time perhaps in part.  It is as long as
    the period holds, and has no shorter period.  ``runs`` holds their
    ``start`` (a word's number from 0), ``period`` and ``length``, by start and
    period.  ``collapsed`` joins the words left by single blanks.

    Words are separated by ASCII white space and compared by 64-bit hashes.
    Null and empty texts have no words and no runs.  Rows with equal id and text
    have equal results, and a null id is like any other.
    """
    source = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    kind = source.schema["id"].dataType.simpleString()
    tiles, pieces = TILES.format(id=kind), FRAGMENTS.format(id=kind)
    sized = lambda batches: ((batch, tile) for batch in text_slices(batches))
    long = F.octet_length("text") > long_text
    short = source.filter(~long).mapInArrow(lambda batches: solve(cut(sized(batches))), pieces)
    spread = source.filter(long).mapInArrow(lambda batches: cut(sized(batches)), tiles).repartition("id", "text_hash", "low", "first")
    runs = (stitched(short.union(spread.mapInArrow(lambda batches: solve(text_slices(batches, "words")), pieces)))
            .groupBy(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"))
            .agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs")))
    found = source.join(runs, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left").select(
        "id", "text", F.coalesce("runs", F.expr("CAST(array() AS array<struct<start: bigint, period: bigint, length: bigint>>)")).alias("runs"))

    def collapse(batches):
        for batch in text_slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            words, runs = find_words(data, offsets), batch.column("runs")
            start, period, length = (runs.flatten().field(f).to_numpy() for f in ("start", "period", "length"))
            start = start + np.repeat(words.offsets[:-1], runs.value_lengths().to_numpy())
            gone = covered_between(start + period, start + length, len(words.start))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(words.offsets), pa.int64()), runs, joined_words(data, words, ~gone)],
                                             ["id", "n_words", "runs", "collapsed"])

    schema = T.StructType([found.schema["id"], T.StructField("n_words", T.LongType()), found.schema["runs"], T.StructField("collapsed", T.StringType())])
    return found.mapInArrow(collapse, schema).withColumnRenamed("id", id_column)
