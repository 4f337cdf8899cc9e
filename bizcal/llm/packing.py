"""Best-fit packing of tokenized documents into sequences of a fixed length.

Sequences are filled by minimum bin slack: the longest piece left opens a
sequence, and a subset-sum over the lengths still available finds the fullest
way to complete it.  Only the number of pieces of each length matters for that,
so the plan is made from a table of at most one row per length and says how
often each combination is used.  The pieces then find their places by their
number among the pieces of equal length.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import literal_table
from .buffers import text_slices
from .pretokens import as_strings, piece_ids, pretokens
from .storage import stored

PIECES_PER_GROUP = 50_000
MOST_GROUPS = 4096

PLAN_SCHEMA = T.StructType([
    T.StructField("length", T.LongType()),
    T.StructField("from_number", T.LongType()),  # first piece of this length in the combination
    T.StructField("to_number", T.LongType()),
    T.StructField("per_sequence", T.LongType()),
    T.StructField("first_sequence", T.LongType()),
    T.StructField("first_offset", T.LongType()),
])


class Combination(NamedTuple):
    """Lengths that share a sequence, with how many of each, and the number of such sequences."""

    lengths: dict[int, int]
    sequences: int


def fullest_subset(available: dict[int, int], room: int) -> dict[int, int]:
    """The lengths, each at most as often as available, whose sum comes closest to ``room``.

    Bit s of ``reached`` says that some choice sums to s.  Lengths are tried
    from long to short, and the choice is traced back from short to long, so
    long pieces are used where sums tie and short ones stay for later gaps.
    """
    keep = (1 << (room + 1)) - 1
    reached, before = 1, []
    for length in sorted((x for x in available if x <= room), reverse=True):
        for _ in range(min(available[length], room // length)):
            wider = (reached | reached << length) & keep
            if wider == reached:
                break
            before.append((length, reached))
            reached = wider
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, earlier in reversed(before):
        if not earlier >> total & 1:
            chosen[length] = chosen.get(length, 0) + 1
            total -= length
    return chosen


def minimum_slack_plan(counts: dict[int, int], capacity: int) -> list[Combination]:
    """Combinations that use every piece once; each is repeated while its lengths last."""
    left, plan = {k: n for k, n in counts.items() if n}, []
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        chosen = fullest_subset({k: n for k, n in rest.items() if n}, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[k] // n for k, n in chosen.items())
        plan.append(Combination(chosen, times))
        for k, n in chosen.items():
            left[k] -= n * times
            if not left[k]:
                del left[k]
    return plan


def plan_rows(plan: list[Combination]) -> list[tuple[int, ...]]:
    """The plan as ranges of piece numbers per length; see ``PLAN_SCHEMA``."""
    rows, used, sequence = [], {}, 0
    for lengths, times in plan:
        offset = 0
        for length, n in sorted(lengths.items(), reverse=True):
            start = used.get(length, 0)
            used[length] = start + n * times
            rows.append((length, start, used[length], n, sequence, offset))
            offset += length * n
        sequence += times
    return rows


def pack(pieces: DataFrame, capacity: int, key_columns: list[str], length_column: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset``: a place for each row in sequences of ``capacity``.

    Rows of no length, of a null length or longer than ``capacity`` get nulls.
    ``key_columns`` tell rows apart; equal rows are interchangeable, so each
    still gets its own place.  Rows are numbered within their length in groups
    by a hash of the key, so that a length that most rows share is spread over
    tasks.  ``pieces`` is read twice and should be a stored table.
    """
    spark = pieces.sparkSession
    length = F.col(length_column).cast("long")
    usable = length.between(1, capacity)
    total = pieces.filter(usable).count()
    groups = min(MOST_GROUPS, 1 + total // PIECES_PER_GROUP)
    keyed = pieces.withColumns({
        "_length": F.when(usable, length),
        "_group": F.pmod(F.xxhash64(*key_columns), F.lit(groups)),
        "_tie": F.xxhash64(F.lit("tie"), *key_columns),
    })
    sizes = (keyed.filter("_length IS NOT NULL").groupBy("_length", "_group").agg(F.count("*").alias("_size")))
    earlier = Window.partitionBy("_length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_length", "_group", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    counts = {r[0]: r[1] for r in sizes.groupBy("_length").agg(F.sum("_size")).collect()}  # one row per length
    plan = literal_table(spark, plan_rows(minimum_slack_plan(counts, capacity)) or [(0, 0, 0, 1, 0, 0)], PLAN_SCHEMA)
    plan = plan.select(*[F.col(c).alias(f"_p_{c}") for c in plan.columns])

    within = Window.partitionBy("_length", "_group").orderBy("_tie")
    numbered = (
        keyed.withColumn("_row", F.row_number().over(within) - 1)
        .join(starts, ["_length", "_group"], "left")
        .withColumn("_number", F.col("_row") + F.col("_before"))
    )
    place = F.col("_number") - F.col("_p_from_number")
    return (
        numbered.join(F.broadcast(plan), (F.col("_length") == F.col("_p_length"))
                      & (F.col("_number") >= F.col("_p_from_number")) & (F.col("_number") < F.col("_p_to_number")), "left")
        .select(*pieces.columns,
                (F.col("_p_first_sequence") + F.floor(place / F.col("_p_per_sequence"))).cast("long").alias("sequence_id"),
                (F.col("_p_first_offset") + place % F.col("_p_per_sequence") * F.col("_length")).cast("long").alias("offset"))
    )


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0,
                 id_column: str = "doc_id", text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """Each document's tokens and ``end_id``, cut into pieces of at most ``capacity``.

    Returns ``id``, ``piece`` (from 0), ``start`` (the document's tokens before
    it), ``length`` and ``ids_crc32``, the checksum of its ids as little-endian
    32-bit numbers; ``with_ids`` adds the ids.  Only the last piece of a
    document may be shorter than ``capacity``.  A null or empty text is one
    piece that holds ``end_id``.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = T.StructType([
        source.schema["id"], T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType())]
        + [T.StructField("ids", T.ArrayType(T.IntegerType()))] * with_ids)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        for batch in text_slices(batches):
            distinct, codes, first = pretokens(batch.column("text"))
            parts = np.array([*piece_ids(tokenizer_path)(as_strings(distinct)), end], object)
            rows, piece, start, length, crc, ids = [], [], [], [], [], []
            for row, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
                tokens = b"".join(parts[codes[a:b]]) + end
                for n, at in enumerate(range(0, len(tokens), 4 * capacity)):
                    part = tokens[at:at + 4 * capacity]
                    rows.append(row), piece.append(n), start.append(at // 4)
                    length.append(len(part) // 4), crc.append(zlib.crc32(part))
                    if with_ids:
                        ids.append(np.frombuffer(part, "<i4"))
            columns = [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                       pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(ids, pa.list_(pa.int32()))] * with_ids, schema.names)

    return source.mapInArrow(cut, schema).withColumnRenamed("id", id_column)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                   id_column: str = "doc_id", text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """``token_pieces`` of every document, each with its ``sequence_id`` and ``offset``."""
    pieces = stored(token_pieces(docs, tokenizer_path, capacity, end_id, id_column, text_column, with_ids), "pieces")
    return pack(pieces, capacity, [id_column, "piece"])
