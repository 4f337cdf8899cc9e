"""Which hash keys of a block of documents occur in other documents, and in earlier ones.

Documents meet in blocks of bounded size.  A block asks about each of its keys
once, with the smallest document id that holds it, so a key that is everywhere
costs one entry per block.  Keys are dealt to buckets by value; a bucket marks
every entry and sends the marks back in the order of the keys.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
ASKED = "block long, bucket long, keys binary, ids binary"
ANSWERED = "block long, bucket long, marks binary"

ALONE, SHARED, LATER = 0, 1, 2  # only here; elsewhere too; in a document with a smaller id too


def text_blocks(docs: DataFrame, id_column: str, text_column: str, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``id``, ``text`` and ``block``, and the number of blocks of about ``block_bytes``."""
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    return source.withColumn("block", F.pmod(F.xxhash64("id", F.when(F.col("id").isNull(), F.col("text"))), F.lit(blocks))), blocks


def first_holders(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the smallest id of each, and whether several ids hold it."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    end = np.append(start[1:], len(keys))[:len(start)] - 1
    return keys[start], ids[start], ids[start] != ids[end]


def questions(block: int, keys: np.ndarray, ids: np.ndarray, buckets: int) -> pa.Table:
    """Entries for the distinct, ordered ``keys``, one row per bucket."""
    width = -(-2**64 // buckets)
    bucket = (keys // np.uint64(min(width, 2**64 - 1))).astype(np.int64)
    cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(keys) else np.zeros(0, int)
    spans = list(zip(cuts, [*cuts[1:], len(keys)]))
    return pa.table([
        pa.array([block] * len(spans), pa.int64()), pa.array(bucket[cuts], pa.int64()),
        pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()), pa.array([ids[a:b].tobytes() for a, b in spans], pa.binary()),
    ], ["block", "bucket", "keys", "ids"])


def answer(asked: pa.Table) -> pa.Table:
    """Marks for every entry of a bucket."""
    keys = [np.frombuffer(x, np.uint64) for x in asked["keys"].to_pylist()]
    ids = np.concatenate([np.frombuffer(x, np.int64) for x in asked["ids"].to_pylist()])
    flat = np.concatenate(keys)
    distinct, first, _ = first_holders(flat, ids)
    at = np.searchsorted(distinct, flat)
    marks = np.where(first[at] < ids, LATER, np.where(np.bincount(at)[at] > 1, SHARED, ALONE)).astype(np.uint8)
    parts = np.split(marks, np.cumsum([len(k) for k in keys])[:-1])
    return pa.table([asked["block"], asked["bucket"], pa.array([p.tobytes() for p in parts], pa.binary())], ["block", "bucket", "marks"])


def answered(asked: DataFrame) -> DataFrame:
    return asked.groupBy("bucket").applyInArrow(answer, ANSWERED)


def marks_of(answers: pa.Table) -> np.ndarray:
    """A block's marks in the order of its distinct keys."""
    return np.frombuffer(b"".join(answers.sort_by("bucket")["marks"].to_pylist()), np.uint8)


def with_answers(blocks: DataFrame, answers: DataFrame, function: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Each block's documents together with the answers to its questions."""
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(function, schema)
