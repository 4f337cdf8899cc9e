"""Token counts of documents, from the counts of their distinct pre-tokens."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .buffers import text_bytes, text_slices
from .pretokens import as_strings, piece_counter, pretokens

SLICE_BYTES = 16 << 20


def row_token_counts(texts: pa.Array, tokenizer_path: str, counter=piece_counter) -> np.ndarray:
    """Tokens of each text: pre-token frequencies per row, joined to pieces per pre-token."""
    distinct, codes, first = pretokens(texts)
    if not len(codes):
        return np.zeros(len(texts), np.int64)
    pieces = np.array(counter(tokenizer_path)(as_strings(distinct)), np.int64)
    rows = np.repeat(np.arange(len(texts)), np.diff(first))
    keys, frequency = np.unique(rows * len(distinct) + codes, return_counts=True)
    row, code = np.divmod(keys, len(distinct))
    return np.bincount(row, weights=frequency * pieces[code], minlength=len(texts)).astype(np.int64)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``id``, ``n_bytes`` and ``n_tokens`` of every row's whole text.

    Each distinct pre-token of a batch is tokenized once; its count meets the
    per-row frequencies as numbers, and no token id leaves the tokenizer.
    Nothing is shuffled.  A null or empty text has no bytes and no tokens.
    Repeated rows and null ids are kept, and other columns are ignored.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = T.StructType([source.schema["id"], T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])

    def count(batches):
        for batch in text_slices(batches, limit=SLICE_BYTES):
            texts = batch.column("text")
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(text_bytes(texts)[1])),
                 pa.array(row_token_counts(texts, tokenizer_path))], schema.names)

    return source.mapInArrow(count, schema).withColumnRenamed("id", id_column)
