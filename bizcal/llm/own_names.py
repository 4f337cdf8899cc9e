"""Steps that add columns for their own use, on tables whose columns may have the same names."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_columns(docs: DataFrame, step: Callable[[DataFrame, Mapping[str, str]], DataFrame]) -> DataFrame:
    """What ``step`` makes of ``docs``, with the columns of ``docs`` and no others.

    The step sees the columns under plain names, ``c0``, ``c1`` and so on, and
    gets a mapping from the real ones, so nothing it adds can clash with them.
    """
    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    names = dict(zip(docs.columns, plain.columns))
    return step(plain, names).select(*(F.col(c).alias(name) for name, c in names.items()))
