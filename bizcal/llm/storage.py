"""Intermediate tables of an operator, written to the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ..sources.tables import output_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of its own and read it back.

    The result no longer depends on the executors that computed it, and later
    steps that use it more than once read it instead of computing it again.
    """
    spark = df.sparkSession
    path = output_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
