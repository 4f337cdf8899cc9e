"""Stored tables as a folder of versions, switched by finishing a write.

A table's folder holds one folder ``v=<number>`` per version.  Spark marks a
version as finished when its last file is in place, and readers use the newest
finished one.  A job that stops halfway therefore changes nothing: readers keep
the version before it, and the next run writes a further one.  Old versions
are never removed here; how long to keep them is up to the table's owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _versions(spark: SparkSession, table: str) -> dict[int, bool]:
    """Each version's number and whether it is finished."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [status.getPath() for status in fs.listStatus(root)] if fs.exists(root) else []
    return {int(p.getName()[2:]): fs.exists(p.suffix("/_SUCCESS")) for p in found if p.getName().startswith("v=")}


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    return sorted(v for v, finished in _versions(spark, table).items() if finished)


def read_latest(spark: SparkSession, table: str, schema: T.StructType, before: int | None = None) -> DataFrame | None:
    """The newest finished version (below ``before`` when given), or None."""
    versions = [v for v in committed_versions(spark, table) if before is None or v < before]
    if not versions:
        return None
    return spark.read.schema(schema).parquet(f"{table}/v={versions[-1]}")


def write_next(df: DataFrame, table: str) -> DataFrame:
    """Write ``df``, which may read the table's current version, as its next one and return that."""
    version = max(_versions(df.sparkSession, table), default=-1) + 1
    df.write.parquet(f"{table}/v={version}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{table}/v={version}")
