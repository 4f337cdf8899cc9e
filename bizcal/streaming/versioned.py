"""Keyed tables updated from micro-batches, safe to replay.

A table is a folder of versions ``v=<batch_id>``; each micro-batch writes the
next version from the previous committed one plus its own rows.  Spark replays
the last uncommitted batch after a restart with the same id, which simply
rewrites that version, so no row is lost or applied twice.  Readers use the
highest version that finished writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..sources.versions import committed_versions, read_latest


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_version(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table}/v={batch_id}")


def read_current(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    latest = read_latest(spark, table, schema)
    return latest if latest is not None else spark.createDataFrame([], schema)


# Bucketed tables ---------------------------------------------------------------
# A large keyed table is split into buckets by a hash of its key.  Version
# folder ``v=<batch_id>`` holds ``_bucket=<b>`` folders for only the buckets that
# batch touched; the current table is, per bucket, the newest committed version
# that holds it.  A micro-batch therefore rewrites the buckets its keys fall in,
# not the whole table, and a replayed batch rewrites its own version folder.

BUCKET = "_bucket"


def bucket_of(key_cols, buckets: int):
    from pyspark.sql import functions as F

    return F.pmod(F.xxhash64(*key_cols), F.lit(buckets)).cast("int")


def _bucket_paths(spark: SparkSession, table: str, before: int | None = None) -> dict[int, str]:
    """Per bucket, the folder of its newest committed version (below ``before``)."""
    fs, _ = _fs(spark, table)
    jvm = spark.sparkContext._jvm
    chosen: dict[int, str] = {}
    for v in reversed(committed_versions(spark, table)):
        if before is not None and v >= before:
            continue
        vdir = jvm.org.apache.hadoop.fs.Path(f"{table}/v={v}")
        for st in fs.listStatus(vdir):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(f"{BUCKET}="):
                b = int(name.split("=", 1)[1])
                chosen.setdefault(b, f"{table}/v={v}/{name}")
    return chosen


def read_buckets(
    spark: SparkSession, table: str, schema: T.StructType, buckets=None, before: int | None = None
) -> DataFrame | None:
    """Rows of the chosen buckets (all when None) as of the newest committed
    versions below ``before``; None when there are none."""
    paths = _bucket_paths(spark, table, before)
    if buckets is not None:
        paths = {b: p for b, p in paths.items() if b in set(buckets)}
    if not paths:
        return None
    return spark.read.schema(schema).parquet(*paths.values())


def write_buckets(df: DataFrame, table: str, batch_id: int) -> None:
    """Write the touched buckets of one batch as version ``batch_id``."""
    df.write.mode("overwrite").partitionBy(BUCKET).parquet(f"{table}/v={batch_id}")


def read_bucketed_current(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    current = read_buckets(spark, table, schema)
    return current if current is not None else spark.createDataFrame([], schema)
