"""Reading source tables and storing results.

Sources are Parquet tables named ``<root>/<name>.parquet``.  They are read with
their declared schemas, so Catalyst prunes columns and pushes filters into the
scan.  Loads of new feeds also check every file with ``require_declared_schema``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import SOURCE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet``; declared schema when one is known."""
    reader = spark.read
    schema = SOURCE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def require_declared_schema(spark: SparkSession, root: str, name: str) -> None:
    """Fail unless every file of a source table has exactly the declared columns and types.

    Spark reads a column that a file lacks as NULL, so a plain read cannot tell.
    One pass over the footers finds other names and types.  A column that only
    some files lack is sought in those files alone where it holds no value.
    """
    path, declared = table_path(root, name), SOURCE_SCHEMAS[name]
    wanted = {f.name: f.dataType for f in declared.fields}

    def compare(schema: T.StructType, where: str) -> None:
        found = {f.name: f.dataType for f in schema.fields}
        wrong = sorted(c for c in {**wanted, **found} if wanted.get(c) != found.get(c))
        if wrong:
            raise ValueError(f"{where} does not match the declared schema of {name} in {', '.join(wrong)}")

    compare(spark.read.option("mergeSchema", "true").parquet(path).schema, path)
    table = read_table(spark, root, name)
    filled = table.groupBy(F.col("_metadata.file_path").alias("file")).agg(*(F.count(c).alias(c) for c in wanted))
    without = F.least(*(F.col(c) for c in wanted)) == 0
    for row in filled.filter(without).select("file").toLocalIterator():
        compare(spark.read.parquet(row["file"]).schema, row["file"])


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a session with a local master may run without one; it then gets a
    fresh folder of its own, since on one machine local disk is shared by all
    its executors.  A cluster session without the setting is an error, as a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set for this session")
        import tempfile

        path = tempfile.mkdtemp(prefix="bizcal-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    return path.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_dir(spark), *parts])


def source_key(source: str) -> str:
    """A short stable name for an input location, so that tables derived from
    different sources never share a folder."""
    import hashlib

    return hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]


def job_path(spark: SparkSession, kind: str, name: str, source: str) -> str:
    """Default location of what job ``name`` stores for input ``source``."""
    return output_path(spark, kind, name, source_key(source))


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    """Write Parquet through Spark's file commit protocol; ``overwrite``
    replaces earlier output as a whole."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def literal_table(spark: SparkSession, rows, schema) -> DataFrame:
    """A small constant table as a SQL ``VALUES`` relation: it plans as a
    local relation with exact statistics, needs no Python worker and no
    generated code."""
    fields = schema.fields
    names = [f"c{i}" for i in range(len(fields))]
    values = ", ".join("(" + ", ".join(_sql_literal(v) for v in row) + ")" for row in rows)
    casts = ", ".join(
        f"CAST({n} AS {f.dataType.simpleString()}) AS `{f.name}`" for n, f in zip(names, fields)
    )
    out = spark.sql(f"SELECT {casts} FROM VALUES {values} AS t({', '.join(names)})")
    out._row_bound = len(rows)
    return out
