"""General table operators: updates as projections, typed columns, schema
conformance, constraint reports, grids, lateral and keyed joins, numbered top-n.

The original dimension is filled by a dozen in-place UPDATE passes.  Here an
update is a single projection of ``when(condition, new).otherwise(old)``, so a
whole sequence of them collapses into one plan and one write.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.spine import days_between
from . import holidays as H


# P2 ----------------------------------------------------------------------------
def update_where(
    df: DataFrame, assignments: Mapping[str, Column], condition: Column | None = None
) -> DataFrame:
    """Overwrite columns on rows where ``condition`` is true (all rows when it
    is None).  Right-hand sides see the old row; a NULL condition changes
    nothing.  Types of existing columns are kept."""
    types = dict(df.dtypes)
    out = {}
    for name, value in assignments.items():
        new = value.cast(types[name]) if name in types else value
        if condition is None:
            out[name] = new
        else:
            old = F.col(name) if name in types else F.lit(None)
            out[name] = F.when(F.coalesce(condition, F.lit(False)), new).otherwise(old)
    return df.withColumns(out)


# P3 ----------------------------------------------------------------------------
def add_columns(df: DataFrame, specs: Mapping[str, tuple[str | T.DataType, object]]) -> DataFrame:
    """Add typed columns filled with a default (None gives NULL):
    ``{"WeekType": ("string", None)}``."""
    return df.withColumns(
        {name: F.lit(default).cast(dtype) for name, (dtype, default) in specs.items()}
    )


# P4 ----------------------------------------------------------------------------
def label_first_match(
    df: DataFrame,
    rules: Sequence[tuple[str, Column]],
    label_col: str,
    flag_col: str,
    flag_labels: Sequence[str] | None = None,
) -> DataFrame:
    """Label each row by the first true predicate in ``rules``; rows matching
    none keep their value in ``label_col`` (NULL when new) and ``flag_col``
    (false when new).  For the others, ``flag_col`` is true when the label is in
    ``flag_labels`` (every rule by default)."""
    flagged = set(flag_labels) if flag_labels is not None else {lbl for lbl, _ in rules}
    old = F.col(label_col) if label_col in df.columns else F.lit(None).cast("string")
    label = None
    for lbl, pred in rules:
        label = F.when(pred, F.lit(lbl)) if label is None else label.when(pred, F.lit(lbl))
    old_flag = F.col(flag_col) if flag_col in df.columns else F.lit(False)
    flag = F.when(label.isNotNull(), label.isin(*flagged)).otherwise(old_flag)
    return df.withColumns({label_col: label.otherwise(old), flag_col: flag})


# P5 ----------------------------------------------------------------------------
def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast and order columns to ``schema``.  Casts are ANSI casts, so a value
    that does not fit its type fails the job instead of becoming NULL."""
    return df.select(*[ansi_cast(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def ansi_cast(c: Column, dtype: T.DataType) -> Column:
    """A cast that raises on overflow whatever the session's ANSI setting: the
    value is checked against the target's range and ``raise_error`` fires."""
    if isinstance(dtype, T.DecimalType):
        digits = dtype.precision - dtype.scale
        limit = F.lit(10 ** digits)
        bad = F.abs(F.round(c, dtype.scale)) >= limit  # 999.999 rounds up to 1000.00
        return F.when(bad, F.raise_error(F.concat(F.lit(f"value does not fit {dtype.simpleString()}: "), c.cast("string")))).otherwise(
            F.round(c, dtype.scale).cast(dtype)
        )
    bounds = {
        T.ByteType: (-(2**7), 2**7 - 1),
        T.ShortType: (-(2**15), 2**15 - 1),
        T.IntegerType: (-(2**31), 2**31 - 1),
    }
    for cls, (lo, hi) in bounds.items():
        if isinstance(dtype, cls):
            bad = (c < lo) | (c > hi)
            return F.when(bad, F.raise_error(F.concat(F.lit(f"value does not fit {dtype.simpleString()}: "), c.cast("string")))).otherwise(
                c.cast(dtype)
            )
    return c.cast(dtype)


# P6 ----------------------------------------------------------------------------
def duplicate_count(*key: str) -> Column:
    """Rows minus distinct keys, as an aggregate expression."""
    k = F.struct(*key) if len(key) > 1 else F.col(key[0])
    return F.count("*") - F.count_distinct(k)


def check_constraints(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """One row per rule: (rule_name, violations, checked_rows), all from a single
    aggregate over ``df``; no row is dropped or changed."""
    names = list(checks)
    agg = df.agg(
        F.count("*").alias("_rows"),
        *[checks[n].cast("bigint").alias(f"_c{i}") for i, n in enumerate(names)],
    )
    pairs = ", ".join(f"'{n}', _c{i}" for i, n in enumerate(names))
    return agg.select(
        F.expr(f"stack({len(names)}, {pairs}) AS (rule_name, violations)"), F.col("_rows")
    ).select(
        "rule_name",
        F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"),
        F.col("_rows").cast("bigint").alias("checked_rows"),
    )


def not_null_count(*cols: str) -> Column:
    """Rows with NULL in any of ``cols``."""
    return F.count_if(F.greatest(*[F.col(c).isNull() for c in cols]) if len(cols) > 1 else F.col(cols[0]).isNull())


def too_long_count(col: str, max_len: int) -> Column:
    """Rows whose text is longer than ``max_len`` characters (code points)."""
    return F.count_if(F.length(col) > max_len)


# J1 ----------------------------------------------------------------------------
def cross_spine(keys: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """A key-by-day grid: every row of ``keys`` with every day ``first..last``.

    Generated per key row with ``explode(sequence)``: no join, and each task
    expands only its own keys."""
    return keys.select("*", F.explode(days_between(F.lit(first), F.lit(last))).alias("DT"))


# J2 ----------------------------------------------------------------------------
def cross_apply(
    df: DataFrame,
    table_fn: str,
    args: Sequence[str],
    on: str | None = None,
) -> DataFrame:
    """Inner lateral join of every row to a SQL table function, as
    ``FROM df, LATERAL table_fn(args) [WHERE on]``: each row is paired with
    the function's rows for its own arguments, and rows for which the function
    returns nothing drop out.  ``args`` and ``on`` are SQL expressions over the
    row's columns (``on`` may name the function's columns too).  Catalyst
    inlines and decorrelates the function, so no per-row call remains."""
    import uuid

    view = f"cross_apply_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    where = f" WHERE {on}" if on else ""
    try:
        return df.sparkSession.sql(
            f"SELECT t.*, f.* FROM {view} t, LATERAL {table_fn}({', '.join(args)}) f{where}"
        )
    finally:
        df.sparkSession.catalog.dropTempView(view)


# J3 ----------------------------------------------------------------------------
def update_from(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    assignments: Mapping[str, Column],
    broadcast_rows: int = H.BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Overwrite target columns from the matching source row; unmatched target
    rows are unchanged.  ``source`` must be unique on ``on``.  Assignments may
    name source columns as ``src_<column>``.  The source is broadcast when
    small enough, so the target keeps its partitioning."""
    src = source.select(*on, *[F.col(c).alias(f"src_{c}") for c in source.columns if c not in on])
    src = src.withColumn("_matched", F.lit(True))
    src = H.checked_broadcast(src, broadcast_rows)
    joined = target.join(src, list(on), "left")
    types = dict(target.dtypes)
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    upd = {
        name: F.when(matched, value.cast(types[name]) if name in types else value).otherwise(
            F.col(name) if name in types else F.lit(None)
        )
        for name, value in assignments.items()
    }
    out = joined.withColumns(upd)
    return out.select(*target.columns, *[n for n in assignments if n not in target.columns])


# L1 ----------------------------------------------------------------------------
def first_n_numbered(df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in a total order, numbered 1..n.  The limit runs as
    a distributed top-n (each task keeps its own n best), and the numbering
    touches only the n rows kept."""
    top = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))
