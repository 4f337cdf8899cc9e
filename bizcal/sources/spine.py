"""Date spines: one row per day of a range.

Spines are generated, not read: ``spark.range`` for a fixed range, and
``explode(sequence(...))`` per row for ranges that come from a table (one per
request, employee or office), so no join is needed to build a grid.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import exprs as X


def range_end(start: Column, years: Column) -> Column:
    """Exclusive end of a range of whole years; ``add_months`` clamps to the
    month's last day, so 2008-02-29 plus 4 years ends on 2012-02-29."""
    return F.add_months(start, (years * 12).cast("int"))


def date_spine(
    spark: SparkSession, start: _dt.date | str = "2005-01-01", years: int = 30
) -> DataFrame:
    """One ``DT`` per day in ``[start, start + years)``."""
    if isinstance(start, str):
        start = _dt.date.fromisoformat(start)
    end = _add_years(start, years)
    n = (end - start).days
    spine = spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("DT"))
    return with_span(spine, start, end - _dt.timedelta(days=1))


def with_span(spine: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Record that a spine holds every day ``first..last``: its row count and
    years are then known without running a job."""
    spine._row_bound = max(0, (last - first).days + 1)
    spine._span = (first, last)
    return spine


def span_of(df: DataFrame):
    return getattr(df, "_span", None)


def _add_years(d: _dt.date, years: int) -> _dt.date:
    y = d.year + years
    try:
        return d.replace(year=y)
    except ValueError:
        return d.replace(year=y, day=28)


def days_between(lo: Column, hi: Column) -> Column:
    """Array of every date from ``lo`` to ``hi`` inclusive; NULL when empty."""
    return F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 DAY")))


def spine_for(df: DataFrame, col: Column, whole_years: bool = True) -> DataFrame:
    """A dense spine over the dates of ``col`` in a table.

    With ``whole_years`` it runs from 1 January of the earliest year to
    31 December of the latest.  One aggregate (a one-column scan with partial
    aggregation) finds the two bounds; the days are then generated by
    ``spark.range``, so the spine never depends on which dates are present
    and its size is known.  No rows when every date is NULL.
    """
    d = X.as_date(col)
    row = df.agg(F.min(d).alias("lo"), F.max(d).alias("hi")).first()
    spark = df.sparkSession
    if row is None or row["lo"] is None:
        return with_span(spark.range(0).select(F.lit(None).cast("date").alias("DT")), _dt.date(2000, 1, 2), _dt.date(2000, 1, 1))
    lo, hi = row["lo"], row["hi"]
    if whole_years:
        lo, hi = _dt.date(lo.year, 1, 1), _dt.date(hi.year, 12, 31)
    n = (hi - lo).days + 1
    spine = spark.range(n).select(F.date_add(F.lit(lo), F.col("id").cast("int")).alias("DT"))
    return with_span(spine, lo, hi)


def request_spine(requests: DataFrame, start: str, years: str, *keep: str) -> DataFrame:
    """One row per request and day of its range ``[start, start + years)``,
    with ``day_number`` 1 on the first day."""
    s, y = F.col(start), F.col(years)
    last = F.date_sub(range_end(s, y), 1)
    return requests.select(
        *keep,
        F.posexplode(days_between(s, last)).alias("_pos", "DT"),
    ).select(*keep, "DT", (F.col("_pos") + 1).cast("int").alias("day_number"))
