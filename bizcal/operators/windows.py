"""Attributes that depend on which dates are present.

In ``observed`` mode these are windows over the set of distinct dates, as the
original dimension computes them: on a spine of whole periods they equal the
calendar values, on gapped or partial data they describe the dates present.
Fact tables are first reduced to their distinct dates (a few thousand rows),
so duplicate dates do not change ranks and the windows never see the facts.
``calendar`` mode uses the closed forms instead and needs no window.

Every window partitions by the year first, so Catalyst can serve all of them
from one exchange.  ``within`` names columns that keep sets of dates apart, such
as the requests of several dimensions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import exprs as X


def distinct_dates(df: DataFrame, col: str | Column) -> DataFrame:
    """The set of distinct non-NULL dates of ``col`` as one ``DT`` column."""
    d = X.as_date(col)
    return df.select(d.alias("DT")).filter(F.col("DT").isNotNull()).distinct()


def _by(*parts: Column | str) -> Window:
    return Window.partitionBy(*parts)


def _y(d: Column) -> Column:
    return F.year(d)


def weekday_occurrence(dates: DataFrame, col: str = "DT", mode: str = "observed", within: Sequence[str] = ()) -> DataFrame:
    """``DOWInMonth``, which occurrence of its weekday in its month."""
    d = F.col(col)
    if mode == "calendar":
        return dates.withColumn("DOWInMonth", X.weekday_occurrence(d))
    w = _by(*within, _y(d), F.month(d), F.dayofweek(d)).orderBy(d)
    return dates.withColumn("DOWInMonth", F.row_number().over(w).cast("tinyint"))


def weekday_occurrence_from_end(
    dates: DataFrame, col: str = "DT", mode: str = "observed", within: Sequence[str] = ()
) -> DataFrame:
    """``LastDOWInMonth``, 1 for the month's last such weekday."""
    d = F.col(col)
    if mode == "calendar":
        return dates.withColumn("LastDOWInMonth", X.weekday_occurrence_from_end(d))
    w = _by(*within, _y(d), F.month(d), F.dayofweek(d)).orderBy(d.desc())
    return dates.withColumn("LastDOWInMonth", F.row_number().over(w).cast("tinyint"))


def week_of_month(dates: DataFrame, col: str = "DT", mode: str = "observed", within: Sequence[str] = ()) -> DataFrame:
    """``WeekOfMonth``, dense rank of the Sunday-start week in the month."""
    d = F.col(col)
    if mode == "calendar":
        return dates.withColumn("WeekOfMonth", X.week_of_month(d))
    w = _by(*within, _y(d), F.month(d)).orderBy(X.week_of_year(d))
    return dates.withColumn("WeekOfMonth", F.dense_rank().over(w).cast("tinyint"))


def period_bounds(dates: DataFrame, col: str = "DT", mode: str = "observed", within: Sequence[str] = ()) -> DataFrame:
    """LastDayOfMonth, FirstDayOfQuarter, LastDayOfQuarter, LastDayOfYear.

    In ``observed`` mode these are the first and last dates present in the
    period: windows with no ordering, so the frame is the whole partition.
    """
    d = F.col(col)
    if mode == "calendar":
        return dates.withColumns(
            {
                "LastDayOfMonth": X.last_day_of_month(d),
                "FirstDayOfQuarter": X.first_day_of_quarter(d),
                "LastDayOfQuarter": X.last_day_of_quarter(d),
                "LastDayOfYear": X.last_day_of_year(d),
            }
        )
    return dates.withColumns(
        {
            "LastDayOfMonth": F.max(d).over(_by(*within, _y(d), F.month(d))),
            "FirstDayOfQuarter": F.min(d).over(_by(*within, _y(d), F.quarter(d))),
            "LastDayOfQuarter": F.max(d).over(_by(*within, _y(d), F.quarter(d))),
            "LastDayOfYear": F.max(d).over(_by(*within, _y(d))),
        }
    )
