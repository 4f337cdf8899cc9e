"""Business-day arithmetic by lookup, not by loops.

A business day is a date that is neither a Saturday, a Sunday nor a holiday of
the calendar in question.  For each calendar a small table numbers every day
of a range with ``bd_index``, the count of business days up to and including
it.  Then, for dates a and b of one calendar:

* business days x with a < x <= b  =  bd_index(b) - bd_index(a)
* the n-th business day after a     =  the business day whose index is
  bd_index(a) + n

so every question becomes one or two broadcast equi-joins against a table of
(calendars x days) rows, and fact tables are never shuffled for it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..sources.spine import days_between
from . import holidays as H

# The last year with dates that every reader of a table can represent.
LAST_YEAR = 9999


def business_day_calendar(
    holidays: DataFrame, calendars: DataFrame, first: _dt.date, last: _dt.date
) -> DataFrame:
    """One row per calendar and day in ``first..last``: calendar_code, DT,
    is_weekend, is_holiday, is_business_day, bd_index.

    ``calendars`` holds one ``calendar_code`` per calendar (NULL = default);
    ``holidays`` is a resolved holiday table of those calendars.
    """
    days = calendars.select(
        "calendar_code",
        F.explode(days_between(F.lit(first), F.lit(last))).alias("DT"),
    )
    hol = holidays.select(
        F.col("calendar_code").alias("_hc"), F.col("DT").alias("_hd"), F.lit(True).alias("_h")
    )
    marked = days.join(
        H.checked_broadcast(hol, bound=H.row_bound(holidays)),
        F.col("calendar_code").eqNullSafe(F.col("_hc")) & (F.col("DT") == F.col("_hd")),
        "left",
    )
    is_holiday = F.coalesce(F.col("_h"), F.lit(False))
    is_weekend = X.is_weekend(F.col("DT"))
    out = marked.select(
        "calendar_code",
        "DT",
        is_weekend.alias("is_weekend"),
        is_holiday.alias("is_holiday"),
        (~is_weekend & ~is_holiday).alias("is_business_day"),
    )
    w = Window.partitionBy("calendar_code").orderBy("DT").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return out.withColumn("bd_index", F.sum(F.col("is_business_day").cast("int")).over(w))


def calendar_for_years(rules: DataFrame, calendars: DataFrame, years: Sequence[int], tail_years: int = 1) -> DataFrame:
    """Business-day table of the given years and the ``tail_years`` after each;
    the tail leaves room to count business days forward past the last date.

    Days are numbered over the whole span, but only the days of those years are
    kept, so one stray date in a far year does not make the table large.  The
    calendar ends on 9999-12-31.
    """
    lo, hi = min(years), min(max(years) + tail_years, LAST_YEAR)
    hol = H.holiday_calendar(rules, max(lo - 1, 1), min(hi + 1, LAST_YEAR))
    bd = business_day_calendar(hol, calendars, _dt.date(lo, 1, 1), _dt.date(hi, 12, 31))
    kept = sorted({y + i for y in years for i in range(tail_years + 1) if y + i <= hi})
    if len(kept) <= hi - lo:
        bd = bd.filter(F.year("DT").isin(*kept))
    return H.with_row_bound(bd, calendars.count() * len(kept) * 366)


def lookup_index(
    df: DataFrame, bd: DataFrame, date_col: Column, calendar_col: Column | None, prefix: str
) -> DataFrame:
    """Add ``<prefix>bd_index`` and ``<prefix>is_business_day`` for a date."""
    small = bd.select(
        F.col("calendar_code").alias(prefix + "cal"),
        F.col("DT").alias(prefix + "dt"),
        F.col("bd_index").alias(prefix + "bd_index"),
        F.col("is_business_day").alias(prefix + "is_business_day"),
    )
    cond = date_col == F.col(prefix + "dt")
    if calendar_col is not None:
        cond = cond & calendar_col.eqNullSafe(F.col(prefix + "cal"))
    small = H.checked_broadcast(small, bound=H.row_bound(bd))
    return df.join(small, cond, "left").drop(prefix + "cal", prefix + "dt")


def lookup_date_by_index(
    df: DataFrame, bd: DataFrame, index_col: Column, calendar_col: Column | None, out: str
) -> DataFrame:
    """Add ``out``: the business day whose ``bd_index`` equals ``index_col``."""
    small = bd.filter("is_business_day").select(
        F.col("calendar_code").alias("_lc"),
        F.col("bd_index").alias("_li"),
        F.col("DT").alias(out),
    )
    cond = index_col == F.col("_li")
    if calendar_col is not None:
        cond = cond & calendar_col.eqNullSafe(F.col("_lc"))
    small = H.checked_broadcast(small, bound=H.row_bound(bd))
    return df.join(small, cond, "left").drop("_lc", "_li")
