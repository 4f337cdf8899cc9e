"""The date dimension: build, store, read and attach to facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, CalendarConfig
from ..functions import exprs as X
from ..schema import DIMENSION_COLUMNS, DIMENSION_SCHEMA
from ..sources import tables as S
from ..sources.spine import span_of
from . import holidays as H
from . import windows as W
from .attributes import ATTRIBUTES

# Columns whose value depends on which dates are present, in observed mode.
WINDOW_COLUMNS = (
    "DOWInMonth", "WeekOfMonth", "LastDayOfMonth", "FirstDayOfQuarter",
    "LastDayOfQuarter", "LastDayOfYear",
)

# A dimension holds one row per day; this bounds what attach_calendar broadcasts.
DIMENSION_BROADCAST_ROWS = 1_000_000


def build_date_dimension(
    spine: DataFrame,
    config: CalendarConfig = DEFAULT,
    rules: DataFrame | None = None,
    mode: str = "observed",
) -> DataFrame:
    """S3: the 40-column dimension over a spine of distinct dates ``DT``.

    ``mode='observed'`` computes the six window columns over the dates present,
    as the original load does; ``'calendar'`` uses their closed forms.  Holidays
    always follow the true calendar of ``rules`` (the default calendar when
    None), expanded over the spine's years plus one on each side.  Of the rules,
    those of ``config.calendar_code`` count; NULL is the default calendar.  A
    code without rules is an error.
    """
    spark = spine.sparkSession
    code = config.calendar_code
    if code is not None and (rules is None or rules.filter(F.col("calendar_code") == code).isEmpty()):
        raise ValueError(f"no holiday rules for calendar {code!r}")
    if rules is None:
        rules = H.default_rules(spark)
    d = F.col("DT")
    closed = [n for n, _, _ in DIMENSION_COLUMNS if n not in ("DT", "IsHoliday", "HolidayText")]
    if mode == "observed":
        closed = [n for n in closed if n not in WINDOW_COLUMNS]
    out = spine.select("DT").withColumns({n: ATTRIBUTES[n](d, config) for n in closed})
    if mode == "observed":
        out = W.period_bounds(W.week_of_month(W.weekday_occurrence(out)))
    elif mode != "calendar":
        raise ValueError("mode must be 'observed' or 'calendar'")
    span = span_of(spine)
    if span is not None:
        hol = H.holiday_calendar(rules, span[0].year - 1, span[1].year + 1)
    else:
        hol = H.holidays_for_data(rules, spine, d)
    bound = H.row_bound(hol)
    hol = hol.filter(F.col("calendar_code").eqNullSafe(F.lit(code)))
    if bound is not None:
        hol = H.with_row_bound(hol, bound)
    out = conform_dimension(H.mark_holidays(out, d, hol))
    bound = H.row_bound(spine)
    return H.with_row_bound(out, bound) if bound is not None else out


def conform_dimension(df: DataFrame) -> DataFrame:
    """Order and cast to the 40-column dimension schema."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t, _ in DIMENSION_COLUMNS])


def write_dimension(df: DataFrame, target: str) -> None:
    """Replace the stored dimension with ``df`` (one write, no updates)."""
    S.write_table(conform_dimension(df), target, mode="overwrite")


def read_dimension(spark: SparkSession, target: str) -> DataFrame:
    """Scan a stored dimension with its declared schema."""
    return spark.read.schema(DIMENSION_SCHEMA).parquet(target)


def attach_calendar(
    facts: DataFrame,
    col: str | Column,
    dim: DataFrame,
    attrs: Sequence[str] | None = None,
    prefix: str = "",
) -> DataFrame:
    """Look each fact's date up in the dimension and add the chosen columns.

    Every fact row is kept (left join); a date outside the dimension or a NULL
    date gives NULL columns.  The dimension is broadcast after its size is
    checked, so the facts are never shuffled.  A dimension above the limit, as
    one stray date in a far year makes it, is first cut down to the dates that
    the facts hold.
    """
    names = list(attrs) if attrs is not None else [n for n, _, _ in DIMENSION_COLUMNS if n != "DT"]
    d = X.as_date(col)
    small = dim.select(F.col("DT").alias("_dim_dt"), *[F.col(n).alias(prefix + n) for n in names])
    bound = H.row_bound(dim)
    if bound is None:
        bound = small.count()
    if bound > DIMENSION_BROADCAST_ROWS:
        present = W.distinct_dates(facts, d)
        bound = present.count()
        small = small.join(H.checked_broadcast(present, bound=bound), F.col("_dim_dt") == F.col("DT"), "left_semi")
    small = H.checked_broadcast(small, DIMENSION_BROADCAST_ROWS, bound=bound)
    return facts.join(small, d == F.col("_dim_dt"), "left").drop("_dim_dt")
