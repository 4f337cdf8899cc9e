"""Calendar attributes added to any table by projection.

Each operator takes a DataFrame and a date or timestamp column and returns the
DataFrame with attribute columns added.  They are projections only: no
exchange, no join, so facts of any size keep their partitioning and the work
runs inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, CalendarConfig
from ..functions import exprs as X

Formula = Callable[[Column, CalendarConfig], Column]

# Attribute name -> formula of (date, config).  Closed forms only: the window
# forms of the period bounds depend on which dates are present and live in
# ``operators.windows``.
ATTRIBUTES: dict[str, Formula] = {
    "DateKey": lambda d, c: X.date_key(d),
    "DT": lambda d, c: d,
    "Day": lambda d, c: X.day(d),
    "DaySuffix": lambda d, c: X.day_suffix(d),
    "Weekday": lambda d, c: X.weekday(d),
    "WeekDayName": lambda d, c: X.weekday_name(d),
    "IsWeekend": lambda d, c: X.is_weekend(d),
    "DOWInMonth": lambda d, c: X.weekday_occurrence(d),
    "LastDOWInMonth": lambda d, c: X.weekday_occurrence_from_end(d),
    "DayOfYear": lambda d, c: X.day_of_year(d),
    "WeekOfMonth": lambda d, c: X.week_of_month(d),
    "WeekOfYear": lambda d, c: X.week_of_year(d),
    "ISOWeekOfYear": lambda d, c: X.iso_week(d),
    "Month": lambda d, c: X.month(d),
    "MonthName": lambda d, c: X.month_name(d),
    "Quarter": lambda d, c: X.quarter(d),
    "QuarterName": lambda d, c: X.quarter_name(d),
    "Year": lambda d, c: X.year(d),
    "Style112": lambda d, c: X.style112(d),
    "Style101": lambda d, c: X.style101(d),
    "MMYYYY": lambda d, c: X.mmyyyy(d),
    "MonthYear": lambda d, c: X.month_year(d),
    "FirstDayOfMonth": lambda d, c: X.first_day_of_month(d),
    "LastDayOfMonth": lambda d, c: X.last_day_of_month(d),
    "FirstDayOfQuarter": lambda d, c: X.first_day_of_quarter(d),
    "LastDayOfQuarter": lambda d, c: X.last_day_of_quarter(d),
    "FirstDayOfYear": lambda d, c: X.first_day_of_year(d),
    "LastDayOfYear": lambda d, c: X.last_day_of_year(d),
    "FirstDayOfNextMonth": lambda d, c: X.first_day_of_next_month(d),
    "FirstDayOfNextYear": lambda d, c: X.first_day_of_next_year(d),
    "FiscalYear": lambda d, c: X.fiscal_year(d, c.fiscal_start_month),
    "FiscalMonth": lambda d, c: X.fiscal_month(d, c.fiscal_start_month),
    "FiscalQuarter": lambda d, c: X.fiscal_quarter(d, c.fiscal_start_month),
    "FiscalQuarterLabel": lambda d, c: X.fiscal_quarter_label(d, c.fiscal_start_month),
    "PayPeriodLabel": lambda d, c: X.pay_period_label(d, c.pay_length, c.pay_anchor, c.pay_rule),
    "WeekName": lambda d, c: X.week_label(d),
    "WeekType": lambda d, c: F.lit(None).cast("string"),
    "LastDayOfPayPeriod": lambda d, c: X.pay_period_end(d, c.pay_length, c.pay_anchor, c.pay_rule),
    "FirstDayOfPayPeriod": lambda d, c: X.pay_period_start(d, c.pay_length, c.pay_anchor, c.pay_rule),
    "FirstDayOfWeek": lambda d, c: X.first_day_of_week(d),
    "LastDayOfWeek": lambda d, c: X.last_day_of_week(d),
}


def _date(df: DataFrame, col: str | Column) -> Column:
    return X.as_date(col)


def calendar_attributes(
    df: DataFrame,
    col: str | Column,
    attrs: Sequence[str] | None = None,
    prefix: str = "",
    config: CalendarConfig = DEFAULT,
) -> DataFrame:
    """Add the chosen attributes (all closed-form ones by default), named
    ``prefix + attribute``, in one ``withColumns``."""
    names = list(attrs) if attrs is not None else [a for a in ATTRIBUTES if a != "DT"]
    unknown = [a for a in names if a not in ATTRIBUTES]
    if unknown:
        raise ValueError(f"unknown calendar attributes: {unknown}")
    d = _date(df, col)
    return df.withColumns({prefix + a: ATTRIBUTES[a](d, config) for a in names})


def _adder(*names: str) -> Callable[..., DataFrame]:
    def op(df: DataFrame, col: str | Column, config: CalendarConfig = DEFAULT) -> DataFrame:
        return calendar_attributes(df, col, names, config=config)

    op.__doc__ = "Add " + ", ".join(names) + " for the date of ``col``."
    return op


date_key = _adder("DateKey")  # C1
date_parts = _adder("Day", "Month", "Quarter", "Year", "DayOfYear")  # C2
date_names = _adder("WeekDayName", "MonthName", "QuarterName")  # C3
day_suffix = _adder("DaySuffix")  # C4
weekday_flags = _adder("Weekday", "IsWeekend")  # C5
week_of_year = _adder("WeekOfYear")  # C6
iso_week = _adder("ISOWeekOfYear")  # C7
date_labels = _adder("Style112", "Style101", "MMYYYY", "MonthYear")  # C8
period_starts = _adder(
    "FirstDayOfMonth", "FirstDayOfNextMonth", "FirstDayOfYear", "FirstDayOfNextYear"
)  # C9
week_bounds = _adder("FirstDayOfWeek", "LastDayOfWeek")  # C12
week_label = _adder("WeekName")  # C13


def fiscal_periods(df: DataFrame, col: str | Column, start_month: int = 4) -> DataFrame:
    """FiscalYear (named for the year it ends in), FiscalMonth, FiscalQuarter."""
    d = _date(df, col)
    return df.withColumns(
        {
            "FiscalYear": X.fiscal_year(d, start_month),
            "FiscalMonth": X.fiscal_month(d, start_month),
            "FiscalQuarter": X.fiscal_quarter(d, start_month),
        }
    )


def fiscal_quarter_label(
    df: DataFrame, col: str | Column, start_month: int = 4, name: str = "FiscalQuarterLabel"
) -> DataFrame:
    """C11: 'FY2004-05 QTR4'."""
    return df.withColumn(name, X.fiscal_quarter_label(_date(df, col), start_month))


def pay_period(
    df: DataFrame,
    col: str | Column,
    length: int = 28,
    anchor: str = "2004-12-26",
    rule: str = "floor",
) -> DataFrame:
    """C14: inclusive bounds of the fixed-length pay period holding the date."""
    if length < 1:
        raise ValueError("pay period length must be at least 1")
    d = _date(df, col)
    return df.withColumns(
        {
            "FirstDayOfPayPeriod": X.pay_period_start(d, length, anchor, rule),
            "LastDayOfPayPeriod": X.pay_period_end(d, length, anchor, rule),
        }
    )


def pay_period_label(
    df: DataFrame,
    col: str | Column,
    length: int = 28,
    anchor: str = "2004-12-26",
    rule: str = "floor",
    name: str = "PayPeriodLabel",
) -> DataFrame:
    """C15: 'Dec 26 - Jan 22 2005', always 20 characters."""
    if length < 1:
        raise ValueError("pay period length must be at least 1")
    return df.withColumn(name, X.pay_period_label(_date(df, col), length, anchor, rule))
