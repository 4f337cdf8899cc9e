"""Column -> Column calendar formulas.

Every calendar attribute is defined once here, as a built-in Spark expression
of a date column, so each operator (projection, dimension build, stream) uses
the same definition and the whole computation stays inside whole-stage code
generation.  A NULL date gives NULL in every attribute.

Weeks start on Sunday (weekday 1) and names are English.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English quarter names, quarters 1 to 4.
QUARTER_NAMES = ["First", "Second", "Third", "Fourth"]
# English weekday names, Sunday first.
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
# English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
# Three-letter English month abbreviations, January first.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Names are looked up by number rather than formatted: a lookup in a literal
# array stays inside generated code, while a date formatter is far slower
# per row.


def _pick(names: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), index)


def _digits(value: Column, width: int) -> Column:
    """Zero-padded decimal text of a non-negative integer."""
    return F.lpad(value.cast("string"), width, "0")


def as_date(c: Column | str) -> Column:
    """The calendar date of a date, timestamp or timestamp_ntz column."""
    return F.to_date(F.col(c) if isinstance(c, str) else c)


def idiv(a: Column, b: int | Column) -> Column:
    """Floor division of integers, as an int column."""
    return F.floor(a / (F.lit(b) if isinstance(b, int) else b)).cast("int")


def _guard(d: Column, value: Column) -> Column:
    return F.when(d.isNotNull(), value)


def lit_date(value: _dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


# C1 ----------------------------------------------------------------------
def date_key(d: Column) -> Column:
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


# C2 ----------------------------------------------------------------------
def day(d: Column) -> Column:
    return F.dayofmonth(d).cast("tinyint")


def month(d: Column) -> Column:
    return F.month(d).cast("tinyint")


def quarter(d: Column) -> Column:
    return F.quarter(d).cast("tinyint")


def year(d: Column) -> Column:
    return F.year(d).cast("int")


def day_of_year(d: Column) -> Column:
    return F.dayofyear(d).cast("smallint")


# C3 ----------------------------------------------------------------------
def weekday_name(d: Column) -> Column:
    return _guard(d, _pick(WEEKDAY_NAMES, F.dayofweek(d)))


def month_name(d: Column) -> Column:
    return _guard(d, _pick(MONTH_NAMES, F.month(d)))


def month_abbreviation(d: Column) -> Column:
    return _guard(d, _pick(MONTH_ABBREVIATIONS, F.month(d)))


def quarter_name(d: Column) -> Column:
    return _guard(d, _pick(QUARTER_NAMES, F.quarter(d)))


# C4 ----------------------------------------------------------------------
def day_suffix(d: Column) -> Column:
    dd = F.dayofmonth(d)
    return _guard(
        d,
        F.when(dd.isin(1, 21, 31), "st")
        .when(dd.isin(2, 22), "nd")
        .when(dd.isin(3, 23), "rd")
        .otherwise("th"),
    )


# C5 ----------------------------------------------------------------------
def weekday(d: Column) -> Column:
    """1 for Sunday to 7 for Saturday."""
    return F.dayofweek(d).cast("tinyint")


def is_weekend(d: Column) -> Column:
    return F.dayofweek(d).isin(1, 7)


# C6 ----------------------------------------------------------------------
def week_of_year(d: Column) -> Column:
    """Week 1 holds 1 January and each Sunday starts a new week (1-54)."""
    return (
        idiv(F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2, 7) + 1
    ).cast("tinyint")


# C7 ----------------------------------------------------------------------
def iso_week(d: Column) -> Column:
    return F.weekofyear(d).cast("tinyint")


# C8 ----------------------------------------------------------------------
def style112(d: Column) -> Column:
    """'20050101'."""
    return F.concat(_digits(F.year(d), 4), _digits(F.month(d), 2), _digits(F.dayofmonth(d), 2))


def style101(d: Column) -> Column:
    """'01/01/2005'."""
    return F.concat(_digits(F.month(d), 2), F.lit("/"), _digits(F.dayofmonth(d), 2), F.lit("/"), _digits(F.year(d), 4))


def mmyyyy(d: Column) -> Column:
    """'012005'."""
    return F.concat(_digits(F.month(d), 2), _digits(F.year(d), 4))


def month_year(d: Column) -> Column:
    """'Jan2005'."""
    return F.concat(month_abbreviation(d), _digits(F.year(d), 4))


# C9 ----------------------------------------------------------------------
def first_day_of_month(d: Column) -> Column:
    return F.trunc(d, "month")


def first_day_of_next_month(d: Column) -> Column:
    return F.add_months(F.trunc(d, "month"), 1)


def first_day_of_year(d: Column) -> Column:
    return F.trunc(d, "year")


def first_day_of_next_year(d: Column) -> Column:
    return F.add_months(F.trunc(d, "year"), 12)


# Calendar (closed-form) period ends; the window forms live in operators.windows.
def last_day_of_month(d: Column) -> Column:
    return F.last_day(d)


def first_day_of_quarter(d: Column) -> Column:
    return F.trunc(d, "quarter")


def last_day_of_quarter(d: Column) -> Column:
    return F.last_day(F.add_months(F.trunc(d, "quarter"), 2))


def last_day_of_year(d: Column) -> Column:
    return _guard(d, F.make_date(F.year(d), F.lit(12), F.lit(31)))


def weekday_occurrence(d: Column) -> Column:
    """Which occurrence of its weekday in the month the date is (1-5)."""
    return (idiv(F.dayofmonth(d) - 1, 7) + 1).cast("tinyint")


def weekday_occurrence_from_end(d: Column) -> Column:
    """1 for the month's last such weekday."""
    return (idiv(F.dayofmonth(F.last_day(d)) - F.dayofmonth(d), 7) + 1).cast("tinyint")


def week_of_month(d: Column) -> Column:
    """Sunday-start week within the month (1-6)."""
    return (
        idiv(F.dayofmonth(d) + F.dayofweek(F.trunc(d, "month")) - 2, 7) + 1
    ).cast("tinyint")


# C10 ---------------------------------------------------------------------
def fiscal_year(d: Column, start_month: int | Column = 4) -> Column:
    """Named for the calendar year in which the fiscal year ends."""
    m = F.lit(start_month) if isinstance(start_month, int) else start_month
    bump = F.when((m > 1) & (F.month(d) >= m), 1).otherwise(0)
    return _guard(d, (F.year(d) + bump).cast("int"))


def fiscal_month(d: Column, start_month: int | Column = 4) -> Column:
    m = F.lit(start_month) if isinstance(start_month, int) else start_month
    return (F.pmod(F.month(d) - m, F.lit(12)) + 1).cast("tinyint")


def fiscal_quarter(d: Column, start_month: int | Column = 4) -> Column:
    m = F.lit(start_month) if isinstance(start_month, int) else start_month
    return (idiv(F.pmod(F.month(d) - m, F.lit(12)), 3) + 1).cast("tinyint")


# C11 ---------------------------------------------------------------------
def fiscal_quarter_label(d: Column, start_month: int | Column = 4) -> Column:
    """'FY2004-05 QTR4': the years the fiscal year spans, then the quarter."""
    fy = fiscal_year(d, start_month)
    return F.concat(
        F.lit("FY"),
        _digits(fy - 1, 4),
        F.lit("-"),
        _digits(F.pmod(fy, F.lit(100)), 2),
        F.lit(" QTR"),
        fiscal_quarter(d, start_month).cast("string"),
    )


def fiscal_quarter_end(d: Column, start_month: int | Column = 4) -> Column:
    """Last day of the fiscal quarter holding the date."""
    m = F.lit(start_month) if isinstance(start_month, int) else start_month
    months_into_quarter = F.pmod(F.month(d) - m, F.lit(3))
    return F.last_day(F.add_months(F.trunc(d, "month"), (2 - months_into_quarter).cast("int")))


# C12 ---------------------------------------------------------------------
def first_day_of_week(d: Column) -> Column:
    """Sunday on or before the date."""
    return F.date_sub(d, (F.dayofweek(d) - 1).cast("int"))


def last_day_of_week(d: Column) -> Column:
    """Saturday on or after the date."""
    return F.date_add(d, (7 - F.dayofweek(d)).cast("int"))


# C13 ---------------------------------------------------------------------
def _week_part(x: Column) -> Column:
    # Month, a space, one more space for a one-digit day, then the day
    # right-padded to two characters.
    dd = F.dayofmonth(x)
    return F.concat(
        month_abbreviation(x),
        F.when(dd < 10, "  ").otherwise(" "),
        F.rpad(dd.cast("string"), 2, " "),
    )


def week_label(d: Column) -> Column:
    """'Jan  2  - Jan  8 ': the week's Sunday and Saturday without a year."""
    return _guard(
        d, F.concat(_week_part(first_day_of_week(d)), F.lit(" - "), _week_part(last_day_of_week(d)))
    )


# C14 ---------------------------------------------------------------------
def pay_period_start(
    d: Column,
    length: int | Column = 28,
    anchor: _dt.date | str | Column = "2004-12-26",
    rule: str = "floor",
) -> Column:
    """First day of the fixed-length pay period counted from ``anchor``.

    ``floor`` gives the period that holds the date for every date; ``truncate``
    keeps the sign of the remainder, so before the anchor the bounds lie after
    the date unless it starts a period.
    """
    n = F.datediff(d, lit_date(anchor))
    ln = F.lit(length) if isinstance(length, int) else length
    if rule == "floor":
        r = F.pmod(n, ln)
    elif rule == "truncate":
        r = n % ln
    else:
        raise ValueError("rule must be 'floor' or 'truncate'")
    return F.date_sub(d, r.cast("int"))


def pay_period_end(
    d: Column,
    length: int | Column = 28,
    anchor: _dt.date | str | Column = "2004-12-26",
    rule: str = "floor",
) -> Column:
    ln = F.lit(length) if isinstance(length, int) else length
    return F.date_add(pay_period_start(d, length, anchor, rule), (ln - 1).cast("int"))


# C15 ---------------------------------------------------------------------
def _pay_part(x: Column) -> Column:
    return F.concat(month_abbreviation(x), F.lit(" "), F.lpad(F.dayofmonth(x).cast("string"), 2, " "))


def pay_period_label(
    d: Column,
    length: int | Column = 28,
    anchor: _dt.date | str | Column = "2004-12-26",
    rule: str = "floor",
) -> Column:
    """'Dec 26 - Jan 22 2005': days padded to two, year of the end date."""
    ps = pay_period_start(d, length, anchor, rule)
    pe = pay_period_end(d, length, anchor, rule)
    return _guard(
        d,
        F.concat(_pay_part(ps), F.lit(" - "), _pay_part(pe), F.lit(" "), _digits(F.year(pe), 4)),
    )


# Easter ------------------------------------------------------------------
def with_easter_sunday(df, year_col: str = "year", out: str = "_easter"):
    """Add the Western (Gregorian) Easter Sunday of ``year_col``.

    The anonymous Gregorian computus (Meeus): with a = y mod 19, b = y div 100,
    c = y mod 100, h = (19a + b - b div 4 - (b - (b + 8) div 25 + 1) div 3 + 15)
    mod 30 and l = (32 + 2(b mod 4) + 2(c div 4) - h - c mod 4) mod 7, Easter is
    22 March plus h + l - 7((a + 11h + 22l) div 451) days.  Each step is its
    own projection so every intermediate is computed once per row.
    """
    y = F.col(year_col)
    step1 = df.withColumns(
        {"_ea": F.pmod(y, F.lit(19)), "_eb": idiv(y, 100), "_ec": F.pmod(y, F.lit(100))}
    )
    a, b, c = F.col("_ea"), F.col("_eb"), F.col("_ec")
    step2 = step1.withColumn(
        "_eh", F.pmod(19 * a + b - idiv(b, 4) - idiv(b - idiv(b + 8, 25) + 1, 3) + 15, F.lit(30))
    )
    h = F.col("_eh")
    step3 = step2.withColumn(
        "_el", F.pmod(32 + 2 * F.pmod(b, F.lit(4)) + 2 * idiv(c, 4) - h - F.pmod(c, F.lit(4)), F.lit(7))
    )
    l_ = F.col("_el")
    offset = h + l_ - 7 * idiv(a + 11 * h + 22 * l_, 451)
    return step3.withColumn(
        out, F.date_add(F.make_date(y, F.lit(3), F.lit(22)), offset.cast("int"))
    ).drop("_ea", "_eb", "_ec", "_eh", "_el")


# Rule dates --------------------------------------------------------------
def with_rule_date(df, out: str = "DT"):
    """Add the date of a holiday rule in column ``year`` (rule columns as in
    ``holiday_rules``); rows whose rule yields no date that year are dropped.

    fixed: month/day of the year, NULL if that day does not exist;
    nth_weekday: the nth given weekday (1 Sunday .. 7 Saturday) of the month,
    nth -1 the last one, NULL if the month has fewer;
    weekday_before: the last given weekday strictly before month/day (1 to 7
    days before); easter: Easter Sunday plus easter_offset days.
    """
    y, m, d = F.col("year"), F.col("month"), F.col("day")
    wd, nth = F.col("weekday"), F.col("nth")
    s1 = with_easter_sunday(df).withColumn(
        "_first", F.when(m.between(1, 12), F.make_date(y, m, F.lit(1)))
    )
    s2 = s1.withColumn("_last", F.last_day("_first"))
    first, last = F.col("_first"), F.col("_last")
    s3 = s2.withColumn(
        "_mday",
        F.when(d.between(F.lit(1), F.dayofmonth(last)), F.date_add(first, (d - 1).cast("int"))),
    )
    wd_ok = wd.between(1, 7)
    first_hit = F.date_add(first, F.pmod(wd - F.dayofweek(first), F.lit(7)).cast("int"))
    kth = F.date_add(first_hit, (7 * (nth - 1)).cast("int"))
    last_hit = F.date_sub(last, F.pmod(F.dayofweek(last) - wd, F.lit(7)).cast("int"))
    s4 = s3.withColumn(
        "_nth",
        F.when(
            wd_ok & nth.between(1, 5),
            F.when(F.month(kth) == m, kth),
        ).when(wd_ok & (nth == -1), last_hit),
    )
    mday = F.col("_mday")
    before = F.date_sub(mday, (F.pmod(F.dayofweek(mday) - wd - 1, F.lit(7)) + 1).cast("int"))
    kind = F.col("kind")
    dt = (
        F.when(kind == "fixed", mday)
        .when(kind == "nth_weekday", F.col("_nth"))
        .when((kind == "weekday_before") & wd_ok, before)
        .when(kind == "easter", F.date_add(F.col("_easter"), F.col("easter_offset")))
    )
    # Rows without a date are dropped by exploding a compacted one-element
    # array: unlike a filter, a generator is not pushed below the projections,
    # so each intermediate above is still computed once.
    return s4.withColumn(out, F.explode(F.array_compact(F.array(dt)))).drop(
        "_easter", "_first", "_last", "_mday", "_nth"
    )


def wall_clock_instant(ts: Column) -> Column:
    """A ``timestamp`` whose UTC wall clock equals a ``timestamp_ntz`` value
    (to the second), independent of the session time zone; event-time
    watermarks and windows need this type, and windows then align with
    calendar days."""
    days = F.datediff(F.to_date(ts), F.lit(_dt.date(1970, 1, 1))).cast("long")
    secs = days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return F.timestamp_seconds(secs)


def instant_utc_date(ts: Column) -> Column:
    """Calendar date of an instant read on a UTC clock."""
    return F.date_add(F.lit(_dt.date(1970, 1, 1)), F.floor(F.unix_seconds(ts) / 86400).cast("int"))


# White space, Unicode aware (non-breaking spaces included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def clean_trim(c: Column) -> Column:
    """Trim leading and trailing white space of any Unicode kind."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def norm_token(c: Column) -> Column:
    """Trimmed and lower-cased, for comparing codes such as pay codes and actions."""
    return F.lower(clean_trim(c))
