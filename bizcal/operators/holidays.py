"""Holiday calendars as data.

A calendar is a table of rules in the ``holiday_rules`` layout.  Four kinds of
rule exist: ``fixed`` (same month and day each year), ``nth_weekday`` (the k-th
given weekday of a month, -1 for the last), ``weekday_before`` (the last given
weekday strictly before a month and day) and ``easter`` (days from Western
Easter Sunday).  ``from_year``/``to_year`` bound the years a rule is in force,
and ``saturday_shift``/``sunday_shift`` move a weekend holiday to a substitute
day that keeps the name plus ``(in lieu)``.

Every rule table (the built-in default calendar and regional calendars alike)
goes through the same three steps, all plain DataFrame operations on small
tables: expand each rule over its years with a generator, add substitute days,
then settle clashes so each date has one label.  Fact tables meet the result
through a broadcast hash join on the date, so facts are never shuffled to gain
holiday columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..schema import HOLIDAY_RULES_SCHEMA
from ..sources.tables import literal_table

# The default calendar (British Columbia, as in the original dimension), as rule
# rows: rule_id, calendar_code, kind, holiday_name, month, day, weekday, nth,
# easter_offset, from_year, to_year, saturday_shift, sunday_shift.  Rule ids give
# the listing order, which settles clashes between base rules.
DEFAULT_RULES = [
    (1, None, "fixed", "New Year's Day", 1, 1, None, None, None, None, None, -1, 1),
    (2, None, "nth_weekday", "BC Family Day", 2, None, 2, 2, None, None, 2018, None, None),
    (3, None, "nth_weekday", "BC Family Day", 2, None, 2, 3, None, 2019, None, None, None),
    (4, None, "weekday_before", "Victoria Day", 5, 25, 2, None, None, None, None, None, None),
    (5, None, "fixed", "Canada Day", 7, 1, None, None, None, None, None, -1, 1),
    (6, None, "nth_weekday", "British Columbia Day", 8, None, 2, 1, None, None, None, None, None),
    (7, None, "nth_weekday", "Labour Day", 9, None, 2, 1, None, None, None, None, None),
    (8, None, "nth_weekday", "Thanksgiving", 10, None, 2, 2, None, None, None, None, None),
    (9, None, "fixed", "Remembrance Day", 11, 11, None, None, None, None, None, -1, 1),
    (10, None, "fixed", "Christmas Day", 12, 25, None, None, None, None, None, -1, 2),
    (11, None, "fixed", "Boxing Day", 12, 26, None, None, None, None, None, 2, 1),
    (12, None, "easter", "Easter Sunday", None, None, None, None, 0, None, None, None, None),
    (13, None, "easter", "Good Friday", None, None, None, None, -2, None, None, None, None),
    (14, None, "easter", "Easter Monday", None, None, None, None, 1, None, None, None, None),
]

# Text appended, with no space, to the name of a substitute day.
IN_LIEU = "(in lieu)"

# Generated holiday tables above this many rows are joined without a broadcast.
BROADCAST_ROW_LIMIT = 2_000_000

RULE_DATE_COLUMNS = [
    "rule_id", "calendar_code", "kind", "year", "DT", "holiday_name",
    "saturday_shift", "sunday_shift",
]


def default_rules(spark: SparkSession) -> DataFrame:
    """The built-in default calendar as a rule table (calendar_code NULL)."""
    return literal_table(spark, DEFAULT_RULES, HOLIDAY_RULES_SCHEMA)


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, bound: int | None = None) -> DataFrame:
    """Broadcast a lookup table only when its size is known to be small: from
    ``bound`` (an upper limit on its rows known from how it was built) or else
    by counting it.  Beyond the limit the plain table is returned and Spark
    plans a shuffle join."""
    rows = bound if bound is not None else df.count()
    return F.broadcast(df) if rows <= max_rows else df


def with_row_bound(df: DataFrame, rows: int) -> DataFrame:
    """Record an upper limit on the rows of a generated table."""
    df._row_bound = int(rows)
    return df


def row_bound(df: DataFrame) -> int | None:
    return getattr(df, "_row_bound", None)


def _years_in_force(first_year: int, last_year: int) -> Column:
    lo = F.greatest(F.lit(first_year), F.coalesce(F.col("from_year"), F.lit(first_year)))
    hi = F.least(F.lit(last_year), F.coalesce(F.col("to_year"), F.lit(last_year)))
    return F.when(lo <= hi, F.sequence(lo, hi))


def rule_years(rules: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """One row per rule and year of ``first_year..last_year`` in which it is in force."""
    return rules.withColumn("year", F.explode(_years_in_force(first_year, last_year)))


def rule_dates(
    rules: DataFrame, first_year: int, last_year: int, kinds: Sequence[str] | None = None
) -> DataFrame:
    """One row per rule and year in force in ``first_year..last_year`` that has
    a date (H1-H4, H6).  Names are trimmed of edge white space, case kept."""
    r = rules if kinds is None else rules.filter(F.col("kind").isin(*kinds))
    return (
        X.with_rule_date(rule_years(r, first_year, last_year), "DT")
        .withColumn("holiday_name", X.clean_trim(F.col("holiday_name")))
        .select(*RULE_DATE_COLUMNS)
    )


def fixed_date_holidays(rules: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """H1: same month and day every year; no row for a day that does not exist."""
    return rule_dates(rules, first_year, last_year, ["fixed"])


def nth_weekday_holidays(rules: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """H2: the k-th (or last) given weekday of a month."""
    return rule_dates(rules, first_year, last_year, ["nth_weekday"])


def effective_dated_holidays(rules: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """H3: rules of any kind that hold only for a bounded range of years."""
    bounded = rules.filter(F.col("from_year").isNotNull() | F.col("to_year").isNotNull())
    return rule_dates(bounded, first_year, last_year)


def weekday_before_holidays(rules: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """H4: the last given weekday strictly before a month and day."""
    return rule_dates(rules, first_year, last_year, ["weekday_before"])


def easter_holidays(rules: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """H6: Easter Sunday of each year plus the rule's offset."""
    return rule_dates(rules, first_year, last_year, ["easter"])


def substitute_days(dates: DataFrame) -> DataFrame:
    """H5: a substitute day for each holiday on a Saturday or Sunday whose rule
    has a shift for that day.  The holiday itself stays a holiday."""
    dow = F.dayofweek("DT")
    shift = F.when(dow == 7, F.col("saturday_shift")).when(dow == 1, F.col("sunday_shift"))
    return (
        dates.withColumn("_shift", shift)
        .filter(F.col("_shift").isNotNull())
        .select(
            "rule_id",
            "calendar_code",
            F.col("DT").alias("holiday_date"),
            F.date_add("DT", F.col("_shift")).alias("DT"),
            F.concat(F.col("holiday_name"), F.lit(IN_LIEU)).alias("HolidayText"),
        )
    )


def settle_clashes(dates: DataFrame, substitutes: DataFrame) -> DataFrame:
    """One label per (calendar_code, DT).

    An Easter rule beats a substitute day, which beats the other rules; among
    Easter rules or among other base rules the lowest rule_id wins, and among
    substitute days the highest, as later corrections overwrite earlier ones.
    """
    base = dates.select(
        "calendar_code",
        "DT",
        F.col("holiday_name").alias("HolidayText"),
        "rule_id",
        F.lit(False).alias("is_substitute"),
        F.when(F.col("kind") == "easter", 0).otherwise(2).alias("_class"),
        F.col("rule_id").alias("_tie"),
    )
    subs = substitutes.select(
        "calendar_code",
        "DT",
        "HolidayText",
        "rule_id",
        F.lit(True).alias("is_substitute"),
        F.lit(1).alias("_class"),
        (-F.col("rule_id")).alias("_tie"),
    )
    winner = F.min_by(
        F.struct("HolidayText", "rule_id", "is_substitute"), F.struct("_class", "_tie")
    )
    return (
        base.unionByName(subs)
        .groupBy("calendar_code", "DT")
        .agg(winner.alias("w"))
        .select("calendar_code", "DT", "w.HolidayText", "w.rule_id", "w.is_substitute")
    )


def holiday_calendar(
    rules: DataFrame,
    first_year: int,
    last_year: int,
    window: tuple | None = None,
) -> DataFrame:
    """H7's calendar: resolved holidays of every calendar in ``rules``.

    Rules are expanded over ``first_year..last_year``; ``window`` (a pair of
    dates, inclusive) keeps only the dates inside it.  Columns: calendar_code,
    DT, HolidayText, rule_id, is_substitute.
    """
    dates = rule_dates(rules, first_year, last_year)
    out = settle_clashes(dates, substitute_days(dates))
    if window is not None:
        lo, hi = window
        out = out.filter(F.col("DT").between(X.lit_date(lo), X.lit_date(hi)))
    # At most one date and one substitute per rule and year.
    years = max(0, last_year - first_year + 1)
    n_rules = row_bound(rules)
    if n_rules is None:
        n_rules = rules.count()
    return with_row_bound(out, n_rules * years * 2)


def union_holidays(*tables: DataFrame) -> DataFrame:
    """Stack holiday tables by column name, keeping duplicates."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def year_span(df: DataFrame, date_col: Column) -> tuple[int, int] | None:
    """Earliest and latest calendar year of a date column (one small aggregate)."""
    row = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"].year, row["hi"].year


def holidays_for_data(
    rules: DataFrame, df: DataFrame, date_col: Column, margin: int = 1
) -> DataFrame:
    """Resolved holidays for every year the data spans, plus ``margin`` years on
    each side so substitute days that cross a year end are found."""
    span = year_span(df, date_col) or (2000, 2000)
    return holiday_calendar(rules, span[0] - margin, span[1] + margin)


def office_calendars(offices: DataFrame, rules: DataFrame) -> DataFrame:
    """(office_id, calendar_code) with the office's code only when that code has
    rules; NULL means the default calendar."""
    codes = rules.select(F.col("calendar_code").alias("_code")).distinct()
    return (
        offices.select("office_id", "calendar_code")
        .join(F.broadcast(codes), F.col("calendar_code") == F.col("_code"), "left")
        .select("office_id", F.col("_code").alias("calendar_code"))
    )


def mark_holidays(
    df: DataFrame,
    date_col: Column,
    holidays: DataFrame,
    calendar_col: Column | None = None,
    flag: str = "IsHoliday",
    text: str = "HolidayText",
) -> DataFrame:
    """H7's join: add ``IsHoliday``/``HolidayText`` for the date, from a resolved
    holiday table.  Every input row is kept; non-holidays get false and NULL,
    and a NULL date gives NULL in both.

    With ``calendar_col`` the lookup is per calendar (NULL = default calendar),
    and ``holidays`` must hold the matching ``calendar_code`` column.
    """
    h = holidays.select(
        F.col("calendar_code").alias("_hcal") if calendar_col is not None else F.lit(None).alias("_hcal"),
        F.col("DT").alias("_hdt"),
        F.col("HolidayText").alias("_htext"),
    )
    if calendar_col is None:
        h = h.drop("_hcal")
    h = checked_broadcast(h, bound=row_bound(holidays))
    cond = date_col == F.col("_hdt")
    if calendar_col is not None:
        cond = cond & calendar_col.eqNullSafe(F.col("_hcal"))
    out = df.join(h, cond, "left")
    return (
        out.withColumn(flag, F.when(date_col.isNotNull(), F.col("_htext").isNotNull()))
        .withColumn(text, F.col("_htext"))
        .drop("_hdt", "_htext", *(["_hcal"] if calendar_col is not None else []))
    )
