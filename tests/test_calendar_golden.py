"""Golden values of the default dimension and of single calendar formulas."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bizcal.functions import exprs as X
from bizcal.operators import attributes as A
from bizcal.operators import windows as W
from bizcal.operators.dimension import build_date_dimension
from bizcal.schema import DIMENSION_COLUMNS
from bizcal.sources.spine import date_spine

D = dt.date


@pytest.fixture(scope="module")
def dim(spark):
    return build_date_dimension(date_spine(spark)).cache()


def test_default_dimension_totals(dim):
    r = dim.agg(
        F.count("*").alias("rows"),
        F.count_if("IsWeekend").alias("weekend"),
        F.count_if("IsHoliday").alias("holidays"),
        F.count_if(~F.col("IsWeekend") & ~F.col("IsHoliday")).alias("plain"),
        F.count_distinct("FiscalYear").alias("fy"),
        F.count_distinct("FiscalYear", "FiscalQuarter").alias("fq"),
        F.count_distinct("FirstDayOfPayPeriod").alias("pay"),
        F.count_distinct("FirstDayOfWeek").alias("weeks"),
        F.count_distinct("WeekName").alias("week_names"),
    ).first()
    assert (r.rows, r.weekend, r.holidays, r.plain) == (10957, 3132, 434, 7466)
    assert (r.fy, r.fq, r.pay, r.weeks, r.week_names) == (31, 120, 392, 1567, 372)


def test_default_dimension_schema(dim):
    assert [(f.name, f.dataType) for f in dim.schema.fields] == [(n, t) for n, t, _ in DIMENSION_COLUMNS]


def test_substitute_counts_and_week_label_lengths(dim):
    subs = {
        r[0]: r[1]
        for r in dim.filter(F.col("HolidayText").endswith("(in lieu)")).groupBy("HolidayText").count().collect()
    }
    assert subs == {
        "New Year's Day(in lieu)": 9,
        "Canada Day(in lieu)": 9,
        "Remembrance Day(in lieu)": 9,
        "Christmas Day(in lieu)": 9,
        "Boxing Day(in lieu)": 8,
    }
    lengths = {r[0]: r[1] for r in dim.groupBy(F.length("WeekName")).count().collect()}
    assert lengths == {15: 5558, 16: 4314, 17: 1085}
    assert [r.DT for r in dim.filter("WeekOfYear = 54").collect()] == [D(2028, 12, 31)]


# Boundary rows: DT, Weekday, WeekOfYear, ISOWeekOfYear, WeekOfMonth, FiscalMonth,
# FiscalQuarterLabel, PayPeriodLabel, WeekName, HolidayText.
BOUNDARY = [
    (D(2005, 1, 1), 7, 1, 53, 1, 10, "FY2004-05 QTR4", "Dec 26 - Jan 22 2005", "Dec 26 - Jan  1 ", "New Year's Day"),
    (D(2005, 1, 2), 1, 2, 53, 2, 10, "FY2004-05 QTR4", "Dec 26 - Jan 22 2005", "Jan  2  - Jan  8 ", None),
    (D(2005, 1, 30), 1, 6, 4, 6, 10, "FY2004-05 QTR4", "Jan 23 - Feb 19 2005", "Jan 30 - Feb  5 ", None),
    (D(2005, 3, 31), 5, 14, 13, 5, 12, "FY2004-05 QTR4", "Mar 20 - Apr 16 2005", "Mar 27 - Apr  2 ", None),
    (D(2005, 4, 1), 6, 14, 13, 1, 1, "FY2005-06 QTR1", "Mar 20 - Apr 16 2005", "Mar 27 - Apr  2 ", None),
    (D(2005, 5, 15), 1, 21, 19, 3, 2, "FY2005-06 QTR1", "May 15 - Jun 11 2005", "May 15 - May 21", None),
    (D(2008, 2, 29), 6, 9, 9, 5, 11, "FY2007-08 QTR4", "Feb 17 - Mar 15 2008", "Feb 24 - Mar  1 ", None),
    (D(2008, 3, 23), 1, 13, 12, 5, 12, "FY2007-08 QTR4", "Mar 16 - Apr 12 2008", "Mar 23 - Mar 29", "Easter Sunday"),
    (D(2018, 2, 12), 2, 7, 7, 3, 11, "FY2017-18 QTR4", "Feb  4 - Mar  3 2018", "Feb 11 - Feb 17", "BC Family Day"),
    (D(2019, 2, 11), 2, 7, 7, 3, 11, "FY2018-19 QTR4", "Feb  3 - Mar  2 2019", "Feb 10 - Feb 16", None),
    (D(2019, 2, 18), 2, 8, 8, 4, 11, "FY2018-19 QTR4", "Feb  3 - Mar  2 2019", "Feb 17 - Feb 23", "BC Family Day"),
    (D(2020, 12, 28), 2, 53, 53, 5, 9, "FY2020-21 QTR3", "Dec  6 - Jan  2 2021", "Dec 27 - Jan  2 ", "Boxing Day(in lieu)"),
    (D(2021, 12, 31), 6, 53, 52, 5, 9, "FY2021-22 QTR3", "Dec  5 - Jan  1 2022", "Dec 26 - Jan  1 ", "New Year's Day(in lieu)"),
    (D(2022, 12, 27), 3, 53, 52, 5, 9, "FY2022-23 QTR3", "Dec  4 - Dec 31 2022", "Dec 25 - Dec 31", "Christmas Day(in lieu)"),
    (D(2028, 12, 31), 1, 54, 52, 6, 9, "FY2028-29 QTR3", "Dec 24 - Jan 20 2029", "Dec 31 - Jan  6 ", None),
    (D(2034, 12, 31), 1, 53, 52, 6, 9, "FY2034-35 QTR3", "Dec 17 - Jan 13 2035", "Dec 31 - Jan  6 ", None),
]


def test_boundary_rows(dim):
    cols = ["DT", "Weekday", "WeekOfYear", "ISOWeekOfYear", "WeekOfMonth", "FiscalMonth",
            "FiscalQuarterLabel", "PayPeriodLabel", "WeekName", "HolidayText"]
    got = {r.DT: tuple(r) for r in dim.filter(F.col("DT").isin([b[0] for b in BOUNDARY])).select(*cols).collect()}
    for row in BOUNDARY:
        assert got[row[0]] == row


def test_holidays_2021(dim):
    got = [(r.DT, r.HolidayText) for r in dim.filter("Year = 2021 AND IsHoliday").orderBy("DT").collect()]
    assert got == [
        (D(2021, 1, 1), "New Year's Day"),
        (D(2021, 2, 15), "BC Family Day"),
        (D(2021, 4, 2), "Good Friday"),
        (D(2021, 4, 4), "Easter Sunday"),
        (D(2021, 4, 5), "Easter Monday"),
        (D(2021, 5, 24), "Victoria Day"),
        (D(2021, 7, 1), "Canada Day"),
        (D(2021, 8, 2), "British Columbia Day"),
        (D(2021, 9, 6), "Labour Day"),
        (D(2021, 10, 11), "Thanksgiving"),
        (D(2021, 11, 11), "Remembrance Day"),
        (D(2021, 12, 24), "Christmas Day(in lieu)"),
        (D(2021, 12, 25), "Christmas Day"),
        (D(2021, 12, 26), "Boxing Day"),
        (D(2021, 12, 27), "Boxing Day(in lieu)"),
        (D(2021, 12, 31), "New Year's Day(in lieu)"),
    ]


def test_every_whole_year_has_thirteen_base_holidays_and_weekday_substitutes(dim):
    per_year = dim.filter("IsHoliday AND NOT HolidayText LIKE '%(in lieu)'").groupBy("Year").count()
    assert {r[1] for r in per_year.collect()} == {13}
    subs = dim.filter("HolidayText LIKE '%(in lieu)'")
    assert subs.filter("IsWeekend").count() == 0


def test_window_forms_equal_closed_forms_on_whole_years(spark, dim):
    observed = W.period_bounds(W.week_of_month(W.weekday_occurrence(dim.select("DT"))))
    calendar = W.period_bounds(W.week_of_month(W.weekday_occurrence(dim.select("DT"), mode="calendar"), mode="calendar"), mode="calendar")
    cols = ["DT", "DOWInMonth", "WeekOfMonth", "LastDayOfMonth", "FirstDayOfQuarter", "LastDayOfQuarter", "LastDayOfYear"]
    assert observed.select(*cols).exceptAll(calendar.select(*cols)).count() == 0


def test_partial_spine_observed_mode(spark):
    spine = date_spine(spark, "2021-02-15", 1)
    dim = build_date_dimension(spine)
    w3 = W.weekday_occurrence_from_end(spine).withColumnRenamed("DT", "d3")
    rows = {
        r.DT: r
        for r in dim.join(w3, dim.DT == w3.d3).filter(F.col("DT").isin(D(2021, 2, 15), D(2022, 2, 14))).collect()
    }
    a, b = rows[D(2021, 2, 15)], rows[D(2022, 2, 14)]
    assert (a.DOWInMonth, a.WeekOfMonth, a.LastDayOfMonth, a.FirstDayOfQuarter, a.LastDayOfQuarter,
            a.LastDayOfYear, a.LastDOWInMonth) == (1, 1, D(2021, 2, 28), D(2021, 2, 15), D(2021, 3, 31), D(2021, 12, 31), 2)
    assert (b.DOWInMonth, b.WeekOfMonth, b.LastDayOfMonth, b.FirstDayOfQuarter, b.LastDayOfQuarter,
            b.LastDayOfYear, b.LastDOWInMonth) == (2, 3, D(2022, 2, 14), D(2022, 1, 1), D(2022, 2, 14), D(2022, 2, 14), 1)
    # Holidays follow the true calendar even on a partial spine.
    assert dim.filter("DT = DATE'2021-02-15'").first().HolidayText == "BC Family Day"


def test_pay_period_rules_around_the_anchor(spark):
    df = spark.createDataFrame([(D(2004, 11, 28),), (D(2004, 12, 25),), (D(2005, 1, 1),), (None,)], "d date")
    floor = A.pay_period(df, "d").collect()
    trunc = A.pay_period(df, "d", rule="truncate").collect()
    got_floor = {r.d: (r.FirstDayOfPayPeriod, r.LastDayOfPayPeriod) for r in floor}
    got_trunc = {r.d: (r.FirstDayOfPayPeriod, r.LastDayOfPayPeriod) for r in trunc}
    assert got_floor[D(2004, 12, 25)] == (D(2004, 11, 28), D(2004, 12, 25))
    assert got_trunc[D(2004, 12, 25)] == (D(2004, 12, 26), D(2005, 1, 22))
    assert got_floor[D(2004, 11, 28)] == got_trunc[D(2004, 11, 28)] == (D(2004, 11, 28), D(2004, 12, 25))
    assert got_floor[D(2005, 1, 1)] == got_trunc[D(2005, 1, 1)] == (D(2004, 12, 26), D(2005, 1, 22))
    assert got_floor[None] == (None, None)
    with pytest.raises(ValueError):
        A.pay_period(df, "d", length=0)


def test_null_dates_give_null_attributes(spark):
    df = spark.createDataFrame([(None,)], "ts timestamp_ntz")
    row = A.calendar_attributes(df, "ts").first().asDict()
    row.pop("ts")
    # WeekType is NULL on every row by definition; every other attribute
    # must be NULL because the date is.
    assert all(v is None for v in row.values()), row


def test_easter_formula_and_fiscal_labels(spark):
    years = spark.createDataFrame([(1900,), (2000,), (2008,), (2021,), (2100,), (2285,)], "year int")
    got = {r.year: r._easter for r in X.with_easter_sunday(years).collect()}
    assert got == {
        1900: D(1900, 4, 15), 2000: D(2000, 4, 23), 2008: D(2008, 3, 23), 2021: D(2021, 4, 4),
        2100: D(2100, 3, 28), 2285: D(2285, 3, 22),
    }
    dates = spark.createDataFrame([(D(2005, 1, 1),), (D(2005, 4, 1),), (D(2000, 2, 1),)], "d date")
    labels = [r[0] for r in dates.select(X.fiscal_quarter_label(F.col("d"))).collect()]
    assert labels == ["FY2004-05 QTR4", "FY2005-06 QTR1", "FY1999-00 QTR4"]
