"""Holiday rules on small made-up rule tables, checked against Python's calendar."""

import calendar
import datetime as dt

from pyspark.sql import functions as F

from bizcal.operators import holidays as H
from bizcal.schema import HOLIDAY_RULES_SCHEMA

D = dt.date

# Made-up rules for the test: (rule_id, calendar_code, kind, holiday_name, month,
# day, weekday, nth, easter_offset, from_year, to_year, saturday_shift, sunday_shift).
RULES = [
    (10, "t", "fixed", "  Leap Day ", 2, 29, None, None, None, None, None, None, None),
    (20, "t", "fixed", "Bad Day", 4, 31, None, None, None, None, None, None, None),
    (30, "t", "nth_weekday", "Last Thursday", 11, None, 5, -1, None, None, None, None, None),
    (40, "t", "nth_weekday", "Fifth Monday", 5, None, 2, 5, None, None, None, None, None),
    (50, "t", "weekday_before", "Monday Before", 5, 25, 2, None, None, None, None, None, None),
    (60, "t", "easter", "Easter Plus 39", None, None, None, None, 39, None, None, None, None),
    (70, "t", "fixed", "Year Start", 1, 1, None, None, None, 2020, 2021, -1, 1),
    (80, "t", "fixed", "Null Month", None, 3, None, None, None, None, None, None, None),
    (90, "t", "easter", "No Offset", None, None, None, None, None, None, None, None, None),
    (100, "t", "fixed", "Backwards", 3, 3, None, None, None, 2025, 2020, None, None),
    (110, "u", "fixed", "Clash Base", 1, 3, None, None, None, None, None, None, None),
    (120, "u", "fixed", "Clash Sub", 1, 2, None, None, None, None, None, 1, 1),
    (130, "u", "easter", "Clash Easter", None, None, None, None, 0, None, None, None, None),
    (140, "u", "fixed", "Clash Easter Base", 4, 12, None, None, None, None, None, None, None),
]


def _rules(spark):
    return spark.createDataFrame(RULES, HOLIDAY_RULES_SCHEMA)


def _by(df):
    return {(r.rule_id, r.year): r.DT for r in df.collect()}


def test_fixed_dates_skip_days_that_do_not_exist(spark):
    got = _by(H.fixed_date_holidays(_rules(spark), 2019, 2024))
    assert got[(10, 2020)] == D(2020, 2, 29) and got[(10, 2024)] == D(2024, 2, 29)
    assert (10, 2021) not in got and (20, 2021) not in got and (80, 2021) not in got
    assert (70, 2019) not in got and got[(70, 2020)] == D(2020, 1, 1) and (70, 2022) not in got
    assert not any(k[0] == 100 for k in got)
    names = {r.holiday_name for r in H.fixed_date_holidays(_rules(spark), 2020, 2020).collect()}
    assert "Leap Day" in names


def test_nth_and_last_weekdays_match_python_calendar(spark):
    got = _by(H.nth_weekday_holidays(_rules(spark), 2000, 2030))
    for y in range(2000, 2031):
        thursdays = [d for d in calendar.Calendar().itermonthdates(y, 11) if d.month == 11 and d.weekday() == 3]
        assert got[(30, y)] == thursdays[-1]
        mondays = [d for d in calendar.Calendar().itermonthdates(y, 5) if d.month == 5 and d.weekday() == 0]
        assert got.get((40, y)) == (mondays[4] if len(mondays) == 5 else None)


def test_weekday_before_lies_one_to_seven_days_before(spark):
    got = _by(H.weekday_before_holidays(_rules(spark), 2000, 2030))
    for y in range(2000, 2031):
        d = got[(50, y)]
        assert d.weekday() == 0 and 1 <= (D(y, 5, 25) - d).days <= 7


def test_easter_offsets_and_missing_offset(spark):
    got = _by(H.easter_holidays(_rules(spark), 2021, 2021))
    assert got == {(60, 2021): D(2021, 5, 13), (130, 2021): D(2021, 4, 4)}


def test_substitutes_and_clash_order(spark):
    rules = _rules(spark)
    dates = H.rule_dates(rules, 2019, 2022)
    subs = {(r.rule_id, r.holiday_date): r for r in H.substitute_days(dates).collect()}
    # 2022-01-01 is a Saturday (shift -1), 2023 is out of range, 2021-01-01 a Friday.
    assert (70, D(2021, 1, 1)) not in subs
    assert (70, D(2020, 1, 1)) not in subs
    cal = {(r.calendar_code, r.DT): r for r in H.holiday_calendar(rules, 2019, 2022).collect()}
    # 2022-01-02 is a Sunday: 'Clash Sub' moves to Monday 2022-01-03, where it
    # beats the base rule of that date.
    winner = cal[("u", D(2022, 1, 3))]
    assert (winner.HolidayText, winner.is_substitute, winner.rule_id) == ("Clash Sub(in lieu)", True, 120)
    # Easter 2020 is 12 April: the Easter rule beats the base rule on that date.
    e = cal[("u", D(2020, 4, 12))]
    assert (e.HolidayText, e.rule_id) == ("Clash Easter", 130)


def test_mark_holidays_keeps_every_row(spark):
    hol = H.holiday_calendar(H.default_rules(spark), 2020, 2022)
    # Odd rows: a NULL date, a repeated date, a holiday and a plain day.
    facts = spark.createDataFrame(
        [(1, D(2021, 7, 1)), (2, D(2021, 7, 1)), (3, None), (4, D(2021, 7, 2))], "id int, d date"
    )
    out = {r.id: (r.IsHoliday, r.HolidayText) for r in H.mark_holidays(facts, F.col("d"), hol).collect()}
    assert out == {1: (True, "Canada Day"), 2: (True, "Canada Day"), 3: (None, None), 4: (False, None)}


def test_office_calendars_fall_back_to_default(spark):
    offices = spark.createDataFrame([(1, "t"), (2, None), (3, "nowhere")], "office_id bigint, calendar_code string")
    got = {r.office_id: r.calendar_code for r in H.office_calendars(offices, _rules(spark)).collect()}
    assert got == {1: "t", 2: None, 3: None}
