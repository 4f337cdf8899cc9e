"""Jobs over holiday rules, manual overrides and calendars.

Rules and overrides are small tables; everything here is generated from them
with generators, small aggregates and broadcast joins.  The results are the
holiday tables that fact jobs join by date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..operators import holidays as H
from ..operators import business_days as B
from ..operators import tables as TB
from ..sources.spine import days_between
from ..sources.tables import job_path, write_table
from ..sources.versions import read_latest, write_next
from . import common as C

# The window of calendar years the calendar jobs report on.
FIRST_YEAR = 2003
LAST_YEAR = 2030
WINDOW = (_dt.date(FIRST_YEAR, 1, 1), _dt.date(LAST_YEAR, 12, 31))

RULE_OUT = ["rule_id", "calendar_code", "year", "DT", "holiday_name"]


def _rules(spark: SparkSession, root: str) -> DataFrame:
    return C.rules_table(spark, root)


def fixed_date_holidays_by_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Dates of fixed-date rules per calendar and year in force."""
    return H.fixed_date_holidays(_rules(spark, root), FIRST_YEAR, LAST_YEAR).select(*RULE_OUT)


def nth_weekday_holidays_by_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Dates of nth-weekday rules per calendar and year in force."""
    return H.nth_weekday_holidays(_rules(spark, root), FIRST_YEAR, LAST_YEAR).select(*RULE_OUT)


def effective_dated_holidays(spark: SparkSession, root: str) -> DataFrame:
    """Dates of rules in force for a bounded range of years only."""
    return H.effective_dated_holidays(_rules(spark, root), FIRST_YEAR, LAST_YEAR).select(*RULE_OUT)


def weekday_before_holidays(spark: SparkSession, root: str) -> DataFrame:
    """Dates of 'weekday before a date' rules per calendar and year."""
    return H.weekday_before_holidays(_rules(spark, root), FIRST_YEAR, LAST_YEAR).select(*RULE_OUT)


def easter_holidays_by_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Dates of Easter-based rules per calendar and year."""
    return H.easter_holidays(_rules(spark, root), FIRST_YEAR, LAST_YEAR).select(*RULE_OUT)


def observed_substitute_days(spark: SparkSession, root: str) -> DataFrame:
    """Substitute days of weekend holidays from each rule's shifts."""
    dates = H.rule_dates(_rules(spark, root), FIRST_YEAR, LAST_YEAR)
    return H.substitute_days(dates).select("rule_id", "calendar_code", "holiday_date", "DT", "HolidayText")


def regional_calendar_frame(rules: DataFrame) -> DataFrame:
    """Every calendar's holidays in the reporting window, one label per date;
    rules are expanded one year past the window for substitutes that cross
    into it."""
    return H.holiday_calendar(rules, FIRST_YEAR, LAST_YEAR + 1, window=WINDOW)


def regional_holiday_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Each regional calendar's holiday list with rule clashes settled."""
    return regional_calendar_frame(_rules(spark, root)).select(
        "calendar_code", "DT", "HolidayText", "rule_id", "is_substitute"
    )


def default_holiday_calendar(spark: SparkSession, root: str) -> DataFrame:
    """The built-in default calendar over the years of the visit feed."""
    visits = C.load(spark, root, "service_visits")
    lo, hi = C.year_bounds(visits, X.as_date("visit_ts"))
    hol = H.holiday_calendar(H.default_rules(spark), lo - 1, hi + 1)
    return hol.filter(F.year("DT").between(lo, hi)).select("DT", "HolidayText", "rule_id", "is_substitute")


def _override_actions(overrides: DataFrame) -> DataFrame:
    """Overrides with a date and a valid action, exact copies once, the action
    normalised to 'add' or 'remove' and the label trimmed."""
    return (
        overrides.dropDuplicates(["override_id"])
        .withColumn("action", X.norm_token(F.col("action")))
        .filter(F.col("holiday_date").isNotNull() & F.col("action").isin("add", "remove"))
        .withColumn("label", X.clean_trim(F.col("label")))
    )


def latest_overrides(overrides: DataFrame) -> DataFrame:
    """Per (calendar_code, holiday_date) the latest entry (ties to the highest
    override_id): an aggregate over a small table."""
    o = _override_actions(overrides)
    latest = F.max_by(F.struct("action", "label", "override_id"), F.struct("entered_ts", "override_id"))
    return o.groupBy("calendar_code", "holiday_date").agg(latest.alias("w")).select(
        "calendar_code", "holiday_date", "w.action", "w.label", "w.override_id"
    )


def union_holiday_sources(spark: SparkSession, root: str) -> DataFrame:
    """Default calendar, regional calendars and manual additions stacked,
    duplicates kept."""
    default = regional_calendar_frame(H.default_rules(spark)).select(
        F.lit("default").alias("source"), F.lit(None).cast("string").alias("calendar_code"), "DT", "HolidayText"
    )
    regional = regional_holiday_calendar(spark, root).select(
        F.lit("rules").alias("source"), "calendar_code", "DT", "HolidayText"
    )
    o = C.load(spark, root, "holiday_overrides").filter(F.col("holiday_date").isNotNull())
    adds = o.filter(X.norm_token(F.col("action")) == "add").select(
        F.lit("override").alias("source"),
        "calendar_code",
        F.col("holiday_date").alias("DT"),
        X.clean_trim(F.col("label")).alias("HolidayText"),
    )
    return H.union_holidays(default, regional, adds)


def holiday_calendar_differences(spark: SparkSession, root: str) -> DataFrame:
    """Dates where a regional calendar and the default differ in status or label."""
    rules = _rules(spark, root)
    # Every regional calendar's days, marked by both calendars.
    days = TB.cross_spine(rules.select("calendar_code").distinct(), *WINDOW)
    d = F.col("DT")
    both = H.mark_holidays(days, d, regional_calendar_frame(H.default_rules(spark)), flag="in_default", text="default_text")
    both = H.mark_holidays(both, d, regional_calendar_frame(rules), F.col("calendar_code"), flag="in_regional", text="regional_text")
    return both.filter(~F.col("default_text").eqNullSafe(F.col("regional_text"))).select(
        "calendar_code", "DT", "in_default", "in_regional", "default_text", "regional_text")


def holiday_overrides_merge(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Apply the latest manual correction per calendar and date to the
    rule-based calendars and merge the result into the stored holiday table
    keyed by (calendar_code, DT).  Every calendar is worked out anew over the
    reporting years, so a holiday whose rule or correction is gone goes too;
    stored dates outside those years stay.  A rerun changes nothing."""
    rules = _rules(spark, root)
    base = regional_calendar_frame(C.all_rules(spark, root)).select("calendar_code", "DT", "HolidayText")
    codes = rules.select(F.col("calendar_code").alias("_code")).distinct()
    o = C.load(spark, root, "holiday_overrides").filter(
        F.col("holiday_date").between(F.lit(WINDOW[0]), F.lit(WINDOW[1]))
    )
    o = o.join(F.broadcast(codes), F.col("calendar_code") == F.col("_code"), "left").filter(
        F.col("calendar_code").isNull() | F.col("_code").isNotNull()
    ).drop("_code")
    lat = latest_overrides(o).select(
        "calendar_code", F.col("holiday_date").alias("DT"), "action", F.col("label").alias("_label")
    )
    merged = base.join(lat, [base.calendar_code.eqNullSafe(lat.calendar_code), base.DT == lat.DT], "full_outer")
    merged = merged.select(
        F.coalesce(base.calendar_code, lat.calendar_code).alias("calendar_code"),
        F.coalesce(base.DT, lat.DT).alias("DT"),
        F.when(F.col("action") == "add", F.col("_label")).otherwise(base.HolidayText).alias("HolidayText"),
        F.col("action").isNotNull().alias("overridden"),
        F.col("action"),
    )
    holidays = merged.filter(F.col("action").isNull() | (F.col("action") == "add")).drop("action")
    target = target or job_path(spark, "tables", "holidays_merged", root)
    stored = read_latest(spark, target, holidays.schema)
    if stored is not None:
        holidays = stored.filter(~F.col("DT").between(F.lit(WINDOW[0]), F.lit(WINDOW[1]))).unionByName(holidays)
    return write_next(holidays, target)


VALID_KINDS = ("fixed", "nth_weekday", "weekday_before", "easter")


def validate_rules(rules: DataFrame) -> DataFrame:
    """(rule_id, calendar_code, valid, reason): the first failing check."""
    kind = F.col("kind")

    def missing(*fields):
        return F.greatest(*[F.col(f).isNull() for f in fields]) if len(fields) > 1 else F.col(fields[0]).isNull()

    need = (
        F.when(kind == "fixed", missing("month", "day"))
        .when(kind == "nth_weekday", missing("month", "weekday", "nth"))
        .when(kind == "weekday_before", missing("month", "day", "weekday"))
        .when(kind == "easter", missing("easter_offset"))
    )

    def out_of(col, lo, hi):
        c = F.col(col)
        return c.isNotNull() & ~c.between(lo, hi)

    shift_bad = out_of("saturday_shift", -7, 7) | out_of("sunday_shift", -7, 7)
    nth = F.col("nth")
    reason = (
        F.when(~kind.isin(*VALID_KINDS) | kind.isNull(), "bad_kind")
        .when(need, "missing_field")
        .when(out_of("month", 1, 12), "bad_month")
        .when(out_of("day", 1, 31), "bad_day")
        .when(out_of("weekday", 1, 7), "bad_weekday")
        .when(nth.isNotNull() & ~(nth.between(1, 5) | (nth == -1)), "bad_nth")
        .when(F.col("from_year").isNotNull() & F.col("to_year").isNotNull() & (F.col("from_year") > F.col("to_year")), "bad_years")
        .when(shift_bad, "bad_shift")
    )
    return rules.select("rule_id", "calendar_code", reason.isNull().alias("valid"), reason.alias("reason"))


def holiday_rule_validation(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Validate regional rules; invalid ones are written to a quarantine table
    with their reason."""
    rules = _rules(spark, root)
    checked = validate_rules(rules)
    quarantine = quarantine or job_path(spark, "tables", "holiday_rules_quarantine", root)
    bad = rules.join(checked.filter(~F.col("valid")).select("rule_id", "reason"), "rule_id", "inner")
    write_table(bad, quarantine, mode="overwrite")
    return checked


def holiday_rule_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per regional calendar and year, how many rules in force have a date, and
    the ids of those without one, over the calendars' own and local rules."""
    rules = _rules(spark, root).unionByName(C.load(spark, root, "local_holiday_rules"))
    key = ["calendar_code", "year", "rule_id"]
    force = H.rule_years(rules, FIRST_YEAR, LAST_YEAR).select(*key, F.lit(0).alias("_dated"))
    dated = H.rule_dates(rules, FIRST_YEAR, LAST_YEAR).select(*key, F.lit(1).alias("_dated"))
    every = rules.select("calendar_code", F.explode(F.sequence(F.lit(FIRST_YEAR), F.lit(LAST_YEAR))).alias("year"),
                         F.lit(None).cast("bigint").alias("rule_id"), F.lit(0).alias("_dated")).distinct()
    each = force.unionByName(dated).unionByName(every).groupBy(*key).agg(F.max("_dated").alias("_dated"))
    known, has_date = F.col("rule_id").isNotNull(), F.col("_dated") == 1
    return each.groupBy("calendar_code", "year").agg(
        F.count_if(known).cast("int").alias("rules_in_force"),
        F.count_if(known & has_date).cast("int").alias("rules_with_date"),
        F.count_if(known & ~has_date).cast("int").alias("rules_without_date"),
        F.sort_array(F.collect_list(F.when(~has_date, F.col("rule_id")))).alias("ids_without_date"),
    )


def office_calendar_assignment(spark: SparkSession, root: str) -> DataFrame:
    """The holiday calendar of every open and planned office, and why it is used:
    its own code, a code without rules, or no code."""
    columns = lambda name, planned: C.load(spark, root, name).select(
        F.lit(planned).alias("planned"), "office_id", F.col("calendar_code").alias("given_code"))
    offices = columns("offices", False).unionByName(columns("planned_offices", True))
    codes = _rules(spark, root).select("calendar_code").distinct()
    given = F.col("given_code")
    return offices.join(H.checked_broadcast(codes), given == F.col("calendar_code"), "left").select(
        "planned", "office_id", "given_code", "calendar_code",
        F.when(given.isNull(), "no_code").when(F.col("calendar_code").isNotNull(), "own_code").otherwise("code_without_rules").alias("reason"))


def business_days_per_month_by_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Calendar, weekend, holiday and business days per month, default and
    every regional calendar, 2003-2030."""
    rules = C.all_rules(spark, root)
    cals = rules.select("calendar_code").distinct()
    hol = regional_calendar_frame(rules)
    bd = B.business_day_calendar(hol, cals, WINDOW[0], WINDOW[1])
    return bd.groupBy("calendar_code", F.year("DT").alias("year"), F.month("DT").alias("month")).agg(
        F.count("*").cast("int").alias("days"),
        F.count_if("is_weekend").cast("int").alias("weekend_days"),
        F.count_if(F.col("is_holiday") & ~F.col("is_weekend")).cast("int").alias("holiday_weekdays"),
        F.count_if("is_business_day").cast("int").alias("business_days"),
    )


def office_open_business_days(spark: SparkSession, root: str) -> DataFrame:
    """Open days and open business days per office and fiscal year, in the
    office's own calendar, 2003-2030."""
    offices = C.load(spark, root, "offices")
    rules = C.all_rules(spark, root)
    cals = rules.select("calendar_code").distinct()
    bd = B.business_day_calendar(regional_calendar_frame(rules), cals, WINDOW[0], WINDOW[1])
    oc = C.office_calendar_map(spark, root)
    end = F.coalesce(F.col("closed_on"), F.lit(WINDOW[1]))
    lo = F.greatest(F.col("opened_on"), F.lit(WINDOW[0]))
    hi = F.least(end, F.lit(WINDOW[1]))
    days = (
        offices.filter(end >= F.col("opened_on"))
        .select("office_id", F.explode(days_between(lo, hi)).alias("DT"))
        .join(F.broadcast(oc), "office_id", "left")
    )
    flags = bd.select(F.col("calendar_code").alias("_c"), F.col("DT").alias("_d"), "is_business_day")
    days = days.join(
        H.checked_broadcast(flags),
        F.col("calendar_code").eqNullSafe(F.col("_c")) & (F.col("DT") == F.col("_d")),
        "left",
    )
    return days.groupBy("office_id", X.fiscal_year(F.col("DT")).alias("FiscalYear")).agg(
        F.count("*").cast("int").alias("open_days"),
        F.count_if("is_business_day").cast("int").alias("open_business_days"),
    )


def easter_holiday_function(spark: SparkSession, root: str) -> DataFrame:
    """The Easter table function over every year that has visits, through a
    SQL LATERAL call."""
    from ..functions.table_functions import register_easter_function

    register_easter_function(spark)
    visits = C.load(spark, root, "service_visits")
    years = visits.select(F.year("visit_ts").cast("int").alias("year")).filter("year IS NOT NULL").distinct()
    return TB.cross_apply(years, "easter_holidays", ["t.year"]).select("year", "DT", "HolidayName")


# DuckDB SQL stating what the holiday jobs compute, used as test oracles.
# Weekdays are 1 = Sunday .. 7 = Saturday as in the rules; DuckDB's dayofweek
# counts Sunday as 0.

# The default calendar's rules as a SQL relation, in the rule-table layout.
DEFAULT_RULES_SQL = """(SELECT * FROM (VALUES
  (1, NULL, 'fixed', 'New Year''s Day', 1, 1, NULL, NULL, NULL, NULL, NULL, -1, 1),
  (2, NULL, 'nth_weekday', 'BC Family Day', 2, NULL, 2, 2, NULL, NULL, 2018, NULL, NULL),
  (3, NULL, 'nth_weekday', 'BC Family Day', 2, NULL, 2, 3, NULL, 2019, NULL, NULL, NULL),
  (4, NULL, 'weekday_before', 'Victoria Day', 5, 25, 2, NULL, NULL, NULL, NULL, NULL, NULL),
  (5, NULL, 'fixed', 'Canada Day', 7, 1, NULL, NULL, NULL, NULL, NULL, -1, 1),
  (6, NULL, 'nth_weekday', 'British Columbia Day', 8, NULL, 2, 1, NULL, NULL, NULL, NULL, NULL),
  (7, NULL, 'nth_weekday', 'Labour Day', 9, NULL, 2, 1, NULL, NULL, NULL, NULL, NULL),
  (8, NULL, 'nth_weekday', 'Thanksgiving', 10, NULL, 2, 2, NULL, NULL, NULL, NULL, NULL),
  (9, NULL, 'fixed', 'Remembrance Day', 11, 11, NULL, NULL, NULL, NULL, NULL, -1, 1),
  (10, NULL, 'fixed', 'Christmas Day', 12, 25, NULL, NULL, NULL, NULL, NULL, -1, 2),
  (11, NULL, 'fixed', 'Boxing Day', 12, 26, NULL, NULL, NULL, NULL, NULL, 2, 1),
  (12, NULL, 'easter', 'Easter Sunday', NULL, NULL, NULL, NULL, 0, NULL, NULL, NULL, NULL),
  (13, NULL, 'easter', 'Good Friday', NULL, NULL, NULL, NULL, -2, NULL, NULL, NULL, NULL),
  (14, NULL, 'easter', 'Easter Monday', NULL, NULL, NULL, NULL, 1, NULL, NULL, NULL, NULL)
) AS t(rule_id, calendar_code, kind, holiday_name, month, day, weekday, nth, easter_offset,
       from_year, to_year, saturday_shift, sunday_shift))"""

ALL_RULES_SQL = f"""(SELECT rule_id::BIGINT AS rule_id, calendar_code::VARCHAR AS calendar_code, kind,
  holiday_name, month::INT AS month, day::INT AS day, weekday::INT AS weekday, nth::INT AS nth,
  easter_offset::INT AS easter_offset, from_year::INT AS from_year, to_year::INT AS to_year,
  saturday_shift::INT AS saturday_shift, sunday_shift::INT AS sunday_shift
  FROM {DEFAULT_RULES_SQL} UNION ALL SELECT * FROM holiday_rules)"""


def rule_dates_sql(rules: str, years: str) -> str:
    """SQL of (rule_id, calendar_code, kind, year, DT, holiday_name, shifts):
    every rule of relation ``rules`` expanded over relation ``years(year)``."""
    return f"""(
SELECT rule_id, calendar_code, kind, year, DT, regexp_replace(holiday_name, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g') AS holiday_name,
       saturday_shift, sunday_shift
FROM (
  SELECT *, CASE
    WHEN kind = 'fixed' THEN mday
    WHEN kind = 'nth_weekday' AND weekday BETWEEN 1 AND 7 AND nth BETWEEN 1 AND 5 THEN
      CASE WHEN month(first_hit + 7 * (nth - 1)) = month THEN first_hit + 7 * (nth - 1) END
    WHEN kind = 'nth_weekday' AND weekday BETWEEN 1 AND 7 AND nth = -1 THEN
      last_d - (((dayofweek(last_d) - (weekday - 1)) % 7 + 7) % 7)::INT
    WHEN kind = 'weekday_before' AND weekday BETWEEN 1 AND 7 THEN
      mday - ((((dayofweek(mday) - (weekday - 1) - 1) % 7 + 7) % 7) + 1)::INT
    WHEN kind = 'easter' THEN easter + easter_offset
  END AS DT
  FROM (
    SELECT *,
      CASE WHEN first_d IS NOT NULL AND day BETWEEN 1 AND day(last_d) THEN first_d + (day - 1) END AS mday,
      CASE WHEN first_d IS NOT NULL AND weekday BETWEEN 1 AND 7
           THEN first_d + ((((weekday - 1) - dayofweek(first_d)) % 7 + 7) % 7)::INT END AS first_hit
    FROM (
      SELECT *, last_day(first_d)::DATE AS last_d FROM (
        SELECT r.*, y.year,
          CASE WHEN r.month BETWEEN 1 AND 12 THEN make_date(y.year::INT, r.month, 1) END AS first_d,
          make_date(y.year::INT, 3, 22) + (eh + el - 7 * ((ea + 11 * eh + 22 * el) // 451))::INT AS easter
        FROM {rules} r
        JOIN (
          SELECT year, ea, eb, ec, eh,
                 (32 + 2 * (eb % 4) + 2 * (ec // 4) - eh - ec % 4) % 7 AS el
          FROM (
            SELECT year, ea, eb, ec,
                   (19 * ea + eb - eb // 4 - (eb - (eb + 8) // 25 + 1) // 3 + 15) % 30 AS eh
            FROM (SELECT year, year % 19 AS ea, year // 100 AS eb, year % 100 AS ec FROM {years})
          )
        ) y ON (r.from_year IS NULL OR y.year >= r.from_year) AND (r.to_year IS NULL OR y.year <= r.to_year)
      )
    )
  )
) WHERE DT IS NOT NULL)"""


def substitutes_sql(dates: str) -> str:
    return f"""(
SELECT rule_id, calendar_code, DT AS holiday_date,
       DT + (CASE WHEN dayofweek(DT) = 6 THEN saturday_shift ELSE sunday_shift END) AS DT,
       holiday_name || '(in lieu)' AS HolidayText
FROM {dates}
WHERE (dayofweek(DT) = 6 AND saturday_shift IS NOT NULL) OR (dayofweek(DT) = 0 AND sunday_shift IS NOT NULL))"""


def calendar_sql(rules: str, years: str) -> str:
    """Resolved holidays (calendar_code, DT, HolidayText, rule_id, is_substitute)."""
    dates = rule_dates_sql(rules, years)
    return f"""(
WITH d AS {dates},
cand AS (
  SELECT calendar_code, DT, holiday_name AS HolidayText, rule_id, FALSE AS is_substitute,
         CASE WHEN kind = 'easter' THEN 0 ELSE 2 END AS cls, rule_id AS tie FROM d
  UNION ALL
  SELECT calendar_code, DT, HolidayText, rule_id, TRUE, 1, -rule_id FROM {substitutes_sql('d')}
)
SELECT calendar_code, DT, HolidayText, rule_id, is_substitute FROM cand
QUALIFY row_number() OVER (PARTITION BY calendar_code, DT ORDER BY cls, tie) = 1)"""


def years_sql(lo: int | str, hi: int | str) -> str:
    return f"(SELECT unnest(generate_series(({lo})::BIGINT, ({hi})::BIGINT)) AS year)"


WINDOW_YEARS_SQL = years_sql(FIRST_YEAR, LAST_YEAR)
WINDOW_FILTER = f"DT BETWEEN DATE '{WINDOW[0]}' AND DATE '{WINDOW[1]}'"

FIXED_DATE_HOLIDAYS_BY_CALENDAR_SQL = f"""
SELECT rule_id, calendar_code, year::INT AS year, DT, holiday_name
FROM {rule_dates_sql("(SELECT * FROM holiday_rules WHERE kind = 'fixed')", WINDOW_YEARS_SQL)}"""

NTH_WEEKDAY_HOLIDAYS_BY_CALENDAR_SQL = f"""
SELECT rule_id, calendar_code, year::INT AS year, DT, holiday_name
FROM {rule_dates_sql("(SELECT * FROM holiday_rules WHERE kind = 'nth_weekday')", WINDOW_YEARS_SQL)}"""

WEEKDAY_BEFORE_HOLIDAYS_SQL = f"""
SELECT rule_id, calendar_code, year::INT AS year, DT, holiday_name
FROM {rule_dates_sql("(SELECT * FROM holiday_rules WHERE kind = 'weekday_before')", WINDOW_YEARS_SQL)}"""

EASTER_HOLIDAYS_BY_CALENDAR_SQL = f"""
SELECT rule_id, calendar_code, year::INT AS year, DT, holiday_name
FROM {rule_dates_sql("(SELECT * FROM holiday_rules WHERE kind = 'easter')", WINDOW_YEARS_SQL)}"""

EFFECTIVE_DATED_HOLIDAYS_SQL = f"""
SELECT rule_id, calendar_code, year::INT AS year, DT, holiday_name
FROM {rule_dates_sql("(SELECT * FROM holiday_rules WHERE from_year IS NOT NULL OR to_year IS NOT NULL)", WINDOW_YEARS_SQL)}"""

OBSERVED_SUBSTITUTE_DAYS_SQL = f"""
SELECT rule_id, calendar_code, holiday_date, DT, HolidayText
FROM {substitutes_sql(rule_dates_sql("holiday_rules", WINDOW_YEARS_SQL))}"""

REGIONAL_HOLIDAY_CALENDAR_SQL = f"""
SELECT calendar_code, DT, HolidayText, rule_id, is_substitute
FROM {calendar_sql("holiday_rules", years_sql(FIRST_YEAR, LAST_YEAR + 1))}
WHERE {WINDOW_FILTER}"""

DEFAULT_WINDOW_CALENDAR_SQL = f"""(SELECT * FROM {calendar_sql(DEFAULT_RULES_SQL, years_sql(FIRST_YEAR, LAST_YEAR + 1))}
WHERE {WINDOW_FILTER})"""

UNION_HOLIDAY_SOURCES_SQL = f"""
SELECT 'default' AS source, NULL::VARCHAR AS calendar_code, DT, HolidayText FROM {DEFAULT_WINDOW_CALENDAR_SQL}
UNION ALL
SELECT 'rules', calendar_code, DT, HolidayText FROM ({REGIONAL_HOLIDAY_CALENDAR_SQL})
UNION ALL
SELECT 'override', calendar_code, holiday_date, regexp_replace(label, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')
FROM holiday_overrides
WHERE holiday_date IS NOT NULL AND lower(regexp_replace(action, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) = 'add'"""

HOLIDAY_CALENDAR_DIFFERENCES_SQL = f"""
WITH codes AS (SELECT DISTINCT calendar_code FROM holiday_rules),
d AS (SELECT c.calendar_code, h.DT, h.HolidayText AS default_text FROM codes c, {DEFAULT_WINDOW_CALENDAR_SQL} h),
r AS (SELECT calendar_code, DT, HolidayText AS regional_text FROM ({REGIONAL_HOLIDAY_CALENDAR_SQL}))
SELECT coalesce(d.calendar_code, r.calendar_code) AS calendar_code, coalesce(d.DT, r.DT) AS DT,
       d.default_text IS NOT NULL AS in_default, r.regional_text IS NOT NULL AS in_regional,
       d.default_text, r.regional_text
FROM d FULL OUTER JOIN r ON d.calendar_code = r.calendar_code AND d.DT = r.DT
WHERE d.default_text IS DISTINCT FROM r.regional_text"""

HOLIDAY_RULE_VALIDATION_SQL = """
SELECT rule_id, calendar_code, reason IS NULL AS valid, reason FROM (
SELECT rule_id, calendar_code, CASE
  WHEN kind IS NULL OR kind NOT IN ('fixed', 'nth_weekday', 'weekday_before', 'easter') THEN 'bad_kind'
  WHEN (kind = 'fixed' AND (month IS NULL OR day IS NULL))
    OR (kind = 'nth_weekday' AND (month IS NULL OR weekday IS NULL OR nth IS NULL))
    OR (kind = 'weekday_before' AND (month IS NULL OR day IS NULL OR weekday IS NULL))
    OR (kind = 'easter' AND easter_offset IS NULL) THEN 'missing_field'
  WHEN month IS NOT NULL AND month NOT BETWEEN 1 AND 12 THEN 'bad_month'
  WHEN day IS NOT NULL AND day NOT BETWEEN 1 AND 31 THEN 'bad_day'
  WHEN weekday IS NOT NULL AND weekday NOT BETWEEN 1 AND 7 THEN 'bad_weekday'
  WHEN nth IS NOT NULL AND NOT (nth BETWEEN 1 AND 5 OR nth = -1) THEN 'bad_nth'
  WHEN from_year IS NOT NULL AND to_year IS NOT NULL AND from_year > to_year THEN 'bad_years'
  WHEN (saturday_shift IS NOT NULL AND saturday_shift NOT BETWEEN -7 AND 7)
    OR (sunday_shift IS NOT NULL AND sunday_shift NOT BETWEEN -7 AND 7) THEN 'bad_shift'
END AS reason FROM holiday_rules)"""

BUSINESS_DAYS_PER_MONTH_BY_CALENDAR_SQL = f"""
WITH cals AS (SELECT DISTINCT calendar_code FROM {ALL_RULES_SQL}),
days AS (SELECT c.calendar_code, d::DATE AS DT FROM cals c,
         generate_series(DATE '{WINDOW[0]}', DATE '{WINDOW[1]}', INTERVAL 1 DAY) g(d)),
hol AS (SELECT * FROM {calendar_sql(ALL_RULES_SQL, years_sql(FIRST_YEAR, LAST_YEAR + 1))}),
f AS (SELECT days.calendar_code, days.DT, dayofweek(days.DT) IN (0, 6) AS we, hol.DT IS NOT NULL AS h
      FROM days LEFT JOIN hol ON days.calendar_code IS NOT DISTINCT FROM hol.calendar_code AND days.DT = hol.DT)
SELECT calendar_code, year(DT)::INT AS year, month(DT)::INT AS month, count(*)::INT AS days,
       count(*) FILTER (WHERE we)::INT AS weekend_days,
       count(*) FILTER (WHERE h AND NOT we)::INT AS holiday_weekdays,
       count(*) FILTER (WHERE NOT we AND NOT h)::INT AS business_days
FROM f GROUP BY ALL"""

_OVERRIDE_LATEST = """(SELECT calendar_code, holiday_date, action, label FROM (
  SELECT calendar_code, holiday_date, lower(regexp_replace(action, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) AS action,
         regexp_replace(label, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g') AS label, entered_ts, override_id
  FROM (SELECT DISTINCT * FROM holiday_overrides) WHERE holiday_date IS NOT NULL)
  WHERE action IN ('add', 'remove') {extra}
  QUALIFY row_number() OVER (PARTITION BY calendar_code, holiday_date ORDER BY entered_ts DESC, override_id DESC) = 1)"""

HOLIDAY_OVERRIDES_MERGE_SQL = f"""WITH base AS {calendar_sql(ALL_RULES_SQL, years_sql(FIRST_YEAR, LAST_YEAR + 1))},
b AS (SELECT calendar_code, DT, HolidayText FROM base WHERE {WINDOW_FILTER}),
o AS {_OVERRIDE_LATEST.format(extra=f"AND holiday_date BETWEEN DATE '{WINDOW[0]}' AND DATE '{WINDOW[1]}' AND (calendar_code IS NULL OR calendar_code IN (SELECT calendar_code FROM holiday_rules))")}
SELECT coalesce(b.calendar_code, o.calendar_code) AS calendar_code, coalesce(b.DT, o.holiday_date) AS DT,
  CASE WHEN o.action = 'add' THEN o.label ELSE b.HolidayText END AS HolidayText, o.action IS NOT NULL AS overridden
FROM b FULL OUTER JOIN o ON b.calendar_code IS NOT DISTINCT FROM o.calendar_code AND b.DT = o.holiday_date
WHERE o.action IS NULL OR o.action = 'add'"""

OFFICE_OPEN_BUSINESS_DAYS_SQL = f"""WITH hol AS {calendar_sql(ALL_RULES_SQL, years_sql(FIRST_YEAR, LAST_YEAR + 1))},
o AS (SELECT o.office_id, rc.code AS cal, greatest(o.opened_on, DATE '{WINDOW[0]}') AS lo,
        least(coalesce(o.closed_on, DATE '{WINDOW[1]}'), DATE '{WINDOW[1]}') AS hi
      FROM offices o LEFT JOIN (SELECT DISTINCT calendar_code AS code FROM holiday_rules) rc ON o.calendar_code = rc.code
      WHERE coalesce(o.closed_on, DATE '{WINDOW[1]}') >= o.opened_on),
d AS (SELECT o.office_id, o.cal, g::DATE AS DT FROM o, generate_series(o.lo, o.hi, INTERVAL 1 DAY) s(g) WHERE o.lo <= o.hi)
SELECT office_id, (year(d.DT) + CASE WHEN month(d.DT) > 3 THEN 1 ELSE 0 END)::INT AS FiscalYear,
  count(*)::INT AS open_days,
  count(*) FILTER (WHERE dayofweek(d.DT) NOT IN (0, 6) AND h.DT IS NULL)::INT AS open_business_days
FROM d LEFT JOIN hol h ON h.DT = d.DT AND h.calendar_code IS NOT DISTINCT FROM d.cal GROUP BY ALL"""

EASTER_HOLIDAY_FUNCTION_SQL = f"""SELECT year::INT AS year, DT, holiday_name AS HolidayName
FROM {rule_dates_sql("(SELECT * FROM " + DEFAULT_RULES_SQL + " WHERE kind = 'easter')",
                     "(SELECT DISTINCT year(visit_ts)::BIGINT AS year FROM service_visits WHERE visit_ts IS NOT NULL)")}"""

HOLIDAY_RULE_COVERAGE_SQL = f"""WITH r AS (SELECT * FROM holiday_rules UNION ALL SELECT * FROM local_holiday_rules),
y AS {WINDOW_YEARS_SQL},
dated AS (SELECT DISTINCT rule_id, year FROM {rule_dates_sql("r", WINDOW_YEARS_SQL)}),
f AS (SELECT r.calendar_code, y.year, r.rule_id, d.rule_id IS NOT NULL AS has_date FROM r
  JOIN y ON y.year >= coalesce(r.from_year, y.year) AND y.year <= coalesce(r.to_year, y.year)
  LEFT JOIN dated d ON d.rule_id = r.rule_id AND d.year = y.year)
SELECT c.calendar_code, y.year::INT AS year, count(f.rule_id)::INT AS rules_in_force,
  count(f.rule_id) FILTER (WHERE has_date)::INT AS rules_with_date,
  count(f.rule_id) FILTER (WHERE NOT has_date)::INT AS rules_without_date,
  coalesce(list(f.rule_id ORDER BY f.rule_id) FILTER (WHERE NOT has_date), []) AS ids_without_date
FROM (SELECT DISTINCT calendar_code FROM r) c CROSS JOIN y
LEFT JOIN f ON f.calendar_code = c.calendar_code AND f.year = y.year GROUP BY 1, 2"""

OFFICE_CALENDAR_ASSIGNMENT_SQL = """SELECT planned, office_id, given_code,
  CASE WHEN given_code IN (SELECT calendar_code FROM holiday_rules) THEN given_code END AS calendar_code,
  CASE WHEN given_code IS NULL THEN 'no_code' WHEN given_code IN (SELECT calendar_code FROM holiday_rules) THEN 'own_code'
       ELSE 'code_without_rules' END AS reason
FROM (SELECT false AS planned, office_id, calendar_code AS given_code FROM offices
      UNION ALL SELECT true, office_id, calendar_code FROM planned_offices)"""
