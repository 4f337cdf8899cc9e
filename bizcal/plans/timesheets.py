"""Jobs over staff timesheets (``timesheet_entries``, ``employees``).

Amendments repeat an ``entry_id`` with a higher ``version``; the current row of
an entry is found by an aggregate (``max_by`` over the version) with map-side
partial aggregation, never by gathering an entry's history in one place.
Pay periods are closed-form projections of the work date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT
from ..functions import exprs as X
from ..operators import attributes as A
from ..operators import business_days as B
from ..operators import holidays as H
from ..operators import tables as TB
from ..sources.tables import job_path
from ..sources.versions import read_latest, write_next
from ..schema import struct_of as _struct
from . import common as C
from .holiday_jobs import ALL_RULES_SQL, calendar_sql, years_sql

KEY = ["entry_id", "version", "work_date"]
ANCHOR = "2004-12-26"
LENGTH = 28


def _entries(spark: SparkSession, root: str) -> DataFrame:
    return C.load(spark, root, "timesheet_entries")


def timesheet_fiscal_periods(spark: SparkSession, root: str) -> DataFrame:
    """Fiscal year (from April), fiscal month and quarter of each work date."""
    return A.fiscal_periods(_entries(spark, root).select(*KEY), "work_date")


def timesheet_fiscal_quarter_label(spark: SparkSession, root: str) -> DataFrame:
    """'FY2004-05 QTR4' label of each work date."""
    return A.fiscal_quarter_label(_entries(spark, root).select(*KEY), "work_date")


def timesheet_pay_period(spark: SparkSession, root: str) -> DataFrame:
    """Bounds of the 28-day pay period (from 2004-12-26) holding each work date."""
    return A.pay_period(_entries(spark, root).select(*KEY), "work_date", LENGTH, ANCHOR)


def timesheet_pay_period_label(spark: SparkSession, root: str) -> DataFrame:
    """20-character pay-period label of each work date."""
    return A.pay_period_label(_entries(spark, root).select(*KEY), "work_date", LENGTH, ANCHOR)


def timesheet_latest_versions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The current version of every entry, merged into the stored
    current-entries table: only a higher version replaces a stored row, so a
    rerun gives the same table, and a run that stops leaves it as it was."""
    target = target or job_path(spark, "tables", "timesheet_current", root)
    incoming = _entries(spark, root).select(*C.TIMESHEET_COLUMNS)
    stored = read_latest(spark, target, incoming.schema)
    merged = C.current_entries(incoming if stored is None else stored.unionByName(incoming))
    return write_next(merged.select(*C.TIMESHEET_COLUMNS), target)


# The columns that the dimension gained later, with their types and defaults.
LATER_COLUMNS = {
    "FiscalQuarterLabel": ("string", ""), "PayPeriodLabel": ("string", ""), "WeekName": ("string", ""),
    "WeekType": ("string", None), "LastDayOfPayPeriod": ("date", None), "FirstDayOfPayPeriod": ("date", None),
    "FirstDayOfWeek": ("date", None), "LastDayOfWeek": ("date", None),
}


def timesheet_calendar_backfill(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Widen the timesheet table by the dimension's later columns: defaults on
    every row, then the values of its work date where it has one.  ``WeekType``
    has no values yet.  Both steps are one projection and one write."""
    wide = TB.add_columns(_entries(spark, root).select(*C.TIMESHEET_COLUMNS), LATER_COLUMNS)
    d = F.col("work_date")
    values = {n: A.ATTRIBUTES[n](d, DEFAULT) for n in LATER_COLUMNS if n != "WeekType"}
    return write_next(TB.update_where(wide, values, d.isNotNull()), target or job_path(spark, "tables", "timesheets_wide", root))


def _current_dated(spark: SparkSession, root: str) -> DataFrame:
    return C.current_entries(_entries(spark, root)).filter(F.col("work_date").isNotNull())


def pay_period_hours_per_employee(spark: SparkSession, root: str) -> DataFrame:
    """Total, regular and overtime hours per employee and pay period, from the
    current version of each entry."""
    e = _current_dated(spark, root)
    d = F.col("work_date")
    code = X.norm_token(F.col("pay_code"))
    hours = F.col("hours")
    return (
        e.groupBy("employee_id", X.pay_period_start(d, LENGTH, ANCHOR).alias("FirstDayOfPayPeriod"))
        .agg(
            F.count("*").alias("entries"),
            F.coalesce(F.sum(hours), F.lit(0.0)).alias("total_hours"),
            F.coalesce(F.sum(F.when(code == "reg", hours)), F.lit(0.0)).alias("regular_hours"),
            F.coalesce(F.sum(F.when(code == "ot", hours)), F.lit(0.0)).alias("overtime_hours"),
        )
        .select(
            "employee_id",
            "FirstDayOfPayPeriod",
            F.date_add("FirstDayOfPayPeriod", LENGTH - 1).alias("LastDayOfPayPeriod"),
            X.pay_period_label(F.col("FirstDayOfPayPeriod"), LENGTH, ANCHOR).alias("PayPeriodLabel"),
            "entries",
            F.col("total_hours").cast("double"),
            F.col("regular_hours").cast("double"),
            F.col("overtime_hours").cast("double"),
        )
    )


def _entries_with_office_calendar(spark: SparkSession, root: str) -> DataFrame:
    e = _current_dated(spark, root)
    emp = C.load(spark, root, "employees").select(
        F.col("employee_id").alias("_eid"), F.col("office_id").alias("_home")
    )
    e = e.join(H.checked_broadcast(emp), F.col("employee_id") == F.col("_eid"), "left")
    e = e.withColumn("office_id", F.coalesce(F.col("office_id"), F.col("_home"))).drop("_eid", "_home")
    return C.with_office_calendar(e, C.office_calendar_map(spark, root))


def _office_holidays(spark: SparkSession, root: str, e: DataFrame) -> DataFrame:
    lo, hi = C.year_bounds(_entries(spark, root), F.col("work_date"))
    hol = C.holidays_over(C.all_rules(spark, root), lo, hi)
    return H.mark_holidays(e, F.col("work_date"), hol, calendar_col=F.col("calendar_code"))


def premium_hours_per_pay_period(spark: SparkSession, root: str) -> DataFrame:
    """Weekend and holiday hours per employee and pay period, holidays in the
    calendar of the office the entry was worked at."""
    e = _office_holidays(spark, root, _entries_with_office_calendar(spark, root))
    d = F.col("work_date")
    weekend = X.is_weekend(d)
    hol = F.col("IsHoliday")
    hours = F.col("hours")
    zero = F.lit(0.0)
    return e.groupBy(
        "employee_id", X.pay_period_start(d, LENGTH, ANCHOR).alias("FirstDayOfPayPeriod")
    ).agg(
        F.coalesce(F.sum(F.when(weekend, hours)), zero).cast("double").alias("weekend_hours"),
        F.coalesce(F.sum(F.when(hol, hours)), zero).cast("double").alias("holiday_hours"),
        F.coalesce(F.sum(F.when(weekend | hol, hours)), zero).cast("double").alias("premium_hours"),
    )


def stat_pay_on_non_holidays(spark: SparkSession, root: str) -> DataFrame:
    """Current entries claiming statutory holiday pay on a day that is not a
    holiday of the office's calendar."""
    e = _entries_with_office_calendar(spark, root).filter(X.norm_token(F.col("pay_code")) == "stat")
    e = _office_holidays(spark, root, e)
    return e.filter(~F.col("IsHoliday")).select(
        "entry_id", "employee_id", "office_id", "calendar_code", "work_date", "hours"
    )


def late_timesheet_amendments(spark: SparkSession, root: str) -> DataFrame:
    """Per pay period, amendments submitted after the period ended and the net
    change in hours against each amendment's previous version.

    The previous version is the one just below in version order: a ``lag``
    window partitioned by entry_id, whose partitions hold one entry's few
    versions."""
    from pyspark.sql import Window

    rows = _entries(spark, root).select(
        "entry_id", "version", "work_date", "hours", "submitted_ts"
    ).dropDuplicates(["entry_id", "version"])
    w = Window.partitionBy("entry_id").orderBy("version")
    rows = rows.withColumn("prev_hours", F.lag("hours").over(w))
    am = rows.filter((F.col("version") >= 2) & F.col("work_date").isNotNull())
    ps = X.pay_period_start(F.col("work_date"), LENGTH, ANCHOR)
    pe = X.pay_period_end(F.col("work_date"), LENGTH, ANCHOR)
    late = am.filter(X.as_date("submitted_ts") > pe)
    change = F.coalesce(F.col("hours"), F.lit(0.0)) - F.coalesce(F.col("prev_hours"), F.lit(0.0))
    return late.groupBy(ps.alias("FirstDayOfPayPeriod")).agg(
        F.count("*").alias("late_amendments"), F.sum(change).cast("double").alias("hours_change")
    )


GRID_END = _dt.date(2030, 12, 31)
GRID_START = _dt.date(2003, 1, 1)


def employee_pay_period_grid(spark: SparkSession, root: str) -> DataFrame:
    """Hours per employee for every pay period that overlaps both their
    employment and 2003-2030, zero where no current entries fall in it.

    Periods are generated per employee with ``sequence`` in steps of 28 days;
    entries are summed per (employee, period) and merged by union and one
    aggregate, so the grid is never joined."""
    emp = C.load(spark, root, "employees")
    end = F.coalesce(F.col("ended_on"), F.lit(GRID_END))
    period = lambda d: X.pay_period_start(d, LENGTH, ANCHOR)
    first = F.greatest(period(F.col("hired_on")), period(F.lit(GRID_START)))
    last = F.least(period(end), period(F.lit(GRID_END)))
    periods = emp.filter(end >= F.col("hired_on")).select(
        "employee_id",
        F.explode(
            F.when(first <= last, F.sequence(first, last, F.expr(f"INTERVAL {LENGTH} DAYS")))
        ).alias("FirstDayOfPayPeriod"),
        F.lit(0).cast("bigint").alias("entries"),
        F.lit(None).cast("double").alias("hours"),
        F.lit(True).alias("_grid"),
    )
    span = emp.select(
        F.col("employee_id").alias("_eid"), F.col("hired_on").alias("_h"), end.alias("_e")
    )
    cur = _current_dated(spark, root).join(
        H.checked_broadcast(span), F.col("employee_id") == F.col("_eid"), "inner"
    ).filter(F.col("work_date").between(F.col("_h"), F.col("_e")))
    sums = cur.groupBy(
        "employee_id", X.pay_period_start(F.col("work_date"), LENGTH, ANCHOR).alias("FirstDayOfPayPeriod")
    ).agg(F.count("*").alias("entries"), F.sum("hours").alias("hours"), F.lit(False).alias("_grid"))
    merged = periods.unionByName(sums).groupBy("employee_id", "FirstDayOfPayPeriod").agg(
        F.sum("entries").alias("entries"),
        F.sum("hours").alias("hours"),
        F.max(F.col("_grid").cast("int")).alias("_in_grid"),
    )
    return merged.filter(F.col("_in_grid") == 1).select(
        "employee_id",
        "FirstDayOfPayPeriod",
        F.date_add("FirstDayOfPayPeriod", LENGTH - 1).alias("LastDayOfPayPeriod"),
        F.col("entries").cast("bigint"),
        F.coalesce(F.col("hours"), F.lit(0.0)).cast("double").alias("hours"),
    )


def missing_timesheet_days(spark: SparkSession, root: str) -> DataFrame:
    """Per employee and pay period, the business days of their employment, those
    with a timesheet entry, and those without.

    Business days of a period are a difference of two day numbers, so no row per
    day is made.  Entries are reduced to distinct days per employee, and both
    sides meet in one aggregate by employee and period."""
    rules = C.all_rules(spark, root)
    codes = rules.select("calendar_code").distinct()
    bd = B.calendar_for_years(rules, codes, range(GRID_START.year, GRID_END.year + 1), 0)
    home = C.office_calendar_map(spark, root)
    staff = C.with_office_calendar(C.load(spark, root, "employees"), home).select(
        "employee_id", "calendar_code",
        F.greatest("hired_on", F.lit(GRID_START)).alias("_first"),
        F.least(F.coalesce("ended_on", F.lit(GRID_END)), F.lit(GRID_END)).alias("_last"),
    ).filter("_first <= _last")
    period = lambda d: X.pay_period_start(d, LENGTH, ANCHOR)
    cal = F.col("calendar_code")

    steps = F.sequence(period(F.col("_first")), period(F.col("_last")), F.expr(f"INTERVAL {LENGTH} DAYS"))
    due = staff.withColumn("FirstDayOfPayPeriod", F.explode(steps))
    due = B.lookup_index(due, bd, F.greatest("_first", "FirstDayOfPayPeriod"), cal, "a_")
    due = B.lookup_index(due, bd, F.least("_last", F.date_add("FirstDayOfPayPeriod", LENGTH - 1)), cal, "b_")
    days = F.col("b_bd_index") - F.col("a_bd_index") + F.col("a_is_business_day").cast("int")
    due = due.select("employee_id", "FirstDayOfPayPeriod", days.alias("business_days"), F.lit(0).cast("bigint").alias("reported_days"))

    worked = _current_dated(spark, root).select(F.col("employee_id").alias("_eid"), "work_date").distinct()
    worked = worked.join(H.checked_broadcast(staff), F.col("_eid") == F.col("employee_id")).filter(F.col("work_date").between(F.col("_first"), F.col("_last")))
    worked = B.lookup_index(worked, bd, F.col("work_date"), cal, "w_").filter("w_is_business_day").select(
        "employee_id", period(F.col("work_date")).alias("FirstDayOfPayPeriod"), F.lit(0).cast("bigint").alias("business_days"),
        F.lit(1).cast("bigint").alias("reported_days"))

    both = due.unionByName(worked).groupBy("employee_id", "FirstDayOfPayPeriod").agg(
        F.sum("business_days").cast("int").alias("business_days"), F.sum("reported_days").cast("int").alias("reported_days"))
    return both.filter("business_days > 0").withColumn("missing_days", F.col("business_days") - F.col("reported_days"))


TIMESHEET_DECLARED = _struct(
    "entry_id BIGINT, version SMALLINT, employee_id BIGINT, office_id BIGINT, work_date DATE, "
    "pay_code STRING, hours DECIMAL(5,2), submitted_ts TIMESTAMP_NTZ, comment STRING"
)


def conform_timesheet_schema(spark: SparkSession, root: str) -> DataFrame:
    """Cast and order timesheet rows to their declared types; a value that
    does not fit (a version above 32767, hours of 1000 or more) fails the job."""
    return TB.conform_schema(_entries(spark, root), TIMESHEET_DECLARED)


def timesheet_constraint_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the timesheet's key, not-null, range and referential rules."""
    e = _entries(spark, root)
    emp = C.load(spark, root, "employees").select(
        F.col("employee_id").alias("_eid"), F.col("hired_on").alias("_h"), F.col("ended_on").alias("_e")
    )
    e = e.join(H.checked_broadcast(emp), F.col("employee_id") == F.col("_eid"), "left")
    d = F.col("work_date")
    outside = (d < F.col("_h")) | (F.col("_e").isNotNull() & (d > F.col("_e")))
    checks = {
        "duplicate_entry_version": TB.duplicate_count("entry_id", "version"),
        "null_work_date": F.count_if(d.isNull()),
        "null_hours": F.count_if(F.col("hours").isNull()),
        "null_office_id": F.count_if(F.col("office_id").isNull()),
        "hours_out_of_range": F.count_if((F.col("hours") < 0) | (F.col("hours") > 24)),
        "comment_too_long": F.count_if(F.length("comment") > 255),
        "unknown_employee": F.count_if(F.col("_eid").isNull()),
        "outside_employment": F.count_if(F.coalesce(outside, F.lit(False))),
    }
    return TB.check_constraints(e, checks)


def pay_period_function(spark: SparkSession, root: str) -> DataFrame:
    """The pay-period table function (truncating remainder) applied to every
    distinct work date through a SQL LATERAL join."""
    from ..functions.table_functions import register_pay_period_function

    register_pay_period_function(spark)
    dates = _entries(spark, root).select("work_date").filter("work_date IS NOT NULL").distinct()
    return TB.cross_apply(dates, "pay_period", ["t.work_date", str(LENGTH), f"DATE'{ANCHOR}'"]).select(
        "Date", "PeriodStartDate", "PeriodEndDate"
    )


# DuckDB SQL stating what the timesheet jobs return, used as test oracles.
_T = "(SELECT *, work_date AS d FROM timesheet_entries)"
_CUR = """(SELECT * FROM (SELECT DISTINCT * FROM timesheet_entries)
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY version DESC) = 1)"""
_FY = "(year(d) + CASE WHEN month(d) > 3 THEN 1 ELSE 0 END)"
_FQ = "((month(d) + 8) % 12 // 3 + 1)"
_PPS = "(d - ((((d - DATE '2004-12-26') % 28) + 28) % 28)::INT)"


def _pay_label_sql(ps: str) -> str:
    pe = f"({ps} + 27)"
    return f"printf('%s %2d - %s %2d %d', strftime({ps}, '%b'), day({ps}), strftime({pe}, '%b'), day({pe}), year({pe}))"


TIMESHEET_FISCAL_PERIODS_SQL = f"""SELECT entry_id, version, work_date, {_FY}::INT AS FiscalYear,
  ((month(d) + 8) % 12 + 1)::TINYINT AS FiscalMonth, {_FQ}::TINYINT AS FiscalQuarter FROM {_T}"""

TIMESHEET_FISCAL_QUARTER_LABEL_SQL = f"""SELECT entry_id, version, work_date,
  CASE WHEN d IS NOT NULL THEN printf('FY%04d-%02d QTR%d', {_FY} - 1, {_FY} % 100, {_FQ}) END AS FiscalQuarterLabel
FROM {_T}"""

TIMESHEET_PAY_PERIOD_SQL = f"""SELECT entry_id, version, work_date, {_PPS} AS FirstDayOfPayPeriod,
  {_PPS} + 27 AS LastDayOfPayPeriod FROM {_T}"""

TIMESHEET_PAY_PERIOD_LABEL_SQL = f"""SELECT entry_id, version, work_date,
  CASE WHEN d IS NOT NULL THEN {_pay_label_sql(_PPS)} END AS PayPeriodLabel FROM {_T}"""

TIMESHEET_LATEST_VERSIONS_SQL = f"""SELECT entry_id, version, employee_id, office_id, work_date, pay_code, hours,
  submitted_ts, comment FROM {_CUR}"""

_WEEK = "printf('%s %s%-2d', strftime({0}, '%b'), CASE WHEN day({0}) < 10 THEN ' ' ELSE '' END, day({0}))"
_SUN, _SAT = "(d - dayofweek(d)::INT)", "(d + (6 - dayofweek(d))::INT)"

TIMESHEET_CALENDAR_BACKFILL_SQL = f"""SELECT entry_id, version, employee_id, office_id, work_date, pay_code, hours,
  submitted_ts, comment,
  CASE WHEN d IS NULL THEN '' ELSE printf('FY%04d-%02d QTR%d', {_FY} - 1, {_FY} % 100, {_FQ}) END AS FiscalQuarterLabel,
  CASE WHEN d IS NULL THEN '' ELSE {_pay_label_sql(_PPS)} END AS PayPeriodLabel,
  CASE WHEN d IS NULL THEN '' ELSE {_WEEK.format(_SUN)} || ' - ' || {_WEEK.format(_SAT)} END AS WeekName,
  NULL::VARCHAR AS WeekType, {_PPS} + 27 AS LastDayOfPayPeriod, {_PPS} AS FirstDayOfPayPeriod,
  {_SUN} AS FirstDayOfWeek, {_SAT} AS LastDayOfWeek FROM {_T}"""

PAY_PERIOD_HOURS_PER_EMPLOYEE_SQL = f"""SELECT employee_id, ps AS FirstDayOfPayPeriod, ps + 27 AS LastDayOfPayPeriod,
  {_pay_label_sql('ps')} AS PayPeriodLabel, count(*) AS entries, coalesce(sum(hours), 0)::DOUBLE AS total_hours,
  coalesce(sum(hours) FILTER (WHERE code = 'reg'), 0)::DOUBLE AS regular_hours,
  coalesce(sum(hours) FILTER (WHERE code = 'ot'), 0)::DOUBLE AS overtime_hours
FROM (SELECT *, {_PPS} AS ps, lower(regexp_replace(pay_code, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) AS code
      FROM (SELECT *, work_date AS d FROM {_CUR}) WHERE d IS NOT NULL)
GROUP BY employee_id, ps"""

LATE_TIMESHEET_AMENDMENTS_SQL = f"""WITH r AS (SELECT DISTINCT entry_id, version, work_date, hours, submitted_ts
  FROM timesheet_entries),
a AS (SELECT x.*, (SELECT y.hours FROM r y WHERE y.entry_id = x.entry_id AND y.version < x.version
                   ORDER BY y.version DESC LIMIT 1) AS prev_hours
      FROM r x WHERE x.version >= 2 AND x.work_date IS NOT NULL),
p AS (SELECT *, work_date AS d FROM a)
SELECT {_PPS} AS FirstDayOfPayPeriod, count(*) AS late_amendments,
  sum(coalesce(hours, 0) - coalesce(prev_hours, 0))::DOUBLE AS hours_change
FROM p WHERE submitted_ts::DATE > {_PPS} + 27 GROUP BY 1"""

EMPLOYEE_PAY_PERIOD_GRID_SQL = f"""WITH e AS (SELECT employee_id, hired_on, coalesce(ended_on, DATE '2030-12-31') AS e_end
  FROM employees WHERE coalesce(ended_on, DATE '2030-12-31') >= hired_on),
spans AS (SELECT DATE '2004-12-26' + (28 * n)::INT AS ps FROM range(-30, 350) r(n)
  WHERE ps + 27 >= DATE '2003-01-01' AND ps <= DATE '2030-12-31'),
periods AS (SELECT e.employee_id, s.ps FROM e JOIN spans s ON s.ps <= e.e_end AND s.ps + 27 >= e.hired_on),
cur AS (SELECT c.employee_id, c.hours, (c.work_date - ((((c.work_date - DATE '2004-12-26') % 28) + 28) % 28)::INT) AS ps
  FROM {_CUR} c JOIN e ON c.employee_id = e.employee_id
  WHERE c.work_date IS NOT NULL AND c.work_date BETWEEN e.hired_on AND e.e_end)
SELECT p.employee_id, p.ps AS FirstDayOfPayPeriod, p.ps + 27 AS LastDayOfPayPeriod,
  count(c.employee_id) AS entries, coalesce(sum(c.hours), 0)::DOUBLE AS hours
FROM periods p LEFT JOIN cur c ON c.employee_id = p.employee_id AND c.ps = p.ps GROUP BY ALL"""

TIMESHEET_CONSTRAINT_REPORT_SQL = """WITH t AS (SELECT s.*, e.employee_id IS NULL AS unknown, e.hired_on, e.ended_on
  FROM timesheet_entries s LEFT JOIN employees e ON s.employee_id = e.employee_id),
c AS (SELECT count(*) AS n, count(*) - count(DISTINCT (entry_id, version)) AS dup,
  count(*) FILTER (WHERE work_date IS NULL) AS nwd, count(*) FILTER (WHERE hours IS NULL) AS nh,
  count(*) FILTER (WHERE office_id IS NULL) AS no, count(*) FILTER (WHERE hours < 0 OR hours > 24) AS hr,
  count(*) FILTER (WHERE length(comment) > 255) AS tl, count(*) FILTER (WHERE unknown) AS ue,
  count(*) FILTER (WHERE work_date < hired_on OR (ended_on IS NOT NULL AND work_date > ended_on)) AS oe FROM t)
SELECT * FROM (
  SELECT 'duplicate_entry_version' AS rule_name, dup AS violations, n AS checked_rows FROM c UNION ALL
  SELECT 'null_work_date', nwd, n FROM c UNION ALL SELECT 'null_hours', nh, n FROM c UNION ALL
  SELECT 'null_office_id', no, n FROM c UNION ALL SELECT 'hours_out_of_range', hr, n FROM c UNION ALL
  SELECT 'comment_too_long', tl, n FROM c UNION ALL SELECT 'unknown_employee', ue, n FROM c UNION ALL
  SELECT 'outside_employment', oe, n FROM c)"""

CONFORM_TIMESHEET_SCHEMA_SQL = """SELECT entry_id, version::SMALLINT AS version, employee_id, office_id, work_date,
  pay_code, hours::DECIMAL(5,2) AS hours, submitted_ts, comment FROM timesheet_entries"""

PAY_PERIOD_FUNCTION_SQL = """SELECT d AS Date, d - r AS PeriodStartDate, d + 27 - r AS PeriodEndDate
FROM (SELECT DISTINCT work_date AS d, ((work_date - DATE '2004-12-26') % 28)::INT AS r
      FROM timesheet_entries WHERE work_date IS NOT NULL)"""

_WORK_YEARS = years_sql(
    "(SELECT min(year(work_date)) - 1 FROM timesheet_entries)",
    "(SELECT max(year(work_date)) + 1 FROM timesheet_entries)",
)
_ENTRY_CAL = f"""(SELECT c.*, coalesce(c.office_id, e.office_id) AS use_office, rc.code AS cal,
    h.HolidayText AS htext, dayofweek(c.work_date) IN (0, 6) AS we
  FROM {_CUR} c LEFT JOIN employees e ON c.employee_id = e.employee_id
  LEFT JOIN offices o ON o.office_id = coalesce(c.office_id, e.office_id)
  LEFT JOIN (SELECT DISTINCT calendar_code AS code FROM holiday_rules) rc ON o.calendar_code = rc.code
  LEFT JOIN {calendar_sql(ALL_RULES_SQL, _WORK_YEARS)} h
    ON h.DT = c.work_date AND h.calendar_code IS NOT DISTINCT FROM rc.code
  WHERE c.work_date IS NOT NULL)"""

PREMIUM_HOURS_PER_PAY_PERIOD_SQL = f"""SELECT employee_id,
  (work_date - ((((work_date - DATE '2004-12-26') % 28) + 28) % 28)::INT) AS FirstDayOfPayPeriod,
  coalesce(sum(hours) FILTER (WHERE we), 0)::DOUBLE AS weekend_hours,
  coalesce(sum(hours) FILTER (WHERE htext IS NOT NULL), 0)::DOUBLE AS holiday_hours,
  coalesce(sum(hours) FILTER (WHERE we OR htext IS NOT NULL), 0)::DOUBLE AS premium_hours
FROM {_ENTRY_CAL} GROUP BY 1, 2"""

STAT_PAY_ON_NON_HOLIDAYS_SQL = f"""SELECT entry_id, employee_id, use_office AS office_id, cal AS calendar_code,
  work_date, hours FROM {_ENTRY_CAL}
WHERE lower(regexp_replace(pay_code, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) = 'stat' AND htext IS NULL"""

# Day by day, where the job takes differences of day numbers.
MISSING_TIMESHEET_DAYS_SQL = f"""WITH days AS (SELECT e.employee_id, g::DATE AS d, rc.code AS cal
  FROM employees e LEFT JOIN offices o ON o.office_id = e.office_id
  LEFT JOIN (SELECT DISTINCT calendar_code AS code FROM holiday_rules) rc ON o.calendar_code = rc.code,
  generate_series(greatest(hired_on, DATE '2003-01-01'), least(coalesce(ended_on, DATE '2030-12-31'), DATE '2030-12-31'),
                  INTERVAL 1 DAY) t(g)),
business AS (SELECT employee_id, d FROM days LEFT JOIN {calendar_sql(ALL_RULES_SQL, years_sql(2002, 2031))} h
    ON h.DT = d AND h.calendar_code IS NOT DISTINCT FROM cal
  WHERE h.DT IS NULL AND dayofweek(d) NOT IN (0, 6)),
worked AS (SELECT DISTINCT employee_id, work_date FROM {_CUR} WHERE work_date IS NOT NULL)
SELECT b.employee_id, {_PPS} AS FirstDayOfPayPeriod, count(*)::INT AS business_days, count(w.work_date)::INT AS reported_days,
  (count(*) - count(w.work_date))::INT AS missing_days
FROM business b LEFT JOIN worked w ON w.employee_id = b.employee_id AND w.work_date = b.d GROUP BY 1, 2"""
