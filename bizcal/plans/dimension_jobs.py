"""Jobs that build, correct, check and attach date dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT
from ..functions import exprs as X
from ..operators import holidays as H
from ..operators import tables as T
from ..operators import windows as W
from ..operators.attributes import ATTRIBUTES
from ..operators.dimension import WINDOW_COLUMNS, attach_calendar, build_date_dimension, conform_dimension, write_dimension
from ..schema import DIMENSION_COLUMNS, DIMENSION_MAX_LENGTHS
from ..sources.spine import range_end, request_spine, spine_for
from ..sources.tables import job_path, write_table
from . import common as C
from .holiday_jobs import ALL_RULES_SQL, DEFAULT_RULES_SQL, calendar_sql, latest_overrides, years_sql


def dimension_frame_for_visits(spark: SparkSession, root: str) -> DataFrame:
    """The 40-column dimension over the whole years of the visit dates."""
    visits = C.load(spark, root, "service_visits")
    return build_date_dimension(spine_for(visits, "visit_ts", whole_years=True), DEFAULT)


def dimension_for_visit_span(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build and store (replacing earlier output) the dimension over the
    visits' whole calendar years."""
    from ..operators.dimension import read_dimension

    target = target or job_path(spark, "tables", "date_dimension", root)
    write_dimension(dimension_frame_for_visits(spark, root), target)
    return read_dimension(spark, target)


def apply_holiday_overrides(dim: DataFrame, overrides: DataFrame) -> DataFrame:
    """Set IsHoliday/HolidayText from the latest default-calendar override of
    each date ('add' sets the trimmed label, 'remove' clears it); every other
    row and column is unchanged."""
    latest = latest_overrides(overrides.filter(F.col("calendar_code").isNull())).select(
        F.col("holiday_date").alias("DT"), "action", "label"
    )
    add = F.col("src_action") == "add"
    out = T.update_from(
        dim,
        latest,
        ["DT"],
        {
            "IsHoliday": add,
            "HolidayText": F.when(add, F.col("src_label")),
        },
    )
    return conform_dimension(out)


def dimension_holiday_update_from_overrides(spark: SparkSession, root: str) -> DataFrame:
    """The visit-span dimension with manual holiday overrides applied."""
    return apply_holiday_overrides(
        dimension_frame_for_visits(spark, root), C.load(spark, root, "holiday_overrides")
    )


def dimension_constraints(dim: DataFrame) -> DataFrame:
    """Key, not-null and text-length violations of a dimension, one row per rule."""
    required = [n for n, _, _ in DIMENSION_COLUMNS if n not in ("HolidayText", "WeekType")]
    checks = {
        "duplicate_DateKey": T.duplicate_count("DateKey"),
        "null_required": T.not_null_count(*required),
    }
    for col, n in DIMENSION_MAX_LENGTHS.items():
        checks[f"too_long_{col}"] = T.too_long_count(col, n)
    return T.check_constraints(dim, checks)


def dimension_constraint_report(spark: SparkSession, root: str) -> DataFrame:
    """Constraint report of the dimension after manual holiday labels."""
    return dimension_constraints(dimension_holiday_update_from_overrides(spark, root))


# Build requests -----------------------------------------------------------------
def spec_reason(rules: DataFrame):
    """Column of the first rule a build request breaks, NULL when valid; needs
    the request joined to ``_known_code`` (the code when it has rules)."""
    return (
        F.when(F.col("start_date").isNull(), "no_start_date")
        .when(F.col("pay_anchor").isNull(), "no_pay_anchor")
        .when(F.col("years").isNull() | ~F.col("years").between(1, 200), "bad_years")
        .when(
            F.col("fiscal_start_month").isNull() | ~F.col("fiscal_start_month").between(1, 12),
            "bad_fiscal_start_month",
        )
        .when(F.col("pay_length").isNull() | (F.col("pay_length") < 1), "bad_pay_length")
        .when(F.col("calendar_code").isNotNull() & F.col("_known_code").isNull(), "unknown_calendar")
    )


def date_spine_per_spec(spark: SparkSession, root: str) -> DataFrame:
    """One row per day of each build request's range, numbered from 1."""
    specs = C.load(spark, root, "calendar_specs").filter(
        F.col("start_date").isNotNull() & F.col("years").between(1, 200)
    )
    return request_spine(specs, "start_date", "years", "spec_id").select("spec_id", "DT", "day_number")


SPEC_COLUMNS = [
    "spec_id", "DT", "DateKey", "FiscalYear", "FiscalMonth", "FiscalQuarter",
    "FirstDayOfPayPeriod", "LastDayOfPayPeriod", "IsHoliday", "HolidayText",
]


class RequestSettings(NamedTuple):
    """A request's own settings, as columns, in place of one ``CalendarConfig``."""

    fiscal_start_month: Column
    pay_length: Column
    pay_anchor: Column
    pay_rule: str = "floor"


def valid_requests(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """The build requests that break no rule; the others are written to a
    quarantine table with the first rule they break."""
    specs = C.load(spark, root, "calendar_specs")
    rules = C.rules_table(spark, root)
    codes = rules.select(F.col("calendar_code").alias("_known_code")).distinct()
    specs = specs.join(H.checked_broadcast(codes), F.col("calendar_code") == F.col("_known_code"), "left")
    specs = specs.withColumn("reason", spec_reason(rules)).drop("_known_code")
    quarantine = quarantine or job_path(spark, "tables", "calendar_specs_quarantine", root)
    write_table(specs.filter(F.col("reason").isNotNull()), quarantine, mode="overwrite")
    return specs.filter(F.col("reason").isNull()).drop("reason")


def request_days(spark: SparkSession, root: str, valid: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Every day of each request with closed-form ``attributes`` by its own
    settings, and the holidays of its own calendar."""
    days = request_spine(
        valid, "start_date", "years", "spec_id", "fiscal_start_month", "pay_length", "pay_anchor", "calendar_code"
    )
    settings = RequestSettings(F.col("fiscal_start_month"), F.col("pay_length"), F.col("pay_anchor"))
    days = days.withColumns({n: ATTRIBUTES[n](F.col("DT"), settings) for n in attributes})
    ends = valid.agg(F.min("start_date"), F.max(range_end(F.col("start_date"), F.col("years")))).first()
    years = (ends[0].year, ends[1].year) if ends[0] is not None else (2000, 2000)
    hol = C.holidays_over(C.all_rules(spark, root), *years)
    return H.mark_holidays(days, F.col("DT"), hol, calendar_col=F.col("calendar_code"))


def store_per_request(spark: SparkSession, days: DataFrame, valid: DataFrame, target: str) -> DataFrame:
    """Store ``days`` partitioned by spec_id, replacing only the partitions of
    the requests built, and return those."""
    (
        days.repartition("spec_id").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("spec_id")
        .parquet(target)
    )
    stored = spark.read.schema(days.schema).parquet(target)
    ids = H.checked_broadcast(valid.select("spec_id"))
    return stored.join(ids, "spec_id", "left_semi").select(*days.columns)


def build_dimension_per_spec(
    spark: SparkSession, root: str, target: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Validate each build request, quarantine invalid ones with their reason,
    and build each valid request's range with its own fiscal start, pay period
    and holiday calendar.  A rebuild replaces only the requests it builds."""
    valid = valid_requests(spark, root, quarantine)
    days = request_days(spark, root, valid, [n for n in SPEC_COLUMNS[2:] if n in ATTRIBUTES]).select(*SPEC_COLUMNS)
    return store_per_request(spark, days, valid, target or job_path(spark, "tables", "spec_dimensions", root))


def full_dimension_per_request(
    spark: SparkSession, root: str, target: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """The 40-column dimension of every valid build request: its range, fiscal
    year, pay periods and holiday calendar, with the window columns over the
    days of that request alone.  Invalid requests go to a quarantine table with
    their reason, and a rebuild replaces only the requests it builds."""
    valid = valid_requests(spark, root, quarantine)
    closed = [n for n, _, _ in DIMENSION_COLUMNS if n in ATTRIBUTES and n != "DT" and n not in WINDOW_COLUMNS]
    days = request_days(spark, root, valid, closed)
    for window in (W.weekday_occurrence, W.week_of_month, W.period_bounds):
        days = window(days, within=["spec_id"])
    days = days.select("spec_id", *[F.col(n).cast(t).alias(n) for n, t, _ in DIMENSION_COLUMNS])
    return store_per_request(spark, days, valid, target or job_path(spark, "tables", "request_dimensions", root))


# Facts ------------------------------------------------------------------------------
def fiscal_quarter_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders, default-calendar holiday orders and revenue per fiscal quarter
    label; orders without a date form the NULL-label row."""
    orders = C.load(spark, root, "orders").select("o_orderdate", "o_totalprice")
    d = X.as_date("o_orderdate")
    lo, hi = C.year_bounds(orders, d)
    hol = C.holidays_over(H.default_rules(spark), lo, hi)
    marked = H.mark_holidays(orders, d, hol)
    return marked.groupBy(X.fiscal_quarter_label(d).alias("FiscalQuarterLabel")).agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("IsHoliday")).alias("holiday_orders"),
        F.sum(F.round(F.col("o_totalprice"), 2).cast("decimal(18,2)")).cast("decimal(18,2)").alias("revenue"),
    )


LINEITEM_ATTRIBUTES = ["DateKey", "IsHoliday", "HolidayText", "FiscalYear", "FiscalQuarterLabel", "PayPeriodLabel"]


def attach_calendar_to_lineitem(spark: SparkSession, root: str) -> DataFrame:
    """Calendar, fiscal, pay-period and holiday attributes of every line item
    by ship date, looked up in a dimension over the ship dates' years."""
    li = C.load(spark, root, "lineitem").select("l_orderkey", "l_linenumber", "l_shipdate")
    dim = build_date_dimension(spine_for(li, "l_shipdate"), DEFAULT, mode="calendar")
    return attach_calendar(li, "l_shipdate", dim, LINEITEM_ATTRIBUTES)


# DuckDB SQL stating what the dimension jobs return, used as test oracles.
# DuckDB's dayofweek counts Sunday as 0.
def dimension_sql(spine: str, holidays: str) -> str:
    """The 40 dimension columns over relation ``spine(d)`` with holidays from
    relation ``holidays(hdt, htext)``."""
    fy = "(year(d) + CASE WHEN month(d) > 3 THEN 1 ELSE 0 END)"
    fq = "((month(d) + 8) % 12 // 3 + 1)"
    ps = "(d - ((((d - DATE '2004-12-26') % 28) + 28) % 28)::INT)"
    ws = "(d - dayofweek(d)::INT)"
    we = "(d + (6 - dayofweek(d))::INT)"
    return f"""SELECT (year(d) * 10000 + month(d) * 100 + day(d))::INT AS DateKey, d AS DT, day(d)::TINYINT AS Day,
  CASE WHEN day(d) IN (1, 21, 31) THEN 'st' WHEN day(d) IN (2, 22) THEN 'nd' WHEN day(d) IN (3, 23) THEN 'rd' ELSE 'th' END AS DaySuffix,
  (dayofweek(d) + 1)::TINYINT AS Weekday, dayname(d) AS WeekDayName, dayofweek(d) IN (0, 6) AS IsWeekend,
  h.htext IS NOT NULL AS IsHoliday, h.htext AS HolidayText, ((day(d) - 1) // 7 + 1)::TINYINT AS DOWInMonth,
  dayofyear(d)::SMALLINT AS DayOfYear,
  ((day(d) + dayofweek(date_trunc('month', d)) - 1) // 7 + 1)::TINYINT AS WeekOfMonth,
  ((dayofyear(d) + dayofweek(date_trunc('year', d)) - 1) // 7 + 1)::TINYINT AS WeekOfYear,
  weekofyear(d)::TINYINT AS ISOWeekOfYear, month(d)::TINYINT AS Month, monthname(d) AS MonthName,
  quarter(d)::TINYINT AS Quarter, ['First', 'Second', 'Third', 'Fourth'][quarter(d)] AS QuarterName,
  year(d)::INT AS Year, strftime(d, '%m%Y') AS MMYYYY, strftime(d, '%b%Y') AS MonthYear,
  date_trunc('month', d)::DATE AS FirstDayOfMonth, last_day(d)::DATE AS LastDayOfMonth,
  date_trunc('quarter', d)::DATE AS FirstDayOfQuarter,
  last_day(date_trunc('quarter', d) + INTERVAL 2 MONTH)::DATE AS LastDayOfQuarter,
  date_trunc('year', d)::DATE AS FirstDayOfYear, make_date(year(d), 12, 31) AS LastDayOfYear,
  (last_day(d) + 1)::DATE AS FirstDayOfNextMonth, make_date(year(d) + 1, 1, 1) AS FirstDayOfNextYear,
  {fy}::INT AS FiscalYear, ((month(d) + 8) % 12 + 1)::TINYINT AS FiscalMonth, {fq}::TINYINT AS FiscalQuarter,
  printf('FY%04d-%02d QTR%d', {fy} - 1, {fy} % 100, {fq}) AS FiscalQuarterLabel,
  printf('%s %2d - %s %2d %d', strftime({ps}, '%b'), day({ps}), strftime({ps} + 27, '%b'), day({ps} + 27),
         year({ps} + 27)) AS PayPeriodLabel,
  printf('%s %s%-2d - %s %s%-2d', strftime({ws}, '%b'), CASE WHEN day({ws}) < 10 THEN ' ' ELSE '' END, day({ws}),
         strftime({we}, '%b'), CASE WHEN day({we}) < 10 THEN ' ' ELSE '' END, day({we})) AS WeekName,
  NULL::VARCHAR AS WeekType, {ps} + 27 AS LastDayOfPayPeriod, {ps} AS FirstDayOfPayPeriod,
  {ws} AS FirstDayOfWeek, {we} AS LastDayOfWeek
FROM {spine} s LEFT JOIN {holidays} h ON h.hdt = s.d"""


_VISIT_SPINE = """(SELECT g::DATE AS d FROM (SELECT min(year(visit_ts)) AS lo, max(year(visit_ts)) AS hi
  FROM service_visits) b, generate_series(make_date(b.lo, 1, 1), make_date(b.hi, 12, 31), INTERVAL 1 DAY) t(g))"""
_VISIT_SPINE_YEARS = years_sql(
    "(SELECT min(year(visit_ts)) - 1 FROM service_visits)", "(SELECT max(year(visit_ts)) + 1 FROM service_visits)"
)
_VISIT_SPAN_HOL = f"(SELECT DT AS hdt, HolidayText AS htext FROM {calendar_sql(DEFAULT_RULES_SQL, _VISIT_SPINE_YEARS)})"

DIMENSION_FOR_VISIT_SPAN_SQL = dimension_sql(_VISIT_SPINE, _VISIT_SPAN_HOL)

_DEFAULT_OVERRIDES = """(SELECT holiday_date, action, label FROM (
  SELECT holiday_date, lower(regexp_replace(action, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) AS action,
         regexp_replace(label, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g') AS label, entered_ts, override_id
  FROM (SELECT DISTINCT * FROM holiday_overrides) WHERE holiday_date IS NOT NULL AND calendar_code IS NULL)
  WHERE action IN ('add', 'remove')
  QUALIFY row_number() OVER (PARTITION BY holiday_date ORDER BY entered_ts DESC, override_id DESC) = 1)"""

DIMENSION_HOLIDAY_UPDATE_FROM_OVERRIDES_SQL = f"""SELECT dim.* REPLACE (
    CASE WHEN o.action IS NULL THEN dim.IsHoliday ELSE o.action = 'add' END AS IsHoliday,
    CASE WHEN o.action IS NULL THEN dim.HolidayText WHEN o.action = 'add' THEN o.label END AS HolidayText)
FROM ({DIMENSION_FOR_VISIT_SPAN_SQL}) dim LEFT JOIN {_DEFAULT_OVERRIDES} o ON o.holiday_date = dim.DT"""

_LIMITS = [("DaySuffix", 2), ("WeekDayName", 10), ("MonthName", 10), ("QuarterName", 6), ("MMYYYY", 6),
           ("MonthYear", 7), ("HolidayText", 64), ("FiscalQuarterLabel", 20), ("PayPeriodLabel", 20),
           ("WeekName", 20)]
_REQUIRED = [n for n, _, _ in DIMENSION_COLUMNS if n not in ("HolidayText", "WeekType")]

DIMENSION_CONSTRAINT_REPORT_SQL = f"""WITH t AS ({DIMENSION_HOLIDAY_UPDATE_FROM_OVERRIDES_SQL})
SELECT 'duplicate_DateKey' AS rule_name, (count(*) - count(DISTINCT DateKey))::BIGINT AS violations,
  count(*)::BIGINT AS checked_rows FROM t
UNION ALL SELECT 'null_required', count(*) FILTER (WHERE {" OR ".join(f"{c} IS NULL" for c in _REQUIRED)}), count(*) FROM t
""" + "".join(
    f"UNION ALL SELECT 'too_long_{c}', count(*) FILTER (WHERE length({c}) > {n}), count(*) FROM t\n" for c, n in _LIMITS
)

DATE_SPINE_PER_SPEC_SQL = """SELECT spec_id, g::DATE AS DT, (g::DATE - start_date + 1)::INT AS day_number
FROM calendar_specs, generate_series(start_date, (start_date + to_months(12 * years))::DATE - 1, INTERVAL 1 DAY) t(g)
WHERE start_date IS NOT NULL AND years BETWEEN 1 AND 200"""

BUILD_DIMENSION_PER_SPEC_SQL = f"""WITH v AS (SELECT * FROM calendar_specs
  WHERE start_date IS NOT NULL AND pay_anchor IS NOT NULL AND years BETWEEN 1 AND 200
    AND fiscal_start_month BETWEEN 1 AND 12 AND pay_length >= 1
    AND (calendar_code IS NULL OR calendar_code IN (SELECT calendar_code FROM holiday_rules))),
days AS (SELECT v.*, g::DATE AS d FROM v,
  generate_series(start_date, (start_date + to_months(12 * years))::DATE - 1, INTERVAL 1 DAY) t(g)),
hol AS {calendar_sql(ALL_RULES_SQL, years_sql("(SELECT min(year(start_date)) - 1 FROM v)",
                                               "(SELECT max(year(start_date) + years) + 1 FROM v)"))}
SELECT spec_id, d AS DT, (year(d) * 10000 + month(d) * 100 + day(d))::INT AS DateKey,
  (year(d) + CASE WHEN fiscal_start_month > 1 AND month(d) >= fiscal_start_month THEN 1 ELSE 0 END)::INT AS FiscalYear,
  (((month(d) - fiscal_start_month) % 12 + 12) % 12 + 1)::TINYINT AS FiscalMonth,
  ((((month(d) - fiscal_start_month) % 12 + 12) % 12) // 3 + 1)::TINYINT AS FiscalQuarter,
  (d - ((((d - pay_anchor) % pay_length) + pay_length) % pay_length)::INT) AS FirstDayOfPayPeriod,
  (d - ((((d - pay_anchor) % pay_length) + pay_length) % pay_length)::INT + pay_length - 1) AS LastDayOfPayPeriod,
  h.DT IS NOT NULL AS IsHoliday, h.HolidayText
FROM days LEFT JOIN hol h ON h.DT = days.d AND h.calendar_code IS NOT DISTINCT FROM days.calendar_code"""

_REQUEST_DAYS = """(SELECT v.*, g::DATE AS d FROM calendar_specs v,
  generate_series(start_date, (start_date + to_months(12 * years))::DATE - 1, INTERVAL 1 DAY) t(g)
  WHERE start_date IS NOT NULL AND pay_anchor IS NOT NULL AND years BETWEEN 1 AND 200
    AND fiscal_start_month BETWEEN 1 AND 12 AND pay_length >= 1
    AND (calendar_code IS NULL OR calendar_code IN (SELECT calendar_code FROM holiday_rules)))"""

# Columns that depend on a date alone come from the default dimension; all others
# are replaced by those of the request.
FULL_DIMENSION_PER_REQUEST_SQL = f"""WITH days AS (SELECT *,
    (year(d) + CASE WHEN fiscal_start_month > 1 AND month(d) >= fiscal_start_month THEN 1 ELSE 0 END)::INT AS fy,
    ((month(d) - fiscal_start_month + 12) % 12)::INT AS fm,
    (d - ((((d - pay_anchor) % pay_length) + pay_length) % pay_length)::INT) AS ps FROM {_REQUEST_DAYS}),
hol AS {calendar_sql(ALL_RULES_SQL, years_sql(f"(SELECT min(year(d)) - 1 FROM {_REQUEST_DAYS})",
                                               f"(SELECT max(year(d)) + 1 FROM {_REQUEST_DAYS})"))},
dim AS ({dimension_sql("(SELECT DISTINCT d FROM days)", "(SELECT NULL::DATE AS hdt, NULL::VARCHAR AS htext)")})
SELECT spec_id, dim.* REPLACE (h.DT IS NOT NULL AS IsHoliday, h.HolidayText AS HolidayText,
  (row_number() OVER (PARTITION BY spec_id, year(d), month(d), dayofweek(d) ORDER BY d))::TINYINT AS DOWInMonth,
  (dense_rank() OVER (PARTITION BY spec_id, year(d), month(d) ORDER BY d - dayofweek(d)::INT))::TINYINT AS WeekOfMonth,
  max(d) OVER (PARTITION BY spec_id, year(d), month(d)) AS LastDayOfMonth,
  min(d) OVER (PARTITION BY spec_id, year(d), quarter(d)) AS FirstDayOfQuarter,
  max(d) OVER (PARTITION BY spec_id, year(d), quarter(d)) AS LastDayOfQuarter,
  max(d) OVER (PARTITION BY spec_id, year(d)) AS LastDayOfYear,
  fy AS FiscalYear, (fm + 1)::TINYINT AS FiscalMonth, (fm // 3 + 1)::TINYINT AS FiscalQuarter,
  printf('FY%04d-%02d QTR%d', fy - 1, fy % 100, fm // 3 + 1) AS FiscalQuarterLabel,
  ps AS FirstDayOfPayPeriod, (ps + pay_length - 1)::DATE AS LastDayOfPayPeriod,
  printf('%s %2d - %s %2d %d', strftime(ps, '%b'), day(ps), strftime((ps + pay_length - 1)::DATE, '%b'),
         day((ps + pay_length - 1)::DATE), year((ps + pay_length - 1)::DATE)) AS PayPeriodLabel)
FROM days JOIN dim ON dim.DT = days.d
LEFT JOIN hol h ON h.DT = days.d AND h.calendar_code IS NOT DISTINCT FROM days.calendar_code"""

_ORDER_YEARS = years_sql("(SELECT min(year(o_orderdate)) - 1 FROM orders)", "(SELECT max(year(o_orderdate)) + 1 FROM orders)")

FISCAL_QUARTER_ORDER_SUMMARY_SQL = f"""SELECT CASE WHEN d IS NOT NULL THEN printf('FY%04d-%02d QTR%d',
    year(d) + CASE WHEN month(d) > 3 THEN 1 ELSE 0 END - 1, (year(d) + CASE WHEN month(d) > 3 THEN 1 ELSE 0 END) % 100,
    (month(d) + 8) % 12 // 3 + 1) END AS FiscalQuarterLabel,
  count(*) AS orders, count(*) FILTER (WHERE h.DT IS NOT NULL) AS holiday_orders,
  sum(round(o_totalprice, 2)::DECIMAL(18,2))::DECIMAL(18,2) AS revenue
FROM (SELECT *, o_orderdate::DATE AS d FROM orders) o
LEFT JOIN {calendar_sql(DEFAULT_RULES_SQL, _ORDER_YEARS)} h ON h.DT = o.d GROUP BY 1"""

_SHIP_SPINE = """(SELECT g::DATE AS d FROM (SELECT min(year(l_shipdate)) AS lo, max(year(l_shipdate)) AS hi
  FROM lineitem) b, generate_series(make_date(b.lo, 1, 1), make_date(b.hi, 12, 31), INTERVAL 1 DAY) t(g))"""
_SHIP_YEARS = years_sql("(SELECT min(year(l_shipdate)) - 1 FROM lineitem)", "(SELECT max(year(l_shipdate)) + 1 FROM lineitem)")

ATTACH_CALENDAR_TO_LINEITEM_SQL = f"""WITH dim AS ({dimension_sql(_SHIP_SPINE,
    f"(SELECT DT AS hdt, HolidayText AS htext FROM {calendar_sql(DEFAULT_RULES_SQL, _SHIP_YEARS)})")})
SELECT l_orderkey, l_linenumber, l_shipdate, dim.DateKey, dim.IsHoliday, dim.HolidayText, dim.FiscalYear,
  dim.FiscalQuarterLabel, dim.PayPeriodLabel
FROM lineitem l LEFT JOIN dim ON dim.DT = l.l_shipdate::DATE"""
