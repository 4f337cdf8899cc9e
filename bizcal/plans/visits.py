"""Jobs over the client-visit feed (``service_visits``).

Per-row calendar columns are projections of the visit date; holiday and
business-day columns come from broadcast joins against small generated
tables; aggregates de-duplicate re-sent rows by ``visit_id`` first, then group
with map-side partial aggregation.  No job shuffles the visits by office, so
a busy office never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT
from ..functions import exprs as X
from ..operators import attributes as A
from ..operators import business_days as B
from ..operators import holidays as H
from ..operators import tables as T
from ..operators import windows as W
from ..operators.dimension import attach_calendar, build_date_dimension
from ..sources.spine import spine_for
from . import common as C
from .holiday_jobs import ALL_RULES_SQL, DEFAULT_RULES_SQL, calendar_sql, years_sql

KEY_TS = ["visit_id", "visit_ts"]


def _visits(spark: SparkSession, root: str) -> DataFrame:
    return C.load(spark, root, "service_visits")


def _project(spark: SparkSession, root: str, *attrs: str) -> DataFrame:
    v = _visits(spark, root).select(*KEY_TS)
    return A.calendar_attributes(v, "visit_ts", attrs)


# Per-row calendar columns ---------------------------------------------------
def visit_date_keys(spark: SparkSession, root: str) -> DataFrame:
    """Integer key yyyymmdd of each visit's date, the dimension's join key."""
    return _project(spark, root, "DateKey")


def visit_date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Day, month, quarter, year and day of year of each visit's date."""
    return _project(spark, root, "Day", "Month", "Quarter", "Year", "DayOfYear")


def visit_date_names(spark: SparkSession, root: str) -> DataFrame:
    """English weekday, month and quarter names of each visit's date."""
    return _project(spark, root, "WeekDayName", "MonthName", "QuarterName")


def visit_day_suffix(spark: SparkSession, root: str) -> DataFrame:
    """English ordinal suffix of the day of month."""
    return _project(spark, root, "DaySuffix")


def visit_weekday_flags(spark: SparkSession, root: str) -> DataFrame:
    """Weekday number (Sunday 1) and weekend flag."""
    return _project(spark, root, "Weekday", "IsWeekend")


def visit_week_of_year(spark: SparkSession, root: str) -> DataFrame:
    """Sunday-start week of year; week 1 holds 1 January."""
    return _project(spark, root, "WeekOfYear")


def visit_iso_week(spark: SparkSession, root: str) -> DataFrame:
    """ISO 8601 week number."""
    return _project(spark, root, "ISOWeekOfYear")


def visit_date_labels(spark: SparkSession, root: str) -> DataFrame:
    """Four fixed-format text labels of the visit date."""
    return _project(spark, root, "Style112", "Style101", "MMYYYY", "MonthYear")


def visit_period_starts(spark: SparkSession, root: str) -> DataFrame:
    """First day of the month, next month, year and next year."""
    return _project(
        spark, root, "FirstDayOfMonth", "FirstDayOfNextMonth", "FirstDayOfYear", "FirstDayOfNextYear"
    )


def visit_week_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Sunday that starts and Saturday that ends the visit's week."""
    return _project(spark, root, "FirstDayOfWeek", "LastDayOfWeek")


def visit_week_label(spark: SparkSession, root: str) -> DataFrame:
    """The week's text label, padded as the original dimension pads it."""
    return _project(spark, root, "WeekName")


VISIT_ATTRIBUTE_CHOICE = ["DateKey", "Weekday", "IsWeekend", "WeekOfYear", "FiscalYear", "FiscalQuarter"]


def visit_calendar_attributes(spark: SparkSession, root: str) -> DataFrame:
    """A chosen set of attributes, prefixed ``visit_``, added in one pass."""
    return A.calendar_attributes(
        _visits(spark, root), "visit_ts", VISIT_ATTRIBUTE_CHOICE, prefix="visit_"
    )


# Attributes over the dates present ----------------------------------------
def _dates(spark: SparkSession, root: str) -> DataFrame:
    return W.distinct_dates(_visits(spark, root), "visit_ts")


def visit_weekday_occurrence(spark: SparkSession, root: str) -> DataFrame:
    """Occurrence of the weekday within the month, among visit dates present."""
    return W.weekday_occurrence(_dates(spark, root)).select("DT", "DOWInMonth")


def visit_week_of_month(spark: SparkSession, root: str) -> DataFrame:
    """Dense rank of the Sunday-start week within the month, among weeks present."""
    return W.week_of_month(_dates(spark, root)).select("DT", "WeekOfMonth")


def visit_weekday_occurrence_from_end(spark: SparkSession, root: str) -> DataFrame:
    """Occurrence of the weekday counted from the month's end, among dates present."""
    return W.weekday_occurrence_from_end(_dates(spark, root)).select("DT", "LastDOWInMonth")


def visit_period_bounds_observed(spark: SparkSession, root: str) -> DataFrame:
    """First and last dates present in each date's month, quarter and year."""
    return W.period_bounds(_dates(spark, root)).select(
        "DT", "LastDayOfMonth", "FirstDayOfQuarter", "LastDayOfQuarter", "LastDayOfYear"
    )


# Spines and grids ------------------------------------------------------------
def visit_year_spine(spark: SparkSession, root: str) -> DataFrame:
    """Every day of the whole calendar years the visits cover."""
    return spine_for(_visits(spark, root), "visit_ts", whole_years=True)


def office_day_visit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visits per office and day of the visit years, zero-filled.

    The grid is generated per office with ``explode(sequence)`` over the
    spine's bounds; counts are merged into it by a union and one aggregate,
    so there is no join between grid and counts.
    """
    visits = _visits(spark, root)
    offices = C.load(spark, root, "offices").select("office_id")
    bounds = spine_for(visits, "visit_ts").agg(F.min("DT").alias("lo"), F.max("DT").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "office_id BIGINT, DT DATE, visits BIGINT")
    grid = T.cross_spine(offices, bounds["lo"], bounds["hi"]).select(
        "office_id", "DT", F.lit(0).cast("bigint").alias("visits")
    )
    counts = (
        C.distinct_visits(visits, "office_id", "visit_ts")
        .join(H.checked_broadcast(offices), "office_id", "left_semi")
        .groupBy("office_id", X.as_date("visit_ts").alias("DT"))
        .agg(F.count("*").alias("visits"))
    )
    return grid.unionByName(counts).groupBy("office_id", "DT").agg(F.sum("visits").alias("visits"))


# Holidays --------------------------------------------------------------------
def _default_holidays_for(spark: SparkSession, df: DataFrame, *date_cols) -> DataFrame:
    lo, hi = C.year_bounds(df, *date_cols)
    return C.holidays_over(H.default_rules(spark), lo, hi)


def _all_holidays_for(spark: SparkSession, root: str, df: DataFrame, *date_cols) -> DataFrame:
    lo, hi = C.year_bounds(df, *date_cols)
    return C.holidays_over(C.all_rules(spark, root), lo, hi)


def mark_visit_holidays(spark: SparkSession, root: str) -> DataFrame:
    """Default-calendar holiday flag and label of every visit row."""
    v = _visits(spark, root).select(*KEY_TS)
    d = C.visit_date()
    hol = _default_holidays_for(spark, v, d)
    return H.mark_holidays(v, d, hol).select(*KEY_TS, "IsHoliday", "HolidayText")


def with_office_holidays(spark: SparkSession, root: str, df: DataFrame, d, hol: DataFrame | None = None) -> DataFrame:
    """Add calendar_code (the office's, NULL for default), IsHoliday, HolidayText."""
    if hol is None:
        hol = _all_holidays_for(spark, root, df, d)
    out = C.with_office_calendar(df, C.office_calendar_map(spark, root))
    return H.mark_holidays(out, d, hol, calendar_col=F.col("calendar_code"))


def mark_visit_holidays_by_office_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Holiday flag and label of each visit in its own office's calendar."""
    v = _visits(spark, root).select("visit_id", "office_id", "visit_ts")
    return with_office_holidays(spark, root, v, C.visit_date()).select(
        "visit_id", "office_id", "visit_ts", "calendar_code", "IsHoliday", "HolidayText"
    )


def classify_visit_days(spark: SparkSession, root: str) -> DataFrame:
    """First matching day type: default-calendar holiday, weekend, weekday."""
    v = _visits(spark, root).select(*KEY_TS)
    d = C.visit_date()
    marked = H.mark_holidays(v, d, _default_holidays_for(spark, v, d))
    rules = [
        ("holiday", F.col("IsHoliday")),
        ("weekend", X.is_weekend(d)),
        ("weekday", F.lit(True)),
    ]
    out = T.label_first_match(marked, rules, "day_type", "is_closed", flag_labels=("holiday", "weekend"))
    return out.select(
        *KEY_TS,
        F.when(d.isNotNull(), F.col("day_type")).alias("day_type"),
        F.when(d.isNotNull(), F.col("is_closed")).alias("is_closed"),
    )


ATTACH_TO_VISITS = [
    "DateKey", "WeekDayName", "IsWeekend", "IsHoliday", "HolidayText", "FiscalYear",
    "FiscalQuarter", "FiscalQuarterLabel", "FirstDayOfWeek", "FirstDayOfPayPeriod",
]


def attach_calendar_to_visits(spark: SparkSession, root: str) -> DataFrame:
    """Every visit row with date-dimension attributes of its visit date.

    The dimension is built over the whole years the visits span (a few
    thousand rows) and broadcast; the visits are only scanned and probed."""
    visits = _visits(spark, root)
    dim = build_date_dimension(spine_for(visits, "visit_ts"), DEFAULT, mode="calendar")
    return attach_calendar(visits, "visit_ts", dim, ATTACH_TO_VISITS).select(
        *C.VISIT_COLUMNS, *ATTACH_TO_VISITS
    )


# De-duplication --------------------------------------------------------------
def dedupe_visits_frame(visits: DataFrame) -> DataFrame:
    return visits.dropDuplicates(["visit_id"]).select(*C.VISIT_COLUMNS)


def dedupe_visits(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Drop re-sent copies, keeping one row per visit_id, and store the result
    (replacing earlier output) under the session's shared folder."""
    from ..sources.tables import job_path, write_table

    target = target or job_path(spark, "tables", "visits_deduplicated", root)
    write_table(dedupe_visits_frame(_visits(spark, root)), target, mode="overwrite")
    return spark.read.schema(_visits(spark, root).schema).parquet(target)


def busiest_office_days_top_n(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` busiest (office, day) pairs by distinct visits, numbered in a
    total order (visits desc, date, office)."""
    counts = (
        C.distinct_visits(_visits(spark, root), "office_id", "visit_ts")
        .groupBy("office_id", X.as_date("visit_ts").alias("DT"))
        .agg(F.count("*").alias("visits"))
    )
    top = T.first_n_numbered(
        counts, [F.col("visits").desc(), F.col("DT").asc(), F.col("office_id").asc()], n, "rank"
    )
    return top.select("rank", "office_id", "DT", "visits")


# Aggregates --------------------------------------------------------------------
def visits_by_fiscal_quarter_office(spark: SparkSession, root: str) -> DataFrame:
    """Visits, holiday and weekend visits, distinct clients and mean wait per
    office and fiscal quarter, holidays in the office's own calendar."""
    v = C.distinct_visits(
        _visits(spark, root), "office_id", "client_id", "visit_ts", "wait_minutes"
    )
    d = C.visit_date()
    marked = with_office_holidays(spark, root, v, d, _all_holidays_for(spark, root, _visits(spark, root), d))
    return (
        marked.groupBy("office_id", X.fiscal_quarter_label(d).alias("FiscalQuarterLabel"))
        .agg(
            F.count("*").alias("visits"),
            F.count_if(F.col("IsHoliday")).alias("holiday_visits"),
            F.count_if(X.is_weekend(d)).alias("weekend_visits"),
            F.count_distinct("client_id").alias("distinct_clients"),
            F.avg("wait_minutes").cast("double").alias("avg_wait_minutes"),
        )
    )


def _default_marked_distinct(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    raw = _visits(spark, root)
    d = C.visit_date()
    v = C.distinct_visits(raw, "visit_ts", *cols)
    return H.mark_holidays(v, d, _default_holidays_for(spark, raw, d))


def visits_by_fiscal_month(spark: SparkSession, root: str) -> DataFrame:
    """Visits, no-shows and business-day visits per fiscal month."""
    d = C.visit_date()
    marked = _default_marked_distinct(spark, root, "outcome")
    business = ~X.is_weekend(d) & ~F.col("IsHoliday")
    return (
        marked.groupBy(X.fiscal_year(d).alias("FiscalYear"), X.fiscal_month(d).alias("FiscalMonth"))
        .agg(
            F.count("*").alias("visits"),
            F.count_if(F.col("outcome") == "no_show").alias("no_show_visits"),
            F.count_if(business).alias("business_day_visits"),
        )
    )


def weekly_visit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Visits and offices per Sunday-to-Saturday week, with its label and the
    number of default-calendar holidays among its seven days."""
    raw = _visits(spark, root)
    d = C.visit_date()
    weeks = (
        C.distinct_visits(raw, "office_id", "visit_ts")
        .groupBy(X.first_day_of_week(d).alias("FirstDayOfWeek"))
        .agg(F.count("*").alias("visits"), F.count_distinct("office_id").alias("offices"))
    )
    hol = _default_holidays_for(spark, raw, d)
    per_week = hol.groupBy(X.first_day_of_week(F.col("DT")).alias("_w")).agg(
        F.count("*").cast("int").alias("holiday_days")
    )
    out = weeks.join(F.broadcast(per_week), F.col("FirstDayOfWeek") == F.col("_w"), "left")
    return out.select(
        "FirstDayOfWeek",
        X.week_label(F.col("FirstDayOfWeek")).alias("WeekName"),
        "visits",
        "offices",
        F.coalesce(F.col("holiday_days"), F.lit(0)).alias("holiday_days"),
    )


def late_visits_after_quarter_close(spark: SparkSession, root: str) -> DataFrame:
    """Per fiscal quarter, visits loaded only after the quarter ended."""
    v = C.distinct_visits(_visits(spark, root), "visit_ts", "loaded_ts")
    d = C.visit_date()
    qend = X.fiscal_quarter_end(d)
    late_by = F.datediff(X.as_date("loaded_ts"), qend)
    return (
        v.groupBy(X.fiscal_quarter_label(d).alias("FiscalQuarterLabel"), qend.alias("quarter_end"))
        .agg(
            F.count("*").alias("visits"),
            F.count_if(late_by > 0).alias("late_visits"),
            F.max(F.when(late_by > 0, late_by)).cast("int").alias("max_days_late"),
        )
    )


def fiscal_month_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Visits per fiscal month against the same month a fiscal year earlier."""
    d = C.visit_date()
    months = (
        C.distinct_visits(_visits(spark, root), "visit_ts")
        .groupBy(X.fiscal_year(d).alias("FiscalYear"), X.fiscal_month(d).alias("FiscalMonth"))
        .agg(F.count("*").alias("visits"))
    )
    prior = months.select(
        (F.col("FiscalYear") + 1).alias("_fy"), F.col("FiscalMonth").alias("_fm"), F.col("visits").alias("_pv")
    )
    out = months.join(
        prior, (F.col("FiscalYear") == F.col("_fy")) & (F.col("FiscalMonth") == F.col("_fm")), "left"
    )
    pv = F.coalesce(F.col("_pv"), F.lit(0)).cast("bigint")
    return out.select(
        "FiscalYear",
        "FiscalMonth",
        "visits",
        pv.alias("prior_visits"),
        F.when(pv > 0, F.col("visits") / pv - 1).cast("double").alias("change_ratio"),
    )


def _default_calendar_frame(spark: SparkSession):
    return spark.range(1).select(F.lit(None).cast("string").alias("calendar_code"))


def month_end_business_day_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits on each month's last business day against the month's average
    per business day (default calendar)."""
    raw = _visits(spark, root)
    d = C.visit_date()
    bd = B.calendar_for_years(H.default_rules(spark), _default_calendar_frame(spark), C.years_present(raw, d), 0)
    months = bd.groupBy(F.year("DT").alias("year"), F.month("DT").alias("month")).agg(
        F.max(F.when(F.col("is_business_day"), F.col("DT"))).alias("last_business_day"),
        F.count_if("is_business_day").cast("int").alias("business_days"),
    )
    daily = (
        C.distinct_visits(raw, "visit_ts").groupBy(d.alias("DT")).agg(F.count("*").alias("n"))
    )
    daily = daily.join(F.broadcast(bd.select("DT", "is_business_day")), "DT", "left")
    per_month = daily.groupBy(F.year("DT").alias("year"), F.month("DT").alias("month")).agg(
        F.sum(F.when(F.col("is_business_day"), F.col("n")).otherwise(0)).alias("_bdv"),
        F.max("DT").alias("_any"),
    )
    last = daily.select(F.col("DT").alias("_ld"), F.col("n").alias("_ln"))
    out = per_month.join(F.broadcast(months), ["year", "month"], "left").join(
        last, F.col("last_business_day") == F.col("_ld"), "left"
    )
    return out.select(
        "year",
        "month",
        "last_business_day",
        "business_days",
        F.coalesce(F.col("_ln"), F.lit(0)).cast("bigint").alias("last_day_visits"),
        (F.col("_bdv") / F.col("business_days")).cast("double").alias("avg_business_day_visits"),
    )


def holiday_visit_share_by_office(spark: SparkSession, root: str) -> DataFrame:
    """Share of each office's visits on its own calendar's holidays, and the
    count on default-calendar holidays."""
    raw = _visits(spark, root)
    d = C.visit_date()
    hol = _all_holidays_for(spark, root, raw, d)
    v = C.distinct_visits(raw, "office_id", "visit_ts")
    own = with_office_holidays(spark, root, v, d, hol)
    both = H.mark_holidays(
        own.withColumnRenamed("IsHoliday", "_own").drop("HolidayText"),
        d,
        hol.filter(F.col("calendar_code").isNull()),
    )
    return (
        both.groupBy("office_id")
        .agg(
            F.first("calendar_code", ignorenulls=True).alias("calendar_code"),
            F.count("*").alias("visits"),
            F.count_if("_own").alias("own_holiday_visits"),
            F.count_if("IsHoliday").alias("default_holiday_visits"),
        )
        .withColumn("own_share", (F.col("own_holiday_visits") / F.col("visits")).cast("double"))
    )


# Business days -----------------------------------------------------------------
def _office_business_days(spark: SparkSession, root: str, raw: DataFrame, *date_cols, tail: int = 1):
    rules = C.all_rules(spark, root)
    cals = rules.select("calendar_code").distinct()
    return B.calendar_for_years(rules, cals, C.years_present(raw, *date_cols), tail)


def visit_load_lag_business_days(spark: SparkSession, root: str) -> DataFrame:
    """Calendar and business days from each visit to the load of its record,
    in the office's calendar (negative when loaded before the visit)."""
    raw = _visits(spark, root)
    v_col, l_col = C.visit_date(), X.as_date("loaded_ts")
    bd = _office_business_days(spark, root, raw, v_col, l_col, tail=0)
    v = C.distinct_visits(raw, "office_id", "visit_ts", "loaded_ts")
    v = C.with_office_calendar(v, C.office_calendar_map(spark, root))
    v = v.withColumns({"visit_date": v_col, "loaded_date": l_col})
    cal = F.col("calendar_code")
    v = B.lookup_index(v, bd, F.col("visit_date"), cal, "v_")
    v = B.lookup_index(v, bd, F.col("loaded_date"), cal, "l_")
    return v.select(
        "visit_id",
        "office_id",
        "visit_date",
        "loaded_date",
        F.datediff("loaded_date", "visit_date").alias("lag_days"),
        (F.col("l_bd_index") - F.col("v_bd_index")).cast("int").alias("lag_business_days"),
    )


def next_business_day_for_visits(spark: SparkSession, root: str) -> DataFrame:
    """For each visit date: whether it is a business day, the same-or-next and
    the strictly-next business day (default calendar)."""
    raw = _visits(spark, root)
    d = C.visit_date()
    bd = B.calendar_for_years(H.default_rules(spark), _default_calendar_frame(spark), C.years_present(raw, d), 1)
    dates = W.distinct_dates(raw, "visit_ts")
    x = B.lookup_index(dates, bd, F.col("DT"), None, "d_")
    x = B.lookup_date_by_index(x, bd, F.col("d_bd_index") + 1, None, "next_business_day")
    return x.select(
        "DT",
        F.col("d_is_business_day").alias("is_business_day"),
        F.when(F.col("d_is_business_day"), F.col("DT")).otherwise(F.col("next_business_day")).alias("same_or_next"),
        "next_business_day",
    )


def business_day_due_dates(spark: SparkSession, root: str, days: int = 10) -> DataFrame:
    """Due date ``days`` business days after each transferred visit, in the
    office's calendar."""
    raw = _visits(spark, root)
    d = C.visit_date()
    bd = _office_business_days(spark, root, raw, d, tail=1)
    v = C.distinct_visits(raw.filter(F.col("outcome") == "transferred"), "office_id", "visit_ts")
    v = C.with_office_calendar(v, C.office_calendar_map(spark, root)).withColumn("visit_date", d)
    cal = F.col("calendar_code")
    v = B.lookup_index(v, bd, F.col("visit_date"), cal, "v_")
    v = B.lookup_date_by_index(v, bd, F.col("v_bd_index") + days, cal, "due_date")
    return v.select(
        "visit_id",
        "office_id",
        "visit_date",
        "due_date",
        F.datediff("due_date", "visit_date").alias("calendar_days_to_due"),
    )


# Quality -----------------------------------------------------------------------
def visit_constraint_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the feed's key, not-null and length rules, one row per rule."""
    v = _visits(spark, root)
    offices = C.load(spark, root, "offices").select(F.col("office_id").alias("_known"))
    v = v.join(H.checked_broadcast(offices), F.col("office_id") == F.col("_known"), "left")
    checks = {
        "duplicate_visit_id": T.duplicate_count("visit_id"),
        "null_visit_ts": F.count_if(F.col("visit_ts").isNull()),
        "null_client_id": F.count_if(F.col("client_id").isNull()),
        "null_channel": F.count_if(F.col("channel").isNull()),
        "null_wait_minutes": F.count_if(F.col("wait_minutes").isNull()),
        "notes_too_long": F.count_if(F.length("notes") > 4000),
        "unknown_office": F.count_if(F.col("_known").isNull()),
        "loaded_before_visit": F.count_if(F.col("loaded_ts") < F.col("visit_ts")),
    }
    return T.check_constraints(v, checks)


LOAD_ATTRIBUTES = ["DateKey", "IsWeekend", "FiscalYear", "FiscalQuarterLabel", "FirstDayOfPayPeriod"]


def load_enriched_visits(
    spark: SparkSession, root: str, target: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Load the visit feed: fail if any file departs from the declared schema,
    quarantine invalid rows with their first failing reason, drop re-sent copies, add calendar and
    office-holiday columns, and write the clean table (replacing earlier
    output, so a rerun after a stop yields the same table)."""
    from ..sources.tables import job_path, require_declared_schema, write_table

    require_declared_schema(spark, root, "service_visits")
    target = target or job_path(spark, "tables", "visits_clean", root)
    quarantine = quarantine or job_path(spark, "tables", "visits_quarantine", root)
    raw = _visits(spark, root)
    offices = C.load(spark, root, "offices").select(F.col("office_id").alias("_known"))
    v = raw.join(H.checked_broadcast(offices), F.col("office_id") == F.col("_known"), "left")
    reason = (
        F.when(F.col("visit_ts").isNull(), "no_visit_ts")
        .when(F.col("_known").isNull(), "unknown_office")
        .when(F.col("loaded_ts") < F.col("visit_ts"), "loaded_before_visit")
    )
    v = v.withColumn("reason", reason).drop("_known")
    write_table(v.filter(F.col("reason").isNotNull()), quarantine, mode="overwrite")
    d = C.visit_date()
    good = v.filter(F.col("reason").isNull()).drop("reason").dropDuplicates(["visit_id"])
    good = A.calendar_attributes(good, "visit_ts", LOAD_ATTRIBUTES)
    good = with_office_holidays(spark, root, good, d, _all_holidays_for(spark, root, raw, d))
    cols = [*C.VISIT_COLUMNS, "DateKey", "IsWeekend", "IsHoliday", "HolidayText", "FiscalYear",
            "FiscalQuarterLabel", "FirstDayOfPayPeriod"]
    write_table(good.select(*cols), target, mode="overwrite")
    return spark.read.parquet(target)


# DuckDB SQL stating what the visit jobs return, used as test oracles.
# DuckDB's dayofweek counts Sunday as 0.

_V = "(SELECT *, visit_ts::DATE AS d FROM service_visits)"
_DV = "(SELECT *, visit_ts::DATE AS d FROM (SELECT DISTINCT * FROM service_visits) WHERE visit_ts IS NOT NULL)"
_DATES = "(SELECT DISTINCT visit_ts::DATE AS DT FROM service_visits WHERE visit_ts IS NOT NULL)"
_VISIT_YEARS = years_sql(
    "(SELECT min(year(visit_ts)) - 1 FROM service_visits)", "(SELECT max(year(visit_ts)) + 1 FROM service_visits)"
)
_DEFAULT_HOL = f"(SELECT DT AS hdt, HolidayText AS htext FROM {calendar_sql(DEFAULT_RULES_SQL, _VISIT_YEARS)})"
_ALL_HOL = f"(SELECT calendar_code AS hcal, DT AS hdt, HolidayText AS htext FROM {calendar_sql(ALL_RULES_SQL, _VISIT_YEARS)})"
_OFFICE_CAL = """(SELECT o.office_id AS oc_id, c.code AS cal FROM offices o
  LEFT JOIN (SELECT DISTINCT calendar_code AS code FROM holiday_rules) c ON o.calendar_code = c.code)"""

FY = "(year(d) + CASE WHEN month(d) > 3 THEN 1 ELSE 0 END)"
FM = "((month(d) + 8) % 12 + 1)"
FQ = "((month(d) + 8) % 12 // 3 + 1)"
FQL = f"CASE WHEN d IS NOT NULL THEN printf('FY%04d-%02d QTR%d', {FY} - 1, {FY} % 100, {FQ}) END"
WOY = "((dayofyear(d) + dayofweek(date_trunc('year', d)) - 1) // 7 + 1)"
PPS = "(d - ((((d - DATE '2004-12-26') % 28) + 28) % 28)::INT)"
FDW = "(d - dayofweek(d)::INT)"

VISIT_DATE_KEYS_SQL = f"SELECT visit_id, visit_ts, (year(d) * 10000 + month(d) * 100 + day(d))::INT AS DateKey FROM {_V}"

VISIT_DATE_PARTS_SQL = f"""SELECT visit_id, visit_ts, day(d)::TINYINT AS Day, month(d)::TINYINT AS Month,
  quarter(d)::TINYINT AS Quarter, year(d)::INT AS Year, dayofyear(d)::SMALLINT AS DayOfYear FROM {_V}"""

VISIT_DATE_NAMES_SQL = f"""SELECT visit_id, visit_ts, dayname(d) AS WeekDayName, monthname(d) AS MonthName,
  ['First', 'Second', 'Third', 'Fourth'][quarter(d)] AS QuarterName FROM {_V}"""

VISIT_DAY_SUFFIX_SQL = f"""SELECT visit_id, visit_ts, CASE WHEN d IS NULL THEN NULL
  WHEN day(d) IN (1, 21, 31) THEN 'st' WHEN day(d) IN (2, 22) THEN 'nd' WHEN day(d) IN (3, 23) THEN 'rd'
  ELSE 'th' END AS DaySuffix FROM {_V}"""

VISIT_WEEKDAY_FLAGS_SQL = f"""SELECT visit_id, visit_ts, (dayofweek(d) + 1)::TINYINT AS Weekday,
  dayofweek(d) IN (0, 6) AS IsWeekend FROM {_V}"""

VISIT_WEEK_OF_YEAR_SQL = f"SELECT visit_id, visit_ts, {WOY}::TINYINT AS WeekOfYear FROM {_V}"

VISIT_ISO_WEEK_SQL = f"SELECT visit_id, visit_ts, weekofyear(d)::TINYINT AS ISOWeekOfYear FROM {_V}"

VISIT_DATE_LABELS_SQL = f"""SELECT visit_id, visit_ts, strftime(d, '%Y%m%d') AS Style112,
  strftime(d, '%m/%d/%Y') AS Style101, strftime(d, '%m%Y') AS MMYYYY, strftime(d, '%b%Y') AS MonthYear FROM {_V}"""

VISIT_PERIOD_STARTS_SQL = f"""SELECT visit_id, visit_ts, date_trunc('month', d)::DATE AS FirstDayOfMonth,
  (last_day(d) + 1)::DATE AS FirstDayOfNextMonth, date_trunc('year', d)::DATE AS FirstDayOfYear,
  make_date(year(d) + 1, 1, 1) AS FirstDayOfNextYear FROM {_V}"""

VISIT_WEEK_BOUNDS_SQL = f"""SELECT visit_id, visit_ts, {FDW} AS FirstDayOfWeek,
  (d + (6 - dayofweek(d))::INT) AS LastDayOfWeek FROM {_V}"""

VISIT_WEEK_LABEL_SQL = f"""SELECT visit_id, visit_ts, CASE WHEN d IS NOT NULL THEN
  printf('%s %s%-2d - %s %s%-2d', strftime(ws, '%b'), CASE WHEN day(ws) < 10 THEN ' ' ELSE '' END, day(ws),
         strftime(we, '%b'), CASE WHEN day(we) < 10 THEN ' ' ELSE '' END, day(we)) END AS WeekName
FROM (SELECT *, {FDW} AS ws, (d + (6 - dayofweek(d))::INT) AS we FROM {_V})"""

VISIT_CALENDAR_ATTRIBUTES_SQL = f"""SELECT visit_id, office_id, client_id, service_code, channel, visit_ts, loaded_ts,
  wait_minutes, outcome, notes, (year(d) * 10000 + month(d) * 100 + day(d))::INT AS visit_DateKey,
  (dayofweek(d) + 1)::TINYINT AS visit_Weekday, dayofweek(d) IN (0, 6) AS visit_IsWeekend,
  {WOY}::TINYINT AS visit_WeekOfYear, {FY}::INT AS visit_FiscalYear, {FQ}::TINYINT AS visit_FiscalQuarter FROM {_V}"""

VISIT_WEEKDAY_OCCURRENCE_SQL = f"""SELECT DT, row_number() OVER (PARTITION BY year(DT), month(DT), dayofweek(DT)
  ORDER BY DT)::TINYINT AS DOWInMonth FROM {_DATES}"""

VISIT_WEEK_OF_MONTH_SQL = f"""SELECT DT, dense_rank() OVER (PARTITION BY year(DT), month(DT)
  ORDER BY (dayofyear(DT) + dayofweek(date_trunc('year', DT)) - 1) // 7)::TINYINT AS WeekOfMonth FROM {_DATES}"""

VISIT_WEEKDAY_OCCURRENCE_FROM_END_SQL = f"""SELECT DT, row_number() OVER (PARTITION BY year(DT), month(DT),
  dayofweek(DT) ORDER BY DT DESC)::TINYINT AS LastDOWInMonth FROM {_DATES}"""

VISIT_PERIOD_BOUNDS_OBSERVED_SQL = f"""SELECT DT,
  max(DT) OVER (PARTITION BY year(DT), month(DT)) AS LastDayOfMonth,
  min(DT) OVER (PARTITION BY year(DT), quarter(DT)) AS FirstDayOfQuarter,
  max(DT) OVER (PARTITION BY year(DT), quarter(DT)) AS LastDayOfQuarter,
  max(DT) OVER (PARTITION BY year(DT)) AS LastDayOfYear FROM {_DATES}"""

_SPINE = """(SELECT g::DATE AS DT FROM (SELECT min(year(visit_ts)) AS lo, max(year(visit_ts)) AS hi
  FROM service_visits) b, generate_series(make_date(b.lo, 1, 1), make_date(b.hi, 12, 31), INTERVAL 1 DAY) s(g))"""

VISIT_YEAR_SPINE_SQL = f"SELECT DT FROM {_SPINE}"

OFFICE_DAY_VISIT_COUNTS_SQL = f"""SELECT o.office_id, s.DT, coalesce(c.n, 0)::BIGINT AS visits
FROM offices o CROSS JOIN {_SPINE} s
LEFT JOIN (SELECT office_id, d, count(*) AS n FROM {_DV} GROUP BY ALL) c ON c.office_id = o.office_id AND c.d = s.DT"""

MARK_VISIT_HOLIDAYS_SQL = f"""SELECT visit_id, visit_ts, CASE WHEN d IS NOT NULL THEN htext IS NOT NULL END AS IsHoliday,
  htext AS HolidayText FROM {_V} v LEFT JOIN {_DEFAULT_HOL} h ON v.d = h.hdt"""

MARK_VISIT_HOLIDAYS_BY_OFFICE_CALENDAR_SQL = f"""SELECT visit_id, office_id, visit_ts, cal AS calendar_code,
  CASE WHEN d IS NOT NULL THEN htext IS NOT NULL END AS IsHoliday, htext AS HolidayText
FROM {_V} v LEFT JOIN {_OFFICE_CAL} oc ON v.office_id = oc.oc_id
LEFT JOIN {_ALL_HOL} h ON v.d = h.hdt AND oc.cal IS NOT DISTINCT FROM h.hcal"""

CLASSIFY_VISIT_DAYS_SQL = f"""SELECT visit_id, visit_ts,
  CASE WHEN d IS NULL THEN NULL WHEN htext IS NOT NULL THEN 'holiday' WHEN dayofweek(d) IN (0, 6) THEN 'weekend'
       ELSE 'weekday' END AS day_type,
  CASE WHEN d IS NULL THEN NULL ELSE htext IS NOT NULL OR dayofweek(d) IN (0, 6) END AS is_closed
FROM {_V} v LEFT JOIN {_DEFAULT_HOL} h ON v.d = h.hdt"""

ATTACH_CALENDAR_TO_VISITS_SQL = f"""SELECT visit_id, office_id, client_id, service_code, channel, visit_ts, loaded_ts,
  wait_minutes, outcome, notes, (year(d) * 10000 + month(d) * 100 + day(d))::INT AS DateKey,
  dayname(d) AS WeekDayName, dayofweek(d) IN (0, 6) AS IsWeekend,
  CASE WHEN d IS NOT NULL THEN htext IS NOT NULL END AS IsHoliday, htext AS HolidayText,
  {FY}::INT AS FiscalYear, {FQ}::TINYINT AS FiscalQuarter, {FQL} AS FiscalQuarterLabel,
  {FDW} AS FirstDayOfWeek, {PPS} AS FirstDayOfPayPeriod
FROM {_V} v LEFT JOIN {_DEFAULT_HOL} h ON v.d = h.hdt"""

DEDUPE_VISITS_SQL = "SELECT DISTINCT * FROM service_visits"

BUSIEST_OFFICE_DAYS_TOP_N_SQL = f"""SELECT row_number() OVER (ORDER BY visits DESC, DT, office_id)::INT AS rank,
  office_id, DT, visits FROM (SELECT office_id, d AS DT, count(*) AS visits FROM {_DV} GROUP BY ALL)
ORDER BY rank LIMIT 100"""

VISITS_BY_FISCAL_QUARTER_OFFICE_SQL = f"""SELECT office_id, {FQL} AS FiscalQuarterLabel, count(*) AS visits,
  count(*) FILTER (WHERE htext IS NOT NULL) AS holiday_visits,
  count(*) FILTER (WHERE dayofweek(d) IN (0, 6)) AS weekend_visits,
  count(DISTINCT client_id) AS distinct_clients, avg(wait_minutes)::DOUBLE AS avg_wait_minutes
FROM {_DV} v LEFT JOIN {_OFFICE_CAL} oc ON v.office_id = oc.oc_id
LEFT JOIN {_ALL_HOL} h ON v.d = h.hdt AND oc.cal IS NOT DISTINCT FROM h.hcal GROUP BY ALL"""

VISITS_BY_FISCAL_MONTH_SQL = f"""SELECT {FY}::INT AS FiscalYear, {FM}::TINYINT AS FiscalMonth, count(*) AS visits,
  count(*) FILTER (WHERE outcome = 'no_show') AS no_show_visits,
  count(*) FILTER (WHERE htext IS NULL AND dayofweek(d) NOT IN (0, 6)) AS business_day_visits
FROM {_DV} v LEFT JOIN {_DEFAULT_HOL} h ON v.d = h.hdt GROUP BY ALL"""

WEEKLY_VISIT_SUMMARY_SQL = f"""SELECT w.FirstDayOfWeek,
  printf('%s %s%-2d - %s %s%-2d', strftime(ws, '%b'), CASE WHEN day(ws) < 10 THEN ' ' ELSE '' END, day(ws),
         strftime(we, '%b'), CASE WHEN day(we) < 10 THEN ' ' ELSE '' END, day(we)) AS WeekName,
  visits, offices, (SELECT count(*) FROM {_DEFAULT_HOL} h WHERE h.hdt BETWEEN ws AND we)::INT AS holiday_days
FROM (SELECT {FDW} AS FirstDayOfWeek, {FDW} AS ws, {FDW} + 6 AS we, count(*) AS visits,
        count(DISTINCT office_id) AS offices FROM {_DV} GROUP BY ALL) w"""

LATE_VISITS_AFTER_QUARTER_CLOSE_SQL = f"""SELECT FiscalQuarterLabel, quarter_end, count(*) AS visits,
  count(*) FILTER (WHERE loaded_ts::DATE > quarter_end) AS late_visits,
  max(CASE WHEN loaded_ts::DATE > quarter_end THEN loaded_ts::DATE - quarter_end END)::INT AS max_days_late
FROM (SELECT *, {FQL} AS FiscalQuarterLabel,
        last_day(date_trunc('quarter', d) + INTERVAL 2 MONTH)::DATE AS quarter_end FROM {_DV}) GROUP BY ALL"""

FISCAL_MONTH_YEAR_OVER_YEAR_SQL = f"""WITH m AS (SELECT {FY}::INT AS FiscalYear, {FM}::TINYINT AS FiscalMonth,
  count(*) AS visits FROM {_DV} GROUP BY ALL)
SELECT a.FiscalYear, a.FiscalMonth, a.visits, coalesce(b.visits, 0) AS prior_visits,
  CASE WHEN coalesce(b.visits, 0) > 0 THEN a.visits / b.visits - 1 END AS change_ratio
FROM m a LEFT JOIN m b ON b.FiscalYear = a.FiscalYear - 1 AND b.FiscalMonth = a.FiscalMonth"""

_DEFAULT_BD = f"""(SELECT g::DATE AS DT, dayofweek(g) NOT IN (0, 6) AND h.hdt IS NULL AS bd
  FROM (SELECT min(year(visit_ts)) AS lo, max(year(visit_ts)) AS hi FROM service_visits) b,
  generate_series(make_date(b.lo, 1, 1), make_date(b.hi + 1, 12, 31), INTERVAL 1 DAY) s(g)
  LEFT JOIN {_DEFAULT_HOL} h ON h.hdt = g::DATE)"""

MONTH_END_BUSINESS_DAY_VISITS_SQL = f"""WITH bd AS {_DEFAULT_BD},
months AS (SELECT year(DT)::INT AS year, month(DT)::INT AS month, max(DT) FILTER (WHERE bd) AS last_business_day,
  count(*) FILTER (WHERE bd)::INT AS business_days FROM bd GROUP BY ALL),
vm AS (SELECT year(d)::INT AS year, month(d)::INT AS month, count(*) AS n,
  count(*) FILTER (WHERE bd.bd) AS bdv FROM {_DV} v JOIN bd ON bd.DT = v.d GROUP BY ALL)
SELECT vm.year, vm.month, months.last_business_day, months.business_days,
  (SELECT count(*) FROM {_DV} x WHERE x.d = months.last_business_day) AS last_day_visits,
  vm.bdv / months.business_days AS avg_business_day_visits
FROM vm JOIN months ON vm.year = months.year AND vm.month = months.month"""

HOLIDAY_VISIT_SHARE_BY_OFFICE_SQL = f"""SELECT office_id, any_value(cal) AS calendar_code, count(*) AS visits,
  count(*) FILTER (WHERE h.htext IS NOT NULL) AS own_holiday_visits,
  count(*) FILTER (WHERE dh.htext IS NOT NULL) AS default_holiday_visits,
  count(*) FILTER (WHERE h.htext IS NOT NULL) / count(*) AS own_share
FROM {_DV} v LEFT JOIN {_OFFICE_CAL} oc ON v.office_id = oc.oc_id
LEFT JOIN {_ALL_HOL} h ON v.d = h.hdt AND oc.cal IS NOT DISTINCT FROM h.hcal
LEFT JOIN {_DEFAULT_HOL} dh ON v.d = dh.hdt GROUP BY office_id"""

_LAG_YEARS = years_sql(
    "(SELECT least(min(year(visit_ts)), min(year(loaded_ts))) - 1 FROM service_visits)",
    "(SELECT greatest(max(year(visit_ts)), max(year(loaded_ts))) + 2 FROM service_visits)",
)
_CAL_BD = f"""(SELECT c.calendar_code AS bcal, g::DATE AS bdt
  FROM (SELECT DISTINCT calendar_code FROM {ALL_RULES_SQL}) c,
       (SELECT least(min(year(visit_ts)), min(year(loaded_ts))) AS lo,
               greatest(max(year(visit_ts)), max(year(loaded_ts))) + 1 AS hi FROM service_visits) b,
       generate_series(make_date(b.lo, 1, 1), make_date(b.hi, 12, 31), INTERVAL 1 DAY) s(g)
  WHERE dayofweek(g) NOT IN (0, 6) AND NOT EXISTS (
    SELECT 1 FROM {calendar_sql(ALL_RULES_SQL, _LAG_YEARS)} h
    WHERE h.DT = g::DATE AND h.calendar_code IS NOT DISTINCT FROM c.calendar_code))"""

VISIT_LOAD_LAG_BUSINESS_DAYS_SQL = f"""WITH bd AS {_CAL_BD},
v AS (SELECT DISTINCT visit_id, office_id, d AS visit_date, loaded_ts::DATE AS loaded_date, cal
      FROM {_DV} x LEFT JOIN {_OFFICE_CAL} oc ON x.office_id = oc.oc_id)
SELECT visit_id, office_id, visit_date, loaded_date, (loaded_date - visit_date)::INT AS lag_days,
  (CASE WHEN loaded_date >= visit_date
     THEN (SELECT count(*) FROM bd WHERE bd.bcal IS NOT DISTINCT FROM v.cal AND bd.bdt > v.visit_date AND bd.bdt <= v.loaded_date)
     ELSE -(SELECT count(*) FROM bd WHERE bd.bcal IS NOT DISTINCT FROM v.cal AND bd.bdt > v.loaded_date AND bd.bdt <= v.visit_date)
   END)::INT AS lag_business_days
FROM v"""

NEXT_BUSINESS_DAY_FOR_VISITS_SQL = f"""WITH bd AS {_DEFAULT_BD}
SELECT s.DT, (SELECT b.bd FROM bd b WHERE b.DT = s.DT) AS is_business_day,
  (SELECT min(b.DT) FROM bd b WHERE b.bd AND b.DT >= s.DT) AS same_or_next,
  (SELECT min(b.DT) FROM bd b WHERE b.bd AND b.DT > s.DT) AS next_business_day
FROM {_DATES} s"""

BUSINESS_DAY_DUE_DATES_SQL = f"""WITH bd AS {_CAL_BD},
v AS (SELECT DISTINCT visit_id, office_id, d AS visit_date, cal FROM {_DV} x
      LEFT JOIN {_OFFICE_CAL} oc ON x.office_id = oc.oc_id WHERE outcome = 'transferred'),
r AS (SELECT v.visit_id, v.office_id, v.visit_date, bd.bdt,
        row_number() OVER (PARTITION BY v.visit_id ORDER BY bd.bdt) AS k
      FROM v JOIN bd ON bd.bcal IS NOT DISTINCT FROM v.cal AND bd.bdt > v.visit_date AND bd.bdt <= v.visit_date + 60)
SELECT visit_id, office_id, visit_date, bdt AS due_date, (bdt - visit_date)::INT AS calendar_days_to_due
FROM r WHERE k = 10"""

VISIT_CONSTRAINT_REPORT_SQL = """WITH v AS (SELECT s.*, o.office_id IS NULL AS unknown FROM service_visits s
  LEFT JOIN offices o ON s.office_id = o.office_id),
c AS (SELECT count(*) AS n, count(*) - count(DISTINCT visit_id) AS dup,
  count(*) FILTER (WHERE visit_ts IS NULL) AS nts, count(*) FILTER (WHERE client_id IS NULL) AS ncl,
  count(*) FILTER (WHERE channel IS NULL) AS nch, count(*) FILTER (WHERE wait_minutes IS NULL) AS nwm,
  count(*) FILTER (WHERE length(notes) > 4000) AS tl, count(*) FILTER (WHERE unknown) AS uo,
  count(*) FILTER (WHERE loaded_ts < visit_ts) AS lbv FROM v)
SELECT * FROM (
  SELECT 'duplicate_visit_id' AS rule_name, dup AS violations, n AS checked_rows FROM c UNION ALL
  SELECT 'null_visit_ts', nts, n FROM c UNION ALL SELECT 'null_client_id', ncl, n FROM c UNION ALL
  SELECT 'null_channel', nch, n FROM c UNION ALL SELECT 'null_wait_minutes', nwm, n FROM c UNION ALL
  SELECT 'notes_too_long', tl, n FROM c UNION ALL SELECT 'unknown_office', uo, n FROM c UNION ALL
  SELECT 'loaded_before_visit', lbv, n FROM c)"""

LOAD_ENRICHED_VISITS_SQL = f"""SELECT DISTINCT visit_id, v.office_id, client_id, service_code, channel, visit_ts, loaded_ts,
  wait_minutes, outcome, notes, (year(d) * 10000 + month(d) * 100 + day(d))::INT AS DateKey,
  dayofweek(d) IN (0, 6) AS IsWeekend, htext IS NOT NULL AS IsHoliday, htext AS HolidayText,
  {FY}::INT AS FiscalYear, {FQL} AS FiscalQuarterLabel, {PPS} AS FirstDayOfPayPeriod
FROM {_V} v JOIN offices o ON v.office_id = o.office_id
LEFT JOIN {_OFFICE_CAL} oc ON v.office_id = oc.oc_id
LEFT JOIN {_ALL_HOL} h ON v.d = h.hdt AND oc.cal IS NOT DISTINCT FROM h.hcal
WHERE v.visit_ts IS NOT NULL AND NOT (v.loaded_ts < v.visit_ts)"""
