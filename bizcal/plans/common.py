"""Building blocks shared by the jobs: loading, de-duplication, calendars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..operators import holidays as H
from ..sources.tables import read_table

VISIT_COLUMNS = [
    "visit_id", "office_id", "client_id", "service_code", "channel", "visit_ts",
    "loaded_ts", "wait_minutes", "outcome", "notes",
]

TIMESHEET_COLUMNS = [
    "entry_id", "version", "employee_id", "office_id", "work_date", "pay_code",
    "hours", "submitted_ts", "comment",
]


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def visit_date() -> Column:
    return X.as_date("visit_ts")


def distinct_visits(visits: DataFrame, *cols: str, dated: bool = True) -> DataFrame:
    """One row per visit_id (re-sent copies are equal in every column, so the
    kept row is determined), keeping only ``cols``; ``dated`` drops visits
    without a visit_ts.  The projection happens before the shuffle so only the
    needed columns move."""
    keep = list(dict.fromkeys(["visit_id", *cols]))
    v = visits.select(*keep)
    if dated:
        v = v.filter(F.col("visit_ts").isNotNull()) if "visit_ts" in keep else v
    return v.dropDuplicates(["visit_id"])


def current_entries(entries: DataFrame) -> DataFrame:
    """Per entry_id the row with the highest version (copies collapse).

    An aggregate, not a window: partial aggregation keeps one candidate per
    entry_id and task before the shuffle, so no group is ever gathered whole.
    """
    cols = [c for c in entries.columns if c != "entry_id"]
    best = F.max_by(F.struct(*cols), F.col("version"))
    return entries.groupBy("entry_id").agg(best.alias("_b")).select("entry_id", "_b.*")


def rules_table(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "holiday_rules")


def all_rules(spark: SparkSession, root: str) -> DataFrame:
    """Default calendar (calendar_code NULL) and every regional calendar."""
    return H.default_rules(spark).unionByName(rules_table(spark, root))


def office_calendar_map(spark: SparkSession, root: str) -> DataFrame:
    return H.office_calendars(load(spark, root, "offices"), rules_table(spark, root))


def with_office_calendar(df: DataFrame, office_cal: DataFrame, office_col: str = "office_id") -> DataFrame:
    """Add ``calendar_code``: the office's regional code when it has rules, else
    NULL (the default calendar), also for offices missing from ``offices``."""
    small = office_cal.select(F.col("office_id").alias("_oc_id"), F.col("calendar_code"))
    return df.join(
        H.checked_broadcast(small), F.col(office_col) == F.col("_oc_id"), "left"
    ).drop("_oc_id")


def year_bounds(df: DataFrame, *date_cols: Column) -> tuple[int, int]:
    """Earliest and latest year over several date expressions (one aggregate)."""
    aggs = []
    for i, c in enumerate(date_cols):
        aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    los = [row[f"lo{i}"] for i in range(len(date_cols)) if row[f"lo{i}"] is not None]
    his = [row[f"hi{i}"] for i in range(len(date_cols)) if row[f"hi{i}"] is not None]
    if not los:
        return 2000, 2000
    return min(d.year for d in los), max(d.year for d in his)


def years_present(df: DataFrame, *date_cols: Column) -> list[int]:
    """The calendar years of several date expressions, in order (one aggregate)."""
    row = df.agg(*[F.collect_set(F.year(c)).alias(f"y{i}") for i, c in enumerate(date_cols)]).first()
    return sorted({y for years in row for y in years}) or [2000]


def holidays_over(rules: DataFrame, lo_year: int, hi_year: int) -> DataFrame:
    """Resolved holidays for ``lo_year..hi_year``, rules expanded one year
    beyond on each side so substitute days crossing a year end are found."""
    return H.holiday_calendar(rules, lo_year - 1, hi_year + 1)
