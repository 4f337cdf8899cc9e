"""The streaming jobs (see the package docstring for the common design)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, CalendarConfig
from ..functions import exprs as X
from ..operators import attributes as A
from ..operators import holidays as H
from ..plans import common as C
from ..schema import SOURCE_SCHEMAS, struct_of as _struct
from ..sources.tables import job_path, table_path
from ..sources.versions import read_latest, write_next
from ..plans.holiday_jobs import DEFAULT_RULES_SQL, calendar_sql, years_sql
from ..plans.timesheets import TIMESHEET_LATEST_VERSIONS_SQL
from ..plans.visits import ATTACH_CALENDAR_TO_VISITS_SQL
from . import versioned as V

ENRICH_ATTRIBUTES = [
    "DateKey", "WeekDayName", "IsWeekend", "FiscalYear", "FiscalQuarter",
    "FiscalQuarterLabel", "FirstDayOfWeek", "FirstDayOfPayPeriod",
]
ENRICHED_COLUMNS = [
    *C.VISIT_COLUMNS, "DateKey", "WeekDayName", "IsWeekend", "IsHoliday", "HolidayText",
    "FiscalYear", "FiscalQuarter", "FiscalQuarterLabel", "FirstDayOfWeek", "FirstDayOfPayPeriod",
]


def read_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream with the declared schema of
    table ``name``.  Files count however old they are beside the newest one."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(_as_stream_path(spark, path))


def _as_stream_path(spark: SparkSession, path: str) -> str:
    """The file source watches folders; a single file is watched through a
    glob that matches exactly that file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_holidays(spark: SparkSession, config: CalendarConfig = DEFAULT) -> DataFrame:
    """Static default-calendar holidays over the configured year range, by
    default every year a date can have."""
    lo, hi = config.stream_holiday_years
    return H.holiday_calendar(H.default_rules(spark), max(lo - 1, 1), min(hi + 1, 9999))


def enrich_visits(stream: DataFrame, holidays: DataFrame, config: CalendarConfig = DEFAULT) -> DataFrame:
    """Date-dimension attributes of the visit date on every row of a stream
    (or table): closed-form projections plus a stream-static broadcast join
    for holidays.  Rows are never dropped."""
    d = X.as_date("visit_ts")
    out = A.calendar_attributes(stream, "visit_ts", ENRICH_ATTRIBUTES, config=config)
    return H.mark_holidays(out, d, holidays).select(*ENRICHED_COLUMNS)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _append(df: DataFrame, base: str, name: str = "table"):
    return (
        df.writeStream.format("parquet")
        .option("path", f"{base}/{name}")
        .option("checkpointLocation", f"{base}/_checkpoint_{name}")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def stream_visit_enrichment(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Append every arriving visit, enriched, to an output table (file sink
    with a checkpoint: exactly once across restarts)."""
    base = base or job_path(spark, "streams", "visit_enrichment", root)
    s = read_stream(spark, table_path(root, "service_visits"), "service_visits")
    enriched = enrich_visits(s, stream_holidays(spark))
    _run(_append(enriched, base))
    return spark.read.schema(enriched.schema).parquet(f"{base}/table")


LATE_AFTER_DAYS = 30
ROUTED_COLUMNS = ["visit_id", "visit_ts", "loaded_ts", "route", "DateKey", "FiscalQuarterLabel", "IsHoliday"]


def route_visits(stream: DataFrame, holidays: DataFrame) -> DataFrame:
    """Route each row: 'no_visit_ts', 'late' (loaded more than 30 days after
    the visit) or 'main'; main rows carry DateKey, FiscalQuarterLabel and the
    default-calendar IsHoliday, other routes NULL."""
    d = X.as_date("visit_ts")
    route = (
        F.when(F.col("visit_ts").isNull(), "no_visit_ts")
        .when(F.col("loaded_ts") > F.col("visit_ts") + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS"), "late")
        .otherwise("main")
    )
    s = stream.select("visit_id", "visit_ts", "loaded_ts").withColumn("route", route)
    s = H.mark_holidays(s, d, holidays)
    main = F.col("route") == "main"
    return s.select(
        "visit_id",
        "visit_ts",
        "loaded_ts",
        "route",
        F.when(main, X.date_key(d)).alias("DateKey"),
        F.when(main, X.fiscal_quarter_label(d)).alias("FiscalQuarterLabel"),
        F.when(main, F.col("IsHoliday")).alias("IsHoliday"),
    )


def stream_late_visit_quarantine(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Late or undated rows to a quarantine table, the rest enriched to the
    main table; each sink has its own checkpoint."""
    base = base or job_path(spark, "streams", "late_visit_quarantine", root)
    s = read_stream(spark, table_path(root, "service_visits"), "service_visits")
    routed = route_visits(s, stream_holidays(spark))
    _run(_append(routed.filter(F.col("route") == "main"), base, "main"))
    s2 = read_stream(spark, table_path(root, "service_visits"), "service_visits")
    routed2 = route_visits(s2, stream_holidays(spark))
    _run(_append(routed2.filter(F.col("route") != "main"), base, "quarantine"))
    schema = routed.schema
    return spark.read.schema(schema).parquet(f"{base}/main").unionByName(
        spark.read.schema(schema).parquet(f"{base}/quarantine")
    )


WEEKLY_SCHEMA = "office_id BIGINT, FirstDayOfWeek DATE, visits BIGINT"


def stream_weekly_office_counts(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Running distinct-visit counts per office and Sunday-start week.

    Re-sent copies are dropped by streaming de-duplication on visit_id (kept
    in state, so a copy however late is not counted again); counts are kept
    by a streaming aggregation in update mode, and each batch's changed counts
    are upserted into a versioned table keyed by (office_id, FirstDayOfWeek).
    """
    base = base or job_path(spark, "streams", "weekly_office_counts", root)
    table = f"{base}/table"
    schema = _struct(WEEKLY_SCHEMA)
    s = read_stream(spark, table_path(root, "service_visits"), "service_visits")
    counts = (
        s.filter(F.col("visit_ts").isNotNull())
        .select("visit_id", "office_id", "visit_ts")
        .dropDuplicates(["visit_id"])
        .groupBy("office_id", X.first_day_of_week(X.as_date("visit_ts")).alias("FirstDayOfWeek"))
        .agg(F.count("*").alias("visits"))
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        prev = V.read_latest(spark, table, schema, before=batch_id)
        fresh = batch.select("office_id", "FirstDayOfWeek", F.col("visits").cast("bigint"))
        if prev is not None:
            keep = prev.join(fresh.select("office_id", "FirstDayOfWeek"), ["office_id", "FirstDayOfWeek"], "left_anti")
            fresh = keep.unionByName(fresh)
        V.write_version(fresh, table, batch_id)

    q = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{base}/_checkpoint")
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return V.read_current(spark, table, schema)


UPSERT_BUCKETS = 64


def require_same_buckets(spark: SparkSession, base: str, buckets: int) -> None:
    """Store a table's bucket count with it, and fail on any other: keys would
    be sought in buckets that do not hold them."""
    counts = spark.range(1).select(F.lit(buckets).alias("buckets"))
    known = read_latest(spark, f"{base}/buckets", counts.schema)
    if known is None:
        write_next(counts, f"{base}/buckets")
    elif (stored := known.first()["buckets"]) != buckets:
        raise ValueError(f"the table in {base} has {stored} buckets, not {buckets}")


def stream_timesheet_upsert(
    spark: SparkSession,
    root: str,
    base: str | None = None,
    buckets: int = UPSERT_BUCKETS,
    max_files: int | None = None,
) -> DataFrame:
    """Upsert arriving timesheet rows into a current-entries table by entry_id:
    a row replaces the stored one only with a higher version, so copies and
    late older versions change nothing.

    The table is bucketed by a hash of entry_id; each micro-batch reads and
    rewrites only the buckets its entries fall in, as a new version named by
    the batch id, so the work per batch follows the batch, not the table."""
    base = base or job_path(spark, "streams", "timesheet_current", root)
    require_same_buckets(spark, base, buckets)
    table = f"{base}/table"
    schema = SOURCE_SCHEMAS["timesheet_entries"]
    s = read_stream(spark, table_path(root, "timesheet_entries"), "timesheet_entries", max_files)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*C.TIMESHEET_COLUMNS).withColumn(V.BUCKET, V.bucket_of(["entry_id"], buckets))
        touched = [r[0] for r in rows.select(V.BUCKET).distinct().collect()]
        if not touched:
            return
        prev = V.read_buckets(spark, table, schema, touched, before=batch_id)
        if prev is not None:
            rows = prev.select(*C.TIMESHEET_COLUMNS).withColumn(V.BUCKET, V.bucket_of(["entry_id"], buckets)).unionByName(rows)
        merged = C.current_entries(rows.drop(V.BUCKET)).select(*C.TIMESHEET_COLUMNS)
        V.write_buckets(merged.withColumn(V.BUCKET, V.bucket_of(["entry_id"], buckets)), table, batch_id)

    q = (
        s.writeStream.option("checkpointLocation", f"{base}/_checkpoint")
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return V.read_bucketed_current(spark, table, schema).select(*C.TIMESHEET_COLUMNS)


DAILY_COLUMNS = ["office_id", "DT", "visits"]


def watermarked_daily_counts(spark: SparkSession, feed_dir: str, base: str | None = None, partitions: int | None = None) -> DataFrame:
    """Distinct visits per office and day, each day emitted once final.

    Event time is visit_ts with a seven-day watermark: a day is emitted when
    the watermark passes its end, and rows arriving after that are dropped.
    Re-sent copies within the watermark are counted once.

    Open days and recent visits are kept in ``partitions``, by default as many
    as the session shuffles to.  Every batch writes each of them anew, so small
    batches need few.  The number holds from the first batch on, also across
    restarts."""
    base = base or job_path(spark, "streams", "watermarked_daily_counts", feed_dir)
    s = read_stream(spark, feed_dir, "service_visits", max_files=1)
    counts = (
        s.filter(F.col("visit_ts").isNotNull())
        .select("visit_id", "office_id", X.wall_clock_instant(F.col("visit_ts")).alias("event_ts"))
        .withWatermark("event_ts", "7 days")
        .dropDuplicatesWithinWatermark(["visit_id"])
        .groupBy("office_id", F.window("event_ts", "1 day"))
        .agg(F.count("*").alias("visits"))
        .select("office_id", X.instant_utc_date(F.col("window.start")).alias("DT"), "visits")
    )
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions or usual))
    try:
        query = _append(counts, base)  # takes the session's settings as they are now
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    _run(query)
    return spark.read.schema(counts.schema).parquet(f"{base}/table")


# DuckDB SQL stating the final tables of the streaming jobs, used as test
# oracles: after the whole feed has arrived they equal these batch results.
STREAM_VISIT_ENRICHMENT_SQL = ATTACH_CALENDAR_TO_VISITS_SQL

STREAM_TIMESHEET_UPSERT_SQL = TIMESHEET_LATEST_VERSIONS_SQL

STREAM_WEEKLY_OFFICE_COUNTS_SQL = """SELECT office_id, visit_ts::DATE - dayofweek(visit_ts::DATE)::INT AS FirstDayOfWeek,
  count(*) AS visits FROM (SELECT DISTINCT * FROM service_visits) WHERE visit_ts IS NOT NULL GROUP BY ALL"""

STREAM_LATE_VISIT_QUARANTINE_SQL = f"""SELECT visit_id, visit_ts, loaded_ts, route,
  CASE WHEN route = 'main' THEN (year(d) * 10000 + month(d) * 100 + day(d))::INT END AS DateKey,
  CASE WHEN route = 'main' THEN printf('FY%04d-%02d QTR%d', year(d) + CASE WHEN month(d) > 3 THEN 1 ELSE 0 END - 1,
       (year(d) + CASE WHEN month(d) > 3 THEN 1 ELSE 0 END) % 100, (month(d) + 8) % 12 // 3 + 1) END AS FiscalQuarterLabel,
  CASE WHEN route = 'main' THEN h.DT IS NOT NULL END AS IsHoliday
FROM (SELECT *, visit_ts::DATE AS d, CASE WHEN visit_ts IS NULL THEN 'no_visit_ts'
        WHEN loaded_ts > visit_ts + INTERVAL {LATE_AFTER_DAYS} DAY THEN 'late' ELSE 'main' END AS route
      FROM service_visits) v
LEFT JOIN {calendar_sql(DEFAULT_RULES_SQL, years_sql(
    "(SELECT min(year(visit_ts)) - 1 FROM service_visits)", "(SELECT max(year(visit_ts)) + 1 FROM service_visits)"))} h
  ON h.DT = v.d"""
