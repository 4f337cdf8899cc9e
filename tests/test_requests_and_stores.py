"""Dimensions per request, far dates, and stored tables that survive a stopped run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bizcal.operators.dimension import attach_calendar, build_date_dimension
from bizcal.operators.holidays import default_rules
from bizcal.operators import business_days as B
from bizcal.plans import dimension_jobs, holiday_jobs, timesheets
from bizcal.sources.tables import require_declared_schema
from bizcal.sources.spine import spine_for
from bizcal.sources.versions import committed_versions, read_latest, write_next


def test_default_request_gives_the_known_dimension(spark, sf001):
    days = dimension_jobs.full_dimension_per_request(spark, sf001)
    specs = spark.read.parquet(f"{sf001}/calendar_specs.parquet").filter(
        "start_date = DATE'2005-01-01' AND years = 30 AND calendar_code IS NULL")
    found = days.join(specs, "spec_id", "left_semi").groupBy("spec_id").agg(F.count("*"), F.count_if("IsHoliday")).collect()
    assert found and {tuple(r)[1:] for r in found} == {(10957, 434)}


def test_one_far_date_does_not_shuffle_the_facts(spark):
    dates = [dt.date(2021, 7, 1), dt.date(2021, 7, 2), dt.date(9999, 12, 29), None]
    facts = spark.createDataFrame([(i, d) for i, d in enumerate(dates)], "id int, day date").repartition(3)
    out = attach_calendar(facts, "day", build_date_dimension(spine_for(facts, "day"), mode="calendar"), ["DateKey", "IsHoliday"])
    assert sorted(map(tuple, out.drop("day").collect())) == [(0, 20210701, True), (1, 20210702, False), (2, 99991229, False), (3, None, None)]
    assert "SortMergeJoin" not in out._jdf.queryExecution().executedPlan().toString()


def test_business_days_reach_the_last_year(spark):
    default = spark.createDataFrame([(None,)], "calendar_code string")
    bd = B.calendar_for_years(default_rules(spark), default, [2021, 9999], 1)
    assert [r[0] for r in bd.select(F.year("DT")).distinct().orderBy(F.year("DT")).collect()] == [2021, 2022, 9999]
    spread = bd.filter("DT IN (DATE'2021-12-31', DATE'2022-01-04')").agg(F.max("bd_index") - F.min("bd_index")).first()[0]
    assert spread == 2  # 3 and 4 January; New Year's Day is kept on the Friday


def test_a_stopped_write_leaves_the_table_as_it_was(spark, tmp_path):
    table = str(tmp_path / "kept")
    write_next(spark.range(900), table)
    broken = spark.range(1000, numPartitions=4).select(F.when(F.col("id") == 999, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        write_next(broken, table)
    schema = spark.range(1).schema
    assert (committed_versions(spark, table), read_latest(spark, table, schema).count()) == ([0], 900)
    merged = read_latest(spark, table, schema).union(spark.range(900, 950))  # reads the version that it replaces
    assert write_next(merged, table).count() == 950 and committed_versions(spark, table) == [0, 2]


def test_merges_keep_later_versions_and_drop_rules_that_are_gone(spark, sf001, tmp_path):
    source = tmp_path / "data"
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    entries, rules = read("timesheet_entries"), read("holiday_rules")
    entries.write.parquet(f"{source}/timesheet_entries.parquet")
    read("holiday_overrides").write.parquet(f"{source}/holiday_overrides.parquet")
    rules.write.parquet(f"{source}/holiday_rules.parquet")
    current, merged = str(tmp_path / "current"), str(tmp_path / "merged")
    want = timesheets.timesheet_latest_versions(spark, str(source), current).count()
    before = holiday_jobs.holiday_overrides_merge(spark, str(source), merged).count()
    assert holiday_jobs.holiday_overrides_merge(spark, str(source), merged).count() == before

    entries.filter("version = 1").limit(10).write.mode("overwrite").parquet(f"{source}/timesheet_entries.parquet")
    again = timesheets.timesheet_latest_versions(spark, str(source), current)
    assert again.count() == want and again.filter("version > 1").count() > 0
    rules.filter("kind <> 'easter'").write.mode("overwrite").parquet(f"{source}/holiday_rules.parquet")
    fresh = holiday_jobs.holiday_overrides_merge(spark, str(source), str(tmp_path / "fresh")).count()
    assert holiday_jobs.holiday_overrides_merge(spark, str(source), merged).count() == fresh < before


def test_one_file_with_other_columns_fails_the_load(spark, sf001, tmp_path):
    visits = spark.read.parquet(f"{sf001}/service_visits.parquet").limit(50)
    second = {
        "same": visits, "empty": visits.withColumn("notes", F.lit(None).cast("string")), "missing": visits.drop("client_id"),
        "renamed": visits.withColumnRenamed("wait_minutes", "wait"), "retyped": visits.withColumn("visit_id", F.col("visit_id").cast("string")),
    }
    for name, other in second.items():
        path = f"{tmp_path}/{name}/service_visits.parquet"
        visits.coalesce(1).write.parquet(path)
        other.coalesce(1).write.mode("append").parquet(path)
        if name in ("same", "empty"):
            require_declared_schema(spark, f"{tmp_path}/{name}", "service_visits")
        else:
            with pytest.raises(Exception, match="does not match|merge"):
                require_declared_schema(spark, f"{tmp_path}/{name}", "service_visits")
