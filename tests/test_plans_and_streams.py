"""Plan shape, restart safety and the quality of the learned and approximate jobs."""

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from bizcal.operators import holidays as H
from bizcal.operators.dimension import attach_calendar, build_date_dimension
from bizcal.plans import analytics, dimension_jobs, timesheets, visits
from bizcal.sources.spine import spine_for
from bizcal.sources.tables import read_table
from bizcal.streaming import jobs as stream_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


def test_projections_have_no_exchange_and_no_python(spark, sf01):
    for job in (visits.visit_date_keys, visits.visit_week_label, visits.visit_calendar_attributes,
                timesheets.timesheet_pay_period_label):
        plan = _plan(job(spark, sf01))
        assert "Exchange" not in plan and "Python" not in plan, plan


def test_holiday_marking_broadcasts_the_small_side(spark, sf01):
    for job in (visits.mark_visit_holidays, visits.mark_visit_holidays_by_office_calendar,
                visits.attach_calendar_to_visits, dimension_jobs.attach_calendar_to_lineitem):
        df = job(spark, sf01)
        df.collect()
        plan = _plan(df)
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan, plan
        assert "Python" not in plan


def test_facts_are_not_shuffled_by_the_dimension_lookup(spark, sf01):
    li = read_table(spark, sf01, "lineitem")
    dim = build_date_dimension(spine_for(li, "l_shipdate"), mode="calendar")
    out = attach_calendar(li, "l_shipdate", dim, ["DateKey", "IsHoliday"])
    assert out.count() == li.count()
    plan = out._jdf.queryExecution().executedPlan().toString()
    # The only exchanges feed the broadcast of the dimension, never the line items.
    assert "SortMergeJoin" not in plan


def test_scans_prune_columns(spark, sf01):
    df = visits.visit_date_keys(spark, sf01)
    scan = [line for line in df._jdf.queryExecution().executedPlan().toString().split("\n") if "FileScan" in line]
    assert scan and "notes" not in scan[0] and "visit_ts" in scan[0]


def test_stream_restart_writes_each_row_once(spark, sf01, tmp_path):
    base = str(tmp_path / "enrich")
    first = stream_jobs.stream_visit_enrichment(spark, sf01, base=base).count()
    again = stream_jobs.stream_visit_enrichment(spark, sf01, base=base).count()
    assert first == again == read_table(spark, sf01, "service_visits").count()
    up = str(tmp_path / "upsert")
    a = stream_jobs.stream_timesheet_upsert(spark, sf01, base=up)
    b = stream_jobs.stream_timesheet_upsert(spark, sf01, base=up)
    assert a.count() == b.count() == a.select("entry_id").distinct().count()


def test_rerun_of_stored_tables_changes_nothing(spark, sf01, tmp_path):
    target = str(tmp_path / "current")
    a = sorted(timesheets.timesheet_latest_versions(spark, sf01, target=target).collect())
    b = sorted(timesheets.timesheet_latest_versions(spark, sf01, target=target).collect())
    assert a == b and len(a) == len({r.entry_id for r in a})


def test_approximate_jobs_meet_their_error_bounds(spark, sf01):
    v = read_table(spark, sf01, "service_visits").dropDuplicates(["visit_id"]).filter("visit_ts IS NOT NULL")
    approx = analytics.approx_distinct_clients_per_fiscal_month(spark, sf01).toPandas()
    d = F.to_date("visit_ts")
    fy = F.year(d) + F.when(F.month(d) > 3, 1).otherwise(0)
    fm = F.pmod(F.month(d) - 4, F.lit(12)) + 1
    exact = (v.filter("client_id IS NOT NULL").groupBy(fy.alias("FiscalYear"), fm.cast("tinyint").alias("FiscalMonth"))
             .agg(F.count_distinct("client_id").alias("exact")).toPandas())
    m = approx.merge(exact, on=["FiscalYear", "FiscalMonth"])
    rel = (m.approx_clients - m.exact).abs() / m.exact
    assert len(m) == len(exact) and (rel <= 0.15).all() and (rel <= 0.05).mean() >= 0.95

    q = analytics.approx_wait_quantiles_by_weekday(spark, sf01).toPandas()
    waits = v.filter("wait_minutes IS NOT NULL").select(F.dayofweek(d).alias("Weekday"), "wait_minutes").toPandas()
    for _, row in q.iterrows():
        vals = sorted(waits[waits.Weekday == row.Weekday].wait_minutes)
        n = len(vals)
        assert row.n == n
        for qq, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo, hi = math.floor(qq * n - 0.01 * n), math.ceil(qq * n + 0.01 * n)
            allowed = set(vals[max(lo, 1) - 1: min(hi, n)])
            assert row[col] in allowed


def test_no_show_model_beats_the_base_rate(spark, sf01):
    scored = analytics.no_show_risk_by_calendar(spark, sf01)
    v = read_table(spark, sf01, "service_visits").dropDuplicates(["visit_id"])
    train_rate = v.filter("visit_ts < '2029-01-01'").agg(F.avg((F.col("outcome") == "no_show").cast("int"))).first()[0]
    pdf = scored.join(v.select("visit_id", (F.col("outcome") == "no_show").cast("int").alias("y")), "visit_id").toPandas()
    assert len(pdf) >= 500 and pdf.p_no_show.between(0, 1).all()
    ranks = pd.Series(pdf.p_no_show.values).rank().values
    pos = pdf.y.sum()
    neg = len(pdf) - pos
    auc = (ranks[pdf.y.values == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)
    p = pdf.p_no_show.clip(1e-12, 1 - 1e-12)
    ll = -(pdf.y * p.map(math.log) + (1 - pdf.y) * (1 - p).map(math.log)).mean()
    base = -(pdf.y * math.log(train_rate) + (1 - pdf.y) * math.log(1 - train_rate)).mean()
    assert auc >= 0.6 and ll <= base


def test_forecast_beats_the_weekday_mean(spark, sf01):
    fc = analytics.daily_visit_forecast(spark, sf01)
    counts = visits.office_day_visit_counts(spark, sf01)
    held = counts.filter("DT BETWEEN '2028-01-01' AND '2030-12-31'")
    base = (counts.filter("DT BETWEEN '2025-01-01' AND '2027-12-31'")
            .groupBy("office_id", F.dayofweek("DT").alias("w")).agg(F.avg("visits").alias("b")))
    j = held.join(fc, ["office_id", "DT"]).withColumn("w", F.dayofweek("DT")).join(base, ["office_id", "w"], "left")
    r = j.agg(F.avg(F.abs(F.col("visits") - F.col("predicted_visits"))).alias("mae"),
              F.avg(F.abs(F.col("visits") - F.coalesce("b", F.lit(0.0)))).alias("base_mae")).first()
    assert fc.filter("predicted_visits < 0").count() == 0
    assert r.mae <= 1.1 * r.base_mae


def test_checked_broadcast_falls_back_above_the_limit(spark):
    small = spark.range(10)
    assert "broadcast" in H.checked_broadcast(small, 100)._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in H.checked_broadcast(small, 5)._jdf.queryExecution().logical().toString().lower()


def test_stream_upsert_over_several_batches(spark, tmp_path):
    import datetime as dt

    from bizcal.schema import SOURCE_SCHEMAS

    # Made-up submissions for the test: first versions, then amendments, a
    # repeated row and an older version that arrives after a newer one.
    ts = dt.datetime(2021, 3, 1, 9, 0)
    day = dt.date(2021, 2, 26)
    first = [(i, 1, 7, 1001, day, "REG", 7.5, ts, None) for i in range(1, 200)]
    second = [(i, 2, 7, 1001, day, "REG", 6.0, ts, "fix") for i in range(1, 200, 3)] + [first[0]]
    third = [(i, 3, 7, 1001, day, "OT", 1.0, ts, None) for i in range(1, 200, 9)] + [second[1]]
    feed = tmp_path / "src" / "timesheet_entries.parquet"
    schema = SOURCE_SCHEMAS["timesheet_entries"]
    for n, rows in enumerate((first, second, third)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(feed / f"batch={n}"))
    base = str(tmp_path / "out")
    out = stream_jobs.stream_timesheet_upsert(spark, str(tmp_path / "src"), base=base, buckets=8, max_files=1)
    got = {r.entry_id: r.version for r in out.collect()}
    want = {i: 1 for i in range(1, 200)}
    want.update({i: 2 for i in range(1, 200, 3)})
    want.update({i: 3 for i in range(1, 200, 9)})
    assert got == want
    with pytest.raises(ValueError, match="has 8 buckets"):
        stream_jobs.stream_timesheet_upsert(spark, str(tmp_path / "src"), base=base, buckets=16, max_files=1)
    again = stream_jobs.stream_timesheet_upsert(spark, str(tmp_path / "src"), base=base, buckets=8, max_files=1)
    assert sorted(again.collect()) == sorted(out.collect())
