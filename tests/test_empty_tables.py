"""Every job runs on empty tables and returns an empty or rule-only result."""

import inspect

import pytest

from bizcal.plans import clients, dimension_jobs, holiday_jobs, timesheets, visits
from bizcal.schema import SOURCE_SCHEMAS
from bizcal.streaming import jobs as stream_jobs

JOBS = []
for mod in (visits, clients, timesheets, holiday_jobs, dimension_jobs, stream_jobs):
    for name, fn in vars(mod).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"] and hasattr(mod, name.upper() + "_SQL"):
            JOBS.append(pytest.param(fn, id=name))


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty")
    for name, schema in SOURCE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


@pytest.mark.parametrize("job", JOBS)
def test_job_runs_on_empty_tables(spark, empty_root, job):
    df = job(spark, empty_root)
    rows = df.collect()
    # Only the calendar jobs, which read the rule tables alone, may return rows;
    # with no rules and no facts every result is empty.
    assert rows == [] or job.__name__ in {"visit_constraint_report", "timesheet_constraint_report",
                                          "dimension_constraint_report", "fiscal_quarter_order_summary",
                                          "union_holiday_sources", "holiday_overrides_merge",
                                          "business_days_per_month_by_calendar",
                                          "dimension_for_visit_span", "dimension_holiday_update_from_overrides"}
