"""Pay periods at the edges of an employment and of the reported years."""

import datetime as dt

from bizcal.plans.timesheets import employee_pay_period_grid
from bizcal.schema import SOURCE_SCHEMAS

D = dt.date


def test_a_period_needs_no_day_in_both_spans(spark, tmp_path):
    employees = {
        1: (D(2002, 12, 1), D(2002, 12, 30)),  # left in the period that reaches into 2003
        2: (D(2002, 11, 1), D(2002, 12, 28)),  # left the day before it
        3: (D(2031, 1, 2), D(2031, 6, 1)),  # hired in the period that begins in 2030
        4: (D(2010, 5, 2), D(2010, 5, 1)),  # ended before hired
    }
    schema = SOURCE_SCHEMAS["employees"]
    rows = [tuple({"employee_id": k, "hired_on": a, "ended_on": b}.get(f.name) for f in schema) for k, (a, b) in employees.items()]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "employees.parquet"))
    spark.createDataFrame([], SOURCE_SCHEMAS["timesheet_entries"]).write.parquet(str(tmp_path / "timesheet_entries.parquet"))
    found = {(r.employee_id, r.FirstDayOfPayPeriod, r.entries, r.hours) for r in employee_pay_period_grid(spark, str(tmp_path)).collect()}
    assert found == {(1, D(2002, 12, 29), 0, 0.0), (3, D(2030, 12, 22), 0, 0.0)}
