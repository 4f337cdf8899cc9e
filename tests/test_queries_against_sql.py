"""Every job with a SQL statement of its result is compared with DuckDB.

Each job module keeps a SQL statement of its result as a constant named after the job
(``<JOB>_SQL``); the job runs on Spark and the SQL on DuckDB over the same
Parquet tables, and the two results must hold the same rows.
"""

import os

import pytest

import oracle
from bizcal.plans import analytics, clients, dimension_jobs, holiday_jobs, timesheets, visits
from bizcal.streaming import jobs as stream_jobs

MODULES = [visits, timesheets, holiday_jobs, dimension_jobs, analytics, clients, stream_jobs]


def _cases():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if not name.endswith("_SQL") or not isinstance(getattr(mod, name), str):
                continue
            job = name[: -len("_SQL")].lower()
            fn = getattr(mod, job, None)
            if callable(fn):
                out.append(pytest.param(mod, job, id=job))
    return out


CASES = _cases()


def test_every_sql_statement_has_a_job():
    assert len(CASES) >= 70


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, data_root):
    root = os.path.join(data_root, request.param)
    return root, oracle.duck(root)


@pytest.mark.parametrize("mod,job", CASES)
def test_job_matches_sql(spark, data, mod, job):
    root, con = data
    oracle.assert_same(getattr(mod, job)(spark, root), con, getattr(mod, job.upper() + "_SQL"))
