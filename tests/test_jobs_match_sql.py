"""Check that each job with a reference SQL query matches it and has a scalable physical plan."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from riskloom.cli import find_jobs
from tests.support import assert_matches_sql, physical_plan, stored_plans


def _get_reference_sql(job) -> str | None:
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


JOBS = {name: job for name, job in find_jobs().items() if _get_reference_sql(job)}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, data_dir, name):
    with stored_plans(spark) as plans:
        result = JOBS[name](spark, data_dir)
    assert_matches_sql(result, _get_reference_sql(JOBS[name]), data_dir)
    for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert not any(operator in plan for plan in [*plans, physical_plan(result)])


def test_reference_sql_coverage_does_not_regress():
    assert len(JOBS) >= 76
