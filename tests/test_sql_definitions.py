"""Check that every job with a SQL definition returns the same rows as that SQL in DuckDB."""

import re

import pytest

from fitwright.catalog import all_jobs
from fitwright.plans import sql_definition
from tests.support import assert_same_table, physical_plan, run_sql, running_ahead

# Cartesian products, nested loop joins and row-at-a-time Python UDFs.
SLOW_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
JOBS = {name: job for name, job in all_jobs().items() if sql_definition(job)}


@pytest.fixture(scope="module")
def outcomes(request, spark, tables, awkward_tables):
    def run_job_and_sql(name: str, data: str):
        tables_dir = {"plain": tables, "awkward": awkward_tables}[data]
        job = JOBS[name]
        result_df = job(spark, tables_dir)
        return (
            result_df.toArrow(),
            run_sql(sql_definition(job), tables_dir),
            physical_plan(result_df),
        )

    with running_ahead(request, run_job_and_sql) as futures:
        yield futures


@pytest.mark.parametrize("data", ["plain", "awkward"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_definition(request, outcomes, name, data):
    actual, expected, plan = outcomes[request.node.nodeid].result()
    assert expected.num_rows > 0, f"the {data} tables give {name} nothing to do"
    assert_same_table(actual, expected)
    assert not re.search(SLOW_OPERATORS, plan)
