"""Test that exact-result jobs match their reference SQL and use scalable query plans, including staged queries."""

import pytest

from skyledger.plans import get_all_jobs
from skyledger.plans.expected import load_expected_sql, has_expected_sql
from tests.comparison import assert_same_table, recorded_plans, run_sql

JOBS = get_all_jobs()
JOBS_WITH_EXPECTED_SQL = [name for name, job in JOBS.items() if has_expected_sql(job)]
JOBS_WITHOUT_EXPECTED_SQL = [
    name for name in JOBS if name not in JOBS_WITH_EXPECTED_SQL
]

UNWANTED_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
def test_job_matches_expected_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    with recorded_plans(spark) as plans:
        assert_same_table(
            JOBS[name](spark, data_dir),
            run_sql(load_expected_sql(JOBS[name]), data_dir),
        )
    assert (
        plans
        and [operator for operator in UNWANTED_OPERATORS if operator in "".join(plans)]
        == []
    )


@pytest.mark.parametrize("name", JOBS_WITHOUT_EXPECTED_SQL)
def test_job_without_expected_sql_returns_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert JOBS[name](spark, empty_dir).collect() == []
