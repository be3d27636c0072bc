"""Check that reports expressible in SQL match their reference queries."""

import pytest

from skyledger.llm import reports
from skyledger.plans.expected import load_expected_sql
from tests.comparison import assert_same_table, run_sql


@pytest.mark.parametrize(
    "report",
    [
        reports.exact_copies,
        reports.repeated_passages,
        reports.near_duplicate_groups,
        reports.benchmark_contamination,
    ],
)
def test_report_matches_reference_sql(spark, sample_dir, report):
    assert_same_table(
        report(spark, sample_dir), run_sql(load_expected_sql(report), sample_dir)
    )
