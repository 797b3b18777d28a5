"""Tests that every query and job handles empty input tables."""

import pytest

from strikelens.cli import get_named_plans

FIXED_ROW_COUNTS = {
    "row_counts": 5,
    "risk_report_job": 7,
    "approx_distinct_contracts": 1,
}


@pytest.mark.parametrize("name", get_named_plans())
def test_empty_input_returns_expected_row_count(spark, empty_dir, name):
    assert len(
        get_named_plans()[name](spark, empty_dir).collect()
    ) == FIXED_ROW_COUNTS.get(name, 0)
