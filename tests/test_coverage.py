"""Flight numbers shared between tables."""

from __future__ import annotations

import pytest
from conftest import assert_matches_sql

from aerolake.plans import coverage


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_matches_sql(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(coverage.run_flight_number_coverage(spark, data_dir), coverage.FLIGHT_NUMBER_COVERAGE_SQL, data_dir)
