"""Every job with expected-result SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

from formgrid.plans import jobs
from formgrid.plans.oracle import ORACLE_SQL
from tests.compare import assert_same, duckdb_rows


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_expected_sql(spark, tables_small, name):
    df = getattr(jobs, name)(spark, tables_small)
    expected = duckdb_rows(tables_small, ORACLE_SQL[name])
    assert_same(df.collect(), expected)


@pytest.mark.parametrize("name", ["unpivot_balance", "scan_files", "filter_contains", "pending_files"])
def test_job_matches_expected_sql_on_odd_tables(spark, tables_odd, name):
    df = getattr(jobs, name)(spark, tables_odd)
    assert_same(df.collect(), duckdb_rows(tables_odd, ORACLE_SQL[name]))
