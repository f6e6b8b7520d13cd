"""Every job that SQL can state equals its reference query run by DuckDB on the same tables."""

import pytest

from claimscope.plans.catalog import job, reference_sql
from tests.oracle import assert_same

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_small_tables(spark, small_dir, name):
    assert_same(job(name)(spark, small_dir), SQL[name], small_dir, rel=1e-6)


@pytest.mark.parametrize("name", sorted(SQL))
def test_odd_rows(spark, odd_dir, name):
    assert_same(job(name)(spark, odd_dir), SQL[name], odd_dir, rel=1e-6)
