"""Test that every deterministic query matches its reference SQL."""

import pytest

from riskloom.plans.catalog import QUERIES
from riskloom.plans.sql import has_sql, load_sql
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
# One query per main program is checked against the full tables on every test run.
MAIN_QUERIES = ("land_raw_dataset", "scaler_fit", "refresh_dashboard")


@pytest.mark.parametrize(
    "name",
    [
        pytest.param(n, marks=() if n in MAIN_QUERIES else pytest.mark.slow)
        for n in QUERIES_WITH_SQL
    ],
)
def test_query_matches_reference_sql_on_full_tables(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), load_sql(name), data_dir)
