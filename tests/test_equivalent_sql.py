"""Test that each query with a SQL equivalent returns the same columns and rows as that SQL."""

import pytest

from kinloom.analytics import equivalent_sql as analytics_sql
from kinloom.plans import equivalent_sql as plans_sql
from kinloom.streaming import equivalent_sql as streaming_sql
from tests.support import QUERIES, assert_rows_equal, sql_rows

STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (plans_sql, streaming_sql, analytics_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_equivalent_sql(spark, data_dir, name):
    expected = sql_rows(data_dir, STATEMENTS[name])
    actual_df = QUERIES[name](spark, data_dir)
    assert actual_df.columns == list(expected[0])
    assert_rows_equal(actual_df, expected)
