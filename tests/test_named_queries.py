"""Tests that check each named query against its reference SQL and on empty tables."""

import pytest

from airtide.plans import sql
from airtide.plans.catalog import discover_queries
from tests.compare import assert_same_rows, run_reference_query

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if sql.has_statement(name)]


@pytest.mark.parametrize("tables", ["awkward", "small"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_result_matches_reference_sql(spark, request, name, tables):
    input_dir = request.getfixturevalue(tables)
    expected = run_reference_query(name, input_dir)
    assert len(expected) > 0
    assert_same_rows(QUERIES[name](spark, input_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows_except_for_profile_queries(spark, nothing, name):
    result_df = QUERIES[name](spark, nothing)
    if name in ("readings_profile", "feature_aqi_correlation"):
        assert_same_rows(result_df, run_reference_query(name, nothing))
    else:
        assert result_df.collect() == []
