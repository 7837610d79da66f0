"""Queries that can be expressed in plain SQL return the same rows as their reference SQL."""

import pytest

from shopreach.expected_sql import build_expected_sql
from shopreach.llm import queries
from tests.support import assert_rows_equal, run_sql


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_contamination, queries.exact_copies, queries.url_verdicts],
)
def test_query_matches_reference_sql(spark, sample_shop, query):
    columns, expected = run_sql(build_expected_sql(query.__name__), sample_shop)
    result = query(spark, sample_shop)
    assert result.columns == columns
    assert_rows_equal(result, expected)
