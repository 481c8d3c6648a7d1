"""Check that every query with reference SQL returns exactly the same result as DuckDB."""

import pytest

from flagfall.crosscheck import get_query_sql
from flagfall.registry import get_registered_queries
from flagfall.session import run_concurrently
from tests.comparing import assert_matches_sql

QUERIES = {
    name: query
    for name, query in get_registered_queries().items()
    if get_query_sql(query)
}


@pytest.mark.parametrize("query", list(QUERIES.values()), ids=list(QUERIES))
def test_query_matches_reference_sql(spark, small_tables, awkward_tables, query):
    def assert_parity(data_dir):
        assert_matches_sql(query(spark, data_dir), get_query_sql(query), data_dir)

    run_concurrently(
        spark,
        lambda: assert_parity(small_tables),
        lambda: assert_parity(awkward_tables),
    )
