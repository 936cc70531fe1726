"""Check that text queries expressible in SQL match their SQL definitions."""

import pytest

from tallyhouse.definitions import get_definition
from tallyhouse.llm import queries
from tests.support import assert_matches_sql


@pytest.mark.parametrize("query", [queries.archived_pages, queries.benchmark_overlap])
def test_query_matches_sql_definition(spark, data_dir, query):
    assert (
        assert_matches_sql(
            query(spark, data_dir), get_definition(query.__name__), data_dir
        )
        > 0
    )
