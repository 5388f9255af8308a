"""Test corpus queries that have a SQL equivalent against brute-force reference queries in DuckDB."""

import pytest

from equity_engine.llm import queries, queries_sql
from tests.comparison import assert_same_rows, run_sql, run_queries_concurrently

SQL_BY_QUERY = {
    queries.documents_without_repeats: queries_sql.DOCUMENTS_WITHOUT_REPEATS,
    queries.nearest_vectors: queries_sql.NEAREST_VECTORS,
    queries.embedding_groups: queries_sql.EMBEDDING_GROUPS,
    queries.document_groups: queries_sql.DOCUMENT_GROUPS,
}


@pytest.fixture(scope="module")
def result_of(spark, sample_dir):
    return run_queries_concurrently(spark, sample_dir, *SQL_BY_QUERY)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(result_of, sample_dir, query):
    assert_same_rows(result_of(query), run_sql(sample_dir, SQL_BY_QUERY[query]))
