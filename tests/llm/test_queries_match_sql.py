"""Tests that corpus queries with a SQL equivalent return the same rows as DuckDB."""

import pytest

from lendcart.llm import queries, queries_sql
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    queries.url_filter: queries_sql.URL_VERDICTS_SQL,
    queries.decontamination: queries_sql.BENCHMARK_HITS_SQL,
    queries.jaccard_join: queries_sql.DUPLICATE_CLUSTERS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql_on_sample_tables(spark, medium_dir, query):
    assert_matches_sql(query(spark, medium_dir), SQL_BY_QUERY[query], medium_dir)
