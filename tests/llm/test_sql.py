"""Tests for corpus queries against their DuckDB reference SQL."""

import duckdb
import pytest

from chatdigest.llm import queries, sql
from tests.support import assert_results_equal

REFERENCE_SQL = {
    queries.benchmark_contamination: sql.CONTAINED_ITEMS_SQL,
    queries.jaccard_groups: sql.JACCARD_GROUPS_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        assert_results_equal(
            query(spark, sample_dir),
            connection.sql(REFERENCE_SQL[query]).to_arrow_table(),
        )
