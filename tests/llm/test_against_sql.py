import duckdb
import pytest

from lenslake.llm import queries, queries_sql
from tests.support.assertions import assert_same_rows

REFERENCE_SQL = {
    queries.repeated_lines: queries_sql.LINE_DEDUP_SQL,
    queries.repeated_passages: queries_sql.SUBSTRING_DEDUP_SQL,
    queries.exact_duplicates: queries_sql.EXACT_DEDUP_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(REFERENCE_SQL[query])
        result = query(spark, data_dir)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())
