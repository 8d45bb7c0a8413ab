"""Check the exact deduplication queries against DuckDB, on a sample too large for a pure Python reference."""

import duckdb
import pyarrow as pa
import pytest

from poolstay.llm import plain_sql, queries
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.repeats_removed, plain_sql.REPEATS_REMOVED_SQL),
        (queries.near_duplicate_documents, plain_sql.NEAR_DUPLICATE_DOCUMENTS_SQL),
    ],
    ids=["repeats_removed", "near_duplicate_documents"],
)
def test_query_matches_reference_sql(spark, sample, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = pa.table(connection.sql(statement))
    assert_same_rows(query(spark, sample), expected)
