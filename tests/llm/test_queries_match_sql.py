"""Test that corpus queries with a SQL equivalent return the same results as DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, get_column_types
from tidemark.llm import queries


@pytest.mark.parametrize(
    "query, statement, table",
    [
        (queries.warc_round_trip, queries.WARC_ROUND_TRIP_SQL, "pages"),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL, "documents"),
    ],
    ids=["warc_round_trip", "repeated_passages"],
)
def test_schema_and_rows_match_duckdb(spark, sample_dir, query, statement, table):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = pa.table(connection.sql(statement))
    actual = query(spark, sample_dir).toArrow()
    assert get_column_types(actual) == get_column_types(expected) and len(actual) > 0
    assert_same_rows(actual, expected)
