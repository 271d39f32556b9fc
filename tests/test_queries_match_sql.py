"""Tests that every query with reference SQL exactly matches that SQL's result in DuckDB."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tests.compare import assert_same_rows, get_column_types, to_sorted_rows, run_sql
from tests.support import lowered_limits
from tidemark.plans import catalogue

QUERIES = catalogue()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(
    scope="module", params=["sample", "hostile", "hostile, low limits", "empty"]
)
def started(request, spark):
    """Submit the selected queries to a thread pool; yield the data directory and the futures."""
    dataset, _, low_limits = request.param.partition(",")
    data_dir = request.getfixturevalue(f"{dataset}_dir")
    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if "started" in test.fixturenames
        and test.callspec.params["started"] == request.param
    ]

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with lowered_limits(spark) if low_limits else nullcontext(), ThreadPoolExecutor(
        4
    ) as pool:
        yield data_dir, {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_schema_and_rows_match_reference_sql(started, empty_dir, name):
    data_dir, futures = started
    actual = futures.pop(name).result()
    expected = run_sql(SQL_STATEMENTS[name], data_dir)
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected)
    assert len(actual) > 0 or data_dir == empty_dir


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in SQL_STATEMENTS]
)
def test_queries_without_reference_sql_handle_empty_tables(spark, empty_dir, name):
    expected = [("all", 0, 0, 0)] if name == "approx_distinct_counts" else []
    assert to_sorted_rows(QUERIES[name](spark, empty_dir)) == expected
