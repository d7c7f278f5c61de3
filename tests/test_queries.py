"""Check that every query with a SQL equivalent matches the DuckDB result."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from pushtide.plans.catalog import QUERIES, get_duckdb_sql
from tests.helpers import assert_same_rows, get_data_folder, run_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_duckdb_sql(name)]


@pytest.fixture(scope="module")
def folders(odd_dir, empty_dir) -> dict[str, str]:
    return {"odd": odd_dir, "empty": empty_dir, "captured": get_data_folder("sf0.001")}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected test. Planning dominates small queries, so run them concurrently."""

    def run_query(name, tables):
        return QUERIES[name](spark, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd", "captured", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_duckdb(results, folders, name, tables):
    expected = run_sql(get_duckdb_sql(name), folders[tables])
    assert expected.num_rows > 0 or tables != "odd"
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITH_SQL))
def test_query_without_sql_returns_no_rows_for_empty_input(results, name, tables):
    assert results[name, tables].result().num_rows == 0
