"""Check every query that has an exact result against a SQL or brute-force reference."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.brute_force import baskets, changes, exports, records, tables
from tests.support import assert_same_rows, collect_rows
from tillflow.queries import all_queries, sql_statements

QUERIES = all_queries()
STATEMENTS = sql_statements()
BRUTE_FORCE = {
    name: function
    for module in (exports, records, changes, baskets, tables)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def descending(values: list) -> list:
    return sorted(values, key=lambda value: (value is None, value), reverse=True)


# Maps each query with sorted output to its sort columns and a reference sort function.
EXPECTED_SORT_ORDERS = {
    "previous_month_category_sales": (["unit_sales"], descending),
    "previous_month_category_units": (["units"], descending),
    "category_sales_from_log": (["unit_sales"], descending),
    "previous_month_city_revenue": (["revenue"], descending),
    "replication_run_history": (["scheduled_time"], descending),
    "replica_audit_counts": (
        ["table_name", "cdc_operation"],
        lambda rows: sorted(rows, key=lambda row: (row[0], row[1] is None, row[1])),
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, dataset):
    """Map each selected query to its result future. Small queries leave most cores idle, so run them concurrently."""
    tests = [test for test in request.session.items if test.module is request.module]
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(
            lambda query: query(spark, dataset.folder).toArrow(), QUERIES[name]
        )
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(dataset, results, name):
    result = results[name].result()
    expected = dataset.sql(STATEMENTS[name])
    assert result.column_names == expected.column_names
    assert_same_rows(collect_rows(result), collect_rows(expected))


@pytest.mark.parametrize("name", BRUTE_FORCE)
def test_query_matches_brute_force(dataset, results, name):
    assert_same_rows(collect_rows(results[name].result()), BRUTE_FORCE[name](dataset))


@pytest.mark.parametrize("name", EXPECTED_SORT_ORDERS)
def test_query_output_is_sorted(results, name):
    columns, sort_fn = EXPECTED_SORT_ORDERS[name]
    values = [
        row if len(row) > 1 else row[0]
        for row in collect_rows(results[name].result().select(columns))
    ]
    assert values == sort_fn(values)
