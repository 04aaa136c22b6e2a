"""Test that every query with a SQL definition matches that definition's result, even on dirty data."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from fundstrata.catalog import all_queries, sql_definition
from tests.support import assert_same_result, run_sql, collect_tuples

QUERIES = all_queries()
QUERY_NAMES_WITH_SQL = [
    name for name, query in QUERIES.items() if sql_definition(query)
]


@pytest.fixture(scope="module")
def results(request, spark, rough_data) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since stage scheduling dominates runtime on small data."""
    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(lambda name: QUERIES[name](spark, rough_data).toArrow(), name)
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERY_NAMES_WITH_SQL)
def test_query_matches_sql_definition(results, rough_data, name):
    expected = run_sql(sql_definition(QUERIES[name]), rough_data)
    assert expected.num_rows
    assert_same_result(results[name].result(), expected)


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("request_plan", ["api_domain", "target_table"]),
        ("failure_report", ["status", "endpoint_url"]),
    ],
)
def test_sort_order_matches_sql_definition(results, rough_data, name, order):
    expected = run_sql(sql_definition(QUERIES[name]), rough_data)
    assert collect_tuples(results[name].result().select(order)) == collect_tuples(
        expected.select(order)
    )
