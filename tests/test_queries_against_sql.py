"""Test that every query with a reference SQL statement matches DuckDB's result."""

import pytest

from tallygate.queries.catalog import all_queries
from tallygate.queries.sql import has_statement
from tests.support import (
    assert_rows_equal,
    get_executed_plans,
    started,
    run_named_statement,
)

QUERIES = {name: query for name, query in all_queries().items() if has_statement(name)}

# Non-deterministic or free-text columns, excluded from the comparison.
COLUMNS_NOT_IN_SQL = {
    "error_run_rollback": {"error_message"},
    "quarantine_run": {"run_id"},
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "collect_list",
)


@pytest.fixture(scope="module")
def result_of(request, spark, folder):
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    queries = dict.fromkeys(
        QUERIES[test.callspec.params["name"]] for test in selected_tests
    )
    existing_plans = set(get_executed_plans(spark))
    with started(queries, spark, folder) as get_result:
        yield get_result
    # The final plan of a query that writes is just a scan, so check intermediate plans too.
    for plan in set(get_executed_plans(spark)) - existing_plans:
        assert not [
            operator for operator in UNSCALABLE_OPERATORS if operator in plan
        ], plan


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(result_of, folder, empty_folder, name):
    actual, plan = result_of(QUERIES[name])
    expected = run_named_statement(folder, name)

    assert len(actual) == len(expected)
    if expected:
        columns = expected[0]._fields
        assert set(actual[0]._fields) - COLUMNS_NOT_IN_SQL.get(name, set()) == set(
            columns
        )
        assert_rows_equal(
            [[getattr(row, column) for column in columns] for row in actual], expected
        )
    else:
        assert folder == empty_folder, "the tables give this query nothing to find"
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
