"""Tests that queries match pure-Python (no SQL) reference implementations on edge-case data."""

import inspect

import pytest

from gaugeflow.cli import get_named_queries
from tests.helpers import assert_same_rows
from tests.row_by_row import model_reports, predictions, readings
from tests.row_by_row.tables import InMemoryTables

QUERIES = get_named_queries()
REFERENCE_IMPLEMENTATIONS = {
    name: function
    for module in (model_reports, predictions, readings)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


@pytest.fixture(scope="module")
def odd_rows(odd_dir):
    return InMemoryTables(odd_dir)


@pytest.fixture(scope="module")
def rows_of(run_ahead, odd_dir):
    return run_ahead(
        lambda spark, name: QUERIES[name](spark, odd_dir).collect(),
        REFERENCE_IMPLEMENTATIONS,
    )


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_python_reference(rows_of, odd_rows, name):
    expected = list(REFERENCE_IMPLEMENTATIONS[name](odd_rows))
    assert expected, "the comparison would prove nothing"
    assert_same_rows(rows_of(name), expected)
