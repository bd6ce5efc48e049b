"""Tests that each query with reference SQL matches the result of running that SQL in DuckDB."""

import inspect
from pathlib import Path

import duckdb
import pytest

from gaugeflow.cli import get_named_queries
from gaugeflow.schema import TABLE_FIELDS
from tests.helpers import assert_same_rows

QUERIES = get_named_queries()
SQL_BY_QUERY = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL")
    for name, query in QUERIES.items()
    if hasattr(inspect.getmodule(query), f"{name.upper()}_SQL")
}


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def both_answers(request, run_ahead):
    data_dir = request.getfixturevalue(request.param)

    def run_spark_query(spark, name):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.columns, result_df.collect()

    # Run one query at a time on one thread: DuckDB's recursive queries are unreliable in parallel.
    def run_duckdb_query(name):
        with duckdb.connect(config={"threads": 1}) as conn:
            for table in TABLE_FIELDS:
                path = Path(data_dir, f"{table}.parquet")
                conn.read_parquet(str(path / "*" if path.is_dir() else path)).create(
                    table
                )
            expected = conn.sql(SQL_BY_QUERY[name])
            return expected.columns, expected.fetchall()

    get_spark_result = run_ahead(run_spark_query, SQL_BY_QUERY)
    return lambda name: (*get_spark_result(name), *run_duckdb_query(name))


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(both_answers, name):
    columns, rows, expected_columns, expected_rows = both_answers(name)

    assert expected_rows, "the comparison would prove nothing"
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
