"""Test that each corpus query with a reference SQL statement returns the same rows as DuckDB."""

import duckdb
import pytest

from rollcurve.llm import queries
from rollcurve.llm.sql import load_sql
from tests.compare import assert_results_equal


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicates",
        "benchmark_contamination",
        "repeated_passages",
        "repeated_lines",
    ],
)
def test_query_matches_reference_sql(spark, tiny, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.sql(
            f"CREATE VIEW {table} AS FROM read_parquet('{tiny.root}/{table}.parquet')"
        )
    assert_results_equal(
        getattr(queries, name)(spark, tiny.root),
        connection.sql(load_sql(name)).to_arrow_table(),
    )
