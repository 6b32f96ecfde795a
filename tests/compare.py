"""Helpers for comparing results regardless of row order."""

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from rollcurve.plans.sql import build_statement
from rollcurve.schemas import INPUT_SCHEMAS


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database loaded with the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in INPUT_SCHEMAS:
        connection.sql(
            f"CREATE TABLE {table_name} AS FROM read_parquet('{data_dir}/{table_name}.parquet')"
        )
    return connection


def run_reference_query(data_dir: str, query_name: str) -> pa.Table:
    """Run the named SQL query in DuckDB against the tables in ``data_dir``."""
    return (
        create_duckdb_connection(data_dir)
        .sql(build_statement(query_name))
        .to_arrow_table()
    )


def get_expected_rows(data_dir: str, query_name: str) -> list[tuple]:
    """Return the same rows as ``run_reference_query``, as sorted tuples."""
    return (
        create_duckdb_connection(data_dir)
        .sql(build_statement(query_name))
        .order("ALL")
        .fetchall()
    )


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match. Doubles are compared with a tolerance; NaN is distinct from null."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    pd.testing.assert_frame_equal(
        _sorted(actual), _sorted(expected), rtol=1e-9, atol=1e-9
    )
    assert [column.null_count for column in actual.columns] == [
        column.null_count for column in expected.columns
    ]


def to_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _sorted(table: pa.Table) -> pd.DataFrame:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    ).to_pandas(date_as_object=False)
