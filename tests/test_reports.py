"""Test the report and request jobs: snapshots, snapshot ordering, restarts and backfills."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from rollcurve.jobs.requests import serve_requests
from rollcurve.operators.bars import current_bars, get_latest_files
from rollcurve.operators.chains import get_stored_chain_entries
from tests.compare import assert_results_equal, run_reference_query, to_sorted_rows


def get_snapshot_path(warehouse, report_date: date) -> Path:
    return Path(warehouse.locations("market_reports")[str(report_date)])


def test_replace_snapshot_overwrites_only_target_date(spark, warehouse):
    def write_snapshot(day: int, num_rows: int):
        snapshot_df = spark.range(num_rows).selectExpr(
            f"DATE'2024-01-0{day}' AS report_date", "id"
        )
        return to_sorted_rows(
            warehouse.replace_snapshot("pages", date(2024, 1, day), snapshot_df)
        )

    write_snapshot(1, 1), write_snapshot(2, 3), write_snapshot(3, 3)
    assert write_snapshot(2, 1) == [(date(2024, 1, 2), 0)]
    assert write_snapshot(3, 0) == []
    assert to_sorted_rows(
        warehouse.read("pages", "report_date DATE, id BIGINT"), "day(report_date)"
    ) == [(1,), (2,)]


def test_serve_requests_reports_invalid_requests(hostile, warehouse):
    result = serve_requests(
        hostile.requests, current_bars(hostile.deliveries, hostile.lines), warehouse
    )
    assert_results_equal(
        result.problems, run_reference_query(hostile.root, "request_problems")
    )


def test_full_year_range_returns_only_stored_contracts(spark):
    specs_df = spark.sql("VALUES ('D', 'ZH', 0, 9999), ('X', 'H', 0, 9999)")
    specs_df = specs_df.toDF("symbol", "month_cycle", "first_year", "last_year")
    bars_df = spark.sql(
        "VALUES ('DH2024'), ('DH2024'), ('DZ2024'), ('DM2024'), ('DH20XX'), ('DH0007') AS b(contract)"
    )
    entries = get_stored_chain_entries(specs_df, bars_df).orderBy("place").collect()
    assert [entry.contract for entry in entries] == ["DH0007", "DZ2024", "DH2024"]


def test_failed_write_preserves_existing_rows(spark, warehouse):
    report_date_expr = "DATE'2024-01-01' AS report_date"
    existing_df = spark.range(2).selectExpr(report_date_expr, "id")
    failing_df = spark.range(10, 90, numPartitions=4).selectExpr(
        report_date_expr, "id DIV (89 - id) AS id"
    )
    writers = {
        "whole": lambda df: warehouse.replace_table("whole", df),
        "dated": lambda df: warehouse.replace_snapshot("dated", date(2024, 1, 1), df),
        "parts": lambda df: warehouse.replace_partitions(
            "parts", "report_date", [date(2024, 1, 1)], df
        ),
    }
    for table, write in writers.items():
        write(existing_df)
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            write(failing_df)
        assert to_sorted_rows(warehouse.read(table)) == to_sorted_rows(existing_df)
        write(existing_df.limit(0))
        assert warehouse.read(table, existing_df.schema).isEmpty()
    assert sorted(warehouse.superseded()) == [
        warehouse.path(f"{table}/v000001") for table in sorted(writers)
    ]
