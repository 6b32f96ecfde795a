"""Tests that each stream matches the batch result when fed shuffled micro-batches and restarted after a failure."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from rollcurve.sinks.keyed_table import MAX_LIVE_FOLDERS
from rollcurve.sources.tables import MarketTables
from rollcurve.streaming import boards, ingest, refresh
from tests.compare import assert_results_equal, run_reference_query, to_sorted_rows
from tests.faults import stopped_at_write


@pytest.fixture
def in_batches(hostile, tmp_path):
    def create_stream(table_name: str, num_batches: int = 3):
        source_table = pq.read_table(f"{hostile.root}/{table_name}.parquet")
        (tmp_path / f"{table_name}.parquet").mkdir()
        for batch_index, row_indices in enumerate(
            np.array_split(
                np.random.default_rng(0).permutation(len(source_table)), num_batches
            )
        ):
            pq.write_table(
                source_table.take(row_indices),
                tmp_path / f"{table_name}.parquet/{batch_index}.parquet",
            )
        return MarketTables(hostile.spark, str(tmp_path)).stream(
            table_name, files_per_batch=1
        )

    return create_stream


def test_contract_refresh(hostile, in_batches, warehouse):
    deliveries_stream = in_batches("deliveries")
    with stopped_at_write("bar_store", skip=1):
        refresh.refresh_contracts(deliveries_stream, hostile, warehouse)
    with stopped_at_write("bar_store", after=True):
        refresh.refresh_contracts(deliveries_stream, hostile, warehouse)
    refresh.refresh_contracts(deliveries_stream, hostile, warehouse)
    assert_results_equal(
        warehouse.bar_store.read().drop("from_inbox"),
        run_reference_query(hostile.root, "stream_contract_refresh"),
    )


def test_folder_count_stays_bounded_across_many_batches_and_restart(
    hostile, in_batches, warehouse
):
    deliveries_stream = in_batches("deliveries", num_batches=30)
    with stopped_at_write("bar_store", skip=17):
        refresh.refresh_contracts(deliveries_stream, hostile, warehouse)
    refresh.refresh_contracts(deliveries_stream, hostile, warehouse)
    assert len(warehouse.bar_store.live_folders()) <= MAX_LIVE_FOLDERS
    assert (
        len(list(Path(warehouse.bar_store.root).iterdir())) <= 2 * MAX_LIVE_FOLDERS + 1
    )
    assert_results_equal(
        warehouse.bar_store.read().drop("from_inbox"),
        run_reference_query(hostile.root, "stream_contract_refresh"),
    )


def test_inbox_ingest(hostile, in_batches, warehouse):
    files_stream = in_batches("inbox_files")
    with stopped_at_write("file_ledger", skip=1):
        ingest.ingest_stream(files_stream, warehouse)
    ingest.ingest_stream(files_stream, warehouse)
    assert_results_equal(
        ingest.read_file_ledger(warehouse),
        run_reference_query(hostile.root, "stream_inbox_ingest"),
    )
    for table_name, query_name in (
        (ingest.STREAMED_LINES_TABLE, "inbox_ingest"),
        (ingest.STREAMED_QUARANTINE_TABLE, "inbox_quarantine"),
    ):
        assert_results_equal(
            hostile.spark.read.parquet(warehouse.path(table_name)).drop("batch_id"),
            run_reference_query(hostile.root, query_name),
        )


def test_report_refresh_recovers_from_failure_between_store_and_report_writes(
    hostile, in_batches, warehouse
):
    files_stream = in_batches("inbox_files", num_batches=2)
    with stopped_at_write("live_report/000003"):
        refresh.refresh_report(files_stream, hostile, warehouse)
    refresh.refresh_report(files_stream, hostile, warehouse)
    assert_results_equal(
        warehouse.live_report.read(),
        run_reference_query(hostile.root, "stream_report_refresh"),
    )
    batch_keys_glob = warehouse.path("live_report/*-from00000[1-9]-*/*-keys")
    rebuilt_keys_df = hostile.spark.read.option("recursiveFileLookup", True).parquet(
        batch_keys_glob
    )
    assert rebuilt_keys_df.filter("symbol = 'LA'").isEmpty()


def test_replaying_roll_alerts_reproduces_schedule(hostile, in_batches, warehouse):
    deliveries_stream = in_batches("deliveries")
    with stopped_at_write("live_rolls/000002", after=True):
        refresh.monitor_rolls(deliveries_stream, hostile, warehouse)
    refresh.monitor_rolls(deliveries_stream, hostile, warehouse)
    schedule_df = warehouse.live_rolls.read()
    assert_results_equal(
        schedule_df, run_reference_query(hostile.root, "stream_roll_alerts")
    )

    alerts = refresh.read_roll_alerts(warehouse).orderBy("batch_id").collect()
    assert {alert.alert for alert in alerts} == {"added", "moved", "withdrawn"}
    replayed_dates = {}
    for alert in alerts:
        roll_key = (alert.from_contract, alert.to_contract)
        assert replayed_dates.get(roll_key) == alert.old_date
        replayed_dates[roll_key] = alert.new_date
    active_rolls = sorted(
        (*roll_key, roll_date)
        for roll_key, roll_date in replayed_dates.items()
        if roll_date
    )
    assert active_rolls == to_sorted_rows(
        schedule_df, "from_contract", "to_contract", "roll_date"
    )


def test_latest_quotes(hostile, in_batches, warehouse):
    lines_stream = in_batches("contract_bars")
    with stopped_at_write("quote_board", skip=1):
        boards.maintain_quote_board(lines_stream, hostile, warehouse)
    boards.maintain_quote_board(lines_stream, hostile, warehouse)
    assert_results_equal(
        warehouse.quote_board.read(),
        run_reference_query(hostile.root, "stream_latest_quotes"),
    )


def test_delivery_monitor_deduplicates_late_duplicates(
    hostile, in_batches, tmp_path, warehouse
):
    deliveries_stream = in_batches("deliveries")
    with stopped_at_write("delivery_windows", skip=1, after=True):
        boards.monitor_deliveries(deliveries_stream, warehouse)
    boards.monitor_deliveries(deliveries_stream, warehouse)
    shutil.copy(
        Path(hostile.root, "deliveries.parquet"),
        tmp_path / "deliveries.parquet/again.parquet",
    )
    boards.monitor_deliveries(deliveries_stream, warehouse)
    assert_results_equal(
        warehouse.delivery_windows.read(),
        run_reference_query(hostile.root, "stream_delivery_monitor"),
    )


def test_window_is_flagged_only_when_file_count_exceeds_limit(spark):
    deliveries_df = spark.range(4001).selectExpr(
        "id AS file_id",
        "TIMESTAMP_NTZ'2024-01-01 00:00' + id % 2 * INTERVAL 10 MINUTES AS fetched_at",
    )
    windows_df = boards.delivery_windows(
        deliveries_df.selectExpr("*", "fetched_at AS landed_at")
    )
    assert to_sorted_rows(windows_df, "file_count", "over_limit") == [
        (2000, False),
        (2001, True),
    ]
