"""Test the CLI and the session's shared scratch directory."""

from datetime import date
from types import SimpleNamespace

import pytest

from rollcurve.cli import main
from rollcurve.folders import path_exists
from rollcurve.plans.sql import build_statement
from rollcurve.session import materialize, scratch_scope, get_shared_dir
from rollcurve.sinks.contract_tree import CSV_HEADER
from tests.compare import (
    assert_results_equal,
    create_duckdb_connection,
    run_reference_query,
    to_sorted_rows,
)
from tests.markets import MarketBuilder, make_line


def test_jobs_run_end_to_end_in_shared_warehouse(spark, tiny, warehouse):
    def run_cli(command: str) -> None:
        main(["--tables", tiny.root, "--warehouse", warehouse.root, *command.split()])

    run_cli("stream contracts")
    run_cli("series --rule open_interest --cycle hold_cycle --backadjusted")
    expected = run_reference_query(tiny.root, "hold_cycle_series")
    assert_results_equal(
        warehouse.read("series").select(expected.column_names), expected
    )

    run_cli("daily 2024-06-26")
    run_cli("compact")
    (compacted_dir,) = warehouse.bar_store.live_folders()
    assert all(
        compacted_dir.name in path for path in warehouse.bar_store.read().inputFiles()
    )
    assert_results_equal(
        warehouse.bar_store.read().drop("file_id"),
        run_reference_query(tiny.root, "inbox_merge"),
    )

    run_cli("query product_spec")
    assert_results_equal(
        warehouse.read("results/product_spec"),
        run_reference_query(tiny.root, "product_spec"),
    )


def test_series_builds_from_line_store_after_full_load(spark, tiny, warehouse):
    path_args = ["--tables", tiny.root, "--warehouse", warehouse.root]
    main([*path_args, "load", "2024-03-08", "--mode", "full"])
    main([*path_args, "series", "--from-line-store"])

    connection = create_duckdb_connection(tiny.root)
    loaded_file_ids_sql = f"SELECT file_id FROM ({build_statement('full_load_store')})"
    connection.sql(
        f"DELETE FROM deliveries WHERE file_id NOT IN ({loaded_file_ids_sql})"
    )
    expected = connection.sql(build_statement("continuous_series")).to_arrow_table()
    assert_results_equal(
        warehouse.read("series").select(expected.column_names), expected
    )


def build_single_day_market(*contracts: str) -> MarketBuilder:
    market = MarketBuilder()
    for contract in contracts:
        market.product(contract[:-5], "H", 2024)
        market.deliver(contract, [make_line(date(2024, 1, 2), 1)])
    return market


def test_jobs_pick_up_deliveries_landed_since_last_run(spark, tmp_path, warehouse):
    def run_and_get_closes(command: str, table: str) -> set[float]:
        main(
            [
                "--tables",
                market.write(spark, tmp_path).root,
                "--warehouse",
                warehouse.root,
                *command.split(),
            ]
        )
        return {row.close_price for row in warehouse.read(table).collect()}

    market = build_single_day_market("DH2024")
    market.drop_in_inbox(
        "DH2024", f"{CSV_HEADER}\n2024-01-02,,,,2,,,,", run_id=1, minute=-5
    )
    assert (
        run_and_get_closes("daily 2024-06-26", "market_reports")
        == run_and_get_closes("series", "series")
        == {2}
    )
    table_by_command = {
        "series": "series",
        "report 2024-06-26": "market_reports",
        "daily 2024-06-26": "market_reports",
    }
    for close, job in enumerate(table_by_command.items(), 5):
        market.deliver(
            "DH2024", [make_line(date(2024, 1, 2), close)], run_id=2, minute=close
        )
        assert run_and_get_closes(*job) == {close}


def test_export_round_trip_includes_underscore_prefixed_files(
    spark, tmp_path, warehouse
):
    tables = build_single_day_market("DH2024", "_XH2024").write(spark, tmp_path)
    main(["--tables", tables.root, "--warehouse", f"{tmp_path}/tree", "export"])
    for job in ("ingest", "refresh"):
        main(["--warehouse", warehouse.root, job, f"{tmp_path}/tree", "7"])
    for df in (warehouse.read("inbox_lines"), warehouse.bar_store.read()):
        assert to_sorted_rows(df, "contract") == [("DH2024",), ("_XH2024",)]


def test_jobs_filter_to_requested_symbols(spark, tmp_path, warehouse):
    tables = build_single_day_market("DH2024", "EH2024").write(spark, tmp_path)
    path_args = ["--tables", tables.root, "--warehouse", warehouse.root]
    main([*path_args, "series", "--symbols", "E", "UNKNOWN"])
    assert to_sorted_rows(warehouse.read("series"), "contract") == [("EH2024",)]
    main(
        [*path_args, "chart", "D", "--rule", "exp_month", "--daily-labels", "d.M.yyyy"]
    )
    expected = [
        ("D", "exp_month", label) for label in ("2.1.2024", "Jan 2024", "Jan 24'")
    ]
    assert (
        to_sorted_rows(warehouse.read("charts"), "symbol", "roll_rule", "axis_label")
        == expected
    )


@pytest.mark.parametrize(
    "command", ["query no_such_query", "report yesterday", "series --rule open_interes"]
)
def test_rejects_invalid_arguments(tmp_path, command):
    with pytest.raises(SystemExit):
        main(["--warehouse", str(tmp_path), *command.split()])


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_dir(spark).removeprefix("file:") in path for path in files
    )


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    unscoped_files = materialize(spark.range(3)).inputFiles()
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(3)).inputFiles()
    assert all(path_exists(spark, path) for path in unscoped_files)
    assert scoped_files and not any(path_exists(spark, path) for path in scoped_files)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
