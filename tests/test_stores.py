"""Tests for keyed tables and load jobs: overwriting by key, reruns and recovery from interrupted writes."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from rollcurve.session import materialize
from rollcurve.sinks.keyed_table import KeyedTable
from tests.compare import to_sorted_rows
from tests.faults import new_session_with_conf, stopped_at_write


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    table = KeyedTable(
        spark, str(tmp_path / "table"), "name STRING", "name STRING, n INT", ["name"]
    )
    assert not table.exists() and table.read().isEmpty()
    table.upsert(values(table, "('a', 1), ('a', 2), ('b', 3), ('c', 4)"))
    return table


def values(table: KeyedTable, rows_sql: str):
    return table.spark.sql(f"VALUES {rows_sql} AS listed(name, n)")


def get_parquet_file_mtimes(directory: str) -> set[tuple[Path, int]]:
    return {
        (path, path.stat().st_mtime_ns) for path in Path(directory).rglob("*.parquet")
    }


def test_replace_overwrites_or_deletes_all_rows_for_key(table):
    table.replace(
        values(table, "('a', 0), ('b', 0)"), lambda _: values(table, "('a', 9)")
    )
    assert to_sorted_rows(table.read()) == [("a", 9), ("c", 4)]
    assert to_sorted_rows(table.read_keys()) == [("a",), ("b",), ("c",)]


def test_uncommitted_folder_is_ignored(table):
    original_rows = to_sorted_rows(table.read())
    table.replace_all(values(table, "('a', 0)"), lambda _: values(table, "('a', 9)"))
    Path(table.root, table.live_folders()[-1].name, "_SUCCESS").unlink()
    with stopped_at_write(table.root):
        table.upsert(values(table, "('a', 9)"))
    assert to_sorted_rows(table.read()) == original_rows
    table.upsert(values(table, "('a', 9)"))
    assert to_sorted_rows(table.read()) == [("a", 9), ("b", 3), ("c", 4)]


def test_empty_upsert_writes_no_folder(table):
    table.upsert(values(table, "('a', 9)").limit(0))
    assert len(list(Path(table.root).iterdir())) == 1


def test_compaction_recovers_from_interruption_and_deletes_only_current_run_folders(
    table,
):
    next_run_table = replace(table, own_folders=set())
    next_run_table.upsert(values(table, "('a', 9)"))
    with stopped_at_write(table.root):
        next_run_table.compact()
    assert to_sorted_rows(table.read()) == [("a", 9), ("b", 3), ("c", 4)]
    next_run_table.compact()
    assert to_sorted_rows(table.read()) == [("a", 9), ("b", 3), ("c", 4)]
    assert all("000003-from000001" in path for path in table.read().inputFiles())
    assert sorted(path.name[:6] for path in Path(table.root).iterdir()) == [
        "000001",
        "000003",
    ]
    assert [Path(path).name[:6] for path in table.superseded()] == ["000001"]


@pytest.fixture(scope="module")
def large_table(spark, tmp_path_factory) -> KeyedTable:
    """Build a skewed table with a million keys, where one hot key holds a third of the rows."""
    session = new_session_with_conf(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}
    )
    table = KeyedTable(
        session,
        str(tmp_path_factory.mktemp("large")),
        "name STRING",
        "name STRING, n INT",
        ["name"],
    )
    name_expr = "IF(id % 3 = 0, 'KX', upper(md5(STRING(id)))) AS name"
    table.upsert(session.range(1_500_000).selectExpr(name_expr, "INT(id) AS n"))
    return table


@pytest.mark.parametrize("names", [1, 10, 5000])
def test_read_groups_prunes_files(large_table, names):
    groups_df = materialize(large_table.read_keys().orderBy("name").limit(names))
    result_df = large_table.read_groups(groups_df)
    scanned_files = [
        path for path in result_df.inputFiles() if large_table.root in path
    ]
    assert (
        result_df.count() == names
        and len(scanned_files) <= len(large_table.read().inputFiles()) / 20
    )


def test_skewed_group_is_written_by_multiple_tasks(large_table):
    assert (
        len(
            large_table.read_groups(
                large_table.spark.sql("SELECT 'KX' AS name")
            ).inputFiles()
        )
        > 1
    )


@pytest.mark.parametrize("others", [0, 2000])
def test_read_groups_handles_small_and_large_group_sets(spark, table, others):
    groups_df = spark.range(others + 1).selectExpr(
        "IF(id = 0, 'b', STRING(id)) AS name"
    )
    assert to_sorted_rows(table.read_groups(groups_df)) == [("b", 3)]
