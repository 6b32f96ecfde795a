"""Tests for reading contract files and the two CSV dimension tables. The malformed inputs are synthetic."""

import csv
from datetime import date

import pytest
from rollcurve.operators.bars import get_latest_files
from rollcurve.sinks.contract_tree import (
    CSV_HEADER,
    read_contract_tree,
    write_contract_tree,
)
from rollcurve.sources.dimension_csv import read_products_csv
from tests.compare import to_sorted_rows
from tests.markets import MarketBuilder, make_line


def write_csv(path, *records, line_terminator: str = "\n") -> str:
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_terminator).writerows(records)
    return str(path)


def test_contract_tree_writes_one_file_per_contract_and_overwrites_it(spark, tmp_path):
    builder, root = MarketBuilder(), tmp_path / "tree"
    builder.deliver(
        "DH2024", [make_line(date(2024, 1, 2), 1), make_line(date(2024, 1, 3), 2)]
    )
    builder.deliver("_XH2024", [make_line(date(2024, 1, 2), 1e-9)])
    builder.deliver("../H2024", [make_line(date(2024, 1, 2), 1)])
    builder.deliver("DM2024", [])
    for _ in range(2):
        tables = builder.write(spark, tmp_path)
        assert (
            write_contract_tree(
                get_latest_files(tables.deliveries), tables.lines, root.as_uri()
            )
            == 3
        )
        builder.deliver(
            "DH2024", [make_line(None, 5), make_line(date(2024, 1, 2), 3)], run_id=2
        )

    file_names = sorted(path.name for path in root.rglob("*") if path.is_file())
    assert file_names == ["DH2024.csv", "DM2024.csv", "_XH2024.csv"]
    assert (
        root / "raw_csv/futures/D/daily/DM2024.csv"
    ).read_text() == f"{CSV_HEADER}\n"
    assert (root / "raw_csv/futures/D/daily/DH2024.csv").read_text().splitlines() == [
        CSV_HEADER,
        ",5.0,6.0,4.0,5.0,,,10.0,1.0",
        "2024-01-02,3.0,4.0,2.0,3.0,,,10.0,1.0",
    ]
    (root / "raw_csv/futures/D/daily/DH2024.csv.left-by-a-lost-task.draft").write_text(
        f"{CSV_HEADER}\n2024-01-09,,,,1,,,,"
    )
    assert to_sorted_rows(
        read_contract_tree(spark, str(root)), "symbol", "close_price"
    ) == [("D", 3), ("_X", 1e-9)]


def test_products_csv_supports_custom_headers_and_missing_order_column(spark, tmp_path):
    column_mapping = {
        "Ticker Symbol": "symbol",
        "Cycle": "priced_cycle",
        "Since": "start_year",
    }
    csv_path = write_csv(
        tmp_path / "products.csv", column_mapping, ("Z", "H", 2020), ("A", "H", 2020)
    )
    assert to_sorted_rows(
        read_products_csv(spark, csv_path, column_mapping), "product_order", "symbol"
    ) == [(0, "Z"), (1, "A")]
