"""The store as a tree of CSV files, ``raw_csv/futures/<symbol>/daily/<contract>.csv``.

This layout serves tools that open one contract by name.
"""

from pyspark.sql import DataFrame, SparkSession

from rollcurve.functions.codes import CONTRACT_FOLDER, storage_path
from rollcurve.operators.bars import (
    build_bars_from_lines,
    deduplicate_lines,
    filter_lines_by_files,
)
from rollcurve.schemas import BAR_COLUMNS, LINE_VALUE_COLUMNS
from rollcurve.sources.vendor_files import SCIENTIFIC_NUMBER, good_lines, parse_files
from rollcurve.text_files import read_text_files, write_text_files

CSV_HEADER = "Date,Open,High,Low,Last,Change,Settle,Volume,Open Interest"

# Only contracts with a matching name are written, to prevent path traversal.
_HAS_SAFE_NAME = r"contract RLIKE r'^[A-Z0-9_]{6,}\z'"


def write_contract_tree(files_df: DataFrame, lines_df: DataFrame, root: str) -> int:
    """Write the lines of ``files_df`` as one CSV file per contract and return the file count.

    Existing files are overwritten. A file with no lines contains only the header.
    """
    files_df = files_df.filter(_HAS_SAFE_NAME)
    field_exprs = ", ".join(
        f"coalesce(STRING({name}), '')" for name in ("trade_date", *LINE_VALUE_COLUMNS)
    )
    parts_df = (
        deduplicate_lines(filter_lines_by_files(lines_df, files_df))
        .selectExpr("contract", "line_no", f"concat_ws(',', {field_exprs}) AS line")
        .unionByName(
            files_df.selectExpr(
                "contract", "INT(NULL) AS line_no", f"'{CSV_HEADER}' AS line"
            )
        )
        .selectExpr(
            f"{storage_path('contract')} AS file_path",
            "line_no AS part_no",
            r"concat(line, '\n') AS text",
        )
    )
    return write_text_files(parts_df, root)


def read_contract_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read all contract files under ``root`` as daily bars."""
    files_df = read_text_files(spark, f"{root}/{CONTRACT_FOLDER}", ".csv").filter(
        "file_path RLIKE '/daily/[^/]*$'"
    )
    parsed_df = parse_files(
        files_df.selectExpr("*", "xxhash64(file_path) AS file_id"),
        number=SCIENTIFIC_NUMBER,
    )
    return build_bars_from_lines(good_lines(parsed_df)).selectExpr(*BAR_COLUMNS)
