"""Build clean daily bars from delivered files.

Each file contains a contract's full history, so files are first selected from the small deliveries
table, and only the lines of the selected files are aggregated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollcurve.functions.codes import extract_symbol
from rollcurve.functions.prices import resolve_close_price, nan_to_null
from rollcurve.functions.sql import aliased_columns
from rollcurve.partitions import (
    estimate_input_bytes,
    repartition_and_join,
    compute_task_count,
)
from rollcurve.schemas import BAR_VALUE_COLUMNS, LINE_VALUE_COLUMNS
from rollcurve.session import FORCE_SKEW_JOIN_KEY

FETCH_ORDER = ("fetched_at", "file_id")
FILE_KEY = ["file_id", "contract"]

# SQL expression that derives each bar value column from a line.
BAR_COLUMN_EXPRS = {
    name: (
        resolve_close_price("last_price", "settle_price")
        if name == "close_price"
        else nan_to_null(name)
    )
    for name in BAR_VALUE_COLUMNS
}


def get_latest_files(
    files: DataFrame, order_cols: Sequence[str] = FETCH_ORDER, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``order_cols`` of the latest file per contract and ``by``, ordered by those columns."""
    latest_files = files.groupBy(*by, "contract").agg(
        *aliased_columns(newest=f"max(struct({', '.join(order_cols)}))")
    )
    return latest_files.selectExpr(*by, "contract", "newest.*")


def filter_lines_by_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the raw lines that belong to ``files``."""
    return lines.join(files.selectExpr(*FILE_KEY), FILE_KEY, "left_semi")


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by file and line number, and convert NaN to null. Null and repeated dates are kept."""
    agg_exprs = {name: f"any_value({nan_to_null(name)})" for name in LINE_VALUE_COLUMNS}
    deduplicated = lines.groupBy(*FILE_KEY, "line_no").agg(
        *aliased_columns(trade_date="any_value(trade_date)", **agg_exprs)
    )
    return deduplicated.selectExpr(
        f"{extract_symbol('contract')} AS symbol",
        "contract",
        "line_no",
        "file_id",
        "trade_date",
        *LINE_VALUE_COLUMNS,
    )


def build_bars_from_lines(lines: DataFrame) -> DataFrame:
    """Build one bar per file and date from the file's last line for that date, including its null values.

    Lines with the same line number are duplicates, so a per-column ``max_by`` selects a consistent row.
    It also keeps the hash aggregation, which collapses any number of duplicates before the shuffle.
    """
    agg_exprs = {
        name: f"max_by({value_expr}, line_no)"
        for name, value_expr in BAR_COLUMN_EXPRS.items()
    }
    bars = (
        lines.filter("trade_date IS NOT NULL")
        .groupBy(*FILE_KEY, "trade_date")
        .agg(*aliased_columns(**agg_exprs))
    )
    return bars.selectExpr(
        f"{extract_symbol('contract')} AS symbol",
        "contract",
        "trade_date",
        *BAR_VALUE_COLUMNS,
        "file_id",
    )


def build_bars_for_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Build the bars of ``files``, ignoring repeated file entries and keeping task size bounded as ``lines`` grows.

    A fixed partition count would leave a heavily duplicated file in one skewed task. So when the session
    forces skew join optimization and has enough shuffle partitions, adaptive execution sizes the tasks.
    """
    conf = lines.sparkSession.conf
    input_bytes = estimate_input_bytes(lines)
    has_enough_partitions = (compute_task_count(lines, input_bytes) or 1) <= int(
        conf.get("spark.sql.shuffle.partitions")
    )
    if has_enough_partitions and conf.get(FORCE_SKEW_JOIN_KEY).lower() == "true":
        return build_bars_from_lines(filter_lines_by_files(lines, files))
    return build_bars_from_lines(
        repartition_and_join(
            lines, files.selectExpr(*FILE_KEY).distinct(), FILE_KEY, input_bytes
        )
    )


def current_bars(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the bars of each contract's most recently fetched file. Gaps are never filled from older files."""
    return build_bars_for_files(lines, get_latest_files(deliveries))


def contract_lifetimes(bars: DataFrame) -> DataFrame:
    """Compute each contract's date range, bar count, total volume, and peak open interest with its earliest date."""
    return bars.groupBy("contract", "symbol").agg(
        *aliased_columns(
            first_date="min(trade_date)",
            last_date="max(trade_date)",
            bar_count="count(*)",
            total_volume="coalesce(sum(volume), 0D)",
            peak_interest="max(open_interest)",
            peak_date="min_by(trade_date, IF(open_interest IS NULL, NULL, struct(-open_interest, trade_date)))",
        )
    )
