"""Live boards: each contract's newest quote, and the loader's activity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import window

from rollcurve.functions.codes import extract_symbol
from rollcurve.functions.sql import aliased_columns
from rollcurve.operators.bars import BAR_COLUMN_EXPRS, FETCH_ORDER, FILE_KEY
from rollcurve.sinks.warehouse import Warehouse
from rollcurve.sources.tables import MarketTables
from rollcurve.streaming.runner import run_stream

# The vendor allows this many calls per window.
CALL_WINDOW = "10 minutes"
CALL_LIMIT = 2000
LATE_THRESHOLD_SECONDS = 3600

_QUOTE_VALUE_COLUMNS = ("close_price", "volume", "open_interest")
_QUOTE_ORDER = ("trade_date", *FETCH_ORDER, "line_no")
# One number for the order of a file's lines, which keeps their aggregation on a hash map.
_DATE_LINE_SORT_KEY_EXPR = "shiftleft(BIGINT(unix_date(trade_date)), 32) + line_no"


def filter_quote_lines(lines: DataFrame) -> DataFrame:
    """The lines that have a date and a close."""
    values = (f"{BAR_COLUMN_EXPRS[name]} AS {name}" for name in _QUOTE_VALUE_COLUMNS)
    quotes = lines.selectExpr(*FILE_KEY, "trade_date", "line_no", *values)
    return quotes.filter("trade_date IS NOT NULL AND close_price IS NOT NULL")


def get_latest_quotes(quotes: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each contract's newest quoted line, from any of its files.

    Every file shrinks to its own newest line before the join that looks up when it was fetched. A
    repeated notice only repeats a candidate, so the notices need no shuffle of their own.
    """
    newest_line = {
        name: f"max_by({name}, {_DATE_LINE_SORT_KEY_EXPR})"
        for name in ("trade_date", "line_no", *_QUOTE_VALUE_COLUMNS)
    }
    per_file = quotes.groupBy(*FILE_KEY).agg(*aliased_columns(**newest_line))
    return (
        per_file.join(deliveries.select("file_id", "fetched_at"), "file_id")
        .groupBy("contract")
        .agg(
            *aliased_columns(
                newest=f"max(struct({', '.join(_QUOTE_ORDER + _QUOTE_VALUE_COLUMNS)}))"
            )
        )
        .selectExpr("contract", f"{extract_symbol('contract')} AS symbol", "newest.*")
    )


def delivery_windows(notices: DataFrame) -> DataFrame:
    """Files, late landings and breaches of the call limit per window of fetch time.

    A notice may repeat at any time, so the state keeps every ``file_id``, spread evenly by hash.
    """
    seconds = "DOUBLE(CAST(landed_at - fetched_at AS DECIMAL(19, 6)))"
    files = notices.selectExpr(
        "file_id", "fetched_at", f"{seconds} AS delay"
    ).dropDuplicates(["file_id"])
    windows = files.groupBy(window("fetched_at", CALL_WINDOW)).agg(
        *aliased_columns(
            file_count="count(*)",
            late_count=f"count_if(delay > {LATE_THRESHOLD_SECONDS})",
            max_delay_seconds="max(delay)",
        )
    )
    return windows.selectExpr(
        "window.start AS window_start",
        "* EXCEPT (window)",
        f"file_count > {CALL_LIMIT} AS over_limit",
    )


def maintain_quote_board(
    lines: DataFrame,
    tables: MarketTables,
    warehouse: Warehouse,
    every: str | None = None,
) -> None:
    """Keep the quote board current from a stream of lines.

    The board itself is the state. Each batch reads the notices afresh, so it knows the newest files.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        warehouse.quote_board.replace_newer(
            get_latest_quotes(batch, tables.deliveries),
            _QUOTE_ORDER,
            lambda newer: newer,
        )

    run_stream(
        filter_quote_lines(lines),
        warehouse.checkpoint_of("latest_quotes"),
        apply,
        every,
    )


def monitor_deliveries(
    notices: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Keep the warehouse's delivery windows current from a stream of landing notices."""
    run_stream(
        delivery_windows(notices),
        warehouse.checkpoint_of("delivery_monitor"),
        lambda changed, _: warehouse.delivery_windows.upsert(changed),
        every,
        output_mode="update",
    )
