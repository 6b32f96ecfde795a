"""Input table schemas and the column groups shared by operators."""

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume", "open_interest")
LINE_VALUE_COLUMNS = (
    "open_price",
    "high_price",
    "low_price",
    "last_price",
    "price_change",
    "settle_price",
    "volume",
    "open_interest",
)
BAR_COLUMNS = ("symbol", "contract", "trade_date", *BAR_VALUE_COLUMNS)
PANEL_COLUMNS = (
    "timeframe",
    "x",
    "bar_date",
    *BAR_VALUE_COLUMNS,
    "ema",
    "direction",
    "axis_label",
)

BAR_VALUES_DDL = ", ".join(f"{name} DOUBLE" for name in BAR_VALUE_COLUMNS)
LINE_VALUES_DDL = ", ".join(f"{name} DOUBLE" for name in LINE_VALUE_COLUMNS)
PANEL_DDL = f"timeframe STRING, x INT, bar_date DATE, {BAR_VALUES_DDL}, ema DOUBLE, direction STRING, axis_label STRING"

# Columns parsed from each data line of a contract's CSV file, with their SQL types.
FILE_LINE_TYPES = {
    "trade_date": "DATE",
    "open_price": "DOUBLE",
    "high_price": "DOUBLE",
    "low_price": "DOUBLE",
    "last_price": "DOUBLE",
    "settle_price": "DOUBLE",
    "volume": "DOUBLE",
    "open_interest": "DOUBLE",
}

INPUT_SCHEMAS = {
    "products": (
        "symbol STRING, product_order BIGINT, exchange_code STRING, product_name STRING, "
        "hold_cycle STRING, priced_cycle STRING, listed_months STRING, start_year INT"
    ),
    "contract_catalog": (
        "code STRING, dataset_name STRING, description STRING, refreshed_at TIMESTAMP_NTZ, "
        "from_date DATE, to_date DATE"
    ),
    "load_runs": "run_id BIGINT, run_date DATE, is_update BOOLEAN",
    "deliveries": (
        "file_id BIGINT, run_id BIGINT, contract STRING, fetched_at TIMESTAMP_NTZ, landed_at TIMESTAMP_NTZ"
    ),
    "contract_bars": (
        f"file_id BIGINT, line_no INT, symbol STRING, contract STRING, trade_date DATE, {LINE_VALUES_DDL}"
    ),
    "inbox_files": "file_id BIGINT, run_id BIGINT, file_path STRING, fetched_at TIMESTAMP_NTZ, body STRING",
    "series_requests": (
        "request_id BIGINT, symbol STRING, month_cycle STRING, first_year INT, last_year INT, "
        "roll_rule STRING, is_backadjusted BOOLEAN"
    ),
}
