"""Backtest a trend-following strategy across all products."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollcurve.operators.ema import with_ema
from rollcurve.partitions import estimate_input_bytes, spread
from rollcurve.sinks.warehouse import Warehouse
from rollcurve.studies.trends import backtest_summary, backtest_ema_strategy

MOVING_AVERAGE_SPANS = (5, 20, 50, 200)


def run_backtest(
    adjusted_series: DataFrame,
    warehouse: Warehouse,
    spans: Sequence[int] = MOVING_AVERAGE_SPANS,
) -> DataFrame:
    """Backtest the EMA strategy on adjusted closes for each span, write daily results and return a summary."""
    span_by_column = {f"ema_{span}": span for span in spans}
    ema_df = with_ema(
        adjusted_series.selectExpr("symbol", "trade_date", "close_price"),
        ["symbol"],
        spans=span_by_column,
    )
    daily_results = warehouse.replace_table(
        "backtest_days", backtest_ema_strategy(ema_df, span_by_column)
    )
    return backtest_summary(
        spread(daily_results, ["symbol", "span"], estimate_input_bytes(daily_results))
    )
