"""Trend screens and backtests based on closes and their exponential moving averages (EMAs)."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from rollcurve.functions.prices import PRICE_TOLERANCE, price_vs_average
from rollcurve.functions.sql import FRAME_THROUGH_CURRENT_ROW, aliased_columns, over
from rollcurve.operators.catalog import with_exchange_code
from rollcurve.operators.panels import TIMEFRAMES, chart_panels

_EMA_SIDE_EXPR = price_vs_average("close_price", "ema")


def screen_trends(series: DataFrame) -> DataFrame:
    """Compare each product's latest close with its EMA in all three timeframes and classify the overall trend."""

    def value_for_timeframe(expr: str, timeframe: str) -> str:
        return f"max({expr}) FILTER (WHERE timeframe = '{timeframe}')"

    side_aggs = {
        f"{timeframe}_side": value_for_timeframe(_EMA_SIDE_EXPR, timeframe)
        for timeframe in TIMEFRAMES
    }
    latest_bars = chart_panels(series, ["symbol"], bars=1)
    pivoted = latest_bars.groupBy("symbol").agg(
        *aliased_columns(
            as_of=value_for_timeframe("bar_date", "daily"),
            close_price=value_for_timeframe("close_price", "daily"),
            **side_aggs,
        )
    )
    sides_expr = f"array({', '.join(side_aggs)})"
    return pivoted.selectExpr(
        "*",
        f"""CASE WHEN exists({sides_expr}, side -> side IS NULL) THEN 'unknown'
                 WHEN forall({sides_expr}, side -> side = 'above') THEN 'up'
                 WHEN forall({sides_expr}, side -> side = 'below') THEN 'down'
                 ELSE 'mixed' END AS trend""",
    )


def find_ema_crossings(series_with_ema: DataFrame) -> DataFrame:
    """Find the days on which the close crosses its ``ema``, with the price change until the next crossing."""
    date_window = over(["symbol"], "trade_date")
    crossings = (
        series_with_ema.selectExpr(
            "symbol", "trade_date", f"{_EMA_SIDE_EXPR} AS side", "close_price"
        )
        .filter("side <> 'level'")
        .selectExpr("*", f"lag(side) {date_window} AS previous_side")
        .filter("side <> previous_side")
    )
    return crossings.selectExpr(
        "* EXCEPT (previous_side)",
        f"lead(trade_date) {date_window} AS next_date",
        f"lead(close_price) {date_window} - close_price AS price_move",
    )


def market_breadth(series_with_ema: DataFrame, products: DataFrame) -> DataFrame:
    """Count the products closing above and below their ``ema`` per exchange and day."""
    ema_sides = series_with_ema.selectExpr(
        "symbol", "trade_date", f"{_EMA_SIDE_EXPR} AS side"
    ).filter("side IS NOT NULL")
    return (
        with_exchange_code(ema_sides, products)
        .groupBy("exchange_code", "trade_date")
        .agg(
            *aliased_columns(
                product_count="count(*)",
                above_count="count_if(side = 'above')",
                below_count="count_if(side = 'below')",
            )
        )
        .selectExpr("*", "above_count / product_count AS above_share")
    )


def backtest_ema_strategy(
    series_with_ema: DataFrame, spans: Mapping[str, int]
) -> DataFrame:
    """Backtest holding one lot long above each EMA and short below it, in price points and without trading costs.

    ``spans`` maps each EMA column name to its span. Returns the daily ``position`` (taken at the
    close), ``is_trade`` (whether the position changed), ``profit``, ``equity`` and ``drawdown``.
    """
    stack_args = ", ".join(f"{span:d}, {column}" for column, span in spans.items())
    date_window, cumulative_window = (
        over(["symbol", "span"], "trade_date", frame)
        for frame in ("", FRAME_THROUGH_CURRENT_ROW)
    )
    return (
        series_with_ema.selectExpr(
            "symbol",
            "trade_date",
            "close_price",
            f"stack({len(spans)}, {stack_args}) AS (span, ema)",
        )
        .filter("close_price IS NOT NULL AND ema IS NOT NULL")
        .selectExpr(
            "*",
            f"CASE {_EMA_SIDE_EXPR} WHEN 'above' THEN 1 WHEN 'below' THEN -1 ELSE 0 END AS position",
        )
        .selectExpr(
            "*",
            f"position <> lag(position, 1, 0) {date_window} AS is_trade",
            f"coalesce(lag(position) {date_window} * (close_price - lag(close_price) {date_window}), 0D) AS profit",
        )
        .selectExpr("*", f"sum(profit) {cumulative_window} AS equity")
        .selectExpr("*", f"max(equity) {cumulative_window} - equity AS drawdown")
    )


def backtest_summary(daily_results: DataFrame) -> DataFrame:
    """Summarize ``backtest_ema_strategy`` per product and span: days, trades, profit, and max and longest drawdown."""
    cumulative_window = over(
        ["symbol", "span"], "trade_date", FRAME_THROUGH_CURRENT_ROW
    )
    last_peak_expr = (
        f"max(IF(drawdown > {PRICE_TOLERANCE}, 0, day_no)) {cumulative_window}"
    )
    numbered = daily_results.selectExpr(
        "*", f"count(*) {cumulative_window} AS day_no"
    ).selectExpr("*", f"{last_peak_expr} AS last_peak")
    return numbered.groupBy("symbol", "span").agg(
        *aliased_columns(
            day_count="count(*)",
            trade_count="count_if(is_trade)",
            total_profit="max_by(equity, trade_date)",
            max_drawdown="max(drawdown)",
            longest_drawdown="max(day_no - last_peak)",
        )
    )
