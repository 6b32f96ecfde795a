"""Regress the next day's price change on the distance from the moving average."""

from pyspark.sql import DataFrame

from rollcurve.functions.prices import PRICE_TOLERANCE
from rollcurve.functions.sql import aliased_columns, over

MIN_EXAMPLES = 30


def fit_trends(ema_series: DataFrame, min_examples: int = MIN_EXAMPLES) -> DataFrame:
    """Fit a least-squares regression of the next price change on close minus ``ema`` per product, and add a forecast.

    The regressions use streaming aggregates, so all products are fitted in one pass.
    """
    examples = ema_series.filter(
        "close_price IS NOT NULL AND ema IS NOT NULL"
    ).selectExpr(
        "symbol",
        "trade_date",
        "close_price - ema AS x",
        f"lead(close_price) {over(['symbol'], 'trade_date')} - close_price AS y",
    )
    fits = examples.groupBy("symbol").agg(
        *aliased_columns(
            example_count="count(y)",
            intercept="regr_intercept(y, x)",
            slope="regr_slope(y, x)",
            r_squared="IF(max(y) > min(y), regr_r2(y, x), NULL)",
            as_of="max(trade_date)",
            latest_x="max_by(x, trade_date)",
            x_range="max(x) FILTER (WHERE y IS NOT NULL) - min(x) FILTER (WHERE y IS NOT NULL)",
        )
    )
    return fits.filter(
        f"example_count >= {min_examples:d} AND x_range > {PRICE_TOLERANCE}"
    ).selectExpr(
        "* EXCEPT (latest_x, x_range)", "intercept + slope * latest_x AS forecast"
    )
