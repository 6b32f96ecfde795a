"""Cross-product statistics: top movers, price change quantiles and trading activity."""

from pyspark.sql import DataFrame

from rollcurve.functions.dates import week_end
from rollcurve.functions.prices import relative_price_change, nan_to_null
from rollcurve.functions.sql import aliased_columns, over
from rollcurve.operators.catalog import with_exchange_code

TOP_MOVERS_COUNT = 10
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8%.
SKETCH_BITS = 14


def get_weekly_closes(adjusted_series: DataFrame) -> DataFrame:
    """Return each product's last non-null close per week, with ``previous_`` closes for consecutive weeks only."""
    weekly_closes = (
        adjusted_series.filter("close_price IS NOT NULL")
        .groupBy("symbol", *aliased_columns(period_end=week_end("trade_date")))
        .agg(
            *aliased_columns(
                close_price="max_by(close_price, trade_date)",
                raw_close="max_by(raw_close, trade_date)",
            )
        )
    )
    week_window = over(["symbol"], "period_end")
    is_consecutive_week = f"datediff(period_end, lag(period_end) {week_window}) = 7"
    return weekly_closes.selectExpr(
        "*",
        f"IF({is_consecutive_week}, lag(close_price) {week_window}, NULL) AS previous_close",
        f"IF({is_consecutive_week}, lag(raw_close) {week_window}, NULL) AS previous_raw_close",
    )


def rank_top_movers(
    adjusted_series: DataFrame, places: int = TOP_MOVERS_COUNT
) -> DataFrame:
    """Rank each week's top gainers and losers. Each task keeps only its local top N before the shuffle."""
    moves = (
        get_weekly_closes(adjusted_series)
        .selectExpr(
            "*",
            f"{relative_price_change('close_price', 'previous_close', 'previous_raw_close')} AS move",
        )
        .filter("move <> 0")
        .selectExpr("*", "IF(move > 0, 'riser', 'faller') AS side")
    )
    rank_expr = f"row_number() {over(['period_end', 'side'], 'abs(move) DESC, symbol')}"
    return moves.selectExpr(
        "period_end", "side", f"{rank_expr} AS place", "symbol", "move"
    ).filter(f"place <= {places:d}")


def estimate_move_quantiles(
    adjusted_series: DataFrame, products: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of relative daily price changes per exchange and year."""
    date_window = over(["symbol"], "trade_date")
    move_expr = relative_price_change(
        "close_price",
        f"lag(close_price) {date_window}",
        f"lag(raw_close) {date_window}",
    )
    moves = (
        adjusted_series.filter("close_price IS NOT NULL")
        .selectExpr("symbol", "year(trade_date) AS trade_year", f"{move_expr} AS move")
        .filter("move IS NOT NULL")
    )
    return (
        with_exchange_code(moves, products)
        .groupBy("exchange_code", "trade_year")
        .agg(
            *aliased_columns(
                move_count="count(*)",
                cuts=f"percentile_approx(move, array(0.01, 0.5, 0.99), {accuracy:d})",
            )
        )
        .selectExpr(
            "* EXCEPT (cuts)", "cuts[0] AS p01", "cuts[1] AS p50", "cuts[2] AS p99"
        )
    )


def active_contracts(
    lines: DataFrame, products: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimate the number of distinct contracts and products traded per exchange, by month and by year.

    Raw lines are deduplicated to one row per contract and month before the join. Yearly counts merge
    the monthly HyperLogLog sketches, so each contract is counted once per year.
    """
    contract_months = (
        lines.filter(f"trade_date IS NOT NULL AND {nan_to_null('volume')} > 0")
        .selectExpr("symbol", "contract", "trunc(trade_date, 'MM') AS month_start")
        .distinct()
    )
    # Hash the values first, because hll_sketch_agg ignores empty strings.
    sketch_aggs = {
        name: f"hll_sketch_agg(xxhash64({name}), {sketch_bits:d})"
        for name in ("contract", "symbol")
    }
    monthly_sketches = (
        with_exchange_code(contract_months, products)
        .groupBy("exchange_code", "month_start")
        .agg(*aliased_columns(**sketch_aggs))
    )
    period_sketches = monthly_sketches.selectExpr(
        "*",
        "stack(2, 'month', month_start, 'year', trunc(month_start, 'YEAR')) AS (grain, period_start)",
    )
    return period_sketches.groupBy("exchange_code", "grain", "period_start").agg(
        *aliased_columns(
            active_contracts="hll_sketch_estimate(hll_union_agg(contract))",
            active_products="hll_sketch_estimate(hll_union_agg(symbol))",
        )
    )
