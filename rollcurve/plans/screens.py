"""Queries that screen the market for trends, movers and activity."""

from pyspark.sql import DataFrame, SparkSession

from rollcurve.jobs.backtest import run_backtest
from rollcurve.plans.common import (
    load_closes_with_ema,
    load_closes,
    create_scratch_warehouse,
)
from rollcurve.sources.tables import MarketTables
from rollcurve.studies import market, trends


def trend_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each product's latest close is above or below its moving average on all three timeframes."""
    return trends.screen_trends(load_closes(spark, sf_dir, is_backadjusted=False))


def ema_crossings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each day a back-adjusted close crosses its EMA, with the performance until the next crossing."""
    return trends.find_ema_crossings(
        load_closes_with_ema(spark, sf_dir, is_backadjusted=True)
    )


def trend_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest trend following with four moving averages per product, reporting profit, trades and drawdown."""
    return run_backtest(
        load_closes(spark, sf_dir, is_backadjusted=True),
        create_scratch_warehouse(spark),
    )


def market_breadth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the products closing above and below their moving average, per exchange and day."""
    closes_with_ema = load_closes_with_ema(spark, sf_dir, is_backadjusted=False)
    return trends.market_breadth(closes_with_ema, MarketTables(spark, sf_dir).products)


def weekly_top_movers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each week's top ten gainers and losers across all products, excluding roll gaps."""
    return market.rank_top_movers(load_closes(spark, sf_dir, is_backadjusted=True))


def approx_move_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles for typical and extreme daily price moves per exchange and year, excluding roll gaps."""
    return market.estimate_move_quantiles(
        load_closes(spark, sf_dir, is_backadjusted=True),
        MarketTables(spark, sf_dir).products,
    )


def approx_active_contracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct contracts and products traded per exchange, month and year."""
    tables = MarketTables(spark, sf_dir)
    return market.active_contracts(tables.lines, tables.products)
