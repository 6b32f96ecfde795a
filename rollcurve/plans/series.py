"""Queries that build continuous series, their weekly and monthly bars, and their moving averages."""

from pyspark.sql import DataFrame, SparkSession

from rollcurve.jobs.requests import serve_requests
from rollcurve.operators import requests, series
from rollcurve.operators.ema import with_ema
from rollcurve.operators.resample import resample
from rollcurve.operators.rolls import OPEN_INTEREST
from rollcurve.plans.common import (
    CLOSE_AND_INTEREST_COLUMNS,
    load_closes_with_ema,
    load_bars,
    load_chains,
    load_closes,
    create_scratch_warehouse,
)
from rollcurve.schemas import BAR_VALUE_COLUMNS
from rollcurve.sources.tables import MarketTables
from rollcurve.studies import curves

EMA_SWEEP_SPANS = {f"ema_{span}": span for span in (5, 20, 50, 200)}
_DAILY_BAR_COLUMNS = ("trade_date", "contract", *BAR_VALUE_COLUMNS)


def continuous_series(
    spark: SparkSession,
    sf_dir: str,
    roll_rule: str = OPEN_INTEREST,
    is_backadjusted: bool = False,
) -> DataFrame:
    """Return each product's continuous daily series, by default unadjusted and rolled on open interest."""
    return series.continuous_series(
        load_chains(spark, sf_dir), roll_rule, is_backadjusted
    ).selectExpr("symbol", *_DAILY_BAR_COLUMNS)


def backadjusted_series(
    spark: SparkSession, sf_dir: str, cycle: str = "priced_cycle"
) -> DataFrame:
    """Return each product's continuous series with roll gaps removed by offsetting earlier prices."""
    adjusted_df = series.continuous_series(
        load_chains(spark, sf_dir, cycle=cycle), is_backadjusted=True
    )
    return adjusted_df.selectExpr("symbol", *_DAILY_BAR_COLUMNS, "gap", "price_offset")


def hold_cycle_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the back-adjusted series for the hold cycle (the months a trader holds) instead of the priced cycle."""
    return backadjusted_series(spark, sf_dir, cycle="hold_cycle")


def ratio_adjusted_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's continuous series with roll gaps removed by scaling, which preserves percentage returns."""
    return series.build_ratio_adjusted_series(load_chains(spark, sf_dir)).drop(
        "roll_rule", "seq"
    )


def series_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the candidate bars of each held contract, flagging those used in the continuous series."""
    segment_bars_df = series.get_segment_bars(load_chains(spark, sf_dir))
    return segment_bars_df.selectExpr(
        "symbol", "seq", "roll_in", *_DAILY_BAR_COLUMNS, "is_shown"
    )


def roll_variant_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all six series variants per product: three roll rules, each unadjusted and back-adjusted."""
    variants_df = series.build_series_variants(load_chains(spark, sf_dir))
    return variants_df.selectExpr(
        "symbol", "roll_rule", "is_backadjusted", *_DAILY_BAR_COLUMNS, "price_offset"
    )


def requested_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the user-requested series, each with its own symbol, months, years, roll rule and adjustment."""
    return serve_requests(
        MarketTables(spark, sf_dir).requests,
        load_bars(spark, sf_dir),
        create_scratch_warehouse(spark),
    ).series


def request_problems(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the requests that produce no rows or specify an unknown roll rule, each with the reason."""
    requests_df = MarketTables(spark, sf_dir).requests
    return requests.request_problems(
        requests_df,
        requests.get_servable_requests(requests_df, load_bars(spark, sf_dir)),
    )


def highest_interest_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each day's contract with the highest open interest, compared with the rolled series."""
    return curves.highest_interest_series(
        load_chains(spark, sf_dir, CLOSE_AND_INTEREST_COLUMNS)
    )


def weekly_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample each product's continuous series to weekly bars, including empty weeks within its range."""
    return resample(continuous_series(spark, sf_dir), ["symbol"], "weekly")


def monthly_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample each product's continuous series to monthly bars, including empty months within its range."""
    return resample(continuous_series(spark, sf_dir), ["symbol"], "monthly")


def daily_ema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20-bar exponential moving average of each product's continuous close."""
    ema_df = load_closes_with_ema(spark, sf_dir, is_backadjusted=False)
    return ema_df.selectExpr("symbol", "trade_date", "close_price", "ema")


def ema_span_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return fast and slow EMAs of each product's back-adjusted close, one column per span."""
    closes_df = load_closes(spark, sf_dir, is_backadjusted=True).selectExpr(
        "symbol", "trade_date", "close_price"
    )
    return with_ema(closes_df, ["symbol"], spans=EMA_SWEEP_SPANS)
