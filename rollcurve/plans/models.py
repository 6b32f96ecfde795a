"""Queries that fit models and compare products with each other."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from rollcurve.models import comovement, regimes, roll_timing, similar_charts, trend_fit
from rollcurve.plans.common import (
    REPORT_DATE,
    load_closes_with_ema,
    load_chains,
    load_closes,
)

LAST_FULL_WEEK_END = REPORT_DATE - timedelta(days=REPORT_DATE.isoweekday())
SCORING_START_DATE = date(2024, 1, 1)


def comovement_groups(
    spark: SparkSession, sf_dir: str, last_sunday: date = LAST_FULL_WEEK_END
) -> DataFrame:
    """Group products whose weekly price changes are correlated, directly or transitively."""
    vectors = comovement.weekly_change_vectors(
        load_closes(spark, sf_dir, is_backadjusted=True), last_sunday
    )
    return comovement.find_comovement_groups(vectors)


def approx_similar_charts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each product's five approximate nearest neighbours by daily chart shape."""
    return similar_charts.find_nearest_neighbours(
        similar_charts.chart_shapes(load_closes(spark, sf_dir, is_backadjusted=False))
    )


def roll_timing_model(
    spark: SparkSession, sf_dir: str, scored_from: date = SCORING_START_DATE
) -> DataFrame:
    """Predict the probability of an open-interest roll within a week, training on rolls before ``scored_from``."""
    examples = roll_timing.roll_examples(
        load_chains(spark, sf_dir, ["volume", "open_interest"])
    )
    predictions = roll_timing.predict_roll_probabilities(examples, scored_from)
    return predictions.selectExpr(
        "symbol", "seq", "trade_date", "rolls_soon", "probability"
    )


def trend_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Regress each product's next-day price change on its distance from the moving average."""
    return trend_fit.fit_trends(
        load_closes_with_ema(spark, sf_dir, is_backadjusted=True)
    )


def market_regime_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each product-month to a falling (0), sideways (1) or rising (2) regime."""
    return regimes.assign_regimes(
        regimes.month_features(
            load_closes_with_ema(spark, sf_dir, is_backadjusted=True)
        )
    )
