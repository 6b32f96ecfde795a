"""Cluster the months of all products into falling, sideways and rising regimes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollcurve.functions.prices import price_vs_average
from rollcurve.functions.sql import aliased_columns, over
from rollcurve.session import materialize

NUM_REGIMES = 3
MIN_DAYS = 10
# Retry with the next seed if more than this fraction of the variance is unexplained: the fit may be a poor local optimum.
_UNEXPLAINED_VARIANCE_RATIO = 0.3
_SEEDS = (1, 2, 3, 4)


def month_features(ema_series: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Compute ``efficiency`` (net move / gross move) and the fraction of days above the ``ema``, per product and month."""
    daily_changes = (
        ema_series.filter("close_price IS NOT NULL")
        .selectExpr(
            "*",
            f"close_price - lag(close_price) {over(['symbol'], 'trade_date')} AS change",
        )
        .filter("ema IS NOT NULL")
    )
    monthly_features = daily_changes.groupBy(
        "symbol", *aliased_columns(month_start="trunc(trade_date, 'MM')")
    ).agg(
        *aliased_columns(
            days="count(*)",
            efficiency="try_divide(sum(change), sum(abs(change)))",
            above_share=f"count_if({price_vs_average('close_price', 'ema')} = 'above') / count(*)",
        )
    )
    return monthly_features.filter(
        f"days >= {min_days:d} AND efficiency IS NOT NULL"
    ).drop("days")


def assign_regimes(
    monthly_features: DataFrame, num_regimes: int = NUM_REGIMES
) -> DataFrame:
    """Cluster the output of ``month_features`` with k-means, numbering each ``regime`` by ascending efficiency."""
    monthly_features = materialize(monthly_features)
    total_sum_of_squares = monthly_features.selectExpr(
        "count(*) * (var_pop(efficiency) + var_pop(above_share))"
    ).first()[0]
    if not total_sum_of_squares:
        return monthly_features.selectExpr("*", "0 AS regime")
    feature_vectors = monthly_features.select(
        array_to_vector(expr("array(efficiency, above_share)")).alias("features")
    )
    models = []
    for seed in _SEEDS:
        models.append(
            KMeans(k=num_regimes, seed=seed, maxIter=60, tol=1e-3).fit(feature_vectors)
        )
        if (
            models[-1].summary.trainingCost
            <= _UNEXPLAINED_VARIANCE_RATIO * total_sum_of_squares
        ):
            break
    centroids = sorted(
        map(
            tuple,
            min(models, key=lambda model: model.summary.trainingCost).clusterCenters(),
        )
    )
    distances = ", ".join(
        f"named_struct('distance', hypot(efficiency - {x}D, above_share - {y}D), 'regime', {regime})"
        for regime, (x, y) in enumerate(centroids)
    )
    return monthly_features.selectExpr(
        "*", f"array_min(array({distances})).regime AS regime"
    )
