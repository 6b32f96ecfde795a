"""Predict the probability that a product rolls on open interest within the next week."""

from datetime import date
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcurve.functions.codes import extract_delivery_month, extract_delivery_year
from rollcurve.functions.sql import (
    FRAME_THROUGH_CURRENT_ROW,
    date_literal,
    aliased_columns,
    over,
)
from rollcurve.operators.chains import Chains
from rollcurve.operators.rolls import (
    OPEN_INTEREST,
    get_scheduled_rolls,
    align_roll_contracts,
    build_roll_calendar,
)
from rollcurve.session import materialize

HORIZON_DAYS = 7

# Maps each feature to its quantization step and the knots of its piecewise-linear encoding.
_FEATURES = {
    "interest_share": (0.02, (0, 0.1, 0.2, 0.3, 0.4, 0.5)),
    "share_gain": (0.025, (-0.05, 0, 0.05, 0.2)),
    "volume_share": (0.1, (0, 0.3, 0.6)),
    "days_to_delivery": (3, (-30, -15, 0, 15, 30, 60, 120)),
}


def roll_examples(chains: Chains, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Build one labelled example for each day between two open-interest rolls on which both contracts have a bar.

    The features have no look-ahead: the incoming contract's forward-filled share of open interest,
    that share's gain over its rolling mean, its rolling mean share of volume, and the days until
    the delivery month in the outgoing contract's code.
    """
    rolls = get_scheduled_rolls(build_roll_calendar(chains, [OPEN_INTEREST]))
    start_date = "greatest(date_add(previous_roll_date, 1), first_date)"
    aligned_bars = align_roll_contracts(
        chains, rolls, (start_date, "date_sub(roll_date, 1)"), ["roll_date"]
    )
    roll_keys = (*chains.keys, "seq")
    rolling_window = over(
        roll_keys, "trade_date", "ROWS BETWEEN 4 PRECEDING AND CURRENT ROW"
    )
    interest_share = f"last({_incoming_contract_share('open_interest')}, true) {over(roll_keys, 'trade_date', FRAME_THROUGH_CURRENT_ROW)}"
    delivery_date = f"make_date({extract_delivery_year('from_contract')}, {extract_delivery_month('from_contract')}, 1)"
    return chains.gather(aligned_bars).selectExpr(
        *roll_keys,
        "trade_date",
        "roll_date",
        f"datediff(roll_date, trade_date) <= {horizon_days:d} AS rolls_soon",
        f"{interest_share} AS interest_share",
        f"{interest_share} - avg({_incoming_contract_share('open_interest')}) {rolling_window} AS share_gain",
        f"avg({_incoming_contract_share('volume')}) {rolling_window} AS volume_share",
        f"datediff({delivery_date}, trade_date) AS days_to_delivery",
    )


def predict_roll_probabilities(examples: DataFrame, split_date: date) -> DataFrame:
    """Train on the rolls before ``split_date`` and predict a ``probability`` for each example on or after it.

    Falls back to 0.5 unless the training data contains both classes. Training examples are first quantized
    and aggregated into weighted rows, so that the optimizer iterates over a table of bounded size.
    """
    examples = materialize(examples)
    train_counts = materialize(
        _quantize_features(examples.filter(f"roll_date < {date_literal(split_date)}"))
        .groupBy(*_FEATURES, *aliased_columns(label="DOUBLE(rolls_soon)"))
        .count()
    )
    test_examples = examples.filter(f"trade_date >= {date_literal(split_date)}")
    passthrough_columns = [name for name in examples.columns if name not in _FEATURES]
    if not train_counts.selectExpr("min(label) < max(label)").first()[0]:
        return test_examples.selectExpr(*passthrough_columns, "0.5D AS probability")
    estimator = LogisticRegression(
        regParam=1e-3, maxIter=20, tol=1e-4, weightCol="count"
    )
    model = estimator.fit(
        train_counts.withColumn(
            "features",
            array_to_vector(
                F.expr(f"array({', '.join(_piecewise_linear_features())})")
            ),
        )
    )
    # Score in SQL because ``transform`` would serialize the model's training summary, which references
    # the session, and a session cannot be serialized once it has observed a query.
    terms = (
        f"{float(weight)}D * ({feature})"
        for weight, feature in zip(
            model.coefficients.toArray(), _piecewise_linear_features()
        )
    )
    log_odds = " + ".join([f"{model.intercept}D", *terms])
    return test_examples.selectExpr(
        *passthrough_columns, f"1 / (1 + exp(-({log_odds}))) AS probability"
    )


def _quantize_features(examples: DataFrame) -> DataFrame:
    quantized_columns = {
        name: F.expr(
            f"IF({name} IS NULL, NULL, rint({_clamp(name, knots[0], knots[-1])} / {step}D) * {step}D)"
        )
        for name, (step, knots) in _FEATURES.items()
    }
    return examples.withColumns(quantized_columns)


def _piecewise_linear_features() -> list[str]:
    """Return SQL for the model inputs: a 0-to-1 ramp per knot interval (0 for nulls) and a missing-value indicator."""
    ramps = [
        f"({_clamp(name, low, high)} - {low}D) / {high - low}D"
        for name, (_, knots) in _FEATURES.items()
        for low, high in pairwise(knots)
    ]
    return [*ramps, "DOUBLE(interest_share IS NULL)"]


def _clamp(expr: str, low: float, high: float) -> str:
    return f"least(greatest({expr}, {low}D), {high}D)"


def _incoming_contract_share(column: str) -> str:
    return f"IF(least({column}, nearer_{column}) >= 0, try_divide({column}, {column} + nearer_{column}), NULL)"
