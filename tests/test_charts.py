"""Test moving averages, resampling and chart panels against pandas."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from rollcurve.operators.ema import with_ema
from rollcurve.schemas import BAR_VALUE_COLUMNS
from tests.compare import to_sorted_rows

FREQUENCIES = {"weekly": "W", "monthly": "ME"}
AGGREGATES = dict(
    zip(BAR_VALUE_COLUMNS, ("first", "max", "min", "last", "sum", "last"))
)


def generate_random_walk(
    num_rows: int, nulls: slice = slice(0), halt: slice = slice(0)
) -> pd.DataFrame:
    rng = np.random.default_rng(num_rows)
    values = rng.normal(size=(num_rows, len(BAR_VALUE_COLUMNS))).cumsum(axis=0)
    values[rng.random(values.shape) < 0.1] = np.nan
    values[nulls] = np.nan
    daily_bars = pd.DataFrame(
        values,
        pd.date_range("1962-01-31", periods=num_rows, name="trade_date"),
        BAR_VALUE_COLUMNS,
    )
    return daily_bars.drop(daily_bars.index[halt])


SERIES = {
    "one": generate_random_walk(1),
    "short": generate_random_walk(25),
    "huge": generate_random_walk(2100).abs() * 1e300,
    "halted": generate_random_walk(4000, halt=slice(900, 3990)),
    "pause_at_the_cut": generate_random_walk(1500, halt=slice(850, 1000)),
    "long": generate_random_walk(16_000, nulls=slice(3000, 4500)),
    "silent_for_decades": generate_random_walk(12_000, nulls=slice(2000, 11_960)),
    "still_silent": generate_random_walk(11_000, nulls=slice(1500, None)),
}


@pytest.fixture(scope="module")
def series(spark):
    daily_bars = pd.concat(SERIES, names=["name"]).reset_index()
    return spark.createDataFrame(
        pa.Table.from_pandas(
            daily_bars.assign(trade_date=daily_bars["trade_date"].dt.date)
        )
    )


def to_pandas_by_name(df, order_by: str) -> dict[str, pd.DataFrame]:
    return dict(
        list(
            df.toArrow()
            .to_pandas(date_as_object=False)
            .sort_values(order_by)
            .groupby("name")
        )
    )


def resample_bars(daily_bars: pd.DataFrame, timeframe: str) -> pd.DataFrame:
    return (
        daily_bars.resample(FREQUENCIES[timeframe]).agg(AGGREGATES)
        if timeframe in FREQUENCIES
        else daily_bars
    )


def assert_close(actual, expected) -> None:
    np.testing.assert_allclose(
        actual.to_numpy(float), expected.to_numpy(float), rtol=1e-10, atol=1e-10
    )


def test_ema_matches_pandas_over_long_histories_and_null_runs(series):
    spans = {f"ema_{span}": span for span in (1, 2, 5, 20, 21, 200)}
    actual = to_pandas_by_name(with_ema(series, ["name"], spans=spans), "trade_date")
    for name, daily_bars in SERIES.items():
        for column, span in spans.items():
            assert_close(
                actual[name][column],
                daily_bars["close_price"].ewm(span=span, min_periods=span).mean(),
            )


def test_null_forward_fills_ema_and_decays_weights(spark):
    closes_df = spark.sql(
        "VALUES (1, 1, 1D), (1, 2, 2D), (1, 3, NULL), (1, 4, 4D) AS closes(name, n, close_price)"
    )
    ema_df = with_ema(closes_df, ["name"], "n", {"ema": 3}, min_values=2)
    assert [ema for _, ema in to_sorted_rows(ema_df, "n", "ema")] == pytest.approx(
        [None, 5 / 3, 5 / 3, 37 / 11]
    )


def test_ema_of_constant_series_is_exact(spark):
    constant_df = spark.range(6000).selectExpr(
        "id % 2 AS name", "id", "0.1D AS close_price"
    )
    assert to_sorted_rows(
        with_ema(constant_df, ["name"], "id").select("ema").distinct()
    ) == [(None,), (0.1,)]
