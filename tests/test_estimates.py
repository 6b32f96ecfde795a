"""Test sketch-based estimates against exact counts and ranks."""

import math

import pytest

from rollcurve.plans.screens import approx_active_contracts, approx_move_quantiles
from rollcurve.studies.market import active_contracts
from tests.compare import get_expected_rows, to_sorted_rows

RANK_ERROR = 0.002


@pytest.mark.parametrize("market", ["sample", "hostile"])
def test_approx_quantiles_are_within_rank_error(request, spark, market):
    root = request.getfixturevalue(market).root
    exact_rows = get_expected_rows(root, "sorted_daily_moves")
    for actual, (*group_key, moves) in zip(
        to_sorted_rows(approx_move_quantiles(spark, root)), exact_rows, strict=True
    ):
        assert actual[:3] == (*group_key, len(moves))
        for estimate, quantile in zip(actual[3:], (0.01, 0.5, 0.99)):
            min_rank = max(math.floor((quantile - RANK_ERROR) * len(moves)), 1)
            max_rank = min(
                math.ceil((quantile + RANK_ERROR) * len(moves)) + 1, len(moves)
            )
            assert moves[min_rank - 1] <= estimate <= moves[max_rank - 1]


@pytest.mark.parametrize("market", ["sample", "hostile"])
def test_approx_distinct_counts_are_within_tolerance(request, spark, market):
    root = request.getfixturevalue(market).root
    exact_rows = get_expected_rows(root, "active_contract_counts")
    for actual, expected in zip(
        to_sorted_rows(approx_active_contracts(spark, root)), exact_rows, strict=True
    ):
        assert actual[:3] == expected[:3]
        assert min(actual[3:]) >= 1
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_approx_distinct_counts_stay_accurate_when_cardinality_exceeds_sketch_size(
    spark,
):
    lines_df = spark.range(300_000).selectExpr(
        "'D' AS symbol",
        "STRING(id DIV 3) AS contract",
        "make_date(2024, id % 3 + 1, 1) AS trade_date",
        "1D AS volume",
    )
    products_df = spark.sql("SELECT 'D' AS symbol, 'X' AS exchange_code")
    counts = to_sorted_rows(active_contracts(lines_df, products_df), "active_contracts")
    assert [count for (count,) in counts] == pytest.approx([100_000] * 4, rel=0.03)
