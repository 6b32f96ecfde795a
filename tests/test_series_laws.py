"""Property tests for series invariants, run on long, overlapping generated chains with many ties."""

import random
from datetime import date, timedelta

import pytest

from rollcurve.operators.bars import current_bars
from rollcurve.operators.chains import (
    build_chains_from_bars,
    build_product_chain_entries,
)
from rollcurve.operators.series import build_series_variants
from rollcurve.plans.series import roll_variant_sweep
from rollcurve.session import materialize
from tests.compare import assert_results_equal, run_reference_query, to_sorted_rows
from tests.markets import MarketBuilder, make_line


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Generate 400 short chains around a date slice boundary and one chain of 240 overlapping contracts."""
    rng, builder = random.Random(0), MarketBuilder()

    def make_random_lines(day_offsets: range, count: int) -> list[dict]:
        trade_dates = (
            date(1970, 1, 1) + timedelta(offset)
            for offset in rng.sample(day_offsets, count)
        )
        return [
            make_line(
                trade_date,
                rng.choice([None, *range(-2, 7)]),
                rng.choice([None, 0, 1, 2]),
            )
            for trade_date in trade_dates
        ]

    for i in range(400):
        builder.product(f"P{i}", "FGHJKM", 2020)
        for month_code in "FGHJKM":
            day_offsets = rng.choice([range(-4, 4), range(-70, 70, 7)])
            builder.deliver(
                f"P{i}{month_code}2020",
                make_random_lines(day_offsets, rng.randint(0, 6)),
            )
    builder.product("WIDE", "HMUZ", 1961)
    for i in range(240):
        builder.deliver(
            f"WIDE{'HMUZ'[i % 4]}{1961 + i // 4}",
            make_random_lines(range(9 * i, 9 * i + 200), 150),
        )
    return builder.write(spark, tmp_path_factory.mktemp("laws"))


@pytest.fixture(scope="module")
def variants(tables):
    return materialize(roll_variant_sweep(tables.spark, tables.root))


def test_all_variants_match_recursive_reference_query(tables, variants):
    assert (
        variants.filter("symbol = 'WIDE'").select("contract").distinct().count() > 200
    )
    assert_results_equal(
        variants, run_reference_query(tables.root, "roll_variant_sweep")
    )


def test_latest_prices_are_never_adjusted(variants):
    latest_offset_expr = "first(price_offset) OVER (PARTITION BY symbol, roll_rule, is_backadjusted ORDER BY trade_date DESC)"
    assert to_sorted_rows(variants.selectExpr(latest_offset_expr).distinct()) == [(0,)]


def test_back_adjustment_only_shifts_prices(variants):
    unchanged_columns = (
        "symbol",
        "roll_rule",
        "trade_date",
        "contract",
        "volume",
        "open_interest",
    )
    invariant_exprs = (
        *unchanged_columns,
        "high_price - low_price AS range",
        "close_price - price_offset AS quoted",
    )
    assert_results_equal(
        *(
            variants.filter(f"is_backadjusted = {flag}").selectExpr(*invariant_exprs)
            for flag in (True, False)
        )
    )


def test_series_is_independent_of_row_order_and_other_products(tables, variants):
    symbol_filter = "symbol LIKE '%7'"
    bars_df = current_bars(
        tables.deliveries, tables.lines.filter(symbol_filter).repartition(7)
    )
    subset_df = build_series_variants(
        build_chains_from_bars(
            bars_df,
            build_product_chain_entries(
                tables.products.filter(symbol_filter), tables.catalog
            ),
        )
    )
    assert_results_equal(
        subset_df.select(variants.columns), variants.filter(symbol_filter)
    )
