"""Tests for curves, roll statistics, audits and screens, using synthetic prices and hand-computed expected rows."""

from datetime import date, timedelta

import pytest
from pytest import approx

from rollcurve.models.trend_fit import fit_trends
from rollcurve.operators import requests, series
from rollcurve.operators.chains import Chains
from rollcurve.plans import catalog
from rollcurve.plans.common import load_bars, load_chains
from rollcurve.schemas import BAR_VALUE_COLUMNS
from rollcurve.session import materialize
from rollcurve.sinks.contract_tree import CSV_HEADER
from rollcurve.studies import audits, curves, market, rolling, trends
from tests.compare import to_sorted_rows
from tests.markets import MarketBuilder, make_line

# Product symbol -> contract month code -> day of January 2024 -> (close, open interest). January 1 is a Monday.
CHAINS = {
    "A": {
        "F": {2: (10, 6), 3: (11, 4), 4: (12, 2), 5: (13, 1)},
        "G": {2: (None, 6), 3: (22, 12), 5: (26, None), 8: (28, 1)},
        "H": {5: (0, 3), 8: (14, 3), 9: (15, 0)},
    },
    "Y": {
        "F": {-4: (4, 1), -3: (5, 1)},
        "G": {-3: (-7, 1), 2: (None, 1)},
        "H": {2: (9, 1)},
    },
    "W": {
        "F": {1: (1, 3), 2: (1, 3), 15: (1, 0), 16: (1, -1)},
        "G": {1: (1, 1), 2: (1, 1), 15: (1, 0), 16: (1, 5)},
    },
    "S": {"F": {8: (1, 1)}, "G": {4: (1, 1)}, "H": {9: (1, 1)}},
}
DAY_OF_MONTH_EXPR = "day(trade_date)"


def date_from_day_number(day_number: int) -> date:
    return date(2023, 12, 31) + timedelta(day_number)


def month_code_expr(column: str = "contract") -> str:
    return f"substring({column}, 2, 1)"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    builder = MarketBuilder()
    for symbol, contracts in CHAINS.items():
        builder.product(symbol, "".join(contracts), 2024)
        for month_code, bars in contracts.items():
            builder.deliver(
                f"{symbol}{month_code}2024",
                [
                    make_line(date_from_day_number(day), *values)
                    for day, values in bars.items()
                ],
            )
    return builder.write(spark, tmp_path_factory.mktemp("studies")).root


@pytest.fixture(scope="module")
def chain(spark, root):
    bars_df = materialize(load_chains(spark, root).bars)
    return lambda *symbols: Chains(
        bars_df.filter(bars_df.symbol.isin(*symbols)), ("symbol",)
    )


@pytest.fixture(scope="module")
def averaged(spark):
    """Return a factory that builds a DataFrame of consecutive daily rows from (close, EMA) pairs per symbol."""

    def make_ema_df(**pairs_by_symbol: list[tuple]):
        rows = [
            (symbol, date_from_day_number(day), *pair)
            for symbol in pairs_by_symbol
            for day, pair in enumerate(pairs_by_symbol[symbol], 1)
        ]
        raw_df = spark.createDataFrame(
            rows, "symbol STRING, trade_date DATE, close STRING, average STRING"
        )
        return raw_df.selectExpr(
            "symbol",
            "trade_date",
            "DOUBLE(close) AS close_price",
            "DOUBLE(average) AS ema",
        )

    return make_ema_df


def test_tied_or_null_open_interest_is_not_a_crossover_of_adjacent_contracts(chain):
    assert to_sorted_rows(
        curves.build_adjacent_pairs(chain("A")),
        "seq",
        DAY_OF_MONTH_EXPR,
        "is_crossover",
        "spread",
    ) == [
        (1, 2, False, None),
        (1, 3, True, 11),
        (1, 5, False, 13),
        (2, 5, False, -26),
        (2, 8, True, -14),
    ]


def test_forward_curve_excludes_null_close_but_keeps_zero_close(chain):
    curve_df = curves.forward_curve(chain("A")).filter(f"{DAY_OF_MONTH_EXPR} IN (2, 5)")
    assert to_sorted_rows(
        curve_df,
        DAY_OF_MONTH_EXPR,
        "tenor",
        month_code_expr(),
        "curve_length",
        "front_spread",
        "next_spread",
    ) == [
        (2, 1, "F", 1, 0, None),
        (5, 1, "F", 3, 0, 13),
        (5, 2, "G", 3, 13, -26),
        (5, 3, "H", 3, -13, None),
    ]


def test_max_open_interest_breaks_ties_by_nearest_contract_and_ignores_nulls(chain):
    rows = to_sorted_rows(
        curves.highest_interest_series(chain("A")),
        DAY_OF_MONTH_EXPR,
        month_code_expr(),
        month_code_expr("rolled_contract"),
        "agrees",
    )
    assert rows[:4] == [
        (2, "F", "F", True),
        (3, "G", "G", True),
        (4, "F", "F", True),
        (5, "H", "G", False),
    ]
    assert to_sorted_rows(
        curves.highest_interest_series(chain("S")),
        DAY_OF_MONTH_EXPR,
        "rolled_contract",
        "agrees",
    )[0] == (4, None, False)


def test_front_contracts_can_be_stale_or_future_dated(chain):
    front_contracts_df = rolling.get_front_contracts(
        chain("A"), today=date_from_day_number(8)
    )
    assert to_sorted_rows(
        front_contracts_df,
        "roll_rule",
        month_code_expr(),
        "roll_in",
        "next_contract",
        "close_price",
        "days_stale",
    ) == [
        ("exp_month", "F", None, "AG2024", 13, 3),
        ("expiration", "H", date_from_day_number(8), None, 15, -1),
        ("open_interest", "H", date_from_day_number(8), None, 15, -1),
    ]


def test_roll_costs_accumulate_across_years_and_null_close_has_zero_cost(chain):
    costs_df = (
        rolling.compute_yearly_roll_costs(chain("A", "Y"))
        .filter("roll_rule = 'open_interest'")
        .drop("roll_rule")
    )
    assert to_sorted_rows(costs_df) == [
        ("A", 2024, 2, 1, 1, -3, -3),
        ("Y", 2023, 1, 0, 1, -12, -12),
        ("Y", 2024, 1, 0, 0, 0, -12),
    ]


def test_roll_rules_are_compared_on_common_dates(chain):
    assert to_sorted_rows(rolling.compare_roll_rules(chain("A")).drop("symbol")) == [
        ("exp_month", "expiration", 4, 2, 1, 1, 1),
        ("exp_month", "open_interest", 4, 2, 2, 5.25, 14),
        ("expiration", "open_interest", 6, 0, 1, approx(17 / 6), 13),
    ]


def test_roll_window_is_limited_to_14_days_and_requires_valid_open_interest(chain):
    profile_df = rolling.roll_window_profile(chain("A", "W"))
    filtered_df = profile_df.filter(
        "roll_rule = IF(symbol = 'A', 'open_interest', 'expiration')"
    ).drop("roll_rule")
    assert to_sorted_rows(filtered_df) == [
        ("A", -1, 1, 0.5, 0),
        ("A", 0, 2, 0.75, 2),
        ("W", -14, 1, 0.25, 0),
    ]


def test_ratio_adjustment_scales_earlier_prices_unless_close_is_null_or_negative(chain):
    adjusted_rows = to_sorted_rows(
        series.build_ratio_adjusted_series(chain("A", "Y")),
        "symbol",
        "trade_date",
        "close_price",
    )
    assert [close for *_, close in adjusted_rows] == approx(
        [10, 11, 6, 13, 14, 15, 4, -7, 9]
    )


def test_segment_bars_include_shown_and_hidden_candidates(chain):
    segment_bars = to_sorted_rows(
        series.get_segment_bars(chain("A")),
        month_code_expr(),
        DAY_OF_MONTH_EXPR,
        "is_shown",
    )
    assert [
        f"{month_code}{day}" for month_code, day, is_shown in segment_bars if is_shown
    ] == "F2 F4 G3 G5 H8 H9".split()
    assert [
        f"{month_code}{day}"
        for month_code, day, is_shown in segment_bars
        if not is_shown
    ] == ["F3", "F5", "G8"]


def test_roll_bars_include_full_incoming_and_outgoing_bars(chain):
    bars_df = series.get_roll_bars(chain("A"), ["expiration"])
    assert to_sorted_rows(
        bars_df,
        "seq",
        "side",
        month_code_expr(),
        DAY_OF_MONTH_EXPR,
        "high_price",
        "open_interest",
    ) == [
        (1, "incoming", "G", 5, 27, None),
        (1, "outgoing", "F", 5, 14, 1),
        (2, "incoming", "H", 8, 15, 3),
        (2, "outgoing", "G", 8, 29, 1),
    ]


def test_missing_day_is_reported_as_fallback_day_and_missing_span(spark, root, chain):
    fallback_df = audits.show_through_days(chain("A"))
    assert to_sorted_rows(fallback_df) == [
        ("A", "open_interest", date_from_day_number(4), "AG2024", "AF2024", 12, 22, -10)
    ]
    assert to_sorted_rows(audits.find_missing_spans(load_bars(spark, root))) == [
        ("A", "AG2024", date_from_day_number(4), date_from_day_number(4), 1)
    ]


def test_cutoff_audit_reports_repeated_date_backward_roll_and_skipped_contract(chain):
    cutoffs_df = audits.audit_chain_cutoffs(chain("A", "S")).filter(
        "roll_rule = IF(symbol = 'A', 'exp_month', 'expiration')"
    )
    assert to_sorted_rows(cutoffs_df.drop("roll_rule")) == [
        ("A", 3, 0, date_from_day_number(1), 0, 0, date_from_day_number(5), 4),
        ("S", 3, 2, None, 1, 1, date_from_day_number(9), 0),
    ]


def test_preview_head_and_tail_overlap_for_short_series(averaged):
    preview_df = audits.preview_series(
        averaged(A=[(1, 0), (None, 0), (3, 0)]), ["symbol"], rows=2
    )
    expected = [
        ("head", 0, 3, 1),
        ("head", 1, 3, None),
        ("tail", 1, 3, None),
        ("tail", 2, 3, 3),
    ]
    assert (
        to_sorted_rows(preview_df, "side", "row_no", "series_rows", "close_price")
        == expected
    )


def test_quality_checks_skip_null_comparisons_but_enforce_non_null_bound(spark):
    bars_df = spark.sql(
        """SELECT 'A' AS symbol, 'AF2024' AS contract, DATE'2023-12-31' + n AS trade_date, * FROM VALUES
           (1, -2, -2, -3, -3, 0, 0), (2, 5, 4, NULL, NULL, NULL, -1), (6, NULL, 1, 2, 0, -1, NULL)
           AS bars(n, open_price, high_price, low_price, close_price, volume, open_interest)"""
    )
    assert to_sorted_rows(
        audits.find_failed_checks(bars_df), DAY_OF_MONTH_EXPR, "check_name"
    ) == [
        *(
            (2, name)
            for name in ("negative_interest", "no_close", "open_outside_range")
        ),
        *(
            (6, name)
            for name in (
                "close_outside_range",
                "high_below_low",
                "negative_volume",
                "weekend",
                "zero_close",
            )
        ),
    ]


def test_catalog_reconciliation_reports_every_status(spark):
    bar_rows = [
        (f"A{month_code}2024", date_from_day_number(day))
        for month_code in "FGHJ"
        for day in (1, 5)
    ]
    bars_df = spark.createDataFrame(bar_rows, "contract STRING, trade_date DATE")
    catalog_rows = [
        ("AF2024", date_from_day_number(4)),
        ("AG2024", date_from_day_number(5)),
        ("AH2024", date_from_day_number(6)),
        ("AJ2024", None),
        ("AK2024", date_from_day_number(5)),
    ]
    reconciled_df = audits.reconcile_catalog(
        bars_df, spark.createDataFrame(catalog_rows, "contract STRING, to_date DATE")
    )
    assert to_sorted_rows(
        reconciled_df, month_code_expr(), "status", "days_behind"
    ) == [
        ("F", "ahead", -1),
        ("G", "current", 0),
        ("H", "behind", 1),
        ("J", "unwanted", None),
        ("K", "missing", None),
    ]


def test_spike_is_at_least_double_or_at_most_half_of_both_positive_neighbours(averaged):
    closes_df = averaged(
        A=[(close, 0) for close in (99, 60, 120, None, -1, 60, 61, 121, 61, 30.5, 61)]
    )
    spikes_df = audits.detect_price_spikes(
        closes_df.selectExpr("*", "'AF2024' AS contract")
    )
    assert to_sorted_rows(
        spikes_df, DAY_OF_MONTH_EXPR, "previous_close", "close_price", "next_close"
    ) == [(3, 60, 120, 60), (10, 61, 30.5, 61)]


def test_ema_crossings_skip_nulls_and_closes_equal_to_ema(averaged):
    ema_df = averaged(
        A=[(2, 1), (1, 1.0000005), (3, 1), (None, 1), (0, 1), (0, None), (5, 1)]
    )
    crossings_df = trends.find_ema_crossings(ema_df).drop("symbol")
    assert to_sorted_rows(crossings_df) == [
        (date_from_day_number(5), "below", 0, date_from_day_number(7), 5),
        (date_from_day_number(7), "above", 5, None, None),
    ]


def test_market_breadth_counts_products_at_ema_and_excludes_null_ema(spark, averaged):
    products_df = spark.sql(
        "VALUES ('A', NULL), ('B', 'unknown'), ('C', NULL), ('D', 'x') AS p(symbol, exchange_code)"
    )
    breadth_df = trends.market_breadth(
        averaged(A=[(2, 1)], B=[(1, 1)], C=[(1, None)], D=[(0, 1)]), products_df
    )
    assert to_sorted_rows(breadth_df.drop("trade_date")) == [
        ("unknown", 2, 1, 0, 0.5),
        ("x", 1, 0, 1, 0),
    ]


def test_trend_requires_all_three_timeframes_to_agree(spark):
    stack_args = "'rise', id, 'fall', -id, 'dip', IF(id = 699, 680, id), 'flat', 1L, 'gap', nullif(id, 699), 'young', id"
    closes_df = spark.range(700).selectExpr(
        "id", f"stack(6, {stack_args}) AS (symbol, close)"
    )
    closes_df = closes_df.filter("symbol != 'young' OR id > 400")
    value_exprs = (f"DOUBLE(close) AS {name}" for name in BAR_VALUE_COLUMNS)
    screen_df = trends.screen_trends(
        closes_df.selectExpr(
            "symbol", "DATE'2022-01-01' + INT(id) AS trade_date", *value_exprs
        )
    )
    assert to_sorted_rows(
        screen_df, "symbol", "daily_side", "monthly_side", "trend"
    ) == [
        ("dip", "below", "above", "mixed"),
        ("fall", "below", "below", "down"),
        ("flat", "level", "level", "mixed"),
        ("gap", None, None, "unknown"),
        ("rise", "above", "above", "up"),
        ("young", "above", None, "unknown"),
    ]


def test_backtest_pnl_uses_previous_day_position(averaged):
    ema_df = averaged(
        A=[
            (9, None),
            (10, 9),
            (13, 9),
            (11, 12),
            (None, 12),
            (12, 12),
            (20, 12),
            (23, 12),
            (22, 12),
        ]
    )
    backtest_df = trends.backtest_ema_strategy(ema_df, {"ema": 20})
    assert [
        row[1:]
        for row in to_sorted_rows(
            backtest_df, DAY_OF_MONTH_EXPR, "position", "equity", "drawdown"
        )
    ] == [
        *((1, 0, 0), (1, 3, 0), (-1, 1, 2), (0, 0, 3)),
        *((1, 0, 3), (1, 3, 0), (1, 2, 1)),
    ]
    assert to_sorted_rows(trends.backtest_summary(backtest_df)) == [
        ("A", 20, 7, 4, 2, 3, 3)
    ]


def test_top_movers_require_previous_week_and_break_ties_by_ascending_symbol(spark):
    adjusted_df = spark.sql(
        """SELECT symbol, DATE'2023-12-31' + n AS trade_date, DOUBLE(close) AS close_price, DOUBLE(raw) AS raw_close
           FROM VALUES ('A', 7, -1, 10), ('A', 8, 4, 15), ('B', 5, 2, 2), ('B', 12, 3, 3), ('B', 14, NULL, NULL),
                       ('C', 5, 4, 4), ('C', 12, 5, 5), ('D', 5, 4, 4), ('D', 12, 3, 3),
                       ('FLAT', 5, 1, 1), ('FLAT', 12, 1, 1),
                       ('GAP', 0, 1, 1), ('GAP', 12, 9, 9), ('ZERO', 5, 0, 0), ('ZERO', 12, 9, 9)
           AS days(symbol, n, close, raw)"""
    )
    assert to_sorted_rows(market.rank_top_movers(adjusted_df, places=2)) == [
        (date_from_day_number(14), "faller", 1, "D", -0.25),
        (date_from_day_number(14), "riser", 1, "A", 0.5),
        (date_from_day_number(14), "riser", 2, "B", 0.5),
    ]


def test_trend_fit_requires_min_examples_and_non_constant_ema_distance(averaged):
    ema_df = averaged(
        LINE=[(0, 0), (1, 0), (None, 0), (4, 2), (9, 6)],
        STEADY=[(0, 0), (1, 0), (2, 0), (3, 0)],
        LEVEL=[(0, 0), (1, 1), (3, 3), (7, 7)],
        SHORT=[(0, 0), (1, 0), (4, 2)],
    )
    assert to_sorted_rows(fit_trends(ema_df, min_examples=3)) == [
        (
            "LINE",
            3,
            approx(1),
            approx(2),
            approx(1),
            date_from_day_number(5),
            approx(7),
        ),
        ("STEADY", 3, approx(1), approx(0), None, date_from_day_number(4), approx(1)),
    ]


def test_diagnose_requests_reports_every_validation_error(spark, root):
    requests_df = spark.sql(
        """SELECT *, false AS is_backadjusted FROM VALUES
           (1, 'A', 'F', -5, 99999, 'exp_month'), (2, NULL, 'FF', 1, 0, 'exp_month'), (3, 'A', 'FF', 1, 0, 'exp_month'),
           (4, 'A', 'F', 2025, 2024, 'exp_month'), (5, 'A', 'Z', 2024, 2024, NULL),
           (6, 'A', 'F', 2024, 2024, 'Expiration')
           AS asked(request_id, symbol, month_cycle, first_year, last_year, roll_rule)"""
    )
    assert to_sorted_rows(
        requests.request_problems(
            requests_df,
            requests.get_servable_requests(requests_df, load_bars(spark, root)),
        )
    ) == [
        (2, "missing_argument", False),
        (3, "bad_cycle", False),
        (4, "bad_years", False),
        (5, "no_contracts", False),
        (5, "unknown_rule", False),
        (6, "unknown_rule", True),
    ]


def test_resume_load_list_returns_contracts_without_usable_file_for_run(
    spark, tmp_path
):
    builder = MarketBuilder()
    builder.product("A", "F", 2024)
    builder.list_code("AF2024", from_date=date(2024, 3, 8))
    builder.list_code("AG2024", from_date=date(2024, 3, 9))
    builder.deliver("AF2024", [make_line(date_from_day_number(1), 1)], run_id=2)
    builder.deliver("AH2024", [make_line(None, None)])
    builder.deliver("AJ2024", [])
    builder.rows["deliveries"] *= 2
    builder.drop_in_inbox("AJ2024", CSV_HEADER, run_id=1)
    builder.drop_in_inbox("AK2024", f"{CSV_HEADER}\n2024-01-02,,,,,,,,", run_id=1)
    pending_df = catalog.resume_load_list(
        spark, builder.write(spark, tmp_path).root
    ).filter("run_id = 1")
    assert to_sorted_rows(pending_df, month_code_expr(), "attempts", "reason") == [
        ("F", 0, "never_fetched"),
        ("J", 2, "unusable"),
    ]
