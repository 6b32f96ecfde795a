"""Tests for rolling, stitching and back-adjusting contract chains, using hand-computed expected values."""

import math
from datetime import date

import pytest

from rollcurve.operators.chains import build_chains_from_bars, build_chain_entries
from rollcurve.operators.rolls import (
    EXP_MONTH,
    EXPIRATION,
    OPEN_INTEREST,
    get_all_rolls,
    build_roll_calendar,
)
from rollcurve.operators.series import (
    continuous_series,
    roll_gaps,
    build_series_variants,
)
from rollcurve.plans.common import load_chains
from rollcurve.session import materialize
from tests.compare import to_sorted_rows
from tests.markets import MarketBuilder, make_line


def parse_month_day(month_day: str) -> date:
    return date.fromisoformat(
        f"2020-{month_day}" if month_day.startswith("12") else f"2021-{month_day}"
    )


# Product symbol -> contract month code -> trade date (MM-DD) -> (close, open interest).
CHAINS = {
    "T": {
        "F": {
            "12-31": (99, 60),
            "01-04": (100, 50),
            "01-05": (101, 40),
            "01-06": (102, 30),
            "01-07": (103, 20),
        }
        | {"01-08": (104, 10)},
        "G": {
            "12-31": (104, 10),
            "01-05": (106, 40),
            "01-06": (108, 45),
            "01-08": (111, 60),
            "02-01": (112, 50),
        }
        | {"02-02": (113, 40)},
        "H": {
            "01-05": (110, 99),
            "01-08": (114, 20),
            "02-01": (110, 30),
            "02-02": (109, 35),
            "03-01": (115, 70),
        }
        | {"03-02": (116, 70)},
        "J": {"03-01": (118, 5), "03-02": (119, 6)},
        "K": {"03-01": (120, 1), "03-02": (121, 2)},
    },
    "SKIP": {
        "F": {"01-04": (3, 1), "01-08": (10, 1)},
        "G": {"01-04": (50, 1), "01-06": (50, 1)},
        "H": {"01-07": (4, 1), "01-08": (5, 1), "01-12": (6, 1)},
    },
    "NULLS": {
        "F": {"01-04": (1, 5), "01-05": (None, 5)},
        "G": {"01-04": (7, math.nan), "01-05": (8, None)},
    },
    "TWICE": {
        "F": {"01-04": (10, 1)},
        "G": {"01-11": (20, 1)},
        "H": {"01-11": (23, 1)},
    },
    "ALONE": {"F": {"01-04": (1, 1)}},
    "FIRST": {"F": {"03-01": (1, 1)}, "G": {"03-19": (1, 1)}, "H": {"04-01": (1, 1)}},
}


@pytest.fixture(scope="module")
def chains(spark, tmp_path_factory):
    builder = MarketBuilder()
    for symbol, contracts in CHAINS.items():
        builder.product(symbol, "".join(contracts), 2021)
        for month_code, bars in contracts.items():
            builder.deliver(
                f"{symbol}{month_code}2021",
                [
                    make_line(parse_month_day(month_day), *values)
                    for month_day, values in bars.items()
                ],
            )
    return load_chains(
        spark, builder.write(spark, tmp_path_factory.mktemp("chains")).root
    )


@pytest.fixture(scope="module")
def gaps(chains):
    return materialize(roll_gaps(chains))


@pytest.fixture(scope="module")
def adjusted(chains):
    return materialize(build_series_variants(chains).filter("is_backadjusted"))


@pytest.fixture(scope="module")
def rolls(chains):
    return materialize(get_all_rolls(build_roll_calendar(chains)))


def filter_by_symbol_and_rule(df, symbol: str, rule: str):
    return df.filter(f"symbol = '{symbol}' AND roll_rule = '{rule}'")


@pytest.mark.parametrize(
    ("rule", "wanted"),
    [
        (OPEN_INTEREST, [("01-06", 6), ("02-02", -4)]),
        (EXPIRATION, [("01-08", 7), ("02-02", -4)]),
        (EXP_MONTH, [("01-01", 6), ("02-01", -2)]),
    ],
)
def test_rolls_stop_at_front_contract(gaps, rule, wanted):
    assert to_sorted_rows(
        filter_by_symbol_and_rule(gaps, "T", rule), "roll_in", "gap"
    ) == [(parse_month_day(month_day), gap) for month_day, gap in wanted]


@pytest.mark.parametrize(
    ("rule", "letters", "closes"),
    [
        (
            OPEN_INTEREST,
            "FFFGFGGHHH",
            [101, 102, 103, 104, 99, 107, 108, 109, 115, 116],
        ),
        (EXPIRATION, "FFFFFGGHHH", [102, 103, 104, 105, 106, 107, 108, 109, 115, 116]),
        (EXP_MONTH, "FFGGFGHHHH", [103, 104, 104, 106, 101, 109, 110, 109, 115, 116]),
    ],
)
def test_series_falls_back_to_older_contract_on_missing_day(
    adjusted, rule, letters, closes
):
    series_rows = to_sorted_rows(
        filter_by_symbol_and_rule(adjusted, "T", rule),
        "trade_date",
        "substring(contract, 2, 1)",
        "close_price",
    )
    assert [row[1:] for row in series_rows] == list(zip(letters, closes))


def test_outgoing_and_incoming_bars_can_have_different_dates(gaps):
    first_roll_df = filter_by_symbol_and_rule(gaps, "T", EXP_MONTH).filter("seq = 1")
    assert to_sorted_rows(first_roll_df, "out_date", "in_date") == [
        (parse_month_day("01-04"), parse_month_day("01-05"))
    ]


def test_next_contract_inherits_roll_date_of_skipped_contract(gaps, adjusted):
    gap_rows = to_sorted_rows(
        filter_by_symbol_and_rule(gaps, "SKIP", EXPIRATION),
        "from_contract",
        "contract",
        "roll_in",
        "gap",
    )
    assert gap_rows == [("SKIPF2021", "SKIPH2021", parse_month_day("01-08"), -5)]
    assert to_sorted_rows(
        filter_by_symbol_and_rule(adjusted, "SKIP", EXPIRATION), "close_price"
    ) == [(-2,), (5,), (6,)]


def test_missing_open_interest_is_not_a_crossover_and_null_close_gives_zero_gap(
    rolls, gaps
):
    assert to_sorted_rows(
        filter_by_symbol_and_rule(rolls, "NULLS", OPEN_INTEREST),
        "roll_date",
        "by_crossover",
    ) == [(parse_month_day("01-05"), False)]
    assert to_sorted_rows(
        filter_by_symbol_and_rule(gaps, "NULLS", OPEN_INTEREST), "out_close", "gap"
    ) == [(None, 0)]


def test_only_later_of_two_same_day_gaps_is_applied(gaps, adjusted):
    assert to_sorted_rows(
        filter_by_symbol_and_rule(gaps, "TWICE", EXPIRATION), "seq", "gap", "is_applied"
    ) == [(1, 10, False), (2, 3, True)]
    assert to_sorted_rows(
        filter_by_symbol_and_rule(adjusted, "TWICE", EXPIRATION), "close_price"
    ) == [(13,), (23,)]


def test_single_contract_chain_yields_unadjusted_series(adjusted):
    assert (
        to_sorted_rows(adjusted.filter("symbol = 'ALONE'"), "contract", "price_offset")
        == [("ALONEF2021", 0)] * 3
    )


def test_last_bar_on_first_of_month_rolls_one_month_earlier(rolls):
    assert to_sorted_rows(
        filter_by_symbol_and_rule(rolls, "FIRST", EXP_MONTH), "roll_date"
    ) == [(parse_month_day("02-01"),), (parse_month_day("03-01"),)]


@pytest.mark.parametrize("rule", [EXPIRATION, EXP_MONTH])
def test_single_rule_series_matches_variant_sweep(chains, adjusted, rule):
    single_rule_df = continuous_series(chains, rule, is_backadjusted=True)
    assert to_sorted_rows(single_rule_df) == to_sorted_rows(
        adjusted.filter(f"roll_rule = '{rule}'"), *single_rule_df.columns
    )


def test_long_chain_where_each_roll_depends_on_previous_roll(spark):
    """Each contract always has higher open interest than its predecessor, so it rolls in one day after that contract."""
    bars_df = spark.range(300).selectExpr(
        "concat('LH', 1000 + id) AS contract",
        "DOUBLE(id) AS open_interest",
        "explode(sequence(DATE'2000-01-01' + INT(id) - IF(id > 5, 2, 0), DATE'2000-01-05' + INT(id))) AS trade_date",
    )
    spec_df = spark.sql(
        "SELECT 'L' AS symbol, 'H' AS month_cycle, 1000 AS first_year, 1299 AS last_year"
    )
    calendar = build_roll_calendar(
        build_chains_from_bars(
            bars_df, build_chain_entries(spec_df), values=["open_interest"]
        ),
        [OPEN_INTEREST],
    )
    roll_rows = to_sorted_rows(
        get_all_rolls(calendar),
        "seq",
        "datediff(roll_date, DATE'2000-01-01')",
        "is_held",
    )
    assert roll_rows == [(seq, seq, True) for seq in range(1, 300)]


def test_unknown_roll_rule_raises_value_error(chains):
    with pytest.raises(ValueError, match="open_interes'"):
        continuous_series(chains, "open_interes")
