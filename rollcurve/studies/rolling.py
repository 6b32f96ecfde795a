"""Roll rule analyses: current front contracts, roll costs and differences between rules."""

from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame

from rollcurve.functions.sql import (
    FRAME_THROUGH_CURRENT_ROW,
    date_literal,
    aliased_columns,
    over,
)
from rollcurve.operators.chains import Chains, join_bars_in_range
from rollcurve.operators.rolls import (
    ROLL_RULES,
    get_held_contracts,
    get_scheduled_rolls,
    align_roll_contracts,
    build_roll_calendar,
    get_series_keys,
)
from rollcurve.operators.series import (
    roll_gaps,
    back_adjust_prices,
    stitch_series_with_offsets,
)

PROFILE_DAYS = 14


def get_front_contracts(chains: Chains, today: date) -> DataFrame:
    """Return the front contract per chain and rule, with its latest bar, that bar's age and the next contract."""
    keys = get_series_keys(chains)
    front_contracts = (
        get_held_contracts(chains)
        .selectExpr("*", f"max(seq) {over(keys)} AS front_seq")
        .filter("seq = front_seq")
    )
    latest_bars = join_bars_in_range(
        chains,
        front_contracts,
        "last_date",
        "last_date",
        ["roll_rule", "roll_in", "next_contract"],
    )
    return latest_bars.selectExpr(
        *keys,
        "contract",
        "roll_in",
        "next_contract",
        "trade_date AS last_date",
        "close_price",
        "open_interest",
        f"datediff({date_literal(today)}, trade_date) AS days_stale",
    )


def compute_yearly_roll_costs(chains: Chains) -> DataFrame:
    """Sum roll gaps per chain, rule and year, with a running total. Positive gaps are a cost to a long position."""
    keys = get_series_keys(chains)
    yearly_costs = (
        roll_gaps(chains)
        .filter("is_applied")
        .groupBy(*keys, *aliased_columns(roll_year="year(in_date)"))
        .agg(
            *aliased_columns(
                roll_count="count(*)",
                dearer_count="count_if(gap > 0)",
                cheaper_count="count_if(gap < 0)",
                gap_sum="sum(gap)",
            )
        )
    )
    return yearly_costs.selectExpr(
        "*",
        f"sum(gap_sum) {over(keys, 'roll_year', FRAME_THROUGH_CURRENT_ROW)} AS gap_to_date",
    )


def compare_roll_rules(chains: Chains) -> DataFrame:
    """Compare the dates, contracts and closes of the back-adjusted series for each pair of roll rules."""
    pivot_aggs = {
        f"{rule}_{name}": f"max({name}) FILTER (WHERE roll_rule = '{rule}')"
        for rule in ROLL_RULES
        for name in ("seq", "close_price")
    }
    pivoted = (
        back_adjust_prices(stitch_series_with_offsets(chains))
        .groupBy(*chains.keys, "trade_date")
        .agg(*aliased_columns(**pivot_aggs))
    )
    rule_exprs = [
        f"'{rule}', {rule}_seq, {rule}_close_price" for rule in sorted(ROLL_RULES)
    ]
    pair_exprs = [", ".join(pair) for pair in combinations(rule_exprs, 2)]
    rule_pairs = pivoted.selectExpr(
        *chains.keys,
        f"stack({len(pair_exprs)}, {', '.join(pair_exprs)}) AS (rule_a, seq_a, close_a, rule_b, seq_b, close_b)",
    )
    return rule_pairs.groupBy(*chains.keys, "rule_a", "rule_b").agg(
        *aliased_columns(
            common_days="count(seq_a, seq_b)",
            lone_days="count_if((seq_a IS NULL) <> (seq_b IS NULL))",
            differing_days="count_if(seq_a <> seq_b)",
            mean_abs_diff="avg(abs(close_a - close_b))",
            max_abs_diff="max(abs(close_a - close_b))",
        )
    )


def roll_window_profile(chains: Chains, window_days: int = PROFILE_DAYS) -> DataFrame:
    """Compute the incoming contract's mean share of open interest per chain, rule and day offset from the roll."""
    date_range = (
        f"date_sub(roll_date, {window_days:d})",
        f"date_add(roll_date, {window_days:d})",
    )
    aligned_bars = align_roll_contracts(
        chains,
        get_scheduled_rolls(build_roll_calendar(chains)),
        date_range,
        ["roll_rule", "roll_date"],
    )
    return (
        aligned_bars.selectExpr(
            "*", "open_interest + nearer_open_interest AS both_interest"
        )
        .filter("both_interest > 0 AND least(open_interest, nearer_open_interest) >= 0")
        .groupBy(
            *get_series_keys(chains),
            *aliased_columns(day_offset="datediff(trade_date, roll_date)"),
        )
        .agg(
            *aliased_columns(
                roll_count="count(*)",
                mean_share="avg(open_interest / both_interest)",
                crossed_count="count_if(open_interest > nearer_open_interest)",
            )
        )
    )
