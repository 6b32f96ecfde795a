"""Continuous series: stitching held contracts together and adjusting for roll gaps.

A series has one row per date, so the size of each window partition is bounded by the number of calendar days.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollcurve.functions.daysets import day_bitmask_in_bitmap, day_bitmask
from rollcurve.functions.sql import FRAME_BEFORE_CURRENT_ROW, over
from rollcurve.operators.chains import Chains, join_bars_on_dates, join_contract_bars
from rollcurve.operators.rolls import (
    OPEN_INTEREST,
    ROLL_RULES,
    get_held_contracts,
    get_series_keys,
    build_selected_day_bitmaps,
)
from rollcurve.schemas import BAR_VALUE_COLUMNS, PRICE_COLUMNS

_ROLL_DAYS_BITMAP_EXPR = f"{day_bitmask_in_bitmap('slice_no', 'in_date')} | {day_bitmask_in_bitmap('slice_no', 'exit_date')}"
_IS_ROLL_IN_BAR = "seq > 0 AND trade_date = in_date"
_IS_GAP_APPLIED = f"{_IS_ROLL_IN_BAR} AND is_applied"

# Window frames for a series sorted by date descending, so an expanding frame sums later dates in a single pass.
_SAME_DAY_FRAME = "RANGE BETWEEN CURRENT ROW AND CURRENT ROW"
_LATER_DAYS_FRAME = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def continuous_series(
    chains: Chains, roll_rule: str = OPEN_INTEREST, is_backadjusted: bool = False
) -> DataFrame:
    """Build one continuous daily series per chain, using ``roll_rule``.

    A back-adjusted series also includes the ``gap``, ``price_offset`` and ``raw_close`` columns.
    """
    if is_backadjusted:
        return back_adjust_prices(stitch_series_with_offsets(chains, [roll_rule]))
    return stitch_series(chains, [roll_rule])


def build_series_variants(chains: Chains) -> DataFrame:
    """Build all six series per chain, stitching each rule once and reusing it for both ``is_backadjusted`` values."""
    variants = stitch_series_with_offsets(chains, ROLL_RULES).selectExpr(
        "*", "explode(array(false, true)) AS is_backadjusted"
    )
    return back_adjust_prices(variants, when="is_backadjusted")


def build_ratio_adjusted_series(
    chains: Chains, roll_rule: str = OPEN_INTEREST
) -> DataFrame:
    """Build a series with prices scaled by ``price_factor``, the product of the close ratios of all later rolls.

    Unlike additive adjustment, this preserves percentage returns and signs. A roll's ratio is 1 unless
    both closes are positive.
    """
    closes_are_positive = "close_price > 0 AND outgoing.close_price > 0"
    log_ratio_sum_expr = f"sum(IF({_IS_GAP_APPLIED} AND {closes_are_positive}, ln(close_price) - ln(outgoing.close_price), 0D))"
    factor_expr = f"exp(coalesce({log_ratio_sum_expr} {over(get_series_keys(chains), 'trade_date DESC', _LATER_DAYS_FRAME)}, 0D))"
    series = (
        _get_series_and_roll_bars(chains, [roll_rule])
        .selectExpr("*", f"{factor_expr} AS price_factor")
        .filter("is_shown")
    )
    adjusted_series = series.withColumns(
        {name: expr(f"{name} * price_factor") for name in PRICE_COLUMNS}
    )
    return adjusted_series.selectExpr(*_get_series_columns(chains), "price_factor")


def get_segment_bars(chains: Chains, roll_rule: str = OPEN_INTEREST) -> DataFrame:
    """Return each held contract's bars on or after its roll-in; ``is_shown`` flags the latest contract per date."""
    bars = join_contract_bars(
        chains, get_held_contracts(chains, [roll_rule]), ["seq", "roll_in", "in_date"]
    )
    is_latest_expr = f"seq = max(seq) {over(chains.day_keys)}"
    return bars.filter("trade_date >= in_date").selectExpr(
        "*", f"{is_latest_expr} AS is_shown"
    )


def stitch_series(chains: Chains, rules: Sequence[str] = ROLL_RULES) -> DataFrame:
    """Build the unadjusted series, taking each date's entire bar from the latest held contract that has one.

    Held contracts have no end date, so the series falls back to an older contract when the current one has no bar.
    """
    return _get_held_bars(chains, rules, "shown_bits").selectExpr(
        *_get_series_columns(chains)
    )


def stitch_series_with_offsets(
    chains: Chains, rules: Sequence[str] = ROLL_RULES
) -> DataFrame:
    """Build the unadjusted series with each date's ``gap`` and ``price_offset``, the sum of all later gaps."""
    keys = get_series_keys(chains)
    gap_sum_expr = f"sum(IF({_IS_GAP_APPLIED}, gap, 0D))"
    bars_with_offsets = _get_series_and_roll_bars(chains, rules).selectExpr(
        *_get_series_columns(chains),
        f"{gap_sum_expr} {over(keys, 'trade_date DESC', _SAME_DAY_FRAME)} AS gap",
        f"coalesce({gap_sum_expr} {over(keys, 'trade_date DESC', _LATER_DAYS_FRAME)}, 0D) AS price_offset",
        "is_shown",
    )
    return bars_with_offsets.filter("is_shown").drop("is_shown")


def back_adjust_prices(series: DataFrame, when: str = "true") -> DataFrame:
    """Back-adjust the rows matching the SQL predicate ``when``, keeping the unadjusted close as ``raw_close``."""
    offset_expr = f"IF({when}, price_offset, 0D)"
    adjusted_prices = {name: expr(f"{name} + {offset_expr}") for name in PRICE_COLUMNS}
    return series.withColumns(
        {
            **adjusted_prices,
            "price_offset": expr(offset_expr),
            "raw_close": expr("close_price"),
        }
    )


def roll_gaps(chains: Chains, rules: Sequence[str] = ROLL_RULES) -> DataFrame:
    """Return one row per roll into a held contract, with the outgoing close, incoming close and price gap.

    Each close comes from that contract's first bar on or after the roll, so the two dates may differ.
    """
    return _get_roll_in_bars(chains, rules).selectExpr(
        *get_series_keys(chains),
        "seq",
        "contract",
        "outgoing.contract AS from_contract",
        "roll_in",
        "outgoing.trade_date AS out_date",
        "outgoing.close_price AS out_close",
        "in_date",
        "close_price AS in_close",
        "gap",
        "is_applied",
    )


def get_roll_bars(chains: Chains, rules: Sequence[str] = ROLL_RULES) -> DataFrame:
    """Return two rows per roll into a held contract: the full 'outgoing' and 'incoming' bars."""
    bar_fields = ("contract", "trade_date", *BAR_VALUE_COLUMNS)
    unpivoted_bars = _get_roll_in_bars(chains, rules, BAR_VALUE_COLUMNS).selectExpr(
        "*",
        f"stack(2, 'outgoing', outgoing, 'incoming', struct({', '.join(bar_fields)})) AS (side, bar)",
    )
    return unpivoted_bars.selectExpr(
        *get_series_keys(chains), "seq", "roll_in", "side", "bar.*"
    )


def _get_series_columns(chains: Chains) -> list[str]:
    return [
        *get_series_keys(chains),
        "trade_date",
        "seq",
        "contract",
        *BAR_VALUE_COLUMNS,
    ]


def _get_held_bars(
    chains: Chains, rules: Sequence[str], day_mask_expr: str
) -> DataFrame:
    """Return held contracts' bars on the days in ``day_mask_expr``, deriving ``is_shown`` from bitmaps to avoid a sort."""
    day_bitmaps = build_selected_day_bitmaps(chains, rules).selectExpr(
        "*", f"held_bits & ({day_mask_expr}) AS bits"
    )
    bars = join_bars_on_dates(
        chains,
        day_bitmaps,
        [
            "roll_rule",
            "seq",
            "roll_in",
            "in_date",
            "exit_date",
            "is_applied",
            "shown_bits",
        ],
    )
    return bars.selectExpr(
        "*", f"shown_bits & {day_bitmask('trade_date')} <> 0 AS is_shown"
    )


def _get_series_and_roll_bars(chains: Chains, rules: Sequence[str]) -> DataFrame:
    """Return the series bars plus both bars of each roll, so gaps are computed without a join or a second pass."""
    return _with_gaps(
        _get_held_bars(chains, rules, f"shown_bits | {_ROLL_DAYS_BITMAP_EXPR}"),
        chains,
        ["close_price"],
    )


def _get_roll_in_bars(
    chains: Chains,
    rules: Sequence[str],
    value_columns: Sequence[str] = ("close_price",),
) -> DataFrame:
    return _with_gaps(
        _get_held_bars(chains, rules, _ROLL_DAYS_BITMAP_EXPR), chains, value_columns
    ).filter(_IS_ROLL_IN_BAR)


def _with_gaps(
    bars: DataFrame, chains: Chains, value_columns: Sequence[str]
) -> DataFrame:
    """Add the ``outgoing`` bar's ``value_columns`` and the ``gap``, both valid only on a contract's roll-in bar.

    The output is partitioned by chain, which downstream windows and aggregations over a series reuse.
    """
    exit_bar_expr = f"IF(trade_date = exit_date, struct(contract, trade_date, {', '.join(value_columns)}), NULL)"
    preceding_window = over(
        get_series_keys(chains), "seq, trade_date", FRAME_BEFORE_CURRENT_ROW
    )
    return (
        chains.gather(bars)
        .selectExpr("*", f"last({exit_bar_expr}, true) {preceding_window} AS outgoing")
        .selectExpr("*", "coalesce(close_price - outgoing.close_price, 0D) AS gap")
    )
