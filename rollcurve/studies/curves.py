"""Term structure analyses that compare a product's contracts on each trading day."""

from pyspark.sql import DataFrame

from rollcurve.functions.sql import FRAME_ENTIRE_PARTITION, aliased_columns, over
from rollcurve.operators.chains import Chains, join_bars_on_dates
from rollcurve.operators.rolls import (
    OPEN_INTEREST,
    get_all_rolls,
    align_roll_contracts,
    build_roll_calendar,
    build_selected_day_bitmaps,
)


def build_adjacent_pairs(chains: Chains) -> DataFrame:
    """Compute the calendar spread and open-interest crossover of adjacent contracts on their common dates."""
    # Only the contract order is needed, and it is the same for every roll rule.
    aligned_bars = align_roll_contracts(
        chains, get_all_rolls(build_roll_calendar(chains, [OPEN_INTEREST]))
    )
    return aligned_bars.selectExpr(
        *chains.keys,
        "seq",
        "trade_date",
        "from_contract",
        "contract AS to_contract",
        "nearer_open_interest AS from_interest",
        "open_interest AS to_interest",
        "(open_interest > nearer_open_interest) IS TRUE AS is_crossover",
        "close_price - nearer_close_price AS spread",
    )


def forward_curve(chains: Chains) -> DataFrame:
    """Return each day's closes by tenor, with spreads to the front contract and the next contract."""
    tenor_window = over(chains.day_keys, "place")
    return chains.bars.filter("close_price IS NOT NULL").selectExpr(
        *chains.keys,
        "trade_date",
        f"row_number() {tenor_window} AS tenor",
        "contract",
        "close_price",
        f"INT(count(*) {over(chains.day_keys, 'place', FRAME_ENTIRE_PARTITION)}) AS curve_length",
        f"close_price - first(close_price) {tenor_window} AS front_spread",
        f"lead(close_price) {tenor_window} - close_price AS next_spread",
    )


def highest_interest_series(chains: Chains) -> DataFrame:
    """Return each day's contract with the highest open interest, alongside the one in the continuous series."""
    bars = join_bars_on_dates(
        chains,
        build_selected_day_bitmaps(chains, [OPEN_INTEREST]).selectExpr(
            "*", "shown_bits AS bits"
        ),
        ["seq"],
        "left",
    )
    # Nulls sort lowest in struct comparisons, and negating place breaks ties in favour of the nearer contract.
    daily_top = bars.groupBy("trade_date", *chains.slice_keys).agg(
        *aliased_columns(
            top="max(struct(open_interest, -place, contract, close_price))",
            rolled_contract="max_by(contract, seq)",
        )
    )
    return daily_top.selectExpr(
        *chains.keys,
        "trade_date",
        "top.contract",
        "top.close_price",
        "top.open_interest",
        "rolled_contract",
        "top.contract <=> rolled_contract AS agrees",
    )
