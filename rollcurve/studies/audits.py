"""Data quality checks for the stored bars and the series derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollcurve.functions.codes import extract_symbol
from rollcurve.functions.daysets import (
    DAYS_PER_BITMAP,
    day_bitmask,
    bitmask_on_or_after,
    bit_position_to_date,
    bitmap_index,
)
from rollcurve.functions.sql import (
    FRAME_ENTIRE_PARTITION,
    FRAME_THROUGH_CURRENT_ROW,
    aliased_columns,
    over,
)
from rollcurve.operators.asof import join_as_of
from rollcurve.operators.chains import Chains, join_bars_on_dates
from rollcurve.operators.rolls import (
    get_held_contracts,
    build_roll_calendar,
    get_series_keys,
    build_selected_day_bitmaps,
)

PREVIEW_ROWS = 5
SPIKE_FACTOR = 2.0

# Maps each check name to its failure condition. Negative prices are valid.
BAR_CHECKS = {
    "no_close": "close_price IS NULL",
    "zero_close": "close_price = 0",
    "high_below_low": "high_price < low_price",
    "open_outside_range": "open_price > high_price OR open_price < low_price",
    "close_outside_range": "close_price > high_price OR close_price < low_price",
    "negative_volume": "volume < 0",
    "negative_interest": "open_interest < 0",
    "weekend": "weekday(trade_date) >= 5",
}


def find_failed_checks(bars: DataFrame) -> DataFrame:
    """Return one row per bar and failed check in ``BAR_CHECKS``."""
    check_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in BAR_CHECKS.items()
    )
    invalid_bars = bars.filter(" OR ".join(BAR_CHECKS.values()))
    check_results = invalid_bars.selectExpr(
        "symbol",
        "contract",
        "trade_date",
        f"explode(array({check_exprs})) AS check_name",
    )
    return check_results.filter("check_name IS NOT NULL")


def reconcile_catalog(bars: DataFrame, tracked_contracts: DataFrame) -> DataFrame:
    """Compare each contract's last stored date with its ``to_date`` in the catalog."""
    catalog_dates = tracked_contracts.filter("to_date IS NOT NULL").selectExpr(
        "contract", "to_date"
    )
    stored_dates = bars.groupBy("contract").agg(
        *aliased_columns(last_date="max(trade_date)")
    )
    return catalog_dates.join(stored_dates, "contract", "full").selectExpr(
        "contract",
        f"{extract_symbol('contract')} AS symbol",
        "to_date",
        "last_date",
        """CASE WHEN last_date IS NULL THEN 'missing' WHEN to_date IS NULL THEN 'unwanted'
                WHEN to_date > last_date THEN 'behind' WHEN to_date < last_date THEN 'ahead'
                ELSE 'current' END AS status""",
        "datediff(to_date, last_date) AS days_behind",
    )


def find_missing_spans(bars: DataFrame) -> DataFrame:
    """Find spans of consecutive product trading days missing between each contract's first and last bar.

    Bars are aggregated into day bitmaps before any shuffle, and only the missing days are expanded back
    into rows. Missing days with the same number of preceding bars form one span (gaps and islands).
    """
    contract_keys = ["symbol", "contract"]
    contract_bitmaps = bars.groupBy(
        *contract_keys, *aliased_columns(own_slice=bitmap_index("trade_date"))
    ).agg(*aliased_columns(bits=f"bit_or({day_bitmask('trade_date')})"))
    product_bitmaps = contract_bitmaps.groupBy(
        "symbol", *aliased_columns(slice_no="own_slice")
    ).agg(*aliased_columns(traded="bit_or(bits)"))
    dense_bitmaps = (
        contract_bitmaps.selectExpr(
            "*",
            f"sum(bit_count(bits)) {over(contract_keys, 'own_slice', FRAME_THROUGH_CURRENT_ROW)} AS bars_so_far",
            f"sum(bit_count(bits)) {over(contract_keys, 'own_slice', FRAME_ENTIRE_PARTITION)} AS bar_count",
            f"lead(own_slice) {over(contract_keys, 'own_slice')} AS next_slice",
        )
        .selectExpr(
            "*",
            "explode(sequence(own_slice, coalesce(next_slice - 1, own_slice))) AS slice_no",
        )
        .selectExpr("*", "IF(slice_no = own_slice, bits, 0L) AS present")
    )
    missing_days = (
        dense_bitmaps.join(product_bitmaps, ["symbol", "slice_no"])
        .filter("traded > present")
        .selectExpr("*", f"explode(sequence(0, {DAYS_PER_BITMAP - 1})) AS bit_no")
        .selectExpr(
            "*", "bars_so_far - bit_count(shiftright(present, bit_no)) AS bars_before"
        )
        .filter(
            "getbit(traded - present, bit_no) = 1 AND bars_before BETWEEN 1 AND bar_count - 1"
        )
    )
    date_expr = bit_position_to_date("slice_no", "bit_no")
    return (
        missing_days.groupBy(*contract_keys, "bars_before")
        .agg(
            *aliased_columns(
                first_missing=f"min({date_expr})",
                last_missing=f"max({date_expr})",
                missing_days="INT(count(*))",
            )
        )
        .drop("bars_before")
    )


def detect_price_spikes(bars: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Find closes at least ``factor`` times higher or lower than both adjacent closes of the same contract.

    This catches errors such as a misplaced decimal point. Only positive closes are considered.
    """
    date_window = over(["contract"], "trade_date")
    closes = bars.filter("close_price > 0").selectExpr(
        "symbol",
        "contract",
        "trade_date",
        f"lag(close_price) {date_window} AS previous_close",
        "close_price",
        f"lead(close_price) {date_window} AS next_close",
    )
    return closes.filter(
        f"""close_price >= {factor}D * previous_close AND close_price >= {factor}D * next_close
            OR previous_close >= {factor}D * close_price AND next_close >= {factor}D * close_price"""
    )


def show_through_days(chains: Chains) -> DataFrame:
    """Find days when the scheduled contract has no bar, so falling back to an older one causes a spurious ``jump``."""
    keys = get_series_keys(chains)
    # A holding period ends at the earliest roll-in of any later contract, which may precede its own start.
    later_contracts_window = over(
        keys, "seq DESC", "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    holding_end_expr = f"min(roll_in) {later_contracts_window} AS turn_end"
    holding_periods = (
        get_held_contracts(chains)
        .selectExpr("*", holding_end_expr)
        .filter("seq > 0 AND (turn_end IS NULL OR roll_in < turn_end)")
        .selectExpr(*keys, "roll_in AS trade_date", "contract AS due_contract")
    )
    fallback_bitmaps = (
        build_selected_day_bitmaps(chains)
        .selectExpr("*", holding_end_expr)
        .filter("turn_end IS NOT NULL")
        .selectExpr(
            "*", f"shown_bits & {bitmask_on_or_after('slice_no', 'turn_end')} AS bits"
        )
    )
    fallback_bars = join_bars_on_dates(
        chains, fallback_bitmaps, ["roll_rule"]
    ).selectExpr(
        *keys, "trade_date", "contract AS shown_contract", "close_price AS shown_close"
    )
    # Without the repartition, the holding periods would be computed in a single task under the as-of join's union.
    with_due_contract = join_as_of(
        fallback_bars, holding_periods.repartition(*keys), keys, "trade_date"
    )
    due_closes = chains.bars.selectExpr(
        *chains.keys,
        "contract AS due_contract",
        "trade_date",
        "close_price AS due_close",
    )
    return join_as_of(
        with_due_contract, due_closes, ["due_contract", *chains.keys], "trade_date"
    ).selectExpr(
        *keys,
        "trade_date",
        "due_contract",
        "shown_contract",
        "shown_close",
        "due_close",
        "shown_close - due_close AS jump",
    )


def audit_chain_cutoffs(chains: Chains) -> DataFrame:
    """Report the schedule's stop date, backward rolls, skipped contracts and days lost per chain and rule."""
    series_end_expr = "max(last_date) FILTER (WHERE is_held)"
    return (
        build_roll_calendar(chains)
        .groupBy(*get_series_keys(chains))
        .agg(
            *aliased_columns(
                chain_length="INT(count(*))",
                kept_rolls="INT(count_if(is_kept AND seq > 0))",
                stop_date="max(stop_date)",
                backward_rolls="INT(count_if(is_kept AND roll_date < previous_roll_date))",
                skipped_count="INT(count_if(is_kept AND NOT is_held))",
                series_end=series_end_expr,
                days_lost=f"datediff(max(last_date), {series_end_expr})",
            )
        )
    )


def preview_series(
    series: DataFrame, keys: Sequence[str], rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the 'head' and 'tail' rows of each series. In a short series, a row can appear in both."""
    numbered = series.selectExpr(
        "*",
        f"BIGINT(row_number() {over(keys, 'trade_date')}) - 1 AS row_no",
        f"count(*) {over(keys, 'trade_date', FRAME_ENTIRE_PARTITION)} AS series_rows",
    )
    sides_expr = f"array(IF(row_no < {rows:d}, 'head', NULL), IF(row_no >= series_rows - {rows:d}, 'tail', NULL))"
    return numbered.selectExpr("*", f"explode({sides_expr}) AS side").filter(
        "side IS NOT NULL"
    )
