"""Track changes to bars, rolls and series between deliveries.

An active contract may be fetched any number of times, so no window here spans all of its files.
Instead, files get distributed row numbers and are compared in blocks.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollcurve.functions.codes import extract_symbol
from rollcurve.functions.prices import PRICE_TOLERANCE
from rollcurve.functions.sql import (
    FRAME_BEFORE_CURRENT_ROW,
    FRAME_THROUGH_CURRENT_ROW,
    date_array,
    day_sort_key,
    aliased_columns,
    over,
)
from rollcurve.operators.bars import (
    FETCH_ORDER,
    FILE_KEY,
    build_bars_from_lines,
    filter_lines_by_files,
    get_latest_files,
)
from rollcurve.operators.chains import Chains, build_chains_from_files
from rollcurve.operators.numbering import number_rows
from rollcurve.operators.rolls import (
    OPEN_INTEREST,
    get_scheduled_rolls,
    build_roll_calendar,
)
from rollcurve.operators.series import continuous_series
from rollcurve.schemas import BAR_VALUE_COLUMNS
from rollcurve.session import materialize

FILES_PER_BLOCK = 100_000
_BAR_BLOCK_KEYS = ["sort_key", "contract", "trade_date", "block"]


def get_latest_files_as_of(
    deliveries: DataFrame, report_dates: Sequence[date]
) -> DataFrame:
    """For each ``report_date``, return each contract's latest file among those that had landed by the end of that day."""
    dated_deliveries = deliveries.selectExpr(
        "*", f"explode({date_array(report_dates)}) AS report_date"
    )
    return get_latest_files(
        dated_deliveries.filter("DATE(landed_at) <= report_date"), by=["report_date"]
    )


def find_roll_revisions(chains: Chains, report_dates: Sequence[date]) -> DataFrame:
    """Find the open-interest rolls that were rescheduled or removed between consecutive report dates.

    ``chains`` must be keyed by ``report_date``, and ``report_dates`` must list those dates in order.
    """
    report_dates_expr = date_array(report_dates)
    roll_window = over(["symbol", "from_contract", "to_contract"], "report_date")
    next_report_date = f"get({report_dates_expr}, INT(array_position({report_dates_expr}, report_date)))"
    rolls = get_scheduled_rolls(
        build_roll_calendar(chains, [OPEN_INTEREST])
    ).selectExpr(
        "symbol",
        "from_contract",
        "to_contract",
        f"{next_report_date} AS revised_on",
        "roll_date AS old_date",
        f"IF(lead(report_date) {roll_window} = {next_report_date}, lead(roll_date) {roll_window}, NULL) AS new_date",
    )
    return rolls.filter("revised_on IS NOT NULL AND old_date IS DISTINCT FROM new_date")


def delivery_changes(
    deliveries: DataFrame, lines: DataFrame, files_per_block: int = FILES_PER_BLOCK
) -> DataFrame:
    """Return the bars that each file 'added', 'removed' or 'changed' relative to the contract's previous file."""
    files = _sequence_files(deliveries).filter(
        "previous_file_id IS NOT NULL OR next_file_id IS NOT NULL"
    )
    changes = _diff_consecutive_files(files, lines, files_per_block).filter(
        "previous_file_id IS NOT NULL"
    )
    return changes.selectExpr(
        "file_id",
        "trade_date",
        "contract",
        "previous_file_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind",
        "old.close_price AS old_close",
        "new.close_price AS new_close",
        "old.open_interest AS old_interest",
        "new.open_interest AS new_interest",
    )


def build_bar_history(
    deliveries: DataFrame, lines: DataFrame, files_per_block: int = FILES_PER_BLOCK
) -> DataFrame:
    """Build the SCD Type 2 history of every bar, with fetch times as each version's ``valid_from`` and ``valid_to``."""
    files = _sequence_files(deliveries)
    changes = _diff_consecutive_files(files, lines, files_per_block).selectExpr(
        *_BAR_BLOCK_KEYS,
        "new",
        f"count(new) {over(_BAR_BLOCK_KEYS, 'file_no', FRAME_THROUGH_CURRENT_ROW)} AS version_no",
        "fetched_at AS valid_from",
        f"lead(fetched_at) {over(_BAR_BLOCK_KEYS, 'file_no')} AS valid_to",
    )
    multi_block_contracts = files.filter(f"file_no = {files_per_block:d}").select(
        "contract"
    )
    if not multi_block_contracts.isEmpty():
        changes = _merge_versions_across_blocks(
            materialize(changes), multi_block_contracts
        )
    return changes.filter("new IS NOT NULL").selectExpr(
        "contract",
        "trade_date",
        "INT(version_no) AS version_no",
        "valid_from",
        "valid_to",
        "new.*",
    )


def _sequence_files(deliveries: DataFrame) -> DataFrame:
    """Return one row per file, with its ``file_no`` within the contract and its previous and next files."""
    distinct_deliveries = deliveries.select("contract", *FETCH_ORDER).distinct()
    files = number_rows(distinct_deliveries, ["contract"], FETCH_ORDER, "file_no")
    # Replicate each file to the adjacent file numbers to avoid a lag/lead window over all of a contract's files.
    replicated_files = files.selectExpr("*", "explode(array(-1, 0, 1)) AS distance")
    linked_files = replicated_files.groupBy(
        "contract", *aliased_columns(file_no="file_no - distance")
    ).agg(
        *aliased_columns(
            previous_file_id="max(file_id) FILTER (WHERE distance = -1)",
            file_id="max(file_id) FILTER (WHERE distance = 0)",
            fetched_at="max(fetched_at) FILTER (WHERE distance = 0)",
            next_file_id="max(file_id) FILTER (WHERE distance = 1)",
            next_fetched_at="max(fetched_at) FILTER (WHERE distance = 1)",
        )
    )
    return materialize(linked_files.filter("file_id IS NOT NULL"))


def _diff_consecutive_files(
    files: DataFrame, lines: DataFrame, files_per_block: int
) -> DataFrame:
    """Return one row per file and date where the ``new`` bar differs from the ``old``; a missing bar is null."""
    # Replicate the last file of each block into the next block, so the following file can be compared with it.
    bars = (
        build_bars_from_lines(filter_lines_by_files(lines, files))
        .join(files, FILE_KEY)
        .selectExpr(
            "*",
            f"struct({', '.join(BAR_VALUE_COLUMNS)}) AS bar",
            f"{day_sort_key('contract')} AS sort_key",
            f"explode(sequence(file_no DIV {files_per_block:d}, (file_no + 1) DIV {files_per_block:d})) AS block",
        )
    )
    bar_window = over(_BAR_BLOCK_KEYS, "file_no")
    compared_bars = bars.selectExpr(
        "*",
        f"IF(lag(file_no) {bar_window} = file_no - 1, lag(bar) {bar_window}, NULL) AS bar_before",
        f"next_file_id IS NOT NULL AND lead(file_no) {bar_window} IS DISTINCT FROM file_no + 1 AS is_withdrawn",
    )
    # Each bar emits a change event for its own file if it is new or updated, and a removal if the next file omits it.
    change_events = compared_bars.selectExpr(
        *_BAR_BLOCK_KEYS,
        """stack(2,
            bar IS DISTINCT FROM bar_before, file_no, file_id, previous_file_id, fetched_at, bar_before, bar,
            is_withdrawn, file_no + 1, next_file_id, file_id, next_fetched_at, bar, NULL
        ) AS (is_change, file_no, file_id, previous_file_id, fetched_at, old, new)""",
    )
    return change_events.filter(
        f"is_change AND file_no DIV {files_per_block:d} = block"
    )


def _merge_versions_across_blocks(
    changes: DataFrame, multi_block_contracts: DataFrame
) -> DataFrame:
    """Propagate version numbers and ``valid_to`` across the block boundaries of ``multi_block_contracts``."""
    bar_keys = ["contract", "trade_date"]
    block_boundaries = (
        changes.join(multi_block_contracts, "contract", "left_semi")
        .groupBy(*_BAR_BLOCK_KEYS)
        .agg(
            *aliased_columns(versions="max(version_no)", first_change="min(valid_from)")
        )
        .selectExpr(
            *_BAR_BLOCK_KEYS,
            f"sum(versions) {over(bar_keys, 'block', FRAME_BEFORE_CURRENT_ROW)} AS earlier_versions",
            f"lead(first_change) {over(bar_keys, 'block')} AS next_change",
        )
    )
    return changes.join(block_boundaries, _BAR_BLOCK_KEYS, "left").selectExpr(
        *bar_keys,
        "new",
        "version_no + coalesce(earlier_versions, 0) AS version_no",
        "valid_from",
        "coalesce(valid_to, next_change) AS valid_to",
    )


def series_restatements(
    files: DataFrame, replacements: DataFrame, lines: DataFrame, entries: DataFrame
) -> DataFrame:
    """Find the dates on which the back-adjusted series changes when ``replacements`` supersede ``files``.

    Only products with a replacement are built, and the old and new series share one query plan.
    """
    existing_files = files.join(
        replacements.selectExpr("contract", "true AS is_replaced"), "contract", "left"
    ).selectExpr(
        *FILE_KEY,
        "explode(IF(is_replaced, array(false), array(false, true))) AS is_new",
    )
    all_files = existing_files.unionByName(
        replacements.selectExpr(*FILE_KEY, "true AS is_new")
    )
    affected_symbols = replacements.selectExpr(
        f"{extract_symbol('contract')} AS symbol"
    )
    affected_files = materialize(
        all_files.join(
            affected_symbols,
            expr(f"{extract_symbol('contract')} = symbol"),
            "left_semi",
        )
    )
    chains = build_chains_from_files(
        affected_files, lines, entries, ["is_new"], ["close_price", "open_interest"]
    )

    day_window = over([day_sort_key("symbol"), "symbol", "trade_date"], "is_new")
    paired_series = (
        continuous_series(chains, is_backadjusted=True)
        .selectExpr(
            "symbol",
            "trade_date",
            "is_new",
            "struct(contract, close_price, raw_close, price_offset) AS day",
        )
        .selectExpr(
            "*",
            f"lead(day) {day_window} AS other_day",
            f"lag(is_new) {day_window} IS NULL AS is_first",
        )
        .filter("is_first")
        .selectExpr(
            "*", "IF(is_new, NULL, day) AS old", "IF(is_new, day, other_day) AS new"
        )
    )
    change_kind_expr = f"""
        CASE WHEN old IS NULL THEN 'added'
             WHEN new IS NULL THEN 'removed'
             WHEN old.contract <> new.contract THEN 'contract'
             WHEN old.raw_close IS DISTINCT FROM new.raw_close THEN 'corrected'
             WHEN abs(new.price_offset - old.price_offset) > {PRICE_TOLERANCE} THEN 'shifted' END"""
    return paired_series.selectExpr(
        "symbol",
        "trade_date",
        f"{change_kind_expr} AS change_kind",
        "old.contract AS old_contract",
        "new.contract AS new_contract",
        "old.close_price AS old_close",
        "new.close_price AS new_close",
    ).filter("change_kind IS NOT NULL")
