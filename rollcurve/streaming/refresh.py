"""Streaming jobs that incrementally update the bar store and its downstream report and roll schedule."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollcurve.functions.codes import extract_symbol
from rollcurve.jobs.inbox import checked_lines, qualifying_files
from rollcurve.jobs.store import store_deliveries, store_inbox_files
from rollcurve.operators.chains import (
    Chains,
    build_chains_from_bars,
    build_product_chain_entries,
)
from rollcurve.operators.reports import market_panels, with_market_title
from rollcurve.operators.rolls import (
    OPEN_INTEREST,
    get_scheduled_rolls,
    build_roll_calendar,
)
from rollcurve.schemas import BAR_VALUE_COLUMNS
from rollcurve.session import materialize
from rollcurve.sinks.warehouse import Warehouse
from rollcurve.sources.tables import MarketTables
from rollcurve.sources.vendor_files import bad_lines
from rollcurve.streaming.runner import run_stream

_ROLL_ALERTS_TABLE = "roll_alerts"
_ALERT_SCHEMA = (
    "batch_id BIGINT, symbol STRING, from_contract STRING, to_contract STRING, alert STRING, "
    "old_date DATE, new_date DATE"
)


def refresh_contracts(
    notices: DataFrame,
    tables: MarketTables,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> None:
    """Apply a stream of delivery notices to the bar store. Notices may arrive out of order."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store_deliveries(batch_df, tables.lines, warehouse)

    run_stream(
        notices,
        warehouse.checkpoint_of("contract_refresh"),
        process_batch,
        trigger_interval,
    )


def refresh_report(
    files: DataFrame,
    tables: MarketTables,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> None:
    """Merge a stream of inbox files into the bar store and rebuild the report pages of the affected products.

    All pages are rebuilt on startup, since deliveries and other jobs may have changed the store between runs.
    """

    def build_pages(symbols: DataFrame) -> DataFrame:
        return with_market_title(
            market_panels(_read_stored_chains(symbols, tables, warehouse)),
            tables.products,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = materialize(checked_lines(batch_df))
        warehouse.append_batch("report_refresh_quarantine", batch_id, bad_lines(parsed))
        selected_files = materialize(qualifying_files(parsed, tables))
        store_inbox_files(parsed, selected_files, warehouse)
        # Take the affected symbols from the batch: a replay leaves the store unchanged, but the report may be stale.
        warehouse.live_report.replace(
            selected_files.select("symbol").distinct(), build_pages
        )

    store_deliveries(tables.deliveries, tables.lines, warehouse)
    warehouse.live_report.replace_all(tables.products, build_pages)
    run_stream(
        files,
        warehouse.checkpoint_of("report_refresh"),
        process_batch,
        trigger_interval,
    )


def monitor_rolls(
    notices: DataFrame,
    tables: MarketTables,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> None:
    """Update the bar store and the open-interest roll schedule, emitting an alert for each changed roll."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store_deliveries(batch_df, tables.lines, warehouse)

        def rebuild_schedule(symbols: DataFrame) -> DataFrame:
            chains = _read_stored_chains(symbols, tables, warehouse, ["open_interest"])
            old_schedule = warehouse.live_rolls.read_groups(symbols)
            new_schedule = materialize(
                get_scheduled_rolls(
                    build_roll_calendar(chains, [OPEN_INTEREST])
                ).selectExpr(*old_schedule.columns)
            )
            # Write alerts before updating the schedule, so a replay produces either the same alerts or none.
            warehouse.append_batch(
                _ROLL_ALERTS_TABLE,
                batch_id,
                diff_roll_schedules(old_schedule, new_schedule),
            )
            return new_schedule

        warehouse.live_rolls.replace(
            batch_df.selectExpr(f"{extract_symbol('contract')} AS symbol").distinct(),
            rebuild_schedule,
        )

    run_stream(
        notices, warehouse.checkpoint_of("roll_alerts"), process_batch, trigger_interval
    )


def diff_roll_schedules(old_schedule: DataFrame, new_schedule: DataFrame) -> DataFrame:
    """Return the rolls that were 'added', 'moved' or 'withdrawn' between two schedules.

    Rolls are keyed by contract pair, since a late-arriving contract renumbers all subsequent rolls.
    """
    join_keys = ["symbol", "from_contract", "to_contract"]
    joined = old_schedule.selectExpr(*join_keys, "roll_date AS old_date").join(
        new_schedule.selectExpr(*join_keys, "roll_date AS new_date"), join_keys, "full"
    )
    return joined.filter("old_date IS DISTINCT FROM new_date").selectExpr(
        *join_keys,
        "CASE WHEN old_date IS NULL THEN 'added' WHEN new_date IS NULL THEN 'withdrawn' ELSE 'moved' END AS alert",
        "old_date",
        "new_date",
    )


def read_roll_alerts(warehouse: Warehouse) -> DataFrame:
    """Return all alerts emitted by ``monitor_rolls``."""
    return warehouse.read_batches(_ROLL_ALERTS_TABLE, _ALERT_SCHEMA)


def _read_stored_chains(
    symbols: DataFrame,
    tables: MarketTables,
    warehouse: Warehouse,
    value_columns: Sequence[str] = BAR_VALUE_COLUMNS,
) -> Chains:
    entries = build_product_chain_entries(
        tables.products.join(symbols, "symbol", "left_semi"), tables.catalog
    )
    return build_chains_from_bars(
        warehouse.bar_store.read_groups(symbols), entries, values=value_columns
    )
