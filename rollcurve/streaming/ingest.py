"""Streaming ingestion of raw contract files."""

from pyspark.sql import DataFrame

from rollcurve.sinks.warehouse import Warehouse
from rollcurve.sources.vendor_files import (
    bad_lines,
    file_ledger,
    good_lines,
    parse_files,
)
from rollcurve.streaming.runner import run_stream

STREAMED_LINES_TABLE = "streamed_lines"
STREAMED_QUARANTINE_TABLE = "streamed_quarantine"
_LEDGER_TABLE = "file_ledger"
_LEDGER_SCHEMA = (
    "file_id BIGINT, run_id BIGINT, contract STRING, is_accepted BOOLEAN, good_lines BIGINT, "
    "bad_lines BIGINT, first_date DATE, last_date DATE"
)


def ingest_stream(
    files: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> None:
    """Append each micro-batch's valid lines, quarantined lines and ledger rows exactly once.

    The ledger is written last, so any file it lists has been fully written to the other two tables.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_files(batch_df, ["run_id"]).persist()
        try:
            warehouse.append_batch(STREAMED_LINES_TABLE, batch_id, good_lines(parsed))
            warehouse.append_batch(
                STREAMED_QUARANTINE_TABLE, batch_id, bad_lines(parsed)
            )
            warehouse.append_batch(
                _LEDGER_TABLE, batch_id, file_ledger(parsed, ["run_id"])
            )
        finally:
            parsed.unpersist()

    run_stream(
        files, warehouse.checkpoint_of("inbox_ingest"), process_batch, trigger_interval
    )


def read_file_ledger(warehouse: Warehouse) -> DataFrame:
    """Return one row per file that ``ingest_stream`` has fully processed."""
    return warehouse.read_batches(_LEDGER_TABLE, _LEDGER_SCHEMA)
