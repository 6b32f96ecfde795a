"""Queries that run a stream over the available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from rollcurve.plans.common import create_scratch_warehouse
from rollcurve.sources.tables import MarketTables
from rollcurve.streaming import boards, ingest, refresh


def stream_contract_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the bar store from the stream of delivery notifications and return it."""
    tables = MarketTables(spark, sf_dir)
    warehouse = create_scratch_warehouse(spark)
    refresh.refresh_contracts(tables.stream("deliveries"), tables, warehouse)
    return warehouse.bar_store.read().drop("from_inbox")


def stream_inbox_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse raw files as they arrive and return the file ledger."""
    warehouse = create_scratch_warehouse(spark)
    ingest.ingest_stream(MarketTables(spark, sf_dir).stream("inbox_files"), warehouse)
    return ingest.read_file_ledger(warehouse)


def stream_report_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the chart report for the products affected by each micro-batch of raw files and return it."""
    tables = MarketTables(spark, sf_dir)
    warehouse = create_scratch_warehouse(spark)
    refresh.refresh_report(tables.stream("inbox_files"), tables, warehouse)
    return warehouse.live_report.read()


def stream_roll_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update and return the open-interest roll schedule, emitting an alert for each changed roll."""
    tables = MarketTables(spark, sf_dir)
    warehouse = create_scratch_warehouse(spark)
    refresh.monitor_rolls(tables.stream("deliveries"), tables, warehouse)
    return warehouse.live_rolls.read()


def stream_latest_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each contract's latest quoted close, maintained from the stream of parsed lines."""
    tables = MarketTables(spark, sf_dir)
    warehouse = create_scratch_warehouse(spark)
    boards.maintain_quote_board(tables.stream("contract_bars"), tables, warehouse)
    return warehouse.quote_board.read()


def stream_delivery_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return loader metrics per ten-minute window: files fetched, late arrivals and rate limit violations."""
    warehouse = create_scratch_warehouse(spark)
    boards.monitor_deliveries(
        MarketTables(spark, sf_dir).stream("deliveries"), warehouse
    )
    return warehouse.delivery_windows.read()
