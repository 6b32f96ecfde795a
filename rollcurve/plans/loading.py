"""Queries that load delivered and raw files into the stores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollcurve.jobs import inbox
from rollcurve.jobs.load import load_contracts, run_dates
from rollcurve.jobs.store import replay_landings
from rollcurve.operators import bars
from rollcurve.plans.common import load_bars, create_scratch_warehouse
from rollcurve.schemas import BAR_COLUMNS
from rollcurve.session import new_scratch_path
from rollcurve.sinks.contract_tree import read_contract_tree, write_contract_tree
from rollcurve.sources.tables import MarketTables
from rollcurve.sources.vendor_files import header_layouts


def full_load_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a full load of all tracked contracts and return the raw store."""
    warehouse = create_scratch_warehouse(spark)
    load_contracts(MarketTables(spark, sf_dir), warehouse, "full", date.max)
    return warehouse.line_store.read()


def update_load_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a full load followed by each incremental update in order, and return the raw store."""
    tables = MarketTables(spark, sf_dir)
    warehouse = create_scratch_warehouse(spark)
    load_contracts(tables, warehouse, "full", date.max)
    for run_date in run_dates(tables.runs.filter("is_update")):
        load_contracts(tables, warehouse, "update", run_date)
    return warehouse.line_store.read()


def store_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay deliveries as weekly updates, compact the bar store into one sorted table, and return it."""
    tables = MarketTables(spark, sf_dir)
    warehouse = create_scratch_warehouse(spark)
    replay_landings(tables.deliveries, tables.lines, warehouse)
    warehouse.bar_store.compact()
    return warehouse.bar_store.read().drop("from_inbox")


def canonical_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each contract's latest file as cleaned daily bars with a single close, the input to every series."""
    return load_bars(spark, sf_dir).selectExpr(*BAR_COLUMNS)


def contract_lifetimes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each contract's first and last bar, volume and peak open interest."""
    return bars.contract_lifetimes(load_bars(spark, sf_dir))


def contract_folder_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the latest files as one CSV per contract and read them back as daily bars."""
    tables = MarketTables(spark, sf_dir)
    root = new_scratch_path(spark)
    write_contract_tree(bars.get_latest_files(tables.deliveries), tables.lines, root)
    return read_contract_tree(spark, root)


def inbox_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the raw inbox files and return their valid lines as typed records."""
    return inbox.ingest_files(
        MarketTables(spark, sf_dir).inbox, create_scratch_warehouse(spark)
    ).drop("run_id")


def inbox_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine unparseable inbox files and lines, and return each with its rejection reason."""
    return inbox.quarantine_files(
        MarketTables(spark, sf_dir).inbox, create_scratch_warehouse(spark)
    ).drop("run_id")


def inbox_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite each contract due for an update with its latest parseable inbox file, and return the bar store."""
    return inbox.merge_inbox(
        MarketTables(spark, sf_dir), create_scratch_warehouse(spark)
    ).drop("file_id")


def inbox_header_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report schema drift: each run's vendor header layouts and the column mapped to open interest."""
    return header_layouts(MarketTables(spark, sf_dir).inbox)
