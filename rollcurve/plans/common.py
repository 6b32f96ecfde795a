"""Shared helpers and defaults for the named queries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollcurve.operators.bars import current_bars, get_latest_files
from rollcurve.operators.chains import (
    Chains,
    build_chains_from_files,
    build_product_chain_entries,
)
from rollcurve.operators.ema import with_ema
from rollcurve.operators.series import continuous_series
from rollcurve.schemas import BAR_VALUE_COLUMNS
from rollcurve.session import new_scratch_path
from rollcurve.sinks.warehouse import Warehouse
from rollcurve.sources.tables import MarketTables

# Dates of the last parsed delivery and the last inbox run, respectively.
REPORT_DATE = date(2024, 6, 3)
UPDATE_DATE = date(2024, 6, 26)

# Bar value columns that a query selects when loading chains.
OPEN_INTEREST_COLUMNS = ("open_interest",)
CLOSE_AND_INTEREST_COLUMNS = ("close_price", "open_interest")


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark))


def load_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    tables = MarketTables(spark, sf_dir)
    return current_bars(tables.deliveries, tables.lines)


def load_chains(
    spark: SparkSession,
    sf_dir: str,
    value_columns: Sequence[str] = BAR_VALUE_COLUMNS,
    cycle: str = "priced_cycle",
) -> Chains:
    tables = MarketTables(spark, sf_dir)
    chain_entries = build_product_chain_entries(tables.products, tables.catalog, cycle)
    return build_chains_from_files(
        get_latest_files(tables.deliveries),
        tables.lines,
        chain_entries,
        values=value_columns,
    )


def load_closes(spark: SparkSession, sf_dir: str, is_backadjusted: bool) -> DataFrame:
    """Load each product's continuous close series under the open-interest rule, partitioned by product."""
    chains = load_chains(spark, sf_dir, CLOSE_AND_INTEREST_COLUMNS)
    closes = continuous_series(chains, is_backadjusted=is_backadjusted)
    return closes if is_backadjusted else chains.gather(closes)


def load_closes_with_ema(
    spark: SparkSession, sf_dir: str, is_backadjusted: bool
) -> DataFrame:
    """Return the result of ``load_closes`` with a 20-bar ``ema`` column."""
    return with_ema(load_closes(spark, sf_dir, is_backadjusted), ["symbol"])
