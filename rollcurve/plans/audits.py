"""Queries that run data quality checks on the store and the series, and track changes between deliveries."""

from pyspark.sql import DataFrame, SparkSession

from rollcurve.jobs.inbox import checked_lines, qualifying_files
from rollcurve.jobs.load import run_dates
from rollcurve.operators import revisions
from rollcurve.operators.bars import filter_lines_by_files, get_latest_files
from rollcurve.operators.catalog import get_tracked_contracts
from rollcurve.operators.chains import (
    build_chains_from_files,
    build_product_chain_entries,
)
from rollcurve.operators.series import continuous_series
from rollcurve.plans.common import (
    CLOSE_AND_INTEREST_COLUMNS,
    OPEN_INTEREST_COLUMNS,
    load_bars,
    load_chains,
    create_scratch_warehouse,
)
from rollcurve.schemas import BAR_VALUE_COLUMNS
from rollcurve.session import materialize
from rollcurve.sources.tables import MarketTables
from rollcurve.sources.vendor_files import good_lines
from rollcurve.studies import audits


def catalog_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile stored contracts with the vendor catalog, as missing, behind, current, ahead or unwanted."""
    tables = MarketTables(spark, sf_dir)
    return audits.reconcile_catalog(
        load_bars(spark, sf_dir), get_tracked_contracts(tables.products, tables.catalog)
    )


def bar_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find bars with values that would distort a chart or a roll, and report the failed check for each."""
    return audits.find_failed_checks(load_bars(spark, sf_dir))


def price_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find closes that are at least double, or at most half, both the previous and the next close."""
    return audits.detect_price_spikes(load_bars(spark, sf_dir))


def missing_bar_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find spans of consecutive days on which a product traded but one of its contracts has no bar."""
    return audits.find_missing_spans(load_bars(spark, sf_dir))


def show_through_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find days on which a series falls back to an older contract's bar, causing a spurious price jump."""
    return audits.show_through_days(
        load_chains(spark, sf_dir, CLOSE_AND_INTEREST_COLUMNS)
    )


def chain_cutoff_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find series that lose history to a truncated schedule, skipped contracts or out-of-order rolls."""
    return audits.audit_chain_cutoffs(load_chains(spark, sf_dir, OPEN_INTEREST_COLUMNS))


def series_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first and last five bars of each product's continuous series."""
    preview = audits.preview_series(
        continuous_series(load_chains(spark, sf_dir)), ["symbol"]
    )
    return preview.selectExpr(
        "symbol",
        "side",
        "row_no",
        "series_rows",
        "trade_date",
        "contract",
        *BAR_VALUE_COLUMNS
    )


def delivery_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert full-file deliveries into a change feed of the bars each file inserted, deleted or updated."""
    tables = MarketTables(spark, sf_dir)
    return revisions.delivery_changes(tables.deliveries, tables.lines)


def bar_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the history table: every version of each bar with its validity interval."""
    tables = MarketTables(spark, sf_dir)
    versions = revisions.build_bar_history(tables.deliveries, tables.lines)
    return create_scratch_warehouse(spark).replace_table("bar_history", versions)


def roll_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find open-interest rolls that were moved or removed between consecutive run dates."""
    tables = MarketTables(spark, sf_dir)
    report_dates = run_dates(tables.runs)
    files = revisions.get_latest_files_as_of(tables.deliveries, report_dates)
    chain_entries = build_product_chain_entries(tables.products, tables.catalog)
    return revisions.find_roll_revisions(
        build_chains_from_files(
            files, tables.lines, chain_entries, ["report_date"], OPEN_INTEREST_COLUMNS
        ),
        report_dates,
    )


def series_restatements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the back-adjusted prices that merging the inbox would insert, delete or update."""
    tables = MarketTables(spark, sf_dir)
    parsed_lines = materialize(checked_lines(tables.inbox))
    replacement_files = materialize(qualifying_files(parsed_lines, tables))
    lines = tables.lines.unionByName(
        filter_lines_by_files(good_lines(parsed_lines), replacement_files),
        allowMissingColumns=True,
    )
    chain_entries = build_product_chain_entries(tables.products, tables.catalog)
    return revisions.series_restatements(
        get_latest_files(tables.deliveries), replacement_files, lines, chain_entries
    )
