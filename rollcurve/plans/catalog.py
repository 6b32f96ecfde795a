"""Queries on the product list and vendor catalog: available contracts and per-run fetch manifests."""

from pyspark.sql import DataFrame, SparkSession

from rollcurve.operators import catalog, manifest
from rollcurve.operators.chains import link_chain_entries, build_product_chain_entries
from rollcurve.plans.common import load_bars
from rollcurve.sources.tables import MarketTables
from rollcurve.sources.vendor_files import file_ledger, parse_files


def _build_manifest(tables: MarketTables) -> DataFrame:
    return manifest.manifest(
        catalog.get_tracked_contracts(tables.products, tables.catalog), tables.runs
    )


def contract_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the contracts that each full or update run must fetch, with source URL and storage path."""
    manifest_df = _build_manifest(MarketTables(spark, sf_dir))
    return manifest_df.selectExpr(
        "run_id", "contract", "symbol", "cutoff", "to_date", "source_url", "file_path"
    )


def manifest_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each load run's size and its minimum duration under the vendor's rate limit."""
    tables = MarketTables(spark, sf_dir)
    return manifest.run_sizes(_build_manifest(tables), tables.runs)


def resume_load_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the contracts that each load run has yet to fetch."""
    tables = MarketTables(spark, sf_dir)
    ledger = file_ledger(parse_files(tables.inbox, ["run_id"]), ["run_id"])
    return manifest.outstanding_fetches(
        _build_manifest(tables), tables.deliveries, tables.lines, ledger
    )


def catalog_prefix_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prefix-match each product symbol against the catalog, distinguishing its own contracts from false positives."""
    tables = MarketTables(spark, sf_dir)
    return catalog.find_prefix_matches(tables.products, tables.catalog)


def contract_code_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each catalog code into root, month and year, flagging malformed and untracked codes."""
    tables = MarketTables(spark, sf_dir)
    return catalog.parse_contract_codes(tables.products, tables.catalog)


def product_spec(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's name, priced month cycle and range of contract years."""
    tables = MarketTables(spark, sf_dir)
    return catalog.build_product_specs(tables.products, tables.catalog).selectExpr(
        "symbol",
        "product_name",
        "month_cycle AS priced_cycle",
        "first_year",
        "last_year",
        "length(month_cycle) * (last_year - first_year + 1) AS contract_count",
    )


def contract_chain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each product's contracts in chain order with their successors, flagging those without bars."""
    tables = MarketTables(spark, sf_dir)
    return link_chain_entries(
        build_product_chain_entries(tables.products, tables.catalog),
        load_bars(spark, sf_dir),
    )
