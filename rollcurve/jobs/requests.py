"""Serve user requests for custom series and product charts."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from rollcurve.functions.codes import extract_symbol
from rollcurve.functions.labels import AXIS_PATTERNS
from rollcurve.operators.bars import get_latest_files
from rollcurve.operators.chains import (
    build_chains_from_files,
    build_product_chain_entries,
)
from rollcurve.operators.lookup import narrow_scan
from rollcurve.operators.reports import variant_pages
from rollcurve.operators.requests import (
    build_selected_series,
    get_distinct_variants,
    request_problems,
    build_requested_series,
)
from rollcurve.session import materialize
from rollcurve.sinks.warehouse import Warehouse
from rollcurve.sources.tables import MarketTables


class SeriesRequestResult(NamedTuple):
    series: DataFrame
    problems: DataFrame


class ChartResult(NamedTuple):
    series: DataFrame
    pages: DataFrame


def serve_requests(
    requests: DataFrame, bars: DataFrame, warehouse: Warehouse
) -> SeriesRequestResult:
    """Write the requested series, plus diagnostics for requests with no results or an unknown roll rule."""
    series = warehouse.replace_table(
        "requested_series", build_requested_series(requests, bars)
    )
    return SeriesRequestResult(
        series,
        warehouse.replace_table("request_problems", request_problems(requests, series)),
    )


def build_product_charts(
    variants: DataFrame,
    tables: MarketTables,
    axis_patterns: Mapping[str, str] = AXIS_PATTERNS,
) -> ChartResult:
    """Build series and chart pages for each (``symbol``, ``roll_rule``, ``is_backadjusted``) in ``variants``.

    The symbol filter is pushed down to the lines scan, so other products are not processed. Unknown
    roll rules fall back to 'expiration', and symbols without a contract chain produce no rows.
    """
    variants = materialize(get_distinct_variants(variants))
    roll_rules = variants.select("symbol", "roll_rule").distinct()
    products = tables.products.join(variants, "symbol", "left_semi")
    deliveries = tables.deliveries.selectExpr(
        "*", f"{extract_symbol('contract')} AS symbol"
    )
    latest_files = get_latest_files(deliveries.join(variants, "symbol", "left_semi"))
    chain_entries = build_product_chain_entries(products, tables.catalog).join(
        roll_rules, "symbol"
    )
    chains = build_chains_from_files(
        latest_files,
        narrow_scan(tables.lines, variants, "symbol"),
        chain_entries,
        by=["roll_rule"],
    )
    series = build_selected_series(chains, variants)
    return ChartResult(series, variant_pages(series, products, axis_patterns))
