"""Test the physical plan properties that determine how queries perform at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from rollcurve.jobs.requests import build_product_charts
from rollcurve.operators.bars import current_bars
from rollcurve.session import materialize
from rollcurve.sources.tables import MarketTables
from tests.compare import assert_results_equal, run_reference_query
from tests.faults import new_session_with_conf

CHAIN_QUERIES = (
    "adjacent_contract_pairs",
    "backadjusted_series",
    "continuous_series",
    "ema_span_sweep",
    "front_contract_board",
    "highest_interest_series",
    "market_breadth",
    "market_panels",
    "roll_gaps",
    "roll_variant_sweep",
    "roll_window_profile",
    "show_through_days",
    "weekly_top_movers",
)
OTHER_QUERIES = ("missing_bar_spans", "roll_expiration", "roll_schedule")
QUERIES_WITH_SCALAR = ("catalog_prefix_matches", "contract_manifest")


def get_final_plan(df: DataFrame) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rsplit("== Initial Plan ==", 1)[0]
    )


def find_line_scans(plan: str) -> list[str]:
    return re.findall(r"FileScan parquet (\[.*?\]).*contract_bars", plan)


def test_symbol_filter_is_pushed_down_to_line_scan(spark, tiny):
    tables = MarketTables(
        new_session_with_conf(spark, {"spark.sql.maxMetadataStringLength": "1000"}),
        tiny.root,
    )
    chart_requests_df = tables.spark.sql(
        "SELECT 'KX' AS symbol, 'exp_month' AS roll_rule, true AS is_backadjusted"
    )
    plan = get_final_plan(build_product_charts(chart_requests_df, tables).series)
    pushed_filters = re.search(r"contract_bars.*PushedFilters: (.*)", plan)[1]
    assert "GreaterThanOrEqual(symbol,KX), LessThanOrEqual(symbol,KX)" in pushed_filters
    assert len(find_line_scans(plan)) == 1


def test_skew_join_splits_heavily_duplicated_line_across_tasks(spark, tiny):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    tables = MarketTables(new_session_with_conf(spark, skew_conf), tiny.root)
    seed_df = (
        tables.lines.limit(1)
        .selectExpr("*", "explode(sequence(1, 16)) AS part")
        .repartition(16, "part")
    )
    duplicates_df = materialize(
        seed_df.selectExpr("*", "explode(sequence(1, 40000)) AS copy").drop(
            "part", "copy"
        )
    )
    bars_df = current_bars(tables.deliveries, tables.lines.unionByName(duplicates_df))
    assert "skew=true" in get_final_plan(bars_df)
    assert_results_equal(bars_df, run_reference_query(tiny.root, "current_bars"))
