"""Queries on roll dates, roll gaps and comparisons between roll rules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollcurve.operators import rolls, series
from rollcurve.operators.bars import get_latest_files
from rollcurve.operators.chains import build_product_chain_entries
from rollcurve.plans.common import (
    CLOSE_AND_INTEREST_COLUMNS,
    OPEN_INTEREST_COLUMNS,
    REPORT_DATE,
    load_chains,
)
from rollcurve.sources.tables import MarketTables
from rollcurve.studies import curves, rolling

_ROLL_COLUMNS = ("seq", "from_contract", "to_contract", "roll_date")


def _load_expiry_rolls(spark: SparkSession, sf_dir: str, rule: str) -> DataFrame:
    tables = MarketTables(spark, sf_dir)
    chain_entries = build_product_chain_entries(tables.products, tables.catalog)
    return rolls.compute_expiry_rolls(
        get_latest_files(tables.deliveries), tables.lines, chain_entries, rule
    )


def roll_open_interest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rolls dated on the first day after the previous roll when the next contract has higher open interest."""
    calendar = rolls.build_roll_calendar(
        load_chains(spark, sf_dir, OPEN_INTEREST_COLUMNS), [rolls.OPEN_INTEREST]
    )
    return rolls.get_all_rolls(calendar).selectExpr(
        "symbol", *_ROLL_COLUMNS, "by_crossover"
    )


def roll_exp_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rolls dated at the start of the month in which the outgoing contract last traded."""
    return _load_expiry_rolls(spark, sf_dir, rolls.EXP_MONTH).selectExpr(
        "symbol", *_ROLL_COLUMNS, "previous_last_date AS last_date"
    )


def roll_expiration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rolls dated on the outgoing contract's last trade date."""
    return _load_expiry_rolls(spark, sf_dir, rolls.EXPIRATION).selectExpr(
        "symbol", *_ROLL_COLUMNS
    )


def roll_schedule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's rolls under all three rules, up to the current front contract."""
    calendar = rolls.build_roll_calendar(
        load_chains(spark, sf_dir, OPEN_INTEREST_COLUMNS)
    )
    return rolls.get_scheduled_rolls(calendar).selectExpr(
        "symbol", "roll_rule", *_ROLL_COLUMNS
    )


def holding_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each series' held contracts and roll-in dates, excluding contracts with no bars on or after that date."""
    return rolls.get_held_contracts(
        load_chains(spark, sf_dir, OPEN_INTEREST_COLUMNS)
    ).selectExpr(
        "symbol",
        "roll_rule",
        "seq",
        "contract",
        "held_before AS from_contract",
        "roll_in",
        "bar_count",
    )


def roll_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the outgoing and incoming close of each roll, and the price gap between them."""
    return series.roll_gaps(load_chains(spark, sf_dir, CLOSE_AND_INTEREST_COLUMNS))


def roll_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full outgoing and incoming bars of each roll, to assess the liquidity of both contracts."""
    return series.get_roll_bars(load_chains(spark, sf_dir))


def adjacent_contract_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align each contract with the next by date, adding the calendar spread and flagging crossover days."""
    return curves.build_adjacent_pairs(
        load_chains(spark, sf_dir, CLOSE_AND_INTEREST_COLUMNS)
    )


def forward_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each product's daily forward curve: its contracts in delivery order, with their spreads."""
    return curves.forward_curve(load_chains(spark, sf_dir, ["close_price"]))


def front_contract_board(
    spark: SparkSession, sf_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return the currently held contract per product and rule, with its latest bar and that bar's staleness."""
    return rolling.get_front_contracts(
        load_chains(spark, sf_dir, CLOSE_AND_INTEREST_COLUMNS), today
    )


def roll_rule_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each product's back-adjusted series across roll rules."""
    return rolling.compare_roll_rules(
        load_chains(spark, sf_dir, CLOSE_AND_INTEREST_COLUMNS)
    )


def roll_cost_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the cost or gain of rolling a long position per product, rule and year, in price points."""
    return rolling.compute_yearly_roll_costs(
        load_chains(spark, sf_dir, CLOSE_AND_INTEREST_COLUMNS)
    )


def roll_window_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the shift in open interest to the incoming contract in the days around each rule's rolls."""
    return rolling.roll_window_profile(
        load_chains(spark, sf_dir, OPEN_INTEREST_COLUMNS)
    )
