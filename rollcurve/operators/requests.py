"""Serve user requests for series with a custom symbol, month cycle, year range, roll rule and adjustment."""

from pyspark.sql import DataFrame

from rollcurve.functions.codes import is_valid_cycle
from rollcurve.functions.sql import aliased_columns
from rollcurve.operators.chains import (
    Chains,
    build_chains_from_bars,
    get_stored_chain_entries,
)
from rollcurve.operators.rolls import EXPIRATION, ROLL_RULES
from rollcurve.operators.series import back_adjust_prices, stitch_series_with_offsets
from rollcurve.schemas import BAR_VALUE_COLUMNS

_ARGUMENT_COLUMNS = ["symbol", "month_cycle", "first_year", "last_year", "roll_rule"]
_ARGUMENT_ERROR_EXPR = f"""
    CASE WHEN symbol IS NULL OR first_year IS NULL OR last_year IS NULL THEN 'missing_argument'
         WHEN NOT {is_valid_cycle("month_cycle")} THEN 'bad_cycle'
         WHEN greatest(first_year, 0) > least(last_year, 9999) THEN 'bad_years' END"""
_EFFECTIVE_RULE_EXPR = f"IF(roll_rule IN {ROLL_RULES}, roll_rule, '{EXPIRATION}')"


def _get_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests with valid arguments, with defaults applied and years clamped to 0-9999."""
    return requests.filter(f"({_ARGUMENT_ERROR_EXPR}) IS NULL").selectExpr(
        "request_id",
        "symbol",
        "month_cycle",
        "greatest(first_year, 0) AS first_year",
        "least(last_year, 9999) AS last_year",
        f"{_EFFECTIVE_RULE_EXPR} AS roll_rule",
        "coalesce(is_backadjusted, false) AS is_backadjusted",
    )


def build_requested_series(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Build the requested series, one row per request and date. An unknown rule defaults to 'expiration'.

    Requests with identical arguments share one build, which includes only the contracts it specifies.
    To avoid join skew, a popular build's requests are salted by ``lane`` and its series is replicated per salt.
    """
    valid_requests = _get_valid_requests(requests)
    builds = valid_requests.groupBy(*_ARGUMENT_COLUMNS).agg(
        *aliased_columns(build_id="min(request_id)", lanes="INT(sqrt(count(*)))")
    )
    salted_requests = valid_requests.join(builds, _ARGUMENT_COLUMNS).selectExpr(
        "build_id",
        "pmod(hash(request_id), lanes) AS lane",
        "request_id",
        "is_backadjusted",
    )
    chains = build_chains_from_bars(
        bars,
        get_stored_chain_entries(builds, bars),
        by=["build_id", "lanes", "roll_rule"],
    )
    replicated_series = stitch_series_with_offsets(chains).selectExpr(
        "*", "explode(sequence(0, lanes - 1)) AS lane"
    )
    requested_series = back_adjust_prices(
        replicated_series.join(salted_requests, ["build_id", "lane"]),
        when="is_backadjusted",
    )
    return requested_series.selectExpr(
        "request_id",
        "trade_date",
        "roll_rule AS rule_used",
        "contract",
        *BAR_VALUE_COLUMNS,
    )


def get_servable_requests(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the ``request_id`` of each request that matches a contract with bars, without building its series."""
    valid_requests = _get_valid_requests(requests)
    servable_args = (
        get_stored_chain_entries(
            valid_requests.select(*_ARGUMENT_COLUMNS).distinct(), bars
        )
        .select(*_ARGUMENT_COLUMNS)
        .distinct()
    )
    return valid_requests.join(servable_args, _ARGUMENT_COLUMNS, "left_semi").select(
        "request_id"
    )


def request_problems(requests: DataFrame, served_requests: DataFrame) -> DataFrame:
    """Return one row per request and ``problem``, for requests that were not served or used the fallback rule.

    'missing_argument', 'bad_cycle', 'bad_years' and 'no_contracts' explain why a request is not in
    ``served_requests``. 'unknown_rule' means that its rule defaulted to 'expiration'.
    """
    served_requests = (
        served_requests.select("request_id")
        .distinct()
        .selectExpr("request_id", "true AS is_served")
    )
    problems_expr = f"""array_compact(array(
        IF(is_served, NULL, coalesce({_ARGUMENT_ERROR_EXPR}, 'no_contracts')),
        IF(roll_rule IN {ROLL_RULES}, NULL, 'unknown_rule')))"""
    return requests.join(served_requests, "request_id", "left").selectExpr(
        "request_id",
        f"explode({problems_expr}) AS problem",
        "is_served IS NOT NULL AS is_served",
    )


def get_distinct_variants(requests: DataFrame) -> DataFrame:
    """Return the distinct combinations of symbol, roll rule and adjustment in ``requests``, with defaults applied."""
    is_backadjusted_expr = "coalesce(is_backadjusted, false) AS is_backadjusted"
    return (
        requests.filter("symbol IS NOT NULL")
        .selectExpr(
            "symbol", f"{_EFFECTIVE_RULE_EXPR} AS roll_rule", is_backadjusted_expr
        )
        .distinct()
    )


def build_selected_series(chains: Chains, variants: DataFrame) -> DataFrame:
    """Build a series for each row of ``get_distinct_variants``, from ``chains`` keyed by symbol and ``roll_rule``."""
    return back_adjust_prices(
        stitch_series_with_offsets(chains).join(variants, ["symbol", "roll_rule"]),
        when="is_backadjusted",
    )
