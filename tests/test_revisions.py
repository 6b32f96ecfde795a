"""Tests for change feeds and restatements, including the block-wise code paths used for hot contracts."""

from itertools import pairwise

import pytest
from rollcurve.operators.revisions import build_bar_history, delivery_changes
from rollcurve.plans.audits import roll_revisions
from rollcurve.plans.sql import build_statement
from tests.compare import (
    assert_results_equal,
    create_duckdb_connection,
    run_reference_query,
    to_sorted_rows,
)
from tests.markets import RUN_DATES


@pytest.mark.parametrize("files_per_block", [1, 2, 3])
def test_block_size_does_not_affect_results(hostile, files_per_block):
    inputs = (hostile.deliveries, hostile.lines, files_per_block)
    assert_results_equal(
        delivery_changes(*inputs), run_reference_query(hostile.root, "delivery_changes")
    )
    assert_results_equal(
        build_bar_history(*inputs),
        run_reference_query(hostile.root, "bar_version_history"),
    )


@pytest.mark.parametrize("market", ["sample", "hostile"])
def test_market_fixtures_cover_every_restatement_kind(request, market):
    change_kinds = run_reference_query(
        request.getfixturevalue(market).root, "series_restatements"
    )["change_kind"]
    assert set(change_kinds.to_pylist()) == {
        "added",
        "removed",
        "contract",
        "corrected",
        "shifted",
    }


def test_roll_revisions_match_diff_of_consecutive_schedules(spark, hostile):
    connection = create_duckdb_connection(hostile.root)
    schedules = {}
    for run_date in sorted(RUN_DATES.values(), reverse=True):
        connection.sql(f"DELETE FROM deliveries WHERE landed_at::DATE > '{run_date}'")
        rolls = connection.sql(build_statement("open_interest_schedule")).fetchall()
        schedules[run_date] = {
            (symbol, from_contract, to_contract): roll_date
            for symbol, _, from_contract, to_contract, roll_date, _ in rolls
        }
    expected = [
        (
            *roll_key,
            current_run_date,
            old_date,
            schedules[current_run_date].get(roll_key),
        )
        for previous_run_date, current_run_date in pairwise(sorted(schedules))
        for roll_key, old_date in schedules[previous_run_date].items()
        if schedules[current_run_date].get(roll_key) != old_date
    ]
    assert expected and to_sorted_rows(roll_revisions(spark, hostile.root)) == sorted(
        expected
    )
