"""Test that every query with a reference SQL statement returns exactly the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rollcurve.plans.registry import discover_queries
from rollcurve.plans.sql import has_statement
from tests.compare import assert_results_equal, run_reference_query
from tests.faults import new_session_with_conf

QUERIES = discover_queries()

# The hostile dataset runs with auto-broadcast joins disabled, to mimic large inputs, and in a time zone far from UTC.
SPARK_CONF_BY_DATASET = {
    "sample": {},
    "hostile": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Pacific/Auckland",
    },
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries in a thread pool, since a single small query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    sessions = {
        market: new_session_with_conf(spark, conf)
        for market, conf in SPARK_CONF_BY_DATASET.items()
    }
    roots = {
        market: request.getfixturevalue(market).root for market in SPARK_CONF_BY_DATASET
    }

    def run_query(name: str, market: str):
        return QUERIES[name](sessions[market], roots[market]).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["market"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("market", SPARK_CONF_BY_DATASET)
@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
def test_query_matches_reference_sql(request, results, name, market):
    expected = run_reference_query(request.getfixturevalue(market).root, name)
    assert expected.num_rows > 0
    assert_results_equal(results[name, market].result(), expected)
