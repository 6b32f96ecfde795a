"""Test that every query runs on empty input tables, as in a fresh installation."""

from concurrent.futures import ThreadPoolExecutor

from rollcurve.plans.registry import discover_queries
from tests.markets import MarketBuilder


def test_all_queries_return_no_rows_on_empty_input(spark, tmp_path):
    market = MarketBuilder()
    market.rows["load_runs"].clear()
    root = market.write(spark, tmp_path).root
    queries = discover_queries()
    with ThreadPoolExecutor(6) as pool:
        results = dict(
            zip(
                queries,
                pool.map(lambda query: query(spark, root).collect(), queries.values()),
            )
        )
    assert results == dict.fromkeys(queries, [])
