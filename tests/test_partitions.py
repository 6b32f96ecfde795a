"""Test that partition size stays constant as the input grows, even in an untuned session."""

import math
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from rollcurve.models.roll_timing import roll_examples
from rollcurve.models.similar_charts import chart_shapes
from rollcurve.partitions import BYTES_PER_TASK_KEY, estimate_input_bytes, spread
from rollcurve.plans.common import load_chains, load_closes
from rollcurve.plans.registry import discover_queries
from rollcurve.plans.sql import has_statement
from rollcurve.session import FORCE_SKEW_JOIN_KEY
from tests.compare import assert_results_equal, run_reference_query
from tests.faults import new_session_with_conf

QUERIES = discover_queries() | {
    "roll_examples": lambda spark, root: roll_examples(load_chains(spark, root)),
    "chart_shapes": lambda spark, root: chart_shapes(
        load_closes(spark, root, False), bars=5
    ).selectExpr("symbol", "posexplode(vector)"),
}

# Partition keys that each query uses to shuffle lines, bars and series.
BY_FILE = "file_id, contract"
BY_SLICE = "slice_no, symbol"
BY_CHAIN = "symbol"
EXPECTED_LARGE_SHUFFLES = {
    "roll_variant_sweep": (BY_FILE, BY_SLICE, BY_CHAIN),
    "chain_cutoff_audit": (BY_FILE, BY_SLICE),
    "holding_segments": (BY_FILE, BY_SLICE),
    "roll_open_interest": (BY_FILE, BY_SLICE),
    "roll_schedule": (BY_FILE, BY_SLICE),
    "roll_rule_comparison": (BY_FILE, BY_SLICE, BY_CHAIN),
    "forward_curve": (BY_FILE, BY_SLICE),
    "trend_backtest": (BY_FILE, BY_SLICE, BY_CHAIN, "symbol, span"),
    "roll_window_profile": (BY_FILE, BY_SLICE),
    "roll_examples": (BY_FILE, BY_SLICE, BY_CHAIN),
    "contract_lifetimes": (BY_FILE,),
    "adjacent_contract_pairs": (BY_FILE, BY_SLICE, "symbol, place"),
    "chart_shapes": (BY_FILE, BY_SLICE, BY_CHAIN),
    "daily_ema": (BY_FILE, BY_SLICE, BY_CHAIN),
    "front_contract_board": (BY_FILE, BY_SLICE),
    "highest_interest_series": (BY_FILE, BY_SLICE),
    "roll_gaps": (BY_FILE, BY_SLICE, BY_CHAIN),
}

LINE_CLEANING_QUERIES = [
    "holding_segments",
    "series_ends",
    "roll_open_interest",
    "roll_schedule",
    "roll_rule_comparison",
    "forward_curve",
    "roll_window_profile",
    "contract_lifetimes",
    "daily_ema",
    "front_contract_board",
    "highest_interest_series",
    "roll_gaps",
]


@pytest.fixture(scope="module")
def tasks(spark) -> int:
    return spark.sparkContext.defaultParallelism + 5


def get_normalized_plan(df: DataFrame) -> str:
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


@pytest.fixture(scope="module")
def runs(spark, hostile, tasks):
    """Return a future per query with its result and physical plans, including those of intermediate writes.

    Bytes per task is set so that the ``hostile`` dataset needs ``tasks`` partitions.
    """
    conf = {
        BYTES_PER_TASK_KEY: str(math.ceil(estimate_input_bytes(hostile.lines) / tasks)),
        FORCE_SKEW_JOIN_KEY: "false",
    }
    original_write = DataFrameWriter.parquet
    plans_by_session = defaultdict(list)

    def record_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans_by_session[writer._df.sparkSession].append(
            get_normalized_plan(writer._df)
        )
        original_write(writer, path)

    def run_query(name: str):
        session = new_session_with_conf(spark, conf)
        result_df = QUERIES[name](session, hostile.root)
        return result_df.toArrow(), "".join(
            [*plans_by_session[session], get_normalized_plan(result_df)]
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        return {name: pool.submit(run_query, name) for name in EXPECTED_LARGE_SHUFFLES}


def test_partition_count_scales_linearly_with_input_size(spark, tasks):
    df = new_session_with_conf(spark, {BYTES_PER_TASK_KEY: "1000"}).range(100)
    partition_counts = [
        spread(df, ["id"], input_bytes).rdd.getNumPartitions()
        for input_bytes in (1000 * tasks, 2000 * tasks)
    ]
    assert partition_counts == [tasks, 2 * tasks]


def test_estimate_input_bytes_handles_special_characters_in_path(spark, tmp_path):
    table_dir = tmp_path / "50% of a+b é"
    spark.range(100).write.parquet(str(table_dir))
    bytes_on_disk = sum(file.stat().st_size for file in table_dir.glob("*.parquet"))
    assert estimate_input_bytes(spark.read.parquet(str(table_dir))) == pytest.approx(
        bytes_on_disk
    )
    assert estimate_input_bytes(spark.range(100)) == 0


@pytest.mark.parametrize("name", EXPECTED_LARGE_SHUFFLES)
def test_large_shuffles_are_not_coalesced_and_preserve_results(
    spark, runs, hostile, tasks, name
):
    actual, plans = runs[name].result()
    assert_results_equal(
        actual,
        (
            run_reference_query(hostile.root, name)
            if has_statement(name)
            else QUERIES[name](spark, hostile.root)
        ),
    )
    partitions_by_key = dict(
        re.findall(r"hashpartitioning\((.*), (\d+)\), REPARTITION_BY_NUM", plans)
    )
    assert set(partitions_by_key) == set(EXPECTED_LARGE_SHUFFLES[name])
    assert int(partitions_by_key[BY_FILE]) == tasks


def test_partition_count_can_exceed_shuffle_partitions_with_forced_skew_join(
    spark, hostile, tasks
):
    bytes_per_task = math.ceil(estimate_input_bytes(hostile.lines) / tasks)
    conf = {
        BYTES_PER_TASK_KEY: str(bytes_per_task),
        FORCE_SKEW_JOIN_KEY: "true",
        "spark.sql.shuffle.partitions": "4",
    }
    result_df = QUERIES["chain_cutoff_audit"](
        new_session_with_conf(spark, conf), hostile.root
    )
    assert (
        f"hashpartitioning({BY_FILE}, {tasks}), REPARTITION_BY_NUM"
        in get_normalized_plan(result_df)
    )
    assert_results_equal(
        result_df, run_reference_query(hostile.root, "chain_cutoff_audit")
    )
