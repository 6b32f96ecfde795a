"""Spark session setup and the shared directory for intermediate results."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession

from rollcurve.folders import get_fs_and_path
from rollcurve.functions.sql import aliased_columns

FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed joins even if the downstream aggregation then needs an extra shuffle.
    FORCE_SKEW_JOIN_KEY: "true",
    # Only AQE can size the tasks of a skewed join, and it measures compressed bytes.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Join lines to files with a shuffled hash join, avoiding a sort, when every files partition fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Folds and window functions are expensive per byte, so small shuffles should still use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # A single report compiles more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let identical stages of different queries share one compiled class, on the driver or in a task.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE renders the whole plan for its listeners after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Bars compress well, so even a file of a few megabytes is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Every sort and aggregation in every task first zeroes a memory page, up to 64 MB by default.
    "spark.buffer.pageSize": "2m",
    # The delivery monitor keeps state for every file, which is too much to hold on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session tuned for these jobs. Results do not depend on the tuning."""
    return (
        SparkSession.builder.appName("rollcurve")
        .config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder that ends with the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="rollcurve-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/rollcurve-{uuid.uuid4().hex}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of the block."""
    previous_value = spark.conf.get(name)
    if previous_value == value:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back, so the result survives executor loss.

    This gives the planner the actual data size, which it can only estimate after a join or an explode.
    The upstream shuffle files are no longer needed, so Spark removes them immediately.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark)
    with setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        df.write.parquet(scratch_path)
    _scoped_scratch_paths.get([]).append(scratch_path)
    return spark.read.schema(df.schema).parquet(scratch_path)


def materialize_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and return it with the observed ``aggregates``, which need no extra Spark job."""
    observation = Observation()
    return (
        materialize(df.observe(observation, *aliased_columns(**aggregates))),
        observation.get,
    )


def materialize_partitioned(df: DataFrame, partition_column: str) -> DataFrame:
    """Materialize ``df`` partitioned by ``partition_column``, so that filters on it can prune partitions."""
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark)
    with setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        df.write.partitionBy(partition_column).parquet(scratch_path)
    _scoped_scratch_paths.get([]).append(scratch_path)
    return spark.read.schema(df.schema).parquet(scratch_path)


def run_concurrently(*steps: Callable) -> list:
    """Run independent steps concurrently to keep the cluster busy, and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(copy_context().run, step) for step in steps]
    return [future.result() for future in futures]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch tables that ``materialize`` wrote inside the block."""
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for scratch_path in scratch_paths:
            file_system, path = get_fs_and_path(spark, scratch_path)
            file_system.delete(path, True)
