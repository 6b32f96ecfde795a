"""Repartitioning helpers that scale the number of shuffle tasks with the input size.

Adaptive query execution (AQE) coalesces partitions by their compressed size. Bars compress so well that
a coalesced partition takes about 25 times that size in its task's sort buffers and hash maps.
"""

import math
from collections.abc import Sequence
from statistics import mean
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from rollcurve.folders import file_size

BYTES_PER_TASK_KEY = "spark.rollcurve.inputBytesPerTask"

# About half a million bars in Parquet.
_DEFAULT_BYTES_PER_TASK = 8_000_000
_MAX_SAMPLED_FILES = 64


def estimate_input_bytes(rows: DataFrame) -> float:
    """Return the total size of the input files of ``rows``, estimated from an evenly spaced sample if there are many."""
    files = sorted(rows.inputFiles())
    if not files:
        return 0
    sampled_files = files[:: math.ceil(len(files) / _MAX_SAMPLED_FILES)]
    return len(files) * mean(
        file_size(rows.sparkSession, unquote(uri)) for uri in sampled_files
    )


def get_bytes_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(BYTES_PER_TASK_KEY, str(_DEFAULT_BYTES_PER_TASK)))


def compute_task_count(rows: DataFrame, size: float) -> int | None:
    """Return the task count for ``size`` bytes of input, or None if the default parallelism is sufficient."""
    spark = rows.sparkSession
    num_tasks = math.ceil(size / get_bytes_per_task(spark))
    return num_tasks if num_tasks > spark.sparkContext.defaultParallelism else None


def spread(rows: DataFrame, keys: Sequence[str], size: float) -> DataFrame:
    """Hash-partition ``rows`` by ``keys``, scaling the partition count with ``size`` to keep bytes per task constant."""
    num_tasks = compute_task_count(rows, size)
    return rows.repartition(num_tasks, *keys) if num_tasks else rows.repartition(*keys)


def repartition_by_key_range(
    rows: DataFrame, keys: Sequence[str], size: float
) -> DataFrame:
    """Range-partition ``rows`` by ``keys``, choosing the partition count as ``spread`` does."""
    num_tasks = compute_task_count(rows, size)
    return (
        rows.repartitionByRange(num_tasks, *keys)
        if num_tasks
        else rows.repartitionByRange(*keys)
    )


def repartition_and_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], size: float
) -> DataFrame:
    """Join ``rows`` to the much smaller ``lookup_df`` on ``keys``. Large inputs use a shuffle hash join to avoid a sort."""
    if compute_task_count(rows, size):
        rows = spread(rows, keys, size)
        lookup_df = spread(lookup_df, keys, size).hint("shuffle_hash")
    return rows.join(lookup_df, list(keys))
