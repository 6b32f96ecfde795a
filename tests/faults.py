"""Test helpers for fault injection and Spark configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at_write(
    path_part: str, skip: int = 0, after: bool = False
) -> Iterator[None]:
    """Inject a failure before or just after a Parquet write whose path contains ``path_part``, and expect it to be raised."""
    original_write = DataFrameWriter.parquet
    matched_paths = []

    def failing_write(writer: DataFrameWriter, path: str, *args, **kwargs) -> None:
        matched_paths.extend([path] * (path_part in path))
        should_fail = path_part in path and len(matched_paths) > skip
        if after or not should_fail:
            original_write(writer, path, *args, **kwargs)
        if should_fail:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(DataFrameWriter, "parquet", failing_write)
        yield


def new_session_with_conf(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Create a session on the same SparkContext with the given SQL configuration overrides."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session
