"""Helpers for Spark/Arrow conversion, row wrapping and deterministic sampling."""

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 1000


def to_spark_schema(schema: pa.Schema) -> StructType:
    return from_arrow_schema(schema)


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert an iterable of tuples to Arrow record batches."""
    rows = iter(rows)
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch([list(column) for column in zip(*batch_rows)], schema)


def wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and nest all columns in a ``row`` struct to avoid name collisions with temporary columns."""
    return docs.select(col("doc_id").cast("bigint"), struct("*").alias("row"))


def sample_by_hash(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return up to ``size`` rows with the smallest hash of ``key``, so the sample does not depend on partitioning."""
    return df.orderBy(xxhash64(key), key).limit(size)
