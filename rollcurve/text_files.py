"""Read and write many small text files by name.

Spark's writers cannot set output file names, and its readers skip names that start with an underscore,
which a symbol may do. Tasks therefore list and open the files directly through Arrow's file systems:
a shared directory, HDFS, S3, GCS or Azure.
"""

import posixpath
import sys
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from rollcurve.folders import qualify_path

# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILES_PER_BATCH = 256
_LISTING_ARROW_SCHEMA = pa.schema(
    {"file_path": pa.string(), "modified_at": pa.timestamp("us"), "is_file": pa.bool_()}
)
_LISTING_DDL = "file_path STRING, modified_at TIMESTAMP_NTZ"


def read_text_files(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """Return ``file_path``, ``modified_at`` and ``body`` for every file under ``root`` that ends in ``suffix``.

    A single task lists the first level at which the directory tree branches. Those directories are
    repartitioned and listed recursively, then the files are repartitioned again and read in parallel.
    """
    root = qualify_path(spark, root)
    num_partitions = spark.sparkContext.defaultParallelism
    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(
            partial(_list_first_branching_level, root),
            f"{_LISTING_DDL}, is_file BOOLEAN",
        )
        .repartition(num_partitions, "file_path")
        .mapInArrow(
            partial(_list_files, root, suffix), f"{_LISTING_DDL}, is_file BOOLEAN"
        )
        .repartition(num_partitions, "file_path")
        .mapInArrow(partial(_read_files, root), f"{_LISTING_DDL}, body STRING")
    )


def write_text_files(parts: DataFrame, root: str) -> int:
    """Write each ``file_path`` under ``root`` by concatenating its ``text`` in ``part_no`` order. Returns the file count.

    Parts are streamed to a temporary file that is then moved into place, so writes are atomic and task retries are safe.
    """
    sorted_parts = (
        parts.repartition("file_path")
        .sortWithinPartitions("file_path", "part_no")
        .select("file_path", "text")
    )
    return sorted_parts.mapInArrow(
        partial(_write_files, qualify_path(parts.sparkSession, root)),
        "file_path STRING",
    ).count()


def _resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))


def _to_record_batches(entries: Iterator[fs.FileInfo]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(entries, _FILES_PER_BATCH)):
        mtimes_us = [
            entry.mtime_ns // 1000 if entry.is_file else None for entry in chunk
        ]
        yield pa.record_batch(
            [
                [entry.path for entry in chunk],
                mtimes_us,
                [entry.is_file for entry in chunk],
            ],
            _LISTING_ARROW_SCHEMA,
        )


def _list_first_branching_level(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = _resolve_filesystem(root)
    for _ in batches:
        entries = file_system.get_file_info(
            fs.FileSelector(base_path, allow_not_found=True)
        )
        while len(entries) == 1 and not entries[0].is_file:
            entries = file_system.get_file_info(fs.FileSelector(entries[0].path))
        yield from _to_record_batches(iter(entries))


def _list_files(
    root: str, suffix: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, _ = _resolve_filesystem(root)
    for batch in batches:
        yield batch.filter(
            pc.and_(batch["is_file"], pc.ends_with(batch["file_path"], suffix))
        )
        for directory in (
            batch["file_path"].filter(pc.invert(batch["is_file"])).to_pylist()
        ):
            entries = file_system.get_file_info(
                fs.FileSelector(directory, recursive=True)
            )
            yield from _to_record_batches(
                entry
                for entry in entries
                if entry.is_file and entry.path.endswith(suffix)
            )


def _read_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, _ = _resolve_filesystem(root)

    def read_text(path: str) -> str:
        with file_system.open_input_stream(path) as source:
            return source.read().decode(errors="replace")

    for batch in batches:
        for start in range(0, len(batch), _FILES_PER_BATCH):
            files = batch.slice(start, _FILES_PER_BATCH).drop_columns("is_file")
            yield files.append_column(
                "body",
                pa.array(map(read_text, files["file_path"].to_pylist()), pa.string()),
            )


def _concat_parts_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    """Split each batch at file boundaries and yield each slice's file path and concatenated text."""
    for batch in batches:
        path_runs = pc.run_end_encode(batch["file_path"])
        texts_by_file = pa.ListArray.from_arrays(
            [0, *path_runs.run_ends.to_pylist()], batch["text"].cast(pa.binary())
        )
        yield from zip(
            path_runs.values.to_pylist(), pc.binary_join(texts_by_file, b"").to_pylist()
        )


def _write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = _resolve_filesystem(root)
    written_paths = []
    for file_path, parts in groupby(
        _concat_parts_by_file(batches), key=lambda part: part[0]
    ):
        if ".." in file_path.split("/"):
            raise ValueError(f"{file_path} leads out of {root}")
        target_path = f"{base_path}/{file_path}"
        temp_path = f"{target_path}.{uuid.uuid4().hex}.draft"
        file_system.create_dir(posixpath.dirname(target_path))
        with file_system.open_output_stream(temp_path) as output:
            for _, text in parts:
                output.write(text)
        file_system.move(temp_path, target_path)
        written_paths.append(file_path)
    yield pa.record_batch({"file_path": pa.array(written_paths, pa.string())})
