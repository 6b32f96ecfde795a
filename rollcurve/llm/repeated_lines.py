"""Deduplicate boilerplate lines shared by many documents, such as menus, notices and signatures.

Documents are added to a ``LineCountStore`` in batches. Only 128-bit line hashes are compared, and each task
pre-aggregates its counts, so even a line that appears in a third of the corpus costs one row per task.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, flatten, percentile_approx

from rollcurve.llm.line_runs import LineCountStore
from rollcurve.llm.rows import to_record_batches, to_spark_schema, wrap_rows_in_struct
from rollcurve.llm.text import split_batches, to_utf8_bytes, with_text_version
from rollcurve.session import materialize, new_scratch_path

_LINE_OCCURRENCES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "version": pa.int32(),
        "line_hash": pa.binary(),
        "line_numbers": pa.list_(pa.int32()),
    }
)
_MAX_UTF8_BYTES = 4


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds for line deduplication. Comparison ignores leading and trailing whitespace and ASCII case.

    A line of at least ``min_chars`` code points that appears in at least ``min_docs`` documents is kept in only one.
    """

    min_chars: int = 20
    min_docs: int = 3


def remove_repeated_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig(), batches: int = 4
) -> DataFrame:
    """Deduplicate frequent lines, keeping each only in the document with the largest ``doc_id`` that contains it.

    Returns, for each row, ``doc_id``, the original ``n_lines``, ``n_dropped``, the remaining ``text``, and
    the full input row as the struct ``row``. The corpus is loaded into a new store as ``batches`` descending
    id ranges. Lines are dropped only after all are loaded, so the batch count does not affect the result.

    A null text stays null and, like an empty text, counts as one line. Texts are never truncated. Every
    row counts as a document, and all rows with the largest id keep the line. A row with a null id is not
    counted and is left unchanged. Empty input produces empty output.
    """
    occurrences = materialize(_extract_line_occurrences(docs, config))
    store = LineCountStore(docs.sparkSession, new_scratch_path(docs.sparkSession))
    for batch_id, batch in enumerate(
        _iter_descending_id_batches(occurrences, batches), 1
    ):
        store.add(batch_id, batch)
    return _drop_duplicate_lines(docs, occurrences, store, config)


def remove_seen_lines(
    batch: DataFrame,
    batch_id: int,
    store: LineCountStore,
    config: LineDedupConfig = LineDedupConfig(),
) -> DataFrame:
    """Add an incremental batch to ``store`` and deduplicate its lines against all batches seen so far.

    A line is kept in the first batch that contained it. See ``remove_repeated_lines`` for the schema and edge cases.
    """
    occurrences = materialize(_extract_line_occurrences(batch, config))
    store.add(batch_id, occurrences)
    return _drop_duplicate_lines(batch, occurrences, store, config)


def _extract_line_occurrences(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return one row per document and distinct line of at least ``min_chars``, with the line numbers where it occurs."""

    def iter_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        skip_decode_length = config.min_chars * _MAX_UTF8_BYTES
        for batch in split_batches(batches):
            key_columns = batch["doc_id"].to_pylist(), batch["version"].to_pylist()
            for doc_id, version, text in zip(
                *key_columns, to_utf8_bytes(batch["text"])
            ):
                line_numbers_by_hash: dict[bytes, list[int]] = {}
                for line_number, line in enumerate(
                    map(bytes.strip, text.lower().split(b"\n"))
                ):
                    if (
                        len(line) >= skip_decode_length
                        or len(line.decode(errors="replace")) >= config.min_chars
                    ):
                        line_numbers_by_hash.setdefault(
                            xxhash.xxh3_128_digest(line), []
                        ).append(line_number)
                for line_hash, line_numbers in line_numbers_by_hash.items():
                    yield doc_id, version, line_hash, line_numbers

    texts = with_text_version(docs).filter("doc_id IS NOT NULL")
    return texts.mapInArrow(
        lambda batches: to_record_batches(
            iter_occurrences(batches), _LINE_OCCURRENCES_SCHEMA
        ),
        to_spark_schema(_LINE_OCCURRENCES_SCHEMA),
    )


def _iter_descending_id_batches(
    occurrences: DataFrame, batches: int
) -> Iterator[DataFrame]:
    """Yield ``doc_id`` ranges with roughly equal line counts, largest ids first."""
    quantiles = [i / batches for i in range(1, batches)]
    boundaries = (
        occurrences.select(percentile_approx("doc_id", quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    remaining = occurrences
    for boundary in sorted(set(boundaries or []), reverse=True):
        yield remaining.filter(col("doc_id") > boundary)
        remaining = occurrences.filter(col("doc_id") <= boundary)
    yield remaining


def _drop_duplicate_lines(
    docs: DataFrame,
    occurrences: DataFrame,
    store: LineCountStore,
    config: LineDedupConfig,
) -> DataFrame:
    # Materialize this side so Spark can split join partitions skewed by very frequent lines.
    frequent_lines = materialize(
        store.read().filter(col("n_docs") >= config.min_docs).drop("n_docs")
    )
    lines_to_drop = (
        occurrences.join(frequent_lines, "line_hash")
        .filter("doc_id != owner")
        .groupBy("doc_id", "version")
    )
    # Most documents have lines to drop, so this side grows with the corpus. Use a sort-merge join, never a broadcast.
    lines_to_drop = lines_to_drop.agg(
        flatten(collect_set("line_numbers")).alias("dropped")
    ).hint("merge")
    joined_docs = (
        wrap_rows_in_struct(docs)
        .selectExpr("*", "hash(row.text) AS version")
        .join(lines_to_drop, ["doc_id", "version"], "left")
    )
    retained_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), dropped), number -> lines[number])"
    return joined_docs.selectExpr(
        "*", r"split(coalesce(row.text, ''), '\n') AS lines"
    ).selectExpr(
        "doc_id",
        "BIGINT(size(lines)) AS n_lines",
        "BIGINT(coalesce(array_size(dropped), 0)) AS n_dropped",
        rf"IF(dropped IS NULL, row.text, array_join({retained_lines_sql}, '\n')) AS text",
        "row",
    )
