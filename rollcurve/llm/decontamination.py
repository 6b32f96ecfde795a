"""Detect benchmark contamination in training documents using winnowing (Schleimer et al., 2003).

Both datasets are fingerprinted by keeping the minimum of every ``window_words - k + 1`` consecutive k-gram
hashes. Any shared span of ``window_words`` words contains one such window, so it is guaranteed to produce a
common fingerprint. The datasets are joined on fingerprint, and each candidate match is extended in both
directions to check that it is long enough.

Each fingerprint row includes the hashes of the surrounding words, so the corpus is scanned once and its text
is never shuffled. A size-capped Bloom filter prunes non-matching fingerprints before the join.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr

from rollcurve.llm.rows import wrap_rows_in_struct
from rollcurve.llm.text import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    to_list_array,
    mix64,
    sizes_to_offsets,
    split_batches,
    concat_ranges,
    rolling_hashes,
    find_run_starts,
    to_utf8_bytes,
    with_text_version,
)
from rollcurve.session import materialize

_BITS_PER_FINGERPRINT = 1024
# Cap the Bloom filter at 2 ** 28 bits (32 MB). A larger benchmark only sends more false positives to the join.
_MAX_TABLE_BITS = 28
_CONTEXT_SCHEMA = (
    "fingerprint BIGINT, position BIGINT, before ARRAY<BIGINT>, after ARRAY<BIGINT>"
)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging a document as contaminated.

    A word matches if it is part of a span equal to ``window_words`` consecutive words of a benchmark item,
    or to an entire shorter item. A document is contaminated if it has at least one matched word and the
    matched fraction is at least ``min_share``. ``gram_words`` is the winnowing k-gram size: it trades
    fingerprint count against false-positive candidates and does not affect the results.
    """

    window_words: int = 13
    min_share: float = 0.05
    gram_words: int = 7

    def __post_init__(self):
        if min(self.window_words, self.gram_words) < 1:
            raise ValueError("window_words and gram_words must be positive")


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of the sliding-window minima of ``hashes``, taking the rightmost on ties.

    Only the upper 32 bits of each hash are compared, so that the lower 32 bits can encode the position.
    """
    low_mask = np.uint64(0xFFFFFFFF)
    minima = (hashes | low_mask) - np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (~minima[find_run_starts(minima)] & low_mask).view(np.int64)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Match ``docs`` against ``benchmark`` (item_id, text), ignoring ASCII case and punctuation.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_hit``, the sorted matched ``spans`` (word
    offsets, end exclusive, possibly overlapping), the sorted matched ``item_ids``, and ``contaminated``.

    Null or empty text has no words and never matches on either side. Text is never truncated. Rows with
    the same ID and text are deduplicated, and a null ID is treated like any other value. Items that share
    an ID are listed once; an item with a null ID still matches but is omitted from ``item_ids``. An empty
    benchmark produces no matches, and an empty corpus produces no rows.
    """
    return _flag_contaminated(docs, benchmark, rule).drop("version")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` does not flag, preserving all columns."""
    contaminated = materialize(
        _flag_contaminated(docs, benchmark, rule)
        .filter("contaminated")
        .selectExpr("doc_id AS bad_id", "version")
    )
    return (
        wrap_rows_in_struct(docs)
        .join(
            contaminated, expr("doc_id <=> bad_id AND hash(row.text) = version"), "anti"
        )
        .select("row.*")
    )


def _flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    item_fingerprints = materialize(_benchmark_fingerprints(benchmark, rule))
    candidates = _document_fingerprints(docs, item_fingerprints, rule).join(
        item_fingerprints, "fingerprint", "left"
    )
    extended = candidates.selectExpr(
        "*",
        f"position - {_common_prefix_length('reverse(before)', 'reverse(item_before)')} AS start",
        f"position + {_common_prefix_length('after', 'item_after')} AS end",
    )
    is_match = "end - start >= needed"
    per_document = extended.groupBy("doc_id", "version").agg(
        F.max("n_words").alias("n_words"),
        expr(
            f"sort_array(collect_set(struct(start, end)) FILTER (WHERE {is_match})) AS spans"
        ),
        expr(
            f"sort_array(array_distinct(flatten(collect_set(item_ids) FILTER (WHERE {is_match})))) AS item_ids"
        ),
    )
    n_hit_sql = """aggregate(
        spans, named_struct('words', 0L, 'reach', 0L),
        (seen, span) -> named_struct(
            'words', seen.words + greatest(span.end - greatest(span.start, seen.reach), 0),
            'reach', greatest(span.end, seen.reach)),
        seen -> seen.words)"""
    match_stats = per_document.selectExpr(
        "doc_id", "version", "n_words", f"{n_hit_sql} AS n_hit", "spans", "item_ids"
    )
    return match_stats.selectExpr(
        "*", f"n_hit > 0 AND n_hit >= {rule.min_share} * n_words AS contaminated"
    )


def _common_prefix_length(left: str, right: str) -> str:
    """Build a SQL expression for the length of the common prefix of two arrays."""
    return f"(array_position(array_append(zip_with({left}, {right}, (a, b) -> a <=> b), false), false) - 1)"


def _compute_fingerprints(
    hashes: np.ndarray, match_length: int, rule: ContaminationRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word offsets and values of fingerprints that detect any shared span of ``match_length`` words."""
    gram_size = min(rule.gram_words, match_length)
    gram_hashes = rolling_hashes(hashes, gram_size)
    starts = winnow(gram_hashes, match_length - gram_size + 1)
    return starts, mix64(gram_hashes[starts] + match_length)


def _extract_context(
    words: TokenizedTexts,
    hashes: np.ndarray,
    starts: np.ndarray,
    match_length: int,
    rule: ContaminationRule,
) -> tuple:
    """Return each fingerprint's text index, its position in that text, and the word hashes within one window of it."""
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    positions = starts - words.bounds[text_indices]
    n_before = np.minimum(positions, max(match_length - rule.gram_words, 0))
    n_after = np.minimum(words.counts[text_indices] - positions, match_length)
    return text_indices, {
        "position": positions,
        "before": to_list_array(
            sizes_to_offsets(n_before),
            hashes.view(np.int64)[concat_ranges(starts - n_before, n_before)],
        ),
        "after": to_list_array(
            sizes_to_offsets(n_after),
            hashes.view(np.int64)[concat_ranges(starts, n_after)],
        ),
    }


def _benchmark_fingerprints(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return one row per fingerprint and context, so that text shared by many items is joined only once."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = TokenizedTexts(
                to_utf8_bytes(batch["text"]), ALPHANUMERIC_TABLE, lower_case=True
            )
            hashes = words.hashes()
            match_lengths = np.minimum(words.counts, rule.window_words)
            for match_length in set(match_lengths.tolist()) - {0}:
                starts, values = _compute_fingerprints(hashes, match_length, rule)
                text_indices, context = _extract_context(
                    words, hashes, starts, match_length, rule
                )
                keys = {
                    "item_id": batch["item_id"].take(text_indices),
                    "needed": match_lengths[text_indices],
                }
                output_batch = pa.record_batch(
                    keys | {"fingerprint": values.view(np.int64)} | context
                )
                yield output_batch.filter(match_lengths[text_indices] == match_length)

    items = benchmark.selectExpr("STRING(item_id) AS item_id", "STRING(text) AS text")
    fingerprints = items.mapInArrow(
        fingerprint_batches, f"item_id STRING, needed BIGINT, {_CONTEXT_SCHEMA}"
    )
    contexts = fingerprints.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    return contexts.groupBy("fingerprint", "needed", "item_before", "item_after").agg(
        collect_set("item_id").alias("item_ids")
    )


def _build_bloom_filter(
    item_fingerprints: DataFrame, num_fingerprints: int
) -> np.ndarray:
    """Build a single-hash Bloom filter of 2 ** n 64-bit cells, indexed by the low bits of each fingerprint."""
    index_bits = min(
        (max(num_fingerprints, 1) * _BITS_PER_FINGERPRINT).bit_length(), _MAX_TABLE_BITS
    )
    bitmap = np.zeros(1 << index_bits - 6, np.int64)
    by_cell = item_fingerprints.groupBy(
        expr(f"shiftright(fingerprint, 6) & {len(bitmap) - 1} AS cell")
    )
    nonzero_cells = by_cell.agg(
        expr("bit_or(shiftleft(1L, INT(fingerprint & 63))) AS bits")
    ).toArrow()
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitmap


def _document_fingerprints(
    docs: DataFrame, item_fingerprints: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the fingerprints that pass the Bloom filter, plus a placeholder row per document that never matches."""
    num_fingerprints, match_lengths = item_fingerprints.selectExpr(
        "count(*)", "collect_set(needed)"
    ).first()
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_fingerprints, num_fingerprints)
    )

    def build_batch(
        batch: pa.RecordBatch,
        words: TokenizedTexts,
        text_indices: Sequence[int],
        values: np.ndarray,
        context: dict,
    ):
        keys = {
            "doc_id": batch["doc_id"].take(text_indices),
            "version": batch["version"].take(text_indices),
        }
        return pa.record_batch(
            keys
            | {"n_words": words.counts[text_indices], "fingerprint": values}
            | context
        )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = TokenizedTexts(
                to_utf8_bytes(batch["text"]), ALPHANUMERIC_TABLE, lower_case=True
            )
            hashes = words.hashes()
            all_indices = np.arange(len(batch))
            empty_lists = to_list_array(
                np.zeros(len(batch) + 1, np.int32), all_indices[:0]
            )
            empty_context = {
                "position": np.zeros_like(all_indices),
                "before": empty_lists,
                "after": empty_lists,
            }
            yield build_batch(
                batch, words, all_indices, batch["scatter"].to_numpy(), empty_context
            )
            for match_length in match_lengths:
                starts, values = _compute_fingerprints(hashes, match_length, rule)
                values = values.view(np.int64)
                candidates = np.flatnonzero(
                    bloom_filter.value[values >> 6 & len(bloom_filter.value) - 1]
                    >> (values & 63)
                    & 1
                )
                text_indices, context = _extract_context(
                    words, hashes, starts[candidates], match_length, rule
                )
                yield build_batch(
                    batch, words, text_indices, values[candidates], context
                )

    versioned_docs = with_text_version(docs).selectExpr(
        "*", "xxhash64(doc_id, version) AS scatter"
    )
    return versioned_docs.mapInArrow(
        fingerprint_batches,
        f"doc_id BIGINT, version INT, n_words BIGINT, {_CONTEXT_SCHEMA}",
    )
