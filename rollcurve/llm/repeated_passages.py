"""Substring deduplication using prefix-partitioned suffix trees.

The suffix tree of a corpus is too large for one machine, but the subtree under a sufficiently rare
prefix fits in memory (Mansour et al., "ERA", 2011).

1. Count the word prefixes of all suffixes in one pass. A prefix shared by too many suffixes is hot.
2. Partition the suffixes by their shortest prefix that is not hot: one word if that word is rare,
   more after "of the". Each group is a forest of complete subtrees and fits in a task's memory.
3. Build the subtrees in each task. An internal node at depth ``min_words`` is a repeated passage,
   and its leaves are the positions where that passage starts.
4. Regroup by document and merge overlapping occurrences into maximal repeated spans.

Nodes deeper than ``min_words`` do not affect the result, so the trees are truncated there. Edges are
labelled with hashes instead of words, so each suffix is shuffled as a 12-byte path regardless of ``min_words``.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcurve.llm.rows import to_spark_schema
from rollcurve.llm.text import (
    TokenizedTexts,
    to_list_array,
    mix64,
    split_batches,
    rolling_hashes,
    find_run_starts,
    to_utf8_bytes,
    with_text_version,
)
from rollcurve.session import materialize

# Number of hash buckets for prefix counts. A collision can only make a prefix longer than necessary.
NUM_PREFIX_BUCKETS = 1 << 17
# Limit each subtree to this fraction of a group, so that randomly assigned subtrees give balanced groups.
_MAX_SUBTREE_FRACTION = 1 / 8
_BRANCH_LEVELS = 4

_CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "text": pa.string(),
    }
)


class _Suffixes(NamedTuple):
    """Suffixes encoded as tree paths: one byte per upper level (``branches``) and a full-depth hash (``tips``)."""

    branches: np.ndarray
    tips: np.ndarray
    doc_ids: np.ndarray
    versions: np.ndarray
    starts: np.ndarray

    @staticmethod
    def concatenate(parts: Sequence["_Suffixes"]) -> "_Suffixes":
        return _Suffixes(*map(np.concatenate, zip(*parts)))


_SUFFIX_DTYPES = _Suffixes(np.uint32, np.uint64, np.int64, np.int32, np.int32)
_LOCATION_FIELDS = ("doc_ids", "versions", "starts")


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 35,
    keep_spacing: bool = True,
    group_suffixes: int = 1_000_000,
    passes: int = 2,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that occurs more than once, within or across documents.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, the maximal removed ``spans``
    (word offsets, end exclusive) and the remaining ``text``. If ``keep_spacing`` is false, the remaining
    words are joined by single spaces.

    Each group holds about ``group_suffixes`` suffixes. The groups are processed in ``passes`` scans of
    the corpus, and each scan shuffles only its own groups. Neither setting affects the result.

    Null texts stay null and have no words. Long texts are never truncated. Duplicate rows count as
    repeats, so their words are removed too. Rows with a null id are excluded from matching and keep
    their words. Empty input returns no rows.
    """
    if min(min_words, group_suffixes, passes) < 1:
        raise ValueError("min_words, group_suffixes and passes must be positive")
    texts_df = with_text_version(docs)
    spans_df = _find_repeated_spans(
        texts_df.filter("doc_id IS NOT NULL"), min_words, group_suffixes, passes
    )

    def clean_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield _remove_spans(batch, keep_spacing)

    return texts_df.join(spans_df, ["doc_id", "version"], "left").mapInArrow(
        clean_batches, to_spark_schema(_CLEANED_SCHEMA)
    )


def compute_level_depths(min_words: int) -> list[int]:
    """Return the depth in words of each tree level, growing geometrically from 1 to ``min_words``."""
    return [
        round(min_words ** (level / _BRANCH_LEVELS))
        for level in range(_BRANCH_LEVELS + 1)
    ]


def _find_repeated_spans(
    texts_df: DataFrame, min_words: int, group_suffixes: int, passes: int
) -> DataFrame:
    """Return the bounds (``firsts``, ``stops``) of the maximal repeated spans for each document that has any."""
    sc = texts_df.sparkSession.sparkContext
    prefix_counts = _count_prefixes(texts_df, min_words)
    hot_buckets = sc.broadcast(prefix_counts > group_suffixes * _MAX_SUBTREE_FRACTION)
    groups_per_pass = max(
        math.ceil(prefix_counts.sum() / _BRANCH_LEVELS / group_suffixes / passes),
        sc.defaultParallelism,
    )

    def find_repeats_in_pass(pass_idx: int) -> DataFrame:
        blocks_df = _build_suffix_blocks(
            texts_df,
            min_words,
            hot_buckets,
            range(pass_idx, groups_per_pass * passes, passes),
            group_suffixes,
        )
        grouped = blocks_df.repartitionById(groups_per_pass, "group").groupBy("group")
        return grouped.applyInArrow(
            lambda blocks: _find_repeated_suffixes(blocks, groups_per_pass * passes),
            _block_schema(_LOCATION_FIELDS),
        )

    locations_df = reduce(
        DataFrame.union,
        [materialize(find_repeats_in_pass(pass_idx)) for pass_idx in range(passes)],
    )
    schema = "doc_id BIGINT, version INT, firsts ARRAY<INT>, stops ARRAY<INT>"
    return locations_df.groupBy("group").applyInArrow(
        lambda blocks: _merge_spans(blocks, min_words), schema
    )


def _hash_prefixes(
    words: TokenizedTexts, suffix_starts: np.ndarray, min_words: int
) -> list[np.ndarray]:
    """Return, for each tree level, the prefix hashes of the suffixes at ``suffix_starts``."""
    hashes = words.hashes()
    return [
        rolling_hashes(hashes, depth)[suffix_starts]
        for depth in compute_level_depths(min_words)
    ]


def _prefix_buckets(prefix_hashes: np.ndarray) -> np.ndarray:
    return (prefix_hashes >> 32).view(np.int64) & (NUM_PREFIX_BUCKETS - 1)


def _count_prefixes(texts_df: DataFrame, min_words: int) -> np.ndarray:
    """Count the suffixes in each prefix bucket, summed over all upper levels."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(NUM_PREFIX_BUCKETS, np.int64)
        for batch in split_batches(batches):
            words = TokenizedTexts(to_utf8_bytes(batch["text"]))
            upper_level_hashes = _hash_prefixes(
                words, words.windows(min_words)[0], min_words
            )[:-1]
            totals += np.bincount(
                _prefix_buckets(np.concatenate(upper_level_hashes)),
                minlength=NUM_PREFIX_BUCKETS,
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "suffixes": totals[totals > 0]}
        )

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_partition, "cell BIGINT, suffixes BIGINT"
    )
    bucket_totals = (
        partial_counts_df.groupBy("cell")
        .agg(F.sum("suffixes").alias("suffixes"))
        .toArrow()
    )
    counts = np.zeros(NUM_PREFIX_BUCKETS, np.int64)
    counts[bucket_totals["cell"].to_numpy()] = bucket_totals["suffixes"].to_numpy()
    return counts


def _build_suffix_blocks(
    texts_df: DataFrame,
    min_words: int,
    hot_buckets: Broadcast,
    groups: range,
    buffer_size: int,
) -> DataFrame:
    """Serialize the suffixes that belong to ``groups``, emitting one row per group on each buffer flush.

    The buffer is flushed once it holds ``buffer_size`` suffixes. The ``group`` column is an index into ``groups``.
    """

    def assign_groups(
        batch: pa.RecordBatch,
    ) -> tuple[_Suffixes, np.ndarray, np.ndarray]:
        words = TokenizedTexts(to_utf8_bytes(batch["text"]))
        suffix_starts, suffix_counts = words.windows(min_words)
        prefix_hashes = _hash_prefixes(words, suffix_starts, min_words)
        partition_keys = prefix_hashes[0].copy()
        hot_indices = np.arange(len(suffix_starts))
        for level_hashes in prefix_hashes[1:]:
            hot_indices = hot_indices[
                hot_buckets.value[_prefix_buckets(partition_keys[hot_indices])]
            ]
            partition_keys[hot_indices] = level_hashes[hot_indices]
        group_ids = (partition_keys >> 8).astype(np.uint32) % groups.stop
        selected = np.flatnonzero(group_ids % groups.step == groups.start)
        branches = np.zeros(len(selected), np.uint32)
        for upper_hashes in prefix_hashes[:-1]:
            branches = branches << 8 | (upper_hashes[selected] >> 56).astype(np.uint32)
        row_indices = np.repeat(np.arange(len(batch)), suffix_counts)[selected]
        doc_ids = batch["doc_id"].to_numpy()[row_indices]
        versions = batch["version"].to_numpy()[row_indices]
        starts = (suffix_starts[selected] - words.bounds[row_indices]).astype(np.int32)
        is_hot = np.zeros(len(suffix_starts), bool)
        is_hot[hot_indices] = True
        suffixes = _Suffixes(
            branches, prefix_hashes[-1][selected], doc_ids, versions, starts
        )
        return suffixes, group_ids[selected] // groups.step, is_hot[selected]

    def flush(buffer: list) -> pa.RecordBatch:
        parts, group_ids, is_hot = zip(*buffer)
        suffixes = _Suffixes.concatenate(parts)
        return _serialize_blocks(
            suffixes._asdict(),
            *_partition_suffixes(
                suffixes, *map(np.concatenate, (group_ids, is_hot)), len(groups)
            ),
        )

    def generate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in split_batches(batches):
            buffer.append(assign_groups(batch))
            if sum(len(group_ids) for _, group_ids, _ in buffer) >= buffer_size:
                yield flush(buffer)
                buffer = []
        if buffer:
            yield flush(buffer)

    return texts_df.mapInArrow(generate_blocks, _block_schema(_Suffixes._fields))


def _partition_suffixes(
    suffixes: _Suffixes, group_ids: np.ndarray, is_hot: np.ndarray, num_groups: int
) -> tuple:
    """Return the indices of the suffixes to emit and their target groups, salting hot keys to avoid skew.

    A passage shared by much of the corpus cannot be split by any prefix. However, its occurrences in
    this buffer already form a full-depth node in any group, so they are sent to a salted group together.
    One extra copy goes to the original group, to match occurrences that are unique within other buffers.
    """
    hot_indices = np.flatnonzero(is_hot)
    leaves, node_starts = find_full_depth_nodes(
        suffixes.branches[hot_indices], suffixes.tips[hot_indices]
    )
    leaves = hot_indices[leaves]
    representatives = leaves[node_starts]
    salted_groups = (
        mix64(
            suffixes.tips[representatives]
            + suffixes.doc_ids[representatives].view(np.uint64)
        )
        % num_groups
    )
    target_groups = group_ids.copy()
    target_groups[leaves] = np.repeat(
        salted_groups, np.diff(node_starts, append=len(leaves))
    )
    return np.append(np.arange(len(group_ids)), representatives), np.append(
        target_groups, group_ids[representatives]
    )


def _block_schema(names: Iterable[str]) -> str:
    return ", ".join(["group INT", *(f"{name} BINARY" for name in names)])


def _serialize_blocks(
    columns: Mapping[str, np.ndarray], indices: np.ndarray, group_ids: np.ndarray
) -> pa.RecordBatch:
    """Pack the values at ``indices`` into one row per group, with one binary value per column."""
    group_ids, order = _sort_uint32(group_ids)
    group_starts = find_run_starts(group_ids)
    blocks = {"group": pa.array(group_ids[group_starts], pa.int32())}
    for name, column in columns.items():
        offsets = (np.append(group_starts, len(group_ids)) * column.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(column[indices[order]])]
        blocks[name] = pa.Array.from_buffers(pa.binary(), len(group_starts), buffers)
    return pa.record_batch(blocks)


def _deserialize_blocks(blocks: pa.Table, names: Iterable[str]) -> list[np.ndarray]:
    return [
        np.frombuffer(b"".join(blocks[name].to_pylist()), getattr(_SUFFIX_DTYPES, name))
        for name in names
    ]


def _sort_uint32(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 32-bit keys and their stable sort order.

    Sorting packed (key, index) pairs is much faster than ``argsort``.
    """
    packed = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    return (packed >> 32).view(np.int64), (packed & 0xFFFFFFFF).view(np.int64)


def find_full_depth_nodes(
    branches: np.ndarray, tips: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the tree of the given paths top-down and find its internal nodes at full depth.

    The tree is stored as its leaves sorted by path, so each node is an interval. Each level splits the
    intervals by their next label, and intervals with a single suffix are leaves and get pruned.
    Returns the leaf indices of the full-depth nodes and the offset of each node within that array.
    """
    paths, leaves = _sort_uint32(branches)
    for level in reversed(range(_BRANCH_LEVELS)):
        is_shared = _has_sibling(paths >> 8 * level)
        paths = paths[is_shared]
        leaves = leaves[is_shared]
    leaves = leaves[np.lexsort((tips[leaves], paths))]
    leaves = leaves[_has_sibling(paths, tips[leaves])]
    return leaves, find_run_starts(branches[leaves], tips[leaves])


def _has_sibling(*labels: np.ndarray) -> np.ndarray:
    equals_next = np.logical_and.reduce([label[1:] == label[:-1] for label in labels])
    mask = np.zeros(len(labels[0]), bool)
    mask[1:] = equals_next
    mask[:-1] |= equals_next
    return mask


def _find_repeated_suffixes(blocks: pa.Table, num_doc_groups: int) -> pa.Table:
    """Return the locations of one group's repeated suffixes, serialized and hash-partitioned by document id."""
    leaves, _ = find_full_depth_nodes(
        *_deserialize_blocks(blocks, ["branches", "tips"])
    )
    locations = dict(
        zip(_LOCATION_FIELDS, _deserialize_blocks(blocks, _LOCATION_FIELDS))
    )
    doc_group_ids = mix64(locations["doc_ids"][leaves].view(np.uint64)) % num_doc_groups
    return pa.table(_serialize_blocks(locations, leaves, doc_group_ids))


def _merge_spans(blocks: pa.Table, min_words: int) -> pa.Table:
    """Merge each document's overlapping or adjacent repeated windows of ``min_words`` words into spans."""
    locations = _deserialize_blocks(blocks, _LOCATION_FIELDS)
    order = np.lexsort(locations[::-1])
    doc_ids, versions, starts = (column[order] for column in locations)
    doc_offsets = find_run_starts(doc_ids, versions)
    span_offsets = np.union1d(
        doc_offsets, np.flatnonzero(np.diff(starts) > min_words) + 1
    )
    list_offsets = np.append(
        np.searchsorted(span_offsets, doc_offsets), len(span_offsets)
    )
    return pa.table(
        {
            "doc_id": doc_ids[doc_offsets],
            "version": versions[doc_offsets],
            "firsts": to_list_array(list_offsets, starts[span_offsets]),
            "stops": to_list_array(
                list_offsets,
                starts[np.append(span_offsets[1:], len(starts)) - 1] + min_words,
            ),
        }
    )


def _remove_spans(batch: pa.RecordBatch, keep_spacing: bool) -> pa.RecordBatch:
    texts = to_utf8_bytes(batch["text"])
    words = TokenizedTexts(texts)
    spans = [[] for _ in texts]
    for row in np.flatnonzero(batch["firsts"].is_valid()):
        text, span_starts, span_stops = (
            texts[row],
            batch["firsts"][row].as_py(),
            batch["stops"][row].as_py(),
        )
        spans[row] = list(zip(span_starts, span_stops))
        # Remove each span together with its trailing whitespace.
        byte_offsets = np.append(
            words.starts[words.bounds[row] : words.bounds[row + 1]]
            - words.text_starts[row],
            len(text),
        )
        texts[row] = b"".join(
            text[start:stop]
            for start, stop in zip(
                [0, *byte_offsets[span_stops]], [*byte_offsets[span_starts], None]
            )
        )
    if not keep_spacing:
        texts = [b" ".join(text.split()) for text in texts]
    removed_counts = [
        sum(stop - start for start, stop in row_spans) for row_spans in spans
    ]
    cleaned_texts = pa.array(
        texts, pa.string(), mask=batch["text"].is_null().to_numpy(zero_copy_only=False)
    )
    return pa.record_batch(
        [batch["doc_id"], words.counts, removed_counts, spans, cleaned_texts],
        _CLEANED_SCHEMA,
    )
