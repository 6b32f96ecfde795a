"""Near-duplicate detection using LSH banding over min-max hashes, verified with exact Jaccard similarity.

1. Deduplicate documents with identical shingle sets, so exact duplicates cost one row each and no comparison.
2. Assign each LSH bucket to a leader, a nearby document with the most collisions. A leader's buckets
   form its candidate group, which covers every candidate pair without enumerating the pairs.
3. Split each candidate group into blocks of bounded size, replicating the leader to each. A task finds
   the edges within a block and emits only a spanning forest.
4. Members connected to the leader are already connected across blocks. To compare the remaining outliers,
   delta-encode all members against the leader and regroup them into much larger partitions (``district``).
   Each outlier queries every district that an exact prefix filter cannot prune, so no candidate edge is lost.
5. Merge the spanning forests into connected components.

Every join on a skewed key has a materialized table on its other side, so Spark can split the skewed partitions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, collect_set, desc, expr

from rollcurve.llm.components import connected_components
from rollcurve.llm.minmax_hash import (
    compute_band_keys,
    required_band_count,
    compute_shingle_sets,
)
from rollcurve.llm.rows import to_record_batches, to_spark_schema, wrap_rows_in_struct
from rollcurve.llm.set_links import (
    SetSimilarityIndex,
    cluster_similar_sets,
    edits,
    isin_sorted,
    merge_components,
)
from rollcurve.llm.text import (
    select_id_and_text,
    to_list_array,
    sizes_to_offsets,
    split_batches,
    to_utf8_bytes,
)
from rollcurve.session import materialize

# Minimum weight of a member when sizing blocks (shingles) and districts (edits). This also bounds their row counts.
_LEAST_SHINGLES, _LEAST_EDITS = 4096, 16
_QUERIES_PER_SALT = 100_000
# Even a candidate group that fits in one task is split into this many districts and salts, given enough rows.
_PARTS_FOR_PARALLELISM = 8
_LEAST_ROWS_PER_PART = 128
# Sentinel prefix filter key that represents all of the leader's shingles.
_LEADER_PROBE = 0

_MEMBERS_SCHEMA = pa.schema(
    {
        "leader": pa.int64(),
        "doc_id": pa.int64(),
        "hub": pa.int64(),
        "is_stray": pa.bool_(),
        "probes": pa.list_(pa.int64()),
        "size": pa.int64(),
        "edits": pa.binary(),
    }
)
_EDGES_SCHEMA = pa.schema({"node": pa.int64(), "hub": pa.int64()})


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two documents match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least
    ``threshold``. The number of LSH bands, each with ``band_rows`` values, is chosen so that a pair exactly
    at the threshold is missed with probability at most ``miss_rate``. A block holds about ``block_docs``
    documents of typical length and a district about ``district_edits`` edits; neither affects the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 6
    miss_rate: float = 1e-6
    block_docs: int = 64
    district_edits: int = 500_000

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold must be in (0, 1] and miss_rate in (0, 1)")
        if (
            min(
                self.shingle_words, self.band_rows, self.block_docs, self.district_edits
            )
            < 1
        ):
            raise ValueError(
                "shingle_words, band_rows, block_docs and district_edits must be positive"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the component) and ``kept``
    for each input row.

    A text that is null or has no words has no shingles and forms its own group. Texts are never truncated.
    Rows with the same id are treated as one node and share its component. A row with a null id matches
    nothing, has a null component and is kept. Empty input produces empty output.
    """
    texts = select_id_and_text(docs)
    sketches = materialize(_compute_sketches(texts, config))
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    digest_groups = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")
    )
    exact_duplicates = valid_sketches.select("digest", "doc_id").join(
        materialize(digest_groups.filter("hub < last")), "digest"
    )
    exact_duplicates = materialize(
        exact_duplicates.filter("doc_id != hub").select("digest", "doc_id", "hub")
    )

    block_assignments = _assign_blocks(
        _find_leader_candidates(
            valid_sketches.join(exact_duplicates, ["doc_id", "digest"], "anti")
        ),
        config,
    )
    members = materialize(
        _compare_within_blocks(
            texts.join(block_assignments.hint("merge"), "doc_id"), config
        )
    )
    edges = (
        exact_duplicates.selectExpr("doc_id AS node", "hub")
        .unionByName(
            members.filter("doc_id != hub").selectExpr("doc_id AS node", "hub")
        )
        .unionByName(_compare_outliers(members.filter("edits IS NOT NULL"), config))
    )
    components = connected_components(edges).withColumnRenamed("node", "doc_id")
    labelled = sketches.select("doc_id", "n_shingles").join(
        components, "doc_id", "left"
    )
    labelled = labelled.withColumn("component_id", coalesce("component_id", "doc_id"))
    return labelled.selectExpr("*", "doc_id <=> component_id AS kept")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicate_groups`` marks as kept, with all their columns.

    Rows with the same id are deduplicated, keeping the text that sorts last. All rows with a null id are kept.
    """
    duplicate_ids = materialize(
        find_near_duplicate_groups(docs, config).filter("NOT kept").select("doc_id")
    )
    retained_docs = (
        wrap_rows_in_struct(docs)
        .filter("doc_id IS NOT NULL")
        .join(duplicate_ids, "doc_id", "anti")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("row.text"))
    )
    return (
        retained_docs.withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
        .union(docs.filter("doc_id IS NULL"))
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle count, shingle set digest and LSH bucket for every band."""
    n_bands = required_band_count(config.threshold, config.band_rows, config.miss_rate)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = compute_shingle_sets(
                to_utf8_bytes(batch["text"]), config.shingle_words
            )
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            band_keys = compute_band_keys(
                [shingles for shingles in shingle_sets if len(shingles)],
                n_bands,
                config.band_rows,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "buckets": to_list_array(
                        sizes_to_offsets((sizes > 0) * n_bands), band_keys.ravel()
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id BIGINT, n_shingles BIGINT, digest BINARY, buckets ARRAY<BIGINT>",
    )


def _find_leader_candidates(unique_sketches: DataFrame) -> DataFrame:
    """Return one row for each ``leader`` and each other document in the buckets assigned to it."""
    doc_buckets = unique_sketches.selectExpr(
        "doc_id", "n_shingles", "explode(buckets) AS bucket"
    )
    shared_buckets = materialize(
        doc_buckets.groupBy("bucket").count().filter("count > 1")
    )
    colliding_docs = materialize(
        doc_buckets.join(shared_buckets, "bucket")
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.sum("count").alias("collisions"),
            collect_set("bucket").alias("buckets"),
        )
    ).selectExpr("* EXCEPT (buckets)", "explode(buckets) AS bucket")
    bucket_leaders = materialize(
        colliding_docs.groupBy("bucket").agg(
            expr("max(struct(collisions, doc_id)) AS elected")
        )
    )
    doc_leaders = materialize(
        colliding_docs.join(bucket_leaders, "bucket")
        .select("elected", "doc_id", "n_shingles")
        .distinct()
    )
    # Reassign each leader's buckets to the highest-ranked leader of any bucket it belongs to.
    leader_mapping = doc_leaders.groupBy(col("doc_id").alias("giver")).agg(
        expr("max(elected).doc_id AS leader")
    )
    reassigned = doc_leaders.join(
        materialize(leader_mapping), expr("elected.doc_id = giver")
    ).filter("doc_id != leader")
    return materialize(reassigned.select("leader", "doc_id", "n_shingles").distinct())


def _assign_blocks(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Hash each candidate to one of its leader's blocks, and replicate the leader to all of them."""
    n_blocks = expr(
        f"ceil(sum(greatest(n_shingles / {_LEAST_SHINGLES}, 1)) / {config.block_docs}) AS blocks"
    )
    block_counts = materialize(candidates.groupBy("leader").agg(n_blocks))
    columns = ("leader", "blocks > 1 AS is_split")
    candidate_rows = candidates.join(block_counts, "leader").selectExpr(
        *columns, "doc_id", "pmod(xxhash64(doc_id), blocks) AS block"
    )
    leader_rows = block_counts.selectExpr(
        *columns, "leader AS doc_id", "explode(sequence(0, blocks - 1)) AS block"
    )
    return candidate_rows.unionByName(leader_rows)


class _BlockMember(NamedTuple):
    leader: int
    block: int
    is_split: bool
    doc_id: int
    shingles: np.ndarray


def _compare_within_blocks(
    block_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Cluster each block and return each member's ``hub``, the first member of its component in that block.

    If a candidate group spans multiple blocks, its members also get the prefix filter keys and edits
    needed to compare outliers.
    """
    threshold = config.exact_threshold

    def iter_block_members(batches: Iterator[pa.RecordBatch]) -> Iterator[_BlockMember]:
        for batch in split_batches(batches):
            shingle_sets = compute_shingle_sets(
                to_utf8_bytes(batch["text"]), config.shingle_words
            )
            yield from map(
                _BlockMember,
                *(batch[name].to_pylist() for name in _BlockMember._fields[:-1]),
                shingle_sets,
            )

    def cluster_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, group in groupby(
            iter_block_members(batches), lambda member: (member.leader, member.block)
        ):
            block = list(
                {
                    (member.doc_id, xxhash.xxh3_128_digest(member.shingles)): member
                    for member in group
                }.values()
            )
            shingle_sets = [member.shingles for member in block]
            for member, root in zip(
                block[1:], cluster_similar_sets(shingle_sets, threshold)[1:].tolist()
            ):
                prefix_keys = (
                    _prefix_filter_keys(member.shingles, shingle_sets[0], threshold)
                    if member.is_split
                    else None
                )
                edit_bytes = (
                    edits(member.shingles, shingle_sets[0]).tobytes()
                    if member.is_split
                    else None
                )
                yield member.leader, member.doc_id, block[
                    root
                ].doc_id, root > 0, prefix_keys, len(member.shingles), edit_bytes

    leader_first_order = ["leader", "block", expr("doc_id != leader"), "doc_id", "text"]
    blocks = block_texts.repartition("leader", "block").sortWithinPartitions(
        *leader_first_order
    )
    return blocks.mapInArrow(
        lambda batches: to_record_batches(cluster_blocks(batches), _MEMBERS_SCHEMA),
        to_spark_schema(_MEMBERS_SCHEMA),
    )


class _ComparisonGroup(NamedTuple):
    leader: int
    district: int
    lane: int
    is_visitor: bool
    hub: int
    size: int
    edits: np.ndarray


def _compare_outliers(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return edges from outliers to matching components in other blocks.

    Each task indexes one district at a time in memory and streams the query rows against it.
    """
    threshold = config.exact_threshold

    def iter_comparison_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[_ComparisonGroup]:
        for batch in split_batches(batches, "edits"):
            edit_arrays = (
                np.frombuffer(edit_bytes, np.uint64)
                for edit_bytes in to_utf8_bytes(batch["edits"])
            )
            yield from map(
                _ComparisonGroup,
                *(batch[name].to_pylist() for name in _ComparisonGroup._fields[:-1]),
                edit_arrays,
            )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (*_, is_query_group), group in groupby(
            iter_comparison_rows(batches), lambda row: row[:4]
        ):
            if not is_query_group:
                *_, hubs, sizes, edit_sets = zip(*group)
                hubs = np.array(hubs)
                index = SetSimilarityIndex(edit_sets, sizes, threshold)
                continue
            for query in group:
                matched_hubs = merge_components(
                    hubs, index.linked(query.edits, query.size)
                ).tolist()
                yield from (
                    (query.hub, hub) for hub in matched_hubs if hub != query.hub
                )

    candidates = _build_cross_block_candidates(members, config).repartition(
        "leader", "district", "lane"
    )
    candidates = candidates.sortWithinPartitions(
        "leader", "district", "lane", "is_visitor"
    )
    return candidates.mapInArrow(
        lambda batches: to_record_batches(find_edges(batches), _EDGES_SCHEMA),
        to_spark_schema(_EDGES_SCHEMA),
    )


def _build_cross_block_candidates(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build the index rows and query rows (``is_visitor``) for the cross-block comparison.

    Every member is indexed in its own district. Each outlier queries every district in which another
    member shares one of its prefix filter keys. Query rows are salted (``lane``), and a district's index
    rows are replicated for each salt value.
    """

    def partition_count_sql(count_by_size: str, row_count: str) -> str:
        return f"ceil(greatest({count_by_size}, least({row_count} / {_LEAST_ROWS_PER_PART}, {_PARTS_FOR_PARALLELISM}), 1))"

    count_by_edits = (
        f"sum(greatest(length(edits) DIV 8, {_LEAST_EDITS})) / {config.district_edits}"
    )
    partition_counts = members.groupBy("leader").agg(
        expr(partition_count_sql(count_by_edits, "count(*)")).alias("districts"),
        expr(
            partition_count_sql(
                f"count_if(is_stray) / {_QUERIES_PER_SALT}", "count_if(is_stray)"
            )
        ).alias("lanes"),
        bool_or("is_stray").alias("has_strays"),
    )
    assigned_members = members.join(
        materialize(partition_counts.filter("has_strays")), "leader"
    )
    assigned_members = assigned_members.selectExpr(
        "*", "pmod(hash(doc_id), districts) AS district"
    )
    prefix_keys = assigned_members.selectExpr(
        "leader", "district", "doc_id", "explode(probes) AS probe"
    )
    sole_doc_id = expr(
        "IF(min(doc_id) = max(doc_id), min(doc_id), NULL) AS lone_holder"
    )
    outliers = assigned_members.filter("is_stray").drop("district")
    target_districts = (
        outliers.selectExpr("leader", "doc_id", "explode(probes) AS probe")
        .join(
            materialize(
                prefix_keys.groupBy("leader", "probe", "district").agg(sole_doc_id)
            ),
            ["leader", "probe"],
        )
        .filter("NOT doc_id <=> lone_holder")
        .select("leader", "doc_id", "district")
        .distinct()
    )
    query_rows = outliers.join(target_districts, ["leader", "doc_id"])
    query_rows = query_rows.selectExpr(
        "*", "true AS is_visitor", "pmod(xxhash64(doc_id, 1), lanes) AS lane"
    )
    index_rows = assigned_members.selectExpr(
        "*", "false AS is_visitor", "explode(sequence(0, lanes - 1)) AS lane"
    )
    return index_rows.select(*_ComparisonGroup._fields).union(
        query_rows.select(*_ComparisonGroup._fields)
    )


def _prefix_filter_keys(
    shingles: np.ndarray, leader_shingles: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the prefix of a shingle set under an ordering that puts the leader's shingles last.

    The prefix is longer than the number of shingles that can be missing from a matching set, so any two
    matching sets share at least one key.
    """
    prefix_length = int(len(shingles) * (1 - threshold)) + 1
    prefix = shingles[~isin_sorted(shingles, leader_shingles)][:prefix_length].view(
        np.int64
    )
    return prefix if len(prefix) == prefix_length else np.append(prefix, _LEADER_PROBE)
