"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from rollcurve.llm import queries
from rollcurve.llm.components import connected_components
from rollcurve.llm.minmax_hash import required_band_count, compute_signatures
from rollcurve.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.compare import to_sorted_rows
from tests.llm.corpora import (
    ascii_lower,
    documents,
    generate_text,
    read_table_rows,
    split_words,
)


def brute_force_duplicate_groups(
    texts: dict, shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(ascii_lower(text))
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    groups = {doc_id: doc_id for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            if 100 * (overlap := len(left & right)) >= threshold_pct * (
                len(left) + len(right) - overlap
            ):
                min_group, max_group = sorted((groups[left_id], groups[right_id]))
                groups = {
                    doc_id: min_group if group == max_group else group
                    for doc_id, group in groups.items()
                }
    return sorted(
        (doc_id, len(shingles[doc_id]), group, doc_id == group)
        for doc_id, group in groups.items()
    )


@pytest.mark.parametrize(
    ("width", "percent", "block_docs"), [(3, 85, 512), (3, 85, 2), (5, 80, 4)]
)
def test_groups_match_brute_force_for_any_block_size(
    docs, texts, width, percent, block_docs
):
    config = SimilarityConfig(
        width, percent / 100, block_docs=block_docs, district_edits=50 * block_docs
    )
    assert to_sorted_rows(
        find_near_duplicate_groups(docs, config)
    ) == brute_force_duplicate_groups(texts, width, percent)


def test_groups_match_brute_force_with_large_sparse_cluster_and_common_passage(spark):
    rng = random.Random(0)
    base_words = generate_text(1, 60).split()
    texts = {}
    for doc_id in range(900):
        words = list(base_words)
        for _ in range(rng.randint(1, 5)):
            words[rng.randrange(60)] = rng.choice(["", "x", "y"])
        texts[doc_id] = (
            " ".join(words)
            if doc_id % 3
            else f"{generate_text(2, 40)} {generate_text(doc_id, rng.randint(2, 25), 2)}"
        )
    groups_df = find_near_duplicate_groups(
        documents(spark, texts.items()), SimilarityConfig(3, 0.85, district_edits=2000)
    )
    assert to_sorted_rows(groups_df) == brute_force_duplicate_groups(texts, 3, 85)


def test_query_matches_reference_on_sample(spark, sample):
    texts = dict(read_table_rows(sample.root, "documents", "doc_id", "text"))
    assert to_sorted_rows(
        queries.near_duplicates(spark, sample.root)
    ) == brute_force_duplicate_groups(texts, 3, 85)


def test_similarity_threshold_is_inclusive(spark):
    first = generate_text(1, 22).split()
    second = generate_text(2, 22).split()
    rows = enumerate(map(" ".join, [first, first[:19], second, second[:18]]))
    assert to_sorted_rows(
        find_near_duplicate_groups(documents(spark, rows), SimilarityConfig(3, 0.85)),
        "doc_id",
        "component_id",
    ) == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_handles_duplicate_rows_and_null_ids(spark):
    text = generate_text(1, 30)
    docs = documents(
        spark,
        [
            (2, text),
            (2, text),
            (5, text),
            (None, text),
            (None, text),
            (7, None),
            (7, None),
        ],
    )
    assert to_sorted_rows(
        find_near_duplicate_groups(docs), "doc_id", "component_id", "kept"
    ) == [
        *[(None, None, True)] * 2,
        *[(2, 2, True)] * 2,
        (5, 2, False),
        *[(7, 7, True)] * 2,
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (None, "extra"),
        (None, "extra"),
        (2, "extra"),
        (7, "extra"),
    ]


def test_empty_table_returns_no_rows(no_docs):
    assert find_near_duplicate_groups(no_docs).isEmpty()


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    rng = np.random.default_rng(0)
    hashes = rng.integers(1 << 63, size=(400, 100), dtype=np.uint64)
    matches = compute_signatures(list(hashes[:, :80]), 64) == compute_signatures(
        list(hashes[:, 20:]), 64
    )
    assert matches[:, :64].mean() == pytest.approx(0.6, abs=0.015)
    assert matches[:, 64:].mean() == pytest.approx(0.6, abs=0.015)
    assert matches.mean(axis=1).var() < 0.65 * matches[:, :64].mean(axis=1).var()


def test_band_count_is_minimal_for_false_negative_rate():
    num_bands = required_band_count(0.85, 6, 1e-6)
    assert (1 - 0.85**6) ** num_bands <= 1e-6 < (1 - 0.85**6) ** (num_bands - 2)


def test_multilevel_connected_components_on_path_and_star_graphs(spark):
    shuffled = random.Random(0).sample(range(1000, 1200), 200)
    edges = [
        *((n + 1, n) for n in range(199)),
        *zip(shuffled, shuffled[1:]),
        *((n, 9999) for n in range(5000, 5300)),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node BIGINT, hub BIGINT"), links_per_task=100
    )
    expected = [
        (n, nodes[0])
        for nodes in (range(200), range(1000, 1200), [*range(5000, 5300), 9999])
        for n in nodes
    ]
    assert to_sorted_rows(components_df) == expected


def test_connected_components_on_random_forest_of_small_trees(spark):
    """Tasks often pick the same root for different parts of a tree, but only one part contains the minimum node ID."""
    rng = random.Random(0)
    trees = np.reshape(rng.sample(range(6000), 6000), (-1, 6)).tolist()
    edges = [
        (node, rng.choice(tree[:i]))
        for tree in trees
        for i, node in enumerate(tree)
        if i
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node BIGINT, hub BIGINT"), links_per_task=1000
    )
    assert to_sorted_rows(components_df) == sorted(
        (node, min(tree)) for tree in trees for node in tree
    )
