"""Test repeated-passage removal against brute-force n-gram counting."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollcurve.llm import queries, repeated_passages
from rollcurve.llm.repeated_passages import (
    find_full_depth_nodes,
    remove_repeated_passages,
)
from rollcurve.llm.text import with_text_version
from tests.compare import to_sorted_rows
from tests.llm.corpora import (
    documents,
    generate_text,
    sha256,
    read_table_rows,
    split_words,
)


def reference_repeated_passages(texts: dict, width: int) -> list[tuple]:
    words_by_doc = {doc_id: tuple(split_words(text)) for doc_id, text in texts.items()}
    ngram_counts = Counter(
        words[i : i + width]
        for words in words_by_doc.values()
        for i in range(len(words) - width + 1)
    )
    rows = []
    for doc_id, words in words_by_doc.items():
        starts = [
            i
            for i in range(len(words) - width + 1)
            if ngram_counts[words[i : i + width]] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        rows.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                None if texts[doc_id] is None else cleaned_text,
            )
        )
    return sorted(rows)


@given(
    st.lists(
        st.tuples(
            st.sampled_from([0, 1, 256, 1 << 24, (1 << 32) - 1]), st.integers(0, 2)
        ),
        max_size=30,
    )
)
def test_full_depth_nodes_group_identical_paths(paths):
    leaves, starts = find_full_depth_nodes(
        np.array([p[0] for p in paths], np.uint32),
        np.array([p[1] for p in paths], np.uint64),
    )
    expected = [
        [i for i, other in enumerate(paths) if other == path]
        for path in sorted(set(paths))
    ]
    assert [sorted(node) for node in np.split(leaves, starts)[1:]] == [
        node for node in expected if len(node) > 1
    ]


@pytest.mark.parametrize(
    ("width", "group_suffixes", "passes"),
    [(35, 1_000_000, 2), (35, 300, 1), (4, 2000, 3), (1, 900, 1)],
)
def test_result_is_independent_of_partitioning(
    docs, texts, width, group_suffixes, passes
):
    cleaned_df = remove_repeated_passages(
        docs, width, keep_spacing=False, group_suffixes=group_suffixes, passes=passes
    )
    assert to_sorted_rows(cleaned_df.drop("spans")) == reference_repeated_passages(
        texts, width
    )


def test_query_matches_reference_on_sample(spark, sample):
    expected = reference_repeated_passages(
        dict(read_table_rows(sample.root, "documents", "doc_id", "text")), 35
    )
    assert to_sorted_rows(queries.repeated_passages(spark, sample.root)) == [
        (*row[:3], sha256(row[3])) for row in expected
    ]


def test_merges_spans_and_preserves_whitespace_with_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, " é\ta b c d\n\nend"),
        (2, "a b c"),
        (2, "x  b c d"),
        *[(3, "p q r")] * 2,
        (None, "a b c"),
    ]
    cleaned_df = remove_repeated_passages(documents(spark, rows), min_words=3)
    assert to_sorted_rows(cleaned_df, "doc_id", "spans", "text") == [
        (None, [], "a b c"),
        (1, [(1, 5)], " é\tend"),
        (2, [(0, 3)], ""),
        (2, [(1, 4)], "x  "),
        *[(3, [(0, 3)], "")] * 2,
    ]


def test_group_size_is_bounded_under_word_and_passage_skew(spark):
    rows = [
        (
            n,
            (
                generate_text(0, 80)
                if n % 3 == 0
                else generate_text(n, 40).replace(" ", " the ")
            ),
        )
        for n in range(900)
    ]
    texts_df = with_text_version(documents(spark, rows))
    target_size = 1000
    hot_prefix_mask = spark.sparkContext.broadcast(
        repeated_passages._count_prefixes(texts_df, 35) > target_size / 8
    )
    blocks_df = repeated_passages._build_suffix_blocks(
        texts_df, 35, hot_prefix_mask, range(41), target_size
    )
    group_sizes_df = (
        blocks_df.selectExpr("group", "length(starts) / 4 AS suffixes")
        .groupBy("group")
        .sum("suffixes")
    )
    assert (
        max(num_suffixes for _, num_suffixes in group_sizes_df.collect())
        < 2 * target_size
    )


def test_empty_table_returns_no_rows(no_docs):
    assert remove_repeated_passages(no_docs).isEmpty()
