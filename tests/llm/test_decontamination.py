"""Test winnowing-based decontamination against a brute-force n-gram lookup."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollcurve.llm import queries
from rollcurve.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
    winnow,
)
from tests.compare import to_sorted_rows
from tests.llm.corpora import (
    ascii_lower,
    documents,
    generate_text,
    sha256,
    read_table_rows,
)


def terms(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def reference_decontamination(texts: dict, items: list[tuple]) -> list[tuple]:
    ngram_index = {}
    for item_id, words in ((item_id, terms(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    rows = []
    for doc_id, words in ((doc_id, terms(text)) for doc_id, text in texts.items()):
        hit_positions, matched_ids = set(), set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if words[start : start + width] in ngram_index:
                    hit_positions |= set(range(start, start + width))
                    matched_ids |= ngram_index[words[start : start + width]]
        item_ids = sorted(map(str, matched_ids - {None}))
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                item_ids,
                len(hit_positions) > 0 and 20 * len(hit_positions) >= len(words),
            )
        )
    return sorted(rows)


def create_benchmark_df(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id BIGINT, text STRING").selectExpr(
        "*", "0 AS doc_id", "0 AS needed"
    )


@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 9))
def test_winnow_selects_rightmost_min_hash_per_window(values, window_size):
    windows = [
        range(start, start + window_size)
        for start in range(len(values) - window_size + 1)
    ]
    expected = {min(positions, key=lambda i: (values[i], -i)) for positions in windows}
    assert winnow(np.array(values, np.uint64) << 40, window_size).tolist() == sorted(
        expected
    )


@pytest.mark.parametrize("gram_words", [2, 7, 13])
def test_finds_all_overlaps_for_any_ngram_size(spark, docs, texts, gram_words):
    rng = random.Random(0)
    items = [
        (1, None),
        (2, "?!"),
        (None, "Two, ONE"),
        (9, "again " * 13),
        (9, "again " * 40),
    ]
    for item_id, words in enumerate(
        map(terms, rng.sample(list(texts.values()), 50)), 8
    ):
        start = rng.randint(0, len(words) // 2)
        passage = words[start : start + rng.choice([1, 5, 8, 12, 13, 14, 40])]
        items.append((item_id, "; ".join(passage) + rng.choice(["", " x"])))
    result_df = find_contamination(
        docs,
        create_benchmark_df(spark, items),
        ContaminationRule(gram_words=gram_words),
    )
    assert to_sorted_rows(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == reference_decontamination(texts, items)


def test_query_matches_reference_on_sample(spark, sample):
    texts = dict(read_table_rows(sample.root, "documents", "doc_id", "text"))
    reference_rows = reference_decontamination(
        texts, read_table_rows(sample.root, "benchmark", "item_id", "text")
    )
    expected = [
        (*fields, len(item_ids), sha256(",".join(item_ids)), contaminated)
        for *fields, item_ids, contaminated in reference_rows
    ]
    assert (
        to_sorted_rows(queries.benchmark_contamination(spark, sample.root)) == expected
    )


def test_overlap_threshold_with_split_passages_duplicate_rows_and_null_ids(spark):
    item = generate_text(1, 13)
    head, tail = item.rsplit(" ", 1)
    contaminated_rows = [*[(1, f"{item} {generate_text(2, 247)}")] * 2, (None, item)]
    clean_rows = [
        (None, "fine"),
        *[(2, f"{item} {generate_text(2, 248)}")] * 2,
        (3, head),
        (4, tail),
    ]
    docs = (
        documents(spark, contaminated_rows + clean_rows)
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    clean_df = drop_contaminated(docs, create_benchmark_df(spark, [(0, item)]))
    assert (
        clean_df.columns == docs.columns
        and to_sorted_rows(clean_df, "doc_id", "text") == clean_rows
    )


def test_empty_tables(spark, docs, texts, no_docs):
    assert to_sorted_rows(
        find_contamination(docs, create_benchmark_df(spark, [])), "n_hit"
    ) == [(0,)] * len(texts)
    assert find_contamination(
        no_docs, create_benchmark_df(spark, [(0, "one")])
    ).isEmpty()
