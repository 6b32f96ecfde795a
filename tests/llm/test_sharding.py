"""Test the balance and stability of the Maglev lookup table, and row-to-shard assignment."""

import re
from collections import Counter

import pytest

from rollcurve.llm import queries
from rollcurve.llm.sharding import (
    assign_shards,
    build_maglev_table,
    make_shard_names,
    write_shards,
)
from tests.compare import to_sorted_rows
from tests.llm.corpora import documents, sha256, read_table_rows


def get_shard_assignments(shards: list[str]) -> list[str]:
    return [shards[shard_index] for shard_index in build_maglev_table(shards)]


def test_slots_are_balanced_and_independent_of_shard_order():
    shards = make_shard_names(100)
    assert set(Counter(get_shard_assignments(shards)).values()) == {655, 656}
    assert get_shard_assignments(shards) == get_shard_assignments(shards[::-1])


def test_adding_shard_moves_few_slots_between_existing_shards():
    before = get_shard_assignments(make_shard_names(50))
    after = get_shard_assignments([*make_shard_names(50), "new"])
    assert sum(old != new != "new" for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    ("shards", "slots"),
    [(["a"], 65_536), (["a"], 1), ([], 7), (["a", "a"], 7), ("abc", 2)],
)
def test_rejects_invalid_shards_or_slot_count(shards, slots):
    with pytest.raises(ValueError):
        build_maglev_table(shards, slots)


def test_assigns_shards_by_slot_using_only_broadcast_join(spark, tiny):
    shards = ["a", 'b, "c"', "é"]
    sharded_df = assign_shards(
        queries.read_table(spark, tiny.root, "documents"), shards, slots=101
    )
    lookup_table = build_maglev_table(shards, 101)
    assert all(
        row.shard == shards[lookup_table[row.slot]] for row in sharded_df.collect()
    )
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and not re.findall(
        "Python|Arrow|Pandas|ExistingRDD|hashpartitioning", plan
    )


def test_write_shards_preserves_all_rows(spark, texts, tmp_path):
    docs = documents(spark, [*texts.items(), *[(None, "no id"), (5000, "twice")] * 2])
    written_df = write_shards(docs, str(tmp_path / "shards"), ["007", "b"])
    assert to_sorted_rows(written_df, "doc_id", "text", "kept") == to_sorted_rows(
        docs, "doc_id", "text", "kept"
    )
    assert len(set(to_sorted_rows(written_df, "doc_id", "shard"))) == len(texts) + 2
    assert set(to_sorted_rows(written_df, "shard")) == {("007",), ("b",)}


def test_query_preserves_sample_documents(spark, sample):
    expected = sorted(
        (i, sha256(text))
        for i, text in read_table_rows(sample.root, "documents", "doc_id", "text")
    )
    assert (
        to_sorted_rows(
            queries.document_shards(spark, sample.root), "doc_id", "text_sha256"
        )
        == expected
    )


def test_empty_table_returns_no_rows(no_docs, tmp_path):
    assert write_shards(no_docs, str(tmp_path / "shards"), ["a"]).isEmpty()
