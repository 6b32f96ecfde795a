"""Test line deduplication against an in-memory reference, and the sorted runs that store its line counts."""

from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rollcurve.llm import queries
from rollcurve.llm.line_runs import LineCountStore
from rollcurve.llm.repeated_lines import (
    LineDedupConfig,
    remove_repeated_lines,
    remove_seen_lines,
)
from tests.compare import to_sorted_rows
from tests.llm.corpora import ascii_lower, documents, sha256, read_table_rows

BOILERPLATE_LINE = "twenty code points é"


def reference_line_deduplication(texts: dict) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    lines = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    doc_ids_by_line = defaultdict(set)
    for doc_id in lines:
        for line in lines[doc_id]:
            doc_ids_by_line[normalize(line)].add(doc_id)
    owner_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    kept_lines = {
        i: [line for line in lines[i] if owner_by_line.get(normalize(line), i) == i]
        for i in lines
    }
    return sorted(
        (
            i,
            len(lines[i]),
            len(lines[i]) - len(kept_lines[i]),
            texts[i] and "\n".join(kept_lines[i]),
        )
        for i in lines
    )


@pytest.mark.parametrize("batches", [1, 7])
def test_result_is_independent_of_batch_count(docs, texts, batches):
    assert to_sorted_rows(
        remove_repeated_lines(docs, batches=batches).drop("row")
    ) == reference_line_deduplication(texts)


def test_query_matches_reference_on_sample(spark, sample):
    expected = reference_line_deduplication(
        dict(read_table_rows(sample.root, "documents", "doc_id", "text"))
    )
    assert to_sorted_rows(queries.repeated_lines(spark, sample.root)) == [
        (*row[:3], sha256(row[3])) for row in expected
    ]


def test_thresholds_with_duplicate_rows_and_null_ids(spark):
    short_line = BOILERPLATE_LINE[1:]
    rare_line = "a line that only two documents hold"
    rows = [
        (None, f"{BOILERPLATE_LINE}\n{rare_line}"),
        (
            1,
            f"\t TWENTY code points é\r\n{short_line}\n{BOILERPLATE_LINE}\n{rare_line}\n{rare_line}",
        ),
        (1, f"{short_line}\n{rare_line}\n{BOILERPLATE_LINE}"),
        *[(2, f"{BOILERPLATE_LINE}\n{short_line}")] * 2,
    ]
    assert to_sorted_rows(
        remove_repeated_lines(documents(spark, rows)), "doc_id", "n_dropped", "text"
    ) == [
        (None, 0, f"{BOILERPLATE_LINE}\n{rare_line}"),
        (1, 1, f"{short_line}\n{rare_line}"),
        (1, 2, f"{short_line}\n{rare_line}\n{rare_line}"),
        *[(2, 0, f"{BOILERPLATE_LINE}\n{short_line}")] * 2,
    ]


def test_incremental_batches_are_compacted_by_level_and_replays_are_idempotent(
    spark, tmp_path
):
    store_dir = tmp_path / "line runs"
    run_history = []
    (store_dir / f"batches_000001_000001_buckets_4_{'0' * 32}").mkdir(parents=True)
    for batch_id in (1, 2, 2, 3, 4, 5):
        store = LineCountStore(spark, str(store_dir), fanout=2)
        batch_df = documents(
            spark,
            [(batch_id, f"{BOILERPLATE_LINE}\nthe line of batch number {batch_id}")],
        )
        assert to_sorted_rows(
            remove_seen_lines(batch_df, batch_id, store, LineDedupConfig(min_docs=2)),
            "n_dropped",
        ) == [(batch_id > 1,)]
        run_history.append([run[:2] for run in store.live_runs()])
    assert run_history == [
        [(1, 1)],
        [(1, 2)],
        [(1, 2)],
        [(1, 2), (3, 3)],
        [(1, 4)],
        [(1, 4), (5, 5)],
    ]
    assert to_sorted_rows(store.read(), "n_docs", "owner") == [
        *((1, batch_id) for batch_id in range(1, 6)),
        (5, 1),
    ]
    for file in Path(store_dir).rglob("*.parquet"):
        hashes = pq.read_table(file)["line_hash"].to_pylist()
        assert hashes == sorted(hashes)
    merged_df = store.read()
    merged_df.collect()
    assert "Exchange" not in merged_df._jdf.queryExecution().executedPlan().toString()
    with pytest.raises(ValueError, match="batch 6 must come before"):
        remove_seen_lines(batch_df, 7, store)


def test_empty_table_returns_no_rows(no_docs):
    assert remove_repeated_lines(no_docs).isEmpty()
