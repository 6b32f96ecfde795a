"""Test repetition metrics against brute-force n-gram counting."""

from collections import defaultdict

from rollcurve.llm import queries
from rollcurve.llm.repetition import RepetitionThresholds, compute_repetition_metrics
from tests.compare import to_sorted_rows
from tests.llm.corpora import documents, generate_text, read_table_rows, split_words


def reference_repetition_metrics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]

    def find_repeated_ngram_starts(width: int) -> list[list[int]]:
        starts_by_ngram = defaultdict(list)
        for i in range(len(words) - width + 1):
            starts_by_ngram[tuple(words[i : i + width])].append(i)
        return [starts for starts in starts_by_ngram.values() if len(starts) > 1]

    def get_covered_words(starts: list[int], width: int) -> list[str]:
        return [
            words[i]
            for i in {start + offset for start in starts for offset in range(width)}
        ]

    repeated_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    metrics = {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(repeated_lines),
        "n_repeat_words": len(
            get_covered_words(
                [i for starts in find_repeated_ngram_starts(3) for i in starts], 3
            )
        ),
        "n_lines": len(lines),
        "dup_line_chars": len("".join(split_words(" ".join(repeated_lines)))),
    }
    for n in (2, 3, 4):
        metrics[f"top_{n}gram_chars"] = len(
            "".join(
                get_covered_words(
                    max(find_repeated_ngram_starts(n), key=len, default=[])[1:], n
                )
            )
        )
    for n in range(5, 11):
        metrics[f"dup_{n}gram_chars"] = len(
            "".join(
                get_covered_words(
                    [i for starts in find_repeated_ngram_starts(n) for i in starts[1:]],
                    n,
                )
            )
        )
    return metrics | {
        "base_failed": len(words) < 50 or 2 * metrics["n_repeat_words"] > len(words)
    }


def assert_profile_matches_reference(metrics_df, texts: dict) -> None:
    expected = sorted(
        (doc_id, *reference_repetition_metrics(text).values())
        for doc_id, text in texts.items()
    )
    assert (
        to_sorted_rows(metrics_df, "doc_id", *reference_repetition_metrics(None))
        == expected
    )


def test_metrics_match_reference_on_edge_case_and_long_texts(docs, texts):
    assert_profile_matches_reference(compute_repetition_metrics(docs), texts)


def test_query_matches_reference_and_keeps_high_quality_documents(spark, sample):
    metrics_df = queries.repetition_coverage(spark, sample.root)
    assert_profile_matches_reference(
        metrics_df, dict(read_table_rows(sample.root, "documents", "doc_id", "text"))
    )
    high_quality_df = metrics_df.join(
        queries.read_table(spark, sample.root, "labels"), "doc_id"
    ).filter("quality = 1")
    assert (
        high_quality_df.filter("NOT base_failed")
        .selectExpr("avg(INT(kept))")
        .first()[0]
        > 0.98
    )


def test_thresholds_with_duplicate_rows_and_null_ids(spark):
    passage = generate_text(9, 15)
    half_repeated_text = f"{passage} {generate_text(3, 30)} {passage}"
    rows = [
        (None, generate_text(1, 50)),
        (1, generate_text(2, 49)),
        *[(2, half_repeated_text)] * 2,
        (3, f"{passage} {generate_text(3, 29)} {passage}"),
    ]
    thresholds = RepetitionThresholds(top_ngram_chars={}, dup_ngram_chars={10: 0.1})
    metrics_df = compute_repetition_metrics(documents(spark, rows), thresholds)
    assert to_sorted_rows(
        metrics_df, "doc_id", "base_failed", "failed_rules", "kept"
    ) == [
        (None, False, [], True),
        (1, True, [], False),
        *[(2, False, ["dup_10gram_chars"], False)] * 2,
        (3, True, ["dup_10gram_chars"], False),
    ]


def test_empty_table_returns_no_rows(no_docs):
    assert compute_repetition_metrics(no_docs).isEmpty()
