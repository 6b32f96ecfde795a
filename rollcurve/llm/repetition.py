"""Repetition-based text quality filters.

The default thresholds are from Rae et al., "Scaling Language Models" (2021), table A1.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollcurve.llm.text import (
    WHITE_SPACE,
    TokenizedTexts,
    select_id_and_text,
    mix64,
    split_batches,
    find_run_starts,
    to_utf8_bytes,
)

SYMBOL_CHARS = b"#*$%&|<>"
_UNCOUNTED_BYTES = WHITE_SPACE + bytes(range(0x80, 0xC0))
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "dup_line_chars",
)
_REPEAT_NGRAM_SIZE = 3
# The rolling hash is extended by one word as hash * _HASH_BASE + word_hash.
_HASH_BASE = 0xD6E8FEB86659FD93


@dataclass(frozen=True)
class RepetitionThresholds:
    """Minimum text length and maximum allowed fractions of repeated content.

    ``top_ngram_chars`` and ``dup_ngram_chars`` map an n-gram size to a maximum fraction of word characters.
    """

    min_words: int = 50
    repeat_words: float = 0.5
    dup_lines: float = 0.3
    dup_line_chars: float = 0.2
    top_ngram_chars: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.2, 3: 0.18, 4: 0.16}
    )
    dup_ngram_chars: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.1}
    )


def compute_repetition_metrics(
    docs: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Compute repetition metrics and check them against ``thresholds``, in one pass without a shuffle.

    Character counts are Unicode code points, excluding whitespace.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``
        Text size metrics. Blank lines are not counted.
    ``n_repeat_words``
        Words covered by a trigram that occurs at least twice, including its first occurrence.
    ``n_dup_lines``, ``dup_line_chars``
        The number of lines that duplicate an earlier line, and their character count.
    ``dup_<n>gram_chars``, ``top_<n>gram_chars``
        Characters covered by an n-gram that occurred earlier, each counted once. ``top`` considers
        only the most frequent n-gram, with ties broken by first occurrence.
    ``base_failed``, ``failed_rules``, ``kept``
        Whether the text is too short or mostly repeated words, the names of the exceeded coverage
        thresholds, and whether it passes both checks.

    Each row is evaluated independently on its full text, so duplicate rows and null ids are preserved.
    A null text is treated as empty: all its metrics are zero and it fails the length check. Empty input
    returns no rows.
    """
    top_ngram_sizes = sorted(thresholds.top_ngram_chars)
    dup_ngram_sizes = sorted(thresholds.dup_ngram_chars)
    if min(top_ngram_sizes + dup_ngram_sizes, default=2) < 2:
        raise ValueError("n-grams need two words or more")
    ngram_thresholds = {
        f"top_{n}gram_chars": thresholds.top_ngram_chars[n] for n in top_ngram_sizes
    }
    ngram_thresholds |= {
        f"dup_{n}gram_chars": thresholds.dup_ngram_chars[n] for n in dup_ngram_sizes
    }
    metric_columns = [*_COUNT_COLUMNS, *ngram_thresholds]

    def compute_batch_metrics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            texts = to_utf8_bytes(batch["text"])
            metrics = _compute_line_metrics(texts) | _compute_ngram_metrics(
                TokenizedTexts(texts), top_ngram_sizes, dup_ngram_sizes
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"]}
                | {name: metrics[name] for name in metric_columns}
            )

    rules = {"dup_lines": f"n_dup_lines > {thresholds.dup_lines} * n_lines"}
    for name, max_fraction in (
        {"dup_line_chars": thresholds.dup_line_chars} | ngram_thresholds
    ).items():
        rules[name] = f"{name} > {max_fraction} * word_chars"
    failed_rules_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in rules.items()
    )
    metrics_df = select_id_and_text(docs).mapInArrow(
        compute_batch_metrics,
        ", ".join(f"{name} BIGINT" for name in ["doc_id", *metric_columns]),
    )
    return metrics_df.selectExpr(
        "*",
        f"n_words < {thresholds.min_words} OR n_repeat_words > {thresholds.repeat_words} * n_words AS base_failed",
        f"array_compact(array({failed_rules_sql})) AS failed_rules",
    ).selectExpr("*", "NOT base_failed AND size(failed_rules) = 0 AS kept")


def _compute_line_metrics(texts: list[bytes]) -> dict[str, np.ndarray]:
    rows = []
    for text in texts:
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        seen, duplicates = set(), []
        for line in lines:
            if line in seen:
                duplicates.append(line)
            seen.add(line)
        num_symbols = len(text) - len(text.translate(None, SYMBOL_CHARS))
        rows.append(
            (
                num_symbols,
                len(lines),
                len(duplicates),
                len(b"".join(duplicates).translate(None, _UNCOUNTED_BYTES)),
            )
        )
    return dict(
        zip(
            ("n_symbols", "n_lines", "n_dup_lines", "dup_line_chars"),
            np.array(rows, np.int64).T,
        )
    )


def _compute_ngram_metrics(
    words: TokenizedTexts, top_ngram_sizes: list[int], dup_ngram_sizes: list[int]
) -> dict[str, np.ndarray]:
    """Compute the n-gram metrics, extending each rolling hash by one word per iteration.

    An n-gram can only repeat if its prefix does, so each iteration sorts only the remaining candidates.
    """
    word_hashes = words.hashes()
    text_indices = words.text_numbers()
    word_lengths = words.code_points()
    text_stops = words.bounds[1:][text_indices]
    metrics = {"n_words": words.counts, "word_chars": words.sum_per_text(word_lengths)}

    def compute_coverage(
        starts: np.ndarray, ngram_size: int, weights: np.ndarray | None = None
    ) -> np.ndarray:
        is_covered = np.zeros(len(word_hashes), bool)
        for offset in range(ngram_size):
            is_covered[starts + offset] = True
        totals = np.bincount(
            text_indices[is_covered],
            None if weights is None else weights[is_covered],
            len(words.counts),
        )
        return totals.astype(np.int64)

    # Seed the hash with the text index so that identical n-grams in different texts do not match.
    starts, ngram_hashes = np.arange(len(word_hashes)), mix64(
        word_hashes + text_indices.view(np.uint64)
    )
    for ngram_size in range(
        2, max([_REPEAT_NGRAM_SIZE, *top_ngram_sizes, *dup_ngram_sizes]) + 1
    ):
        in_bounds = starts + ngram_size <= text_stops[starts]
        starts = starts[in_bounds]
        starts, ngram_hashes = _find_repeated_ngrams(
            starts,
            ngram_hashes[in_bounds] * _HASH_BASE + word_hashes[starts + ngram_size - 1],
        )
        first_occurrences = find_run_starts(ngram_hashes)
        is_duplicate = np.ones(len(starts), bool)
        is_duplicate[first_occurrences] = False
        if ngram_size == _REPEAT_NGRAM_SIZE:
            metrics["n_repeat_words"] = compute_coverage(starts, ngram_size)
        if ngram_size in dup_ngram_sizes:
            metrics[f"dup_{ngram_size}gram_chars"] = compute_coverage(
                starts[is_duplicate], ngram_size, word_lengths
            )
        if ngram_size in top_ngram_sizes:
            is_top = _mark_top_ngrams(starts, first_occurrences, text_indices)
            metrics[f"top_{ngram_size}gram_chars"] = compute_coverage(
                starts[is_duplicate & is_top], ngram_size, word_lengths
            )
    return metrics


def _find_repeated_ngrams(
    starts: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and hashes of the n-grams whose hash occurs at least twice, sorted by hash, then position."""
    order = np.argsort(hashes)
    match_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[order[match_indices]] = is_repeated[order[match_indices + 1]] = True
    starts = starts[is_repeated]
    hashes = hashes[is_repeated]
    order = np.lexsort((starts, hashes))
    return starts[order], hashes[order]


def _mark_top_ngrams(
    starts: np.ndarray, first_occurrences: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return a mask of the occurrences of each text's most frequent n-gram.

    ``first_occurrences`` holds the index in ``starts`` of each distinct n-gram's first occurrence.
    """
    counts = np.diff(first_occurrences, append=len(starts))
    ngram_text_indices = text_indices[starts[first_occurrences]]
    order = np.lexsort((starts[first_occurrences], -counts, ngram_text_indices))
    is_top = np.zeros(len(first_occurrences), bool)
    is_top[order[find_run_starts(ngram_text_indices[order])]] = True
    return np.repeat(is_top, counts)
