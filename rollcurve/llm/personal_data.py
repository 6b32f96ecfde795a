"""Detect and redact PII using a conditional random field (CRF) over word shape features.

Regex patterns handle the straightforward cases. The tagger processes every line and adds PII that can
only be recognised from shape and context: keys and passwords, ID numbers, names, street addresses,
local phone numbers and spelt-out email addresses.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollcurve.llm.crf import LinearChainCrf, train_crf
from rollcurve.llm.personal_examples import LabelledExample
from rollcurve.llm.personal_patterns import PATTERN_KINDS, find_pattern_spans
from rollcurve.llm.rows import sample_by_hash, to_spark_schema
from rollcurve.llm.text import (
    select_id_and_text,
    split_batches,
    find_run_starts,
    to_utf8_bytes,
)
from rollcurve.llm.word_shapes import Tokens

PII_KINDS = (*PATTERN_KINDS, "secret", "id", "name", "address")

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)


class PiiSpan(NamedTuple):
    kind: str
    start: int
    end: int
    by_pattern: bool


@dataclass(frozen=True)
class Tagger:
    """A trained CRF and its word shape vocabulary. Label 0 means no PII; the other labels map to ``PII_KINDS``."""

    crf: LinearChainCrf
    shapes: Mapping[str, int]

    @classmethod
    def train(cls, examples: Sequence[LabelledExample]) -> "Tagger":
        """Train on texts with (kind, start, end) spans in code points, e.g. from ``generate_labelled_examples()``."""
        tokens = Tokens([text.encode() for text, _ in examples])
        labels = np.zeros(len(tokens.starts), np.int64)
        for (text, spans), offset in zip(examples, tokens.text_starts):
            for kind, start, end in spans:
                start_token, end_token = np.searchsorted(
                    tokens.starts,
                    [offset + len(text[:pos].encode()) for pos in (start, end)],
                )
                labels[start_token:end_token] = PII_KINDS.index(kind) + 1
        shapes = tokens.shapes()
        features, n_features = tokens.features(shapes)
        return cls(
            train_crf(
                features, tokens.lengths, labels, (n_features, len(PII_KINDS) + 1)
            ),
            shapes,
        )

    def tag(self, tokens: Tokens) -> Iterator[tuple[int, str, int, int]]:
        """Yield (text index, kind, start byte, end byte) for each run of tokens in a line with the same PII label."""
        labels = self.crf.decode(tokens.features(self.shapes)[0], tokens.lengths)
        boundaries = np.union1d(find_run_starts(labels), tokens.line_bounds)
        pii_runs = np.flatnonzero(labels[boundaries[:-1]])
        for start_token, end_token in zip(
            boundaries[pii_runs], boundaries[pii_runs + 1]
        ):
            kind = PII_KINDS[labels[start_token] - 1]
            start = tokens.starts[start_token]
            start -= kind == "phone" and tokens.data[start - 1] in b"+("
            row = np.searchsorted(tokens.text_starts, start, "right") - 1
            yield row, kind, start - tokens.text_starts[row], tokens.ends[
                end_token - 1
            ] - tokens.text_starts[row]

    def spans(self, texts: Sequence[bytes]) -> list[list[PiiSpan]]:
        """Return each text's pattern spans, plus any CRF spans that do not overlap them."""
        tokens = Tokens(texts)
        # A pattern can only match text that contains a digit or an '@'.
        candidate_rows = (
            np.searchsorted(tokens.text_starts, tokens.starts[tokens.unusual], "right")
            - 1
        )
        spans_by_row = {
            row: []
            for row in [
                *candidate_rows.tolist(),
                *(row for row, text in enumerate(texts) if b"@" in text),
            ]
        }
        for row, *span in self.tag(tokens):
            spans_by_row.setdefault(row, []).append(span)
        return [
            _collect_spans(text, spans_by_row[row]) if row in spans_by_row else []
            for row, text in enumerate(texts)
        ]


def fit_pii_tagger(labelled_docs: DataFrame, max_rows: int = 5000) -> Tagger:
    """Train a tagger on a sample of at most ``max_rows`` short texts with ``spans`` of (kind, start, end).

    A null text or span list is treated as empty.
    """
    rows = sample_by_hash(
        labelled_docs.select("text", "spans"), "text", max_rows
    ).collect()
    return Tagger.train(
        [
            (text or "", [(s.kind, s.start, s.end) for s in spans or []])
            for text, spans in rows
        ]
    )


def detect_pii(docs: DataFrame, tagger: Tagger, redact: bool = False) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (kind, start, end, by_pattern).

    Spans are sorted by start, then by ``PII_KINDS`` order. Offsets are in code points, and ends are
    exclusive. Spans from different patterns may overlap. With ``redact``, a ``text`` column is appended
    in which spans are replaced by placeholders such as '[EMAIL]'.

    A null or empty text has no spans and is returned unchanged. Texts are never truncated. Rows are
    processed independently, so duplicate rows and null ids are preserved. Empty input produces empty
    output. No shuffle is required.
    """
    schema = pa.schema(
        {"doc_id": pa.int64(), "spans": _SPANS_TYPE}
        | ({"text": pa.string()} if redact else {})
    )

    def detect_in_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            texts = to_utf8_bytes(batch["text"])
            columns = [batch["doc_id"], tagger.spans(texts)]
            if redact:
                is_null = batch["text"].is_null().to_numpy(zero_copy_only=False)
                columns.append(
                    pa.array(
                        list(map(_redact_spans, texts, columns[1])),
                        pa.string(),
                        mask=is_null,
                    )
                )
            yield pa.record_batch(columns, schema)

    return select_id_and_text(docs).mapInArrow(
        detect_in_batches, to_spark_schema(schema)
    )


def _collect_spans(
    data: bytes, crf_spans: Sequence[tuple[str, int, int]]
) -> list[PiiSpan]:
    text = data.decode(errors="replace")
    spans = [PiiSpan(*span, by_pattern=True) for span in find_pattern_spans(text)]
    pattern_mask = np.zeros(len(text), bool)
    for span in spans:
        pattern_mask[span.start : span.end] = True
    bytes_read = end = 0
    for kind, start_byte, end_byte in crf_spans:
        start = end + len(data[bytes_read:start_byte].decode(errors="replace"))
        end = start + len(data[start_byte:end_byte].decode(errors="replace"))
        bytes_read = end_byte
        if not pattern_mask[start:end].any():
            spans.append(PiiSpan(kind, start, end, by_pattern=False))
    return sorted(spans, key=lambda span: (span.start, PII_KINDS.index(span.kind)))


def _redact_spans(data: bytes, spans: Sequence[PiiSpan]) -> str:
    text = data.decode(errors="replace")
    parts = []
    cursor = 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
