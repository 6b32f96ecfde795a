"""Test PII patterns against reference regexes, and the CRF against brute-force enumeration and held-out texts.

All names, numbers and keys in this module are synthetic.
"""

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcurve.llm import queries
from rollcurve.llm.crf import LinearChainCrf
from rollcurve.llm.personal_data import Tagger, detect_pii, fit_pii_tagger
from rollcurve.llm.personal_examples import generate_labelled_examples
from rollcurve.llm.personal_patterns import PATTERN_KINDS
from rollcurve.llm.word_shapes import Tokens
from tests.compare import to_sorted_rows
from tests.llm.corpora import documents, sha256, read_table_rows

FRAGMENTS = [
    *"a@.-_+ ()é10",
    "256",
    "007",
    "a@b.c",
    "1.2.3.4",
    "4111 1111 1111 1111",
    "+1 (555) 555-0100",
]


def digits(text: str) -> list[int]:
    return [int(char) for char in text if char in "0123456789"]


def passes_luhn_check(text: str) -> bool:
    return (
        sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4)
            for i, d in enumerate(digits(text)[::-1])
        )
        % 10
        == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(digits(text)) <= 19 and passes_luhn_check(text),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 10 <= len(digits(text)) <= 15),
}


def find_reference_pii_spans(text: str) -> list[tuple]:
    spans = []
    for kind, (pattern, is_valid) in PII_PATTERNS.items():
        spans += [
            (kind, *match.span())
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger() -> Tagger:
    return Tagger.train(generate_labelled_examples())


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference_regexes(tagger, text):
    (spans,) = tagger.spans([text.encode()])
    assert [span[:3] for span in spans if span.by_pattern] == find_reference_pii_spans(
        text
    )


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 5, 2, 5])
    crf = LinearChainCrf(rng.normal(size=(9, 3)), rng.normal(size=(3, 3)))
    features = rng.integers(9, size=(2, 16))
    expected_tags, expected_marginals = [], []
    for scores in np.split(crf.token_scores(features), lengths.cumsum()[:-1]):
        paths = np.array(list(product(range(3), repeat=len(scores))))
        path_scores = scores[np.arange(len(scores)), paths].sum(1) + crf.transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        expected_tags += list(paths[path_scores.argmax()])
        expected_marginals += list(
            np.tensordot(
                np.exp(path_scores) / np.exp(path_scores).sum(), np.eye(3)[paths], 1
            )
        )
    assert list(crf.decode(features, lengths)) == expected_tags
    np.testing.assert_allclose(
        crf.expected_counts(features, lengths)[0], expected_marginals
    )


def test_crf_f1_score_on_held_out_examples(tagger):
    examples = generate_labelled_examples(per_template=10, seed=1)
    predicted = set(tagger.tag(Tokens([text.encode() for text, _ in examples])))
    expected = {
        (row, kind, len(text[:start].encode()), len(text[:end].encode()))
        for row, (text, spans) in enumerate(examples)
        for kind, start, end in spans
    }
    assert 2 * len(predicted & expected) / (len(predicted) + len(expected)) > 0.95


def test_redaction_with_duplicate_rows_and_null_ids(spark, tagger):
    redactions = {
        "😀 Ask Dr. Quentin Zorn or write to q.z@example.org!": "😀 Ask Dr. [NAME] or write to [EMAIL]!",
        'é password = "hunter2hunter2x9"\nSSN 900-12-3456': 'é password = "[SECRET]"\nSSN [ID]',
        "Ring (212) 555-0100, or come to 12 Quince Road": "Ring [PHONE], or come to [ADDRESS]",
        "quentin [at] example [dot] com": "[EMAIL]",
        "10.0.0.1@example.org": "[EMAIL]",
    }
    unchanged = [
        None,
        "",
        "Licensed under the Open Data License, Version 2.0.",
        "It is. Then came 4111111111111112.",
    ]
    rows = [*enumerate([*redactions, *unchanged]), *[(None, "a@b.c")] * 2]
    expected = [
        *[(None, "[EMAIL]")] * 2,
        *enumerate([*redactions.values(), *unchanged]),
    ]
    assert (
        to_sorted_rows(
            detect_pii(documents(spark, rows), tagger, redact=True), "doc_id", "text"
        )
        == expected
    )


def test_long_texts_are_fully_scanned_in_linear_time(tagger):
    text = (
        "a" * 200_000
        + " "
        + "7" * 200_000
        + " word" * 20_000
        + " 1.2.3."
        + "0" * 5000
        + " z@example.org"
    )
    assert [
        span.kind for span in tagger.spans([text.encode()])[0] if span.by_pattern
    ] == ["ip", "email"]


def test_finds_no_pii_in_edge_case_texts_or_empty_table(docs, texts, no_docs, tagger):
    assert detect_pii(docs, tagger).filter("size(spans) = 0").count() == len(texts)
    assert detect_pii(no_docs, tagger).isEmpty()


def test_tagger_learns_new_id_format_from_labelled_data(spark):
    rows = [(f"badge AB-{1000 + n} is here", [("id", 6, 13)]) for n in range(20)] + [
        (None, None),
        ("room 12", []),
    ]
    labelled_df = spark.createDataFrame(
        rows, "text STRING, spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
    )
    assert fit_pii_tagger(labelled_df).spans([b"see XY-7777 now"]) == [
        [("id", 4, 11, False)]
    ]


def test_query_finds_patterns_and_secrets_with_few_false_positives(spark, sample):
    texts = dict(read_table_rows(sample.root, "documents", "doc_id", "text"))
    rows = queries.pii_spans(spark, sample.root).collect()
    false_positives = 0
    assert len(rows) == len(texts)
    for row in rows:
        pattern_spans = [
            ":".join(map(str, span))
            for span in find_reference_pii_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == sha256(",".join(pattern_spans))
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in pattern_spans)
            for kind in PATTERN_KINDS
        )
        secret_spans = [
            f"secret:{m.start(1)}:{m.end(1)}"
            for m in re.finditer(r'(?i)token = "(\w+)"', texts[row.doc_id])
        ]
        spans = set(filter(None, row.spans.split(",")))
        assert spans >= {*pattern_spans, *secret_spans}
        false_positives += len(spans - {*pattern_spans, *secret_spans})
    assert false_positives <= 2
