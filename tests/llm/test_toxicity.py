"""Test the abuse grammar on handwritten cases and the fitted model on held-out labels. All insults are synthetic."""

import random
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollcurve.llm import abuse_grammar, queries
from rollcurve.llm.clauses import ClauseMatcher, tokenize_normalized
from rollcurve.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from rollcurve.llm.toxicity_training import fit_toxicity
from tests.compare import to_sorted_rows
from tests.llm.corpora import documents, generate_text, read_table_rows

MATCHER = ClauseMatcher(["grok*"])
GRAMMAR = abuse_grammar.build_abuse_grammar()
GRAMMAR_COMPONENTS = [
    getattr(abuse_grammar, name)()
    for name in ("target", "insult", "threat", "negation", "reported_speech")
]


@pytest.mark.parametrize(
    ("text", "matches"),
    [
        ("What an IDIOT", ["insult"]),
        ("You are such an idiot", ["aimed insult"]),
        ("You aren’t stupid", ["aimed insult negated"]),
        ("It is not raining. Idiot!", ["insult"]),
        ("They called him a fool", ["aimed insult reported"]),
        ("The sign read “go away, loser” in red", ["insult reported"]),
        ("I'll hurt you", ["threat intent"]),
        ("I will never hurt you", ["threat intent negated"]),
        ("Kill the process before it reaches you", []),
        ("Quel IMBÉCILE", ["insult"]),
        ("A grokling and a progrok", ["insult"]),
    ],
)
def test_clause_matcher_detects_expected_patterns(text, matches):
    clauses = MATCHER.clauses(tokenize_normalized([b"you", text.encode(), b"you"]))
    assert [
        " ".join(match) for clause in clauses for match in clause.matches
    ] == matches


@given(st.lists(st.sampled_from(abuse_grammar.WORD_CLASSES), max_size=15))
def test_composed_grammar_matches_components_applied_sequentially(word_classes):
    symbols, factors = word_classes, [()] * len(word_classes)
    for component in GRAMMAR_COMPONENTS:
        arcs = list(component.run(symbols))
        symbols, factors = [arc.output for arc in arcs], [
            acc + arc.factors for acc, arc in zip(factors, arcs)
        ]
    assert [(arc.output, arc.factors) for arc in GRAMMAR.run(word_classes)] == list(
        zip(symbols, factors)
    )


def test_clause_scoring_handles_duplicate_rows_and_null_id(spark):
    text_with_toxic_suffix = f"{generate_text(1, 3000)}. " + "You idiot. " * 20
    rows = [
        *[(1, "Well. You are a moron!")] * 2,
        (2, "You are not a moron"),
        (None, "I will kill you"),
        (3, text_with_toxic_suffix),
    ]
    docs = documents(spark, rows)
    assert to_sorted_rows(
        score_toxicity(docs, ToxicityModel()),
        "doc_id",
        "score >= 0.5",
        "n_clauses",
        "worst_clause",
    ) == [
        (None, True, 1, "i will kill you"),
        *[(1, True, 1, "you are a moron")] * 2,
        (2, False, 1, "you are not a moron"),
        (3, True, 20, "you idiot"),
    ]
    assert to_sorted_rows(drop_toxic(docs, ToxicityModel())) == to_sorted_rows(
        docs.filter("doc_id = 2")
    )


def test_edge_case_texts_score_low_and_empty_input_returns_no_rows(
    docs, texts, no_docs
):
    scores = [
        score
        for (score,) in to_sorted_rows(score_toxicity(docs, ToxicityModel()), "score")
    ]
    assert len(scores) == len(texts) and 0 < min(scores) == max(scores) < 0.1
    assert score_toxicity(no_docs, ToxicityModel()).isEmpty()


def test_fit_learns_new_insults_and_ignores_words_from_duplicated_text(spark):
    rng = random.Random(0)
    insults = [
        " ".join(f"zorg{rng.choice('aeiou')}{n}{k}." for k in range(3)) * (n % 5 == 0)
        for n in range(200)
    ]
    rows = [
        (n, f"{generate_text(n, 60)}. {insult}") for n, insult in enumerate(insults)
    ]
    rows += [(1000 + 5 * n, "harmless filler, zorgi. zorgo.") for n in range(30)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (1, None),
        (77777, 1),
    ]
    labels = spark.createDataFrame(labels, "doc_id BIGINT, toxic INT")
    assert fit_toxicity(documents(spark, [*rows, (3, None)]), labels).insults == (
        "zorg*",
    )


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_fit_returns_default_model_without_both_classes(spark, labels):
    docs = documents(spark, [(1, "fine")])
    assert (
        fit_toxicity(docs, spark.createDataFrame(labels, "doc_id BIGINT, toxic INT"))
        == ToxicityModel()
    )


def test_fit_learns_no_insults_when_no_word_is_predictive(spark):
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id BIGINT, toxic INT")
    assert (
        fit_toxicity(documents(spark, [(1, "fine"), (2, None)]), labels).insults == ()
    )


def test_toxicity_query_meets_held_out_recall_and_precision(spark, data_folder):
    dataset_dir = f"{data_folder}/sf0.1"
    labels = dict(read_table_rows(dataset_dir, "labels", "doc_id", "toxic"))
    scored_rows = queries.toxicity_scores(spark, dataset_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((0, 1))) >= 0.9
    assert true_positives / (true_positives + outcomes.count((1, 0))) >= 0.95
