"""Document toxicity scoring, based on abusive clauses matched by a weighted finite-state grammar."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollcurve.llm.abuse_grammar import DEFAULT_WEIGHTS
from rollcurve.llm.clauses import Clause, ClauseMatcher, tokenize_normalized
from rollcurve.llm.rows import to_spark_schema
from rollcurve.llm.text import select_id_and_text, split_batches, to_utf8_bytes

# Text length, in words, at which a clause's weight is halved.
HALF_WEIGHT_WORDS = 200

_SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "score": pa.float64(),
        "n_clauses": pa.int64(),
        "worst_clause": pa.string(),
    }
)


def length_discount(n_words: np.ndarray) -> np.ndarray:
    """Return the length normalization factor for clause weights in texts of ``n_words`` words."""
    return 1 / (1 + n_words / HALF_WEIGHT_WORDS)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: learned ``insults``, grammar factor ``weights``, and ``bias`` (the log-odds with no matches).

    The defaults need no labelled data. ``toxicity_training.fit_toxicity`` fits all three.
    """

    insults: Sequence[str] = ()
    weights: Mapping[str, float] = field(default_factory=DEFAULT_WEIGHTS.copy)
    bias: float = -3.0

    def weigh(self, factors: Sequence[str]) -> float:
        return math.prod(self.weights[factor] for factor in factors)

    def weigh_clause(self, clause: Clause) -> float:
        """Sum the weights of a clause's matches, including each match's context factors."""
        return sum(map(self.weigh, clause.matches))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the toxicity of each document, without a shuffle.

    Returns ``doc_id``, a ``score`` from 0 to 1, the number of matched clauses (``n_clauses``) and the
    highest-weighted clause (``worst_clause``, the first one on ties).

    The score depends only on the row's full text, so duplicate rows and null ids are preserved. Null
    and empty texts get the same score as any text with no matches. Empty input returns no rows.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = ClauseMatcher(model.insults)
        for batch in split_batches(batches):
            yield pa.record_batch(
                [batch["doc_id"], *_score_texts(batch["text"], matcher, model)],
                _SCORES_SCHEMA,
            )

    return select_id_and_text(docs).mapInArrow(
        score_batches, to_spark_schema(_SCORES_SCHEMA)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows of ``docs`` whose ``score_toxicity`` score is below ``threshold``, preserving all columns."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = ClauseMatcher(model.insults)
        for batch in split_batches(batches):
            yield batch.filter(
                _score_texts(batch["text"], matcher, model)[0] < threshold
            )

    typed_df = docs.withColumn("text", col("text").cast("string"))
    return typed_df.mapInArrow(filter_batches, typed_df.schema)


def _score_texts(
    texts: pa.Array, matcher: ClauseMatcher, model: ToxicityModel
) -> tuple[np.ndarray, list, list]:
    words = tokenize_normalized(to_utf8_bytes(texts))
    clause_weights = [[] for _ in range(len(texts))]
    worst_clauses = [(0.0, None)] * len(texts)
    for clause in matcher.clauses(words):
        weight = model.weigh_clause(clause)
        clause_weights[clause.row].append(weight)
        if weight > worst_clauses[clause.row][0]:
            worst_clauses[clause.row] = weight, clause.text
    scores = sigmoid(
        model.bias
        + np.array([sum(row_weights) for row_weights in clause_weights])
        * length_discount(words.counts)
    )
    return (
        scores,
        [len(row_weights) for row_weights in clause_weights],
        [text for _, text in worst_clauses],
    )
