"""Train the toxicity grammar on labelled documents: learn the insult lexicon, then fit the arc weights."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from rollcurve.llm.abuse_grammar import INSULT, WORD_CLASSES
from rollcurve.llm.clauses import (
    STEM_WILDCARD,
    ClauseMatcher,
    tokenize_normalized,
    hash_stems,
)
from rollcurve.llm.rows import sample_by_hash, to_record_batches, to_spark_schema
from rollcurve.llm.text import (
    HashIndex,
    TokenizedTexts,
    select_id_and_text,
    mix64,
    split_batches,
    rolling_hashes,
    find_run_starts,
    to_utf8_bytes,
)
from rollcurve.llm.toxicity import ToxicityModel, length_discount, sigmoid
from rollcurve.session import materialize

STEM_LENGTHS = (4, 5, 6, 7, 8)
MAX_CANDIDATES = 1000
# Minimum log-likelihood gain for a term to be selected as an insult. No single document can contribute this much.
MIN_GAIN = 5.0

_PRIOR_STRENGTH = 1.0
_STEPS, _STEP_SIZE = 300, 0.05
_MATCHES_SCHEMA = pa.schema(
    {
        "example": pa.int64(),
        "is_toxic": pa.bool_(),
        "n_words": pa.int64(),
        "matches": pa.map_(pa.string(), pa.int64()),
    }
)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labels: int = 10_000
) -> ToxicityModel:
    """Fit a toxicity model on a sample of at most ``max_labels`` rows of ``labels`` (doc_id, toxic).

    Null labels and labels with no matching document are ignored; conflicting labels resolve to toxic.
    Near-duplicates are counted once so that their ordinary words are not learned as insults. Returns
    the default model unless both toxic and non-toxic examples remain.
    """
    examples = materialize(_build_training_examples(docs, labels, max_labels))
    model = ToxicityModel()
    features = _TrainingFeatures(examples, model)
    if features.is_toxic.all() or not features.is_toxic.any():
        return model
    model = replace(model, insults=_learn_insults(examples, features, model))
    return _fit_weights(_TrainingFeatures(examples, model), model)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Sample labelled texts and deduplicate them by label and MinHash, which near-duplicates usually share."""

    def assign_minhash_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = TokenizedTexts(to_utf8_bytes(batch["text"]))
            window_starts, counts = words.windows(5)
            keys = batch["example"].to_numpy().copy()
            shingles = rolling_hashes(words.hashes(), 5)[window_starts].view(np.int64)
            keys[counts > 0] = np.minimum.reduceat(
                shingles, (np.cumsum(counts) - counts)[counts > 0]
            )
            yield pa.record_batch(
                {"example": keys, "is_toxic": batch["is_toxic"], "text": batch["text"]}
            )

    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").selectExpr(
        "doc_id", "INT(toxic) = 1 AS is_toxic"
    )
    sample = (
        sample_by_hash(valid_labels, "doc_id", max_labels)
        .groupBy("doc_id")
        .agg(F.max("is_toxic").alias("is_toxic"))
    )
    texts = select_id_and_text(docs).join(broadcast(sample), "doc_id")
    texts = texts.selectExpr("xxhash64(text) AS example", "is_toxic", "text")
    duplicate_groups = texts.mapInArrow(
        assign_minhash_keys, "example BIGINT, is_toxic BOOLEAN, text STRING"
    ).groupBy("example", "is_toxic")
    deduplicated = duplicate_groups.agg(F.min("text").alias("text"))
    return deduplicated.withColumn("example", xxhash64("example", "is_toxic"))


class _TrainingFeatures:
    """The label and length-discounted count of each match type for every example, sorted by example key."""

    def __init__(self, examples: DataFrame, model: ToxicityModel):
        def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            matcher = ClauseMatcher(model.insults)
            for batch in split_batches(batches):
                words = tokenize_normalized(to_utf8_bytes(batch["text"]))
                match_counts = [Counter() for _ in range(len(batch))]
                for clause in matcher.clauses(words):
                    match_counts[clause.row].update(map(" ".join, clause.matches))
                yield from zip(
                    batch["example"].to_pylist(),
                    batch["is_toxic"].to_pylist(),
                    words.counts,
                    match_counts,
                )

        matched = examples.mapInArrow(
            lambda batches: to_record_batches(count_matches(batches), _MATCHES_SCHEMA),
            to_spark_schema(_MATCHES_SCHEMA),
        )
        table = matched.toArrow().sort_by("example")
        matches = [dict(match_counts) for match_counts in table["matches"].to_pylist()]
        self.keys = table["example"].to_numpy()
        self.is_toxic = table["is_toxic"].to_numpy()
        self.kinds = sorted({kind for match_counts in matches for kind in match_counts})
        counts = np.array(
            [
                [match_counts.get(kind, 0) for kind in self.kinds]
                for match_counts in matches
            ],
            float,
        )
        self.counts = (
            counts.reshape(len(table), len(self.kinds))
            * length_discount(table["n_words"].to_numpy())[:, None]
        )

    def log_odds(self, model: ToxicityModel) -> np.ndarray:
        return model.bias + self.counts @ np.array(
            [model.weigh(kind.split()) for kind in self.kinds]
        )


def _log_likelihood_gains(
    log_odds: np.ndarray, deltas: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return the change in each label's log-likelihood when ``deltas`` is added to the log-odds."""
    loss_sign = np.where(is_toxic, -1.0, 1.0)
    return np.logaddexp(0, loss_sign * log_odds) - np.logaddexp(
        0, loss_sign * (log_odds + deltas)
    )


def _extract_terms(words: TokenizedTexts, matcher: ClauseMatcher) -> Iterator[tuple]:
    """Yield the distinct terms of each text, for whole words (stem length 0) and for each stem length.

    Each tuple holds the stem length, then arrays of term hashes, text indices, counts and the position
    of one occurrence. Words already classified as insults are skipped.
    """
    text_ids = words.text_numbers()
    is_candidate = matcher.word_classes(words) != WORD_CLASSES.index(INSULT)
    for stem_length in (0, *STEM_LENGTHS):
        positions, hashes = (
            hash_stems(words, stem_length)
            if stem_length
            else (np.arange(len(text_ids)), words.hashes())
        )
        positions, hashes = (
            positions[is_candidate[positions]],
            hashes[is_candidate[positions]],
        )
        keys = hashes + mix64(text_ids[positions].view(np.uint64))
        order = np.argsort(keys)
        run_starts = find_run_starts(keys[order])
        unique_idx = order[run_starts]
        yield stem_length, hashes[unique_idx] + stem_length, text_ids[
            positions[unique_idx]
        ], np.diff(run_starts, append=len(order)), positions[unique_idx]


def _learn_insults(
    examples: DataFrame, features: _TrainingFeatures, model: ToxicityModel
) -> tuple[str, ...]:
    """Select insult words and stems by greedy forward selection on log-likelihood gain.

    Spark scores each term independently. Only the top ``MAX_CANDIDATES`` go on to greedy selection on the driver.
    """
    keys, is_toxic = features.keys, features.is_toxic
    log_odds = features.log_odds(model)
    weight = model.weights["insult"]

    def iter_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        matcher = ClauseMatcher(model.insults)
        for batch in split_batches(batches):
            words = tokenize_normalized(to_utf8_bytes(batch["text"]))
            example_idx = np.searchsorted(keys, batch["example"].to_numpy())
            for stem_length, terms, text_ids, counts, positions in _extract_terms(
                words, matcher
            ):
                yield words, stem_length, terms, example_idx[
                    text_ids
                ], weight * counts * length_discount(words.counts)[text_ids], positions

    def compute_term_gains(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, _, terms, example_idx, deltas, _ in iter_occurrences(batches):
            unique_terms, term_idx = np.unique(terms, return_inverse=True)
            gains = np.bincount(
                term_idx,
                _log_likelihood_gains(
                    log_odds[example_idx], deltas, is_toxic[example_idx]
                ),
            )
            yield pa.record_batch(
                {"term": unique_terms.view(np.int64), "gain": gains.astype(float)}
            )

    gains_by_term = examples.mapInArrow(
        compute_term_gains, "term BIGINT, gain DOUBLE"
    ).groupBy("term")
    eligible_terms = gains_by_term.agg(F.round(F.sum("gain"), 6).alias("gain")).filter(
        col("gain") >= MIN_GAIN
    )
    top_terms = (
        eligible_terms.orderBy(desc("gain"), "term").limit(MAX_CANDIDATES).toArrow()
    )
    candidates = HashIndex(top_terms["term"].to_numpy().view(np.uint64))

    def iter_candidate_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (
            words,
            stem_length,
            terms,
            example_idx,
            deltas,
            positions,
        ) in iter_occurrences(batches):
            for i in candidates.find(terms)[0]:
                word = words.data[words.starts[positions[i]] : words.ends[positions[i]]]
                entry = (
                    word[:stem_length] + STEM_WILDCARD.encode() if stem_length else word
                ).decode(errors="replace")
                if "\ufffd" not in entry:
                    yield entry, example_idx[i], deltas[i]

    schema = pa.schema(
        {"entry": pa.string(), "example": pa.int64(), "added": pa.float64()}
    )
    occurrences = examples.mapInArrow(
        lambda batches: to_record_batches(iter_candidate_rows(batches), schema),
        to_spark_schema(schema),
    )
    sorted_occurrences = occurrences.toArrow().sort_by(
        [("entry", "ascending"), ("example", "ascending")]
    )
    return _select_terms_greedily(sorted_occurrences, log_odds, is_toxic)


def _select_terms_greedily(
    occurrences: pa.Table, log_odds: np.ndarray, is_toxic: np.ndarray
) -> tuple[str, ...]:
    entries, entry_idx = np.unique(occurrences["entry"].to_numpy(), return_inverse=True)
    example_idx = occurrences["example"].to_numpy()
    deltas = occurrences["added"].to_numpy()
    selected = []
    log_odds = log_odds.copy()
    is_eligible = np.ones(len(entries), bool)
    while is_eligible.any():
        gains = (
            np.bincount(
                entry_idx,
                _log_likelihood_gains(
                    log_odds[example_idx], deltas, is_toxic[example_idx]
                ),
            )
            * is_eligible
        )
        if gains.max() < MIN_GAIN:
            break
        # Break ties in favour of the most specific entry: a whole word, otherwise the longest stem.
        best = max(
            np.flatnonzero(gains == gains.max()),
            key=lambda i: (entries[i][-1] != STEM_WILDCARD, len(entries[i])),
        )
        selected.append(entries[best])
        log_odds[example_idx[entry_idx == best]] += deltas[entry_idx == best]
        is_eligible &= [
            not (_subsumes(entry, selected[-1]) or _subsumes(selected[-1], entry))
            for entry in entries
        ]
    return tuple(selected)


def _subsumes(entry: str, other: str) -> bool:
    return (
        entry == other or entry.endswith(STEM_WILDCARD) and other.startswith(entry[:-1])
    )


def _fit_weights(features: _TrainingFeatures, model: ToxicityModel) -> ToxicityModel:
    """Fit MAP estimates of the bias and factor weights by sign gradient ascent with a decaying step size.

    Factors that occur in no example keep their defaults.
    """
    factor_names = sorted(model.weights)
    factor_indicators = np.reshape(
        [
            float(name in kind.split())
            for kind in features.kinds
            for name in factor_names
        ],
        (-1, len(factor_names)),
    )
    prior = np.array(
        [*np.log([model.weights[name] for name in factor_names]), model.bias]
    )
    params = prior.copy()
    for step in range(_STEPS):
        kind_weights = np.exp(factor_indicators @ params[:-1])
        residuals = features.is_toxic - sigmoid(
            params[-1] + features.counts @ kind_weights
        )
        gradient = np.append(
            (residuals @ features.counts * kind_weights) @ factor_indicators,
            residuals.sum(),
        )
        params += (
            np.sign(gradient - _PRIOR_STRENGTH * (params - prior))
            * _STEP_SIZE
            * (1 - step / _STEPS)
        )
    return replace(
        model,
        weights=dict(zip(factor_names, np.exp(params[:-1]).tolist())),
        bias=float(params[-1]),
    )
