"""A linear-chain conditional random field (Lafferty et al., 2001), vectorized over batches of sequences."""

from dataclasses import dataclass

import numpy as np

from rollcurve.llm.text import sizes_to_offsets, concat_ranges


class _PackedSequences:
    """Sequences packed in time-major order, longest first, so that each time step is a contiguous slice.

    ``order`` holds the token indices in packed order. ``links`` holds a (previous, current) pair of
    aligned slices for each time step after the first.
    """

    def __init__(self, lengths: np.ndarray):
        batch_sizes = np.bincount(lengths)[:0:-1].cumsum()[::-1]
        starts = sizes_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
        self.order = starts[
            concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
        ] + np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        offsets = sizes_to_offsets(batch_sizes).tolist()
        self.links = [
            (slice(prev_start, prev_start + stop - start), slice(start, stop))
            for prev_start, start, stop in zip(offsets, offsets[1:], offsets[2:])
        ]


@dataclass(frozen=True)
class LinearChainCrf:
    """A CRF that scores a path by summing ``emissions[feature, label]`` and ``transitions[prev_label, label]``.

    Methods take ``features`` with one row per feature template and one column per token, and the
    ``lengths`` of the concatenated sequences.
    """

    emissions: np.ndarray
    transitions: np.ndarray

    def token_scores(self, features: np.ndarray) -> np.ndarray:
        scores = self.emissions.take(features[0], axis=0)
        for template in features[1:]:
            scores += self.emissions.take(template, axis=0)
        return scores

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each token's label on the Viterbi path of its sequence. Ties resolve to the lower label."""
        packed = _PackedSequences(lengths)
        best_scores = np.ascontiguousarray(
            self.token_scores(features).take(packed.order, axis=0).T
        )
        for prev, curr in packed.links:
            best_scores[:, curr] += (
                best_scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
        # The argmax is final only for the last token of a sequence; backtracking overwrites the rest.
        path = best_scores.argmax(axis=0)
        for prev, curr in reversed(packed.links):
            path[prev] = (
                best_scores[:, prev] + self.transitions[:, path[curr]]
            ).argmax(axis=0)
        labels = np.empty_like(path)
        labels[packed.order] = path
        return labels

    def expected_counts(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token label marginals and expected transition counts with the forward-backward algorithm."""
        packed = _PackedSequences(lengths)
        scores = self.token_scores(features)[packed.order]
        exp_emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        alpha = _normalize_rows(exp_emissions)
        beta = np.ones_like(exp_emissions)
        transition_counts = np.zeros_like(exp_transitions)
        for prev, curr in packed.links:
            alpha[curr] = _normalize_rows(
                alpha[prev] @ exp_transitions * exp_emissions[curr]
            )
        for prev, curr in reversed(packed.links):
            weighted_beta = exp_emissions[curr] * beta[curr]
            prev_beta = weighted_beta @ exp_transitions.T
            transition_counts += (
                (alpha[prev] / (alpha[prev] * prev_beta).sum(axis=1, keepdims=True)).T
                @ weighted_beta
                * exp_transitions
            )
            beta[prev] = _normalize_rows(prev_beta)
        marginals = np.empty_like(alpha)
        marginals[packed.order] = _normalize_rows(alpha * beta)
        return marginals, transition_counts


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)


def train_crf(
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    shape: tuple[int, int],
    l2_penalty: float = 0.2,
    epochs: int = 120,
) -> LinearChainCrf:
    """Fit a CRF by maximizing the L2-regularized log-likelihood with Adam. ``shape`` is (n_features, n_labels)."""
    n_features, n_labels = shape
    one_hot = np.eye(n_labels)[labels]
    non_initial_idx = concat_ranges(
        sizes_to_offsets(lengths)[:-1] + 1, np.maximum(lengths - 1, 0)
    )
    observed_transitions = one_hot[non_initial_idx - 1].T @ one_hot[non_initial_idx]
    weights, momentum, variance = np.zeros((3, n_features + n_labels, n_labels))
    for epoch in range(1, epochs + 1):
        marginals, expected_transitions = LinearChainCrf(
            weights[:n_features], weights[n_features:]
        ).expected_counts(features, lengths)
        errors = (one_hot - marginals).T
        emission_grads = [
            np.bincount(features.ravel(), np.tile(error, len(features)), n_features)
            for error in errors
        ]
        grads = (
            np.vstack(
                [
                    np.transpose(emission_grads),
                    observed_transitions - expected_transitions,
                ]
            )
            - l2_penalty * weights
        )
        momentum += 0.1 * (grads - momentum)
        variance += 0.1 * (grads**2 - variance)
        bias_correction = 1 - 0.9**epoch
        weights += (
            0.3
            * (1 - epoch / (epochs + 1))
            * momentum
            / bias_correction
            / (np.sqrt(variance / bias_correction) + 1e-8)
        )
    return LinearChainCrf(
        weights[:n_features].astype(np.float32), weights[n_features:].astype(np.float32)
    )
