"""Exact Jaccard similarity matching for groups of mostly similar sets, stored as sorted arrays of hashes.

Two sets match if their symmetric difference is small enough relative to their sizes. That difference is
unchanged when both are replaced by their deltas (symmetric differences) from any reference set, so
near-duplicates can be compared using only their deltas.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from rollcurve.llm.text import concat_ranges


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def edits(shingles: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the symmetric difference of two sets."""
    return np.setxor1d(shingles, reference, assume_unique=True)


class SetSimilarityIndex:
    """An inverted index over sets of the given ``sizes``, or over their ``edits`` from a common reference set.

    Only each set's delta from the majority set is indexed, so elements that nearly all sets share are cheap.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], sizes: Sequence[int], threshold: Fraction
    ):
        values, counts = np.unique(np.concatenate(sets), return_counts=True)
        self._majority = values[2 * counts > len(sets)]
        deltas = [edits(shingles, self._majority) for shingles in sets]
        delta_sizes = np.array(list(map(len, deltas)))
        delta_values = np.concatenate(deltas)
        order = np.argsort(delta_values)
        self._listed = delta_values[order]
        self._owners = np.repeat(np.arange(len(sets)), delta_sizes)[order]
        # Sets A and B match if len(A ^ B) * _per_edit <= (len(A) + len(B)) * _per_shingle.
        self._per_edit = threshold.denominator + threshold.numerator
        self._per_shingle = threshold.denominator - threshold.numerator
        self._excess = (
            delta_sizes * self._per_edit - np.asarray(sizes) * self._per_shingle
        )

    def linked(self, shingles: np.ndarray, size: int) -> np.ndarray:
        """Return the indices of the sets that match ``shingles``, which must use the same representation."""
        delta = edits(shingles, self._majority)
        starts, stops = (
            np.searchsorted(self._listed, delta, side) for side in ("left", "right")
        )
        overlap_counts = np.bincount(
            self._owners[concat_ranges(starts, stops - starts)],
            minlength=len(self._excess),
        )
        query_excess = len(delta) * self._per_edit - size * self._per_shingle
        return np.flatnonzero(
            overlap_counts * (2 * self._per_edit) - self._excess >= query_excess
        )


def merge_components(labels: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Merge the components containing ``members`` in place under their smallest label, and return their old labels."""
    member_labels = np.unique(labels[members])
    if len(member_labels) > 1:
        labels[isin_sorted(labels, member_labels)] = member_labels[0]
    return member_labels


def cluster_similar_sets(sets: Sequence[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Label each set with the smallest index in its connected component.

    Sets that match the first set are already connected, so they are not compared with each other.
    """
    sizes = np.array(list(map(len, sets)))
    intersection_sizes = np.array(
        [np.count_nonzero(isin_sorted(shingles, sets[0])) for shingles in sets]
    )
    matches_first = (
        intersection_sizes * threshold.denominator
        >= (sizes + sizes[0] - intersection_sizes) * threshold.numerator
    )
    labels = np.where(matches_first, 0, np.arange(len(sets)))
    if len(sets) > 2 and not matches_first.all():
        index = SetSimilarityIndex(sets, sizes, threshold)
        for set_idx in np.flatnonzero(~matches_first):
            merge_components(labels, index.linked(sets[set_idx], sizes[set_idx]))
    return labels
