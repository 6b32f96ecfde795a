"""Shingle sets and their min-max signatures (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013)."""

import math
from collections.abc import Sequence

import numpy as np

from rollcurve.llm.text import (
    TokenizedTexts,
    mix64,
    sizes_to_offsets,
    rolling_hashes,
    find_run_starts,
)


def compute_shingle_sets(texts: Sequence[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` lowercased words, as sorted 64-bit hashes.

    A shorter text produces a single shingle of all its words, and a text with no words produces none.
    """
    words = TokenizedTexts(texts, lower_case=True)
    hashes = words.hashes()
    shingles = mix64(rolling_hashes(hashes, shingle_size))
    shingle_sets = []
    for start, stop in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if stop - start < shingle_size:
            shingle_sets.append(
                mix64(rolling_hashes(hashes[start:stop], shingle_size)[:1])
            )
        else:
            sorted_shingles = np.sort(shingles[start : stop - shingle_size + 1])
            shingle_sets.append(sorted_shingles[find_run_starts(sorted_shingles)])
    return shingle_sets


def compute_signatures(
    shingle_sets: Sequence[np.ndarray], num_permutations: int
) -> np.ndarray:
    """Return each set's minimum under every permutation, followed by its maxima. Sets must be non-empty.

    The minima of two sets collide with probability equal to their Jaccard similarity, as do the maxima, so
    each permutation gives two unbiased samples. These are drawn without replacement, which reduces variance.
    """
    values = np.concatenate(shingle_sets).astype(np.uint32)
    starts = sizes_to_offsets([len(shingles) for shingles in shingle_sets])[:-1]
    # An affine map with an odd multiplier is a permutation of the 32-bit integers.
    multipliers, increments = (
        mix64(np.arange(1, 2 * num_permutations + 1, dtype=np.uint64))
        .astype(np.uint32)
        .reshape(-1, 2)
        .T
    )
    signatures = np.empty((2, num_permutations, len(shingle_sets)), np.uint32)
    permuted = np.empty_like(values)
    for i, (multiplier, increment) in enumerate(zip(multipliers | 1, increments)):
        np.multiply(values, multiplier, out=permuted)
        permuted += increment
        np.minimum.reduceat(permuted, starts, out=signatures[0, i])
        np.maximum.reduceat(permuted, starts, out=signatures[1, i])
    return signatures.reshape(-1, len(shingle_sets)).T


def required_band_count(
    threshold: float, rows_per_band: int, false_negative_rate: float
) -> int:
    """Return the smallest even LSH band count that meets ``false_negative_rate`` for pairs at ``threshold``."""
    collision_prob = threshold**rows_per_band
    return (
        2
        if collision_prob == 1
        else 2
        * math.ceil(math.log(false_negative_rate) / math.log1p(-collision_prob) / 2)
    )


def compute_band_keys(
    shingle_sets: Sequence[np.ndarray], num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Return one LSH bucket key per set and band. Each group of permutations yields a min band and a max band."""
    if not shingle_sets:
        return np.empty((0, num_bands), np.int64)
    bands = compute_signatures(shingle_sets, num_bands // 2 * rows_per_band).reshape(
        len(shingle_sets), num_bands, rows_per_band
    )
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for row in range(rows_per_band):
        keys = mix64(keys + bands[:, :, row])
    return np.ascontiguousarray(keys).view(np.int64)
