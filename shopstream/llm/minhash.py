"""Task-side steps of the Jaccard similarity join: MinHash signatures, candidate pruning and exact verification."""

from __future__ import annotations

import functools
import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shopstream.llm.arrays import RaggedArray, lengths_to_offsets
from shopstream.llm.words import Words, mix_bits, window_hashes

SIGNATURE_TYPE = np.dtype("<u2")

_VALUES_PER_ROUND = 32


@dataclass(frozen=True)
class Similarity:
    """MinHash LSH settings. Two texts match if the Jaccard similarity of their shingle sets reaches `threshold`.

    A shingle is `shingle_words` consecutive words. `tolerance` bounds both the probability that a pair at the
    threshold shares no band of `band_values` MinHash values, and the posterior probability at which a pair is pruned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-6
    band_values: int = 5

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.tolerance < 1
            and min(self.shingle_words, self.band_values) > 0
        ):
            raise ValueError(
                "threshold and tolerance must lie between 0 and 1, and sizes must be positive"
            )

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.tolerance) / math.log1p(-self.threshold**self.band_values)
        )

    @property
    def values(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_values


def shingles(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return each text's shingle hashes, including duplicates.

    A text with fewer than `shingle_size` words yields one shingle, or none if it has no words.
    """
    word_hashes = Words.of(texts).hashes
    pad_lengths = np.where(
        word_hashes.lengths > 0, np.maximum(shingle_size - word_hashes.lengths, 0), 0
    )
    pad_idx = np.repeat(word_hashes.offsets[1:], pad_lengths)
    padded = RaggedArray(
        np.insert(word_hashes.values, pad_idx, 0),
        lengths_to_offsets(word_hashes.lengths + pad_lengths),
    )
    hashes = window_hashes(padded.values, shingle_size)
    rows = padded.rows()
    within_text = rows[: len(hashes)] == rows[shingle_size - 1 :]
    return RaggedArray(
        mix_bits(hashes[within_text]),
        lengths_to_offsets(np.maximum(padded.lengths - shingle_size + 1, 0)),
    )


def signatures(shingle_sets: RaggedArray, n_hashes: int) -> np.ndarray:
    """Compute a row of `n_hashes` MinHash values per set, all zeros for an empty set.

    Truncating the values to 16 bits can add false matches but never loses a true one.
    """
    non_empty = np.flatnonzero(shingle_sets.lengths)
    starts = shingle_sets.offsets[non_empty]
    values = shingle_sets.values.astype(np.uint32)
    minhashes = np.zeros((n_hashes, len(shingle_sets)), SIGNATURE_TYPE)
    permuted = np.empty_like(values)
    for row, multiplier in zip(
        minhashes, mix_bits(np.arange(n_hashes)).astype(np.uint32) | 1
    ):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    return minhashes.T.copy()


@functools.cache
def fewest_matches(compared: int, similarity: Similarity) -> int:
    """Return how many of `compared` values must match for a pair to reach the threshold with probability `tolerance`.

    With a uniform prior, `m` matches give the similarity a Beta(m + 1, compared - m + 1) posterior. Its mass
    above the threshold equals the binomial CDF at `m` for `compared + 1` trials with the threshold as success rate.
    """
    trials, rate = compared + 1, similarity.threshold
    binomial_pmf = (
        math.exp(
            math.log(math.comb(trials, m))
            + m * math.log(rate)
            + (trials - m) * math.log1p(-rate)
        )
        for m in range(compared)
    )
    return sum(
        posterior < similarity.tolerance
        for posterior in itertools.accumulate(binomial_pmf)
    )


def prune_candidates(
    minhashes: np.ndarray, candidates: np.ndarray, similarity: Similarity
) -> np.ndarray:
    """Compare signatures incrementally, dropping pairs with too few matches from the square `candidates` matrix."""
    left, right = np.nonzero(candidates)
    matches = np.zeros(len(left), np.int64)
    for start in range(0, similarity.values, _VALUES_PER_ROUND):
        block = np.ascontiguousarray(minhashes[:, start : start + _VALUES_PER_ROUND])
        matches += (block.take(left, 0) == block.take(right, 0)).sum(
            axis=1, dtype=np.uint8
        )
        is_viable = matches >= fewest_matches(start + block.shape[1], similarity)
        left = left[is_viable]
        right = right[is_viable]
        matches = matches[is_viable]
    remaining_pairs = np.zeros_like(candidates)
    remaining_pairs[left, right] = True
    return remaining_pairs


def _distinct_shingles(shingle_sets: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate the shingles within each set and return parallel arrays of set indices and shingle codes."""
    vocab, codes = np.unique(shingle_sets.values, return_inverse=True)
    pair_keys = np.sort(shingle_sets.rows() * len(vocab) + codes)
    return np.divmod(pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(vocab))


def guaranteed_similar(
    shingle_sets: RaggedArray, pivot: int, threshold: float
) -> np.ndarray:
    """Return a mask of the sets close enough to the set at index `pivot` that any two of them reach `threshold`.

    By the triangle inequality, the symmetric difference of two sets is no larger than the sum of their
    symmetric differences with the pivot.
    """
    rows, codes = _distinct_shingles(shingle_sets)
    sizes = np.bincount(rows)
    distances = (
        sizes
        + sizes[pivot]
        - 2 * np.bincount(rows, np.isin(codes, codes[rows == pivot]))
    )
    return (sizes - distances) / (sizes + distances) >= threshold


def verify_candidates(
    shingle_sets: RaggedArray, candidates: np.ndarray, threshold: float
) -> np.ndarray:
    """Drop pairs whose exact Jaccard similarity is below `threshold` from the square `candidates` matrix.

    Each set is delta-encoded against the shingles found in a majority of the sets. This preserves all pairwise
    differences and leaves little to compare in a large cluster of near-duplicates.
    """
    rows, codes = _distinct_shingles(shingle_sets)
    sizes = np.bincount(rows)

    is_majority = np.bincount(codes) * 2 > len(shingle_sets)
    is_missing = np.ones((len(shingle_sets), is_majority.sum()), bool)
    in_majority = is_majority[codes]
    is_missing[rows[in_majority], (np.cumsum(is_majority) - 1)[codes[in_majority]]] = (
        False
    )
    missing_rows, missing_cols = np.nonzero(is_missing)
    deltas = RaggedArray.from_rows(
        np.append(codes[~in_majority], np.flatnonzero(is_majority)[missing_cols]),
        np.append(rows[~in_majority], missing_rows),
        len(shingle_sets),
    )

    verified = np.zeros_like(candidates)
    in_row_delta = np.zeros(len(is_majority), bool)
    for row in np.flatnonzero(candidates.any(axis=1)):
        other_rows = np.flatnonzero(candidates[row])
        row_delta = deltas[row]
        other_deltas = deltas.take(other_rows)
        in_row_delta[row_delta] = True
        distances = (
            len(row_delta)
            + other_deltas.lengths
            - 2 * other_deltas.sums(in_row_delta[other_deltas.values])
        )
        in_row_delta[row_delta] = False
        size_sums = sizes[row] + sizes[other_rows]
        verified[row, other_rows] = (size_sums - distances) / (
            size_sums + distances
        ) >= threshold
    return verified
