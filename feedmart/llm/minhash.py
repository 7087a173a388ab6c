"""MinHash signatures of word shingles, and a Bayesian test that uses them to prune candidate pairs.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, 2012).
"""

from dataclasses import dataclass
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedmart.llm.ragged import lengths_to_offsets, concat_ranges
from feedmart.llm.words import ngram_hashes, split_words

# Signatures keep 16 bits of each minimum. A hash collision can only prevent a pair from being pruned.
VALUE = np.dtype("<u2")
VALUES_PER_STEP = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false-negative tolerance for near-duplicate detection.

    Texts are near-duplicates if the Jaccard similarity of their sets of `shingle_words`-word shingles is
    at least `threshold`. There are enough LSH bands of `band_values` MinHash values that a pair at the
    threshold shares none with a probability below `tolerance`. A candidate pair is pruned once its
    posterior probability of reaching the threshold is below `tolerance`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6
    band_values: int = 5

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.tolerance < 1):
            raise ValueError("threshold and tolerance must lie between 0 and 1")

    @property
    def bands(self) -> int:
        return ceil(log(self.tolerance) / log(1 - self.threshold**self.band_values))

    @property
    def signature_values(self) -> int:
        return self.bands * self.band_values

    def posterior(self, n_matches: int, n_compared: int) -> float:
        """Return the posterior probability that the similarity meets the threshold, given a uniform prior.

        The upper tail of the Beta posterior equals the lower tail of a binomial distribution.
        """
        n_trials, p = n_compared + 1, self.threshold
        return sum(
            comb(n_trials, k) * p**k * (1 - p) ** (n_trials - k)
            for k in range(n_matches + 1)
        )

    def pruning_steps(self) -> list[tuple[int, int]]:
        """Return the cumulative (values compared, minimum matches required) for each pruning step."""
        steps = [
            *range(VALUES_PER_STEP, self.signature_values, VALUES_PER_STEP),
            self.signature_values,
        ]
        return [
            (
                n_compared,
                next(
                    n
                    for n in range(n_compared + 1)
                    if self.posterior(n, n_compared) >= self.tolerance
                ),
            )
            for n_compared in steps
        ]


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all shingles of the lowercased texts, and each text's offsets into them.

    A text with at least one word but fewer than `shingle_words` yields a single shingle.
    """
    words = split_words(pc.utf8_lower(texts))
    padded = np.insert(
        words.hashed(), np.repeat(words.bounds[1:], shingle_words - 1), 0
    )
    starts = words.bounds[:-1] + (shingle_words - 1) * np.arange(len(texts))
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    return ngram_hashes(padded, shingle_words)[
        concat_ranges(starts, counts)
    ], lengths_to_offsets(counts)


def compute_signatures(
    hashes: np.ndarray, bounds: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Return one MinHash signature row per text. A text without shingles gets all zeros."""
    multipliers, increments = np.random.RandomState(0).randint(
        2**32, size=(2, n_permutations), dtype=np.uint32
    )
    hashes32 = (hashes >> np.uint64(32)).astype(np.uint32)
    non_empty_idx = np.flatnonzero(np.diff(bounds))
    starts = bounds[non_empty_idx]
    permuted = np.empty_like(hashes32)
    signatures = np.zeros((len(bounds) - 1, n_permutations), VALUE)
    for column, (multiplier, increment) in enumerate(zip(multipliers | 1, increments)):
        np.multiply(hashes32, multiplier, out=permuted)
        permuted += increment
        signatures[non_empty_idx, column] = np.minimum.reduceat(permuted, starts)
    return signatures


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    steps: list[tuple[int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of signature row indices that pass every step. Pruned pairs are not compared further."""
    n_matches = np.zeros(len(left), np.int64)
    start = 0
    for n_compared, min_matches in steps:
        chunk = signatures[:, start:n_compared]
        n_matches += (chunk[left] == chunk[right]).sum(axis=1)
        keep_mask = n_matches >= min_matches
        left = left[keep_mask]
        right = right[keep_mask]
        n_matches = n_matches[keep_mask]
        start = n_compared
    return left, right
