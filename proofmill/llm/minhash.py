"""Word shingling, MinHash signatures, and Bayesian pruning of candidate pairs.

See Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search" (2012).
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from proofmill.llm.batches import sizes_to_offsets, enumerate_runs
from proofmill.llm.words import PhraseHashes, Words, mix64

BAND_BYTES = 8
"""Each LSH band holds four 16-bit MinHash values, so it can be compared as a single integer."""


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band with probability 3e-6 and is pruned with about
    the same probability. Both false negative rates fall steeply above the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 128
    bands: int = 24
    hashes_per_step: int = 32
    tolerance: float = 1e-6

    def __post_init__(self):
        if (
            self.hashes < 4 * self.bands
            or self.hashes % self.hashes_per_step
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "the hashes must fill the bands and whole steps, and the threshold lie in (0, 1]"
            )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the lowercased shingles' hashes in order, and per-text offsets. A short text yields one shingle."""
        words = Words(pc.utf8_lower(texts))
        lengths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        row, position = enumerate_runs(counts)
        return PhraseHashes(words.hashes()).at(
            words.bounds[row] + position, lengths[row]
        ), sizes_to_offsets(counts)

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row per text: the low 16 bits of each multiplicative hash's minimum, or zeros if no shingles."""
        non_empty = np.diff(offsets) > 0
        values = shingles.astype(np.uint32)
        starts = offsets[:-1][non_empty]
        multipliers = (
            mix64(np.arange(1, self.hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        signatures = np.zeros((len(non_empty), self.hashes), np.uint16)
        permuted = np.empty_like(values)
        for i, multiplier in enumerate(multipliers):
            signatures[non_empty, i] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return signatures

    def chances_of_reaching(self, num_compared: int) -> list[float]:
        """Return the posterior probability that the similarity meets the threshold, for each count of matching hashes.

        Under a uniform prior the posterior is a beta distribution, whose tail is a binomial sum.
        """
        trials, p = num_compared + 1, self.threshold
        return list(
            accumulate(
                math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
                for k in range(trials)
            )
        )

    @cached_property
    def agreements_needed(self) -> list[int]:
        """Minimum number of matching hashes after each step to keep the posterior at or above the tolerance."""
        steps = range(self.hashes_per_step, self.hashes + 1, self.hashes_per_step)
        return [
            min(n, int(np.searchsorted(self.chances_of_reaching(n), self.tolerance)))
            for n in steps
        ]


class CandidatePruner:
    """Filters candidate pairs of signature matrix rows before exact comparison."""

    def __init__(self, signatures: np.ndarray, settings: SimilaritySettings):
        self._needed = settings.agreements_needed
        self._bands = (
            np.ascontiguousarray(signatures[:, : 4 * settings.bands])
            .view(np.uint64)
            .T.copy()
        )
        self._steps = [
            np.ascontiguousarray(step)
            for step in np.hsplit(signatures, len(self._needed))
        ]

    def first_met(
        self, left: np.ndarray, right: np.ndarray, band: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pairs with no collision before `band`, so each is processed once without a deduplication step."""
        for band_keys in self._bands[:band]:
            differs = band_keys[left] != band_keys[right]
            left, right = left[differs], right[differs]
        return left, right

    def plausible(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare signatures incrementally, pruning a pair as soon as it is unlikely to meet the threshold."""
        matches = np.zeros(len(left), np.int32)
        for hashes, min_matches in zip(self._steps, self._needed):
            matches += np.count_nonzero(
                hashes.take(left, axis=0) == hashes.take(right, axis=0), axis=1
            )
            mask = matches >= min_matches
            left = left[mask]
            right = right[mask]
            matches = matches[mask]
        return left, right
