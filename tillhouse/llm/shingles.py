"""Word shingles and their MinHash signatures."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from tillhouse.llm.batches import (
    GOLDEN_RATIO,
    sizes_to_bounds,
    flatten_bytes,
    hash_spans,
    is_space,
    mix64,
    run_bounds,
    word_spans,
)
from tillhouse.llm.components import local_components

_SHINGLES_PER_PASS = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts match if the Jaccard similarity of their shingle sets is at least ``threshold``. The LSH bands and the
    signature filter are sized so that each has a false negative rate of at most ``miss_rate`` at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 128
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @cached_property
    def band_rows(self) -> int:
        """The largest number of rows per LSH band that satisfies ``miss_rate``, or 1 if none does."""

        def meets_miss_rate(rows: int) -> bool:
            return (1 - self.threshold**rows) ** (self.hashes // rows) <= self.miss_rate

        return max(filter(meets_miss_rate, range(1, self.hashes + 1)), default=1)

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of MinHash values that must match between two signatures."""
        num_hashes = self.hashes
        match_prob = self.threshold
        binomial_pmf = (
            math.comb(num_hashes, n)
            * match_prob**n
            * (1 - match_prob) ** (num_hashes - n)
            for n in range(num_hashes)
        )
        return sum(
            cumulative_prob <= self.miss_rate
            for cumulative_prob in accumulate(binomial_pmf)
        )

    @cached_property
    def _coefficients(self) -> np.ndarray:
        return np.random.default_rng(self.seed).integers(
            2**64, size=(2, self.hashes, 1), dtype=np.uint64
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. ASCII letters are lowercased first.

        A text with fewer than ``shingle_words`` words produces a single shingle, and one with no words produces none.
        """
        data, bounds = flatten_bytes(texts)
        data = np.frombuffer(data.tobytes().lower(), np.uint8)
        starts, lengths, word_bounds = word_spans(~is_space(data), bounds)
        # Zero-pad each text so that shingles never cross text boundaries and short texts still fill one shingle.
        padding = self.shingle_words - 1
        word_hashes = np.insert(
            hash_spans(data, starts, lengths), np.repeat(word_bounds[1:], padding), 0
        )
        shingles = np.zeros(len(word_hashes) - padding, np.uint64)
        for offset in range(self.shingle_words):
            shingles = (
                shingles * GOLDEN_RATIO + word_hashes[offset : offset + len(shingles)]
            )
        shingles = mix64(shingles)

        sets = []
        for text_index, (start, end) in enumerate(pairwise(word_bounds.tolist())):
            num_shingles = max(end - start - padding, min(end - start, 1))
            sorted_shingles = np.sort(
                shingles[start + text_index * padding :][:num_shingles]
            )
            sets.append(sorted_shingles[run_bounds(sorted_shingles)[:-1]])
        return sets

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature using multiply-add-shift hashing, a 32-bit to 32-bit universal family."""
        multipliers, addends = self._coefficients
        min_hashes = np.full(self.hashes, np.iinfo(np.uint64).max)
        for start in range(0, len(shingles), _SHINGLES_PER_PASS):
            hash_values = multipliers * (
                shingles[start : start + _SHINGLES_PER_PASS] >> 32
            )
            hash_values += addends
            np.minimum(min_hashes, hash_values.min(axis=1), out=min_hashes)
        return (min_hashes >> 32).astype("<u4")

    def roots_by_signature(self, signatures: np.ndarray) -> np.ndarray:
        """Find a group's connected components, linking signatures with at least ``least_agreement`` matching values."""

        def signatures_match(index: int, candidates: np.ndarray) -> np.ndarray:
            return (signatures[candidates] == signatures[index]).sum(
                axis=1
            ) >= self.least_agreement

        return local_components(len(signatures), signatures_match)

    def roots_by_shingles(self, sets: list[np.ndarray]) -> np.ndarray:
        """Find the connected components of a group of non-empty shingle sets, using exact Jaccard similarity."""
        threshold = Fraction(str(self.threshold)).limit_denominator()
        sizes = np.array([len(shingles) for shingles in sets])
        vocabulary, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
        bounds = sizes_to_bounds(sizes)
        encoded_sets = pa.LargeListArray.from_arrays(bounds, shingle_ids)

        def are_similar(index: int, candidates: np.ndarray) -> np.ndarray:
            membership_mask = np.zeros(len(vocabulary), np.int32)
            membership_mask[shingle_ids[bounds[index] : bounds[index + 1]]] = 1
            candidate_sets = encoded_sets.take(candidates)
            intersection_sizes = np.add.reduceat(
                membership_mask.take(candidate_sets.values.to_numpy()),
                candidate_sets.offsets.to_numpy()[:-1],
            )
            return (
                intersection_sizes * threshold.denominator
                >= (sizes[index] + sizes[candidates] - intersection_sizes)
                * threshold.numerator
            )

        return local_components(len(sets), are_similar)
