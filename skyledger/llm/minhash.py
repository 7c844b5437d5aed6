"""MinHash signatures and a sequential Bayesian test for pruning candidate pairs.

The test follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012). Signatures keep one byte of each minimum, following Li and König,
"b-Bit Minwise Hashing" (2010).
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from skyledger.llm.ragged import Ragged, sizes_to_offsets
from skyledger.llm.words import mix64, hash_whitespace_tokens, shingles

_COLLISION_PROBABILITY = 1 / 256
_GOLDEN_RATIO = 0x9E3779B1


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `threshold`. `miss_probability` bounds the false negative rate for a pair
    exactly at the threshold and is split evenly between banding and pruning. The rate is much lower
    for more similar pairs. The number of bands is derived from this bound and `band_rows`.
    Signatures are compared `batch_size` hashes at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    band_rows: int = 6
    batch_size: int = 32

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "threshold and miss_probability must lie strictly between 0 and 1"
            )

    @cached_property
    def bands(self) -> int:
        band_match_prob = self._match_rate**self.band_rows
        return math.ceil(
            math.log(self.miss_probability / 2) / math.log1p(-band_match_prob)
        )

    @property
    def length(self) -> int:
        return self.bands * self.band_rows

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return the sorted, distinct shingles of each text.

        Short texts are padded to one shingle. Texts with no words produce an empty set.
        """
        tokens = hash_whitespace_tokens(texts)
        pad_sizes = np.maximum(self.shingle_words - tokens.sizes, 0) * (
            tokens.sizes > 0
        )
        padded = np.insert(tokens.values, np.repeat(tokens.bounds[1:], pad_sizes), 0)
        tokens = Ragged(padded, sizes_to_offsets(tokens.sizes + pad_sizes))
        return shingles(tokens, self.shingle_words).distinct()

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Compute a signature of `length` bytes for each set. Empty sets get all zeros."""
        non_empty = np.flatnonzero(sets.sizes)
        starts = sets.bounds[non_empty]
        hashes = sets.values.astype(np.uint32) | 1
        multipliers = (
            mix64(np.arange(1, self.length + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        min_hashes = np.array(
            [np.minimum.reduceat(hashes * m, starts) for m in multipliers]
        )
        signatures = np.zeros((len(sets), self.length), np.uint8)
        signatures[non_empty] = (min_hashes * _GOLDEN_RATIO >> 24).T
        return signatures

    def posterior(self, n_compared: int) -> np.ndarray:
        """Return P(similarity >= threshold) for each match count from 0 to `n_compared`.

        Under a uniform prior, the hash match rate follows Beta(matches + 1, mismatches + 1), whose
        upper tail equals a binomial CDF.
        """
        trials, rate = n_compared + 1, self._match_rate
        matches = np.arange(trials)
        log_binom = np.array([math.log(math.comb(trials, k)) for k in range(trials)])
        log_probs = matches * math.log(rate) + (trials - matches) * math.log1p(-rate)
        return np.cumsum(np.exp(log_binom + log_probs))

    @cached_property
    def required_matches(self) -> dict[int, int]:
        """Minimum matches a pair needs to avoid pruning, keyed by the number of hashes compared."""
        batch_ends = [
            *range(self.batch_size, self.length, self.batch_size),
            self.length,
        ]
        # The last factor makes the bound hold for every individual pair, not just on average.
        epsilon = self.miss_probability / 2 / len(batch_ends) * (1 - self._match_rate)
        return {
            end: int(np.searchsorted(self.posterior(end), epsilon))
            for end in batch_ends
        }

    def prune(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the row index pairs whose signatures meet `required_matches` after every batch."""
        matches, start = np.zeros(len(pairs), np.int64), 0
        for end, min_matches in self.required_matches.items():
            batch = signatures[:, start:end]
            matches = matches + (batch[pairs[:, 0]] == batch[pairs[:, 1]]).sum(axis=1)
            is_candidate = matches >= min_matches
            pairs = pairs[is_candidate]
            matches = matches[is_candidate]
            start = end
            if not len(pairs):
                break
        return pairs

    def first_shared_band(
        self, signatures: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        bands = signatures.view(f"V{self.band_rows}")
        return (bands[pairs[:, 0]] == bands[pairs[:, 1]]).argmax(axis=1)

    def reaches_threshold(
        self, intersection: np.ndarray, union: np.ndarray
    ) -> np.ndarray:
        """Check `intersection / union >= threshold` in integers, so the boundary is exact."""
        return intersection * self._ratio.denominator >= union * self._ratio.numerator

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Run the exact Jaccard threshold test on two non-empty rows of `shingle_sets`."""
        intersection = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return self.reaches_threshold(
            intersection, len(left) + len(right) - intersection
        )

    @property
    def _match_rate(self) -> float:
        """Probability that a signature byte matches for two sets exactly at the threshold."""
        return self.threshold + (1 - self.threshold) * _COLLISION_PROBABILITY

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()
