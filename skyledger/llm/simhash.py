"""SimHash fingerprints of sliding windows, with exact search by Hamming distance.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Norouzi,
Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

import numpy as np

from skyledger.llm.ragged import Ragged, sizes_to_offsets
from skyledger.llm.words import mix64

_BLOCKS = 4
_BLOCK_VALUES = 1 << 16


class WindowHasher:
    """Computes SimHash fingerprints for windows of up to `max_window_size` shingles.

    A fingerprint bit is set if it is set in the majority of the window's hashes. Per-bit prefix
    sums reduce each window to a single subtraction.
    """

    def __init__(self, shingles: np.ndarray, max_window_size: int):
        self._counter = np.min_scalar_type(max_window_size)
        bits = np.unpackbits(mix64(shingles).view(np.uint8)).reshape(-1, 64)
        # Sum several counters per uint64. Overflow into an adjacent counter cancels on subtraction.
        packed = bits.astype(self._counter, copy=False).view(np.uint64)
        self._running = np.zeros((len(packed) + 1, packed.shape[1]), np.uint64)
        np.cumsum(packed, axis=0, out=self._running[1:])

    def sliding(self, window_size: int) -> np.ndarray:
        """Return the fingerprint of every sliding window of `window_size` shingles."""
        return self._majority(
            self._running[window_size:] - self._running[:-window_size], window_size // 2
        )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        thresholds = (ends - starts)[:, None] // 2
        return self._majority(self._running[ends] - self._running[starts], thresholds)

    def _majority(self, counts: np.ndarray, threshold: np.ndarray | int) -> np.ndarray:
        return np.packbits(counts.view(self._counter) > threshold).view(np.uint64)


class HammingIndex:
    """Index for finding every fingerprint within Hamming distance `radius` of a query.

    Matching fingerprints differ by at most a quarter of the radius in at least one of their four
    16-bit blocks. Each fingerprint is indexed under all values within that distance of each of its
    blocks, so a query needs only four table lookups.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        keys = (_block_keys(fingerprints)[:, None] ^ flip_masks).ravel()
        sizes = np.bincount(keys, minlength=_BLOCKS * _BLOCK_VALUES)
        postings = np.argsort(keys, kind="stable") // (_BLOCKS * len(flip_masks))
        self._is_listed = sizes > 0
        self._lists = Ragged(postings.astype(np.int32), sizes_to_offsets(sizes))

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all matches. May contain duplicate pairs."""
        keys = _block_keys(queries)
        hits = np.flatnonzero(self._is_listed.take(keys))
        candidates = self._lists.take(keys[hits])
        query_idx = np.repeat(hits // _BLOCKS, candidates.sizes)
        diff_bits = queries[query_idx] ^ self._fingerprints.take(candidates.values)
        matches = np.flatnonzero(np.bitwise_count(diff_bits) <= self._radius)
        return query_idx[matches], candidates.values[matches]


def _block_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Split each fingerprint into four blocks and offset each block into its own key range."""
    keys = fingerprints.view(np.uint16).astype(np.int64)
    for block in range(1, _BLOCKS):
        keys[block::_BLOCKS] += block * _BLOCK_VALUES
    return keys
