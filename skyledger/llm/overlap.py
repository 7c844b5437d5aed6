"""Exact search for text windows with enough shingle overlap to match an indexed item.

The weighted Jaccard similarity of a window and an item is at most their shared weight divided by
the item's weight, so only positions where a text contains an item's shingles need to be checked.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from skyledger.llm.ragged import Ragged, sizes_to_offsets, concat_ranges

# Items are searched in batches of roughly this many shingle hits to bound memory usage.
_MAX_HITS_PER_BATCH = 1 << 18
# Added to every upper bound so that rounding errors in the prefix sums cannot exclude a window.
_ROUNDING_TOLERANCE = 1e-6


class OverlapIndex:
    """Index for finding every window whose similarity to one of `items` can reach `threshold`.

    `weights` has one entry per item shingle. A window has the same length as its item and may
    extend past either end of the text by the item's entry in `overhangs`. A shorter text is treated
    as a single window.
    """

    def __init__(
        self,
        items: Ragged,
        weights: np.ndarray,
        overhangs: np.ndarray,
        threshold: float,
    ):
        self._lengths = items.sizes
        self._totals = items.totals(weights)
        self._overhangs = overhangs
        self._threshold = threshold
        shingle_ids, unique_shingles = pd.factorize(items.values)
        self._shingles = pd.Index(unique_shingles)
        self._items = items.holding(shingle_ids).distinct()
        self._weights = np.empty(len(unique_shingles))
        self._weights[shingle_ids] = weights

    def search(self, texts: Ragged) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each item batch's windows as (rows, items, starts, similarity upper bounds)."""
        shingle_ids = self._shingles.get_indexer(texts.values)
        positions = np.flatnonzero(shingle_ids >= 0)
        counts = np.bincount(shingle_ids[positions], minlength=len(self._shingles))
        postings = Ragged(
            positions[np.argsort(shingle_ids[positions])], sizes_to_offsets(counts)
        )
        hit_counts = self._items.totals(counts[self._items.values])
        hit_items = np.flatnonzero(hit_counts)
        splits = (
            np.flatnonzero(
                np.diff(hit_counts[hit_items].cumsum() // _MAX_HITS_PER_BATCH)
            )
            + 1
        )
        # Give each item a disjoint key range, within which its hits sort by text position.
        stride = len(shingle_ids) + self._lengths.max(initial=1)
        for batch in np.split(hit_items, splits):
            item_shingles = self._items.take(batch)
            hits = postings.take(item_shingles.values)
            keys = np.sort(
                np.repeat(batch[item_shingles.owners] * stride, hits.sizes)
                + hits.values
            )
            yield self._windows(texts, shingle_ids, keys, stride)

    def _windows(
        self, texts: Ragged, shingle_ids: np.ndarray, keys: np.ndarray, stride: int
    ) -> tuple[np.ndarray, ...]:
        items, positions = np.divmod(keys, stride)
        prefix_sums = np.append(0, self._weights[shingle_ids[positions]].cumsum())
        max_overlap = (
            prefix_sums[keys.searchsorted(keys + self._lengths[items])]
            - prefix_sums[:-1]
        )
        first_hits = np.flatnonzero(
            max_overlap / self._totals[items] + _ROUNDING_TOLERANCE >= self._threshold
        )

        # Enumerate windows by the first hit they contain, so each is emitted only once.
        items, rows = (
            items[first_hits],
            texts.bounds.searchsorted(positions[first_hits], "right") - 1,
        )
        offsets = positions[first_hits] - texts.bounds[rows]
        base_keys, lengths = keys[first_hits] - offsets, self._lengths[items]
        prev_offsets = np.append(-1, keys)[first_hits] - base_keys
        overhangs = self._overhangs[items]
        min_starts = np.maximum(
            np.where(prev_offsets < 0, -overhangs, prev_offsets + 1),
            offsets - lengths + 1,
        )
        max_starts = np.minimum(
            np.maximum(texts.sizes[rows] - lengths + overhangs, 0), offsets
        )
        window_counts = np.maximum(max_starts - min_starts + 1, 0)
        starts = concat_ranges(min_starts, window_counts)
        rows, items, base_keys = (
            np.repeat(arr, window_counts) for arr in (rows, items, base_keys)
        )

        start_keys = base_keys + np.maximum(starts, 0)
        end_keys = base_keys + np.minimum(
            starts + self._lengths[items], texts.sizes[rows]
        )
        start_idx = keys.searchsorted(start_keys)
        end_idx = keys.searchsorted(end_keys)
        hit_weights = prefix_sums[end_idx] - prefix_sums[start_idx]
        item_weights = self._totals[items]
        n_unmatched = (end_keys - start_keys) - (end_idx - start_idx)
        upper_bounds = (
            np.minimum(hit_weights, item_weights)
            / (np.maximum(hit_weights, item_weights) + n_unmatched)
            + _ROUNDING_TOLERANCE
        )
        return tuple(
            arr[upper_bounds >= self._threshold]
            for arr in (rows, items, starts, upper_bounds)
        )
