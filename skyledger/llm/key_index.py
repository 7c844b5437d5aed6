"""Vectorised lookup of 64-bit keys."""

import numpy as np

_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class KeyIndex:
    """Open-addressing hash table that maps distinct keys to their indices.

    The load factor is at most 0.25, so nearly all lookups finish on the first vectorised probe.
    """

    def __init__(self, keys: np.ndarray):
        keys = np.asarray(keys, np.int64)
        self._bits = len(keys).bit_length() + 2
        self._table = np.full(1 << self._bits, -1, np.int32)
        # Append a sentinel so that lookups in an empty index have a key to compare against.
        self._keys = np.append(keys, 0)
        pending = np.arange(len(keys))
        slots = self._slots(keys)
        while len(pending):
            is_free = self._table[slots] < 0
            self._table[slots[is_free]] = pending[is_free]
            collided = self._table[slots] != pending
            pending = pending[collided]
            slots = (slots[collided] + 1) % len(self._table)

    def __len__(self) -> int:
        return len(self._keys) - 1

    @property
    def keys(self) -> np.ndarray:
        return self._keys[:-1]

    def find(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of each query in `keys`, or -1 if it is not found."""
        return self._probe(queries.view(np.int64), self._slots(queries))

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _GOLDEN_RATIO >> (64 - self._bits)).view(
            np.int64
        )

    def _probe(self, queries: np.ndarray, slots: np.ndarray) -> np.ndarray:
        idx = self._table.take(slots, mode="wrap").astype(np.int64)
        collisions = np.flatnonzero(
            (self._keys.take(idx, mode="clip") != queries) & (idx >= 0)
        )
        if len(collisions):
            idx[collisions] = self._probe(queries[collisions], slots[collisions] + 1)
        return idx
