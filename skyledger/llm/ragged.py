"""Ragged arrays backed by a flat NumPy array, for vectorized operations on batches of texts."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    offsets[1:] = sizes
    return offsets.cumsum()


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_rows(cls, rows: Sequence[Sequence[int]]) -> "Ragged":
        values = np.fromiter(chain.from_iterable(rows), np.int64)
        return cls(values, sizes_to_offsets(list(map(len, rows))))

    @classmethod
    def from_matrix(cls, matrix: np.ndarray) -> "Ragged":
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @classmethod
    def from_lists(cls, array: pa.Array) -> "Ragged":
        """Build from an Arrow array of numeric lists, treating null lists as empty."""
        sizes = array.value_lengths().fill_null(0).to_numpy()
        return cls(array.flatten().to_numpy(), sizes_to_offsets(sizes))

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: np.dtype = np.uint8) -> "Ragged":
        """Build from an Arrow string or binary array, reinterpreting its bytes as `dtype`."""
        array = array.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        buffers = map(pa.py_buffer, (self.bounds * self.values.itemsize, self.values))
        return pa.Array.from_buffers(pa.large_binary(), len(self), [None, *buffers])

    def to_lists(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.bounds, self.values)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same row offsets and the given values."""
        return Ragged(values, self.bounds)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter each row to the values where `mask` is true."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def take(self, indices: np.ndarray) -> "Ragged":
        starts = self.bounds.take(indices)
        sizes = self.bounds[1:].take(indices) - starts
        offsets = sizes_to_offsets(sizes)
        positions = np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
        return Ragged(self.values.take(positions), offsets)

    def totals(self, terms: np.ndarray) -> np.ndarray:
        """Sum `terms` by row. Its last axis must have one entry per value."""
        dtype = np.float64 if terms.dtype.kind == "f" else np.int64
        totals = np.zeros((*terms.shape[:-1], len(self)), dtype)
        non_empty = np.flatnonzero(self.sizes)
        totals[..., non_empty] = np.add.reduceat(
            terms, self.bounds[non_empty], axis=-1, dtype=dtype
        )
        return totals

    def repeats_previous(self) -> np.ndarray:
        """Return a mask of the values that equal the previous value in the same row."""
        is_repeat = np.zeros(len(self.values) + 1, bool)
        is_repeat[1:-1] = self.values[1:] == self.values[:-1]
        is_repeat[self.bounds] = False
        return is_repeat[:-1]

    def distinct(self) -> "Ragged":
        """Return the distinct values of each row in ascending order."""
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows:
            row.sort()
        return sorted_rows.where(~sorted_rows.repeats_previous())
