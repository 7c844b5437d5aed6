"""Fast alternatives to NumPy operations that are slow on arrays with many short rows."""

import math
from functools import lru_cache

import numpy as np
from numpy.lib.introspect import opt_func_info


def select_exp_and_log() -> tuple[np.ufunc, np.ufunc]:
    """Return the faster exponential function for this CPU, along with its inverse.

    NumPy vectorizes `exp` on most processors, but the cheaper `exp2` only with AVX-512.
    """
    target = (
        opt_func_info("^exp2$").get("exp2", {}).get("ff", {}).get("current", "baseline")
    )
    return (np.exp, np.log) if target.startswith("baseline") else (np.exp2, np.log2)


_POWER, _LOG = select_exp_and_log()

ALL_ROWS = slice(None)
LOG_E = float(_LOG(math.e))

_SAFE_SUM_RANGE = (2.0**-60, 2.0**100)
_CACHE_LINE_BYTES = 64
_SLAB_BYTES = 1 << 25


class Workspace:
    """Named scratch buffers, reused across batches so that they stay in the CPU cache.

    Buffers are allocated from a slab large enough to use huge pages. Unused slab space has no cost.
    """

    def __init__(self, dtype: np.dtype):
        self._dtype = dtype
        self._buffers = {}
        self._slab = np.empty(0, np.uint8)

    def array(self, name: str, *shape: int) -> np.ndarray:
        size = math.prod(shape)
        if name not in self._buffers or len(self._buffers[name]) < size:
            self._buffers[name] = self._cut((size + size // 4) * self._dtype.itemsize)
        return self._buffers[name][:size].reshape(shape)

    def copy(self, name: str, source: np.ndarray) -> np.ndarray:
        buffer = self.array(name, *source.shape)
        buffer[...] = source
        return buffer

    def take(self, name: str, source: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Gather `source[rows]` into the buffer `name`."""
        return source.take(
            rows, 0, self.array(name, *rows.shape, *source.shape[1:]), "clip"
        )

    def _cut(self, length: int) -> np.ndarray:
        """Allocate `length` bytes from the slab, aligned to a cache line."""
        if len(self._slab) < length + _CACHE_LINE_BYTES:
            self._slab = np.empty(length + _SLAB_BYTES, np.uint8)
        start = -self._slab.ctypes.data % _CACHE_LINE_BYTES
        _, buffer, self._slab = np.split(self._slab, [start, start + length])
        return buffer.view(self._dtype)


def fill_unnormalized_softmax(
    out: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    factors: np.ndarray | None = None,
) -> np.ndarray:
    """Write `exp(left @ right / LOG_E)`, scaled by `factors`, to `out` and return the row sums.

    Subtracting each row's maximum for numerical stability is slow, so it is done only if a sum
    falls outside the safe range.
    """
    np.matmul(left, right, out=out)
    with np.errstate(over="ignore", invalid="ignore"):
        _POWER(out, out=out)
        if factors is not None:
            out *= factors
        sums = row_sums(out)
    if (
        _SAFE_SUM_RANGE[0] < sums.min(initial=1)
        and sums.max(initial=1) < _SAFE_SUM_RANGE[1]
    ):
        return sums
    with np.errstate(divide="ignore"):
        logits = left @ right + (0 if factors is None else _LOG(factors))
    return row_sums(_POWER(logits - logits.max(axis=-1, keepdims=True), out=out))


def row_sums(array: np.ndarray) -> np.ndarray:
    """Compute `array.sum(-1, keepdims=True)` as a matmul, which is much faster for short rows."""
    ones = _ones(array.shape[-1], array.dtype)
    return (array.reshape(-1, len(ones)) @ ones).reshape(*array.shape[:-1], 1)


def stack_sum(stack: np.ndarray) -> np.ndarray:
    """Compute `stack.sum(0)` as a matmul for speed."""
    ones = _ones(len(stack), stack.dtype)
    return (ones @ stack.reshape(len(ones), -1)).reshape(stack.shape[1:])


def stack_matmul(stack: np.ndarray, matrix: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Compute `stack @ matrix` as a single 2D matmul. `out` must be contiguous."""
    np.matmul(_flatten_to_2d(stack), matrix, out=_flatten_to_2d(out))
    return out


def sum_matrix_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `(left.mT @ right).sum(0)` as a single 2D matmul."""
    return _flatten_to_2d(left).T @ _flatten_to_2d(right)


def sort_with_indices(keys: np.ndarray, max_key: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort integers in [0, `max_key`] ascending and return them with their original indices.

    Packing the indices into the low bits and sorting is faster than `argsort`.
    """
    bits = len(keys).bit_length()
    packed = keys.astype(np.min_scalar_type((max_key + 1) << bits)) << bits
    packed |= np.arange(len(keys), dtype=packed.dtype)
    packed.sort()
    return (packed >> bits).astype(np.intp), (packed & ((1 << bits) - 1)).astype(
        np.intp
    )


def add_rows(
    array: np.ndarray, rows: np.ndarray | slice, values: np.ndarray
) -> np.ndarray:
    """Apply a faster equivalent of `array[rows] += values` and return the updated rows."""
    if rows is ALL_ROWS:
        return np.add(array, values, out=array)
    sums = array.take(rows, axis=0)
    sums += values
    _view_rows_as_bytes(array)[rows] = _view_rows_as_bytes(sums)
    return sums


@lru_cache(maxsize=16)
def _ones(length: int, dtype: np.dtype) -> np.ndarray:
    return np.ones(length, dtype)


def _flatten_to_2d(stack: np.ndarray) -> np.ndarray:
    return stack.reshape(-1, stack.shape[-1])


def _view_rows_as_bytes(array: np.ndarray) -> np.ndarray:
    """View each row as one raw-bytes element, which NumPy can copy in a single operation."""
    return array.reshape(-1).view(f"V{math.prod(array.shape[1:]) * array.itemsize}")
