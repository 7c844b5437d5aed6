"""Tokenize batches of texts and compute 64-bit hashes of tokens and shingles.

Operators compare these hashes instead of the strings. The hashes are deterministic across machines,
and two distinct strings collide with a probability of about 2^-64.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.ragged import Ragged, sizes_to_offsets, concat_ranges

SPACES = " \t\n\v\f\r"
CHARACTERS = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")

# Character class lookup tables, indexed by code point. A token is a run of one non-zero class.
NON_SPACE = (~np.isin(CHARACTERS.view(np.uint32), list(map(ord, SPACES)))).view(
    np.uint8
)
LETTERS = np.strings.isalpha(CHARACTERS).view(np.uint8)
ALPHANUMERIC = np.strings.isalnum(CHARACTERS).view(np.uint8)
ALPHANUMERIC_OR_PUNCTUATION = NON_SPACE + ALPHANUMERIC

_CODE_POINT_BITS = sys.maxunicode.bit_length()
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


@dataclass(frozen=True)
class TokenizedTexts:
    """A tokenized batch: the code points of each token and the token offsets of each text."""

    points: Ragged
    bounds: np.ndarray

    @property
    def lengths(self) -> Ragged:
        """Token lengths in code points, grouped by text."""
        return Ragged(self.points.sizes, self.bounds)

    def hashes(self, prefix: int | None = None) -> Ragged:
        """Hash each token, or its first `prefix` characters, and group the hashes by text."""
        starts = self.points.bounds[:-1]
        ends = self.points.bounds[1:]
        if prefix:
            ends = np.minimum(ends, starts + prefix)
        return Ragged(mix64(self._running[ends] - self._running[starts]), self.bounds)

    @cached_property
    def _running(self) -> np.ndarray:
        """Prefix sums over the hashes of all (position in token, code point) pairs."""
        positions = concat_ranges(1, self.points.sizes).view(np.uint64)
        prefix_sums = np.zeros(len(positions) + 1, np.uint64)
        np.cumsum(
            mix64(positions << _CODE_POINT_BITS | self.points.values),
            out=prefix_sums[1:],
        )
        return prefix_sums


def tokenize(
    texts: Sequence[str], class_table: np.ndarray = NON_SPACE
) -> TokenizedTexts:
    code_points = np.frombuffer(
        " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    classes = class_table.take(code_points)
    boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
    is_token = classes[boundaries[:-1]] != 0
    text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
    return TokenizedTexts(
        points=Ragged(
            code_points[classes != 0], sizes_to_offsets(np.diff(boundaries)[is_token])
        ),
        bounds=np.searchsorted(boundaries[:-1][is_token], text_starts),
    )


def hash_whitespace_tokens(texts: pa.Array) -> Ragged:
    """Return token hashes per text, after lowercasing A-Z and splitting on ASCII whitespace.

    Reads UTF-8 eight bytes at a time without decoding code points, which is twice as fast.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = Ragged.from_binary(split.flatten())
    padded = np.append(tokens.values, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(tokens.values) + 1, "<u8", padded, strides=1)

    def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[starts] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
        return mix64(chunks + remaining.view(np.uint64) * _GOLDEN_RATIO)

    hashes = hash_chunks(tokens.bounds[:-1], tokens.sizes)
    long_indices = np.flatnonzero(tokens.sizes > 8)
    num_extra_chunks = (tokens.sizes[long_indices] - 1) // 8
    idx = np.repeat(long_indices, num_extra_chunks)
    offset = 8 * concat_ranges(1, num_extra_chunks)
    np.add.at(
        hashes,
        idx,
        hash_chunks(tokens.bounds[idx] + offset, tokens.sizes[idx] - offset),
    )
    return Ragged(
        mix64(hashes), sizes_to_offsets(split.value_lengths().to_numpy())
    ).where(tokens.sizes > 0)


def shingles(token_hashes: Ragged, size: int) -> Ragged:
    """Hash every shingle of `size` consecutive tokens per row. Shorter rows have no shingles."""
    count = max(len(token_hashes.values) - size + 1, 0)
    hashes = token_hashes.values[:count]
    for offset in range(1, size):
        hashes = mix64(hashes) + token_hashes.values[offset : offset + count]
    sizes = np.maximum(token_hashes.sizes - size + 1, 0)
    return Ragged(
        hashes[concat_ranges(token_hashes.bounds[:-1], sizes)], sizes_to_offsets(sizes)
    )


def get_bucket_ids(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to a bucket ID in [0, 2^`bits`) using its most significant bits."""
    return (hashes >> (64 - bits)).view(np.int64)
