"""Pre-tokenization of texts into words for BPE encoding, using the rules in a tokenizer file.

Texts are first split into *chunks* at guaranteed word boundaries, so repeated chunks only need to
be processed once. Nearly all chunks are a run of Latin letters and already form a single word. The
rest go through the file's own normaliser and pre-tokenizer to match its Unicode handling exactly.
"""

import json
import re
import string
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from skyledger.llm.ragged import Ragged, sizes_to_offsets
from skyledger.llm.words import SPACES


def _build_byte_alphabet() -> str:
    """Map each byte to a character: itself if visible, else the next code point from U+0100."""
    substitutes = map(chr, count(256))
    characters = map(chr, range(256))
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes) for c in characters
    )


BYTE_ALPHABET = _build_byte_alphabet()

_CHAR_TO_BYTE = {character: byte for byte, character in enumerate(BYTE_ALPHABET)}
_ACCENTED_LETTERS = "".join(
    filter(str.isalpha, map(chr, range(ord("À"), ord("ÿ") + 1)))
)
_LETTERS_PATTERN = f"[A-Za-z{_ACCENTED_LETTERS}]+"
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_SPACE, _PUNCTUATION = 1, 2
_ORDINARY = -1


def bytes_of(spelling: str) -> bytes:
    """Decode a `BYTE_ALPHABET` string to bytes. Any other string is encoded as UTF-8."""
    try:
        return bytes(map(_CHAR_TO_BYTE.__getitem__, spelling))
    except KeyError:
        return spelling.encode()


class Pretokenizer:
    """Pre-tokenizer for specs where a word is a run of letters with an optional leading space."""

    def __init__(self, spec: dict):
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(
            json.dumps(spec | {"model": empty_model, "added_tokens": []})
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

        sample = [word.decode() for word, _ in self._split("Ça McCoy,")]
        if [word.strip().lower() for word in sample] != ["ça", "mccoy", ","]:
            raise ValueError(
                "the tokenizer is not supported: its words are not runs of letters"
            )
        self._lowers = sample[1].islower()
        self._keeps_space = sample[1].startswith(" ")
        self._plain_chunk = (
            f"^[{' ' if self._keeps_space else SPACES}]?{_LETTERS_PATTERN}$"
        )

        self._opens_chunk = np.zeros(256, np.uint8)
        self._opens_chunk[list(SPACES.encode())] = _SPACE
        self._opens_chunk[list(string.punctuation.encode())] = _PUNCTUATION
        self._opens_chunk[list("".join(self.special).encode())] = 0
        self._by_next_byte = np.uint8(np.arange(256) > ord(" ")) * _SPACE
        self._by_next_byte[
            [*_UNICODE_SPACE_LEAD_BYTES, *(token.encode()[0] for token in self.special)]
        ] = 0
        self._by_last_two_bytes = np.zeros((256, 256), np.uint8)
        self._by_last_two_bytes[:, list(string.ascii_letters.encode())] = _PUNCTUATION
        self._by_last_two_bytes[*zip(*map(str.encode, _ACCENTED_LETTERS))] = (
            _PUNCTUATION
        )

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into chunks and return the flattened chunks with per-text offsets.

        A chunk starts at the last space before a word, or at punctuation that follows a letter.
        """
        text_bytes = Ragged.from_binary(texts)
        byte_classes = self._opens_chunk.take(text_bytes.values[2:-1])
        candidates = np.flatnonzero(byte_classes != 0)
        prev2_byte, prev_byte, next_byte = (
            text_bytes.values[shift:].take(candidates) for shift in (0, 1, 3)
        )
        allowed = (
            self._by_next_byte.take(next_byte)
            | self._by_last_two_bytes[prev2_byte, prev_byte]
        )
        is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
        is_boundary[candidates + 2] = byte_classes[candidates] & allowed
        # Reset the last byte of each text, since its lookahead byte belongs to the next text.
        is_boundary[text_bytes.bounds - 1] = False
        is_boundary[text_bytes.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        return Ragged(text_bytes.values, offsets).to_binary(), np.searchsorted(
            offsets, text_bytes.bounds
        )

    def words(self, chunks: pa.Array) -> tuple[Ragged, np.ndarray, np.ndarray]:
        """Split chunks into words and return their bytes, special token ids and per-chunk offsets.

        Ordinary words have id -1. A special token is represented by a single placeholder byte.
        """
        chunks = chunks.cast(pa.large_string())
        is_plain = np.asarray(pc.match_substring_regex(chunks, self._plain_chunk))
        plain = chunks.filter(is_plain)
        plain = pc.utf8_lower(plain) if self._lowers else plain
        plain = plain if self._keeps_space else pc.ascii_ltrim_whitespace(plain)
        fallback_splits = [
            self._split(chunk) for chunk in chunks.filter(~is_plain).to_pylist()
        ]
        fallback_words = [word for words in fallback_splits for word in words]

        fallback_chunk_ids = np.repeat(
            np.flatnonzero(~is_plain), list(map(len, fallback_splits))
        )
        chunk_ids = np.concatenate([np.flatnonzero(is_plain), fallback_chunk_ids])
        order = np.argsort(chunk_ids, kind="stable")
        fallback_bytes = pa.array(
            [word for word, _ in fallback_words], pa.large_binary()
        )
        words = pa.concat_arrays([plain.cast(pa.large_binary()), fallback_bytes]).take(
            order
        )
        special_ids = np.full(len(order), _ORDINARY)
        special_ids[len(plain) :] = [token_id for _, token_id in fallback_words]
        sizes = np.bincount(chunk_ids, minlength=len(chunks))
        return Ragged.from_binary(words), special_ids[order], sizes_to_offsets(sizes)

    def _split(self, chunk: str) -> list[tuple[bytes, int]]:
        words = []
        for part in self._special_pattern.split(chunk):
            if part in self.special:
                words.append((b"?", self.special[part]))
                continue
            normalized = (
                self._normalizer.normalize_str(part) if self._normalizer else part
            )
            words += [
                (bytes_of(w), _ORDINARY)
                for w, _ in self._splitter.pre_tokenize_str(normalized)
            ]
        return words
