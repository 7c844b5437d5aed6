"""BPE encoding and decoding that matches the output of the `tokenizers` library."""

import hashlib
import json
import os
import re
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import annotate
from skyledger.llm.merges import MergeTable
from skyledger.llm.pretokenizer import BYTE_ALPHABET, Pretokenizer, bytes_of
from skyledger.llm.ragged import Ragged

WORD_BPE_FILENAME = "word_bpe_49k.json"

# Larger than the default, so that more pre-tokenizer chunks can be deduplicated within a batch.
ENCODING_CHUNK_BYTES = 1 << 22

_MAX_CACHE_BYTES = 1 << 22
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def tokenizer_path(name: str = WORD_BPE_FILENAME, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files"
        )
    return os.path.join(folder, name)


class BpeCodec:
    """A byte-level BPE tokenizer loaded from `tokenizers` JSON, with optional end-of-word suffix.

    Encoding does not add tokens, truncate or pad. Special tokens in the text map to their ids.
    Each distinct pre-tokenizer chunk in a batch is encoded once, and repeated chunks are stored in
    a bounded cache.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        self._splitter = Pretokenizer(spec)
        vocabulary = model["vocab"] | self._splitter.special
        self.size = max(vocabulary.values()) + 1

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self.merges = MergeTable(merges, self.size)
        self._inner, self._final = (
            np.array([vocabulary[character + suffix] for character in BYTE_ALPHABET])
            for suffix in ("", model["end_of_word_suffix"] or "")
        )
        self._cache = pa.table(
            dict.fromkeys(("chunk", "ids"), pa.array([], pa.large_binary()))
        )

        id_to_token = {token_id: token for token, token_id in vocabulary.items()}
        to_bytes, self._separator = (
            (bytes_of, b"") if spec["decoder"] else (str.encode, b" ")
        )
        self._spellings = pa.array([to_bytes(id_to_token[i]) for i in range(self.size)])

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text as little-endian unsigned 32-bit integers."""
        chunks, text_offsets = self._splitter.chunks(texts)
        chunks = chunks.dictionary_encode()
        is_repeated = np.bincount(chunks.indices, minlength=len(chunks.dictionary)) > 1
        ids = self._cached_ids(chunks.dictionary, is_repeated).take(chunks.indices)
        ids = Ragged.from_binary(ids, "<u4")
        return Ragged(ids.values, ids.bounds[text_offsets])

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each row of token ids to text, including special tokens.

        If the tokenizer file has no decoder, the token strings are joined with spaces. Invalid
        UTF-8 bytes are replaced with U+FFFD.
        """
        tokens = pa.LargeListArray.from_arrays(
            ids.bounds, self._spellings.take(ids.values)
        )
        joined = pc.binary_join(tokens, self._separator)
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _cached_ids(self, chunks: pa.Array, is_repeated: np.ndarray) -> pa.Array:
        ids = (
            self._cache["ids"]
            .take(pc.index_in(chunks, self._cache["chunk"]))
            .combine_chunks()
        )
        is_miss = ids.is_null().to_numpy(zero_copy_only=False)
        ids = pc.replace_with_mask(
            ids, is_miss, self._encode_chunks(chunks.filter(is_miss))
        )
        # Frequent chunks tend to be cached early, so evict the newest entries.
        if self._cache.nbytes > _MAX_CACHE_BYTES:
            self._cache = self._cache[: len(self._cache) * 3 // 4]
        new_entries = pa.table({"chunk": chunks, "ids": ids}).filter(
            is_miss & is_repeated
        )
        self._cache = pa.concat_tables([self._cache, new_entries]).combine_chunks()
        return ids

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        words, special_ids, chunk_offsets = self._splitter.words(chunks)
        symbols = self._inner[words.values]
        last = words.bounds[1:] - 1
        symbols[last] = np.where(
            special_ids < 0, self._final[words.values[last]], special_ids
        )
        tokens = self.merges.encode(words.holding(symbols))
        return Ragged(
            tokens.values.astype("<u4"), tokens.bounds[chunk_offsets]
        ).to_binary()


def encode(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Add `token_ids` for each full text. Null or empty texts produce an empty array."""
    schema_ddl = "token_ids array<int>"
    return annotate(
        docs, partial(_encode, codec), schema_ddl, piece_size=ENCODING_CHUNK_BYTES
    )


def decode(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Decode `token_ids` into a `decoded` column, skipping null and unknown ids."""
    valid_ids = F.filter("token_ids", lambda token: token.between(0, codec.size - 1))
    return annotate(docs, partial(_decode, codec), "decoded string", valid_ids)


def encode_with_checksums(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Encode and decode in one pass: add `token_ids`, `n_tokens`, `ids_sha256`, `decoded_sha256`.

    The checksums cover the ids as little-endian unsigned 32-bit integers and the decoded text as
    UTF-8. A training job can use them to verify that its tokenizer produces the same output.
    """
    schema_ddl = (
        "token_ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    return annotate(
        docs, partial(_round_trip, codec), schema_ddl, piece_size=ENCODING_CHUNK_BYTES
    )


def _encode(codec: BpeCodec, texts: pa.Array) -> tuple:
    return (codec.encode(texts).to_lists(),)


def _decode(codec: BpeCodec, ids: pa.Array) -> tuple:
    return (codec.decode(Ragged.from_lists(ids)),)


def _round_trip(codec: BpeCodec, texts: pa.Array) -> tuple:
    ids = codec.encode(texts)
    id_checksums = [hashlib.sha256(row).hexdigest() for row in ids]
    text_checksums = [
        hashlib.sha256(text.encode()).hexdigest() for text in codec.decode(ids)
    ]
    return ids.to_lists(), ids.sizes, id_checksums, text_checksums


def _validate_tokenizer_spec(spec: dict) -> None:
    """Raise ValueError if chunk-by-chunk encoding might not match this tokenizer's output."""
    pre_tokenizer = spec["pre_tokenizer"] or {"type": None}
    *earlier, last = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    tokens = spec["added_tokens"]
    checks = {
        "a model other than BPE": spec["model"].get("type", "BPE") != "BPE",
        "further model options": any(map(spec["model"].get, _UNSUPPORTED_OPTIONS)),
        "no byte-level pre-tokenizer": last["type"] != "ByteLevel",
        "a prefix space": last.get("add_prefix_space"),
        "its own way of keeping white space": any(
            s.get("behavior") != "Removed" for s in earlier
        ),
        "a decoder that is not byte-level": (spec["decoder"] or last)["type"]
        != "ByteLevel",
        "options on added tokens": any(
            token[option] for token in tokens for option in _UNSUPPORTED_TOKEN_OPTIONS
        ),
        "white space in added tokens": any(
            re.search(r"\s", token["content"]) for token in tokens
        ),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"the tokenizer is not supported: it has {', '.join(errors)}")
