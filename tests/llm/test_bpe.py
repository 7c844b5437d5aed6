import hashlib
import itertools
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import bpe
from skyledger.llm.merges import MergeTable
from skyledger.llm.ragged import Ragged
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\u00a0\u2003\u3000\0.,!'<|>=×÷0٣½ÀÿßİΣς😀漢\u0301\u0338",
    *(
        "  ",
        "'s",
        "'LL",
        "the",
        "Unbelievable",
        "aaaaaaa",
        "<|endoftext|>",
        "<|startoftext|>",
    ),
]


@pytest.fixture(scope="module", params=[bpe.WORD_BPE_FILENAME, "byte_bpe_50k.json"])
def pair(request):
    path = bpe.tokenizer_path(request.param)
    return bpe.BpeCodec(path), Tokenizer.from_file(path)


def assert_matches_reference_tokenizer(pair, texts):
    codec, reference = pair
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(texts))
    assert [row.tolist() for row in ids] == expected
    assert codec.decode(ids) == [
        reference.decode(e, skip_special_tokens=False) for e in expected
    ]


def test_edge_case_texts_match_reference_tokenizer(pair):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(5000)]
    long_word = generate_text(1, 3000, "bb").replace(" ", "")
    assert_matches_reference_tokenizer(
        pair, [*texts, long_word, *filter(None, EDGE_CASE_TEXTS)]
    )


@settings(deadline=None, database=None, max_examples=50)
@given(texts=st.lists(st.text(), min_size=1))
def test_arbitrary_unicode_matches_reference_tokenizer(pair, texts):
    assert_matches_reference_tokenizer(pair, texts)


def test_full_cache_does_not_affect_results(pair, monkeypatch):
    monkeypatch.setattr(bpe, "_MAX_CACHE_BYTES", 500)
    for seed in range(5):
        assert_matches_reference_tokenizer(pair, [generate_text(seed, 500, "cc")])


@pytest.mark.parametrize("seed", range(20))
def test_verify_accepts_proposal_iff_it_matches_sequential_merges(seed):
    rng = random.Random(seed)
    vocab = [(0,), (1,)]
    merges = []
    while len(merges) < 12:
        left, right = rng.randrange(len(vocab)), rng.randrange(len(vocab))
        if len(new_token := vocab[left] + vocab[right]) <= 6 and new_token not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(new_token)

    def apply_merges(word):
        text = "".join(map(chr, word))
        for left, right, merged_id in merges:
            text = text.replace(chr(left) + chr(right), chr(merged_id))
        return list(map(ord, text))

    words = [
        word for size in range(1, 10) for word in itertools.product((0, 1), repeat=size)
    ]
    merge_table = MergeTable(merges, len(vocab))
    expected = list(map(apply_merges, words))
    proposed = merge_table.propose(Ragged.from_rows(words))
    is_correct = [
        tokens.tolist() == expected_ids
        for tokens, expected_ids in zip(proposed, expected)
    ]
    assert merge_table.verify(proposed).tolist() == is_correct
    assert [
        tokens.tolist() for tokens in merge_table.encode(Ragged.from_rows(words))
    ] == expected


def test_encodes_and_decodes_dataframe_with_edge_case_rows(spark, pair):
    codec, reference = pair
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2), "token_ids", "decoded"
    ).coalesce(2)
    checksum_rows = bpe.encode_with_checksums(docs, codec).collect()
    for row, checksum_row in zip(
        bpe.decode(bpe.encode(docs, codec), codec).collect(), checksum_rows, strict=True
    ):
        ids = reference.encode(row.text or "", add_special_tokens=False).ids
        assert (
            row.token_ids == checksum_row.token_ids == ids
            and checksum_row.n_tokens == len(ids)
        )
        assert row.decoded == reference.decode(ids, skip_special_tokens=False)
        assert (
            checksum_row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4")).hexdigest()
        )
        assert (
            checksum_row.decoded_sha256
            == hashlib.sha256(row.decoded.encode()).hexdigest()
        )


def test_decode_skips_invalid_token_ids(spark, pair):
    codec, reference = pair
    df = spark.sql("values (array(127, null, -1, 999999, 300)), (null)").toDF(
        "token_ids"
    )
    decoded = [row.decoded for row in bpe.decode(df, codec).collect()]
    assert decoded == [reference.decode([127, 300]), ""]


def test_rejects_unsupported_tokenizer_options(tmp_path):
    spec = json.loads(Path(bpe.tokenizer_path()).read_text(encoding="utf-8"))
    spec["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="model options"):
        bpe.BpeCodec(str(tmp_path / "random.json"))
