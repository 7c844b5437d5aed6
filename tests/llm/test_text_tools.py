import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import batches, rows, words
from skyledger.llm.importance import fit_importance
from skyledger.llm.key_index import KeyIndex
from tests.llm.support import EDGE_CASE_TEXTS, documents, table

TEXTS = st.lists(st.text("abAB é😀\0\t\n\x1f.1", max_size=40), min_size=1, max_size=5)


def assert_hashes_one_to_one(hashes, expected):
    assert hashes.sizes.tolist() == list(map(len, expected))
    pairs = set(zip(hashes.values.tolist(), (item for row in expected for item in row)))
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_and_shingle_hashes_are_consistent_and_collision_free(texts):
    tokens = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    assert_hashes_one_to_one(words.tokenize(texts).hashes(), tokens)
    lowercase_tokens = [[word.encode().lower() for word in row] for row in tokens]
    token_hashes = words.hash_whitespace_tokens(pa.array(texts))
    assert_hashes_one_to_one(token_hashes, lowercase_tokens)
    assert_hashes_one_to_one(
        words.shingles(token_hashes, 3),
        [list(zip(r, r[1:], r[2:])) for r in lowercase_tokens],
    )


@pytest.mark.parametrize("count", [0, 1, 50_000])
def test_key_index_finds_only_indexed_keys(count):
    keys = np.random.default_rng(0).permutation(np.arange(-count, count, 2))
    index_by_key = {key: index for index, key in enumerate(keys.tolist())}
    queries = np.arange(-count - 5, count + 5)
    assert KeyIndex(keys).find(queries).tolist() == [
        index_by_key.get(query, -1) for query in queries
    ]


def test_chunks_preserve_rows_and_have_bounded_size():
    batch = pa.record_batch(
        {"text": ["x" * size for size in (5, 0, 300, 7, *[40] * 20)]}
    )
    chunks = list(batches.iter_chunks([batch[:0], batch], 100))
    assert pa.Table.from_batches(chunks) == pa.table(batch)
    assert all(sum(map(len, chunk["text"].to_pylist()[1:])) <= 100 for chunk in chunks)


def test_arrays_are_summed_over_all_partitions(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    single_partition_model, multi_partition_model = (
        fit_importance(docs.repartition(n), docs.limit(7)) for n in (1, 5)
    )
    np.testing.assert_array_equal(
        single_partition_model.log_ratios, multi_partition_model.log_ratios
    )


def test_excludes_conflicting_null_and_unmatched_labels(spark):
    labels = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, None),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (99, 1),
    ]
    valid_labels = rows.get_valid_labels(
        documents(spark, "abcd"), table(spark, "labels", labels), "quality"
    )
    assert sorted(map(tuple, valid_labels.collect())) == [(0, True), (1, False)]


@pytest.mark.parametrize("bound", [10, 1000])
def test_labelled_sample_is_bounded_and_independent_of_partitioning(spark, bound):
    docs = documents(spark, map(str, range(400)))
    labels = docs.selectExpr("doc_id", "true as label")
    baseline_sample, repartitioned_sample = (
        sorted(rows.sample_labelled_docs(df, labels, bound).collect())
        for df in (docs, docs.union(docs).repartition(7))
    )
    assert baseline_sample == repartitioned_sample and len(baseline_sample) == min(
        bound, 400
    )
