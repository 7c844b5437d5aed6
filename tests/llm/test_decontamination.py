import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from skyledger.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from skyledger.llm.simhash import HammingIndex, WindowHasher
from skyledger.llm.words import mix64
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    generate_text(f"item {words}", words, "bb")
    for words in (4, 15, 17, 33, 40, 59, 300)
]


def create_benchmark_df(spark, items):
    return table(spark, "benchmark", list(enumerate(items)))


@pytest.mark.parametrize("size", [1, 16, 255, 300])
def test_sliding_fingerprints_match_bitwise_majority(size):
    shingles = np.arange(1200, dtype=np.uint64) // 3
    bits = np.unpackbits(mix64(shingles).view(np.uint8)).reshape(-1, 64)
    majority_bits = [
        2 * bits[start : start + size].sum(axis=0) > size
        for start in range(1201 - size)
    ]
    expected = np.packbits(majority_bits).view(np.uint64)
    np.testing.assert_array_equal(WindowHasher(shingles, size).sliding(size), expected)


@pytest.mark.parametrize("radius", [0, 3, 7, 11, 13])
def test_hamming_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=300, dtype=np.uint64)
    noise = np.packbits(rng.random((6000, 64)) < (radius + 0.5) / 64).view(np.uint64)
    queries = np.tile(fingerprints, 20) ^ noise
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex(fingerprints, radius).search(queries))) == set(
        zip(*expected)
    )


@pytest.mark.parametrize("block_words", [200_000, 120])
def test_finds_all_copies_at_correct_offsets_without_false_positives(
    spark, block_words
):
    paddings = [(0, 0), (0, 50), (50, 0), (37, 21), (40_000, 5)]
    cases = [
        (item_id, *padding)
        for item_id in range(len(BENCHMARK_ITEMS))
        for padding in paddings
    ]
    texts = [
        f"{generate_text(item_id, before)}\n“{BENCHMARK_ITEMS[item_id].upper().replace(' ', ', ')}!” {generate_text(-item_id, after)}"
        for item_id, before, after in cases
    ]
    fragments = (
        BENCHMARK_ITEMS[4].split()[:14],
        BENCHMARK_ITEMS[4].split()[14:28],
        BENCHMARK_ITEMS[4].split()[28:],
    )
    clean_texts = [
        *(generate_text(seed, 300, "bb") for seed in range(30)),
        *map(" ".join, fragments),
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts + clean_texts)
    leaks = find_leaks(
        docs, create_benchmark_df(spark, BENCHMARK_ITEMS), block_words=block_words
    ).drop("text_hash")
    assert sorted(map(tuple, leaks.collect())) == [
        (doc_id, item_id, before, len(BENCHMARK_ITEMS[item_id].split()), 1.0)
        for doc_id, (item_id, before, _) in enumerate(cases)
    ]


def test_finds_lightly_edited_copies(spark):
    texts = [
        f"{generate_text(seed)} {replace_random_words(BENCHMARK_ITEMS[4], 1, seed)} {generate_text(-seed)}"
        for seed in range(100)
    ]
    texts.append(BENCHMARK_ITEMS[3].partition(" ")[2])
    leaks = find_leaks(
        documents(spark, texts), create_benchmark_df(spark, BENCHMARK_ITEMS[3:5])
    ).toPandas()
    assert len(leaks) >= 97 and 100 in set(leaks.doc_id)
    assert leaks.similarity.between(37 / 41, 0.99).all()


def find_contamination_brute_force(texts, items, config):
    """Scan all windows for the best similarity of each (text, item) pair meeting the threshold."""
    texts, items = (
        [list(pairwise(text.split())) for text in corpus] for corpus in (texts, items)
    )
    item_freq = Counter(bigram for item in items for bigram in set(item))
    max_similarity = {}

    def idf_weighted_sum(bigrams, item_bigrams):
        frequencies = (
            (count, item_freq[bigram] if bigram in item_bigrams else 1)
            for bigram, count in bigrams.items()
        )
        return sum(
            n * (math.log1p(len(items) / freq) / math.log1p(len(items)))
            for n, freq in frequencies
        )

    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        item_bigrams, window_size = Counter(item), config.window_size(len(item))
        for start in range(
            window_size - len(item), max(len(text) - window_size, 0) + 1
        ):
            window = Counter(text[max(start, 0) : start + len(item)])
            similarity = idf_weighted_sum(
                item_bigrams & window, item_bigrams
            ) / idf_weighted_sum(item_bigrams | window, item_bigrams)
            if similarity >= max_similarity.get((doc_id, item_id), config.threshold):
                max_similarity[doc_id, item_id] = similarity
    return max_similarity


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(threshold=0.3, radius=0)]
)
def test_find_leaks_matches_brute_force(spark, matching):
    # The benchmark items and their perturbed copies are synthetic test data.
    templated_items = [
        f"{generate_text('form', 9)} {generate_text(seed, 10, 'cc')}" for seed in (1, 2)
    ]
    items = [*BENCHMARK_ITEMS[:6], "ka lo " * 8, *templated_items]
    paddings = [(0, 0), (0, 9), (9, 0), (7, 12)]
    texts = [
        f"{generate_text(seed, before, 'bb')} {replace_random_words(item, n_edits, seed)} {generate_text(-seed, after, 'bb')}"
        for seed, (item, n_edits, (before, after)) in enumerate(
            product(items, range(5), paddings)
        )
    ]
    texts += [
        replace_random_words(BENCHMARK_ITEMS[5], n_edits, n_edits)
        for n_edits in range(5, 16)
    ]
    texts += [" ".join(BENCHMARK_ITEMS[4].split()[start:]) for start in range(25)] + [
        "ka lo " * 200,
        "",
    ]
    leaks = find_leaks(
        documents(spark, texts), create_benchmark_df(spark, items), matching
    )
    actual = {(row.doc_id, row.item_id): row.similarity for row in leaks.collect()}
    expected = find_contamination_brute_force(texts, items, matching)
    assert len(actual) == len(expected) > 150
    assert actual == pytest.approx(expected)


def test_shared_template_alone_is_not_flagged(spark):
    template = generate_text("template", 30, "cc")
    items = [f"{template} {generate_text(seed, 8, 'bb')}" for seed in range(60)]
    docs = documents(spark, [items[7], f"{template} {generate_text('other', 8)}"])
    leaks = find_leaks(docs, create_benchmark_df(spark, items), MatchConfig(radius=23))
    assert [(row.doc_id, row.item_id) for row in leaks.collect()] == [(0, 7)]


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    leaked_text = BENCHMARK_ITEMS[3]
    clean_text = generate_text(1)
    items = [(None, leaked_text), (None, leaked_text), (1, None), (2, ""), (3, "one")]
    rows = [
        (1, leaked_text),
        (1, leaked_text),
        (1, clean_text),
        (None, leaked_text),
        (None, clean_text),
        (2, None),
        (3, "one"),
    ]
    docs = with_conflicting_columns(
        table(spark, "documents", rows), "similarity", "item_id", "text_hash"
    )
    flagged = flag_contaminated(docs, table(spark, "benchmark", items)).collect()
    assert [(row.contaminated, row.n_items, row.similarity) for row in flagged] == [
        (True, 1, 1.0) if text == leaked_text else (False, 0, 0.0) for _, text in rows
    ]
    clean_df = drop_contaminated(docs, table(spark, "benchmark", items))
    assert clean_df.collect() == [
        row for row in docs.collect() if row.text != leaked_text
    ]
    assert drop_contaminated(docs, create_benchmark_df(spark, [])).count() == len(rows)
