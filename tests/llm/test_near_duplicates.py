import itertools
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import near_duplicates
from skyledger.llm.minhash import MinHash
from skyledger.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from skyledger.operators import merge
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import find_connected_components

STRICT_MINHASH = MinHash(shingle_words=3, threshold=0.85, band_rows=8)


def cluster_duplicates_brute_force(texts, minhash):
    def extract_shingles(text):
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        size = minhash.shingle_words
        return {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }

    shingle_sets = list(map(extract_shingles, texts))
    threshold = Fraction(str(minhash.threshold))
    edges = [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    ]
    return list(
        zip(map(len, shingle_sets), find_connected_components(len(texts), edges))
    )


def make_numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def make_edge_case_corpus():
    original = generate_text("crowd", 150)
    variants = [replace_random_words(original, seed % 9, seed) for seed in range(160)]
    # These share LSH buckets with the original but are only similar enough to match each other.
    outliers = [
        replace_random_words(
            replace_random_words(original, 6, f"far {i // 2}"), i % 2, i
        )
        for i in range(20)
    ]
    chain = [make_numbered_words(start, start + 100) for start in range(1000, 1200, 5)]
    at_threshold = [
        make_numbered_words(0, 22),
        make_numbered_words(0, 19),
        make_numbered_words(300, 402),
        make_numbered_words(300, 386),
    ]
    boilerplate = [
        f"{generate_text('footer', 80)} {generate_text(seed, 5 + seed)}"
        for seed in range(30)
    ]
    return [
        *outliers,
        *variants,
        *chain,
        *at_threshold,
        *boilerplate,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize(
    "minhash, large",
    [(STRICT_MINHASH, False), (STRICT_MINHASH, True), (MinHash(), False)],
)
def test_groups_match_brute_force(spark, monkeypatch, minhash, large):
    if large:
        monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 8)
        monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", 300)
    texts = make_edge_case_corpus()
    groups = collect_by_id(
        find_near_duplicate_groups(documents(spark, texts).repartition(3), minhash)
    )
    actual = [(groups[i].n_shingles, groups[i].component_id) for i in range(len(texts))]
    assert actual == cluster_duplicates_brute_force(texts, minhash)
    assert all(row.kept == (row.doc_id == row.component_id) for row in groups.values())


def templated_pages():
    """Build templated pages just below the similarity threshold, with three near-duplicate pairs."""
    pages = [
        f"{make_numbered_words(0, 150)} {generate_text(seed, 21 + seed % 12)}"
        for seed in range(400)
    ]
    return [*pages, *(f"{page} again" for page in pages[5:8])]


def heavily_edited_copies():
    """Build a text and edited copies of it, half of which are near-duplicates.

    The rest fall just below the similarity threshold with both the original and each other.
    """
    original = make_numbered_words(0, 200)
    dissimilar_copies = [original.split() for _ in range(200)]
    for seed, words in enumerate(dissimilar_copies):
        words[5 + seed % 30 : 190 : 37] = [f"edit{seed}"] * 5
    return [
        original,
        *(replace_random_words(original, 1, seed) for seed in range(200)),
        *map(" ".join, dissimilar_copies),
    ]


@pytest.mark.parametrize("corpus", [templated_pages, heavily_edited_copies])
def test_large_bucket_below_threshold_avoids_all_pairs_comparison(
    spark, monkeypatch, corpus
):
    tile_row_counts = []
    original_links = near_duplicates._links

    def links_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_links(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 8)
    texts = corpus()
    groups = collect_by_id(
        find_near_duplicate_groups(documents(spark, texts).repartition(3))
    )
    actual = [(groups[i].n_shingles, groups[i].component_id) for i in range(len(texts))]
    assert actual == cluster_duplicates_brute_force(texts, MinHash())
    _, second_pass_row_count = tile_row_counts
    assert second_pass_row_count < 10 * len(texts)


def test_keeps_one_row_per_group_with_null_ids_duplicates_and_column_conflicts(spark):
    a, b, c = (generate_text(seed, 200) for seed in "abc")
    rows = [
        (5, a),
        (5, a),
        (7, replace_random_words(a, 1, 0)),
        (None, a),
        (None, b),
        (None, b),
    ]
    rows += [(5, c), (8, None)]
    docs = with_conflicting_columns(
        table(spark, "documents", rows), "kept", "node", "text_hash", "row_key"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(map(repr, (row[:2] for row in deduplicated_df.collect()))) == sorted(
        map(repr, [(5, a), (None, b), (5, c), (8, None)])
    )


def compute_pair_signatures(n_pairs, shared, own):
    """Compute signatures for pairs of word sets with `shared` common and `own` unique words each."""
    size = shared + own
    starts = (1000 * pair + side * own for pair in range(n_pairs) for side in (0, 1))
    minhash = MinHash(shingle_words=1, threshold=0.8, miss_probability=0.02)
    shingle_sets = minhash.shingle_sets(
        pa.array([make_numbered_words(start, start + size) for start in starts])
    )
    return (
        minhash,
        minhash.signatures(shingle_sets),
        np.arange(2 * n_pairs).reshape(-1, 2),
    )


def test_false_negative_rate_at_threshold_is_within_miss_probability():
    minhash, signatures, pairs = compute_pair_signatures(4000, shared=80, own=10)
    bands = signatures.view(f"V{minhash.band_rows}")
    candidate_pairs = pairs[(bands[0::2] == bands[1::2]).any(axis=1)]
    assert 0.98 <= len(minhash.prune(signatures, candidate_pairs)) / len(pairs) < 1


def test_prunes_dissimilar_pairs_using_only_signatures():
    minhash, signatures, pairs = compute_pair_signatures(1000, shared=40, own=30)
    assert not len(minhash.prune(signatures, pairs))


def test_posterior_matches_beta_tail_probability():
    rates = np.linspace(0, 1, 200_001)
    density = rates**24 * (1 - rates) ** 8
    tail = density[rates >= 0.85 + 0.15 / 256].sum() / density.sum()
    assert STRICT_MINHASH.posterior(32)[24] == pytest.approx(tail, rel=1e-3)
