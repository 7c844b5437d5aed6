import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from skyledger.llm import attention, bpe, kernels, lm_scoring, token_tree, unigram
from skyledger.llm.attention import Architecture, AttentionModel, ForwardPass
from skyledger.llm.kernels import sort_with_indices
from skyledger.llm.ragged import Ragged
from skyledger.llm.token_tree import TokenTree
from skyledger.session import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

TINY_ARCHITECTURE = Architecture(
    width=4, window=6, stride=4, branching=3, windows_per_batch=2
)
EOS_TOKEN_ID = 11


@pytest.fixture
def model():
    untrained = AttentionModel.from_counts(
        np.arange(1.0, EOS_TOKEN_ID + 2) ** 2, TINY_ARCHITECTURE, seed=0
    )
    state = np.random.default_rng(0).normal(0, 0.5, untrained.state.shape)
    model = AttentionModel(TINY_ARCHITECTURE, untrained.tree, state)
    model.weights["nodes"][:, 0] += model.tree.log_priors
    return model


def get_leaf_paths(tree):
    leaves = tree.leaves[: tree.size]
    return [
        [level[leaf] for level in tree.levels if leaf < len(level)] for leaf in leaves
    ]


def next_token_probabilities(model, context):
    """Compute reference next-token probabilities for one position, without masks, windows or tiles."""
    weights = model.weights
    current_embedding = weights["embedding"][context[-1]]
    past_embeddings = weights["embedding"][context[-2::-1]]
    query = current_embedding @ weights["query"] / model.sizes.width
    exp_scores = np.exp(past_embeddings @ query + weights["distance"][1 : len(context)])
    hidden_state = (
        current_embedding
        + (exp_scores / exp_scores.sum()) @ past_embeddings @ weights["output"]
    )
    branch_probs = np.exp(np.append(1, hidden_state[1:]) @ weights["nodes"])
    branch_probs /= branch_probs.sum(axis=1, keepdims=True)
    return np.array(
        [branch_probs.take(path).prod() for path in get_leaf_paths(model.tree)]
    )


def test_token_path_lengths_match_huffman_code():
    tree = TokenTree(np.array([45.0, 13, 12, 16, 9, 5]), branching=2)
    assert list(map(len, get_leaf_paths(tree))) == [1, 3, 3, 3, 4, 4]


@pytest.mark.parametrize(
    "size, branching", [(2, 16), (16, 16), (17, 16), (12, 3), (500, 4)]
)
def test_product_of_path_priors_equals_relative_token_frequency(size, branching):
    counts = np.random.default_rng(size).integers(1, 9, size) ** 4.0
    tree = TokenTree(counts, branching)
    token_priors = np.exp(
        [tree.log_priors.take(path).sum() for path in get_leaf_paths(tree)]
    )
    assert token_priors == pytest.approx(counts / counts.sum(), rel=1e-5)


def test_training_improves_likelihood_when_vocabulary_fits_in_root_node():
    model = AttentionModel.from_counts(np.ones(3), TINY_ARCHITECTURE, seed=0)
    texts = Ragged.from_rows([[0, 1] * 200])
    initial_log_prob = model.log_probabilities(texts)
    model.train(texts, np.random.default_rng(0))
    assert initial_log_prob / 4 < model.log_probabilities(texts) < 0


@pytest.mark.parametrize(
    "limit, size", [(0, 1), (1, 127), (65_535, 65_535), (10**6, 9000)]
)
def test_sort_with_indices_matches_stable_argsort(limit, size):
    keys = np.append(np.random.default_rng(0).integers(0, limit + 1, size - 1), limit)
    sorted_keys, indices = sort_with_indices(keys, limit)
    assert (indices == np.argsort(keys, kind="stable")).all() and (
        sorted_keys == keys[indices]
    ).all()


def test_sliding_windows_score_each_token_once_with_causal_context(model):
    texts = [
        random.Random(size).choices(range(EOS_TOKEN_ID), k=size)
        for size in (0, 1, 3, 4, 5, 8, 30)
    ]

    def compute_expected_log_prob(text):
        padded_tokens = [EOS_TOKEN_ID] * 3 + text
        log_prob = 0
        for position, token in enumerate([*text, EOS_TOKEN_ID]):
            context = padded_tokens[position - position % 4 : position + 3]
            probabilities = next_token_probabilities(model, context)
            assert probabilities.sum() == pytest.approx(1)
            log_prob += math.log(probabilities[token])
        return log_prob

    scores = model.log_probabilities(Ragged.from_rows(texts))
    assert scores == pytest.approx(list(map(compute_expected_log_prob, texts)))


def test_scoring_is_numerically_stable_for_extreme_logits(model):
    texts = Ragged.from_rows([random.Random(0).choices(range(EOS_TOKEN_ID), k=40)])
    expected = model.log_probabilities(texts)
    model.weights["nodes"][:, 0] += 2000
    model.weights["distance"][:] -= 100
    assert model.log_probabilities(texts) == pytest.approx(expected)


@pytest.mark.parametrize(
    "target, fastest", [("baseline(SSE2)", np.exp), ("AVX512_SKX", np.exp2)]
)
def test_selects_vectorized_exp_without_changing_scores(
    model, monkeypatch, target, fastest
):
    texts = Ragged.from_rows([random.Random(0).choices(range(EOS_TOKEN_ID), k=40)])
    expected = model.log_probabilities(texts)
    monkeypatch.setattr(
        kernels, "opt_func_info", lambda _: {"exp2": {"ff": {"current": target}}}
    )
    exp_fn, log_fn = kernels.select_exp_and_log()
    assert exp_fn is fastest
    monkeypatch.setattr(kernels, "_POWER", exp_fn)
    monkeypatch.setattr(kernels, "_LOG", log_fn)
    for module in (attention, token_tree):
        monkeypatch.setattr(module, "LOG_E", float(log_fn(math.e)))
    assert model.log_probabilities(texts) == pytest.approx(expected, rel=1e-12)


def test_gradients_match_finite_differences(model):
    texts = Ragged.from_rows(
        [random.Random(size).choices(range(EOS_TOKEN_ID), k=size) for size in (2, 90)]
    )
    inputs, targets, _ = model.windows(texts)
    for name, (rows, gradients) in (
        ForwardPass(model, inputs, targets).gradients().items()
    ):
        weights = model.weights[name]
        direction = np.random.default_rng(1).normal(size=weights.shape)
        baseline = model.log_probabilities(texts).sum()
        weights += 1e-7 * direction
        finite_difference = (model.log_probabilities(texts).sum() - baseline) / 1e-7
        assert finite_difference == pytest.approx(
            (gradients * direction[rows]).sum(), rel=1e-3
        ), name


def test_distributed_training_learns_non_adjacent_dependencies(spark):
    # Synthetic sentences whose last word is determined by the word three positions earlier.
    habitats = {"cat": "house", "fish": "water", "bird": "tree", "horse": "field"}

    def make_text(seed, habitat_by_animal):
        animals = random.Random(seed).choices(list(habitats), k=40)
        return " ".join(
            f"{animal} in the {habitat_by_animal[animal]}" for animal in animals
        )

    swapped_habitats = dict(zip(habitats, reversed(habitats.values())))
    texts = [
        make_text("new", habitats),
        make_text("new", swapped_habitats),
        *EDGE_CASE_TEXTS * 2,
    ]
    docs = documents(
        spark, [*texts, *(make_text(seed, habitats) for seed in range(600))]
    ).repartition(3)
    codec = bpe.BpeCodec(bpe.tokenizer_path())
    docs = materialize(
        lm_scoring.with_subwords(
            with_conflicting_columns(docs, "subwords", "score"), codec
        )
    )
    is_training = docs.doc_id >= len(texts)
    architecture = Architecture(windows_per_batch=8)
    model = lm_scoring.train_attention(
        docs.where(is_training), codec.size, architecture
    )

    scored_df = lm_scoring.score_with_attention(docs.where(~is_training), model)
    correct_row, swapped_row, *edge_case_rows = sorted(scored_df.collect())
    # Perplexity is 4^(1/4) if only the animal is unpredictable, and 2 if its habitat is too.
    assert correct_row.perplexity < 1.6 and swapped_row.perplexity > 3
    assert all(-math.inf < row.score < 0 for row in edge_case_rows)
    assert (edge_case_rows[0].n_subwords, edge_case_rows[-1].n_subwords) == (1, 60_001)
    scores = [row.score for row in edge_case_rows]
    assert scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[len(EDGE_CASE_TEXTS) :], rel=1e-5
    )


@pytest.mark.parametrize(
    "max_broadcast_words, trained", [(10**6, 30), (40, 30), (0, 30), (40, 0)]
)
def test_unigram_scores_match_brute_force(spark, max_broadcast_words, trained):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed).title() for seed in range(40))]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[20])]

    def tokenize(text):
        return [*re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()), "end"]

    counts = Counter(token for text in texts[:trained] for token in tokenize(text))
    total = counts.total()

    def compute_expected(text):
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((c + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for c in token_counts
        )
        return len(token_counts), sum(c > 0 for c in token_counts), total, score

    docs = with_conflicting_columns(
        table(spark, "documents", rows), "word", "rare", "n_tokens"
    )
    model = unigram.count_words(documents(spark, texts[:trained]))
    scored_rows = unigram.score_with_unigrams(
        docs, model, 0.1, max_broadcast_words
    ).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert row[2:] == pytest.approx(
            compute_expected(dict(rows)[row.doc_id]), rel=1e-9
        )
