"""A toxicity classifier with a counterfactual fairness penalty on identity terms.

The model is a sparse logistic regression on binary word, prefix and bigram features. Every
labelled sentence that mentions an identity group is paired with the same sentence about other
groups, and the squared difference of their logits is added to the loss (Garg et al.,
"Counterfactual Fairness in Text Classification through Robustness", 2019). This keeps mentions of
frequently targeted groups from becoming a toxicity signal themselves.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import annotate, map_chunks, sanitize_text
from skyledger.llm.key_index import KeyIndex
from skyledger.llm.ragged import Ragged, sizes_to_offsets
from skyledger.llm.rows import sample_labelled_docs, get_valid_labels
from skyledger.llm.words import ALPHANUMERIC, shingles, tokenize
from skyledger.session import scratch_tables

# Terms for identity groups. Terms in the same row are interchangeable within a sentence.
IDENTITY_TERMS = (
    ("man", "woman", "boy", "girl"),
    ("men", "women", "boys", "girls"),
    ("male", "female", "transgender", "trans", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "christian",
        "catholic",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "christians",
        "catholics",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    ("black", "white", "asian", "latino", "hispanic", "arab", "african", "european"),
    ("american", "mexican", "chinese", "indian", "japanese", "russian"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)

# Prefix features let the model generalize across inflections of a word.
_PREFIX_LENGTHS = (4, 5, 6)
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_WORD_PATTERN = re.compile(r"[^\W_]+")
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Training uses at most `max_examples` labelled documents and the `max_features` features most
    significantly associated with the label. `sparsity` controls the L1 penalty and `fairness` the
    counterfactual penalty; 0 disables the penalty.
    """

    max_examples: int = 20_000
    max_features: int = 2048
    sparsity: float = 8.0
    fairness: float = 1.0
    sweeps: int = 60
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    features: KeyIndex
    weights: np.ndarray
    bias: float

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray]:
        """Return the probability that each text is toxic, assuming equal class priors."""
        feature_indices = _lookup_feature_indices(self.features, texts.to_pylist())
        return (
            _sigmoid(
                self.bias + feature_indices.totals(self.weights[feature_indices.values])
            ),
        )


def generate_counterfactuals(
    text: str, terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, list[str]]]:
    """For each identity term in each sentence, yield the sentence and its term-swapped variants."""
    group_by_term = {term: group for group in terms for term in group}
    for sentence in _SENTENCE_PATTERN.findall(text.casefold()):
        words = _WORD_PATTERN.findall(sentence)
        for term in sorted(group_by_term.keys() & words):
            substitutes = (other for other in group_by_term[term] if other != term)
            yield sentence, [
                " ".join(other if w == term else w for w in words)
                for other in substitutes
            ]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the 0/1 label `toxic`. With one class or no examples, all texts score the same.

    Feature counts and the counterfactual penalty are aggregated in Spark. The data collected to the
    driver is bounded by `max_examples` times `max_features`, and by `max_features` squared.
    """
    sample = sample_labelled_docs(
        docs, get_valid_labels(docs, labels, "toxic"), config.max_examples
    )
    with scratch_tables(docs.sparkSession) as store:
        sample = store(sample.select("doc_id", "label", sanitize_text()))
        features, g_statistics = _select_features(sample, config.max_features)
        examples = annotate(sample, partial(_featurize, features), "present array<int>")
        examples = examples.drop("text").toArrow().sort_by("doc_id")
        compute_entries = partial(
            _counterfactual_penalty_entries, features, config.identity_terms
        )
        entries = map_chunks(
            sample.select("text"),
            compute_entries,
            "row int, column int, product double",
        )
        entries = entries.groupBy("row", "column").sum("product").toArrow()
    penalty = np.zeros((len(features), len(features)))
    row, column, product = (col.to_numpy() for col in entries.columns)
    penalty[row, column] = config.fairness * product
    # Less significant features get stronger L1 and L2 regularization.
    l1_penalty = (config.sparsity / g_statistics) ** 2
    penalty = penalty + np.diag(1 / g_statistics)
    feature_indices = Ragged.from_lists(examples["present"].combine_chunks())
    is_toxic = examples["label"].to_numpy()
    weights, bias = _coordinate_descent(
        feature_indices, is_toxic, l1_penalty, penalty, config.sweeps
    )
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(
        KeyIndex(features.keys[nonzero]), weights[nonzero], bias - _log_odds(is_toxic)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a `score` from 0 to 1, and `predicted`: 1 if the score is at least `threshold`, else 0.

    Features are binary and position-independent, so a long text does not dilute an insult. A null
    or empty text gets the same score as a text with none of the model's features.
    """
    scored = annotate(docs, model, "score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _hash_features(texts: list[str]) -> Iterator[Ragged]:
    words = tokenize([text.casefold() for text in texts], ALPHANUMERIC)
    word_hashes = words.hashes()
    yield word_hashes
    yield shingles(word_hashes, 2)
    for length in _PREFIX_LENGTHS:
        prefix_hashes = words.hashes(length).where(words.lengths.values >= length)
        yield prefix_hashes.holding(~prefix_hashes.values)


def _lookup_feature_indices(features: KeyIndex, texts: list[str]) -> Ragged:
    """Return the sorted indices into `features` of the features present in each text."""
    flat_indices, width = [], len(features) + 1
    for hashes in _hash_features(texts):
        indices = features.find(hashes.values)
        matched = hashes.holding(indices).where(indices >= 0)
        flat_indices.append(matched.owners * width + matched.values)
    rows, positions = np.divmod(np.unique(np.concatenate(flat_indices)), width)
    return Ragged(positions, sizes_to_offsets(np.bincount(rows, minlength=len(texts))))


def _featurize(features: KeyIndex, texts: pa.Array) -> tuple[pa.Array]:
    return (_lookup_feature_indices(features, texts.to_pylist()).to_lists(),)


def _select_features(sample: DataFrame, limit: int) -> tuple[KeyIndex, np.ndarray]:
    """Return the top features by likelihood-ratio test (G-test), and their test statistics."""
    num_examples, num_toxic = sample.agg(F.count("*"), F.count_if("label")).first()

    def log_likelihood(positives: Column, total: Column) -> Column:
        """Return the Bernoulli log likelihood of the labels at their observed positive rate."""
        terms = (
            count * F.log(F.try_divide(count, total))
            for count in (positives, total - positives)
        )
        return sum(map(F.zeroifnull, terms))

    schema = "feature long, texts long, toxic long"
    counts = (
        map_chunks(
            sample.select("label", "text"), _count_features, schema, piece_size=1 << 20
        )
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    )
    ll_present = log_likelihood(F.col("toxic"), F.col("texts"))
    ll_absent = log_likelihood(
        num_toxic - F.col("toxic"), num_examples - F.col("texts")
    )
    g_statistic = 2 * (
        ll_present + ll_absent - log_likelihood(F.lit(num_toxic), F.lit(num_examples))
    )
    candidates = counts.select("feature", g_statistic.alias("evidence")).where(
        "evidence > 1"
    )
    top_features = (
        candidates.orderBy(F.desc("evidence"), "feature").limit(limit).toArrow()
    )
    return (
        KeyIndex(top_features["feature"].to_numpy()),
        top_features["evidence"].to_numpy(),
    )


def _count_features(pieces: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in pieces:
        labels = batch["label"].to_numpy(zero_copy_only=False)
        for hashes in map(Ragged.distinct, _hash_features(batch["text"].to_pylist())):
            codes, unique_hashes = pd.factorize(hashes.values.view(np.int64))
            toxic_counts = np.bincount(
                codes[labels[hashes.owners]], minlength=len(unique_hashes)
            )
            yield unique_hashes, np.bincount(codes), toxic_counts


def _counterfactual_penalty_entries(
    features: KeyIndex, terms: Sequence[Sequence[str]], pieces: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield the nonzero entries of P, where w'Pw sums each sentence's mean squared logit change."""
    penalty = np.zeros((len(features), len(features)))
    for batch in pieces:
        for text in batch["text"].to_pylist():
            for sentence, counterfactuals in generate_counterfactuals(text, terms):
                original, *variants = _lookup_feature_indices(
                    features, [sentence, *counterfactuals]
                )
                for variant in variants:
                    changed = np.setxor1d(original, variant, assume_unique=True)
                    signs = np.where(np.isin(changed, variant), 1.0, -1.0)
                    penalty[np.ix_(changed, changed)] += np.outer(signs, signs) / len(
                        variants
                    )
    rows, columns = np.nonzero(penalty)
    yield rows, columns, penalty[rows, columns]


def _coordinate_descent(
    feature_indices: Ragged,
    labels: np.ndarray,
    l1_penalty: np.ndarray,
    penalty: np.ndarray,
    max_iter: int,
) -> tuple[np.ndarray, float]:
    """Minimize log loss + l1_penalty |w| + w' penalty w with clipped per-weight Newton steps."""
    rows_by_feature = feature_indices.owners[
        np.argsort(feature_indices.values, kind="stable")
    ]
    rows_by_feature = Ragged(
        rows_by_feature,
        sizes_to_offsets(
            np.bincount(feature_indices.values, minlength=len(l1_penalty))
        ),
    )
    weights = np.zeros(len(l1_penalty))
    bias = _log_odds(labels)
    logits = np.zeros(len(labels))
    for _ in range(max_iter):
        prev_weights = weights.copy()
        for feature, rows in enumerate(rows_by_feature):
            probs = _sigmoid(bias + logits[rows])
            weight = weights[feature]
            gradient = (probs - labels[rows]).sum() + 2 * penalty[feature] @ weights
            if weight or abs(gradient) > l1_penalty[feature]:
                hessian = (
                    probs @ (1 - probs) + 2 * penalty[feature, feature] + _TOLERANCE
                )
                new_weight = weight - gradient / hessian
                new_weight = math.copysign(
                    max(abs(new_weight) - l1_penalty[feature] / hessian, 0), new_weight
                )
                weights[feature] = min(max(new_weight, weight - 1), weight + 1)
                logits[rows] += weights[feature] - weight
        # Two featureless pseudo-examples, one per class, keep the bias finite.
        probs = _sigmoid(bias + np.append(logits, [0, 0]))
        bias -= np.clip((probs.sum() - labels.sum() - 1) / (probs @ (1 - probs)), -1, 1)
        if np.allclose(weights, prev_weights, rtol=0, atol=_TOLERANCE):
            break
    return weights, float(bias)


def _log_odds(labels: np.ndarray) -> float:
    return math.log((labels.sum() + 1) / ((~labels).sum() + 1))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
