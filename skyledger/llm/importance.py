"""Select documents similar to a target corpus using importance resampling.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Target
and raw text are each modelled as a bag of hashed unigrams and bigrams. A document's importance
weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and
taking the top k samples k documents without replacement, in proportion to their weights.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import annotate, sum_partition_arrays, sanitize_text
from skyledger.llm.ragged import Ragged, sizes_to_offsets
from skyledger.llm.rows import ROW_KEY, text_hash, uniform, get_valid_labels
from skyledger.llm.words import (
    ALPHANUMERIC_OR_PUNCTUATION,
    get_bucket_ids,
    shingles,
    tokenize,
)
from skyledger.operators import merge
from skyledger.operators.percentiles import with_cumulative_counts
from skyledger.session import materialize

_REPEAT_TOKEN_HASH = 1 << 63
# Log weights are binned on an asinh scale, which limits any corpus to a few thousand bins.
_BINS_PER_UNIT = 128


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target probability to raw probability for each n-gram hash bucket."""

    log_ratios: np.ndarray
    target_counts: np.ndarray | None = None

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray]:
        """Return the log importance weight of each text, or 0 if it has no tokens."""
        features = _hash_ngrams(texts, len(self.log_ratios).bit_length() - 1)
        return (
            sum(ngrams.totals(self.log_ratios[ngrams.values]) for ngrams in features),
        )

    def held_out(self, texts: pa.Array) -> tuple[np.ndarray]:
        """Return the leave-one-out log weight of each text from the target corpus."""
        num_buckets = len(self.log_ratios)
        features = _hash_ngrams(texts, num_buckets.bit_length() - 1)
        keys = np.concatenate(
            [ngrams.owners * num_buckets + ngrams.values for ngrams in features]
        )
        keys, counts = np.unique(keys, return_counts=True)
        text_idx, bucket = np.divmod(keys, num_buckets)
        sizes = sum(ngrams.sizes for ngrams in features)
        terms = counts * (
            self.log_ratios[bucket] + np.log1p(-counts / self.target_counts[bucket])
        )
        norm_correction = sizes * np.log1p(-sizes / self.target_counts.sum())
        return (np.bincount(text_idx, terms, len(texts)) - norm_correction,)


def fit_importance(
    raw: DataFrame, target: DataFrame, bucket_bits: int = 13, smoothing: float = 1.0
) -> ImportanceModel:
    """Fit a model on each input's distinct `text`s, hashing n-grams into 2^`bucket_bits` buckets.

    The target model gets an average of `smoothing` pseudocounts per bucket, following the raw
    distribution. A small target therefore gives conservative weights, and an empty one gives every
    document a weight of 1.
    """
    raw_counts, target_counts = (
        sum_partition_arrays(
            _deduplicate_texts(docs),
            partial(_count_ngrams, bucket_bits),
            (1 << bucket_bits,),
        )
        for docs in (raw, target)
    )
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    smoothed = target_counts + smoothing * len(raw_probs) * raw_probs
    return ImportanceModel(np.log(smoothed / smoothed.sum() / raw_probs), smoothed)


def resample(
    docs: DataFrame, model: ImportanceModel, k: int, seed: int = 0
) -> DataFrame:
    """Return `doc_id`, `log_weight`, `gumbel_key`, `kept` and `text_hash` for each document.

    An exact distributed ranking marks the top `k` keys as `kept`. The noise is a hash of the seed,
    id and text, so sampling is deterministic. Only duplicate rows tie, and they are kept or
    rejected together. Null or empty text has a log weight of 0. Other input columns are ignored.
    """
    return _flag_top_k(_compute_gumbel_keys(docs, model, seed), k)


def resample_for_quality(
    docs: DataFrame, labels: DataFrame, margin: float = 2.0
) -> DataFrame:
    """Resample with the documents labelled `quality` = 1 as the target corpus.

    The sample size covers the estimated number of good texts and all their duplicates. Labelled
    texts contribute their label to the estimate. Unlabelled texts contribute the positive rate of
    labelled texts with a similar weight, plus `margin` standard errors so that sampling error does
    not discard clean text. If there are no labels, all documents are kept.
    """
    labels = materialize(get_valid_labels(docs, labels, "quality"))
    num_labelled, num_good = labels.agg(F.count("*"), F.count_if("label")).first()
    good_ids = merge.with_join_hint(labels.where("label").select("doc_id"), num_good)
    target = docs.join(good_ids, "doc_id", "left_semi")
    model = fit_importance(docs, target)
    keyed_docs = _compute_gumbel_keys(docs, model)
    # Use leave-one-out weights, since target texts would otherwise outscore other good texts.
    held_out = annotate(
        target.select(text_hash(), "text"), model.held_out, "held_out double"
    )
    texts = (
        keyed_docs.join(merge.with_join_hint(labels, num_labelled), "doc_id", "left")
        .groupBy("text_hash", "log_weight")
        .agg(
            F.count("*").alias("rows"), F.avg(F.col("label").cast("int")).alias("label")
        )
        .join(held_out.drop("text").distinct(), "text_hash", "left")
    )
    return _flag_top_k(keyed_docs, _estimate_good_row_count(materialize(texts), margin))


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return distinct `text`s, shuffling only duplicated ones if their hashes can be broadcast."""
    texts = docs.select(text_hash(), sanitize_text())
    dup_hashes = materialize(
        texts.groupBy("text_hash").count().where("count > 1").drop("count")
    )
    dup_hashes = merge.with_join_hint(dup_hashes, dup_hashes.count())
    unique, dups = (
        texts.join(dup_hashes, "text_hash", how) for how in ("left_anti", "left_semi")
    )
    return unique.union(dups.distinct()).select("text")


def _compute_gumbel_keys(
    docs: DataFrame, model: ImportanceModel, seed: int = 0
) -> DataFrame:
    weighted = annotate(
        docs.select("doc_id", text_hash(), "text"), model, "log_weight double"
    )
    key = F.col("log_weight") - F.log(-F.log(uniform(F.lit(seed), *ROW_KEY)))
    return materialize(weighted.select(*ROW_KEY, "log_weight", key.alias("gumbel_key")))


def _flag_top_k(keyed_docs: DataFrame, k: int) -> DataFrame:
    histogram = keyed_docs.groupBy(
        F.lit(0).alias("corpus"), F.col("gumbel_key").alias("value")
    )
    ranked = with_cumulative_counts(
        histogram.agg(F.count("*").alias("frequency")), ["corpus"]
    )
    num_above = F.col("total") - F.col("below") - F.col("frequency")
    (threshold,) = ranked.where(num_above < k).agg(F.min("value")).first()
    kept = F.col("gumbel_key") >= (math.inf if threshold is None else threshold)
    return keyed_docs.select(
        "doc_id", "log_weight", "gumbel_key", kept.alias("kept"), "text_hash"
    )


def _estimate_good_row_count(texts: DataFrame, margin: float) -> int:
    """Estimate the number n of good distinct texts, and count the rows of the top n by weight."""
    counts = F.sum("rows"), F.count("*"), F.count_if(F.isnull("label"))
    weights, row_counts, text_counts, unlabelled = _aggregate_by_weight_bin(
        texts, F.col("log_weight"), *counts
    )
    examples = texts.where(F.isnotnull("label"))
    weight = F.coalesce("held_out", "log_weight")
    label_bins, good, labelled = _aggregate_by_weight_bin(
        examples, weight, F.sum("label"), F.count("*")
    )
    if not len(label_bins):
        return int(row_counts.sum())
    nearest = np.searchsorted(-(label_bins[:-1] + label_bins[1:]) / 2, -weights)
    estimated_good = math.ceil(
        good.sum()
        + _isotonic_upper_bounds(good, labelled, margin)[nearest] @ unlabelled
    )
    return math.ceil(
        np.interp(
            estimated_good, sizes_to_offsets(text_counts), sizes_to_offsets(row_counts)
        )
    )


def _aggregate_by_weight_bin(
    texts: DataFrame, log_weight: Column, *aggregates: Column
) -> np.ndarray:
    """Return a row of bin log weights in descending order, followed by one row per aggregate."""
    midpoint = F.sinh(F.round(F.asinh(log_weight) * _BINS_PER_UNIT) / _BINS_PER_UNIT)
    bins = sorted(texts.groupBy(midpoint).agg(*aggregates).collect(), reverse=True)
    return np.array(bins, float).reshape(-1, 1 + len(aggregates)).T


def _isotonic_upper_bounds(
    successes: np.ndarray, trials: np.ndarray, margin: float
) -> np.ndarray:
    """Return each bin's `_wilson_upper_bound` after isotonic regression.

    Adjacent bins are pooled until their success rates are strictly decreasing.
    """
    pools = []
    for positives, total in zip(successes, trials):
        width = 1
        while pools and pools[-1][0] * total <= positives * pools[-1][1]:
            positives, total, width = map(
                sum, zip(pools.pop(), (positives, total, width))
            )
        pools.append((positives, total, width))
    bounds = [
        _wilson_upper_bound(positives, total, margin) for positives, total, _ in pools
    ]
    return np.repeat(bounds, [width for *_, width in pools])


def _wilson_upper_bound(successes: float, trials: float, margin: float) -> float:
    """Return the upper bound of the Wilson score interval for a proportion."""
    spread = margin * math.sqrt(
        successes * (trials - successes) / trials + margin**2 / 4
    )
    return (successes + margin**2 / 2 + spread) / (trials + margin**2)


def _hash_ngrams(texts: pa.Array, bits: int) -> list[Ragged]:
    """Return each text's unigram and bigram bucket ids, using words and punctuation as tokens.

    A token equal to the previous one is replaced by a sentinel hash. This makes repetition a single
    learnable feature instead of a different rare bigram for every word.
    """
    tokens = tokenize(texts.to_pylist(), ALPHANUMERIC_OR_PUNCTUATION).hashes()
    tokens.values[tokens.repeats_previous()] = _REPEAT_TOKEN_HASH
    ngrams_by_order = (tokens, shingles(tokens, 2))
    return [
        ngrams.holding(get_bucket_ids(ngrams.values, bits))
        for ngrams in ngrams_by_order
    ]


def _count_ngrams(
    bits: int, pieces: Iterator[pa.RecordBatch], counts: np.ndarray
) -> None:
    for batch in pieces:
        for ngrams in _hash_ngrams(batch["text"], bits):
            np.add.at(counts, ngrams.values, 1.0)
