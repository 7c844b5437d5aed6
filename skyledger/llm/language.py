"""Language identification for documents that may mix several languages.

Based on Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual
Documents" (2014). Each word is assumed to come from one language, with a likelihood given by its
character n-grams. Expectation-maximisation (EM) estimates a document's language proportions, and a
language is added to the document's set only if it raises the likelihood by more than a penalty.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import annotate, sum_partition_arrays, sanitize_text
from skyledger.llm.ragged import Ragged, sizes_to_offsets
from skyledger.llm.words import LETTERS, get_bucket_ids, mix64, shingles, tokenize

UNDETERMINED = "und"
MAX_LEARNED_LANGUAGES = 256

_NGRAM_ORDERS = (1, 2, 3, 4, 5)
# Fraction of each language's probability mass that is spread uniformly over all n-grams.
_SMOOTHING = 0.01
# Likelihood floor that limits how much one word, such as a name or a typo, can penalise a language.
_MIN_LIKELIHOOD = 1e-4


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of hashed n-grams, with one row per language and a final uniform row.

    The uniform row is the fallback for scripts that no learned language uses, reported as `und`.
    """

    languages: Sequence[str]
    log_probabilities: np.ndarray

    def likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, Ragged]:
        """Return each distinct word's relative likelihood per language and each text's word ids."""
        code_points, words = _distinct_words(texts)
        bits = self.log_probabilities.shape[1].bit_length() - 1
        scores = sum(
            ngrams.totals(self.log_probabilities.take(ngrams.values, axis=1))
            for ngrams in _hash_ngrams(code_points, bits)
        )
        # Each n-gram order covers the whole word, so average them to avoid overcounting evidence.
        scores = (scores - scores.max(axis=0)) / len(_NGRAM_ORDERS)
        return np.maximum(np.exp(scores), _MIN_LIKELIHOOD).astype(np.float32), words


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for selecting a document's language set.

    Candidates are ranked by their proportion in a mixture of all languages. Each additional
    language must raise the log likelihood by `penalty` times the log of the word count.
    """

    penalty: float = 2.0
    iterations: int = 8

    def proportions(self, likelihoods: np.ndarray, words: Ragged) -> np.ndarray:
        """Return a (language, text) matrix of proportions, with zeros for texts without words."""
        proportions = np.zeros((len(likelihoods), len(words)))
        text_idx = np.flatnonzero(words.sizes)
        words = words.take(text_idx)
        full_mixture, _ = self._maximise(likelihoods.take(words.values, axis=1), words)
        ranking = np.argsort(-full_mixture, axis=0, kind="stable")
        best_scores = np.full(len(text_idx), -np.inf)
        for k in range(1, len(likelihoods) + 1):
            top_k = ranking[:k]
            flat_idx = (
                np.repeat(top_k * likelihoods.shape[1], words.sizes, axis=1)
                + words.values
            )
            fitted, scores = self._maximise(likelihoods.take(flat_idx), words)
            scores -= self.penalty * k * np.log(words.sizes + 1)
            improved = np.flatnonzero(scores > best_scores)
            if not len(improved):
                break
            text_idx = text_idx[improved]
            words = words.take(improved)
            ranking = ranking[:, improved]
            best_scores = scores[improved]
            proportions[top_k[:, improved], text_idx] = fitted[:, improved]
        return proportions

    def _maximise(
        self, likelihoods: np.ndarray, words: Ragged
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run EM and return each text's mixture proportions and log likelihood."""

        def compute_weighted_likelihoods() -> np.ndarray:
            return likelihoods * np.repeat(
                proportions.astype(np.float32), words.sizes, axis=1
            )

        proportions = np.full((len(likelihoods), len(words)), 1 / len(likelihoods))
        for _ in range(self.iterations if len(likelihoods) > 1 else 0):
            responsibility = compute_weighted_likelihoods()
            responsibility /= responsibility.sum(axis=0)
            proportions = words.totals(responsibility)
            proportions /= proportions.sum(axis=0)
        return proportions, words.totals(
            np.log(compute_weighted_likelihoods().sum(axis=0))
        )


def fit_languages(docs: DataFrame, bucket_bits: int = 17) -> LanguageModel:
    """Fit a model by counting the n-grams of `text` in 2^`bucket_bits` hash buckets per `lang`.

    Skips rows whose language is null or `und`, and languages whose texts contain no letters. To
    bound the model size, raises `ValueError` for more than `MAX_LEARNED_LANGUAGES` languages.
    """
    lang = F.col("lang").cast("string")
    examples = docs.where(lang != UNDETERMINED).select(
        lang.alias("lang"), sanitize_text()
    )
    distinct_langs = examples.select("lang").distinct().limit(MAX_LEARNED_LANGUAGES + 1)
    languages = sorted(row.lang for row in distinct_langs.collect())
    if len(languages) > MAX_LEARNED_LANGUAGES:
        raise ValueError(
            f"lang holds more than {MAX_LEARNED_LANGUAGES} different values"
        )
    num_buckets = 1 << bucket_bits
    counts = sum_partition_arrays(
        examples, partial(_count_ngrams, languages), (len(languages), num_buckets)
    )
    observed = np.flatnonzero(counts.any(axis=1))
    frequencies = counts[observed] / counts[observed].sum(axis=1, keepdims=True)
    smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING / num_buckets
    probs = np.vstack([smoothed, np.full(num_buckets, 1 / num_buckets)])
    return LanguageModel(
        [languages[row] for row in observed], np.log(probs).astype(np.float32)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Add `lang_pred`, `score` and `languages`, a map of detected languages to their proportions.

    `lang_pred` is the learned language with the highest proportion, with ties broken
    alphabetically, and `score` is that proportion. Text that is null or has no letters gets `und`,
    0 and an empty map. If the model has no learned languages, all other texts are 100% `und`.
    """
    schema = "lang_pred string, score double, languages map<string,double>"
    return annotate(docs, partial(_identify, model, mixture), schema)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_proportion: float = 0.5,
) -> DataFrame:
    """Keep documents whose `wanted` languages total at least `min_proportion`, adding no columns.

    `wanted` defaults to all learned languages, which drops only texts that have no letters or are
    mostly in an unknown script. A model with no learned languages drops only the former.
    """
    if wanted is None:
        wanted = model.languages or [UNDETERMINED]
    predictions = identify_languages(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    proportions = F.map_values(
        F.map_filter("languages", lambda lang, _: lang.isin(*wanted))
    )
    total_proportion = F.aggregate(proportions, F.lit(0.0), lambda acc, x: acc + x)
    return predictions.where(total_proportion >= min_proportion).select("row.*")


def _identify(model: LanguageModel, mixture: MixtureConfig, texts: pa.Array) -> tuple:
    likelihoods, words = model.likelihoods(texts)
    proportions = mixture.proportions(likelihoods, words)
    names = np.array([*model.languages, UNDETERMINED], object)
    language_maps = [
        list(zip(names[column > 0], column[column > 0])) for column in proportions.T
    ]
    proportions[-1] = 0
    predicted = np.where(
        words.sizes > 0, names[proportions.argmax(axis=0)], UNDETERMINED
    )
    return predicted, proportions.max(axis=0), language_maps


def _distinct_words(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return the code points of each distinct word (a run of letters) and each text's word ids."""
    words = tokenize([text.lower() for text in texts.to_pylist()], LETTERS)
    hashes = words.hashes()
    word_ids, unique_hashes = pd.factorize(hashes.values)
    occurrence_idx = np.empty(len(unique_hashes), np.int64)
    occurrence_idx[word_ids] = np.arange(len(word_ids))
    return words.points.take(occurrence_idx), hashes.holding(word_ids)


def _hash_ngrams(code_points: Ragged, bits: int) -> Iterator[Ragged]:
    """Yield each word's n-gram bucket ids by order. For n > 1, both word ends are space-padded."""
    pad_positions = np.repeat(code_points.bounds, 2)[1:-1]
    padded = Ragged(
        np.insert(code_points.values, pad_positions, ord(" ")),
        sizes_to_offsets(code_points.sizes + 2),
    )
    unpadded, padded = (
        chars.holding(mix64(chars.values.astype(np.uint64)))
        for chars in (code_points, padded)
    )
    for order in _NGRAM_ORDERS:
        ngrams = shingles(padded, order) if order > 1 else unpadded
        yield ngrams.holding(get_bucket_ids(ngrams.values, bits))


def _count_ngrams(
    languages: list[str], pieces: Iterator[pa.RecordBatch], counts: np.ndarray
) -> None:
    num_buckets = counts.shape[1]
    for batch in pieces:
        code_points, words = _distinct_words(batch["text"])
        lang_ids = (
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy().astype(np.int64)
        )
        pairs, pair_counts = np.unique(
            words.values * len(counts) + lang_ids[words.owners], return_counts=True
        )
        pair_words, pair_langs = np.divmod(pairs, len(counts))
        for ngrams in _hash_ngrams(
            code_points.take(pair_words), num_buckets.bit_length() - 1
        ):
            flat_idx = pair_langs[ngrams.owners] * num_buckets + ngrams.values
            np.add.at(
                counts.reshape(-1), flat_idx, pair_counts.astype(float)[ngrams.owners]
            )
