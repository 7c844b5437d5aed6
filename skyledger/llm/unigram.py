"""A smoothed word unigram model built from corpus-wide counts, used as a baseline for other models.

The vocabulary grows with the corpus, so it is kept as a DataFrame. Only the most frequent words are
broadcast. They cover most of any text and include every hot key; the rest are looked up by a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import Annotator, annotate_all, map_chunks, sanitize_text
from skyledger.llm.key_index import KeyIndex
from skyledger.llm.rows import text_hash
from skyledger.llm.words import hash_whitespace_tokens
from skyledger.session import materialize, scratch_tables

SMOOTHING = 0.1
MAX_BROADCAST_WORDS = 1 << 20

_WORDS_PER_FLUSH = 1 << 22


@dataclass(frozen=True)
class WordCounts:
    """A materialized table of `count` per `word` hash, and the number of texts counted."""

    words: DataFrame
    texts: int


def count_words(docs: DataFrame) -> WordCounts:
    """Count words across all texts, splitting on ASCII whitespace and lowercasing A-Z."""
    partial_counts = map_chunks(
        docs.select(sanitize_text()), _partial_word_counts, "word long, count long"
    )
    word_counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    return WordCounts(materialize(word_counts), docs.count())


class UnigramModel:
    """Scores texts in two steps: `matcher` looks up frequent words, then `scores` joins the rest.

    A text's tokens are its words plus an end-of-text token, so a null text has one token.
    `base_score` is the sum over tokens of log10((c + s) / (N + s (V + 1))), where s is `smoothing`,
    c is the token's count, N (`train_tokens`) is the total token count and V is the vocabulary
    size. `n_known` is the number of tokens with c > 0.
    """

    def __init__(
        self,
        counts: WordCounts,
        smoothing: float = SMOOTHING,
        max_broadcast_words: int = MAX_BROADCAST_WORDS,
    ):
        count_bucket = F.floor(F.log2("count")).alias("level")
        aggregations = (F.count("*").alias("words"), F.sum("count").alias("tokens"))
        histogram = (
            counts.words.groupBy(count_bucket).agg(*aggregations).toArrow().to_pandas()
        )
        histogram = histogram.sort_values("level", ascending=False)
        broadcast_buckets = histogram[
            histogram["words"].cumsum() <= max_broadcast_words
        ]
        is_frequent = count_bucket.isin(broadcast_buckets["level"].tolist())
        self._smoothing = smoothing
        self._texts = counts.texts
        self._tokens = int(histogram["tokens"].sum()) + counts.texts
        self._distinct = int(histogram["words"].sum()) + (counts.texts > 0)
        self._rare_words = counts.words.where(~is_frequent)

        frequent = counts.words.where(is_frequent).toArrow()
        gains = np.log10(1 + frequent["count"].to_numpy() / smoothing)
        match_words = partial(
            _match_frequent, KeyIndex(frequent["word"].to_numpy()), gains
        )
        self.matcher = Annotator(
            match_words, "n_words long, known long, gain double, rare array<long>"
        )

    def scores(self, matched: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return `passthrough_cols` plus `n_tokens`, `n_known`, `train_tokens` and `base_score`.

        `matched` must be materialized, with the output columns of `matcher` and a unique `row` id.
        """
        smoothing, n_texts = self._smoothing, self._texts
        rare_stats = (
            matched.select("row", F.explode("rare").alias("word"))
            .join(self._rare_words, "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log10(1 + F.col("count") / smoothing)).alias("rare_gain"),
            )
        )
        # Score every token as out-of-vocabulary, then add each known token's gain over that score.
        oov_log_prob = math.log10(
            smoothing / (self._tokens + smoothing * (self._distinct + 1))
        )
        n_tokens = F.col("n_words") + 1
        n_known = F.col("known") + F.zeroifnull("rare_known") + int(n_texts > 0)
        gain = (
            F.col("gain")
            + F.zeroifnull("rare_gain")
            + math.log10(1 + n_texts / smoothing)
        )
        return matched.join(rare_stats, "row", "left").select(
            *passthrough_cols,
            n_tokens.alias("n_tokens"),
            n_known.alias("n_known"),
            F.lit(self._tokens).cast("long").alias("train_tokens"),
            (n_tokens * oov_log_prob + gain).alias("base_score"),
        )


def score_with_unigrams(
    docs: DataFrame,
    counts: WordCounts,
    smoothing: float = SMOOTHING,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return `doc_id`, `text_hash` and the `UnigramModel` scores for each document."""
    model = UnigramModel(counts, smoothing, max_broadcast_words)
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", text_hash(), "text"
    )
    with scratch_tables(docs.sparkSession) as store:
        matched = store(annotate_all(texts, model.matcher).drop("text"))
        return materialize(model.scores(matched, "doc_id", "text_hash"))


def _partial_word_counts(pieces: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Pre-aggregate counts a few million words at a time to reduce shuffling of frequent words."""
    buffer, buffered_words = [], 0
    for batch in pieces:
        buffer.append(hash_whitespace_tokens(batch["text"]).values.view(np.int64))
        if (buffered_words := buffered_words + len(buffer[-1])) >= _WORDS_PER_FLUSH:
            yield np.unique(np.concatenate(buffer), return_counts=True)
            buffer, buffered_words = [], 0
    if buffer:
        yield np.unique(np.concatenate(buffer), return_counts=True)


def _match_frequent(frequent: KeyIndex, gains: np.ndarray, texts: pa.Array) -> tuple:
    words = hash_whitespace_tokens(texts)
    words = words.holding(words.values.view(np.int64))
    indices = frequent.find(words.values)
    matched = words.holding(indices).where(indices >= 0)
    rare_words = words.where(indices < 0).to_lists()
    return words.sizes, matched.sizes, matched.totals(gains[matched.values]), rare_words
