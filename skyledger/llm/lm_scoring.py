"""Score texts with a self-attention language model trained on the corpus itself.

Training uses local SGD: in each round, every partition trains a model replica on its portion of the
round's documents, and the replicas are averaged. Each training document is in exactly one round.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.attention import Architecture, AttentionModel
from skyledger.llm.batches import (
    Annotator,
    annotate,
    annotate_all,
    sum_partition_arrays,
)
from skyledger.llm.bpe import ENCODING_CHUNK_BYTES, BpeCodec
from skyledger.llm.ragged import Ragged

_UNSEEN_PSEUDOCOUNT = 0.01


def make_subword_annotator(codec: BpeCodec) -> Annotator:
    """Create the annotator used by `with_subwords`, so it can run in a single pass with others."""
    return Annotator(
        partial(_pack_subwords, codec), "subwords binary", ENCODING_CHUNK_BYTES
    )


def with_subwords(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Add a binary `subwords` column of packed token ids. Null text produces no tokens.

    Materialize the result first, since training reads it several times. The ids compress poorly.
    """
    return annotate_all(docs, make_subword_annotator(codec))


def train_attention(
    docs: DataFrame,
    vocabulary_size: int,
    architecture: Architecture = Architecture(),
    rounds: int = 3,
    epochs: int = 1,
    seed: int = 0,
) -> AttentionModel:
    """Train on the `subwords` of `docs` for `epochs` epochs, averaging `rounds` times per epoch.

    If `docs` is empty, the model gives every token the same probability. The weights depend on the
    partitioning but are unaffected by task retries.
    """
    texts = docs.select("subwords")
    counts = sum_partition_arrays(
        texts, partial(_count_tokens, vocabulary_size), (vocabulary_size + 1,)
    )
    model = AttentionModel.from_counts(counts + _UNSEEN_PSEUDOCOUNT, architecture, seed)
    round_id = F.pmod(F.xxhash64("subwords", F.lit(seed)), F.lit(rounds))
    for step in range(epochs * rounds):
        round_texts = texts.where(round_id == step % rounds)
        totals = sum_partition_arrays(
            round_texts,
            partial(_train_replica, model, seed + step),
            (model.state.size + 1,),
        )
        if num_tokens := totals[-1]:
            model.state += totals[:-1].reshape(model.state.shape) / num_tokens
    return model


def score_with_attention(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add `score` (log10 probability of the `subwords` sequence), `n_subwords` and `perplexity`.

    The end-of-text token is scored and counted, so empty and null texts also get a score.
    """
    schema = "score double, n_subwords long, perplexity double"
    return annotate(docs, partial(_score, model), schema, F.col("subwords"))


def _pack_subwords(codec: BpeCodec, texts: pa.Array) -> tuple[pa.Array]:
    ids = codec.encode(texts)
    return (ids.holding(ids.values.astype(np.min_scalar_type(codec.size))).to_binary(),)


def _unpack_subwords(subwords: pa.Array, vocabulary_size: int) -> Ragged:
    return Ragged.from_binary(subwords, np.min_scalar_type(vocabulary_size))


def _count_tokens(
    vocabulary_size: int, pieces: Iterator[pa.RecordBatch], counts: np.ndarray
) -> None:
    for batch in pieces:
        ids = _unpack_subwords(batch["subwords"], vocabulary_size)
        counts[:-1] += np.bincount(ids.values, minlength=vocabulary_size)
        counts[-1] += len(ids)


def _train_replica(
    model: AttentionModel,
    seed: int,
    pieces: Iterator[pa.RecordBatch],
    totals: np.ndarray,
) -> None:
    """Train a replica and write its token-weighted deltas, then its token count, to `totals`."""
    replica = model.copy()
    rng = np.random.default_rng(seed)
    num_tokens = 0
    for batch in pieces:
        ids = _unpack_subwords(batch["subwords"], model.tree.size - 1)
        replica.train(ids, rng)
        num_tokens += len(ids.values) + len(ids)
    changed = np.flatnonzero(replica.state != model.state)
    totals[changed] = (
        replica.state.take(changed) - model.state.take(changed)
    ) * num_tokens
    totals[-1] = num_tokens


def _score(model: AttentionModel, subwords: pa.Array) -> tuple:
    ids = _unpack_subwords(subwords, model.tree.size - 1)
    log_probs = model.log_probabilities(ids)
    return log_probs / math.log(10), ids.sizes + 1, np.exp(-log_probs / (ids.sizes + 1))
