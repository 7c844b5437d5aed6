"""A small causal self-attention language model over token ids, in NumPy.

The model has one block of masked, scaled attention with a learned relative position bias and a
residual connection, followed by a hierarchical softmax. With a single head, the key and value
projections can be absorbed into the query and output projections, so the embeddings serve as keys
and values. The model is small enough to train on every token of a corpus using CPUs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from skyledger.llm.kernels import (
    ALL_ROWS,
    LOG_E,
    Workspace,
    add_rows,
    fill_unnormalized_softmax,
    row_sums,
    sort_with_indices,
    stack_sum,
    stack_matmul,
    sum_matrix_products,
)
from skyledger.llm.ragged import Ragged, sizes_to_offsets, concat_ranges
from skyledger.llm.token_tree import TokenTree, TreeSoftmax

_PADDING_ID = -1

# Number of windows per scoring pass and per attention block. Both are sized for the CPU cache.
# Unlike the training batch size, they do not affect the result.
_WINDOWS_PER_PASS = 768
_WINDOWS_PER_BLOCK = 128


@dataclass(frozen=True)
class Architecture:
    """Model dimensions and training hyperparameters.

    Windows of `window` tokens start every `stride` tokens. Each predicts only its last `stride`
    positions, so every token is predicted once, with more than `window - stride` tokens of context.
    """

    width: int = 16
    window: int = 32
    stride: int = 24
    branching: int = 16
    windows_per_batch: int = 256
    learning_rate: float = 0.2

    def __post_init__(self):
        if not 0 < self.stride < self.window:
            raise ValueError("stride must be positive and less than window")


class AttentionModel:
    """An attention language model that uses the last vocabulary id as both BOS and EOS.

    `state` holds all learned values: one row of weights and one row of accumulated squared
    gradients for AdaGrad. This allows the states of models trained in parallel to be averaged.
    """

    def __init__(
        self, sizes: Architecture, tree: TokenTree, state: np.ndarray | None = None
    ):
        self.sizes, self.tree = sizes, tree
        shapes = {
            "embedding": (tree.size, sizes.width),
            "query": (sizes.width, sizes.width),
            "distance": (sizes.window,),
            "output": (sizes.width, sizes.width),
            "nodes": (len(tree.log_priors), sizes.width, tree.branching),
        }
        ends = np.cumsum([math.prod(shape) for shape in shapes.values()])
        state = np.zeros((2, ends[-1]), np.float32) if state is None else state
        # An unpickled array has its own dtype object, which disables NumPy's fast paths.
        self.state = state.view(state.dtype.name)
        self.weights, self._squares = (
            {
                name: part.reshape(shapes[name])
                for name, part in zip(shapes, np.split(row, ends))
            }
            for row in self.state
        )
        self.space = Workspace(self.state.dtype)
        positions = np.arange(sizes.window)
        self._distances = np.maximum(positions[-sizes.stride :, None] - positions, 0)

    def __reduce__(self):
        return AttentionModel, (self.sizes, self.tree, self.state)

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, sizes: Architecture, seed: int
    ) -> "AttentionModel":
        """Initialize a model to predict tokens in proportion to their positive `counts`."""
        model = cls(sizes, TokenTree(counts, sizes.branching))
        rng = np.random.default_rng(seed)
        for name in ("embedding", "query", "output"):
            model.weights[name][:] = rng.normal(0, 0.1, model.weights[name].shape)
        # Start with large output weights and a recency bias; otherwise attention is slow to train.
        model.weights["output"][:] = 2 * np.linalg.qr(model.weights["output"]).Q
        model.weights["distance"][:] = -4 * np.log1p(np.arange(sizes.window) / 4)
        model.weights["nodes"][:, 0] = model.tree.log_priors
        return model

    def copy(self) -> "AttentionModel":
        state = Workspace(self.state.dtype).copy("state", self.state)
        return AttentionModel(self.sizes, self.tree, state)

    def windows(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray, Ragged]:
        """Return inputs and targets, one row per sliding window, and each text's row indices.

        A text's targets are its tokens followed by EOS. Its first window is left-padded with BOS.
        """
        window = self.sizes.window
        stride = self.sizes.stride
        boundary_id = self.tree.size - 1
        offsets = sizes_to_offsets(texts.sizes // stride + 1)
        rows = Ragged(np.arange(offsets[-1]), offsets)
        starts = offsets[:-1] * stride
        targets = np.full(offsets[-1] * stride, _PADDING_ID, np.int32)
        targets[concat_ranges(starts, texts.sizes)] = texts.values
        targets[starts + texts.sizes] = boundary_id
        shifts = (window - stride) * np.arange(len(texts) + 1)
        padded = np.full(len(targets) + shifts[-1], boundary_id, np.int32)
        padded[concat_ranges(starts + shifts[1:] + 1, texts.sizes)] = texts.values
        inputs = sliding_window_view(padded, window)[
            rows.values * stride + shifts[rows.owners]
        ]
        return inputs, targets.reshape(-1, stride), rows

    def log_probabilities(self, texts: Ragged) -> np.ndarray:
        """Return the natural log probability of each text, including its EOS token."""
        inputs, targets, rows = self.windows(texts)
        batches = _slices(len(inputs), _WINDOWS_PER_PASS)
        scores = [
            ForwardPass(self, inputs[b], targets[b]).per_window() for b in batches
        ]
        return rows.totals(np.concatenate(scores))

    def train(self, texts: Ragged, rng: np.random.Generator) -> None:
        """Run one AdaGrad epoch over the windows of `texts`, in random order."""
        inputs, targets, rows = self.windows(texts)
        order = rng.permutation(rows.values)
        inputs = inputs.take(order, axis=0)
        targets = targets.take(order, axis=0)
        for batch in _slices(len(order), self.sizes.windows_per_batch):
            gradients = ForwardPass(self, inputs[batch], targets[batch]).gradients()
            for name, (indices, gradient) in gradients.items():
                scale = np.square(gradient)
                np.add(add_rows(self._squares[name], indices, scale), 1, out=scale)
                gradient *= self.sizes.learning_rate
                gradient /= np.sqrt(scale, out=scale)
                add_rows(self.weights[name], indices, gradient)

    def reach(self) -> np.ndarray:
        """Return exp(position bias) per query and key, masked to 0 unless the key is earlier.

        The residual already carries the current token. Unmasked, attention would learn only that.
        """
        return np.exp(self.weights["distance"])[self._distances] * (self._distances > 0)

    def per_distance(self, values: np.ndarray) -> np.ndarray:
        """Sum a (query, key) matrix of values by relative distance."""
        return np.bincount(self._distances.ravel(), values.ravel())


class ForwardPass:
    """A forward pass over a batch of windows. Scores or gradients can be read only once.

    Its buffers belong to the model's workspace, so the model's next pass invalidates it.
    """

    def __init__(self, model: AttentionModel, inputs: np.ndarray, targets: np.ndarray):
        self._model = model
        self._inputs = inputs.astype(np.intp)
        weights = model.weights
        sizes = model.sizes
        space = model.space
        self._query = weights["query"] / sizes.width
        self._odds = space.array("odds", *targets.shape, sizes.window)
        self._scale = space.array("scale", *targets.shape, 1)
        self._attended = space.array("attended", *targets.shape, sizes.width)
        states = space.array("states", *targets.shape, sizes.width)

        query = self._query * LOG_E
        bias_factors = space.copy("reach", model.reach())
        for block, context, keys in self._blocks():
            residual = space.copy("own", context[:, -sizes.stride :])
            exp_scores = self._odds[block]
            queries = stack_matmul(residual, query, self._attended[block])
            self._scale[block] = 1 / fill_unnormalized_softmax(
                exp_scores, queries, keys, bias_factors
            )
            attended = np.matmul(exp_scores, context, out=queries)
            attended *= self._scale[block]
            projected = stack_matmul(attended, weights["output"], states[block])
            projected += residual
            # A constant feature turns the first row of each node's matrix into its bias.
            projected[..., 0] = 1
        states = states.reshape(targets.size, -1)
        self._softmax = TreeSoftmax(
            model.tree, weights["nodes"], states, targets.ravel(), space
        )

    def per_window(self) -> np.ndarray:
        """Return the total log probability of each window's targets."""
        return self._softmax.log_probabilities(self._model.sizes.stride)

    def gradients(self) -> dict[str, tuple[np.ndarray | slice, np.ndarray]]:
        """Return the affected row indices and log-likelihood gradient for each weight array."""
        model, sizes = self._model, self._model.sizes
        grad_states, nodes, grad_nodes = self._softmax.gradients()
        grad_states[:, 0] = 0
        grad_states = grad_states.reshape(self._attended.shape)
        grad_context = model.space.array("total", *self._inputs.shape, sizes.width)
        block_grads = [
            self._backward(
                block, context, keys, grad_states[block], grad_context[block]
            )
            for block, context, keys in self._blocks()
        ]
        grad_query, grad_scores, grad_output = map(sum, zip(*block_grads))
        return {
            "embedding": _sum_by_token(self._inputs, grad_context, model.space),
            "nodes": (nodes, grad_nodes),
            "query": (ALL_ROWS, grad_query / sizes.width),
            "distance": (ALL_ROWS, model.per_distance(grad_scores)),
            "output": (ALL_ROWS, grad_output),
        }

    def _blocks(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the slice, embeddings and transposed embeddings for each block of windows."""
        space = self._model.space
        embedding = self._model.weights["embedding"]
        for block in _slices(len(self._inputs), _WINDOWS_PER_BLOCK):
            context = space.take("rows", embedding, self._inputs[block])
            yield block, context, space.copy("matrices", context.mT)

    def _backward(
        self,
        block: slice,
        context: np.ndarray,
        keys: np.ndarray,
        grad_states: np.ndarray,
        grad_context: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fill a block's `grad_context` and return its summed query, score and output gradients.

        Buffers that are no longer needed are reused for later results to keep them in the cache.
        """
        weights = self._model.weights
        space = self._model.space
        stride = self._model.sizes.stride
        residual = space.copy("own", context[:, -stride:])
        exp_scores = self._odds[block]
        attended = self._attended[block]
        grad_output = sum_matrix_products(attended, grad_states)

        grad_weighted_sum = space.array("by_total", *grad_states.shape)
        stack_matmul(grad_states, weights["output"].T.copy(), grad_weighted_sum)
        grad_weighted_sum *= self._scale[block]
        scratch = np.multiply(grad_weighted_sum, attended, out=attended)
        grad_scores = np.matmul(
            grad_weighted_sum, keys, out=space.array("scores", *exp_scores.shape)
        )
        grad_scores -= row_sums(scratch)
        grad_scores *= exp_scores
        np.matmul(exp_scores.mT, grad_weighted_sum, out=grad_context)

        grad_queries = np.matmul(grad_scores, context, out=grad_weighted_sum)
        grad_query = sum_matrix_products(residual, grad_queries)
        grad_states += stack_matmul(grad_queries, self._query.T.copy(), scratch)
        grad_context[:, -stride:] += grad_states
        queries = stack_matmul(residual, self._query, scratch)
        grad_context += np.matmul(grad_scores.mT, queries, out=context)
        return grad_query, stack_sum(grad_scores), grad_output


def _slices(length: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, length, size))


def _sum_by_token(
    tokens: np.ndarray, vectors: np.ndarray, space: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Group `vectors` by token and return the distinct tokens with their vector sums."""
    tokens, order = sort_with_indices(tokens.ravel(), int(tokens.max()))
    starts = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
    rows = space.take("rows", vectors.reshape(len(tokens), -1), order)
    # The reduction runs column by column, and a complex view halves the number of columns.
    sums = np.add.reduceat(rows.view(np.result_type(rows, 1j)), starts)
    return tokens[starts], sums.view(rows.dtype)
