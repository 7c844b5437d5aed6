"""Hierarchical softmax: an exact softmax over a large vocabulary, factorized over a Huffman tree.

Based on Morin and Bengio, "Hierarchical Probabilistic Neural Network Language Model" (2005). A
token's probability is the product of the branch probabilities on its path, so the token
probabilities sum to one.
"""

import heapq
import math
from itertools import pairwise

import numpy as np

from skyledger.llm.kernels import (
    ALL_ROWS,
    LOG_E,
    Workspace,
    fill_unnormalized_softmax,
    row_sums,
    sort_with_indices,
    stack_sum,
)
from skyledger.llm.ragged import sizes_to_offsets

_UNUSED_SHARE = math.exp(-40)
_ROWS_PER_TILE = 24
_ROWS_PER_ROOT_TILE = 128


class TokenTree:
    """A Huffman tree that places tokens with high `counts` near the root.

    `leaves` maps each token to its left-to-right leaf index, with a final entry for the padding
    token -1. The tree is canonical: leaf depth never increases from left to right, so the leaves
    that reach a given depth form a prefix. `levels` holds their path steps at each depth, root
    last, encoded as `node * branching + branch`. `log_priors` holds the log probability of each
    node's branches, estimated from the counts alone.
    """

    def __init__(self, counts: np.ndarray, branching: int):
        self.size, self.branching = len(counts), branching
        ascending_order = np.argsort(counts, kind="stable")
        self.leaves = np.append(np.argsort(ascending_order), self.size).astype(np.int32)
        # Only the first, deepest node may have unused branches.
        num_unused = (1 - self.size) % (branching - 1)
        weights = np.append(np.zeros(num_unused), counts[ascending_order])
        node_weights = np.zeros(0)
        positions = np.zeros(0, np.int64)
        self.levels, branch_probs = [positions], []
        for num_leaves in reversed(_leaves_per_depth(weights, branching)):
            branch_weights = np.append(
                node_weights, weights[len(positions) :][:num_leaves]
            ).reshape(-1, branching)
            positions = np.append(
                positions // branching, len(node_weights) + np.arange(num_leaves)
            )
            node_weights = branch_weights.sum(axis=1)
            self.levels.append(len(branch_probs) * branching + positions[num_unused:])
            branch_probs.extend(branch_weights / node_weights[:, None])
        branch_probs[0][:num_unused] = _UNUSED_SHARE
        self.log_priors = np.log(branch_probs).astype(np.float32)
        self.root = len(branch_probs) - 1
        self.first_branches = self.levels[-1].take(self.leaves, mode="clip") % branching


def _leaves_per_depth(weights: np.ndarray, branching: int) -> np.ndarray:
    """Count the Huffman tree's leaves at each depth from 1. `weights` must be sorted ascending."""
    heap = [(weight, leaf) for leaf, weight in enumerate(weights.tolist())]
    nodes = {}
    while len(heap) > 1:
        child_weights, children = zip(*(heapq.heappop(heap) for _ in range(branching)))
        node = len(weights) + len(nodes)
        nodes[node] = list(children)
        heapq.heappush(heap, (sum(child_weights), node))
    depths = np.zeros(len(weights) + len(nodes), np.int64)
    for node, children in reversed(nodes.items()):
        depths[children] = depths[node] + 1
    return np.bincount(depths[: len(weights)])[1:]


class TreeSoftmax:
    """Computes each target's probability from its row of `states` and per-node weight matrices.

    A target of -1 marks padding. The root is evaluated for all rows in one batch. Sorting the rows
    by leaf groups their remaining steps by node. These groups are padded to fixed-size tiles, so a
    single batched matrix multiplication covers all non-root nodes.
    """

    def __init__(
        self,
        tree: TokenTree,
        matrices: np.ndarray,
        states: np.ndarray,
        targets: np.ndarray,
        workspace: Workspace,
    ):
        self._tree = tree
        self._states = states
        self._targets = targets
        self._space = workspace
        leaves, order = sort_with_indices(tree.leaves.take(targets), tree.size)
        *self._reaching, num_scored = leaves.searchsorted(
            list(map(len, tree.levels))
        ).tolist()
        self._deep = order[: self._reaching[-1]]
        self._padding = order[num_scored:]
        steps = np.concatenate(
            [
                level.take(leaves[:count])
                for level, count in zip(tree.levels, self._reaching)
            ]
        )
        nodes = steps // tree.branching
        is_boundary = np.ones(len(nodes) + 1, bool)
        is_boundary[1:-1] = nodes[1:] != nodes[:-1]
        (boundaries,) = is_boundary.nonzero()
        self._nodes = nodes.take(boundaries[:-1])
        self._root, self._matrices = matrices[tree.root], matrices.take(
            self._nodes, axis=0
        )

        group_sizes = boundaries[1:] - boundaries[:-1]
        self._tiles = (group_sizes + (_ROWS_PER_TILE - 1)) // _ROWS_PER_TILE
        self._owners = np.arange(len(group_sizes)).repeat(self._tiles)
        self._last_tiles = self._tiles.cumsum() - 1
        self._is_filled = np.ones((len(self._owners), _ROWS_PER_TILE), bool)
        last_rows = (group_sizes[:, None] - 1) % _ROWS_PER_TILE
        self._is_filled[self._last_tiles] = np.arange(_ROWS_PER_TILE) <= last_rows
        (self._slots,) = self._is_filled.ravel().nonzero()
        self._sources = np.zeros(self._is_filled.size, np.intp)
        self._sources[self._slots] = np.concatenate(
            [order[:count] for count in self._reaching]
        )
        self._chosen = (self._slots - nodes) * tree.branching + steps

    def log_probabilities(self, rows: int) -> np.ndarray:
        """Return the summed log probability of each group of `rows` consecutive targets."""
        log_probs = self._first_steps().log_probabilities()
        log_probs[self._padding] = 0
        non_root_log_probs = self._later_steps().log_probabilities()
        log_probs[self._deep] += self._summed_over_depths(non_root_log_probs)
        return row_sums(log_probs.reshape(-1, rows)).ravel()

    def gradients(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (state gradients, node ids, node gradients) for the summed log probabilities.

        The state gradients overwrite the states in place.
        """
        workspace = self._space
        non_root_softmax = self._later_steps()
        tile_grads = non_root_softmax.by_matrices(self._is_filled).reshape(
            -1, self._root.size
        )
        # Most nodes have one tile. For the rest, sum the tiles by multiplying with a 0/1 matrix.
        node_grads = np.empty((len(self._nodes) + 1, self._root.size), tile_grads.dtype)
        tile_grads.take(self._last_tiles, 0, node_grads[:-1], "clip")
        (multi_tile,) = (self._tiles > 1).nonzero()
        node_grads[multi_tile] = (self._owners == multi_tile[:, None]).astype(
            tile_grads.dtype
        ) @ tile_grads
        slot_grads = non_root_softmax.by_inputs(
            workspace.take("matrices", self._matrices.mT, self._owners)
        )

        # Targets with no steps below the root point to a trailing row of zeros.
        step_grads = workspace.array("total", len(self._slots) + 1, slot_grads.shape[1])
        self._summed_over_depths(
            slot_grads.take(self._slots, 0, step_grads[:-1], "clip")
        )
        step_grads[-1] = 0
        grad_indices = np.full(len(self._states), len(self._slots))
        grad_indices[self._deep] = np.arange(
            len(self._slots) - len(self._deep), len(self._slots)
        )

        root_softmax = self._first_steps()
        node_grads[-1] = stack_sum(root_softmax.by_matrices(self._targets >= 0)).ravel()
        state_grads = root_softmax.by_inputs(self._root.T.copy())
        state_grads += workspace.take("scores", step_grads, grad_indices)
        nodes = np.append(self._nodes, self._tree.root)
        return state_grads, nodes, node_grads.reshape(-1, *self._root.shape)

    def _first_steps(self) -> "_Choices":
        rows = len(self._states)
        branching = self._tree.branching
        inputs = self._states.reshape(
            -1, math.gcd(rows, _ROWS_PER_ROOT_TILE), len(self._root)
        )
        target_indices = self._tree.first_branches.take(self._targets)
        target_indices += np.arange(0, rows * branching, branching)
        return _Choices(
            inputs, self._root * LOG_E, ALL_ROWS, target_indices, self._space
        )

    def _later_steps(self) -> "_Choices":
        inputs = self._space.take(
            "rows", self._states, self._sources.reshape(-1, _ROWS_PER_TILE)
        )
        matrices = self._space.take("matrices", self._matrices * LOG_E, self._owners)
        return _Choices(inputs, matrices, self._slots, self._chosen, self._space)

    def _summed_over_depths(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-step values of each row that has non-root steps. Overwrites `values`."""
        *deeper_levels, total = (
            values[start:end]
            for start, end in pairwise(sizes_to_offsets(self._reaching))
        )
        for level_values in deeper_levels:
            total[: len(level_values)] += level_values
        return total


class _Choices:
    """Row-wise softmax of `inputs @ matrices / LOG_E`, with flat `target_indices` for `rows`."""

    def __init__(
        self,
        inputs: np.ndarray,
        matrices: np.ndarray,
        rows: np.ndarray | slice,
        target_indices: np.ndarray,
        workspace: Workspace,
    ):
        self._inputs = inputs
        self._chosen = target_indices
        self._space = workspace
        self._cells = workspace.array("scores", *inputs.shape[:2], matrices.shape[-1])
        self._sums = fill_unnormalized_softmax(self._cells, inputs, matrices)
        self._chosen_sums = self._sums.ravel()[rows]

    def log_probabilities(self) -> np.ndarray:
        """Return the targets' log probabilities, with an epsilon to avoid log(0) on underflow."""
        probs = self._cells.take(self._chosen) / self._chosen_sums
        return np.log(probs + np.finfo(probs.dtype).tiny)

    def by_matrices(self, valid_mask: np.ndarray) -> np.ndarray:
        """Return each tile's matrix gradient. Overwrites the softmax buffer with logit gradients."""
        np.subtract.at(self._cells.reshape(-1), self._chosen, self._chosen_sums)
        self._cells *= valid_mask.reshape(self._sums.shape) / -self._sums
        num_tiles, _, width = self._inputs.shape
        tile_grads = self._space.array(
            "matrices", num_tiles, width, self._cells.shape[2]
        )
        return np.matmul(self._inputs.mT, self._cells, out=tile_grads)

    def by_inputs(self, transposed_matrices: np.ndarray) -> np.ndarray:
        """Return the gradient with respect to each input row, overwriting the inputs in place.

        Must be called after `by_matrices`. `transposed_matrices` must be in base e.
        """
        input_grads = np.matmul(self._cells, transposed_matrices, out=self._inputs)
        return input_grads.reshape(-1, input_grads.shape[2])
