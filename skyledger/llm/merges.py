"""Vectorised byte-pair encoding using speculative tokenization and verification.

Greedy longest match proposes a word's tokens. A sequence is the word's encoding if and only if
every token encodes to itself and every adjacent pair encodes to that same pair (Berglund and van
der Merwe, "Formalizing BPE Tokenization", 2023). All pairs are checked in one batch, and only the
words that fail fall back to iterative merging.
"""

import heapq
from collections.abc import Sequence
from functools import cached_property

import numpy as np

from skyledger.llm.key_index import KeyIndex
from skyledger.llm.ragged import Ragged, sizes_to_offsets, concat_ranges

# Longer words would almost always fail verification and keep the array loops running for one row.
MAX_SPECULATIVE_LENGTH = 64

_NO_MERGE_RANK = 1 << 30


class MergeTable:
    """BPE merge rules for a vocabulary of `size` ids, as (left, right, result) in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], size: int):
        left, right, self._results = np.array(merges, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merges))
        self._size = size
        self._pairs = KeyIndex(left * size + right)
        self._parts = np.stack([left, right])
        self._born = np.full(size, -1)
        self._born[self._results] = ranks
        if (self._born[self._results] != ranks).any() or (
            self._born[self._parts] >= ranks
        ).any():
            raise ValueError(
                "every token must come from one merge, of tokens that came before"
            )
        self._build_trie(merges, self.compatible(left, right, before=ranks))

    def encode(self, words: Ragged) -> Ragged:
        """Encode words as token ids. Each word must be a non-empty row of single-character ids."""
        is_short = words.sizes <= MAX_SPECULATIVE_LENGTH
        short_idx = np.flatnonzero(is_short)
        long_idx = np.flatnonzero(~is_short)
        proposed = self.propose(words.take(short_idx))
        is_valid = self.verify(proposed)
        failed = short_idx[~is_valid]
        parts = [
            (short_idx[is_valid], proposed.take(np.flatnonzero(is_valid))),
            *(
                (failed[rows], tokens)
                for rows, tokens in self._merge_all(words.take(failed))
            ),
            (
                long_idx,
                Ragged.from_rows(
                    [self._merge_one(words[i].tolist()) for i in long_idx]
                ),
            ),
        ]
        sizes = np.zeros(len(words), np.int64)
        for rows, tokens in parts:
            sizes[rows] = tokens.sizes
        encoded = Ragged(np.empty(sizes.sum(), np.int64), sizes_to_offsets(sizes))
        for rows, tokens in parts:
            encoded.values[concat_ranges(encoded.bounds[rows], tokens.sizes)] = (
                tokens.values
            )
        return encoded

    def propose(self, words: Ragged) -> Ragged:
        """Tokenize each word by greedy longest match, from left to right."""
        characters = np.append(words.values, 0)
        token_ids = np.full(len(words.values), -1)
        start, end = words.bounds[:-1], words.bounds[1:]
        while len(start):
            state, position = characters[start], start + 1
            token_ids[start] = state
            active = np.arange(len(start))
            next_start = position.copy()
            while len(active):
                edge = self._edges.find(state * self._size + characters[position])
                advancing = np.flatnonzero((edge >= 0) & (position < end[active]))
                active = active[advancing]
                position = position[advancing] + 1
                edge = edge[advancing]
                state = edge + self._size
                token = self._token_after[edge]
                matches = np.flatnonzero(token >= 0)
                token_ids[start[active[matches]]] = token[matches]
                next_start[active[matches]] = position[matches]
            start = next_start[next_start < end]
            end = end[next_start < end]
        return words.holding(token_ids).where(token_ids >= 0)

    def verify(self, tokens: Ragged) -> np.ndarray:
        """Return a mask of the words whose adjacent tokens are all compatible."""
        pair_idx = np.flatnonzero(np.diff(tokens.owners) == 0)
        conflicts = pair_idx[
            ~self.compatible(tokens.values[pair_idx], tokens.values[pair_idx + 1])
        ]
        return np.bincount(tokens.owners[conflicts], minlength=len(tokens)) == 0

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        before: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Check that no merge with a rank below `before` would cross each token pair's boundary.

        The merges that built both tokens are undone in reverse order. The tokens exposed at the
        boundary must not merge earlier than the merge just undone. Ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        rows = np.arange(len(left))
        while len(rows):
            crosses_boundary = self._ranks(left, right) < before
            is_compatible[rows[crosses_boundary]] = False
            left_rank = self._born[left]
            right_rank = self._born[right]
            max_rank = np.maximum(left_rank, right_rank)
            split_left = left_rank > right_rank
            active = np.flatnonzero(~crosses_boundary & (max_rank >= 0))
            rows = rows[active]
            max_rank = max_rank[active]
            split_left = split_left[active]
            left = np.where(split_left, self._parts[1, max_rank], left[active])
            right = np.where(split_left, right[active], self._parts[0, max_rank])
            before = max_rank + ~split_left
        return is_compatible

    def _build_trie(
        self, merges: Sequence[tuple[int, int, int]], reachable: np.ndarray
    ) -> None:
        """Build a character trie of every token that the encoder can produce.

        The state after the first character is that character's id. Edge `i` leads to `size + i`.
        """
        token_chars = {
            token: [token] for token in np.flatnonzero(self._born < 0).tolist()
        }
        edges, tokens = {}, {}
        for (left, right, token), is_reachable in zip(merges, reachable):
            if is_reachable and left in token_chars and right in token_chars:
                state, *rest = token_chars[token] = (
                    token_chars[left] + token_chars[right]
                )
                for character in rest:
                    edge = edges.setdefault(state * self._size + character, len(edges))
                    state = self._size + edge
                tokens[edge] = token
        self._edges = KeyIndex(list(edges))
        self._token_after = np.array(
            [tokens.get(edge, -1) for edge in range(len(edges))], int
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.find(left * self._size + right)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)

    def _merge_all(self, words: Ragged) -> list[tuple[np.ndarray, Ragged]]:
        """Apply each word's lowest-rank merge until none remain. Return (rows, tokens) pairs.

        Words are batched into a matrix by token count. Each merge moves a word to the batch with
        one token fewer.
        """
        results = []
        max_length = words.sizes.max(initial=0)
        rows = np.empty(0, np.int64)
        tokens = ranks = np.empty((0, max_length), np.int64)
        for size in range(max_length, 0, -1):
            new_rows = np.flatnonzero(words.sizes == size)
            new_ids = words.take(new_rows).values.reshape(-1, size)
            new_ranks = np.full(new_ids.shape, _NO_MERGE_RANK)
            new_ranks[:, :-1].flat = self._ranks(
                new_ids[:, :-1].ravel(), new_ids[:, 1:].ravel()
            )
            rows = np.concatenate([rows, new_rows])
            tokens, ranks = np.concatenate([tokens, new_ids]), np.concatenate(
                [ranks, new_ranks]
            )

            column = ranks.argmin(axis=1)
            merge_idx = np.arange(len(rows)) * size + column
            can_merge = ranks.ravel()[merge_idx] < _NO_MERGE_RANK
            finished = tokens[~can_merge]
            results.append((rows[~can_merge], Ragged.from_matrix(finished)))

            rows, column, merge_idx = (
                rows[can_merge],
                column[can_merge],
                merge_idx[can_merge],
            )
            tokens, ranks = tokens.ravel(), ranks.ravel()
            tokens[merge_idx], ranks[merge_idx] = (
                self._results[ranks[merge_idx]],
                _NO_MERGE_RANK,
            )
            with_prev = merge_idx[column > 0]
            with_next = merge_idx[column < size - 2]
            ranks[with_prev - 1] = self._ranks(tokens[with_prev - 1], tokens[with_prev])
            ranks[with_next] = self._ranks(tokens[with_next], tokens[with_next + 2])
            keep_mask = np.repeat(can_merge, size)
            keep_mask[merge_idx + 1] = False
            tokens, ranks = (
                arr[keep_mask].reshape(len(rows), size - 1) for arr in (tokens, ranks)
            )
        return results

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.keys.tolist())}

    def _merge_one(self, tokens: list[int]) -> list[int]:
        """Encode a single word of any length in O(n log n), using a heap over a linked list."""
        count = len(tokens)
        prev_idx = list(range(-1, count))
        next_idx = list(range(1, count + 1))
        heap = []

        def get_merge_rank(position: int) -> int | None:
            if position < 0 or tokens[position] is None or next_idx[position] == count:
                return None
            return self._rank_of.get(
                tokens[position] * self._size + tokens[next_idx[position]]
            )

        def push_candidate(position: int) -> None:
            if (rank := get_merge_rank(position)) is not None:
                heapq.heappush(heap, (rank, position))

        for position in range(count):
            push_candidate(position)
        while heap:
            rank, position = heapq.heappop(heap)
            if get_merge_rank(position) == rank:
                tokens[position], tokens[next_idx[position]] = (
                    int(self._results[rank]),
                    None,
                )
                next_idx[position] = next_idx[next_idx[position]]
                prev_idx[next_idx[position]] = position
                push_candidate(prev_idx[position])
                push_candidate(position)
        return [token for token in tokens if token is not None]
