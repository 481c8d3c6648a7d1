"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is the encoding of its word if and only if every adjacent pair is the encoding of its own
concatenation (Berglund and van der Merwe, 2023). Words are therefore tokenized by greedy longest match, all adjacent
pairs are validated in one batch, and only words with an invalid pair fall back to sequential merging.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from itertools import chain, pairwise

import numpy as np
import pandas as pd

from flagfall.llm.workers import offsets_of, concat_ranges

_NO_MERGE = np.iinfo(np.int64).max
_NUM_CODE_POINTS = 0x110000


class _PairTable:
    """A vectorized lookup table from id pairs to integers."""

    def __init__(self, entries: Mapping[tuple[int, int], int], default: int):
        self._keys = pd.Index(
            [left << 32 | right for left, right in entries], dtype=np.int64
        )
        self._values = np.array([*entries.values(), default])

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(left << 32 | right)]


class MergeRules:
    """A BPE vocabulary, its merges in rank order, and the end-of-word ``suffix``.

    Out-of-vocabulary characters are dropped.
    """

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        suffix: str = "",
    ):
        self._merges = {
            (vocabulary[left], vocabulary[right]): (rank, vocabulary[left + right])
            for rank, (left, right) in enumerate(merges)
        }
        self._rank = _PairTable(
            {pair: rank for pair, (rank, _) in self._merges.items()}, _NO_MERGE
        )
        # Token id of each character within a word (row 0) and at the end of a word (row 1).
        self._symbols = np.full((2, _NUM_CODE_POINTS), -1, np.int32)
        for token, token_id in vocabulary.items():
            for at_end, ending in enumerate(("", suffix)):
                if token and token[1:] == ending:
                    self._symbols[at_end, ord(token[0])] = token_id
        # Rank, left input and right input of the merge that produces each token.
        self._born, self._left, self._right = np.full(
            (3, max(vocabulary.values()) + 1), -1
        )
        for (left, right), (rank, token_id) in self._merges.items():
            self._born[token_id], self._left[token_id], self._right[token_id] = (
                rank,
                left,
                right,
            )
        self._child, self._token_at = self._trie(self._spellings())

    def _spellings(self) -> dict[int, tuple[int, ...]]:
        """Map each candidate token to its symbols. Only tokens that encode to themselves are candidates."""
        token_symbols = {
            symbol: (symbol,) for symbol in self._symbols[self._symbols >= 0].tolist()
        }
        merged = np.flatnonzero(self._born >= 0)
        merged = merged[np.argsort(self._born[merged])]
        rank = self._born[merged]
        left = self._left[merged]
        right = self._right[merged]
        # The pair check is valid only if each token comes from a single merge, ranked after the merges of its inputs.
        if (
            len(merged) == len(self._merges)
            and (np.maximum(self._born[left], self._born[right]) < rank).all()
        ):
            valid = self.compatible(left, right, rank)
            for token_id, first, second in zip(
                merged[valid].tolist(), left[valid].tolist(), right[valid].tolist()
            ):
                if first in token_symbols and second in token_symbols:
                    token_symbols[token_id] = (
                        token_symbols[first] + token_symbols[second]
                    )
        return token_symbols

    @staticmethod
    def _trie(
        token_symbols: Mapping[int, Sequence[int]],
    ) -> tuple[_PairTable, np.ndarray]:
        edges, terminal_nodes = {}, []
        for symbols in token_symbols.values():
            node = 0
            for symbol in symbols:
                node = edges.setdefault((node, symbol), len(edges) + 1)
            terminal_nodes.append(node)
        token_by_node = np.full(len(edges) + 1, -1)
        token_by_node[terminal_nodes] = list(token_symbols)
        return _PairTable(edges, 0), token_by_node

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE,
    ) -> np.ndarray:
        """Return a mask of the token pairs that form with no merge across their boundary before ``rank_limit``.

        The merges that produced the tokens are undone in reverse order. At each step, the two subtokens at the
        boundary must not have a merge that would take priority over the one just undone.
        """
        is_compatible = np.ones(len(left), dtype=bool)
        pairs = np.arange(len(left))
        while len(pairs):
            unmerged = self._rank(left, right) >= rank_limit
            is_compatible[pairs[~unmerged]] = False
            active = np.flatnonzero(
                unmerged & (np.maximum(self._born[left], self._born[right]) >= 0)
            )
            pairs = pairs[active]
            left = left[active]
            right = right[active]
            undo_left = self._born[left] > self._born[right]
            # Equal-rank merges apply left to right, so a boundary merge wins ties only against the right token.
            rank_limit = np.where(undo_left, self._born[left], self._born[right] + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_compatible

    def _propose(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token id at each position where a greedy longest match starts, and -1 elsewhere."""
        candidates = np.full(len(symbols), -1)
        starts, ends = offsets[:-1], offsets[1:]
        while len(unfinished := np.flatnonzero(starts < ends)):
            starts = starts[unfinished]
            ends = ends[unfinished]
            words = np.arange(len(starts))
            nodes = np.zeros(len(starts), np.int64)
            pos = starts
            match_ends = starts + 1
            while len(words):
                nodes = self._child(nodes, symbols[pos])
                pos = pos + 1
                hits = np.flatnonzero(self._token_at[nodes] >= 0)
                candidates[starts[words[hits]]], match_ends[words[hits]] = (
                    self._token_at[nodes[hits]],
                    pos[hits],
                )
                active = np.flatnonzero((nodes > 0) & (pos < ends[words]))
                words = words[active]
                nodes = nodes[active]
                pos = pos[active]
            starts = match_ends
        return candidates

    def merge_exactly(self, tokens: list[int]) -> list[int]:
        """Apply merges to one word, lowest rank first. A token merged into its left neighbour is replaced with -1."""
        get_merge, size = self._merges.get, len(tokens)
        queue = [
            (merge, pos)
            for pos, merge in enumerate(map(get_merge, pairwise(tokens)))
            if merge
        ]
        heapq.heapify(queue)
        tokens.append(-1)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        while queue:
            merge, pos = heapq.heappop(queue)
            right_pos = next_pos[pos]
            if get_merge((tokens[pos], tokens[right_pos])) is merge:
                tokens[pos], tokens[right_pos] = merge[1], -1
                next_pos[pos] = successor = next_pos[right_pos]
                prev_pos[successor] = pos
                if merge := get_merge((tokens[prev_pos[pos]], tokens[pos])):
                    heapq.heappush(queue, (merge, prev_pos[pos]))
                if merge := get_merge((tokens[pos], tokens[successor])):
                    heapq.heappush(queue, (merge, pos))
        return tokens[:size]

    def encode(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the offsets of the word boundaries."""
        offsets = offsets_of(np.fromiter(map(len, words), np.int64, len(words)))
        is_word_end = np.zeros(offsets[-1] + 1, np.int8)
        is_word_end[offsets] = 1
        symbols = self._symbols[
            is_word_end[1:], np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        ]
        offsets = offsets_of(symbols >= 0)[offsets]
        symbols = symbols[symbols >= 0].astype(np.int64)

        tokens = self._propose(symbols, offsets)
        pos = np.flatnonzero(tokens >= 0)
        word_idx = np.searchsorted(offsets, pos, "right") - 1
        pair_idx = np.flatnonzero(word_idx[1:] == word_idx[:-1])
        failed = np.unique(
            word_idx[
                pair_idx[
                    ~self.compatible(tokens[pos[pair_idx]], tokens[pos[pair_idx + 1]])
                ]
            ]
        )

        starts = offsets[failed]
        ends = offsets[failed + 1]
        symbol_list = symbols.tolist()
        reencoded = (
            self.merge_exactly(symbol_list[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        )
        tokens[concat_ranges(starts, ends - starts)] = np.fromiter(
            chain.from_iterable(reencoded), np.int64
        )
        return tokens[tokens >= 0], offsets_of(tokens >= 0)[offsets]
