"""An Elias-Fano n-gram trie (Pibiri and Venturini, 2017) with vectorized construction and lookup.

Each level has three parts. ``pointers`` holds the offset of each parent node's first child. ``words`` holds the child
word ids, each offset by the last entry before its sibling group so that the whole level is monotonically increasing.
``codes`` holds the quantized node values. A child is found by a successor search for its id relative to that entry.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from flagfall.llm.succinct import EliasFano, PackedInts, read_structures
from flagfall.llm.workers import offsets_of, run_starts

_LEVEL_PARTS = (EliasFano, EliasFano, PackedInts, PackedInts)
_PATHS_AT_ONCE = 1 << 14


class TrieLevel(NamedTuple):
    """The sorted nodes of one level: ``parent`` index in the previous level, ``word`` id and n-gram ``count``."""

    parent: np.ndarray
    word: np.ndarray
    count: np.ndarray


def _sort_keys(paths: np.ndarray) -> np.ndarray:
    """Bit-pack each path into an order-preserving integer key, replacing prefixes with ranks if it would overflow."""
    keys = np.zeros(len(paths), np.int64)
    for words in paths.T:
        bits = int(words.max(initial=0)).bit_length()
        if int(keys.max(initial=0)).bit_length() + bits > 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys <<= bits
        keys |= words
    return keys


def sum_counts_by_path(rows: np.ndarray) -> np.ndarray:
    """Group ``rows`` by path and sum the counts in the last column. The result is sorted by path."""
    keys = _sort_keys(rows[:, :-1])
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    aggregated = rows.take(order[starts], axis=0)
    aggregated[:, -1] = np.add.reduceat(rows[:, -1][order], starts)
    return aggregated


def build_trie_levels(rows: np.ndarray) -> list[TrieLevel]:
    """Build the trie levels from ``rows``, each a path of word ids followed by a count."""
    *columns, counts = sum_counts_by_path(rows).T
    levels = []
    is_node_start = np.arange(len(counts)) == 0
    for words in columns:
        is_parent_start = is_node_start.copy()
        is_node_start[1:] |= words[1:] != words[:-1]
        starts = np.flatnonzero(is_node_start)
        levels.append(
            TrieLevel(
                np.cumsum(is_parent_start[starts]) - 1,
                words[starts],
                np.add.reduceat(counts, starts),
            )
        )
    return levels


class NgramTrie:
    """A trie of the given ``depth``, read in place from a buffer produced by :meth:`encode`."""

    def __init__(self, buffer: memoryview, depth: int):
        parts = read_structures(buffer, *_LEVEL_PARTS * depth)
        parts_per_level = len(_LEVEL_PARTS)
        self._levels = [
            parts[start : start + parts_per_level]
            for start in range(0, len(parts), parts_per_level)
        ]

    @staticmethod
    def encode(levels: Sequence[TrieLevel], values: Sequence[np.ndarray]) -> bytes:
        """Serialize the trie ``levels`` with the given integer node ``values`` for each level."""
        parts, num_parents = [], 1
        for level, level_values in zip(levels, values):
            gaps = np.diff(level.word, prepend=0)
            first_children = run_starts(level.parent)
            gaps[first_children] = level.word[first_children] + 1
            bias = -level_values.min(initial=0, keepdims=True)
            parts += map(
                EliasFano.encode,
                map(
                    offsets_of, (np.bincount(level.parent, minlength=num_parents), gaps)
                ),
            )
            parts += map(PackedInts.encode, (level_values + bias, bias))
            num_parents = len(level.word)
        return b"".join(parts)

    def sums_along(self, paths: np.ndarray) -> np.ndarray:
        """Sum the node values along the longest matching prefix of each path of word ids."""
        # Batch paths with similar prefixes for locality, so each search reads only a small range of every level.
        sums = np.empty(len(paths), np.int64)
        order = np.argsort(paths[:, 0] << 24 | paths[:, 1] & 0xFFFFFF)
        for start in range(0, len(paths), _PATHS_AT_ONCE):
            rows = order[start : start + _PATHS_AT_ONCE]
            sums[rows] = self._descend(paths.take(rows, axis=0))
        return sums

    def _descend(self, paths: np.ndarray) -> np.ndarray:
        (sums, nodes), rows = np.zeros((2, len(paths)), np.int64), np.arange(len(paths))
        for column, (pointers, words, codes, bias) in zip(paths.T, self._levels):
            # Consecutive paths with the same node and target word share one lookup.
            runs = run_starts(nodes, target_words := column[rows])
            first_child, end = pointers[nodes[runs] + np.array([[0], [1]])]
            # `words` has a leading zero, so child i is stored at entry i + 1 and entry i is its predecessor.
            entry, is_match = words.successors(
                words[first_child] + target_words[runs] + 1
            )
            children = np.repeat(
                np.where(is_match & (entry <= end), entry - 1, -1),
                np.diff(runs, append=len(rows)),
            )
            rows = rows[children >= 0]
            nodes = children[children >= 0]
            sums[rows] += codes[nodes] - bias[0]
        return sums
