"""Vectorised byte-pair encoding (BPE) merges over many words, stored as flat symbol arrays.

Each round selects the lowest-ranked pair in every word, taking the leftmost on ties. The selected
pairs are merged at once, the arrays are compacted, and words with no mergeable pair are removed.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

# Each merge in a word takes one round, so the cost is quadratic in word length. Words above this
# limit are merged with a heap instead, in the same merge order.
MAX_SYMBOLS_IN_ROUNDS = 256

_NO_RANK = np.iinfo(np.int32).max


class MergeTable:
    """Maps adjacent symbol pairs to a rank and merged symbol. Symbols are non-negative integers."""

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]):
        pairs = np.array(list(merges), np.int64).reshape(-1, 2)
        self._pairs = pd.Index(pair_keys(pairs[:, 0], pairs[:, 1]))
        # The last entry is a sentinel for pairs that are not in the table.
        self._ranks, self._merged = np.array(
            [*merges.values(), (_NO_RANK, 0)], np.int32
        ).T

    def look_up(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rank and merged symbol for each pair."""
        indices = self._pairs.get_indexer(pair_keys(left, right))
        return self._ranks[indices], self._merged[indices]

    def as_dict(self) -> dict[int, tuple[int, int]]:
        """Return a mapping from pair key to (rank, merged symbol)."""
        return dict(
            zip(self._pairs.tolist(), zip(self._ranks.tolist(), self._merged.tolist()))
        )


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of 32-bit integers into one 64-bit key."""
    return left.astype(np.int64) << 32 | right


def merge_words(
    symbols: np.ndarray, is_word_start: np.ndarray, table: MergeTable
) -> np.ndarray:
    """Apply merges within the words delimited by ``is_word_start`` until no mergeable pair remains.

    The result holds each final symbol at the position of its first input symbol, and -1 elsewhere.
    """
    result = np.full(len(symbols), -1, np.int32)
    starts = np.flatnonzero(is_word_start)
    lengths = np.diff(starts, append=len(symbols))
    is_long = lengths > MAX_SYMBOLS_IN_ROUNDS
    if is_long.any():
        merges = table.as_dict()
        for start, end in zip(starts[is_long], (starts + lengths)[is_long]):
            result[start:end] = _merge_with_heap(symbols[start:end].tolist(), merges)
    positions = np.flatnonzero(np.repeat(~is_long, lengths))
    _merge_in_rounds(symbols[positions], positions, lengths[~is_long], table, result)
    return result


def _merge_in_rounds(
    symbols, positions, lengths, table: MergeTable, result: np.ndarray
) -> None:
    # ``ranks`` and ``merged`` describe the pair that each symbol forms with the next in its word.
    ranks, merged = table.look_up(symbols, np.roll(symbols, -1))
    while len(lengths):
        ends = np.cumsum(lengths)
        ranks[ends - 1] = _NO_RANK
        min_keys = np.minimum.reduceat(
            pair_keys(ranks, np.arange(len(ranks))), ends - lengths
        )
        has_merge = min_keys >> 32 != _NO_RANK
        merge_idx = min_keys[has_merge] & 0xFFFFFFFF

        keep_mask = np.repeat(has_merge, lengths)
        finished_idx = np.flatnonzero(~keep_mask)
        result[positions[finished_idx]] = symbols[finished_idx]

        symbols[merge_idx] = merged[merge_idx]
        next_symbols = symbols.take(merge_idx + 2, mode="clip")
        ranks[merge_idx], merged[merge_idx] = table.look_up(
            symbols[merge_idx], next_symbols
        )
        ranks[merge_idx - 1], merged[merge_idx - 1] = table.look_up(
            symbols[merge_idx - 1], symbols[merge_idx]
        )

        keep_mask[merge_idx + 1] = False
        keep_idx = np.flatnonzero(keep_mask)
        symbols = symbols[keep_idx]
        positions = positions[keep_idx]
        ranks = ranks[keep_idx]
        merged = merged[keep_idx]
        lengths = lengths[has_merge] - 1


def _merge_with_heap(
    symbols: list[int], merges: dict[int, tuple[int, int]]
) -> list[int]:
    n = len(symbols)
    prev_pos = list(range(-1, n))
    next_pos = list(range(1, n + 1))

    def find_merge(pos: int) -> tuple[int, int, int] | None:
        if pos < 0 or symbols[pos] < 0 or next_pos[pos] == n:
            return None
        rule = merges.get(symbols[pos] << 32 | symbols[next_pos[pos]])
        return rule and (rule[0], pos, rule[1])

    heap = list(filter(None, map(find_merge, range(n))))
    heapq.heapify(heap)
    while heap:
        _, pos, merged = entry = heapq.heappop(heap)
        if entry != find_merge(pos):
            continue
        symbols[pos], symbols[next_pos[pos]] = merged, -1
        next_pos[pos] = next_pos[next_pos[pos]]
        prev_pos[next_pos[pos]] = pos
        for new_entry in filter(None, (find_merge(prev_pos[pos]), find_merge(pos))):
            heapq.heappush(heap, new_entry)
    return symbols
