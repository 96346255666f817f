"""Content-defined chunking with a gear rolling hash.

In each sliding window of ``MAX_CHUNK_BYTES`` positions, the one with the minimum hash is a chunk
boundary. Boundaries depend only on nearby bytes, so an insertion leaves all other chunks unchanged.
Unlike a bit mask on the hash, this rule also bounds the offset of a passage's first boundary.
"""

from __future__ import annotations

import numpy as np

from samplerounds.llm.text_batches import (
    is_utf8_continuation,
    distinct,
    is_run_start,
    splitmix64,
)

# A 16-bit gear hash depends only on this many of the most recent bytes.
HASH_WINDOW_BYTES = 16
MAX_CHUNK_BYTES = 64
# Maximum number of bytes at the two ends of a duplicate passage that fall outside shared chunks.
EDGE_BYTES = HASH_WINDOW_BYTES + 2 * MAX_CHUNK_BYTES

GEAR = splitmix64(np.arange(256)).astype(np.uint16)
_INSIDE_WORD = np.uint32(1 << 16)
_INSIDE_CHARACTER = np.uint32(1 << 17)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` after each byte, using recursive doubling."""
    hashes, span = GEAR[data], 1
    while span < HASH_WINDOW_BYTES:
        hashes[span:] += hashes[:-span] << span
        span *= 2
    return hashes


def find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sorted chunk boundaries of concatenated texts, including the text boundaries.

    Boundaries fall at the start of a word where possible, and never inside a UTF-8 character. In a
    short repeating pattern, such as a line of dashes, all positions tie; the run is split into
    chunks of the typical size, measured from its start.
    """
    if len(data) <= MAX_CHUNK_BYTES:
        return distinct(offsets)
    cost = np.zeros(len(data), np.uint32)
    cost[1:] = gear_hashes(data[:-1]) + _INSIDE_WORD * (data[:-1] > ord(" "))
    cost += _INSIDE_CHARACTER * is_utf8_continuation(data) + np.uint32(1)

    # Zero out windows that contain or hash bytes from two texts. No cost is 0, so they never match.
    window_min = _rolling_reduce(np.minimum, cost)
    for offset in offsets.tolist():
        window_min[
            max(0, offset - MAX_CHUNK_BYTES + 1) : offset + HASH_WINDOW_BYTES
        ] = 0
    candidates = np.flatnonzero(
        cost == _rolling_reduce(np.maximum, np.pad(window_min, MAX_CHUNK_BYTES - 1))
    )

    is_tie_start = is_run_start(
        cost[candidates], np.searchsorted(offsets, candidates, "right")
    )
    tie_starts = candidates[is_tie_start][np.cumsum(is_tie_start) - 1]
    is_split_point = is_run_start(
        tie_starts, (candidates - tie_starts) // (MAX_CHUNK_BYTES // 2)
    )
    return distinct(
        np.concatenate(
            [candidates[is_split_point | np.roll(is_tie_start, -1)], offsets]
        )
    )


def _rolling_reduce(combine: np.ufunc, values: np.ndarray) -> np.ndarray:
    span = 1
    while span < MAX_CHUNK_BYTES:
        values = combine(values[:-span], values[span:])
        span *= 2
    return values
