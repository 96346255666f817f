"""Helpers for aligning arrays and sizing batches to fit the CPU cache."""

from __future__ import annotations

import math

import numpy as np

# Feature maps of this size fit in the CPU cache along with their intermediate results.
_CPU_CACHE_BYTES = 1 << 20
_CACHE_LINE_BYTES = 64


def empty_aligned(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialised array, aligned so that SIMD loads do not cross cache lines."""
    buffer = np.empty(math.prod(shape) * dtype.itemsize + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES)


def items_fitting_cache(item_bytes: int) -> int:
    """Return how many items fit in the CPU cache, rounded down to a power of two (at least 1)."""
    return 1 << max(0, (_CPU_CACHE_BYTES // item_bytes).bit_length() - 1)
