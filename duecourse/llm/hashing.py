"""Vectorised 64-bit hashing of sliding windows over a sequence."""

from __future__ import annotations

import numpy as np

# The fractional part of the golden ratio, an odd multiplier with well-distributed bits.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HALF_WIDTH_BITS = np.uint64(32)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * _GOLDEN_RATIO_64
    mixed ^= mixed >> _HALF_WIDTH_BITS
    mixed *= _GOLDEN_RATIO_64
    return mixed


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every window of ``window_size`` values. Each hash depends only on its window's contents.

    Windows double in length until they reach that size, so this takes log(window_size) passes.
    """
    hashes = values.astype(np.uint64) + _GOLDEN_RATIO_64
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = mix64(hashes[:-step] + np.uint64(current_size)) + hashes[step:]
        current_size += step
    return mix64(hashes)
