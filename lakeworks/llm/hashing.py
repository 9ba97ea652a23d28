"""Vectorized 64-bit hash functions for NumPy arrays. Arithmetic wraps on overflow."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection on 64-bit integers in which every input bit affects every output bit."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def hash_windows(items: np.ndarray, window_size: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``window_size`` items along the first axis."""
    n_windows = max(len(items) - window_size + 1, 0)
    state = items[:n_windows].astype(np.uint64)
    for offset in range(1, window_size):
        state *= GOLDEN_RATIO
        state += items[offset : offset + n_windows]
    return mix64(state)
