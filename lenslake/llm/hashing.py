"""Vectorised integer hashing for NumPy arrays on executors."""

from __future__ import annotations

import numpy as np

# SplitMix64 constants (Steele, Lea and Flood, 2014).
GOLDEN_RATIO = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers to pseudorandom unsigned integers. Each seed gives a different bijection."""
    mixed = values.astype(np.uint64) + np.uint64((seed + 1) * GOLDEN_RATIO % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * _FIRST_MULTIPLIER
    mixed = (mixed ^ (mixed >> 27)) * _SECOND_MULTIPLIER
    return mixed ^ (mixed >> 31)


def scale_to_range(hashes: np.ndarray, upper_bound: int) -> np.ndarray:
    """Map unsigned 64-bit hashes to integers in [0, `upper_bound`), preserving their order."""
    return (((hashes >> 32) * upper_bound) >> 32).astype(np.int64)
