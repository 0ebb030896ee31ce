"""Vectorised hashing of 64-bit integers within a task."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with SplitMix64, a bijection in which every output bit depends on every input bit."""
    values = values + _INCREMENT
    values ^= values >> np.uint64(30)
    values *= _FIRST
    values ^= values >> np.uint64(27)
    values *= _SECOND
    values ^= values >> np.uint64(31)
    return values
