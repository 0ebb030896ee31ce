"""Deterministic pseudo-random values derived by hashing a key.

Unlike ``rand``, hash-based values do not depend on partitioning or row order. They are reproducible
across task retries after executor loss, and across cluster sizes.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

_MANTISSA_BITS = 53


def uniform(key: Column | str, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform draw in [0, 1). Draws for different keys, salts or seeds are independent."""
    key_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), key)
    return F.shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )


def uniform_int(draw: Column, size: int) -> Column:
    """Map a uniform draw to an integer from 0 to ``size - 1``."""
    return F.floor(draw * size).cast("int")


def weighted_choice(draw: Column, weights: Mapping[object, float]) -> Column:
    """Map a uniform draw to a key of ``weights`` in proportion to its weight. Weights need not sum to 1."""
    *bounds, total_weight = accumulate(weights.values())
    *values, last_value = weights
    branches = [
        F.when(draw * total_weight < bound, F.lit(value))
        for value, bound in zip(values, bounds)
    ]
    return F.coalesce(*branches, F.lit(last_value))
