"""Binary search over sorted bucket boundaries."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_array_literal(values: Sequence[int]) -> Column:
    """Build an array literal from a single JSON string, since ``lit`` would make a JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")


def find_bucket_index(bounds: Sequence[int], value: Column) -> Column:
    """Binary search ascending ``bounds`` for the index of the last bound <= ``value``, or 0 if there is none."""
    bounds_array = int_array_literal(bounds)
    steps = [2**power for power in reversed(range(len(bounds).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step) <= value, index + step
        ).otherwise(index)

    return F.aggregate(F.lit(steps), F.lit(0), advance) if len(bounds) > 1 else F.lit(0)
