"""Reconcile the counts of two computations that should match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.functions.sums import sum_columns


def reconcile_counts(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    old_col: str,
    new_col: str,
) -> DataFrame:
    """Return one row per key in either input, with both counts, their ``difference`` and ``is_match``.

    A key missing from one input gets a count of 0 there. Null is treated as a regular key value.
    """
    union_df = old_df.select(*keys, old_col).unionByName(
        new_df.select(*keys, new_col), allowMissingColumns=True
    )
    difference = F.col(new_col) - F.col(old_col)
    return (
        union_df.groupBy(*keys)
        .agg(*sum_columns(old_col, new_col))
        .withColumns({"difference": difference, "is_match": difference == 0})
    )
