"""Aggregates for rolling up pre-aggregated counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_columns(*column_names: str) -> list[Column]:
    """Return one sum expression per column, aliased to the original column name."""
    return [sum_or_zero(name).alias(name) for name in column_names]
