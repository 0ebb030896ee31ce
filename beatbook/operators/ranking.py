"""Ranking and top-N operators for aggregated rows, with deterministic tie-breaking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def descending_order(measure: str, key: str) -> list[Column]:
    """Order by measure descending, then by key ascending in code point order. Nulls come last in both."""
    return [F.desc_nulls_last(measure), F.asc_nulls_last(key)]


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column],
    output_col: str = "rank_no",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number. Intended for one row per value of a low-cardinality column, such as type or year.

    For row counts that grow with the data, see `beatbook.operators.running`.
    """
    return df.withColumn(
        output_col, F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )


def top_n(df: DataFrame, order_by: Sequence[Column], limit: int | None) -> DataFrame:
    """Return the top ``limit`` rows, or all rows if it is None, with their ``rank_no``.

    With a limit, each task emits only its local top rows, so the input can be any size.
    """
    return with_row_number(
        df if limit is None else df.orderBy(*order_by).limit(limit), order_by
    )


def top_n_per_group(
    df: DataFrame, within: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each ``within`` group, with their ``rank_no``.

    Spark also applies the limit before the shuffle, so large groups do not cause skew.
    """
    return with_row_number(df, order_by, within=within).filter(
        F.col("rank_no") <= limit
    )
