"""Running sums, minima and maxima over ordered groups that may be too large for one task.

A window function processes each group in a single task. For large groups, the rows are instead
range-partitioned into consecutive slices. The window runs within each slice, and the carry-over from
the group's other slices is joined in from a table with at most two rows per slice.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from beatbook.operators.keys import null_safe_join
from beatbook.session import get_shuffle_partitions
from beatbook.storage.scratch import materialize

SLICE = "_slice"

_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a group's strictly preceding rows, strictly following rows, or all rows.

    For an empty frame, sum returns 0 and min and max return null. The maximum of a struct that starts
    with the ordering columns gives the previous row (lag), and the minimum gives the next (lead).
    """

    kind: Literal["sum", "min", "max"]
    value: Column
    over: Literal["before", "after", "all"]

    def aggregate(self, value: Column) -> Column:
        """Aggregate raw values or per-slice partial aggregates."""
        return _AGGREGATES[self.kind](value)

    def windowed(
        self, value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Return the running aggregate as a standard window expression."""
        result = self.aggregate(value).over(self._window(keys, order_by))
        return F.coalesce(result, F.lit(0)) if self.kind == "sum" else result

    def combined(self, local: Column, carry: Column) -> Column:
        """Merge the slice-local result with the cross-slice carry-over, which may be null for single-slice groups."""
        if self.over == "all":
            return F.coalesce(carry, local)
        if self.kind == "sum":
            return local + F.coalesce(carry, F.lit(0))
        return F.least(local, carry) if self.kind == "min" else F.greatest(local, carry)

    def _window(self, keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        window = Window.partitionBy(*keys)
        if self.over == "all":
            return window
        # Spark recomputes an unbounded-following frame for every row, so reverse the sort order instead.
        direction = F.asc if self.over == "before" else F.desc
        return window.orderBy(*map(direction, order_by)).rowsBetween(
            Window.unboundedPreceding, -1
        )


def with_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows into similarly sized slices and add a `SLICE` ID that increases with ``order_by``.

    Range boundaries are nondeterministic across evaluations: use the result once, or materialize it.
    """
    return df.repartitionByRange(*order_by).withColumn(SLICE, F.spark_partition_id())


def repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Put each slice in its own partition for windows and aggregates by `SLICE`, avoiding hash collisions."""
    return sliced_df.repartitionById(
        get_shuffle_partitions(sliced_df.sparkSession), SLICE
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    *,
    large_groups: bool = True,
) -> DataFrame:
    """Add one column per entry of ``aggregates``.

    The ``order_by`` columns sort ascending, nulls first, and must uniquely identify rows within a group. Pass
    ``large_groups=False`` to use plain windows when `beatbook.operators.skew` finds no oversized groups.
    """
    if not large_groups:
        return df.withColumns(
            {
                name: agg.windowed(agg.value, keys, order_by)
                for name, agg in aggregates.items()
            }
        )

    sliced_df = materialize(with_range_slices(df, [*keys, *order_by]), "slices")
    slice_keys = [*keys, SLICE]
    windowed_df = repartition_by_slice(sliced_df).withColumns(
        {
            name: agg.windowed(agg.value, slice_keys, order_by)
            for name, agg in aggregates.items()
        }
    )
    slice_totals_df = (
        _filter_boundary_groups(sliced_df, keys)
        .groupBy(*slice_keys)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
    )
    carry_df = slice_totals_df.select(
        *slice_keys,
        *(
            agg.windowed(F.col(name), keys, [SLICE]).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ),
    )
    return null_safe_join(
        windowed_df, F.broadcast(carry_df), slice_keys, "left"
    ).select(
        *df.columns,
        *(
            agg.combined(F.col(name), F.col(f"_carried_{name}")).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def _filter_boundary_groups(sliced_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows of each slice's first and last group, the only groups that can span slices.

    This limits both broadcasts to two rows per shuffle partition.
    """
    if not keys:
        return sliced_df
    group = F.struct(*keys)
    bounds_df = sliced_df.groupBy(SLICE).agg(
        F.min(group).alias("_first"), F.max(group).alias("_last")
    )
    return sliced_df.join(F.broadcast(bounds_df), SLICE).filter(
        (group == F.col("_first")) | (group == F.col("_last"))
    )
