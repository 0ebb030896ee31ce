"""Operators for deduplicating and joining by key."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def deduplicate_by_key(df: DataFrame, key: str, *columns) -> DataFrame:
    """Select the key and the given columns, one row per key. Rows that share a key must be exact duplicates.

    Only the selected columns are shuffled, and duplicates are dropped map-side first, so a heavily duplicated
    row does not cause skew. For streams, only the keys are kept in state, with no watermark to expire them.
    """
    projected = df.select(key, *columns)
    return (
        _deduplicate_within_partitions(projected, key).dropDuplicates([key])
        if df.isStreaming
        else projected.distinct()
    )


def deduplicate_by_sort(
    df: DataFrame, keys: str | Sequence[str], *columns
) -> DataFrame:
    """Like `deduplicate_by_key`, but uses a sort, which is faster for wide rows and reusable by a join on the key.

    Spark also applies the one-row-per-key limit before the shuffle, so duplicates are still dropped map-side.
    """
    keys = [keys] if isinstance(keys, str) else keys
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return (
        df.select(*keys, *columns)
        .withColumn("_copy_no", row_num)
        .filter(F.col("_copy_no") == 1)
        .drop("_copy_no")
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key.

    Uses an aggregate rather than a window, so each task shuffles only one candidate per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    )
    return latest_df.select(
        [
            name if name in keys else F.col("_latest")[name].alias(name)
            for name in df.columns
        ]
    )


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Equi-join (inner, left, semi or anti) so that null keys match each other, keeping the left key columns.

    ``within`` lists additional join keys that are never null. Spark can reuse a shuffle or sort only on those.
    """
    right_aliases = {name: f"_right_{name}" for name in (*within, *keys)}
    condition = [F.col(name) == F.col(right_aliases[name]) for name in within]
    condition += [F.col(name).eqNullSafe(F.col(right_aliases[name])) for name in keys]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def _deduplicate_within_partitions(df: DataFrame, key: str) -> DataFrame:
    """Drop duplicates within each Arrow batch. On a stream, Spark would otherwise shuffle them all first."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema)
