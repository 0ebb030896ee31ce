"""Aggregation of rows into cells: one row per combination of feature values and label, with its count as ``weight``.

District, type, hour and domestic have about fifty thousand combinations, regardless of the number of
incidents. Building the cells takes one pass with partial aggregation. Training, tuning and evaluation then
iterate over the cells instead of the incidents, with every incident represented in the weights.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.functions.sums import sum_or_zero
from beatbook.schema import FEATURE_COLUMNS
from beatbook.storage.scratch import materialize

WEIGHT_COLUMN = "weight"

# Spark sizes partitions by bytes, so without a repartition a forest would score all combinations in one task.
_MAX_SCORING_TASKS = 64
_BUNDLES_PER_CHUNK = 10_000
_BUNDLES_PER_TASK = 1_000_000


def aggregate_cells(
    df: DataFrame, *group_cols: str, features: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Aggregate rows into weighted cells by ``group_cols``, features and label, and materialize the result."""
    return materialize(
        df.groupBy(*group_cols, *features, "label").agg(
            F.count("*").alias(WEIGHT_COLUMN)
        ),
        "cells",
    )


def get_feature_combinations(df: DataFrame) -> DataFrame:
    """Return the distinct non-null feature combinations in rows or cells, repartitioned for scoring."""
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, _MAX_SCORING_TASKS
    )
    return (
        df.select(*FEATURE_COLUMNS)
        .dropna()
        .distinct()
        .repartition(n_partitions, *FEATURE_COLUMNS)
    )


def count_rows(cells: DataFrame) -> int:
    """Return the number of source rows that the cells represent."""
    return cells.agg(sum_or_zero(WEIGHT_COLUMN)).first()[0]


def split_into_bundles(cells: DataFrame, n_rows: int, n_bundles: int) -> DataFrame:
    """Split each cell into equally weighted rows (bundles), each with weight at most ``n_rows / n_bundles``.

    This adds fewer than ``n_bundles`` rows. The cells must be in a deterministic order, and the output then is too.
    High-weight cells are exploded in chunks, which are repartitioned if there are too many bundles for the input tasks.
    """
    bundle_count = F.col("_count")
    chunk_start = F.col("_first")
    chunks = cells.withColumns(
        {
            "_cell": F.monotonically_increasing_id(),
            "_count": F.ceil(F.col(WEIGHT_COLUMN) / (n_rows / n_bundles)),
        }
    ).withColumn(
        "_first",
        F.explode(F.sequence(F.lit(0), bundle_count - 1, F.lit(_BUNDLES_PER_CHUNK))),
    )
    if (n_partitions := n_bundles // _BUNDLES_PER_TASK) > 1:
        chunks = chunks.repartition(
            n_partitions, "_cell", "_first"
        ).sortWithinPartitions("_cell", "_first")
    chunk_size = F.least(bundle_count - chunk_start, F.lit(_BUNDLES_PER_CHUNK)).cast(
        "int"
    )
    return chunks.withColumn(
        WEIGHT_COLUMN,
        F.explode(F.array_repeat(F.col(WEIGHT_COLUMN) / bundle_count, chunk_size)),
    ).select(cells.columns)
