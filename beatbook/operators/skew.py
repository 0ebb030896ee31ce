"""Detect skewed keys whose groups are too large for one task, and process them with a separate plan.

Group sizes are estimated from a sample. The estimate only selects a plan and never changes results, so run
detection on a plain scan rather than on a DataFrame that is expensive to compute.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.operators.keys import null_safe_join
from beatbook.storage.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.beatbook.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 200_000

# Expected sample size for a group at the threshold, which gives an estimation error of about 10%.
_SAMPLED_ROWS_AT_LIMIT = 100

Transform = Callable[[DataFrame], DataFrame]


def max_group_rows(spark: SparkSession) -> int:
    """Return the configured maximum number of rows per group that a single task should sort."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def large_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key values estimated to have more than `max_group_rows` rows."""
    threshold = max_group_rows(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / threshold)
    sample_counts_df = (
        df.select(*keys).sample(fraction=fraction, seed=0).groupBy(*keys).count()
    )
    return sample_counts_df.filter(F.col("count") > threshold * fraction).drop("count")


def has_large_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether `large_keys` finds any skewed keys."""
    return not large_keys(df, keys).isEmpty()


def transform_by_group_size(
    df: DataFrame, keys: Sequence[str], *, ordinary: Transform, large: Transform
) -> DataFrame:
    """Apply ``large`` to rows with skewed keys and ``ordinary`` to the rest, then union the results.

    ``ordinary`` may process each group in a single task; only the few large groups incur the cost of splitting.
    """
    hot_keys = materialize(large_keys(df, keys), "large-keys")
    if hot_keys.isEmpty():
        return ordinary(df)
    return ordinary(null_safe_join(df, hot_keys, keys, "left_anti")).unionByName(
        large(null_safe_join(df, hot_keys, keys, "left_semi"))
    )
