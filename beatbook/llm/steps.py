"""Stored steps of a long job.

A step's result is written to the shared scratch folder. It then outlives any executor, and as a plain table of
known size it is joined well: Spark broadcasts it only if it is small, and otherwise splits the join's hot keys.
"""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame

from beatbook.session import temporary_settings
from beatbook.storage.scratch import new_scratch_path, scratch_scope

_STEP_SPARK_CONF = {
    # Split a hot join key even where the next aggregation then needs a shuffle of its own.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
    # Nothing reads a step's shuffle files once its table is written, and they can be as large as the corpus.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
}


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute the rows once, and return them as read back from scratch space."""
    return _materialise(rows, new_scratch_path(rows.sparkSession, purpose))


def stored_step(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store what a function of a DataFrame returns, and then remove the tables that it stored on the way."""

    @functools.wraps(build)
    def run(rows: DataFrame, *arguments, **options) -> DataFrame:
        path = new_scratch_path(rows.sparkSession, build.__name__.strip("_"))
        with scratch_scope():
            return _materialise(build(rows, *arguments, **options), path)

    return run


def _materialise(rows: DataFrame, path: str) -> DataFrame:
    with temporary_settings(rows.sparkSession, _STEP_SPARK_CONF):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
