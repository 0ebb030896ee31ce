"""Helpers for creating and configuring a Spark session and running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
PARALLEL_JOBS_SETTING = "spark.beatbook.parallelJobs"
# Concurrency defaults to one job per core, clamped to these bounds.
_FEWEST_PARALLEL_JOBS, _MOST_PARALLEL_JOBS = 4, 32

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_spark_session(job_name: str) -> SparkSession:
    """Get or create a CLI job's session with the Spark UI disabled. ``spark-submit`` sets the master and resources."""
    spark = (
        SparkSession.builder.appName(f"beatbook {job_name}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("WARN")
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before adaptive query execution (AQE) adjusts it."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def estimate_rows_per_partition(df: DataFrame) -> int:
    """Estimate how many rows fit in a shuffle partition of the advisory size, using the schema's default row size."""
    spark = df.sparkSession
    size = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(PARTITION_SIZE_SETTING)
    )
    return max(1, size // df._jdf.schema().defaultSize())


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, for jobs too small to saturate the cluster individually."""
    default_workers = min(
        max(spark.sparkContext.defaultParallelism, _FEWEST_PARALLEL_JOBS),
        _MOST_PARALLEL_JOBS,
    )
    with ThreadPoolExecutor(
        int(spark.conf.get(PARALLEL_JOBS_SETTING, str(default_workers)))
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
