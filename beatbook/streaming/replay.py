"""Replay a stored table through a streaming job, to backfill it or validate it against a batch result."""

import math

from pyspark.sql import DataFrame

from beatbook.session import get_shuffle_partitions
from beatbook.sources.folders import create_file_stream_reader
from beatbook.storage.scratch import new_scratch_path
from beatbook.streaming.job import StreamJob

REPLAY_BATCHES = 3

# Smaller partitions do not justify the overhead of a separate state store.
_MIN_ROWS_PER_PARTITION = 20_000


def replay(job: StreamJob, df: DataFrame, batches: int = REPLAY_BATCHES) -> DataFrame:
    """Run the job over ``df`` in roughly ``batches`` micro-batches and return its final result."""
    spark, n_rows = df.sparkSession, df.count()
    partitions = min(
        get_shuffle_partitions(spark), n_rows // _MIN_ROWS_PER_PARTITION + 1
    )
    feed_df = df.select(*job.columns)
    path = new_scratch_path(spark, "inbox")
    feed_df.write.option(
        "maxRecordsPerFile", math.ceil(n_rows / (batches * partitions))
    ).parquet(path)
    reader = create_file_stream_reader(
        spark, files_per_batch(spark.read.schema(feed_df.schema).parquet(path), batches)
    )
    job.start(
        reader.schema(feed_df.schema).parquet(path), partitions=partitions
    ).awaitTermination()
    return job.result()


def files_per_batch(df: DataFrame, batches: int = REPLAY_BATCHES) -> int:
    """Return the files per trigger needed to read a file-backed DataFrame in roughly ``batches`` micro-batches."""
    return max(1, math.ceil(len(df.inputFiles()) / batches))
