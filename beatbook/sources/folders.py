"""Streaming file sources for landing folders."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# By default Spark ignores files more than a week older than the latest file it has seen, which
# would skip an old export copied in with its modification time preserved.
_MAX_FILE_AGE = "36500d"


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that reads each file once regardless of age, with an optional per-batch file limit."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE).option(
        "recursiveFileLookup", True
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
