"""Base classes and helpers for streaming jobs.

Each job stores its checkpoint and tables in one folder and resumes when restarted on that folder.
Spark may then reprocess the last micro-batch, so every write here is idempotent.

No job uses a watermark: changes arrive weeks late and must still be counted. State is therefore stored
in RocksDB, where it can exceed executor memory.
"""

import threading
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from beatbook.session import SHUFFLE_PARTITIONS_SETTING, temporary_settings
from beatbook.storage.keyed_table import KeyedTable
from beatbook.storage.scratch import scratch_scope

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A query copies the session config at startup, so only one job at a time may override it.
_start_lock = threading.Lock()


class StreamJob(ABC):
    """Base class for streaming jobs that update stored tables on each micro-batch."""

    # Input columns required from the feed.
    columns: tuple[str, ...]

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir

    def start(
        self,
        feed_df: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Trigger every ``interval`` (e.g. ``"5 minutes"``); if it is omitted, process the available data and stop.

        ``partitions`` sets the number of state partitions and defaults to the session's shuffle partitions.
        Spark fixes this number on the first run, so it cannot be changed on restart.
        """
        settings = {
            name: value
            for name, value in _STATE_DEFAULTS.items()
            if self.spark.conf.get(name, None) is None
        }
        if partitions:
            settings[SHUFFLE_PARTITIONS_SETTING] = str(partitions)
        writer = (
            self._prepare(feed_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._run_batch)
        )
        with _start_lock, temporary_settings(self.spark, settings):
            return writer.trigger(**trigger(interval)).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    @abstractmethod
    def _prepare(self, feed_df: DataFrame) -> DataFrame:
        """Create the job's tables if they are missing, and return the streaming DataFrame to write."""

    @abstractmethod
    def _store(self, batch_df: DataFrame) -> None:
        """Apply one micro-batch of the prepared stream to the tables. Must be idempotent."""

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self._store(batch_df)


class StatefulAggregationJob(StreamJob):
    """A job that aggregates in Spark's state store and upserts the groups changed by each micro-batch."""

    # Grouping key used by `_tally`.
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self._table = KeyedTable(spark, f"{job_dir}/table", self.key, self._period())

    def result(self) -> DataFrame:
        return self._table.read()

    @abstractmethod
    def _period(self) -> Column:
        """Return the key's time as an integer for range partitioning, since batches mostly touch recent data."""

    @abstractmethod
    def _tally(self, feed_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    def _prepare(self, feed_df: DataFrame) -> DataFrame:
        aggregated_df = self._tally(feed_df)
        self._table.create(aggregated_df.schema)
        return aggregated_df

    def _store(self, batch_df: DataFrame) -> None:
        self._table.upsert(batch_df)


def trigger(interval: str | None) -> dict:
    """Return ``DataStreamWriter.trigger`` kwargs: ``processingTime`` given an interval, otherwise ``availableNow``."""
    return {"processingTime": interval} if interval else {"availableNow": True}
