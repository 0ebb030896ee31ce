"""Incremental ingestion of CSV exports from a watched folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beatbook.functions.outcomes import arrests
from beatbook.operators.bounded import create_small_dataframe
from beatbook.schema import INCIDENT_SCHEMA
from beatbook.sources.csv_export import read_export_stream
from beatbook.sources.model_rows import is_usable, with_derived_columns
from beatbook.streaming.job import trigger


class ExportIngest:
    """Appends typed records from a watched folder to a table, ingesting each file exactly once.

    The checkpoint tracks processed files, and Spark's file sink exposes only committed batches to
    readers, so a restart loads only the remaining files.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.table_path = f"{job_dir}/table"
        self._checkpoint = f"{job_dir}/checkpoint"

    def start(
        self,
        input_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Poll for new files every ``interval``; if it is omitted, load the available files and stop."""
        records_df = with_derived_columns(
            read_export_stream(self.spark, input_dir, files_per_batch)
        )
        writer = records_df.writeStream.format("parquet").trigger(**trigger(interval))
        return writer.start(self.table_path, checkpointLocation=self._checkpoint)

    def records(self) -> DataFrame:
        """Return all ingested records, with their derived columns and ``file_name``."""
        schema = with_derived_columns(
            create_small_dataframe(
                self.spark, [], f"file_name string, {INCIDENT_SCHEMA}"
            )
        ).schema
        return self.spark.read.schema(schema).parquet(self.table_path)

    def describe(self) -> DataFrame:
        """Summarize each ingested file: counts of records, arrests and model-usable records, and its time range."""
        return (
            self.records()
            .groupBy("file_name")
            .agg(
                F.count("*").alias("n_records"),
                arrests(),
                F.count_if(is_usable()).alias("n_usable"),
                F.min("occurred_at").alias("first_occurred_at"),
                F.max("occurred_at").alias("last_occurred_at"),
            )
        )
