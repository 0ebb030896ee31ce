"""Readers for the Parquet tables in a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from beatbook import schema
from beatbook.sources.csv_export import write_export_files
from beatbook.storage.scratch import new_scratch_path


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed incident reports. Rows with the same ``incident_id`` are exact duplicates."""
    return spark.read.schema(schema.INCIDENT_SCHEMA).parquet(
        table_path(data_dir, "incidents")
    )


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived CSV exports, one row per line of a file."""
    return spark.read.schema(schema.EXPORT_LINE_SCHEMA).parquet(
        table_path(data_dir, "incident_csv")
    )


def restore_exports(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived lines to CSV files in scratch space, and return their folder."""
    folder = new_scratch_path(spark, "exports")
    write_export_files(read_export_lines(spark, data_dir), folder)
    return folder


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed of inserts, updates and deletes, in arrival order.

    Rows with the same ``change_id`` are exact duplicates.
    """
    return spark.read.schema(schema.CHANGE_SCHEMA).parquet(
        table_path(data_dir, "incident_changes")
    )


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prediction log of deployed models. Rows with the same ``prediction_id`` are exact duplicates."""
    return spark.read.schema(schema.PREDICTION_SCHEMA).parquet(
        table_path(data_dir, "prediction_log")
    )


def read_practice_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored fallback dataset, which has precomputed model columns but no ids or timestamps."""
    return spark.read.parquet(table_path(data_dir, "practice_incidents"))
