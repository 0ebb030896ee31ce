"""Supported input formats for incident records."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from beatbook.maintenance.current_table import CurrentIncidents
from beatbook.sources.csv_export import read_export
from beatbook.sources.csv_layouts import read_by_header
from beatbook.storage.table import StoredTable

# ``table`` reads the output of a load or publish job; ``current`` reads a table that changes are merged into.
READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "csv": read_export,
    "csv-by-header": read_by_header,
    "parquet": lambda spark, path: spark.read.parquet(path),
    "table": lambda spark, path: StoredTable(spark, path).read(),
    "current": lambda spark, path: CurrentIncidents(spark, path).read(),
}
