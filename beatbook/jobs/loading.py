"""Ingestion jobs that validate CSV exports and load them into a stored table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.analytics.counts import INCIDENT_VIEW
from beatbook.functions.outcomes import total
from beatbook.operators.bounded import create_small_dataframe
from beatbook.quality.export_checks import ACCEPTED, NON_RECORD_VERDICTS, validate_lines
from beatbook.quality.table_checks import compute_column_stats
from beatbook.sources.csv_export import write_export_files
from beatbook.sources.csv_layouts import HeadedFiles
from beatbook.sources.formats import READERS
from beatbook.sources.model_rows import with_derived_columns
from beatbook.storage.files import Location
from beatbook.storage.scratch import materialize
from beatbook.storage.table import StoredTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """The ``verdict`` for each line, and the ``total`` line count per file and verdict."""

    verdicts: DataFrame
    counts: DataFrame


def load_export(
    spark: SparkSession, source: str, table_path: str, file_format: str = "csv"
) -> DataFrame:
    """Load the typed records from ``source`` into a table, adding the derived columns, and return the table.

    A rerun overwrites the table; readers see the previous data until the write completes.
    """
    table = StoredTable(spark, table_path)
    table.replace(with_derived_columns(READERS[file_format](spark, source)))
    return table.read()


def load_and_register_view(
    spark: SparkSession, source: str, table_path: str, file_format: str = "csv"
) -> None:
    """Run `load_export` and register the table as the temp view `INCIDENT_VIEW`. Queries never reread the source."""
    load_export(spark, source, table_path, file_format).createOrReplaceTempView(
        INCIDENT_VIEW
    )


def load_with_inferred_schema(
    spark: SparkSession, source: str, table_path: str
) -> DataFrame:
    """Load all columns from CSV files of any layout using inferred types, and profile the stored columns.

    Each row has ``column_name``, ``n_files`` containing it, ``inferred_type`` and the `compute_column_stats` metrics.
    """
    files = HeadedFiles.at(spark, source)
    table = StoredTable(spark, table_path)
    typed_df = files.typed()
    if typed_df.columns:
        table.replace(typed_df)
        typed_df = table.read()
    schema_rows = [
        (index, *name_and_count, typed_df.dtypes[index][1])
        for index, name_and_count in enumerate(files.n_files.items())
    ]
    schema_df = create_small_dataframe(
        spark,
        schema_rows,
        "column_no int, column_name string, n_files bigint, inferred_type string",
    )
    profile_df = (
        schema_df.join(compute_column_stats(typed_df), "column_no", "left")
        .orderBy("column_no")
        .drop("column_no")
    )
    return profile_df.fillna(0, ["n_rows", "n_values", "n_distinct"])


def validate_export(lines_df: DataFrame, output_dir: str) -> ValidationResult:
    """Split numbered export lines into valid and invalid sets and write them to a new output directory.

    Valid lines go to ``accepted`` as CSV files readable by `load_export`. Invalid lines go to ``quarantine``
    unchanged, with their file, line number and verdict, and counts go to ``verdict_counts``, both as Parquet.
    """
    spark = lines_df.sparkSession
    if Location(spark, output_dir).names():
        raise FileExistsError(
            f"{output_dir} is not empty; choose another output folder"
        )
    verdicts_df = materialize(validate_lines(lines_df), "verdicts")
    verdict = F.col("verdict")
    write_export_files(
        verdicts_df.filter(verdict == ACCEPTED), f"{output_dir}/accepted"
    )
    verdicts_df.filter(~verdict.isin(ACCEPTED, *NON_RECORD_VERDICTS)).write.parquet(
        f"{output_dir}/quarantine"
    )
    counts_df = verdicts_df.groupBy("file_name", "verdict").agg(total())
    counts_path = f"{output_dir}/verdict_counts"
    counts_df.write.parquet(counts_path)
    logger.info(
        "wrote accepted lines, quarantined lines and verdict counts per file to %s",
        output_dir,
    )
    return ValidationResult(
        verdicts_df.drop("line_text"),
        spark.read.schema(counts_df.schema).parquet(counts_path),
    )
