"""Read and write CSV exports of incident records.

Files are read as text and each line is parsed with the declared schema. Unlike ``spark.read.csv``,
this needs no schema inference pass, skips header rows anywhere in a file, preserves leading zeros
in codes, and prevents a malformed line from affecting other lines.
"""

import logging
from codecs import BOM_UTF8
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatbook.functions.csv_lines import strict_cast, is_record, parse_text_fields
from beatbook.operators.bounded import create_small_dataframe
from beatbook.schema import INCIDENT_FIELDS, DEFAULT_HEADER
from beatbook.sources.folders import create_file_stream_reader
from beatbook.storage.files import Location, read_first_bytes
from beatbook.storage.scratch import materialize
from beatbook.storage.table import partition_folder

logger = logging.getLogger(__name__)

# Split on line feeds only; a bare carriage return may be part of text pasted into a field.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_PARTS_FOLDER = "file_name="
_FILES_TO_CHECK = 50
# Within these limits, headers are read directly on the driver instead of by a Spark job.
_FILES_TO_OPEN, _HEADER_BYTES = 10_000, 4_096


def parse_records(lines_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each ``line_text`` into a typed record, skipping empty lines and headers.

    The ``keep`` columns come first in the output. Fields that are missing, empty or fail to cast are null.
    """
    line = F.col("line_text")
    typed_cols = (
        strict_cast(F.col(field.name), field.sql_type).alias(field.name)
        for field in INCIDENT_FIELDS
    )
    return (
        lines_df.filter(is_record(line))
        .select(*keep, parse_text_fields(line))
        .select(*keep, *typed_cols)
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read typed records from a CSV file, or recursively from a folder.

    Fields are mapped by position. A sample of files is checked eagerly to warn about nonstandard headers.
    """
    text_df = spark.read.text(path, **_TEXT_OPTIONS)
    standalone_files = sorted(
        unquote(uri)
        for uri in text_df.inputFiles()
        if not uri.split("/")[-2].startswith(_PARTS_FOLDER)
    )
    for file in standalone_files[:: len(standalone_files) // _FILES_TO_CHECK + 1]:
        if (header := Location(spark, file).first_line()) != DEFAULT_HEADER:
            logger.warning(
                "%s starts with %.200r, not the usual header; consider reading it by header",
                file,
                header,
            )
    return parse_records(text_df.select(_line_text()))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line_text`` with its ``export`` (file or partition folder path) and ``place`` (sort key)."""
    file_path = F.col("_metadata.file_path")
    return spark.read.text(path, **_TEXT_OPTIONS).select(
        F.regexp_replace(file_path, f"(/{_PARTS_FOLDER}[^/]*+)/[^/]*+$", "$1").alias(
            "export"
        ),
        F.struct(
            file_path, "_metadata.file_block_start", F.monotonically_increasing_id()
        ).alias("place"),
        _line_text(),
    )


def read_headers(lines_df: DataFrame) -> DataFrame:
    """Return each non-empty ``export`` from `read_lines` with its first line as ``header``.

    A Spark scan cannot stop after the first line of each file, so it is only a fallback for reading headers directly.
    """
    spark = lines_df.sparkSession
    if (headers := _peek_headers(spark, lines_df.inputFiles())) is not None:
        return create_small_dataframe(
            spark, headers.items(), "export string, header string"
        )
    first_splits = lines_df.filter(F.col("place.file_block_start") == 0).groupBy(
        "export"
    )
    return materialize(
        first_splits.agg(F.min_by("line_text", "place").alias("header")), "headers"
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the files at ``path`` as ``line_id``, ``file_name``, ``line_no`` and ``line_text``.

    A large file is read as multiple input splits. Each task numbers its own lines, and a lookup table with one
    row per split supplies the offsets. ``line_id`` is consecutive across files, ordered by path.
    """
    split_keys = ["file_path", "file_block_start"]
    lines_df = materialize(
        spark.read.text(path, **_TEXT_OPTIONS).select(
            *(f"_metadata.{name}" for name in split_keys),
            F.monotonically_increasing_id().alias("position"),
            _line_text(),
        ),
        "lines",
    )

    def compute_offset(*partition_cols: str) -> Column:
        cumulative_lines = F.sum("n_lines").over(
            Window.partitionBy(*partition_cols).orderBy(split_keys)
        )
        return cumulative_lines - F.col("last_position")

    splits_df = (
        lines_df.groupBy(split_keys)
        .agg(F.count("*").alias("n_lines"), F.max("position").alias("last_position"))
        .withColumn("file_name", _export_name(F.col("file_path")))
        .withColumns(
            {"id_offset": compute_offset(), "line_offset": compute_offset("file_name")}
        )
    )
    return lines_df.join(materialize(splits_df, "pieces"), split_keys).select(
        (F.col("position") + F.col("id_offset")).alias("line_id"),
        "file_name",
        (F.col("position") + F.col("line_offset")).alias("line_no"),
        "line_text",
    )


def read_export_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream typed records from files arriving in a folder, with their export's ``file_name``."""
    text_df = create_file_stream_reader(spark, files_per_batch).text(
        folder, **_TEXT_OPTIONS
    )
    lines_df = text_df.select(
        _line_text(), _export_name(F.col("_metadata.file_path")).alias("file_name")
    )
    return parse_records(lines_df, keep=["file_name"])


def write_export_files(lines_df: DataFrame, folder: str) -> None:
    """Write rows of ``file_name``, ``line_no`` and ``line_text`` as CSV files in a new folder.

    Each export becomes a ``file_name=<name>`` partition of part files, so large exports are written in parallel.
    """
    sorted_df = lines_df.sortWithinPartitions("file_name", "line_no").select(
        "file_name", "line_text"
    )
    sorted_df.write.partitionBy("file_name").text(folder)


def _peek_headers(spark: SparkSession, files: Sequence[str]) -> dict[str, str] | None:
    """Return each export's header, or None if there are too many files or a header is too long or not UTF-8."""
    if len(files) > _FILES_TO_OPEN:
        return None
    # Normalize the URIs to match ``_metadata.file_path``.
    files, headers = sorted(file.replace(":///", ":/", 1) for file in files), {}
    for file, first_bytes in zip(files, read_first_bytes(spark, files, _HEADER_BYTES)):
        export = (
            file.rpartition("/")[0]
            if file.split("/")[-2].startswith(_PARTS_FOLDER)
            else file
        )
        if export in headers or first_bytes in (b"", BOM_UTF8):
            continue
        line, line_feed, _ = first_bytes.decode("utf-8-sig", "replace").partition("\n")
        if "\N{REPLACEMENT CHARACTER}" in line or (
            len(first_bytes) == _HEADER_BYTES and not line_feed
        ):
            return None
        headers[export] = line.removesuffix("\r")
    return headers


def _line_text() -> Column:
    line = F.col("value")
    return (
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("line_text")
    )


def _export_name(file_uri: Column) -> Column:
    """Return the file's ``file_name`` partition value, or its base name if it is not in a partition folder."""
    folder = F.substring_index(F.substring_index(file_uri, "/", -2), "/", 1)
    return (
        F.when(folder == partition_folder("file_name", None), "")
        .when(
            folder.startswith(_PARTS_FOLDER),
            _percent_decode(_percent_decode(F.substring_index(folder, "=", -1))),
        )
        .otherwise(_percent_decode(F.substring_index(file_uri, "/", -1)))
    )


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
