"""Read incidents from the primary source, or use fallback data if it is unreadable."""

import logging
import re
from typing import Literal, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from beatbook.sources.formats import READERS
from beatbook.sources.practice import generate_incidents

logger = logging.getLogger(__name__)

# Spark error conditions and Java exceptions for denied access and for missing, unreachable or malformed files.
_UNREADABLE_ERROR_PATTERN = re.compile(
    r"\[(PATH_NOT_FOUND|UNABLE_TO_INFER_SCHEMA|FAILED_READ_FILE\.CANNOT_READ_FILE_FOOTER|CANNOT_READ_FILE_FOOTER)\]"
    r"|\b(FileNotFound|AccessControl|AccessDenied|UnknownHost|UnsupportedFileSystem|Zip)(Exception|Error)\b"
    r"|ConnectException: Call From"
)


class LoadedSource(NamedTuple):
    """Incident records and which source they came from."""

    records: DataFrame
    source_used: Literal["primary", "fallback"]


def read_with_fallback(
    spark: SparkSession,
    path: str,
    file_format: str = "csv",
    fallback_path: str | None = None,
) -> LoadedSource:
    """Read the records at ``path``; if they are unreadable, log the cause as a warning and return fallback data.

    The fallback is the Parquet table at ``fallback_path``, or synthetic data if no path is given. The source
    is chosen once, by reading the first record, so a job never mixes the two. Later failures propagate, as do
    failures unrelated to the files, such as a lost executor.
    """
    reader = READERS[file_format]
    try:
        primary_df = reader(spark, path)
        primary_df.isEmpty()
    except (PySparkException, Py4JJavaError, FileNotFoundError) as error:
        causes = _get_cause_messages(error)
        if not any(map(_UNREADABLE_ERROR_PATTERN.search, causes)):
            raise
        logger.warning(
            "cannot read %s, using stand-in data instead: %s", path, causes[-1]
        )
        fallback_df = (
            spark.read.parquet(fallback_path)
            if fallback_path
            else generate_incidents(spark)
        )
        return LoadedSource(fallback_df, "fallback")
    return LoadedSource(primary_df, "primary")


def _get_cause_messages(error: Exception) -> list[str]:
    """Return the first line of each chained exception, outermost first, since task failures wrap the root cause."""
    if not isinstance(error, Py4JJavaError):
        return [f"{type(error).__name__}: {error}".partition("\n")[0]]
    causes, cause = [], error.java_exception
    while cause is not None:
        causes.append(cause.toString().partition("\n")[0])
        cause = cause.getCause()
    return causes
