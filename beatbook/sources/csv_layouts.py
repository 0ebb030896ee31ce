"""Read CSV files with differing layouts, using each file's own header and inferring column types.

``spark.read.csv`` applies one file's header to all files. This module reads the headers first, joins each
line to its file's layout, and selects each column by its index in that layout.
"""

import csv
import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.functions.csv_lines import (
    strict_cast,
    infer_value_type,
    parse_text_fields,
)
from beatbook.operators.bounded import collect_at_most, create_small_dataframe
from beatbook.schema import INCIDENT_COLUMNS, INCIDENT_FIELDS
from beatbook.sources.csv_export import read_headers, read_lines
from beatbook.sources.model_rows import DERIVED_COLUMNS
from beatbook.storage.scratch import materialize

logger = logging.getLogger(__name__)

MAX_LAYOUTS = 1_000

# SQL types in order of preference, mapped to the inferred value types that each can hold.
_COMPATIBLE_KINDS = {
    "boolean": {"flag"},
    "int": {"int"},
    "bigint": {"int", "bigint"},
    "double": {"int", "bigint", "huge", "decimal"},
}


@dataclass(frozen=True)
class HeadedFiles:
    """CSV records as string columns. ``n_files`` counts the files containing each column, in column order."""

    text: DataFrame
    n_files: dict[str, int]

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "HeadedFiles":
        """Read the files at ``path``, logging a warning for each file with a nonstandard header.

        Columns are matched by exact name; if a header repeats a name, the first occurrence is used. Empty lines and
        repeated header rows are skipped. Empty fields, missing fields and columns absent from a file are null.
        """
        lines_df = read_lines(spark, path)
        headers_df = read_headers(lines_df)
        count_rows = collect_at_most(
            headers_df.groupBy("header").count(), MAX_LAYOUTS, "different headers"
        )
        header_counts = dict(
            sorted(count_rows, key=lambda row: (-row["count"], row["header"]))
        )
        layouts = {
            header: next(csv.reader([header.replace("\r", " ")]))
            for header in header_counts
        }
        _warn_on_nonstandard_headers(headers_df, layouts)

        n_files: dict[str, int] = {}
        for header, names in layouts.items():
            n_files |= {
                name: n_files.get(name, 0) + header_counts[header] for name in names
            }
        layout_ids_df = create_small_dataframe(
            spark, enumerate(layouts), "layout int, header string"
        )
        file_layouts_df = materialize(
            headers_df.join(layout_ids_df, "header").hint("rebalance"), "layouts"
        )
        fields = [f"field_{i}" for i in range(max([1, *map(len, layouts.values())]))]
        line = F.col("line_text")
        records_df = (
            lines_df.join(file_layouts_df, "export")
            .filter((line != "") & (line != F.col("header")))
            .select("layout", parse_text_fields(line, fields))
        )
        aligned_cols = (
            _select_field_by_layout(name, layouts.values(), fields).alias(f"column_{i}")
            for i, name in enumerate(n_files)
        )
        return cls(records_df.select(*aligned_cols), n_files)

    def column(self, header: str) -> Column:
        """Return the string column for a header name, or a null column if no file has it."""
        header_to_column = dict(zip(self.n_files, self.text.columns))
        return (
            F.col(header_to_column[header])
            if header in header_to_column
            else F.lit(None).cast("string")
        )

    def typed_columns(
        self, headers: Sequence[str], reserved_names: Iterable[str] = ()
    ) -> list[Column]:
        """Cast each column to the narrowest type that fits all its values, or string if none fits or it is empty.

        Columns are named after their headers. Spark is case-insensitive, so underscores are appended until each
        name is unique regardless of case.
        """
        if not headers:
            return []
        types_per_column = self.text.agg(
            *(
                F.collect_set(infer_value_type(self.column(header)))
                for header in headers
            )
        ).first()
        used_names = {"", *(name.lower() for name in reserved_names)}
        columns = []
        for header, value_types in zip(headers, types_per_column):
            name = header
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            columns.append(
                strict_cast(
                    self.column(header), _narrowest_type(set(value_types) - {"empty"})
                ).alias(name)
            )
        return columns

    def typed(self) -> DataFrame:
        """Return all records with the column types inferred by `typed_columns`."""
        return self.text.select(self.typed_columns(list(self.n_files)))


def read_by_header(spark: SparkSession, path: str) -> DataFrame:
    """Read incident records by header name, allowing reordered, missing and extra columns.

    Standard export fields get their declared names and types. Extra columns follow, with inferred types.
    """
    files = HeadedFiles.at(spark, path)
    declared_cols = {
        header: strict_cast(files.column(header), sql_type).alias(name)
        for name, header, sql_type in INCIDENT_FIELDS
    }
    extra_headers = [header for header in files.n_files if header not in declared_cols]
    return files.text.select(
        *declared_cols.values(),
        *files.typed_columns(extra_headers, INCIDENT_COLUMNS + DERIVED_COLUMNS),
    )


def _select_field_by_layout(
    name: str, layouts: Iterable[list[str]], fields: Sequence[str]
) -> Column:
    field_indices = {
        layout_id: names.index(name)
        for layout_id, names in enumerate(layouts)
        if name in names
    }
    return F.coalesce(
        *(
            F.when(F.col("layout") == layout_id, F.col(fields[i]))
            for layout_id, i in field_indices.items()
        )
    )


def _narrowest_type(value_types: set[str]) -> str:
    return next(
        (
            sql_type
            for sql_type, compatible in _COMPATIBLE_KINDS.items()
            if value_types and value_types <= compatible
        ),
        "string",
    )


def _warn_on_nonstandard_headers(
    headers_df: DataFrame, layouts: dict[str, list[str]]
) -> None:
    expected_names = [field.header for field in INCIDENT_FIELDS]
    if nonstandard_headers := [
        header for header, names in layouts.items() if names != expected_names
    ]:
        for export, header in headers_df.filter(
            F.col("header").isin(nonstandard_headers)
        ).toLocalIterator():
            logger.warning(
                "%s has the header %.200r, not the usual one", unquote(export), header
            )
