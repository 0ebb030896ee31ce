"""Data quality checks on raw CSV export lines. All require a ``line_text`` column; most also take ``line_id``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.functions import clock, csv_lines
from beatbook.functions.outcomes import total
from beatbook.functions.sums import sum_or_zero
from beatbook.operators.keys import get_latest_per_key, deduplicate_by_sort
from beatbook.operators.reconcile import reconcile_counts
from beatbook.schema import INCIDENT_COLUMNS, INCIDENT_FIELDS
from beatbook.sources.csv_export import parse_records
from beatbook.storage.scratch import materialize

ACCEPTED = "ok"
# Verdicts for non-record lines, which count as neither valid nor invalid.
NON_RECORD_VERDICTS = ("empty", "header")

COUNTED_DIMENSIONS = {
    "type": "primary_type",
    "location": "location_description",
    "arrest": "arrest",
    "year": "incident_year",
}
COMPARED_COLUMNS = (
    "arrest",
    "district",
    "domestic",
    "incident_year",
    "location_description",
    "occurred_text",
    "primary_type",
)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with each line's first validation error, or `ACCEPTED`. Only the ID is non-nullable."""
    line = F.col("line_text")
    verdict = (
        F.when(line == "", "empty")
        .when(csv_lines.is_header(line), "header")
        .when(csv_lines.has_unpaired_quote(line), "open_quote")
        .when(~csv_lines.has_all_fields(), "field_count")
        .when(
            F.col("incident_id").isNull() | _has_type_mismatch("incident_id"), "bad_id"
        )
        .when(~clock.is_valid_time(), "bad_date")
        .when(_has_type_mismatch("arrest") | _has_type_mismatch("domestic"), "bad_flag")
        .when(
            _has_type_mismatch("district") | _has_type_mismatch("incident_year"),
            "bad_number",
        )
        .otherwise(ACCEPTED)
    )
    return lines.select("*", csv_lines.parse_text_fields(line)).select(
        *lines.columns, verdict.alias("verdict")
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Return each field's name from the first header, narrowest compatible type and value counts by type.

    Only well-formed lines are used. The counts show how many nonconforming values force a field to string type.
    """
    line = F.col("line_text")
    first_header = lines.filter(csv_lines.is_header(line)).agg(
        F.min_by(line, "line_id").alias("line_text")
    )
    fields = F.array(*INCIDENT_COLUMNS)
    column_names = _explode_fields(first_header, fields).withColumnRenamed(
        "value", "column_name"
    )

    records = lines.filter(
        csv_lines.is_record(line) & ~csv_lines.has_unpaired_quote(line)
    )
    values = _explode_fields(records, F.when(csv_lines.has_all_fields(), fields))
    type_counts = values.groupBy(
        "field_no", csv_lines.infer_value_type(F.col("value")).alias("kind")
    ).agg(total())

    def count_values_of_type(*value_types: str) -> Column:
        return sum_or_zero(F.when(F.col("kind").isin(*value_types), F.col("total")))

    def has_only_types(*value_types: str) -> Column:
        return F.bool_and(
            F.when(F.col("kind") != "empty", F.col("kind").isin(*value_types))
        )

    inferred_type = (
        F.when(has_only_types("flag"), "boolean")
        .when(has_only_types("int"), "int")
        .when(has_only_types("int", "bigint"), "bigint")
        .when(has_only_types("int", "bigint", "decimal"), "double")
        .otherwise("string")
    )
    return (
        column_names.join(type_counts, "field_no", "left")
        .groupBy("field_no", "column_name")
        .agg(
            inferred_type.alias("inferred_type"),
            count_values_of_type("empty").alias("n_empty"),
            count_values_of_type("flag").alias("n_flag"),
            count_values_of_type("int", "bigint").alias("n_whole"),
            count_values_of_type("decimal").alias("n_decimal"),
            count_values_of_type("huge", "text").alias("n_text"),
        )
    )


def compare_with_comma_split(lines: DataFrame) -> DataFrame:
    """Reconcile counts by type, location, outcome and year between CSV parsing and a naive comma split.

    Hand-written jobs often use the naive split, where a quoted comma shifts all subsequent fields.
    """
    line = F.col("line_text")
    records = lines.filter(csv_lines.is_record(line))
    dimension_structs = (
        F.struct(
            F.lit(dimension).alias("dimension"),
            F.get("pieces", INCIDENT_COLUMNS.index(column)).alias("legacy"),
            F.coalesce(column, F.lit("")).alias("parsed"),
        )
        for dimension, column in COUNTED_DIMENSIONS.items()
    )
    pair_counts = materialize(
        records.select(
            F.split(line, ",").alias("pieces"), csv_lines.parse_text_fields(line)
        )
        .select(F.inline(F.array(*dimension_structs)))
        .groupBy("dimension", "legacy", "parsed")
        .agg(total()),
        "readings",
    )
    legacy_counts, parsed_counts = (
        pair_counts.select("dimension", method, "total")
        .toDF("dimension", "item", f"{method}_count")
        .dropna()
        for method in ("legacy", "parsed")
    )
    return reconcile_counts(
        legacy_counts,
        parsed_counts,
        ["dimension", "item"],
        "legacy_count",
        "parsed_count",
    )


def compare_with_table(lines: DataFrame, incidents: DataFrame) -> DataFrame:
    """Diff the latest export records against the table, returning a status and changed fields for every incident."""
    records = parse_records(lines, keep=["line_id"]).select(
        "incident_id", "line_id", *COMPARED_COLUMNS
    )
    export_records = get_latest_per_key(
        records.dropna(subset=["incident_id"]), ["incident_id"], ["line_id"]
    )
    table_records = deduplicate_by_sort(incidents, "incident_id", *COMPARED_COLUMNS)
    export_df, table_df = (
        df.select("incident_id", F.struct(*COMPARED_COLUMNS).alias(name))
        for name, df in (("exported", export_records), ("stored", table_records))
    )
    changed_fields = F.concat_ws(
        ",",
        *(
            F.when(~F.col("exported")[name].eqNullSafe(F.col("stored")[name]), name)
            for name in COMPARED_COLUMNS
        ),
    )
    status = (
        F.when(F.col("stored").isNull(), "export_only")
        .when(F.col("exported").isNull(), "table_only")
        .when(changed_fields == "", "same")
        .otherwise("changed")
    )
    return (
        export_df.join(table_df, "incident_id", "full")
        .withColumn("status", status)
        .select(
            "incident_id",
            "status",
            F.when(F.col("status") == "changed", changed_fields).alias(
                "changed_fields"
            ),
        )
    )


def _has_type_mismatch(column_name: str) -> Column:
    raw_value = F.col(column_name)
    sql_type = INCIDENT_FIELDS[INCIDENT_COLUMNS.index(column_name)].sql_type
    return raw_value.isNotNull() & csv_lines.strict_cast(raw_value, sql_type).isNull()


def _explode_fields(lines: DataFrame, fields: Column) -> DataFrame:
    """Parse each line and explode ``fields``, an array of its string fields, into ``field_no`` and ``value`` rows."""
    parsed = lines.select(csv_lines.parse_text_fields(F.col("line_text")))
    values = parsed.select(F.posexplode(fields).alias("position", "value"))
    return values.select((F.col("position") + 1).alias("field_no"), "value")
