"""Profiling of typed incident tables and checks for data quality issues that distort counts and models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

from beatbook.functions import clock
from beatbook.functions.outcomes import arrests, known_outcomes, total
from beatbook.functions.spelling import match_key
from beatbook.functions.sums import sum_or_zero, sum_columns
from beatbook.operators.bounded import create_small_dataframe
from beatbook.operators.keys import deduplicate_by_key
from beatbook.operators.skew import transform_by_group_size
from beatbook.storage.scratch import materialize


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, null count, exact distinct count, and value range or maximum length.

    All columns are profiled in a single scan and one shuffle of (column, value) pairs.
    """
    fields = df.schema.fields
    unpivoted = df.select(
        F.posexplode(F.array(*map(_cast_to_common_type, fields))).alias(
            "column_no", "cell"
        )
    )
    counts = (
        unpivoted.select("column_no", "cell.*")
        .groupBy("column_no", "whole", "fraction", "text")
        .agg(total())
    )
    is_null = (
        F.col("whole").isNull() & F.col("fraction").isNull() & F.col("text").isNull()
    )
    numeric_value = F.coalesce(
        F.col("whole").cast("double"), F.nanvl("fraction", F.lit(None))
    )
    column_stats = counts.groupBy("column_no").agg(
        F.sum("total").alias("n_rows"),
        F.sum(F.when(is_null, F.col("total"))).alias("n_null"),
        F.count_if(~is_null).alias("n_distinct"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
        F.max(F.length("text")).alias("max_length"),
    )
    column_metadata = create_small_dataframe(
        df.sparkSession,
        [
            (
                i,
                f.name,
                f.dataType.simpleString(),
                isinstance(f.dataType, NumericType),
                f.dataType == StringType(),
            )
            for i, f in enumerate(fields)
        ],
        "column_no int, column_name string, column_type string, is_number boolean, is_text boolean",
    )
    return column_metadata.join(column_stats, "column_no", "left").select(
        "column_name",
        "column_type",
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("n_rows", "n_null", "n_distinct")
        ),
        *(
            F.when(F.col("is_number"), F.col(name)).alias(name)
            for name in ("min_value", "max_value")
        ),
        F.when(F.col("is_text"), F.col("max_length")).alias("max_length"),
    )


def compute_column_stats(df: DataFrame) -> DataFrame:
    """Compute row, non-null and distinct counts and numeric min/max per ``column_no`` of any non-empty DataFrame."""
    renamed = df.toDF(*(f"column_{i}" for i in range(len(df.columns))))
    structs = [
        F.struct(
            # Adding zero normalizes -0.0 to 0.0.
            (F.col(name) + 0.0 if sql_type == "double" else F.col(name))
            .cast("string")
            .alias("text"),
            (F.col(name) if sql_type in ("int", "bigint", "double") else F.lit(None))
            .cast("double")
            .alias("number"),
        )
        for name, sql_type in renamed.dtypes
    ]
    unpivoted = renamed.select(
        F.posexplode(
            F.array(*structs).cast("array<struct<text string, number double>>")
        )
    )
    counts = unpivoted.groupBy(
        F.col("pos").alias("column_no"), "col.text", "col.number"
    ).count()
    return counts.groupBy("column_no").agg(
        F.sum("count").alias("n_rows"),
        F.sum(F.nvl2("text", "count", F.lit(0))).alias("n_values"),
        F.count("text").alias("n_distinct"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )


def audit_dropped_rows(incidents: DataFrame) -> DataFrame:
    """Count rows dropped from model input by reason, plus year mismatches and duplicates, per ``incident_year``."""
    has_valid_time = F.coalesce(clock.is_valid_time(), F.lit(False))
    drop_reasons = {
        "bad_time": ~has_valid_time,
        "no_district": F.col("district").isNull(),
        "no_type": F.col("primary_type").isNull(),
        "no_domestic": F.col("domestic").isNull(),
        "no_arrest": F.col("arrest").isNull(),
    }
    flags = drop_reasons | {
        "year_mismatch": has_valid_time & (clock.year_of() != F.col("incident_year"))
    }
    incident_counts = (
        incidents.withColumns(flags)
        .groupBy("incident_year", "incident_id", *flags)
        .agg(total())
    )
    is_dropped = F.greatest(*drop_reasons)
    flag_columns = [*drop_reasons, "dropped", "kept", "year_mismatch"]
    return (
        incident_counts.withColumns({"dropped": is_dropped, "kept": ~is_dropped})
        .groupBy("incident_year")
        .agg(
            *sum_columns("total"),
            *(
                sum_or_zero(F.when(F.col(name), F.col("total"))).alias(name)
                for name in flag_columns
            ),
            (F.sum("total") - F.count("*")).alias("extra_copies"),
        )
    )


def find_spelling_variants(incidents: DataFrame, column: str) -> DataFrame:
    """Map each value in the column to its most frequent spelling, ignoring case, whitespace and punctuation."""
    counts = incidents.dropna(subset=[column]).groupBy(column).agg(total())
    spellings = materialize(
        counts.withColumn("match_key", match_key(F.col(column))), "spellings"
    )
    canonical = spellings.groupBy("match_key").agg(
        F.min(F.struct(-F.col("total"), column))[column].alias("usual_spelling"),
        F.sum("total").alias("merged_total"),
    )
    return spellings.join(canonical, "match_key").select(
        column, "total", "match_key", "usual_spelling", "merged_total"
    )


def find_multi_record_cases(incidents: DataFrame) -> DataFrame:
    """Find cases with multiple distinct incidents and report whether their types or outcomes conflict."""
    return transform_by_group_size(
        incidents.dropna(subset=["case_number"]),
        ["case_number"],
        ordinary=lambda df: _summarize_cases(_drop_single_row_cases(df)),
        large=_summarize_cases,
    )


def _drop_single_row_cases(incidents: DataFrame) -> DataFrame:
    """Drop single-row cases, which are the vast majority. Later steps reuse this shuffle on ``case_number``."""
    n_rows = F.count("*").over(Window.partitionBy("case_number"))
    return incidents.withColumn("n_rows", n_rows).filter(F.col("n_rows") > 1)


def _summarize_cases(incidents: DataFrame) -> DataFrame:
    records = deduplicate_by_key(
        incidents, "incident_id", "case_number", "primary_type", "arrest"
    )
    cases = records.groupBy("case_number").agg(
        F.count("*").alias("n_records"),
        F.min("incident_id").alias("first_incident_id"),
        F.count_distinct("primary_type").alias("n_types"),
        arrests(),
        known_outcomes(),
    )
    has_mixed_outcome = (F.col("arrests") > 0) & (
        F.col("arrests") < F.col("known_outcomes")
    )
    return (
        cases.filter(F.col("n_records") > 1)
        .withColumn("mixed_outcome", has_mixed_outcome)
        .drop("known_outcomes")
    )


def _cast_to_common_type(field: StructField) -> Column:
    """Wrap a column in a (bigint, double, string) struct, populating only the field that stores it losslessly."""
    if isinstance(field.dataType, (IntegralType, BooleanType)):
        target = "whole"
    else:
        target = "fraction" if isinstance(field.dataType, FractionalType) else "text"
    dtypes = {"whole": "bigint", "fraction": "double", "text": "string"}
    return F.struct(
        *(
            (F.col(field.name) if name == target else F.lit(None)).cast(dt).alias(name)
            for name, dt in dtypes.items()
        )
    )
