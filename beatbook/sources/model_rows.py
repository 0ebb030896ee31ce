"""Normalize incidents from any source to the input schema of the arrest models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.functions import clock
from beatbook.schema import FEATURE_COLUMNS

DERIVED_COLUMNS = ("occurred_at", "hour_of_day", "domestic_str", "label")

_MODEL_ROW_TYPES = {
    "incident_id": "bigint",
    "district": "int",
    "primary_type": "string",
    "hour_of_day": "int",
    "domestic_str": "string",
    "label": "int",
}


def with_derived_columns(df: DataFrame) -> DataFrame:
    """Add the `DERIVED_COLUMNS`, which are null where the source value is missing or invalid.

    A column is added only if it does not already exist and its source column does.
    """
    derivations = {
        "occurred_at": ("occurred_text", clock.parse_time()),
        "hour_of_day": ("occurred_text", clock.parse_hour()),
        "domestic_str": ("domestic", F.col("domestic").cast("string")),
        "label": ("arrest", F.col("arrest").cast("int")),
    }
    existing = set(df.columns)
    return df.withColumns(
        {
            name: expr
            for name, (source, expr) in derivations.items()
            if source in existing and name not in existing
        }
    )


def select_model_inputs(df: DataFrame) -> DataFrame:
    """Select only the narrow columns that `select_usable_rows` needs, without filtering any rows."""
    derived_df = with_derived_columns(df)
    return derived_df.select(
        [name for name in _MODEL_ROW_TYPES if name in derived_df.columns]
    )


def has_features() -> Column:
    """Return a predicate for rows whose features are all non-null. Requires the derived columns."""
    has_district, has_type, has_hour, has_domestic = (
        F.col(name).isNotNull() for name in FEATURE_COLUMNS
    )
    return has_district & has_type & has_hour & has_domestic


def is_usable() -> Column:
    """Return a predicate for training rows, which have all features and a label. Requires the derived columns."""
    return has_features() & F.col("label").isNotNull()


def select_usable_rows(df: DataFrame, *extra_cols) -> DataFrame:
    """Return the rows usable for training in a schema common to all sources, without deduplicating.

    The columns are ``incident_id`` (null if the source has none), the features, ``label`` and ``extra_cols``.
    """
    if "hour_of_day" not in df.columns:
        # Filter first so the timestamp is validated once per row, not again when extracting the hour.
        valid_time_df = df.filter(clock.is_valid_time())
        df = valid_time_df.withColumns(
            {"occurred_at": clock.time_of(), "hour_of_day": clock.hour_of()}
        )
    if "incident_id" not in df.columns:
        df = df.withColumn("incident_id", F.lit(None))
    common_cols = [
        F.col(name).cast(sql_type).alias(name)
        for name, sql_type in _MODEL_ROW_TYPES.items()
    ]
    return (
        with_derived_columns(df).filter(is_usable()).select(*common_cols, *extra_cols)
    )
