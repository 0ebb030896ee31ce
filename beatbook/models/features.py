"""Category indexes and feature vectors as plain DataFrames.

The models hold the same indexes as MLlib pipeline stages; see `beatbook.models.training`. This module applies
them with joins, which is faster per row and puts no limit on cardinality.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.functions.draws import DEFAULT_SEED
from beatbook.models.cells import WEIGHT_COLUMN
from beatbook.models.split import split_holdout
from beatbook.operators.ranking import descending_order, with_row_number
from beatbook.schema import FEATURE_COLUMNS
from beatbook.sources.changes import get_new_reports
from beatbook.sources.model_rows import (
    has_features,
    select_usable_rows,
    with_derived_columns,
)
from beatbook.storage.scratch import materialize

logger = logging.getLogger(__name__)

# Maps each categorical column to the index column that encodes it in the feature vector.
INDEX_COLUMNS = {"primary_type": "crime_index", "domestic_str": "domestic_index"}
VECTOR_COLUMNS = tuple(INDEX_COLUMNS.get(name, name) for name in FEATURE_COLUMNS)
# Display names for the feature vector's elements, used in reports.
FEATURE_NAMES = ("district", "crime_index", "hour", "domestic_index")

SAMPLE_SIZE = 5


def count_categories(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Count the values of the string columns, returning ``total`` per ``feature`` (column name) and ``category`` (value)."""
    weighted_df = df.select(
        *columns, (F.col(weight_col) if weight_col else F.lit(1)).alias("count")
    )
    unpivoted_df = weighted_df.unpivot(
        "count", list(columns), "feature", "category"
    ).dropna()
    return unpivoted_df.groupBy("feature", "category").agg(
        F.sum("count").alias("total")
    )


def fit_category_index(df: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Assign types and domestic values a zero-based ``index_no`` by descending frequency, with ties in code point order."""
    category_counts = count_categories(df, list(INDEX_COLUMNS), weight_col)
    ranked_df = with_row_number(
        category_counts,
        descending_order("total", "category"),
        "index_no",
        within=["feature"],
    )
    return ranked_df.withColumn("index_no", F.col("index_no") - 1)


def with_feature_vectors(df: DataFrame, category_index: DataFrame) -> DataFrame:
    """Add both index columns and the ``features`` array. An unseen category yields a null index and a null array."""
    materialized_index = materialize(category_index, "index")
    for column, index_column in INDEX_COLUMNS.items():
        lookup_df = (
            materialized_index.filter(F.col("feature") == column)
            .select("category", "index_no")
            .toDF(column, index_column)
        )
        df = df.join(lookup_df, column, "left")
    has_known_categories = (
        F.col("crime_index").isNotNull() & F.col("domestic_index").isNotNull()
    )
    return df.withColumn(
        "features",
        F.when(
            has_known_categories,
            F.array(*(F.col(name).cast("double") for name in VECTOR_COLUMNS)),
        ),
    )


def prepare_feature_table(incidents: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return every usable row with its split and feature vector. The indexes are fitted on the training split only."""
    split_df, holdout = split_holdout(select_usable_rows(incidents), seed)
    features_df = with_feature_vectors(
        split_df, fit_category_index(holdout.train, WEIGHT_COLUMN)
    ).select(
        "incident_id",
        "side",
        "primary_type",
        "crime_index",
        "district",
        "hour_of_day",
        "domestic_str",
        "domestic_index",
        "features",
        "label",
    )
    logger.info("feature vector: [%s]", ", ".join(FEATURE_NAMES))
    for row in features_df.filter(F.col("side") == "train").take(SAMPLE_SIZE):
        logger.info("training row: %s", row.asDict())
    return features_df


def encode_reports(incidents: DataFrame, changes: DataFrame) -> DataFrame:
    """Encode new reports as feature vectors, using category indexes fitted on historical incidents.

    Reports with missing features or unseen categories are dropped.
    """
    reports = get_new_reports(
        with_derived_columns(changes).filter(has_features()),
        "incident_id",
        *FEATURE_COLUMNS
    )
    encoded_df = with_feature_vectors(
        reports, fit_category_index(select_usable_rows(incidents))
    ).dropna(subset=list(INDEX_COLUMNS.values()))
    return encoded_df.select(
        "change_id", "incident_id", *INDEX_COLUMNS.values(), "features"
    )
