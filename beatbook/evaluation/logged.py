"""Filtering, deduplication and label auditing for the prediction log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.functions.outcomes import total
from beatbook.functions.sums import sum_columns
from beatbook.operators.keys import deduplicate_by_sort, deduplicate_by_key


def is_binary(col_name: str) -> Column:
    """Check whether a label or prediction is 0 or 1. This excludes scoring failures and unknown outcomes."""
    return F.col(col_name).isin(0, 1)


def get_valid_scores(log_df: DataFrame, *extra_cols) -> DataFrame:
    """Return the ID, model, score, label and ``extra_cols`` of deduplicated, labeled rows with a score in [0, 1]."""
    valid_df = log_df.filter(is_binary("label") & F.col("score").between(0, 1))
    return deduplicate_by_key(
        valid_df, "prediction_id", "model_name", "score", "label", *extra_cols
    )


def get_valid_predictions(log_df: DataFrame) -> DataFrame:
    """Return the ID, model, prediction and label of deduplicated rows with a binary label and prediction."""
    valid_df = log_df.filter(is_binary("label") & is_binary("prediction"))
    return deduplicate_by_key(
        valid_df, "prediction_id", "model_name", "prediction", "label"
    )


def audit_labels(log_df: DataFrame, incidents_df: DataFrame) -> DataFrame:
    """Compare logged labels with incident outcomes and count predictions per model and ``finding``.

    Predictions are aggregated per incident before the join, so frequently scored incidents do not cause skew.
    """
    group_cols = ["incident_id", "model_name", "label"]
    label_counts_df = (
        deduplicate_by_key(log_df, "prediction_id", *group_cols)
        .groupBy(group_cols)
        .agg(total())
    )
    outcomes_df = deduplicate_by_sort(incidents_df, "incident_id", "arrest").withColumn(
        "is_matched", F.lit(True)
    )
    finding = (
        F.when(F.col("is_matched").isNull(), "no_incident")
        .when(F.col("arrest").isNull(), "no_outcome")
        .when(F.col("label").isNull(), "no_label")
        .when(F.col("label") == F.col("arrest").cast("int"), "agrees")
        .otherwise("contradicts")
    )
    joined_df = label_counts_df.join(outcomes_df, "incident_id", "left")
    return joined_df.groupBy("model_name", finding.alias("finding")).agg(
        *sum_columns("total")
    )
