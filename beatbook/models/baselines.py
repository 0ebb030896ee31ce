"""Training-free baselines for the arrest models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.evaluation.auc import compute_auc
from beatbook.functions.sums import sum_columns
from beatbook.schema import FEATURE_COLUMNS
from beatbook.sources.model_rows import select_usable_rows

ALL_FEATURES = "all"


def compute_baseline_auc(incidents: DataFrame) -> DataFrame:
    """Compute the ROC AUC for each grouping set, scoring usable rows by their group's arrest rate.

    Returns one row per individual feature and one for `ALL_FEATURES` combined. Each AUC is an upper bound on
    these rows for any model using only those features, but with many groups much of it reflects overfitting.
    """
    label_counts = (
        select_usable_rows(incidents)
        .groupBy(*FEATURE_COLUMNS)
        .agg(
            F.count_if(F.col("label") == 1).alias("positives"),
            F.count_if(F.col("label") == 0).alias("negatives"),
        )
    )
    grouped_feature = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in FEATURE_COLUMNS)
    )
    group_counts = label_counts.groupingSets(
        [FEATURE_COLUMNS, *([name] for name in FEATURE_COLUMNS)], *FEATURE_COLUMNS
    ).agg(
        F.when(F.grouping_id() == 0, ALL_FEATURES)
        .otherwise(grouped_feature)
        .alias("grouped_by"),
        *sum_columns("positives", "negatives")
    )
    arrest_rate = F.col("positives") / (F.col("positives") + F.col("negatives"))
    score_counts = group_counts.groupBy("grouped_by", arrest_rate.alias("score")).agg(
        F.count("*").alias("n_groups"), *sum_columns("positives", "negatives")
    )
    return compute_auc(score_counts, ["grouped_by"]).select(
        "grouped_by", "n_groups", "auc"
    )
