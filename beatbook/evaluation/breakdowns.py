"""Comparisons of logged models: against each other, by incident segment and over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.evaluation.auc import (
    compute_approx_auc,
    bucket_by_score,
    compute_auc,
    count_by_score,
    with_best_flag,
)
from beatbook.evaluation.confusion import CONFUSION_CELLS, confusion_count_exprs
from beatbook.evaluation.logged import is_binary, get_valid_scores
from beatbook.functions.outcomes import total
from beatbook.functions.sums import sum_or_zero
from beatbook.operators.keys import get_latest_per_key, deduplicate_by_key

SEGMENT_COLUMNS = ("district", "primary_type", "domestic")


def compute_model_auc(log_df: DataFrame) -> DataFrame:
    """Compute each model's exact ROC AUC and flag the best model."""
    group_cols = ["model_name"]
    auc_df = compute_auc(
        bucket_by_score(
            count_by_score(get_valid_scores(log_df), group_cols), group_cols
        ),
        group_cols,
    )
    return with_best_flag(auc_df, F.col("auc"), "model_name")


def compute_monthly_auc(log_df: DataFrame) -> DataFrame:
    """Compute each model's approximate ROC AUC per scoring month, plus an overall row with a null month."""
    scores_df = get_valid_scores(
        log_df, F.trunc(F.col("scored_at").cast("date"), "month").alias("month")
    )
    exploded_df = scores_df.withColumn(
        "month_start", F.explode(F.array("month", F.lit(None)))
    )
    return compute_approx_auc(exploded_df, ["model_name", "month_start"])


def compute_segment_metrics(
    log_df: DataFrame,
    incidents_df: DataFrame,
    segments: Sequence[str] = SEGMENT_COLUMNS,
) -> DataFrame:
    """Compute confusion counts and ROC AUC per model and value of each segment column.

    Predictions without a matching incident get a null ``item``. Scores are bucketed once for all
    segments, then each row is exploded into one row per segment within its bucket.
    """
    scores_df = get_valid_scores(
        log_df.filter(is_binary("prediction")), "incident_id", "prediction"
    )
    attributes_df = deduplicate_by_key(incidents_df, "incident_id", *segments)
    # Both sides are shuffled just for this join, which lets Spark split partitions skewed by a hot incident_id.
    joined_df = scores_df.join(attributes_df, "incident_id", "left")
    counts_df = count_by_score(
        joined_df, ["model_name", *segments], None, *confusion_count_exprs()
    )
    items = (
        F.struct(F.lit(name).alias("segment"), F.col(name).cast("string").alias("item"))
        for name in segments
    )
    exploded_df = (
        bucket_by_score(counts_df, ["model_name"])
        .select("*", F.inline(F.array(*items)))
        .drop(*segments)
    )
    group_cols = ["model_name", "segment", "item"]
    return compute_auc(exploded_df, group_cols).select(
        *group_cols, *CONFUSION_CELLS, "auc"
    )


def compare_model_pairs(log_df: DataFrame) -> DataFrame:
    """Run McNemar's test for each pair of models, using their latest predictions for the incidents both scored.

    Incidents are first counted by the pattern of which models predicted them correctly. Pairing models
    within these few patterns avoids a self-join of the log.
    """
    is_correct = F.col("label") == F.col("prediction")
    evaluated_df = log_df.filter(is_binary("label") & is_binary("prediction")).select(
        "incident_id",
        "model_name",
        "scored_at",
        "prediction_id",
        is_correct.alias("right"),
    )
    patterns_df = (
        get_latest_per_key(
            evaluated_df, ["incident_id", "model_name"], ["scored_at", "prediction_id"]
        )
        .groupBy("incident_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("model_name", "right"))).alias(
                "pattern"
            )
        )
        .groupBy("pattern")
        .agg(total())
    )
    model_a_df = patterns_df.select(
        "pattern", "total", F.posexplode("pattern").alias("position", "a")
    )
    pairs_df = model_a_df.withColumn(
        "b", F.explode(F.slice("pattern", F.col("position") + 2, F.size("pattern")))
    )
    a_correct = F.col("a.right")
    b_correct = F.col("b.right")
    conditions = {
        "both_right": a_correct & b_correct,
        "only_a_right": a_correct & ~b_correct,
        "only_b_right": ~a_correct & b_correct,
        "both_wrong": ~a_correct & ~b_correct,
    }
    counts_df = pairs_df.groupBy(
        F.col("a.model_name").alias("model_a"), F.col("b.model_name").alias("model_b")
    ).agg(
        *(
            sum_or_zero(F.when(condition, F.col("total"))).alias(name)
            for name, condition in conditions.items()
        )
    )
    only_a = F.col("only_a_right")
    only_b = F.col("only_b_right")
    return counts_df.withColumn(
        "chi_square", F.try_divide(F.pow(only_a - only_b, 2), only_a + only_b)
    )
