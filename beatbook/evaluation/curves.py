"""Per-model threshold, calibration and gains metrics. All functions take the prediction log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatbook.evaluation.auc import count_by_score
from beatbook.evaluation.confusion import f1
from beatbook.evaluation.logged import get_valid_scores
from beatbook.functions.outcomes import total
from beatbook.operators.running import RunningAggregate, with_running_aggregates
from beatbook.operators.skew import has_large_group

DEFAULT_THRESHOLD = 0.5

_MODEL_KEY = ["model_name"]


def compute_curve_points(log_df: DataFrame) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct score."""
    tp, fp = F.col("tp"), F.col("fp")
    return _count_at_thresholds(log_df).select(
        "model_name",
        "threshold",
        "tp",
        "fp",
        F.try_divide(tp, "all_positives").alias("true_positive_rate"),
        F.try_divide(fp, "all_negatives").alias("false_positive_rate"),
        (tp / (tp + fp)).alias("arrest_precision"),
    )


def compute_average_precision(log_df: DataFrame) -> DataFrame:
    """Compute each model's average precision, which is null if it has no positive labels.

    Unlike ROC AUC, this metric is dominated by the top of the ranking. The random baseline is ``base_rate``.
    """
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    return (
        _count_at_thresholds(log_df)
        .groupBy("model_name")
        .agg(
            (F.max("tp") / (F.max("tp") + F.max("fp"))).alias("base_rate"),
            F.try_divide(F.sum(F.col("positives") * precision), F.max("tp")).alias(
                "average_precision"
            ),
        )
    )


def find_best_thresholds(log_df: DataFrame) -> DataFrame:
    """Return each model's highest threshold that maximizes F1 for arrests, plus the F1 at the default threshold."""
    points_df = (
        _count_at_thresholds(log_df)
        .filter(F.col("all_positives") > 0)
        .withColumn("fn", F.col("all_positives") - F.col("tp"))
        .withColumn("f1", f1(F.col("tp"), F.col("fp"), F.col("fn")))
    )
    above_default = F.when(F.col("threshold") > DEFAULT_THRESHOLD, F.col("threshold"))
    best_df = points_df.groupBy("model_name").agg(
        F.max_by(
            F.struct("threshold", "tp", "fp", "fn", "f1"), F.struct("f1", "threshold")
        ).alias("best"),
        F.coalesce(F.min_by("f1", above_default), F.lit(0.0)).alias("default_f1"),
    )
    return best_df.select("model_name", "best.*", "default_f1")


def compute_calibration(log_df: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute the mean score, observed arrest rate and Brier score per equal-width score bin, numbered from 0."""
    bin_index = F.least(F.floor(F.col("score") * n_bins), F.lit(n_bins - 1)).cast("int")
    error = F.col("score") - F.col("label")
    return (
        get_valid_scores(log_df)
        .groupBy("model_name", bin_index.alias("band"))
        .agg(
            total(),
            F.avg("score").alias("mean_score"),
            F.avg("label").alias("arrest_rate"),
            F.avg(error * error).alias("brier_score"),
        )
    )


def compute_decile_gains(log_df: DataFrame) -> DataFrame:
    """Compute arrest counts, cumulative gain and lift per model and score decile, highest scores first."""
    ranked_df = with_running_aggregates(
        get_valid_scores(log_df).withColumn("negated_score", -F.col("score")),
        _MODEL_KEY,
        ["negated_score", "prediction_id"],
        {
            "place": RunningAggregate("sum", F.lit(1), "before"),
            "model_rows": RunningAggregate("sum", F.lit(1), "all"),
        },
        large_groups=has_large_group(log_df, _MODEL_KEY),
    )
    deciles_df = ranked_df.groupBy(
        "model_name",
        F.expr("10 * place div model_rows + 1").cast("int").alias("decile"),
    ).agg(total(), F.sum("label").alias("arrests"), F.min("score").alias("min_score"))
    model_window = Window.partitionBy("model_name")
    total_arrests = F.sum("arrests").over(model_window)
    return deciles_df.withColumns(
        {
            "captured_share": F.try_divide(
                F.sum("arrests").over(model_window.orderBy("decile")), total_arrests
            ),
            "lift": F.try_divide(
                F.col("arrests") / F.col("total"),
                total_arrests / F.sum("total").over(model_window),
            ),
        }
    )


def _count_at_thresholds(log_df: DataFrame) -> DataFrame:
    """Count each model's positives and negatives at or above each distinct score, and in total."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    cumulative_df = with_running_aggregates(
        count_by_score(get_valid_scores(log_df), _MODEL_KEY),
        _MODEL_KEY,
        ["score"],
        {
            "positives_above": RunningAggregate("sum", positives, "after"),
            "negatives_above": RunningAggregate("sum", negatives, "after"),
            "all_positives": RunningAggregate("sum", positives, "all"),
            "all_negatives": RunningAggregate("sum", negatives, "all"),
        },
        large_groups=has_large_group(log_df, _MODEL_KEY),
    )
    return cumulative_df.select(
        "model_name",
        F.col("score").alias("threshold"),
        "positives",
        (positives + F.col("positives_above")).alias("tp"),
        (negatives + F.col("negatives_above")).alias("fp"),
        "all_positives",
        "all_negatives",
    )
