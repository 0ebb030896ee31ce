"""ROC AUC: the probability that an arrest scores higher than a non-arrest, with ties counting as half."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatbook.functions.sums import sum_or_zero, sum_columns
from beatbook.operators.running import SLICE, with_range_slices, repartition_by_slice

# Approximating each class's scores with this many quantiles, each with a rank error of at most 1 / accuracy,
# bounds the AUC error by 1 / quantiles + 2 / accuracy = 0.003.
_QUANTILES = 500
_QUANTILE_ACCURACY = 2_000


def count_by_score(
    df: DataFrame,
    group_cols: Sequence[str],
    weight_col: str | None = None,
    *aggs: Column,
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct ``score``, along with any extra aggregates."""
    weight = F.col(weight_col) if weight_col else F.lit(1)
    return df.groupBy(*group_cols, "score").agg(
        sum_or_zero(F.when(F.col("label") == 1, weight)).alias("positives"),
        sum_or_zero(F.when(F.col("label") == 0, weight)).alias("negatives"),
        *aggs,
    )


def bucket_by_score(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Partition each group's counts into score range buckets, so no task has to sort all of a model's scores."""
    return repartition_by_slice(with_range_slices(counts_df, [*group_cols, "score"]))


def compute_auc(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum `count_by_score` output per group and compute the exact ``auc``, which is null if a class is missing.

    A score may appear in multiple rows. Input that grows with the data must go through `bucket_by_score` first:
    pairs within a bucket are then counted locally, and cross-bucket pairs are derived from bucket totals.
    """
    count_cols = [
        name for name in counts_df.columns if name not in (*group_cols, SLICE, "score")
    ]
    ranges_df = counts_df.withColumn("net_wins", F.lit(0.0))
    order_col = "score"
    if SLICE in counts_df.columns:
        ranges_df = merge_score_ranges(
            ranges_df, [*group_cols, SLICE], "score", count_cols
        )
        order_col = SLICE
    return (
        merge_score_ranges(ranges_df, group_cols, order_col, count_cols)
        .withColumn("auc", auc_expr())
        .drop("net_wins")
    )


def merge_score_ranges(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    count_cols: Sequence[str] = ("positives", "negatives"),
) -> DataFrame:
    """Merge each group's score ranges into one row. ``order_col`` must sort the ranges by ascending score.

    Each range has ``positives``, ``negatives`` and ``net_wins``: concordant pairs (the positive scores higher)
    minus discordant pairs. Pairs tied on ``order_col`` count as both and cancel out.
    """
    running_window = Window.partitionBy(*group_cols).orderBy(order_col)
    wins = F.col("positives").cast("double") * F.sum("negatives").over(running_window)
    losses = F.col("negatives").cast("double") * F.sum("positives").over(running_window)
    net_wins_df = df.withColumn("net_wins", F.col("net_wins") + wins - losses)
    return net_wins_df.groupBy(*group_cols).agg(*sum_columns(*count_cols, "net_wins"))


def auc_expr() -> Column:
    """Return an expression for the ROC AUC of a fully merged score range."""
    pair_count = F.col("positives").cast("double") * F.col("negatives")
    return F.try_divide(pair_count + F.col("net_wins"), 2 * pair_count)


def compute_approx_auc(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute exact ``positives`` and ``negatives`` per group, and an ``approx_auc`` with an error below 0.005.

    Builds a quantile sketch of each class's scores in one pass, which avoids sorting the rows. Unlike with
    fixed-width bins, the error bound holds for any score distribution.
    """
    midpoints = F.expr(
        f"array({', '.join(f'{(step + 0.5) / _QUANTILES}D' for step in range(_QUANTILES))})"
    )
    by_label = [F.when(F.col("label") == label, F.col("score")) for label in (0, 1)]
    sketches_df = scores_df.groupBy(*group_cols).agg(
        F.struct(
            F.count(by_label[1]).alias("positives"),
            F.count(by_label[0]).alias("negatives"),
        ).alias("exact"),
        F.array(
            *(
                F.percentile_approx(score, midpoints, _QUANTILE_ACCURACY)
                for score in by_label
            )
        ).alias("quantiles"),
    )
    key_cols = [*group_cols, "exact"]
    quantiles_df = sketches_df.select(
        *key_cols, F.posexplode("quantiles").alias("label", "scores")
    )
    counts_df = count_by_score(
        quantiles_df.withColumn("score", F.explode("scores")), key_cols
    )
    return compute_auc(counts_df, key_cols).select(
        *group_cols, "exact.*", F.col("auc").alias("approx_auc")
    )


def with_best_flag(
    results_df: DataFrame, metric: Column, *tie_breakers: Column | str
) -> DataFrame:
    """Add ``is_best``, true for the single row with the highest non-null metric. Intended for one row per model."""
    rank = F.row_number().over(Window.orderBy(metric.desc_nulls_last(), *tie_breakers))
    return results_df.withColumn("is_best", (rank == 1) & metric.isNotNull())
