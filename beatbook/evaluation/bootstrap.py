"""Bootstrap confidence intervals for ROC AUC.

Uses the Poisson bootstrap: each row appears in a resample Poisson(1) times, so n rows with
the same score and label appear Poisson(n) times. The per-score counts are sorted and shuffled once, not
once per resample; each task computes all resamples for its own score range.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.evaluation.auc import auc_expr, merge_score_ranges, count_by_score
from beatbook.evaluation.logged import get_valid_scores
from beatbook.functions.draws import DEFAULT_SEED
from beatbook.session import get_shuffle_partitions

N_RESAMPLES = 200
MIN_ROWS_PER_LABEL = 30

# Resample ID reserved for the observed data, which is processed alongside the resamples.
_OBSERVED_SAMPLE_ID = 0
_RANGE_SCHEMA = "model_name string, resample int, lowest_score double, positives bigint, negatives bigint, net_wins double"


def compute_auc_intervals(
    log_df: DataFrame,
    n_resamples: int = N_RESAMPLES,
    confidence: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the exact ``auc`` with ``auc_low`` and ``auc_high`` for each model with enough rows in both classes.

    Random draws are derived from a hash of the seed, model and score, so they do not depend on partitioning.
    """
    counts_df = count_by_score(get_valid_scores(log_df), ["model_name"])
    # Resampling is expensive per row, so fix the partition count instead of sizing partitions by bytes.
    n_partitions = get_shuffle_partitions(log_df.sparkSession)
    ranges_df = (
        counts_df.repartitionByRange(n_partitions, "model_name", "score")
        .sortWithinPartitions("model_name", "score")
        .withColumn("draw_key", F.xxhash64(F.lit(seed), "model_name", "score"))
        .mapInPandas(_make_range_resampler(n_resamples), _RANGE_SCHEMA)
    )
    auc_df = merge_score_ranges(
        ranges_df, ["model_name", "resample"], "lowest_score"
    ).withColumn("auc", auc_expr())

    is_observed = F.col("resample") == _OBSERVED_SAMPLE_ID
    tail_prob = (1 - confidence) / 2
    intervals_df = auc_df.groupBy("model_name").agg(
        F.max(F.when(is_observed, F.least("positives", "negatives"))).alias(
            "rarer_label"
        ),
        F.max(F.when(is_observed, F.col("positives") + F.col("negatives"))).alias(
            "total"
        ),
        F.max(F.when(is_observed, F.col("auc"))).alias("auc"),
        F.percentile(F.when(~is_observed, F.col("auc")), tail_prob).alias("auc_low"),
        F.percentile(F.when(~is_observed, F.col("auc")), 1 - tail_prob).alias(
            "auc_high"
        ),
    )
    return intervals_df.filter(F.col("rarer_label") >= MIN_ROWS_PER_LABEL).drop(
        "rarer_label"
    )


def _make_range_resampler(
    n_resamples: int,
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build the ``mapInPandas`` function. It is self-contained so that executors need not import this package."""

    def draw_uniform(keys: np.ndarray, first_draw: int) -> np.ndarray:
        """Draw uniform values in [0, 1) using SplitMix64, with one row per resample and one column per key."""
        draw_ids = np.arange(first_draw, first_draw + n_resamples, dtype=np.uint64)[
            :, np.newaxis
        ]
        bits = keys + draw_ids * np.uint64(0x9E3779B97F4A7C15)
        bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return ((bits ^ (bits >> np.uint64(31))) >> np.uint64(11)) / 2.0**53

    def build_poisson_cdf(mean: int) -> tuple[int, np.ndarray]:
        """Return the lower bound and CDF of a Poisson distribution with its negligible tails truncated."""
        half_width = int(10 * mean**0.5) + 10
        counts = np.arange(max(0, mean - half_width), mean + half_width)
        log_mass = np.concatenate([[0.0], np.cumsum(np.log(mean / counts[1:]))])
        cumulative = np.cumsum(np.exp(log_mass - log_mass.max()))
        return counts[0], cumulative / cumulative[-1]

    def resample_counts(
        counts: np.ndarray, keys: np.ndarray, first_draw: int
    ) -> np.ndarray:
        """Return a matrix with the observed counts in row 0 and one resample in each remaining row."""
        samples = np.zeros((n_resamples + 1, len(counts)), dtype=np.int64)
        samples[_OBSERVED_SAMPLE_ID] = counts
        for count in np.unique(counts[counts > 0]):
            indices = np.flatnonzero(counts == count)
            min_count, cdf = build_poisson_cdf(int(count))
            samples[1:, indices] = min_count + np.searchsorted(
                cdf, draw_uniform(keys[indices], first_draw), "right"
            )
        return samples

    def resample_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranges: dict[str, pd.DataFrame] = {}
        for batch in batches:
            for model, counts_pdf in batch.groupby("model_name", sort=False):
                if model not in ranges:
                    ranges[model] = pd.DataFrame(
                        {"model_name": model, "resample": range(n_resamples + 1)}
                    ).assign(
                        lowest_score=counts_pdf["score"].min(),
                        positives=0,
                        negatives=0,
                        net_wins=0.0,
                    )
                totals_pdf = ranges[model]
                keys = counts_pdf["draw_key"].to_numpy().view(np.uint64)
                positives = resample_counts(counts_pdf["positives"].to_numpy(), keys, 1)
                negatives = resample_counts(
                    counts_pdf["negatives"].to_numpy(), keys, 1 + n_resamples
                )
                wins = positives * (
                    totals_pdf[["negatives"]].to_numpy(float) + negatives.cumsum(axis=1)
                )
                losses = negatives * (
                    totals_pdf[["positives"]].to_numpy(float) + positives.cumsum(axis=1)
                )
                totals_pdf["net_wins"] += wins.sum(axis=1) - losses.sum(axis=1)
                totals_pdf["positives"] += positives.sum(axis=1)
                totals_pdf["negatives"] += negatives.sum(axis=1)
        yield from ranges.values()

    return resample_ranges
