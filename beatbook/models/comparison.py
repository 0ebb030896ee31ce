"""Comparison of several models on the same train/test split."""

import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.evaluation.auc import compute_auc, count_by_score, with_best_flag
from beatbook.evaluation.confusion import (
    CONFUSION_CELLS,
    confusion_count_exprs,
    with_metrics,
)
from beatbook.models.cells import WEIGHT_COLUMN
from beatbook.models.learners import DEFAULT_LEARNERS, Learner
from beatbook.models.model import ArrestModel
from beatbook.models.split import Holdout
from beatbook.models.training import TrainingSet
from beatbook.operators.bounded import create_small_dataframe

logger = logging.getLogger(__name__)

METRICS = ("auc", "accuracy", "weighted_f1", "weighted_precision", "weighted_recall")

_TRIAL_SCHEMA = "place int, model string, tn bigint, fp bigint, fn bigint, tp bigint, auc double, train_seconds double"


@dataclass(frozen=True)
class ModelComparison:
    """Fitted models keyed by name, and a results table with one row per model."""

    models: dict[str, ArrestModel]
    results: DataFrame


def compute_cell_auc(
    scored_dfs: Sequence[DataFrame], group_cols: Sequence[str], *extra_counts
) -> DataFrame:
    """Compute the exact ROC AUC per group over the union of scored cells, along with the sums of any extra counts."""
    score_counts = count_by_score(
        reduce(DataFrame.unionByName, scored_dfs),
        group_cols,
        WEIGHT_COLUMN,
        *extra_counts
    )
    return compute_auc(score_counts, group_cols)


def compare_models(
    holdout: Holdout, learners: Mapping[str, Learner] = DEFAULT_LEARNERS
) -> ModelComparison:
    """Train each learner on shared features and evaluate it on the test cells, sequentially to isolate timings.

    The results include the confusion matrix counts, `METRICS`, ``is_best`` (by ROC AUC) and ``train_seconds``.
    Test rows with a category unseen in training count towards ``n_test`` but not the confusion matrix.
    """
    spark = holdout.cells.sparkSession
    training_set = TrainingSet.of(holdout.train)

    def train_and_evaluate(name: str) -> tuple[ArrestModel, tuple]:
        start_time = time.perf_counter()
        model = training_set.fit(learners[name])
        train_seconds = time.perf_counter() - start_time
        logger.info("trained %s in %.1f s", name, train_seconds)
        test_metrics = compute_cell_auc(
            [model.score_cells(holdout.test)], [], *confusion_count_exprs(WEIGHT_COLUMN)
        )
        return model, (
            name,
            *test_metrics.select(*CONFUSION_CELLS, "auc").first(),
            train_seconds,
        )

    models, trials = zip(*map(train_and_evaluate, learners))
    trials_df = create_small_dataframe(
        spark,
        [(position, *trial) for position, trial in enumerate(trials)],
        _TRIAL_SCHEMA,
    )
    results = (
        with_best_flag(with_metrics(trials_df), F.col("auc"), "place")
        .orderBy("place")
        .select(
            "model",
            *holdout.size_columns(),
            *CONFUSION_CELLS,
            *METRICS,
            "is_best",
            "train_seconds"
        )
    )
    return ModelComparison(dict(zip(learners, models)), results)
