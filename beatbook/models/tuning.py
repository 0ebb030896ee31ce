"""Tune the random forest's tree count and depth with a cross-validated grid search."""

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise, product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.functions.draws import DEFAULT_SEED
from beatbook.models.cells import WEIGHT_COLUMN
from beatbook.models.comparison import compute_cell_auc
from beatbook.models.learners import Forest
from beatbook.models.model import ArrestModel
from beatbook.models.split import FOLD_FRACTIONS, NUM_FOLDS, Holdout, split_holdout
from beatbook.models.training import TrainingSet, fit_model
from beatbook.operators.bounded import create_small_dataframe
from beatbook.schema import FEATURE_COLUMNS
from beatbook.session import run_in_parallel
from beatbook.storage.scratch import new_scratch_path

logger = logging.getLogger(__name__)

TREE_COUNTS = (50, 100, 200)
DEPTHS = (3, 5, 10)

# Each training task sends statistics for all active nodes. With many deep fits running concurrently,
# fewer, larger tasks give the same cluster utilization and halve the work.
_CELLS_PER_TASK = 25_000
# MLlib adds the partition index to the seed, so the seeds of different forest increments must be far apart.
_SEED_STRIDE = 20_011
# Decimal sums are order-independent, so equal scores stay tied.
_VOTE_DECIMAL_TYPE = "decimal(18, 15)"
_CELL_COLUMNS = (*FEATURE_COLUMNS, "label", WEIGHT_COLUMN)

_RESULT_SCHEMA = (
    "num_trees int, max_depth int, n_rows bigint, n_test bigint, "
    "fold_aucs array<double>, mean_auc double, is_best boolean, test_auc double"
)


@dataclass(frozen=True)
class TuningResult:
    """A row of results per setting, the winner refitted on all training rows, and the time it all took."""

    results: DataFrame
    best_model: ArrestModel
    seconds: float


def split_holdout_with_folds(df: DataFrame, seed: int = DEFAULT_SEED) -> Holdout:
    """Return a holdout split whose cells include the ``fold`` column required by `tune_forest`."""
    return split_holdout(df, seed, marks={"fold": FOLD_FRACTIONS})[1]


def tune_forest(
    holdout: Holdout,
    tree_counts: Sequence[int] = TREE_COUNTS,
    depths: Sequence[int] = DEPTHS,
    seed: int = DEFAULT_SEED,
) -> TuningResult:
    """Cross-validate every parameter combination on the same training folds, then refit and test the best.

    Ties are broken by fewer trees, then lower depth. A fold that is missing a class has no ROC AUC
    and is excluded from the mean.
    """
    start_time = time.perf_counter()
    param_grid = sorted(product(tree_counts, depths))
    auc_lookup = _compute_fold_aucs(holdout.train, tree_counts, depths, seed)
    fold_aucs = {
        params: [auc_lookup.get((*params, fold)) for fold in range(NUM_FOLDS)]
        for params in param_grid
    }
    mean_aucs = {
        params: _mean_ignoring_nulls(aucs) for params, aucs in fold_aucs.items()
    }
    best = max(param_grid, key=lambda params: mean_aucs[params] or 0.0)

    model = fit_model(holdout.train, Forest(*best, seed))
    test_auc = compute_cell_auc([model.score_cells(holdout.test)], []).first().auc
    elapsed = time.perf_counter() - start_time
    logger.info(
        "tuned %d settings in %.1f s; best is %d trees of depth %d",
        len(param_grid),
        elapsed,
        *best,
    )

    sizes = (holdout.n_rows, holdout.n_test)
    rows = [
        (
            *params,
            *sizes,
            fold_aucs[params],
            mean_aucs[params],
            params == best,
            test_auc if params == best else None,
        )
        for params in param_grid
    ]
    return TuningResult(
        create_small_dataframe(holdout.cells.sparkSession, rows, _RESULT_SCHEMA),
        model,
        elapsed,
    )


def build_forest_increment(
    start: int, end: int, depth: int, seed: int = DEFAULT_SEED
) -> Forest:
    """Return a learner for the additional trees that extend a forest from ``start`` to ``end`` trees."""
    return Forest(end - start, depth, seed + start * _SEED_STRIDE)


def _compute_fold_aucs(
    cells: DataFrame, tree_counts: Sequence[int], depths: Sequence[int], seed: int
) -> dict[tuple[int, int, int], float | None]:
    """Compute the ROC AUC for each (tree count, depth, fold).

    A forest averages independent trees, so larger forests can be built incrementally from smaller ones.
    Each increment is trained once: 200 trees rather than 350 for the counts 50, 100 and 200.
    """
    spark = cells.sparkSession
    votes_path = new_scratch_path(spark, "votes")

    def build_training_set(fold: int) -> TrainingSet:
        return TrainingSet.of(
            cells.filter(F.col("fold") != fold), cells_per_task=_CELLS_PER_TASK
        )

    training_sets = run_in_parallel(spark, build_training_set, range(NUM_FOLDS))

    def fit_and_write_votes(task: tuple[int, tuple[int, int], int]) -> None:
        depth, (start, end), fold = task
        model = training_sets[fold].fit(build_forest_increment(start, end, depth, seed))
        votes = (F.col("score") * (end - start)).cast(_VOTE_DECIMAL_TYPE).alias("votes")
        scored_df = model.score_cells(cells.filter(F.col("fold") == fold)).select(
            *_CELL_COLUMNS, votes
        )
        scored_df.write.parquet(
            f"{votes_path}/max_depth={depth}/fold={fold}/last_tree={end}"
        )

    increments = pairwise([0, *sorted(tree_counts)])
    tasks_slowest_first = sorted(
        product(depths, increments, range(NUM_FOLDS)), reverse=True
    )
    run_in_parallel(spark, fit_and_write_votes, tasks_slowest_first)

    vote_sums = (
        F.sum(F.when(F.col("last_tree") <= size, F.col("votes"))).alias(str(size))
        for size in tree_counts
    )
    id_cols = ["max_depth", "fold", *_CELL_COLUMNS]
    scores_df = (
        spark.read.parquet(votes_path)
        .groupBy(id_cols)
        .agg(*vote_sums)
        .unpivot(id_cols, None, "trees", "score")
    )
    auc_df = compute_cell_auc([scores_df], ["trees", "max_depth", "fold"])
    return {
        (int(row.trees), row.max_depth, row.fold): row.auc for row in auc_df.collect()
    }


def _mean_ignoring_nulls(values: Sequence[float | None]) -> float | None:
    non_null_values = [value for value in values if value is not None]
    return fmean(non_null_values) if non_null_values else None
