"""Arrest model validation: cross-validation, backtesting, learning curves and boosting loss curves."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.evaluation.auc import with_best_flag
from beatbook.functions import clock
from beatbook.functions.draws import DEFAULT_SEED
from beatbook.models.cells import (
    WEIGHT_COLUMN,
    get_feature_combinations,
    aggregate_cells,
)
from beatbook.models.comparison import compute_cell_auc
from beatbook.models.learners import BoostedTrees, Forest, Learner
from beatbook.models.split import (
    FOLD_FRACTIONS,
    NUM_FOLDS,
    split_holdout,
    with_random_splits,
)
from beatbook.models.training import TrainingSet, fit_model
from beatbook.operators.bounded import create_small_dataframe
from beatbook.operators.keys import deduplicate_by_key
from beatbook.schema import FEATURE_COLUMNS
from beatbook.session import run_in_parallel
from beatbook.sources.model_rows import select_usable_rows
from beatbook.storage.scratch import materialize

BACKTEST_YEARS = 5
TRAIN_PERCENTS = (5, 20, 50, 100)


def cross_validated_scores(
    incidents: DataFrame, learner: Learner = Forest(), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each usable incident's out-of-fold ``score``. Category indexes are also fitted on the other folds only."""
    folds_df = with_random_splits(
        select_usable_rows(incidents), "incident_id", {"fold": FOLD_FRACTIONS}, seed
    )
    cells = aggregate_cells(folds_df, "fold")

    def score_fold(fold: int) -> DataFrame:
        model = fit_model(cells.filter(F.col("fold") != fold), learner)
        return model.score_cells(
            get_feature_combinations(cells.filter(F.col("fold") == fold))
        ).withColumn("fold", F.lit(fold))

    scores_df = reduce(
        DataFrame.union,
        run_in_parallel(incidents.sparkSession, score_fold, range(NUM_FOLDS)),
    )
    joined_df = folds_df.join(
        materialize(scores_df, "scores"), ["fold", *FEATURE_COLUMNS], "left"
    )
    return deduplicate_by_key(joined_df, "incident_id", "label", "fold", "score")


def backtest(
    incidents: DataFrame, learner: Learner = Forest(), n_years: int = BACKTEST_YEARS
) -> DataFrame:
    """Compute the ROC AUC for each of the latest occurrence years, using a model trained on all earlier years.

    ``baseline_auc`` is the AUC from ranking the same rows by their crime type's arrest rate in the training years.
    """
    spark = incidents.sparkSession
    cells = aggregate_cells(
        select_usable_rows(incidents, clock.year_of().alias("test_year")), "test_year"
    )
    latest_years = (
        cells.select("test_year")
        .distinct()
        .orderBy(F.desc("test_year"))
        .take(n_years + 1)
    )
    test_years = [row.test_year for row in latest_years[:-1]]

    def score_year(year: int) -> tuple[int, DataFrame]:
        train_df = cells.filter(F.col("test_year") < year)
        training_set = TrainingSet.of(train_df)
        scored_df = training_set.fit(learner).score_cells(
            cells.filter(F.col("test_year") == year)
        )
        arrest_rate = F.sum(F.col("label") * F.col(WEIGHT_COLUMN)) / F.sum(
            WEIGHT_COLUMN
        )
        joined_df = scored_df.withColumnRenamed("score", "auc").join(
            train_df.groupBy("primary_type").agg(arrest_rate.alias("baseline_auc")),
            "primary_type",
        )
        long_df = joined_df.unpivot(
            ["test_year", "label", WEIGHT_COLUMN],
            ["baseline_auc", "auc"],
            "ranking",
            "score",
        )
        return training_set.n_rows, long_df

    if not test_years:
        return create_small_dataframe(
            spark,
            [],
            "test_year int, n_train bigint, n_scored bigint, baseline_auc double, auc double",
        )
    train_sizes, scored_dfs = zip(*run_in_parallel(spark, score_year, test_years))
    auc_df = _with_scored_count(compute_cell_auc(scored_dfs, ["test_year", "ranking"]))
    yearly_auc_df = (
        auc_df.groupBy("test_year", "n_scored")
        .pivot("ranking", ["baseline_auc", "auc"])
        .max("auc")
    )
    train_sizes_df = create_small_dataframe(
        spark, zip(test_years, train_sizes), "test_year int, n_train bigint"
    )
    return train_sizes_df.join(yearly_auc_df, "test_year", "left").fillna(
        0, ["n_scored"]
    )


def learning_curve(
    incidents: DataFrame,
    learner: Learner = Forest(),
    percents: Sequence[int] = TRAIN_PERCENTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the test ROC AUC of models trained on nested, increasingly large subsets of the training split."""
    spark = incidents.sparkSession
    fractions = {
        percent: (percent - previous) / 100
        for previous, percent in pairwise(sorted({0, *percents, 100}))
    }
    _, holdout = split_holdout(
        select_usable_rows(incidents), seed, marks={"first_percent": fractions}
    )

    def fit_subset_and_score(percent: int) -> tuple[int, DataFrame]:
        training_set = TrainingSet.of(
            holdout.train.filter(F.col("first_percent") <= percent)
        )
        scored_df = training_set.fit(learner).score_cells(holdout.test)
        return training_set.n_rows, scored_df.withColumn(
            "train_percent", F.lit(percent)
        )

    train_sizes, scored_dfs = zip(
        *run_in_parallel(spark, fit_subset_and_score, percents)
    )
    return (
        create_small_dataframe(
            spark, zip(percents, train_sizes), "train_percent int, n_train bigint"
        )
        .join(
            _with_scored_count(compute_cell_auc(scored_dfs, ["train_percent"])),
            "train_percent",
            "left",
        )
        .fillna(0, ["n_scored"])
        .select("train_percent", *holdout.size_columns(), "n_train", "n_scored", "auc")
    )


def boosting_curve(
    incidents: DataFrame,
    learner: BoostedTrees = BoostedTrees(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the mean train and test log loss after each boosting round; ``is_best`` flags the lowest test loss."""
    _, holdout = split_holdout(select_usable_rows(incidents), seed)
    model = fit_model(holdout.train, learner)

    def compute_log_losses(cells: DataFrame) -> list[float | None]:
        encoded_df = model.encode(cells)
        if model.is_blank or encoded_df.isEmpty():
            return [None] * learner.trees
        # MLlib reports the deviance, which is twice the log loss.
        return [
            deviance / 2
            for deviance in model.predictor.evaluateEachIteration(encoded_df)
        ]

    curve_df = create_small_dataframe(
        incidents.sparkSession,
        zip(
            range(1, learner.trees + 1),
            compute_log_losses(holdout.train),
            compute_log_losses(holdout.test),
        ),
        "round_no int, train_loss double, test_loss double",
    ).select("round_no", *holdout.size_columns(), "train_loss", "test_loss")
    return with_best_flag(curve_df, -F.col("test_loss"), "round_no")


def _with_scored_count(auc_df: DataFrame) -> DataFrame:
    return auc_df.withColumn("n_scored", F.col("positives") + F.col("negatives"))
