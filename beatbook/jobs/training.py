"""The training job: load, clean and split the data, then train and compare the default models."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions.draws import DEFAULT_SEED
from beatbook.models.comparison import ModelComparison, compare_models
from beatbook.models.importance import impurity_importances
from beatbook.models.learners import DEFAULT_LEARNERS, Learner
from beatbook.models.split import split_holdout
from beatbook.sources.fallback import read_with_fallback
from beatbook.sources.model_rows import select_model_inputs, select_usable_rows
from beatbook.storage.scratch import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingRun:
    """The results of a training job and the data source it used."""

    source_used: str
    n_loaded: int
    comparison: ModelComparison
    importances: DataFrame


def run_training(
    spark: SparkSession,
    source: str,
    file_format: str = "csv",
    stand_in_path: str | None = None,
    learners: Mapping[str, Learner] = DEFAULT_LEARNERS,
    seed: int = DEFAULT_SEED,
) -> TrainingRun:
    """Train and compare the learners on the same train/test split. They must include the random forest ``RF``.

    If the source cannot be read, the job logs a warning and continues with fallback data. Row counts, training
    times and the random forest's feature importances are logged as the job progresses.
    """
    records_df, source_used = read_with_fallback(
        spark, source, file_format, stand_in_path
    )
    inputs_df = materialize(select_model_inputs(records_df), "records")
    n_loaded = inputs_df.count()
    logger.info("loaded %d rows from the %s source", n_loaded, source_used)

    _, holdout = split_holdout(select_usable_rows(inputs_df), seed)
    comparison = compare_models(holdout, learners)
    importances_df = impurity_importances(spark, comparison.models["RF"])
    for row in importances_df.collect():
        logger.info("importance of %s: %.4f %s", row.feature, row.importance, row.bar)
    return TrainingRun(source_used, n_loaded, comparison, importances_df)
