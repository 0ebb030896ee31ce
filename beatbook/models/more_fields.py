"""An arrest model with extra high-cardinality features: location, offense code and beat (hundreds of values each)."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.functions.draws import DEFAULT_SEED
from beatbook.models.cells import WEIGHT_COLUMN
from beatbook.models.model import prediction
from beatbook.models.split import Holdout, split_holdout
from beatbook.models.training import SCORED_ROW_COLUMNS
from beatbook.schema import FEATURE_COLUMNS
from beatbook.sources.model_rows import select_usable_rows
from beatbook.storage.scratch import materialize

logger = logging.getLogger(__name__)

EXTRA_FIELDS = ("location_description", "offense_code", "beat")
FIELDS = FEATURE_COLUMNS + EXTRA_FIELDS

# Fifty times as many hash buckets as distinct field values, to keep collisions rare.
NUM_HASH_FEATURES = 2**16
# L2 penalty strength relative to the summed loss, not the mean loss. It shrinks the coefficients of
# rare values and has less effect on frequent ones.
PRIOR_STRENGTH = 8.0
MAX_ITERATIONS = 1_000


def train_and_score_with_extra_fields(
    incidents: DataFrame, seed: int = DEFAULT_SEED, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Fit logistic regression with one term per field value, and score the usable rows of both splits.

    Feature hashing avoids collecting a vocabulary. Null and unseen values contribute nothing to the log-odds, so
    every row gets a score. Training runs until convergence and logs a warning if it reaches ``max_iterations`` first.
    """
    split_df, holdout = split_holdout(
        select_usable_rows(incidents, *EXTRA_FIELDS), seed, features=FIELDS
    )
    if holdout.n_train:
        split_df = _with_log_odds(
            split_df, _fit(holdout, max_iterations), holdout.train
        )
    else:
        split_df = split_df.withColumn("log_odds", F.lit(0.0))
    scored_df = split_df.withColumn("score", 1 / (1 + F.exp(-F.col("log_odds"))))
    return scored_df.withColumn("prediction", prediction()).select(*SCORED_ROW_COLUMNS)


def _fit(holdout: Holdout, max_iterations: int) -> PipelineModel:
    fields = list(FIELDS)
    hasher = FeatureHasher(
        inputCols=fields,
        categoricalCols=fields,
        numFeatures=NUM_HASH_FEATURES,
        outputCol="features",
    )
    regression = LogisticRegression(
        maxIter=max_iterations,
        regParam=PRIOR_STRENGTH / holdout.n_train,
        standardization=False,
        weightCol=WEIGHT_COLUMN,
    )
    model = Pipeline(stages=[hasher, regression]).fit(holdout.train)
    iterations = model.stages[-1].summary.totalIterations
    if iterations < max_iterations:
        logger.info("converged after %d iterations", iterations)
    else:
        logger.warning(
            "stopped at the limit of %d iterations; the scores have not converged",
            max_iterations,
        )
    return model


def _with_log_odds(df: DataFrame, model: PipelineModel, cells: DataFrame) -> DataFrame:
    """Add ``log_odds`` by scoring each distinct field value in ``cells`` separately and joining the terms to ``df``."""
    intercept = model.stages[-1].intercept
    distinct_values = cells.groupingSets([[name] for name in FIELDS], *FIELDS).count()
    term = vector_to_array("rawPrediction")[1] - intercept
    terms = materialize(
        model.transform(distinct_values).select(*FIELDS, term.alias("term")), "terms"
    )
    for name in FIELDS:
        df = df.join(
            terms.select(name, F.col("term").alias(f"{name}_term")), name, "left"
        )
    return df.withColumn(
        "log_odds",
        sum((F.zeroifnull(f"{name}_term") for name in FIELDS), F.lit(intercept)),
    )
