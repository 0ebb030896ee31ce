"""Calibration of model scores into arrest probabilities, using isotonic regression on logged outcomes.

The log is aggregated to one weighted row per model and distinct score. MLlib range-partitions these rows, pools
adjacent violators in each partition and collects only the remaining steps: at most about n ** (2/3) for n outcomes.
"""

from functools import reduce

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.operators.bounded import collect_at_most, create_small_dataframe
from beatbook.operators.keys import deduplicate_by_key
from beatbook.session import run_in_parallel
from beatbook.storage.files import OwnFolder
from beatbook.storage.scratch import materialize, scratch_scope
from beatbook.storage.table import StoredTable

MAX_MODELS = 1_000


class CalibratorStore:
    """A directory with one saved calibrator per model and an index table of the active calibrators."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._folder = spark, path
        self._index = StoredTable(spark, f"{path}/index")

    def fit(self, log_df: DataFrame) -> None:
        """Fit and save one calibrator per model, atomically replacing the previous set.

        Each calibrator is non-decreasing and minimizes squared error over the model's labeled scores in [0, 1].
        """
        by_score = (
            _get_distinct_valid_scores(log_df, "label")
            .filter(F.col("label").isin(0, 1))
            .groupBy("model_name", "score")
        )
        with scratch_scope():
            by_score = materialize(
                by_score.agg(
                    F.avg("label").alias("label"), F.count("*").alias("weight")
                ),
                "levels",
            )
            names = [
                name
                for (name,) in collect_at_most(
                    by_score.select("model_name").distinct(), MAX_MODELS, "models"
                )
            ]

            def fit_and_save(model_name: str) -> tuple[str, str]:
                calibrator_dir = OwnFolder.within(self._spark, self._folder, "map")
                regression = IsotonicRegression(featuresCol="score", weightCol="weight")
                regression.setPredictionCol("calibrated_score")
                regression.fit(by_score.filter(F.col("model_name") == model_name)).save(
                    calibrator_dir.path
                )
                return model_name, calibrator_dir.name

            index_rows = run_in_parallel(self._spark, fit_and_save, names)
        self._index.replace(
            create_small_dataframe(
                self._spark, index_rows, "model_name string, folder string"
            )
        )

    def apply(self, log_df: DataFrame) -> DataFrame:
        """Return each prediction with a score in [0, 1] and the ``calibrated_score`` from its model's calibrator.

        Calibrators interpolate linearly and clamp outside the fitted range. Models without a calibrator get null.
        """
        calibrator_dirs = dict(self._index.read().collect())
        scores_df = materialize(
            _get_distinct_valid_scores(log_df).sortWithinPartitions("model_name"),
            "scores",
        )

        def calibrate_scores(model_name: str) -> DataFrame:
            model_df = scores_df.filter(F.col("model_name") == model_name)
            return IsotonicRegressionModel.load(
                f"{self._folder}/{calibrator_dirs[model_name]}"
            ).transform(model_df)

        uncalibrated_df = scores_df.filter(
            ~F.col("model_name").isin(list(calibrator_dirs))
        )
        uncalibrated_df = uncalibrated_df.withColumn(
            "calibrated_score", F.lit(None).cast("double")
        )
        return reduce(
            DataFrame.union,
            run_in_parallel(self._spark, calibrate_scores, calibrator_dirs),
            uncalibrated_df,
        )


def recalibrate(log_df: DataFrame, output_dir: str) -> DataFrame:
    """Fit and save the calibrators, reload and apply them to the full log, then write and return the result."""
    spark = log_df.sparkSession
    CalibratorStore(spark, f"{output_dir}/maps").fit(log_df)
    table = StoredTable(spark, f"{output_dir}/scores")
    with scratch_scope():
        table.replace(CalibratorStore(spark, f"{output_dir}/maps").apply(log_df))
    return table.read()


def _get_distinct_valid_scores(log_df: DataFrame, *extra_cols: str) -> DataFrame:
    valid_df = log_df.filter(F.col("score").between(0, 1))
    return deduplicate_by_key(
        valid_df, "prediction_id", "model_name", "score", *extra_cols
    )
