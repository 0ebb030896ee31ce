"""Streaming jobs that score the change feed with a saved model and monitor deployed models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from beatbook.evaluation.confusion import accuracy, confusion_count_exprs
from beatbook.evaluation.logged import is_binary
from beatbook.functions.outcomes import total
from beatbook.models.model import ArrestModel
from beatbook.operators.keys import deduplicate_by_key
from beatbook.schema import FEATURE_COLUMNS
from beatbook.sources.changes import get_latest_changes
from beatbook.sources.model_rows import with_derived_columns
from beatbook.storage.keyed_table import KeyedTable
from beatbook.storage.resume import pin_settings
from beatbook.storage.scratch import materialize
from beatbook.streaming.job import StreamJob, StatefulAggregationJob

_SCORE_SCHEMA = "incident_id bigint, change_id bigint, status string, score double, prediction int, is_deleted boolean"


class ReportScores(StreamJob):
    """Maintains an arrest score per incident, rescoring corrected incidents and excluding deleted ones.

    Restarts must use the same ``model_path``, and saved models are immutable, so all scores come from one model.
    """

    columns = (
        "change_id",
        "change_kind",
        "incident_id",
        "occurred_text",
        "district",
        "primary_type",
        "domestic",
    )

    def __init__(self, spark: SparkSession, job_dir: str, model_path: str):
        super().__init__(spark, job_dir)
        self._model = ArrestModel.load(spark, model_path)
        pin_settings(spark, job_dir, f"the model at {model_path}")
        self._schema = StructType.fromDDL(_SCORE_SCHEMA)
        self._scores = KeyedTable(spark, f"{job_dir}/table", ["incident_id"])

    def result(self) -> DataFrame:
        return self._scores.read().filter(~F.col("is_deleted")).drop("is_deleted")

    def _prepare(self, feed_df: DataFrame) -> DataFrame:
        self._scores.create(self._schema)
        return get_latest_changes(
            with_derived_columns(feed_df.select(*self.columns)), FEATURE_COLUMNS
        )

    def _store(self, batch_df: DataFrame) -> None:
        # Scoring reads the batch twice, so materialize it to run the state update only once.
        scored_df = self._model.score_reports(materialize(batch_df, "batch"))
        self._scores.upsert(scored_df.select(self._schema.names))


class ModelMonitor(StatefulAggregationJob):
    """Tracks scoring failures, confusion matrix counts and accuracy per model and week (starting Monday)."""

    columns = ("prediction_id", "model_name", "scored_at", "prediction", "label")
    key = ("model_name", "week_start")

    def _period(self) -> Column:
        return F.unix_date("week_start")

    def _tally(self, feed_df: DataFrame) -> DataFrame:
        week_start = F.trunc(F.col("scored_at").cast("date"), "week").alias(
            "week_start"
        )
        failed_count = F.count_if(
            F.col("prediction").isNull() | ~is_binary("prediction")
        ).alias("failed")
        return (
            deduplicate_by_key(
                feed_df,
                "prediction_id",
                "model_name",
                week_start,
                "prediction",
                "label",
            )
            .groupBy(*self.key)
            .agg(total(), failed_count, *confusion_count_exprs())
            .withColumn("accuracy", accuracy())
        )
