"""A fitted arrest model: category indexes, feature assembly and the trained predictor."""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Model, PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.evaluation.curves import DEFAULT_THRESHOLD
from beatbook.models.cells import get_feature_combinations
from beatbook.schema import FEATURE_COLUMNS
from beatbook.sources.model_rows import has_features
from beatbook.storage.files import Location, OwnFolder
from beatbook.storage.scratch import materialize

# Commit marker that holds the directory name of a fully saved model.
_POINTER_FILE = "MODEL"


def prediction() -> Column:
    """Return 1 if ``score`` exceeds the default threshold, 0 if it does not, and null if it is null."""
    return (F.col("score") > DEFAULT_THRESHOLD).cast("int")


@dataclass(frozen=True)
class ArrestModel:
    """An MLlib pipeline that predicts the probability of an arrest.

    A model fitted on no rows has no stages and no known categories, so it cannot score any row.
    """

    pipeline: PipelineModel

    @property
    def is_blank(self) -> bool:
        """Whether the model was fitted on an empty training set."""
        return not self.pipeline.stages

    @property
    def predictor(self) -> Model:
        """The trained final stage of the pipeline."""
        if self.is_blank:
            raise ValueError("there were no usable rows to train on")
        return self.pipeline.stages[-1]

    def categories(self) -> dict[str, list[str]]:
        """Return the values seen in training for each categorical column, in index order."""
        indexers = (
            stage
            for stage in self.pipeline.stages
            if isinstance(stage, StringIndexerModel)
        )
        return {indexer.getInputCol(): list(indexer.labels) for indexer in indexers}

    def knows_categories(self) -> Column:
        """Return a predicate that is true if a row's type and domestic value were both seen in training."""
        conditions = (
            F.col(name).isin(values) for name, values in self.categories().items()
        )
        return reduce(operator.and_, conditions, F.lit(not self.is_blank))

    def encode(self, cells: DataFrame) -> DataFrame:
        """Add the ``features`` vector to rows with non-null features. Rows with an unseen category are dropped."""
        return PipelineModel(self.pipeline.stages[:-1]).transform(cells)

    def score_cells(self, cells: DataFrame) -> DataFrame:
        """Add ``score`` and ``prediction`` to rows with non-null features. Rows with an unseen category are dropped."""
        if self.is_blank:
            output = cells.limit(0)
            score = F.lit(None).cast("double")
        else:
            output = self.pipeline.transform(cells)
            score = (
                vector_to_array("probability")[1]
                if "probability" in output.columns
                else F.col("prediction")
            )
        return output.select(*cells.columns, score.alias("score")).withColumn(
            "prediction", prediction()
        )

    def score_rows(self, df: DataFrame, cells: DataFrame | None = None) -> DataFrame:
        """Add ``score`` and ``prediction`` to all rows; both are null where a row cannot be scored.

        Each distinct feature combination is scored once, and the scores are joined back to the rows.
        Pass ``cells`` as a cheaper source of those combinations than ``df``.
        """
        scores = self.score_cells(
            get_feature_combinations(df if cells is None else cells)
        )
        return df.join(materialize(scores, "scores"), list(FEATURE_COLUMNS), "left")

    def score_reports(
        self, reports: DataFrame, cells: DataFrame | None = None
    ) -> DataFrame:
        """Score reports with `score_rows` and add a ``status`` column that explains any missing score."""
        status = (
            F.when(~has_features(), "incomplete")
            .when(F.col("score").isNull(), "unseen")
            .otherwise("scored")
        )
        return self.score_rows(reports, cells).withColumn("status", status)

    def save(self, spark: SparkSession, path: str) -> None:
        """Atomically save the model and its indexes to ``path``, which must not already contain a model."""
        pipeline_dir = OwnFolder.within(spark, path, "pipeline")
        self.pipeline.save(pipeline_dir.path)
        Location(spark, path).child(_POINTER_FILE).create_text(pipeline_dir.name)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a fully saved model exists at ``path``."""
        return Location(spark, path).child(_POINTER_FILE).exists()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ArrestModel":
        """Load the model saved at ``path``."""
        model_dir = Location(spark, path)
        return cls(
            PipelineModel.load(
                model_dir.child(model_dir.child(_POINTER_FILE).read_text()).path
            )
        )
