"""Train arrest models on cells (weighted rows aggregated by features and label)."""

import math
import threading
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame

from beatbook.functions.draws import DEFAULT_SEED
from beatbook.models.cells import WEIGHT_COLUMN, split_into_bundles, aggregate_cells
from beatbook.models.features import INDEX_COLUMNS, VECTOR_COLUMNS, fit_category_index
from beatbook.models.learners import Learner
from beatbook.models.model import ArrestModel
from beatbook.models.split import split_holdout
from beatbook.operators.bounded import collect_at_most
from beatbook.schema import FEATURE_COLUMNS
from beatbook.sources.model_rows import select_usable_rows
from beatbook.storage.scratch import checkpoint_dataframe

# Cap cardinality: a model holds its categories in memory, and trees need one bin per category.
MAX_CATEGORIES = 100_000
CELLS_PER_TASK = 6_000

SCORED_ROW_COLUMNS = ("incident_id", "label", "side", "score", "prediction")


@dataclass(frozen=True)
class TrainingSet:
    """Training cells and their category indexes, encoded once and reused across fits."""

    n_rows: int
    n_categories: int
    encoder: PipelineModel
    encoded: DataFrame | None
    _by_bundles: dict[int | None, DataFrame] = field(default_factory=dict, init=False)
    _lock: threading.Lock = field(default_factory=threading.Lock, init=False)

    @classmethod
    def of(
        cls,
        cells: DataFrame,
        one_hot: bool = False,
        cells_per_task: int = CELLS_PER_TASK,
    ) -> "TrainingSet":
        """Build a training set by indexing categories and encoding the cells as feature vectors."""
        index = collect_at_most(
            fit_category_index(cells, WEIGHT_COLUMN),
            MAX_CATEGORIES,
            "categories to train on",
        )
        if not index:
            return cls(0, 0, PipelineModel([]), None)
        n_rows = sum(row.total for row in index) // len(INDEX_COLUMNS)
        sorted_index = sorted(index, key=lambda row: row.index_no)
        categories = {
            name: [row.category for row in sorted_index if row.feature == name]
            for name in INDEX_COLUMNS
        }
        encoder = _build_encoding_pipeline(categories, one_hot).fit(cells)
        encoded_df = encoder.transform(
            _repartition_deterministically(cells, cells_per_task)
        )
        n_categories = max(map(len, categories.values()))
        return cls(
            n_rows,
            n_categories,
            encoder,
            encoded_df.select("features", "label", WEIGHT_COLUMN),
        )

    def rows_for(self, learner: Learner) -> DataFrame:
        """Return the learner's training data (cells or bundles), cached by bundle count.

        Partitioning and row order depend only on the data and are checkpointed, so the same rows and seed give
        the same random samples on any cluster, even after executor loss.
        """
        n_bundles = learner.bundles(self.n_rows)
        with self._lock:
            if n_bundles not in self._by_bundles:
                train_df = (
                    split_into_bundles(self.encoded, self.n_rows, n_bundles)
                    if n_bundles
                    else self.encoded
                )
                self._by_bundles[n_bundles] = checkpoint_dataframe(train_df)
            return self._by_bundles[n_bundles]

    def fit(self, learner: Learner) -> ArrestModel:
        """Train one model. This method is thread-safe."""
        if self.encoded is None:
            return ArrestModel(self.encoder)
        predictor = learner.estimator(self.n_categories).fit(self.rows_for(learner))
        return ArrestModel(PipelineModel([*self.encoder.stages, predictor]))


def fit_model(cells: DataFrame, learner: Learner, one_hot: bool = False) -> ArrestModel:
    """Index the cells' categories and train one model on them."""
    return TrainingSet.of(cells, one_hot).fit(learner)


def fit_on_all(incidents: DataFrame, learner: Learner) -> ArrestModel:
    """Train on all usable incidents with no holdout, e.g. for deployment."""
    return fit_model(aggregate_cells(select_usable_rows(incidents)), learner)


def train_and_score(
    incidents: DataFrame,
    learner: Learner,
    one_hot: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit on the training split and score the usable rows of both the training and test splits.

    With ``one_hot``, a linear model gets one coefficient per crime type instead of one for the type index.
    """
    split_df, holdout = split_holdout(select_usable_rows(incidents), seed)
    model = fit_model(holdout.train, learner, one_hot)
    return model.score_rows(split_df, holdout.cells).select(*SCORED_ROW_COLUMNS)


def _build_encoding_pipeline(
    categories: Mapping[str, list[str]], one_hot: bool
) -> Pipeline:
    """Build the feature pipeline from precomputed labels, since ``StringIndexer`` does not support row weights."""
    stages = [
        StringIndexerModel.from_labels(
            categories[column], column, index_column, handleInvalid="skip"
        )
        for column, index_column in INDEX_COLUMNS.items()
    ]
    input_cols = list(VECTOR_COLUMNS)
    if one_hot:
        # Cast to strip the label metadata: OneHotEncoder names its outputs after labels and fails on an empty one.
        stages.append(
            SQLTransformer(
                statement="SELECT *, CAST(crime_index AS INT) AS type_no FROM __THIS__"
            )
        )
        stages.append(
            OneHotEncoder(
                inputCol="type_no",
                outputCol="type_slots",
                dropLast=False,
                handleInvalid="keep",
            )
        )
        input_cols[input_cols.index("crime_index")] = "type_slots"
    return Pipeline(
        stages=[*stages, VectorAssembler(inputCols=input_cols, outputCol="features")]
    )


def _repartition_deterministically(cells: DataFrame, cells_per_task: int) -> DataFrame:
    """Sum weights by features and label, then repartition and sort so the layout depends only on the data."""
    key_cols = [*FEATURE_COLUMNS, "label"]
    agg_df = cells.groupBy(key_cols).sum(WEIGHT_COLUMN).toDF(*key_cols, WEIGHT_COLUMN)
    return agg_df.repartition(
        math.ceil(agg_df.count() / cells_per_task), *key_cols
    ).sortWithinPartitions(key_cols)
