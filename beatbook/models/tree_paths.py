"""Extract the root-to-leaf decision paths of a fitted random forest."""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from beatbook.models.model import ArrestModel
from beatbook.operators.bounded import collect_at_most
from beatbook.schema import FEATURE_COLUMNS
from beatbook.storage.scratch import new_scratch_path, scratch_scope

MAX_NODES = 1_000_000


class PathStep(NamedTuple):
    """One split in a decision path.

    ``test`` holds the left child's category indexes for a categorical split, or its inclusive upper threshold
    for a continuous split. ``change`` is the change in arrest rate from the parent node to the child.
    """

    column: str
    test: list[float]
    goes_left: bool
    change: float


class Leaf(NamedTuple):
    """A leaf, numbered within its tree as in `with_leaves`. ``root_share`` is the share of arrests at the top."""

    tree_no: int
    leaf_no: int
    root_share: float
    steps: tuple[PathStep, ...]


def with_leaf_indices(forest: ArrestModel, cells: DataFrame) -> DataFrame:
    """Add ``score`` and ``leaves``, an array of the cell's leaf index in each tree."""
    if forest.is_blank:
        return (
            forest.score_cells(cells)
            .drop("prediction")
            .withColumn("leaves", F.lit(None).cast("array<int>"))
        )
    predictions_df = forest.predictor.transform(
        forest.encode(cells), {forest.predictor.leafCol: "leaves"}
    )
    leaf_indices = vector_to_array("leaves").cast("array<int>").alias("leaves")
    return predictions_df.withColumnRenamed("prediction", "score").select(
        *cells.columns, "score", leaf_indices
    )


def extract_leaves(spark: SparkSession, forest: ArrestModel) -> list[Leaf]:
    """Return the leaves of all trees. PySpark does not expose tree nodes, so they are read from the saved model."""
    if forest.is_blank:
        return []
    with scratch_scope():
        path = new_scratch_path(spark, "forest")
        forest.predictor.save(path)
        nodes = collect_at_most(
            spark.read.parquet(f"{path}/data"), MAX_NODES, "tree nodes"
        )
    trees: dict[int, dict[int, Row]] = defaultdict(dict)
    for node in nodes:
        trees[node.treeID][node.nodeData.id] = node.nodeData
    return [
        Leaf(tree_no, leaf_no, tree[0].prediction, steps)
        for tree_no, tree in sorted(trees.items())
        for leaf_no, steps in enumerate(_iter_leaf_paths(tree, tree[0]))
    ]


def _iter_leaf_paths(tree: dict[int, Row], node: Row) -> Iterator[tuple[PathStep, ...]]:
    if node.leftChild < 0:
        yield ()
        return
    column = FEATURE_COLUMNS[node.split.featureIndex]
    split_values = node.split.leftCategoriesOrThreshold
    for goes_left, child in (
        (True, tree[node.leftChild]),
        (False, tree[node.rightChild]),
    ):
        step = PathStep(
            column, split_values, goes_left, child.prediction - node.prediction
        )
        for subpath in _iter_leaf_paths(tree, child):
            yield (step, *subpath)
