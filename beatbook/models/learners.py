"""Arrest model types and their default hyperparameters. Training is delegated to MLlib."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor

from beatbook.functions.draws import DEFAULT_SEED
from beatbook.models.cells import WEIGHT_COLUMN

TREE_DEPTH = 5
TREE_BINS = 64
BOOTSTRAP_ROWS = 10_000


class Learner(Protocol):
    """Hyperparameters for building an estimator over weighted feature vectors."""

    def estimator(self, n_categories: int) -> Estimator:
        """Build the estimator. ``n_categories`` is the highest cardinality among the categorical features."""

    def bundles(self, n_rows: int) -> int | None:
        """Return the number of bundles to split ``n_rows`` incidents into for bootstrap sampling.

        None leaves the cells unsplit. Without bootstrapping, they give the same model as the individual incidents.
        """
        return None


@dataclass(frozen=True)
class Logistic(Learner):
    """Logistic regression with an L2 penalty on the coefficients of standardised features."""

    max_iterations: int = 100
    l2: float = 0.01

    def estimator(self, n_categories: int) -> Estimator:
        return LogisticRegression(
            maxIter=self.max_iterations, regParam=self.l2, weightCol=WEIGHT_COLUMN
        )


class _ForestModel(RandomForestRegressionModel):
    """Makes ``trees`` a plain property so PySpark does not eagerly wrap every tree, which costs eighty JVM calls each."""

    @property
    def trees(self) -> list:
        return super().trees


class _ForestRegressor(RandomForestRegressor):
    def _create_model(self, java_model) -> RandomForestRegressionModel:
        return _ForestModel(java_model)


@dataclass(frozen=True)
class Forest(Learner):
    """A random forest whose score is the mean, over its trees, of the share of arrests in a row's leaf.

    It is grown as regression trees on the 0/1 label. The variance of such a label is half its Gini
    impurity, so splits are chosen exactly as by a classifier. But MLlib's classifier then merges
    neighbouring leaves that vote for the same class, which gives a type with 5% arrests and one with
    30% the same score and ranks worse than the type alone.

    ``bootstrap_rows`` bounds the rows that the fit is given, beyond one per cell. MLlib draws each tree's bootstrap
    per given row, so with more incidents than this, equal ones are drawn together in bundles, each at most that
    share of them all. Every incident still counts, and the trees differ as those of a smaller table would. With
    None the fit gets one row per incident, and its cost grows with the table.
    """

    trees: int = 100
    depth: int = TREE_DEPTH
    seed: int = DEFAULT_SEED
    bootstrap_rows: int | None = BOOTSTRAP_ROWS

    def bundles(self, n_rows: int) -> int | None:
        return None if self.trees == 1 else min(n_rows, self.bootstrap_rows or n_rows)

    def estimator(self, n_categories: int) -> Estimator:
        is_single_tree = self.trees == 1
        return _ForestRegressor(
            numTrees=self.trees,
            featureSubsetStrategy="all" if is_single_tree else "sqrt",
            bootstrap=not is_single_tree,
            cacheNodeIds=self.depth > TREE_DEPTH,
            **_tree_params(self.depth, self.seed, n_categories),
        )


@dataclass(frozen=True)
class PrunedForest(Forest):
    """MLlib's random forest classifier. Merging leaves makes it smaller than `Forest`, but worse at ranking."""

    def estimator(self, n_categories: int) -> Estimator:
        params = _tree_params(self.depth, self.seed, n_categories)
        return RandomForestClassifier(
            numTrees=self.trees, bootstrap=self.trees > 1, **params
        )


@dataclass(frozen=True)
class BoostedTrees(Learner):
    """Gradient-boosted trees with logistic loss."""

    trees: int = 50
    depth: int = TREE_DEPTH
    step: float = 0.1
    seed: int = DEFAULT_SEED

    def estimator(self, n_categories: int) -> Estimator:
        params = _tree_params(self.depth, self.seed, n_categories)
        return GBTClassifier(maxIter=self.trees, stepSize=self.step, **params)


def _tree_params(depth: int, seed: int, n_categories: int) -> dict:
    return {
        "maxDepth": depth,
        "maxBins": max(TREE_BINS, n_categories),
        "seed": seed,
        "weightCol": WEIGHT_COLUMN,
    }


# The models compared by default, in tie-breaking order.
DEFAULT_LEARNERS: dict[str, Learner] = {
    "LR": Logistic(),
    "RF": Forest(),
    "GBT": BoostedTrees(),
}
