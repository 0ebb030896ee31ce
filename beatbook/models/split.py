"""Reproducible random train/test splits and cross-validation folds."""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.functions.draws import DEFAULT_SEED, uniform, weighted_choice
from beatbook.models.cells import WEIGHT_COLUMN, aggregate_cells
from beatbook.operators.copies import with_duplicate_index
from beatbook.schema import FEATURE_COLUMNS

logger = logging.getLogger(__name__)

# Maps each value of a split column to its probability.
SplitFractions = Mapping[object, float]

SPLIT_FRACTIONS = {"test": 0.2, "train": 0.8}
NUM_FOLDS = 3
FOLD_FRACTIONS = dict.fromkeys(range(NUM_FOLDS), 1 / NUM_FOLDS)

# Column added by `split_holdout`, used as the hash key for all of a row's random assignments.
SPLIT_KEY = "draw_key"


def with_random_splits(
    df: DataFrame,
    key: str,
    splits: Mapping[str, SplitFractions],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add one randomly assigned column per split. The columns are mutually independent and deterministic per key."""
    return df.withColumns(
        {
            name: weighted_choice(uniform(key, name, seed), fractions)
            for name, fractions in splits.items()
        }
    )


def assign_splits(incidents: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return each incident's row count and the train/test split shared by all of its duplicates."""
    row_counts = incidents.groupBy("incident_id").agg(F.count("*").alias("n_copies"))
    return with_random_splits(
        row_counts, "incident_id", {"side": SPLIT_FRACTIONS}, seed
    )


@dataclass(frozen=True)
class Holdout:
    """Cells marked as train or test by ``side``, and the row count of each split."""

    cells: DataFrame
    n_train: int
    n_test: int

    @classmethod
    def of(cls, cells: DataFrame) -> "Holdout":
        """Build a holdout from materialized cells, counting the rows in each split."""
        split_sizes = Counter(dict(cells.groupBy("side").sum(WEIGHT_COLUMN).collect()))
        return cls(cells, split_sizes["train"], split_sizes["test"])

    @property
    def train(self) -> DataFrame:
        """The training cells."""
        return self.cells.filter(F.col("side") == "train")

    @property
    def test(self) -> DataFrame:
        """The held-out test cells."""
        return self.cells.filter(F.col("side") == "test")

    @property
    def n_rows(self) -> int:
        """The total row count across both splits."""
        return self.n_train + self.n_test

    def size_columns(self) -> list[Column]:
        """Return ``n_rows`` and ``n_test`` as literal columns for result tables."""
        return [
            F.lit(self.n_rows).cast("bigint").alias("n_rows"),
            F.lit(self.n_test).cast("bigint").alias("n_test"),
        ]


def split_holdout(
    df: DataFrame,
    seed: int = DEFAULT_SEED,
    marks: Mapping[str, SplitFractions] | None = None,
    features: Sequence[str] = FEATURE_COLUMNS,
) -> tuple[DataFrame, Holdout]:
    """Split usable rows into train and test before any fitting. Return the rows with their ``side``, and a `Holdout`.

    ``marks`` defines additional random split columns, such as folds, that the cells are also grouped by.

    Each row is assigned independently by hashing the seed, its incident id and its index among rows with that id.
    The split therefore does not depend on physical layout, and heavily duplicated rows are divided like any others.
    An incident's first row gets the same split as in `assign_splits`. A hash of the features and label replaces a null id.
    """
    splits = {"side": SPLIT_FRACTIONS, **(marks or {})}
    incident_key = F.coalesce("incident_id", F.xxhash64(*FEATURE_COLUMNS, "label"))
    row_key = F.when(F.col("copy_no") == 0, incident_key).otherwise(
        F.xxhash64(incident_key, "copy_no")
    )
    keyed_df = (
        with_duplicate_index(df, incident_key)
        .withColumn(SPLIT_KEY, row_key)
        .drop("copy_no")
    )
    split_df = with_random_splits(keyed_df, SPLIT_KEY, splits, seed)
    holdout = Holdout.of(aggregate_cells(split_df, *splits, features=features))
    logger.info("%d training rows, %d test rows", holdout.n_train, holdout.n_test)
    return split_df, holdout
