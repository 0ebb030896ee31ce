"""Train/test splitting, training label selection and prediction output for classifiers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_FOLDS = 5


def held_out() -> Column:
    """Return whether the row is in the held-out test set (one fifth of ids). Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(0)


def get_training_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one row of ``doc_id`` and ``label`` per id that is not `held_out`.

    Rows with a null id or a label other than 0 or 1 are dropped, as are ids with conflicting labels.
    """
    label = F.col(label_column).cast("int")
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & ~held_out() & label.isin(0, 1)
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("highest")
    )
    return label_ranges.filter(F.col("label") == F.col("highest")).drop("highest")


def verdicts(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for each row."""
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray | float:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
