"""Confusion matrix and derived metrics, computed in a single pass over the predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.functions.sums import sum_or_zero

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def confusion_count_exprs(weight_col: str | None = None) -> list[Column]:
    """Return aggregate expressions for ``tn``, ``fp``, ``fn`` and ``tp``, optionally weighted by ``weight_col``."""
    weight = F.col(weight_col) if weight_col else F.lit(1)
    return [
        sum_or_zero(
            F.when(
                (F.col("label") == label) & (F.col("prediction") == prediction), weight
            )
        ).alias(name)
        for name, (label, prediction) in CONFUSION_CELLS.items()
    ]


def accuracy() -> Column:
    """Return the accuracy for a row of confusion counts, or null if all four are 0."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    return F.try_divide(tn + tp, tn + fp + fn + tp)


def with_metrics(confusion_df: DataFrame) -> DataFrame:
    """Add accuracy and support-weighted precision, recall and F1.

    0/0 is treated as 0. Support-weighted recall is equal to accuracy.
    """
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)

    def weighted_average(positive_metric: Column, negative_metric: Column) -> Column:
        return _safe_divide(
            (tp + fn) * positive_metric + (tn + fp) * negative_metric, tn + fp + fn + tp
        )

    return confusion_df.withColumns(
        {
            "accuracy": F.coalesce(accuracy(), F.lit(0.0)),
            "weighted_precision": weighted_average(
                _safe_divide(tp, tp + fp), _safe_divide(tn, tn + fn)
            ),
            "weighted_recall": F.coalesce(accuracy(), F.lit(0.0)),
            "weighted_f1": weighted_average(f1(tp, fp, fn), f1(tn, fn, fp)),
        }
    )


def compute_classification_metrics(
    df: DataFrame, group_cols: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Compute confusion counts and metrics per group from the ``label`` and ``prediction`` columns."""
    return with_metrics(df.groupBy(*group_cols).agg(*confusion_count_exprs(weight_col)))


def f1(tp: Column, fp: Column, fn: Column) -> Column:
    """Return the F1 score for one class."""
    return _safe_divide(2 * tp, 2 * tp + fp + fn)


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
