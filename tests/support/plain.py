"""Simple, unoptimised reference implementations of the library's computations."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime

import numpy as np

from tests.support.city import TIME_FORMAT


def parse_time(text: str | None) -> datetime | None:
    """Parse a timestamp, returning None unless it round-trips to the same text."""
    try:
        timestamp = datetime.strptime(text or "", TIME_FORMAT)
    except ValueError:
        return None
    return (
        timestamp
        if timestamp.strftime(TIME_FORMAT.replace("%Y", f"{timestamp.year:04d}"))
        == text
        else None
    )


def has_all_features(row: dict) -> bool:
    """Return whether all four model features are non-null."""
    return None not in (
        parse_time(row["occurred_text"]),
        row["district"],
        row["primary_type"],
        row["domestic"],
    )


def prepare_model_rows(incidents: Iterable[dict]) -> list[dict]:
    """Keep labelled rows with complete features and add ``hour``, ``year`` and ``label``."""
    timestamped_rows = (
        (row, parse_time(row["occurred_text"]))
        for row in incidents
        if has_all_features(row)
    )
    return [
        {
            **row,
            "hour": timestamp.hour,
            "year": timestamp.year,
            "label": int(row["arrest"]),
        }
        for row, timestamp in timestamped_rows
        if row["arrest"] is not None
    ]


def filter_seen_categories(train: list[dict], rows: Iterable[dict]) -> list[dict]:
    """Keep rows whose ``primary_type`` and ``domestic`` values both occur in the training set."""
    types, flags = (
        {row[name] for row in train} for name in ("primary_type", "domestic")
    )
    return [
        row for row in rows if row["primary_type"] in types and row["domestic"] in flags
    ]


def index_by_key(rows: Iterable[dict], key: str) -> dict:
    """Index rows by the key column, keeping the last row for each key."""
    return {row[key]: row for row in rows}


def group_by_key(
    rows: Iterable[dict], key: Callable[[dict], object]
) -> dict[object, list[dict]]:
    """Group rows by the result of the key function."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def get_valid_predictions(predictions: Iterable[dict]) -> list[dict]:
    """Deduplicate predictions by ID and keep those with a binary label and a score in [0, 1]."""
    scored = (
        row
        for row in index_by_key(predictions, "prediction_id").values()
        if row["score"] is not None
    )
    return [row for row in scored if row["label"] in (0, 1) and 0 <= row["score"] <= 1]


def build_frequency_index(values: Iterable) -> dict:
    """Map values to zero-based indices by descending frequency, breaking ties by value."""
    counts = Counter(values)
    return {
        value: index
        for index, value in enumerate(
            sorted(counts, key=lambda value: (-counts[value], value))
        )
    }


def compute_pairwise_concordance(
    rows: list[dict], score_column: str = "score"
) -> np.ndarray:
    """Score every positive-negative pair: 1 if the positive ranks higher, 0.5 on a tie and 0 otherwise."""
    negatives, positives = (
        [row[score_column] for row in rows if row["label"] == label] for label in (0, 1)
    )
    return (np.sign(np.subtract.outer(positives, negatives)) + 1) / 2


def auc(rows: list[dict], score_column: str = "score") -> float | None:
    """Compute ROC AUC by pairwise comparison, or return None if either class is missing."""
    concordance = compute_pairwise_concordance(rows, score_column)
    return float(concordance.mean()) if concordance.size else None


def type_rates(rows: list[dict]) -> dict[str, float]:
    """The share of arrests per type."""
    return {
        name: mean_label(group)
        for name, group in group_by_key(rows, lambda row: row["primary_type"]).items()
    }


def mean_label(rows: list[dict]) -> float:
    """The share of arrests."""
    return sum(row["label"] for row in rows) / len(rows)


def compute_type_baseline_auc(train: list[dict], test: list[dict]) -> float:
    """Compute the ROC AUC of a baseline that scores test rows by their type's arrest rate in the training set."""
    rates = type_rates(train)
    overall_rate = mean_label(train)
    return auc(
        [{**row, "score": rates.get(row["primary_type"], overall_rate)} for row in test]
    )


def compute_auc_lower_bound(train: list[dict], test: list[dict]) -> float:
    """Return the minimum ROC AUC for a model that has learned the per-type rates, allowing for sampling error."""
    return compute_type_baseline_auc(train, test) - 0.01 - 1 / math.sqrt(len(test))


def build_feature_matrix(rows: list[dict], train: list[dict]) -> np.ndarray:
    """Build the four-column feature matrix, using category indices fitted on the training set."""
    type_index, domestic_index = (
        build_frequency_index(row[name] for row in train)
        for name in ("primary_type", "domestic")
    )
    vectors = [
        (
            row["district"],
            type_index[row["primary_type"]],
            row["hour"],
            domestic_index[row["domestic"]],
        )
        for row in rows
    ]
    return np.array(vectors, dtype=float)


def fit_logistic_regression(train: list[dict], l2: float = 0.01) -> np.ndarray:
    """Fit L2-regularised logistic regression by Newton's method and return the four coefficients and the intercept."""
    features = build_feature_matrix(train, train)
    design = np.column_stack([features, np.ones(len(train))])
    labels = np.array([row["label"] for row in train])
    penalty = np.diag([*(l2 * features.var(axis=0, ddof=1)), 0])
    weights = np.zeros(design.shape[1])
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (probabilities - labels) / len(train) + penalty @ weights
        hessian = (
            design.T * (probabilities * (1 - probabilities)) @ design / len(train)
            + penalty
        )
        weights -= np.linalg.solve(hessian, gradient)
    return weights
