"""Text quality classification with regularised quadratic discriminant analysis (Friedman, 1989).

Each text is reduced to eleven statistics, transformed to be roughly normal, and each class is modelled as a Gaussian
over them. Prose forms one tight cluster surrounded by low-quality text, so the classes are not linearly separable.
Fitting is a single aggregation of sums and products over all labelled rows.
"""

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.llm.batches import (
    CAPITAL,
    LETTER,
    NUMBER,
    SPACE,
    SYMBOL,
    classify_code_points,
    to_code_points,
    iter_chunks,
)
from beatbook.llm.documents import whole_text
from beatbook.llm.labels import sigmoid

STATISTICS = (
    "words",
    "word_length",
    "line_length",
    "capitals",
    "numbers",
    "stops_and_commas",
    "other_symbols",
    "short_words",
    "distinct_words",
    "doubled_words",
    "repeated_trigrams",
)
THRESHOLD = 0.3

_SHORT_WORD = 3
# Keeps the covariance matrix positive definite when a statistic is constant across all examples.
_LEAST_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """A class distribution. ``whitening`` is the inverse Cholesky factor of the covariance, precomputed for scoring."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        """Build a Gaussian from its mean and covariance using a Cholesky factorisation."""
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density up to a constant: -(squared Mahalanobis distance + log determinant) / 2."""
        squared_distances = np.square(
            np.einsum("ij,nj->ni", self.whitening, points - self.mean)
        ).sum(axis=1)
        return np.log(np.diag(self.whitening)).sum() - squared_distances / 2


@dataclass(frozen=True)
class QualityModel:
    """The prior log odds of label 1 and the Gaussians for labels 0 and 1 (empty if either label had no examples)."""

    prior: float
    classes: Sequence[Gaussian] = ()

    def score(self, statistics: Column | None = None) -> Column:
        """Return the probability of label 1 given the `text_statistics`, computed from ``text`` by default."""

        @F.arrow_udf("double")
        def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                points = batch.flatten().to_numpy().reshape(len(batch), len(STATISTICS))
                log_ratio_terms = (
                    sign * gaussian.log_density(points)
                    for sign, gaussian in zip((-1, 1), self.classes)
                )
                yield pa.array(
                    sigmoid(sum(log_ratio_terms, np.full(len(batch), self.prior)))
                )

        return quality(text_statistics() if statistics is None else statistics)


def text_statistics(text: Column | str = "text") -> Column:
    """Compute the `STATISTICS` of a whole text: three log-scaled sizes and the log odds of eight proportions.

    Values are smoothed, so they are finite even for null and empty texts.
    """

    @F.arrow_udf("array<double>")
    def statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(batches):
            values = _measure(chunk.to_pylist())
            yield pa.ListArray.from_arrays(
                np.arange(0, values.size + 1, len(STATISTICS)), values.ravel()
            )

    return statistics(whole_text(text))


def fit_quality(
    examples: DataFrame, pooling: float = 0.05, shrinkage: float = 0.02
) -> QualityModel:
    """Fit to rows with the `text_statistics` in ``statistics`` and a ``label`` of 0 or 1; other rows are ignored.

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, and then towards the pooled
    diagonal by ``shrinkage``. The pooled matrix also counts as one pseudo-observation per statistic, which stabilises
    small classes. If either label has no examples, every text's score is the smoothed proportion of label 1.
    """
    n_features = len(STATISTICS)
    features = [F.col("statistics")[i] for i in range(n_features)]
    moments = (
        examples.filter(F.col("label").isin(0, 1))
        .groupBy("label")
        .agg(
            F.count("statistics").alias("examples"),
            F.array(*map(F.avg, features)).alias("mean"),
            F.array(
                *(F.avg(a * b) for a, b in combinations_with_replacement(features, 2))
            ).alias("products"),
        )
        .collect()
    )
    counts = np.zeros(2)
    means = np.zeros((2, n_features))
    covariances = np.zeros((2, n_features, n_features))
    rows, columns = np.triu_indices(n_features)
    for label, count, mean, products in moments:
        counts[label], means[label] = count, mean
        covariances[label, rows, columns] = covariances[label, columns, rows] = products
        covariances[label] -= np.outer(means[label], means[label])
    prior = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        return QualityModel(prior)

    pooled_cov = np.average(covariances, axis=0, weights=counts)

    def regularise(class_cov: np.ndarray, count: float) -> np.ndarray:
        class_weight = (1 - pooling) * count / (count + n_features)
        blended_cov = class_weight * class_cov + (1 - class_weight) * pooled_cov
        return (1 - shrinkage) * blended_cov + np.diag(
            shrinkage * np.diag(pooled_cov) + _LEAST_VARIANCE
        )

    return QualityModel(
        prior, tuple(map(Gaussian.of, means, map(regularise, covariances, counts)))
    )


def _measure(texts: Sequence[str]) -> np.ndarray:
    """Return a feature matrix with one row of `STATISTICS` per text."""
    (
        n_chars,
        n_lines,
        n_punct,
        n_words,
        n_short,
        n_distinct,
        n_doubled,
        n_dup_trigrams,
    ) = np.array(list(map(_counts, texts))).T
    n_categories = CAPITAL + 1
    bin_idx = np.repeat(
        np.arange(len(texts)) * n_categories, n_chars
    ) + classify_code_points(to_code_points("".join(texts)))
    category_counts = (
        np.bincount(bin_idx, minlength=len(texts) * n_categories)
        .reshape(-1, n_categories)
        .T
    )
    n_visible = n_chars - category_counts[SPACE]

    def log_odds(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Return smoothed log odds. The 1% floor stops a zero count from becoming more extreme in longer texts."""
        smoothing = 0.5 + 0.01 * total
        return np.log((count + smoothing) / (total - count + smoothing))

    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(n_visible / np.maximum(n_words, 1)),
            np.log1p(n_words / n_lines),
            log_odds(
                category_counts[CAPITAL],
                category_counts[CAPITAL] + category_counts[LETTER],
            ),
            log_odds(category_counts[NUMBER], n_visible),
            log_odds(n_punct, n_visible),
            log_odds(category_counts[SYMBOL] - n_punct, n_visible),
            *(
                log_odds(count, n_words)
                for count in (n_short, n_distinct, n_doubled, n_dup_trigrams)
            ),
        ]
    )


def _counts(text: str) -> tuple[int, ...]:
    words = text.split()
    return (
        len(text),
        text.count("\n") + 1,
        text.count(".") + text.count(","),
        len(words),
        sum(map(_SHORT_WORD.__ge__, map(len, words))),
        len(set(words)),
        sum(map(operator.eq, words, words[1:])),
        len(words[2:]) - len(set(map(hash, zip(words, words[1:], words[2:])))),
    )
