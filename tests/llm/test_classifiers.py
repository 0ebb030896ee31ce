"""Holdout tests for the quality and toxicity classifiers. Low-quality texts and toxic words are synthetic."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from beatbook.llm.labels import get_training_labels, verdicts
from beatbook.llm.logistic import fit_logistic
from beatbook.llm.quality import STATISTICS, fit_quality, text_statistics
from beatbook.llm.toxicity import ToxicitySettings, drop_toxic, fit_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support.compare import collect_rows

SCHEMA = "doc_id bigint, text string, label int"
TOXIC_WORDS = ("zorblax", "Quäggish", "sn@rkwit")
TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:6] for _ in range(15)),
)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def assert_holdout_accuracy(actual, rows):
    labels = {doc_id: label for doc_id, _, label in rows}
    is_correct = [
        row["predicted"] == labels[row["doc_id"]]
        for row in actual
        if row["held_out"] and row["doc_id"] >= 0
    ]
    assert len(actual) == len(rows) and all(0 <= row["score"] <= 1 for row in actual)
    assert len(is_correct) > 50 and sum(is_correct) >= 0.98 * len(is_correct)


def with_edge_case_rows(rows):
    return [
        *rows,
        rows[0],
        *((-1 - i, text, 0) for i, text in enumerate(EDGE_CASE_TEXTS)),
        (None, "no id", 1),
    ]


@pytest.fixture(scope="module")
def toxic_rows():
    rng = random.Random(1)

    def make_text(is_toxic):
        words = generate_text(rng, rng.randint(5, 150)).split() + rng.sample(
            TOXIC_WORDS, 2 * is_toxic
        )
        return " ".join(rng.sample(words, len(words)))

    return with_edge_case_rows(
        [(i, make_text(i % 6 == 0), int(i % 6 == 0)) for i in range(400)]
    )


@pytest.fixture(scope="module")
def toxicity_model(spark, toxic_rows):
    docs = with_colliding_columns(documents(spark, toxic_rows, SCHEMA))
    return fit_toxicity(docs, get_training_labels(docs, "label"))


def test_training_labels_exclude_holdout_invalid_and_conflicting_rows(spark):
    rows = [(i, i % 2) for i in range(40)] * 2 + [
        (None, 1),
        (0, 1),
        (41, None),
        (42, 7),
    ]
    actual = get_training_labels(
        documents(spark, rows, "doc_id bigint, toxic int"), "toxic"
    ).collect()
    assert sorted(actual) == [(i, i % 2) for i in range(1, 40) if not is_held_out(i)]


def test_quality_model_separates_corrupted_text_from_prose(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randint(20, 400)) for _ in range(400)]
    rows = [
        (i, text, 1) if i % 5 else (i, rng.choice(TEXT_CORRUPTIONS)(text), 0)
        for i, text in enumerate(texts)
    ]
    rows = with_edge_case_rows([*rows, (-99, generate_text(rng, 100_000), None)])
    docs = with_colliding_columns(documents(spark, rows, SCHEMA))
    examples = get_training_labels(docs, "label").join(docs.drop("label"), "doc_id")
    examples = examples.withColumn("statistics", text_statistics())
    assert_holdout_accuracy(
        collect_rows(verdicts(docs, fit_quality(examples).score(), 0.3)), rows
    )


def test_quality_score_matches_gaussian_posterior_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(3)
    n_features = len(STATISTICS)
    classes = [
        1.3 * rng.normal(size=(40, n_features)),
        0.3 + rng.normal(size=(160, n_features)),
    ]
    rows = [
        (point, label)
        for label, points in enumerate(classes)
        for point in points.tolist()
    ]
    examples = documents(spark, rows, "statistics array<double>, label int")
    model = fit_quality(examples, pooling=0.2, shrinkage=0.1)
    points, scores = zip(
        *examples.select("statistics", model.score(F.col("statistics"))).collect()
    )

    pooled_cov = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in classes) / 200
    )

    def compute_weighted_density(samples):
        weight = 0.8 * len(samples) / (len(samples) + n_features)
        blended_cov = weight * np.cov(samples.T, bias=True) + (1 - weight) * pooled_cov
        covariance = 0.9 * blended_cov + np.diag(0.1 * np.diag(pooled_cov) + 1e-4)
        deviations = np.array(points) - samples.mean(axis=0)
        mahalanobis_sq = (deviations @ np.linalg.inv(covariance) * deviations).sum(
            axis=1
        )
        return (
            (len(samples) + 1)
            * np.exp(-mahalanobis_sq / 2)
            / math.sqrt(np.linalg.det(covariance))
        )

    negative_density, positive_density = map(compute_weighted_density, classes)
    assert scores == pytest.approx(
        positive_density / (positive_density + negative_density)
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], None), ([None], 0.5), ([1, 1], 0.75), ([0, 1], 0.5)]
)
def test_quality_score_falls_back_to_prior_without_signal(spark, labels, score):
    docs = documents(spark, [(1, "same", label) for label in labels], SCHEMA)
    model = fit_quality(docs.withColumn("statistics", text_statistics()))
    assert docs.select(model.score()).collect() == [(pytest.approx(score),)] * len(
        labels
    )


def test_sparse_logistic_regression_converges_to_zero_gradient():
    rng = np.random.default_rng(5)
    dense = rng.exponential(3, (300, 40)) * (
        rng.random((300, 40)) < np.linspace(0.003, 0.3, 40)
    )
    labels = (dense[:, -3:].sum(axis=1) + rng.normal(size=300) > 4).astype(int)
    data = {
        "label": labels,
        "features": [row.nonzero()[0] for row in dense],
        "values": [row[row > 0] for row in dense],
    }
    *coefficients, intercept = fit_logistic(pa.record_batch(data), 40, l2=0.01)
    error = (1 / (1 + np.exp(-dense @ coefficients - intercept)) - labels) / (
        2 * np.bincount(labels)[labels]
    )
    assert [
        *(error @ dense + 0.01 * np.array(coefficients)),
        error.sum(),
    ] == pytest.approx([0] * 41, abs=1e-4)


def test_classifies_and_drops_toxic_documents(spark, toxic_rows, toxicity_model):
    docs = with_colliding_columns(documents(spark, toxic_rows, SCHEMA))
    actual = collect_rows(verdicts(docs, toxicity_model.score(), 0.5))
    assert_holdout_accuracy(actual, toxic_rows)
    filtered = collect_rows(drop_toxic(docs, toxicity_model))
    assert Counter(row["doc_id"] for row in filtered) == Counter(
        row["doc_id"] for row in actual if not row["predicted"]
    )
    assert set(EDGE_CASE_TEXTS) <= {row["text"] for row in filtered}
    assert_colliding_columns_preserved(filtered)


def test_detects_toxicity_in_unseen_word_forms_and_at_end_of_long_text(
    spark, toxicity_model
):
    clean_text = generate_text(random.Random(4), 60_000)
    texts = [
        clean_text,
        clean_text + " zorblax\nquäggish" * 600,
        "You ZORBLAXES, so unquäggishly!",
    ]
    scores = (
        documents(spark, enumerate(texts))
        .orderBy("doc_id")
        .select(toxicity_model.score())
        .collect()
    )
    assert [score >= 0.5 for (score,) in scores] == [False, True, True]


def test_selects_ngrams_with_high_and_significant_log_count_ratio(
    toxic_rows, toxicity_model
):
    counts = [Counter(), Counter()]
    examples = {
        ((text or "").lower(), label)
        for doc_id, text, label in toxic_rows
        if doc_id is not None and not is_held_out(doc_id)
    }
    for text, label in examples:
        for word in (f" {word} " for word in set(text.split())):
            counts[label].update(
                word[i : i + size]
                for size in range(4, 9)
                for i in range(len(word) - size + 1)
            )
    shares = [
        class_counts.total() / (counts[0].total() + counts[1].total())
        for class_counts in counts
    ]

    def is_discriminative(ngram):
        observed = [class_counts[ngram] for class_counts in counts]
        g_statistic = 2 * sum(
            n * math.log(n / (share * sum(observed)))
            for n, share in zip(observed, shares)
            if n
        )
        return (
            g_statistic >= 6.6
            and math.log((observed[1] / shares[1] + 2) / (observed[0] / shares[0] + 2))
            >= 2
        )

    assert (
        set(toxicity_model.grams)
        == set(filter(is_discriminative, counts[1]))
        >= {" zorblax", "äggi"}
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], None), ([None], 0), ([0], 0), ([1], 1), ([0] * 9 + [1], 0.25)],
    ids=str,
)
def test_toxicity_score_falls_back_to_capped_sample_positive_rate_without_signal(
    spark, labels, score
):
    docs = documents(
        spark, [(i, str(i), label) for i, label in enumerate(labels)], SCHEMA
    )
    model = fit_toxicity(
        docs, docs.select("doc_id", "label"), ToxicitySettings(max_examples=3)
    )
    assert docs.select(model.score()).collect() == [(pytest.approx(score),)] * len(
        labels
    )
