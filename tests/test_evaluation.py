"""Tests for evaluation metrics against MLlib evaluators and theoretical results."""

import math
import random

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from beatbook.evaluation.auc import bucket_by_score, compute_auc, count_by_score
from beatbook.evaluation.confusion import (
    CONFUSION_CELLS,
    compute_classification_metrics,
    with_metrics,
)
from beatbook.plans.evaluation import bootstrap_auc_interval
from beatbook.session import temporary_settings
from tests.support import plain
from tests.support.compare import create_dataframe, collect_rows

CONFUSION_MATRIX_SCHEMA = "tn bigint, fp bigint, fn bigint, tp bigint"
MLLIB_METRIC_NAMES = {
    "accuracy": "accuracy",
    "weighted_f1": "f1",
    "weighted_precision": "weightedPrecision",
    "weighted_recall": "weightedRecall",
}


@pytest.fixture(scope="module")
def weighted_scores(spark):
    rng = random.Random(8)
    scores = [round(rng.random(), 2) for _ in range(500)]
    rows = [
        {
            "score": score,
            "prediction": float(score > 0.5),
            "label": int(rng.random() < score),
            "n": 1 + i % 7,
        }
        for i, score in enumerate(scores)
    ]
    return create_dataframe(
        spark, rows, "score double, prediction double, label int, n bigint"
    )


def test_classification_metrics_match_mllib(weighted_scores):
    actual = compute_classification_metrics(weighted_scores, [], "n").first()
    for name, mllib_name in MLLIB_METRIC_NAMES.items():
        evaluator = MulticlassClassificationEvaluator(
            metricName=mllib_name, weightCol="n"
        )
        assert actual[name] == pytest.approx(
            evaluator.evaluate(weighted_scores), rel=1e-12
        )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("sliced", [True, False])
def test_auc_matches_mllib(weighted_scores, sliced):
    score_counts_df = count_by_score(weighted_scores, [], "n")
    actual = compute_auc(
        bucket_by_score(score_counts_df, []) if sliced else score_counts_df, []
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="n", numBins=0
    )
    assert actual.auc == pytest.approx(evaluator.evaluate(weighted_scores), rel=1e-12)


def test_auc_does_not_overflow_when_pair_count_exceeds_bigint(spark):
    count = 10**12
    score_counts = [
        {"score": 0.1, "positives": count, "negatives": count},
        {"score": 0.9, "positives": count, "negatives": 0},
    ]
    assert (
        compute_auc(
            create_dataframe(
                spark, score_counts, "score double, positives bigint, negatives bigint"
            ),
            [],
        )
        .first()
        .auc
        == 0.75
    )


# Confusion matrix counts with expected accuracy and class-weighted F1, precision and recall, to four decimal places.
@pytest.mark.parametrize(
    ("cells", "metrics"),
    [
        ((1163, 141, 385, 240), (0.7273, 0.7059, 0.7120, 0.7273)),
        ((1170, 134, 188, 437), (0.8331, 0.8310, 0.8304, 0.8331)),
        ((1161, 143, 186, 439), (0.8294, 0.8278, 0.8270, 0.8294)),
        ((112832, 1525, 42130, 2189), (0.7249, 0.6293, 0.6894, 0.7249)),
        ((3, 0, 1, 0), (0.75, 0.6429, 0.5625, 0.75)),
        ((0, 0, 0, 0), (0, 0, 0, 0)),
    ],
)
def test_metrics_match_known_values(spark, cells, metrics):
    actual = (
        with_metrics(
            create_dataframe(
                spark, [dict(zip(CONFUSION_CELLS, cells))], CONFUSION_MATRIX_SCHEMA
            )
        )
        .select(*MLLIB_METRIC_NAMES)
        .first()
    )
    assert tuple(actual) == pytest.approx(metrics, abs=5e-5)


def test_bootstrap_interval_agrees_with_delong(spark, city, city_dir):
    predictions_by_model = plain.group_by_key(
        plain.get_valid_predictions(city.predictions), lambda row: row["model_name"]
    )
    actual = plain.index_by_key(
        collect_rows(bootstrap_auc_interval(spark, city_dir)), "model_name"
    )
    assert actual.keys() == {"fine", "coarse", "Timid"}
    for name, result in actual.items():
        concordance = plain.compute_pairwise_concordance(predictions_by_model[name])
        std_error = math.sqrt(
            sum(
                means.var(ddof=1) / len(means)
                for means in (concordance.mean(axis=0), concordance.mean(axis=1))
            )
        )
        assert (result["total"], result["auc"]) == (
            len(predictions_by_model[name]),
            pytest.approx(concordance.mean()),
        )
        assert result["auc_low"] == pytest.approx(
            concordance.mean() - 1.96 * std_error, abs=0.7 * std_error
        )
        assert result["auc_high"] == pytest.approx(
            concordance.mean() + 1.96 * std_error, abs=0.7 * std_error
        )


def test_bootstrap_is_independent_of_partition_count_and_batch_size(spark, city_dir):
    expected = sorted(bootstrap_auc_interval(spark, city_dir).collect())
    settings = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
    }
    with temporary_settings(spark, settings):
        assert sorted(bootstrap_auc_interval(spark, city_dir).collect()) == expected


def test_bootstrap_returns_no_rows_for_empty_log(spark, empty_dir):
    assert bootstrap_auc_interval(spark, empty_dir).collect() == []
