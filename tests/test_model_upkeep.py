"""Tests for deployed model maintenance: promoting retrained versions and recalibrating logged scores."""

import math
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatbook.evaluation.recalibration import recalibrate
from beatbook.jobs.promotion import retrain
from beatbook.models.learners import Forest
from beatbook.models.model import ArrestModel
from beatbook.models.versions import ModelRegistry, resolve_live_model_path
from beatbook.plans import evaluation, models
from beatbook.schema import PREDICTION_SCHEMA
from beatbook.sources.tables import read_changes, read_incidents
from beatbook.storage.table import StoredTable
from tests.support import plain
from tests.support.compare import create_dataframe, collect_rows
from tests.support.stops import stopped_at


def fit_isotonic_regression(rows):
    """Return the distinct scores and their non-decreasing least-squares fit, using pool adjacent violators (PAVA)."""
    score_groups = sorted(plain.group_by_key(rows, lambda row: row["score"]).items())
    blocks = []
    for _, tied_rows in score_groups:
        labels, width = [row["label"] for row in tied_rows], 1
        while blocks and fmean(blocks[-1][0]) > fmean(labels):
            prev_labels, prev_width = blocks.pop()
            labels, width = prev_labels + labels, prev_width + width
        blocks.append((labels, width))
    return [score for score, _ in score_groups], [
        fmean(labels) for labels, width in blocks for _ in range(width)
    ]


def test_deployed_and_candidate_models_use_correct_train_and_test_sets(
    spark, city, city_dir
):
    changes = sorted(city.changes, key=lambda row: row["change_id"])
    snapshot, latest_changes, first_changes = (
        plain.index_by_key(rows, "incident_id")
        for rows in (city.incidents, changes, changes[::-1])
    )
    current_rows = plain.prepare_model_rows(
        row
        for row in (snapshot | latest_changes).values()
        if row.get("change_kind") != "delete"
    )
    new_rows = [row for row in current_rows if row["incident_id"] not in snapshot]
    holdout_rows = sorted(
        new_rows, key=lambda row: -first_changes[row["incident_id"]]["change_id"]
    )[: math.ceil(len(new_rows) / 5)]
    training_sets = [
        plain.prepare_model_rows(snapshot.values()),
        [row for row in current_rows if row not in holdout_rows],
    ]
    scored_rows = plain.filter_seen_categories(
        training_sets[1], plain.filter_seen_categories(training_sets[0], holdout_rows)
    )

    deployed, candidate = results = models.retrain_and_promote(
        spark, city_dir
    ).collect()
    for result, rows in zip(results, training_sets):
        assert (result.n_train, result.n_scored) == (len(rows), len(scored_rows))
        assert result.baseline_auc == pytest.approx(
            plain.compute_type_baseline_auc(rows, scored_rows)
        )
        assert result.auc > plain.compute_auc_lower_bound(rows, scored_rows)
    assert (deployed.is_live, candidate.is_live) == (
        candidate.auc <= deployed.auc,
        candidate.auc > deployed.auc,
    )


def test_old_model_stays_live_after_failure_and_loadable_after_promotion(
    spark, city_dir, tmp_path
):
    # Invert the export's labels so that any retrained model outperforms the initial one.
    incidents_df = (
        read_incidents(spark, city_dir)
        .filter("incident_id < 100")
        .withColumn("arrest", ~F.col("arrest"))
    )
    retrain_args = (
        incidents_df,
        read_changes(spark, city_dir),
        str(tmp_path),
        Forest(trees=5),
    )
    registry = ModelRegistry(spark, str(tmp_path))
    with stopped_at(StoredTable, "commit", 2):
        retrain(*retrain_args)
    initial_version = registry.live().version

    deployed, candidate = retrain(*retrain_args).collect()
    assert (deployed.version, deployed.is_live, candidate.is_live) == (
        initial_version,
        False,
        True,
    )
    assert resolve_live_model_path(spark, str(tmp_path)) == registry.path(
        candidate.version
    )
    assert sorted(registry.catalogue.read().collect()) == sorted(
        [deployed[1:], candidate[1:]]
    )
    assert not ArrestModel.load(spark, registry.path(initial_version)).is_blank


def test_calibration_pools_violators_interpolates_and_clamps_outside_fitted_range(
    spark, tmp_path
):
    score_label_pairs = [
        (0.2, 0),
        (0.4, 1),
        (0.6, 1),
        (0.6, 0),
        (0.6, 0),
        (0.8, 1),
        (0.0, None),
        (0.3, 2),
        (1.0, None),
        (-1.0, 1),
    ]
    rows = [
        dict(zip(("score", "label"), pair), prediction_id=i, model_name="a")
        for i, pair in enumerate(score_label_pairs)
    ]
    rows += [rows[1], {"prediction_id": 20, "model_name": "unlabelled", "score": 0.5}]
    actual = sorted(
        recalibrate(
            create_dataframe(spark, rows, PREDICTION_SCHEMA), str(tmp_path)
        ).collect()
    )
    assert [row.calibrated_score for row in actual] == pytest.approx(
        [0, 0.5, 0.5, 0.5, 0.5, 1, 0, 0.25, 1, None]
    )


@pytest.mark.usefixtures("as_if_large")
def test_calibrated_scores_match_reference_isotonic_fit(spark, city, city_dir):
    distinct_predictions = plain.index_by_key(
        city.predictions, "prediction_id"
    ).values()
    valid_predictions = [
        row
        for row in distinct_predictions
        if row["score"] is not None and 0 <= row["score"] <= 1
    ]
    actual = plain.index_by_key(
        collect_rows(evaluation.recalibrate_scores(spark, city_dir)), "prediction_id"
    )
    assert len(actual) == len(valid_predictions)
    for rows in plain.group_by_key(
        valid_predictions, lambda row: row["model_name"]
    ).values():
        expected = np.interp(
            [row["score"] for row in rows],
            *fit_isotonic_regression(row for row in rows if row["label"] in (0, 1))
        )
        assert [
            actual[row["prediction_id"]]["calibrated_score"] for row in rows
        ] == pytest.approx(expected)


def test_empty_log_has_no_calibrated_scores(spark, empty_dir):
    assert evaluation.recalibrate_scores(spark, empty_dir).collect() == []
