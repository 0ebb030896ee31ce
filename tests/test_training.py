"""Tests for arrest models, validated against exact solutions and holdout data."""

import logging
import math
import time
from collections import Counter
from operator import itemgetter

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from beatbook.models.cells import WEIGHT_COLUMN, split_into_bundles, aggregate_cells
from beatbook.models.comparison import compare_models
from beatbook.models.learners import BoostedTrees, Forest, Logistic, PrunedForest
from beatbook.models.more_fields import train_and_score_with_extra_fields
from beatbook.models.split import (
    SPLIT_FRACTIONS,
    Holdout,
    split_holdout,
    with_random_splits,
)
from beatbook.models.training import TrainingSet, fit_on_all, train_and_score
from beatbook.plans import models
from beatbook.schema import INCIDENT_SCHEMA
from beatbook.sources.model_rows import select_usable_rows
from beatbook.sources.practice import generate_incidents
from beatbook.sources.tables import read_incidents
from tests.support import plain
from tests.support.compare import create_dataframe, collect_rows

QUICK_LEARNERS = {"LR": Logistic(), "RF": Forest(trees=5), "GBT": BoostedTrees(trees=2)}


def validate_and_collect_splits(scored_df, splits):
    """Check the invariants of a scored DataFrame and return the train and test rows with their scores."""
    actual = collect_rows(scored_df)
    named_splits = zip(("train", "test"), splits)
    expected = [
        (row["incident_id"], row["label"], split_name)
        for split_name, rows in named_splits
        for row in rows
    ]
    assert Counter(
        (row["incident_id"], row["label"], row["side"]) for row in actual
    ) == Counter(expected)
    for row in actual:
        assert row["prediction"] == (
            None if row["score"] is None else row["score"] > 0.5
        )
        assert row["score"] is None or 0 <= row["score"] <= 1
    scores_by_id = {row["incident_id"]: row["score"] for row in actual}
    return [
        [{**row, "score": scores_by_id[row["incident_id"]]} for row in rows]
        for rows in splits
    ]


def test_logistic_scores_match_exact_solution(spark, city_dir, sides):
    train, test = validate_and_collect_splits(
        models.train_logistic(spark, city_dir), sides
    )
    *coefficients, intercept = plain.fit_logistic_regression(train)
    scorable_rows = train + plain.filter_seen_categories(train, test)
    expected = 1 / (
        1
        + np.exp(
            -plain.build_feature_matrix(scorable_rows, train) @ coefficients - intercept
        )
    )
    assert [row["score"] for row in scorable_rows] == pytest.approx(expected, abs=1e-3)


def test_logistic_coefficients_match_exact_solution(spark, city, city_dir):
    rows = plain.prepare_model_rows(city.incidents)
    actual = collect_rows(models.logistic_coefficients(spark, city_dir))
    assert [row["term"] for row in actual] == [
        "district",
        "crime_index",
        "hour",
        "domestic_index",
        "intercept",
    ]
    stddevs = [*plain.build_feature_matrix(rows, rows).std(axis=0, ddof=1), None]
    for row, stddev, coefficient in zip(
        actual, stddevs, plain.fit_logistic_regression(rows)
    ):
        assert (row["n_rows"], row["feature_sd"]) == (len(rows), pytest.approx(stddev))
        assert row["coefficient"] == pytest.approx(coefficient, abs=1e-4)
        assert row["odds_ratio"] == pytest.approx(math.exp(row["coefficient"]))


@pytest.mark.parametrize(
    "query",
    [models.train_logistic_one_hot, models.train_forest, models.train_boosted_trees],
)
def test_holdout_auc_is_comparable_to_crime_type_baseline(
    spark, city_dir, sides, query
):
    train, test = validate_and_collect_splits(query(spark, city_dir), sides)
    scorable_rows = plain.filter_seen_categories(train, test)
    assert [row for row in test if row["score"] is not None] == scorable_rows
    assert plain.auc(scorable_rows) > plain.compute_auc_lower_bound(
        train, scorable_rows
    )
    rows_by_features = plain.group_by_key(
        train + test, itemgetter("district", "primary_type", "hour", "domestic")
    )
    assert all(
        len({row["score"] for row in rows}) == 1 for rows in rows_by_features.values()
    )


def test_extra_fields_model_scores_all_rows_and_learns_location_effect(
    spark, city_dir, sides, caplog
):
    caplog.set_level(logging.INFO, "beatbook")
    train, test = validate_and_collect_splits(
        models.train_with_more_fields(spark, city_dir), sides
    )
    assert all(row["score"] is not None for row in train + test)
    assert plain.auc(test) > plain.compute_type_baseline_auc(train, test) + 0.03
    assert "converged after" in caplog.text and "not converged" not in caplog.text


def test_extra_fields_model_warns_when_max_iterations_reached(spark, city_dir, caplog):
    train_and_score_with_extra_fields(read_incidents(spark, city_dir), max_iterations=2)
    assert "have not converged" in caplog.text


def test_forest_scores_are_similar_with_and_without_bundling(spark):
    cells_df = aggregate_cells(
        select_usable_rows(
            generate_incidents(spark, 60_000).withColumn(
                "district", F.col("district") % 2
            )
        )
    )
    training_set = TrainingSet.of(cells_df)
    bundled_forest = Forest()
    unbundled_forest = Forest(bootstrap_rows=None)

    def get_count_and_weight(learner):
        return (
            training_set.rows_for(learner)
            .agg(F.count("*"), F.sum(WEIGHT_COLUMN))
            .first()
        )

    assert get_count_and_weight(unbundled_forest) == (60_000, 60_000)
    assert 10_000 <= get_count_and_weight(bundled_forest)[
        0
    ] < 10_000 + cells_df.count() and get_count_and_weight(bundled_forest)[
        1
    ] == pytest.approx(
        60_000
    )
    assert {
        get_count_and_weight(learner)
        for learner in (Logistic(), BoostedTrees(), Forest(trees=1))
    } == {(cells_df.count(), 60_000)}
    scores = [
        training_set.fit(forest).score_cells(cells_df).select("score").collect()
        for forest in (bundled_forest, unbundled_forest)
    ]
    assert np.abs(np.subtract(*scores)).mean() < 0.015


def test_bundles_of_large_cell_are_distributed_across_partitions(spark):
    bundles_df = split_into_bundles(
        spark.range(1).select(F.lit(3_000_001).alias(WEIGHT_COLUMN)),
        3_000_001,
        3_000_001,
    )
    partition_weights = [
        weight
        for _, weight in bundles_df.groupBy(F.spark_partition_id())
        .sum(WEIGHT_COLUMN)
        .collect()
    ]
    assert sum(partition_weights) == 3_000_001 and max(partition_weights) < 1_500_000


def test_forest_is_independent_of_test_labels_row_order_and_partitioning(
    spark, sides_without_copies
):
    def compute_scores(incidents_df):
        return sorted(
            train_and_score(incidents_df, Forest(trees=10))
            .select("incident_id", "score")
            .collect(),
            key=str,
        )

    train, test = sides_without_copies
    flipped_test_rows = [{**row, "arrest": not row["arrest"]} for row in test]
    modified_df = create_dataframe(
        spark, flipped_test_rows + train[::-1], INCIDENT_SCHEMA
    ).repartition(5)
    assert compute_scores(modified_df) == compute_scores(
        create_dataframe(spark, train + test, INCIDENT_SCHEMA)
    )


def test_unpruned_forest_outperforms_pruned_forest(spark, city_dir):
    split_df = with_random_splits(
        select_usable_rows(read_incidents(spark, city_dir)),
        "incident_id",
        {"side": SPLIT_FRACTIONS},
    )
    holdout = Holdout.of(aggregate_cells(split_df, "side"))
    unpruned, pruned = compare_models(
        holdout, {"whole": Forest(), "pruned": PrunedForest()}
    ).results.collect()
    assert unpruned.auc > pruned.auc
    assert unpruned.accuracy >= pruned.accuracy


def test_gbt_scores_match_for_aggregated_and_row_level_training(spark, city_dir):
    usable_df = select_usable_rows(read_incidents(spark, city_dir))
    model = fit_on_all(usable_df, BoostedTrees(trees=3, depth=3))
    encoded_df = model.encode(usable_df)
    reference_df = (
        GBTClassifier(maxIter=3, maxDepth=3, maxBins=64)
        .fit(encoded_df)
        .transform(encoded_df)
    )
    expected = [row.probability[1] for row in reference_df.collect()]
    assert [
        row.score for row in model.score_cells(usable_df).collect()
    ] == pytest.approx(expected)


def test_trees_have_enough_bins_for_high_cardinality_crime_type(spark, sides):
    rows = [
        {**row, "primary_type": f"TYPE {i % 90}", "arrest": i % 3 == 0}
        for i, row in enumerate(sum(sides, []))
    ]
    scored_df = train_and_score(
        create_dataframe(spark, rows, INCIDENT_SCHEMA), Forest(trees=1)
    )
    assert scored_df.filter("score IS DISTINCT FROM label").isEmpty()


def test_training_handles_single_class_and_constant_features(spark, sides):
    rows = [
        {**sides[0][0], "incident_id": incident_id, "arrest": False}
        for incident_id in range(30)
    ]
    _, holdout = split_holdout(
        select_usable_rows(create_dataframe(spark, rows, INCIDENT_SCHEMA))
    )
    results_df = compare_models(holdout, QUICK_LEARNERS).results
    assert (
        results_df.select("tn", "accuracy", "auc", "is_best").collect()
        == [(holdout.n_test, 1.0, None, False)] * 3
    )


def test_forest_auc_is_near_optimal_on_generated_data(spark):
    # Ranking generated incidents by their true arrest probabilities gives an AUC of about 0.87.
    _, holdout = split_holdout(select_usable_rows(generate_incidents(spark)))
    (result,) = compare_models(holdout, {"RF": Forest()}).results.collect()
    assert (result.auc, result.accuracy) == pytest.approx((0.87, 0.82), abs=0.02)


def test_comparison_metrics_match_row_level_scoring(spark, city_dir):
    split_df, holdout = split_holdout(
        select_usable_rows(read_incidents(spark, city_dir))
    )
    start_time = time.perf_counter()
    comparison = compare_models(holdout, QUICK_LEARNERS)
    elapsed = time.perf_counter() - start_time
    results = collect_rows(comparison.results)
    assert sum(result["train_seconds"] for result in results) < elapsed
    for result in results:
        scored_rows = collect_rows(
            comparison.models[result["model"]].score_cells(
                split_df.filter("side = 'test'")
            )
        )
        confusion = Counter((row["label"], row["prediction"]) for row in scored_rows)
        assert itemgetter("tn", "fp", "fn", "tp")(result) == (
            confusion[0, 0],
            confusion[0, 1],
            confusion[1, 0],
            confusion[1, 1],
        )
        assert result["auc"] == pytest.approx(plain.auc(scored_rows))
        assert result["is_best"] == (
            result["auc"] == max(other["auc"] for other in results)
        )
        assert result["train_seconds"] > 0


@pytest.mark.parametrize(
    ("query", "measure", "n_rows"),
    [
        (models.train_forest, "score", 0),
        (models.train_with_more_fields, "score", 0),
        (models.out_of_fold_scores, "score", 0),
        (models.backtest_by_year, "auc", 0),
        (models.arrest_rule_tree, "arrest_rate", 0),
        (models.explain_arrest_scores, "score", 0),
        (models.forest_feature_importances, "importance", 4),
        (models.logistic_coefficients, "coefficient", 5),
        (models.train_and_compare_models, "auc", 3),
        (models.retrain_and_promote, "auc", 2),
        (models.full_study_run, "best_auc", 1),
    ],
)
def test_empty_input_returns_no_rows_or_null_metrics(
    spark, empty_dir, query, measure, n_rows
):
    assert query(spark, empty_dir).select(measure).collect() == [(None,)] * n_rows
