"""Tests for feature importances, decision rules and per-prediction feature contributions."""

from statistics import fmean

import pytest

from beatbook.models.explanation import CONTRIBUTION_COLUMNS
from beatbook.models.importance import permutation_importances
from beatbook.plans import models
from beatbook.sources.tables import read_incidents
from tests.support import plain
from tests.support.compare import collect_rows


def matches_rule(row, rule):
    return (
        row["primary_type"] in rule["primary_types"]
        and row["domestic"] in rule["domestic_values"]
        and rule["district_min"] <= row["district"] <= rule["district_max"]
        and rule["hour_min"] <= row["hour"] <= rule["hour_max"]
    )


def compute_weighted_impurity(groups):
    return sum(
        len(rows) * plain.mean_label(rows) * (1 - plain.mean_label(rows))
        for rows in groups
    )


@pytest.fixture(scope="module")
def shuffled(spark, city_dir):
    return collect_rows(models.permutation_importance(spark, city_dir))


def test_crime_type_has_highest_forest_importance(spark, city, city_dir):
    actual = sorted(
        collect_rows(models.forest_feature_importances(spark, city_dir)),
        key=lambda row: row["rank_no"],
    )
    importances = [row["importance"] for row in actual]
    assert (
        actual[0]["feature"] == "crime_index"
        and len({row["feature"] for row in actual}) == 4
    )
    assert (
        importances == sorted(importances, reverse=True)
        and sum(importances) == pytest.approx(1)
        and importances[-1] >= 0
    )
    assert [row["bar"] for row in actual] == [
        "#" * int(50 * importance) for importance in importances
    ]
    assert actual[0]["n_rows"] == len(plain.prepare_model_rows(city.incidents))


def test_permuting_crime_type_drops_auc_to_chance(shuffled, sides):
    actual = plain.index_by_key(shuffled, "feature")
    assert actual.pop("crime_index")["shuffled_auc"] == pytest.approx(0.5, abs=0.08)
    assert actual.keys() == {"district", "hour", "domestic_index"}
    assert all(abs(row["auc_drop"]) < 0.03 for row in actual.values())
    for row in shuffled:
        assert row["base_auc"] > plain.compute_auc_lower_bound(*sides) and row[
            "n_test"
        ] == len(sides[1])
        assert row["auc_drop"] == row["base_auc"] - row["shuffled_auc"]


@pytest.mark.usefixtures("as_if_large")
def test_permutation_importances_are_unchanged_by_range_slicing(
    spark, city_dir, shuffled
):
    assert (
        collect_rows(permutation_importances(read_incidents(spark, city_dir)))
        == shuffled
    )


def test_every_row_matches_exactly_one_rule(spark, city, city_dir):
    rows = plain.prepare_model_rows(city.incidents)
    rules = collect_rows(models.arrest_rule_tree(spark, city_dir))
    assert (
        sorted(rule["rule_no"] for rule in rules) == list(range(1, len(rules) + 1))
        and len(rules) <= 32
    )
    assert all(sum(matches_rule(row, rule) for rule in rules) == 1 for row in rows)
    rows_per_rule = [[row for row in rows if matches_rule(row, rule)] for rule in rules]
    for rule, matched_rows in zip(rules, rows_per_rule):
        assert (rule["total"], rule["arrest_rate"]) == (
            len(matched_rows),
            pytest.approx(plain.mean_label(matched_rows)),
        )
    assert compute_weighted_impurity(rows_per_rule) < compute_weighted_impurity(
        plain.group_by_key(rows, lambda row: row["primary_type"]).values()
    )


def test_contributions_sum_to_score_and_reflect_arrest_rate_by_type(
    spark, city, city_dir
):
    rows = plain.prepare_model_rows(city.incidents)
    base_rate = plain.mean_label(rows)
    rates_by_type = plain.type_rates(rows)
    actual = collect_rows(models.explain_arrest_scores(spark, city_dir))
    assert sorted(row["incident_id"] for row in actual) == sorted(
        {row["incident_id"] for row in rows}
    )
    for row in actual:
        assert row["base_rate"] == pytest.approx(base_rate, abs=0.01)
        assert row["base_rate"] + sum(
            row[name] for name in CONTRIBUTION_COLUMNS
        ) == pytest.approx(row["score"], abs=1e-12)
    for crime_type, explanations in plain.group_by_key(
        actual, lambda row: row["primary_type"]
    ).items():
        if len(explanations) > 100:
            mean_contribution = fmean(row["type_contribution"] for row in explanations)
            assert mean_contribution == pytest.approx(
                rates_by_type[crime_type] - base_rate, abs=0.05
            )
