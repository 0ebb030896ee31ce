"""Tests for train/test splits, category indexes and feature vectors."""

import logging
import math
from collections import Counter

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from beatbook.models.features import (
    INDEX_COLUMNS,
    VECTOR_COLUMNS,
    prepare_feature_table,
)
from beatbook.models.learners import Logistic
from beatbook.models.split import FOLD_FRACTIONS, assign_splits, split_holdout
from beatbook.models.training import fit_on_all
from beatbook.operators.copies import with_duplicate_index
from beatbook.plans.features import build_feature_table, train_test_split
from beatbook.schema import INCIDENT_SCHEMA
from beatbook.sources.model_rows import select_usable_rows
from beatbook.sources.tables import read_incidents
from tests.support import plain
from tests.support.city import PRACTICE_SCHEMA
from tests.support.compare import create_dataframe, collect_rows


def assert_holdout_fraction(splits):
    assert splits.count("test") == pytest.approx(
        len(splits) / 5, abs=1.6 * math.sqrt(len(splits)) + 1
    )


def test_split_is_proportional_within_each_stratum(spark, city, city_dir):
    actual = plain.index_by_key(
        collect_rows(train_test_split(spark, city_dir)), "incident_id"
    )
    assert {key: row["n_copies"] for key, row in actual.items()} == Counter(
        row["incident_id"] for row in city.incidents
    )
    distinct_incidents = plain.index_by_key(city.incidents, "incident_id").values()
    for column in ("primary_type", "incident_year", "arrest"):
        for rows in plain.group_by_key(
            distinct_incidents, lambda row: row[column]
        ).values():
            assert_holdout_fraction(
                [actual[row["incident_id"]]["side"] for row in rows]
            )


def test_split_depends_on_seed_but_not_partitioning(spark, city_dir):
    incidents_df = read_incidents(spark, city_dir)
    splits = sorted(assign_splits(incidents_df).collect())
    assert (
        sorted(assign_splits(incidents_df.repartition(5, "beat")).collect()) == splits
    )
    assert sorted(assign_splits(incidents_df, seed=1).collect()) != splits


@pytest.mark.parametrize("n_copies", [0, 1_500])
def test_split_is_proportional_and_deterministic_with_or_without_hot_key(
    spark, city, sides, n_copies
):
    hot_row = plain.prepare_model_rows(city.incidents)[0]
    incidents = (
        city.incidents
        + [hot_row] * n_copies
        + [hot_row | {"district": i} for i in range(n_copies // 3)]
    )
    input_dfs = (
        create_dataframe(spark, incidents, INCIDENT_SCHEMA),
        create_dataframe(spark, incidents[::-1], INCIDENT_SCHEMA).repartition(5),
    )
    (split_df, holdout), (repartitioned_split_df, _) = (
        split_holdout(select_usable_rows(df)) for df in input_dfs
    )
    actual = split_df.collect()
    assert Counter(actual) == Counter(repartitioned_split_df.collect())
    assert (holdout.n_rows, holdout.n_test) == (
        len(plain.prepare_model_rows(incidents)),
        sum(row.side == "test" for row in actual),
    )
    assert_holdout_fraction([row.side for row in actual])
    test_ids = {row.incident_id for row in actual if row.side == "test"}
    assert test_ids ^ {row["incident_id"] for row in sides[1]} <= {
        hot_row["incident_id"]
    }


def test_duplicate_rows_without_ids_are_spread_across_splits(spark, city):
    split_df, _ = split_holdout(
        select_usable_rows(
            create_dataframe(spark, [city.practice[0]] * 500, PRACTICE_SCHEMA)
        )
    )
    assert_holdout_fraction([row.side for row in split_df.collect()])


def test_incidents_without_duplicates_are_split_by_id(
    spark, city_dir, sides_without_copies
):
    split_by_id = dict(
        assign_splits(read_incidents(spark, city_dir))
        .select("incident_id", "side")
        .collect()
    )
    assert [
        {split_by_id[row["incident_id"]] for row in rows}
        for rows in sides_without_copies
    ] == [{"train"}, {"test"}]


def test_duplicate_index_is_consecutive_across_chunks_and_distinct_values(spark):
    rows = (
        [{"key": 1, "value": "b"}] * 10
        + [{"key": 1, "value": "a"}] * 3
        + [{"key": None}] * 2
    )
    indexed_df = with_duplicate_index(
        create_dataframe(spark, rows, "key int, value string"), F.col("key"), chunk=3
    )
    expected = [(1, "a" if i < 3 else "b", i) for i in range(13)] + [
        (None, None, 0),
        (None, None, 1),
    ]
    assert Counter(indexed_df.collect()) == Counter(expected)


def test_folds_stay_balanced_with_duplicates_below_holdout_skew_threshold(
    spark, city, sides
):
    skewed_df = create_dataframe(
        spark, city.incidents + [sides[0][0]] * 350, INCIDENT_SCHEMA
    )
    split_df, holdout = split_holdout(
        select_usable_rows(skewed_df), marks={"fold": FOLD_FRACTIONS}
    )
    for _, size in split_df.groupBy("fold").count().collect():
        assert size == pytest.approx(
            holdout.n_rows / 3, abs=2 * math.sqrt(holdout.n_rows)
        )


def test_feature_table_indexes_are_fitted_on_training_split(
    spark, city, city_dir, sides, caplog
):
    caplog.set_level(logging.INFO, "beatbook")
    train, test = sides
    type_indexes, domestic_indexes = (
        plain.build_frequency_index(row[name] for row in train)
        for name in ("primary_type", "domestic")
    )
    incidents_by_id = plain.index_by_key(train + test, "incident_id")
    actual = collect_rows(build_feature_table(spark, city_dir))
    assert Counter(row["incident_id"] for row in actual) == Counter(
        row["incident_id"] for row in train + test
    )
    for row in actual:
        incident = incidents_by_id[row["incident_id"]]
        type_index = type_indexes.get(incident["primary_type"])
        domestic_index = domestic_indexes[incident["domestic"]]
        vector = [incident["district"], type_index, incident["hour"], domestic_index]
        assert [row[name] for name in VECTOR_COLUMNS] == vector
        assert (row["features"], row["label"]) == (
            None if None in vector else vector,
            incident["label"],
        )
    assert f"{len(train)} training rows, {len(test)} test rows" in caplog.text
    assert caplog.text.count("training row:") == 5


def test_crime_type_unseen_in_training_gets_null_feature_vector(
    spark, sides_without_copies
):
    train, test = sides_without_copies
    rows = train + [{**row, "primary_type": "HELD OUT"} for row in test]
    test_df = prepare_feature_table(
        create_dataframe(spark, rows, INCIDENT_SCHEMA)
    ).filter("side = 'test'")
    assert test_df.select("crime_index", "features").collect() == [(None, None)] * len(
        test
    )


def test_encoding_fitted_on_cells_matches_mllib_fitted_on_rows(spark, city_dir):
    incidents_df = read_incidents(spark, city_dir)
    usable_df = select_usable_rows(incidents_df).filter("primary_type < 'z'")
    indexer = StringIndexer(
        inputCols=list(INDEX_COLUMNS), outputCols=list(INDEX_COLUMNS.values())
    )
    pipeline = Pipeline(
        stages=[
            indexer,
            VectorAssembler(inputCols=list(VECTOR_COLUMNS), outputCol="features"),
        ]
    )
    expected_df = pipeline.fit(usable_df).transform(usable_df)
    assert (
        fit_on_all(usable_df, Logistic()).encode(usable_df).collect()
        == expected_df.collect()
    )
