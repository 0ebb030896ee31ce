"""Tests for synthetic incident generation and fallback data sources."""

import pytest
from pyspark.sql import functions as F

from beatbook.session import temporary_settings
from beatbook.sources.fallback import read_with_fallback
from beatbook.sources.formats import READERS
from beatbook.sources.model_rows import select_usable_rows, with_derived_columns
from beatbook.sources.practice import DEFAULT_PROFILE, DEFAULT_SIZE, generate_incidents
from beatbook.sources.tables import table_path
from tests.support.compare import create_dataframe, collect_rows


def compute_value_proportions(incidents_df, column):
    counts = dict(incidents_df.groupBy(column).count().collect())
    return {value: count / sum(counts.values()) for value, count in counts.items()}


@pytest.mark.parametrize(
    ("column", "weights"),
    [
        ("primary_type", dict.fromkeys(DEFAULT_PROFILE.type_rates, 1)),
        ("district", dict.fromkeys(range(1, 26), 1)),
        ("hour_of_day", dict.fromkeys(range(24), 1)),
        ("domestic", {True: 15, False: 85}),
        ("location_description", DEFAULT_PROFILE.location_weights),
        ("incident_year", DEFAULT_PROFILE.year_weights),
    ],
)
def test_generated_distribution_matches_weights(spark, column, weights):
    expected = {
        value: weight / sum(weights.values()) for value, weight in weights.items()
    }
    assert compute_value_proportions(
        generate_incidents(spark, 200_000), column
    ) == pytest.approx(expected, abs=0.005)


def test_generated_arrest_rate_depends_on_type_domestic_flag_and_hour(spark):
    group_columns = ("primary_type", "domestic", F.col("hour_of_day").between(2, 5))
    rates_df = (
        generate_incidents(spark, 2_000_000)
        .groupBy(*group_columns)
        .agg(F.avg(F.col("arrest").cast("int")))
    )
    for primary_type, domestic, is_early_morning, rate in rates_df.collect():
        expected_rate = (
            DEFAULT_PROFILE.type_rates[primary_type]
            + 0.2 * domestic
            - 0.1 * is_early_morning
        )
        assert 0 < rate < 1
        assert rate == pytest.approx(min(0.99, max(0.01, expected_rate)), abs=0.03)


def test_generated_rows_depend_on_seed_but_not_parallelism(spark):
    baseline_rows = collect_rows(generate_incidents(spark, 300))
    with temporary_settings(spark, {"spark.sql.leafNodeDefaultParallelism": 3}):
        assert collect_rows(generate_incidents(spark, 300)) == baseline_rows
    assert collect_rows(generate_incidents(spark, 300, seed=1)) != baseline_rows


@pytest.mark.parametrize("file_format", READERS)
def test_missing_source_warns_and_falls_back_to_generated_data(
    spark, tmp_path, caplog, file_format
):
    source = read_with_fallback(spark, str(tmp_path / "nowhere"), file_format)
    assert (source.source_used, source.records.count()) == ("fallback", DEFAULT_SIZE)
    assert "nowhere" in caplog.text


def test_corrupt_source_uses_fallback_table_with_same_schema(
    spark, city, city_dir, tmp_path, caplog
):
    # Simulate a corrupt source: a plain text file with a Parquet extension.
    (tmp_path / "damaged.parquet").write_text("this is not Parquet")
    fallback_path = table_path(city_dir, "practice_incidents")
    primary = read_with_fallback(
        spark, table_path(city_dir, "incidents"), "parquet", fallback_path
    )
    assert primary.source_used == "primary" and not caplog.text

    fallback = read_with_fallback(spark, str(tmp_path), "parquet", fallback_path)
    assert fallback.source_used == "fallback" and "damaged.parquet" in caplog.text
    assert select_usable_rows(fallback.records).count() == len(city.practice)
    assert (
        select_usable_rows(fallback.records).dtypes
        == select_usable_rows(primary.records).dtypes
    )


def test_non_file_error_propagates_without_fallback(spark, monkeypatch):
    monkeypatch.setitem(
        READERS,
        "csv",
        lambda spark, path: spark.range(3).filter("raise_error('lost') OR id > 9"),
    )
    with pytest.raises(Exception, match="lost"):
        read_with_fallback(spark, "anywhere")


def test_derives_only_missing_columns(spark):
    input_row = {"domestic": True, "domestic_str": "yes", "arrest": False}
    input_df = create_dataframe(
        spark, [input_row], "domestic boolean, domestic_str string, arrest boolean"
    )
    assert collect_rows(with_derived_columns(input_df)) == [input_row | {"label": 0}]
