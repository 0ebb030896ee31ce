"""Tests that Spark's physical plans include the optimizations the queries rely on at scale."""

import re

import pytest

from beatbook.maintenance.yearly_table import YearPartitionedTable
from beatbook.operators.keys import deduplicate_by_sort
from beatbook.plans import (
    counts,
    estimates,
    evaluation,
    exports,
    features,
    maintenance,
    patterns,
    places,
    quality,
)
from beatbook.schema import INCIDENT_COLUMNS
from beatbook.session import PARTITION_SIZE_SETTING, temporary_settings
from beatbook.sources.csv_export import parse_records
from beatbook.sources.model_rows import select_usable_rows
from beatbook.sources.tables import read_export_lines, read_incidents
from beatbook.storage.keyed_table import ROWS_PER_RANGE_SETTING
from beatbook.storage.table import StoredTable
from tests.support import plain
from tests.support.city import CityDataset


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def range_writes(monkeypatch, plan_of):
    """Return a list that accumulates the physical plan of each write to a keyed table."""
    plans = []
    original_write_folders = StoredTable.write_folders

    def spy_write_folders(table, df, column):
        plans.append(plan_of(df))
        return original_write_folders(table, df, column)

    monkeypatch.setattr(StoredTable, "write_folders", spy_write_folders)
    return plans


def steps(plan):
    """Return the plan's operator names, from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (counts.type_distribution, {"primary_type"}),
        (counts.location_hotspots, {"location_description"}),
        (counts.yearly_trend, {"incident_year"}),
        (counts.overall_arrest_rate, {"arrest"}),
        (counts.arrest_rate_ranking, {"primary_type", "arrest"}),
        (
            counts.arrest_rate_cube,
            {"primary_type", "district", "incident_year", "arrest"},
        ),
        (features.category_index, {"primary_type", "domestic"}),
        (patterns.weekday_hour_profile, {"occurred_text", "primary_type", "arrest"}),
        (estimates.approx_heavy_blocks, {"block_address", "primary_type"}),
    ],
)
def test_single_column_pruned_scan_is_aggregated_before_first_shuffle(
    spark, city_dir, plan_of, query, columns
):
    plan = plan_of(query(spark, city_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == columns
    assert steps(plan)[steps(plan).index("Exchange") - 1].endswith("HashAggregate")


def test_model_rows_use_predicate_pushdown_and_no_shuffle(spark, city_dir, plan_of):
    plan = plan_of(features.prepare_model_rows(spark, city_dir))
    assert steps(plan) == ["Scan", "ColumnarToRow", "Filter", "Project"]
    assert re.search(r"PushedFilters: .*IsNotNull\(district\)", plan)


def test_csv_line_is_parsed_once_regardless_of_field_usage(spark, city_dir, plan_of):
    plan = plan_of(
        select_usable_rows(parse_records(read_export_lines(spark, city_dir)))
    )
    assert plan.count("from_csv") == 1 and "Python" not in plan


def test_top_n_queries_apply_limit_before_merging_partitions(spark, city_dir, plan_of):
    assert "TakeOrderedAndProject" in steps(
        plan_of(counts.location_hotspots(spark, city_dir))
    )
    assert (
        steps(plan_of(places.top_blocks_per_district(spark, city_dir))).count(
            "WindowGroupLimit"
        )
        == 2
    )


def test_duplicates_are_dropped_before_shuffle(spark, city_dir, plan_of):
    operators = steps(
        plan_of(deduplicate_by_sort(read_incidents(spark, city_dir), *INCIDENT_COLUMNS))
    )
    assert operators[operators.index("Exchange") - 1] == "WindowGroupLimit"


def test_reconciling_records_shuffles_each_side_once(spark, city_dir, plan_of):
    assert (
        steps(plan_of(exports.reconcile_export_records(spark, city_dir))).count(
            "Exchange"
        )
        == 2
    )


@pytest.mark.parametrize(
    "query", [places.block_repeat_history, quality.multi_record_cases]
)
def test_unskewed_groups_need_one_shuffle(spark, city_dir, plan_of, query):
    assert steps(plan_of(query(spark, city_dir))).count("Exchange") == 1


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query", [evaluation.metrics_by_segment, places.block_repeat_history]
)
def test_aqe_applies_skew_join_to_hot_key(spark, city, tmp_path, plan_of, query):
    incident = plain.prepare_model_rows(city.incidents)[0]
    prediction = plain.get_valid_predictions(city.predictions)[0]
    hot_ids = range(10**6, 10**6 + 20_000)
    incidents = city.incidents + [
        incident | {"incident_id": row_id} for row_id in hot_ids
    ]
    predictions = city.predictions + [
        prediction | {"prediction_id": row_id, "score": 1 / row_id}
        for row_id in hot_ids
    ]
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with temporary_settings(spark, skew_settings):
        result_df = query(
            spark, CityDataset(incidents, predictions=predictions).write(tmp_path)
        )
        result_df.collect()
    assert "skew=true" in plan_of(result_df)


@pytest.mark.usefixtures("as_if_large")
def test_merged_table_is_read_without_shuffle_or_join(spark, city_dir, plan_of):
    assert not re.search(
        "Exchange|Join", plan_of(maintenance.merge_incident_changes(spark, city_dir))
    )


def test_initial_load_and_merge_each_shuffle_and_sort_records_once(
    spark, city_dir, range_writes
):
    settings = {
        ROWS_PER_RANGE_SETTING: 800,
        PARTITION_SIZE_SETTING: "64k",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with temporary_settings(spark, settings):
        maintenance.merge_incident_changes(spark, city_dir)
    record_operators = [
        re.findall(r"\) (Exchange|Sort)\nInput .*block_address", plan)
        for plan in range_writes
    ]
    assert record_operators == [["Exchange", "Sort"]] * 2


@pytest.mark.usefixtures("as_if_large")
def test_hot_incident_is_deduplicated_before_write_shuffle(
    spark, city, tmp_path, range_writes
):
    maintenance.merge_incident_changes(
        spark, CityDataset(city.incidents + city.incidents[:1] * 100).write(tmp_path)
    )
    assert re.search(r"row_number\(\), 1, Partial\s+\(\d+\) Exchange", range_writes[0])


def test_year_filter_prunes_partitions(spark, city_dir, tmp_path, plan_of):
    table = YearPartitionedTable(spark, str(tmp_path))
    table.publish(read_incidents(spark, city_dir))
    assert re.search(
        r"PartitionFilters: .*= 2024",
        plan_of(table.read().filter("incident_year = 2024")),
    )
