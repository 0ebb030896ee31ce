"""Tests that compare approximate and iterative queries with exact results computed in Python."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from beatbook.analytics.estimates import find_block_type_heavy_hitters
from beatbook.analytics.spatial import cluster_incident_locations
from beatbook.evaluation.auc import compute_approx_auc
from beatbook.plans import estimates, places
from beatbook.schema import INCIDENT_SCHEMA
from beatbook.session import temporary_settings
from beatbook.sources.tables import read_incidents
from tests.support import plain
from tests.support.city import build_arrow_table
from tests.support.compare import create_dataframe, collect_rows


def test_approx_distinct_counts_are_within_tolerance(spark, city, city_dir):
    valid_rows = [
        row
        for row in city.incidents
        if None not in (row["district"], row["incident_year"])
    ]
    groups = {(None, None): valid_rows}
    groups |= plain.group_by_key(valid_rows, lambda row: (row["district"], None))
    groups |= plain.group_by_key(valid_rows, lambda row: (None, row["incident_year"]))
    groups |= plain.group_by_key(
        valid_rows, lambda row: (row["district"], row["incident_year"])
    )
    actual = collect_rows(estimates.approx_distinct_cases(spark, city_dir))
    assert len(actual) == len(groups)
    for result in actual:
        rows = groups[result["district"], result["incident_year"]]
        assert result["total"] == len(rows)
        for estimate_column, column in (
            ("approx_cases", "case_number"),
            ("approx_blocks", "block_address"),
        ):
            assert result[estimate_column] == pytest.approx(
                len({row[column] for row in rows} - {None}), rel=0.03, abs=1
            )


def assert_heavy_hitter_estimates(actual_df, incidents):
    pairs = [(row["block_address"], row["primary_type"]) for row in incidents]
    counts = Counter(pair for pair in pairs if None not in pair)
    threshold = counts.total() / 1_000
    approx_counts = {
        (row["block_address"], row["primary_type"]): row["approx_total"]
        for row in collect_rows(actual_df)
    }
    assert approx_counts.keys() >= {
        pair for pair, count in counts.items() if count >= threshold
    }
    for pair, estimate in approx_counts.items():
        assert (
            estimate >= threshold
            and counts[pair] <= estimate <= counts[pair] + threshold / 3
        )


def test_heavy_hitter_estimates_are_within_error_bounds(spark, city, city_dir):
    assert_heavy_hitter_estimates(
        estimates.approx_heavy_blocks(spark, city_dir), city.incidents
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    frequent_pairs = [("1:a", "b"), ("1", ":ab"), ("", ""), ("é\U0001d400", "é")] * 150
    pairs = frequent_pairs + [
        (str(i), "x") for i in range(150_000 - len(frequent_pairs))
    ]
    random.Random(5).shuffle(pairs)
    rows = [
        {"block_address": block, "primary_type": primary_type}
        for block, primary_type in pairs
    ]
    assert_heavy_hitter_estimates(
        find_block_type_heavy_hitters(
            create_dataframe(spark, rows, "block_address string, primary_type string")
        ),
        rows,
    )


def test_report_delay_percentiles_are_within_rank_tolerance(spark, city, city_dir):
    inserts = (
        row
        for row in city.changes
        if row["change_kind"] == "insert" and plain.parse_time(row["occurred_text"])
    )
    rows_by_type = plain.group_by_key(
        plain.index_by_key(inserts, "change_id").values(),
        lambda row: row["primary_type"],
    )
    actual = plain.index_by_key(
        collect_rows(estimates.approx_report_delay(spark, city_dir)), "primary_type"
    )
    assert actual.keys() == rows_by_type.keys()
    for name, rows in rows_by_type.items():
        deltas = (
            row["changed_at"] - plain.parse_time(row["occurred_text"]) for row in rows
        )
        delays = np.floor([delta.total_seconds() for delta in deltas])
        assert actual[name]["total"] == len(delays)
        for percentile in (50, 90, 99):
            value = actual[name][f"p{percentile}_seconds"]
            assert value in delays
            assert (
                (delays < value).mean() - 0.001
                <= percentile / 100
                <= (delays <= value).mean() + 0.001
            )


def test_approx_monthly_auc_is_within_tolerance(spark, city, city_dir):
    valid_rows = plain.get_valid_predictions(city.predictions)
    groups = plain.group_by_key(valid_rows, lambda row: (row["model_name"], None))
    groups |= plain.group_by_key(
        valid_rows,
        lambda row: (row["model_name"], row["scored_at"].date().replace(day=1)),
    )
    actual = collect_rows(estimates.approx_monthly_auc(spark, city_dir))
    assert len(actual) == len(groups)
    for result in actual:
        rows = groups[result["model_name"], result["month_start"]]
        label_counts = Counter(row["label"] for row in rows)
        assert (result["positives"], result["negatives"]) == (
            label_counts[1],
            label_counts[0],
        )
        assert result["approx_auc"] == pytest.approx(plain.auc(rows), abs=0.005)


def test_approx_auc_handles_many_tightly_clustered_scores(spark):
    rng = random.Random(6)
    rows = [
        {"label": label, "score": 0.5 + rng.gauss(label, 1) * 1e-9}
        for label in [0] * 20_000 + [1] * 700
    ]
    (result,) = compute_approx_auc(
        create_dataframe(spark, rows, "label int, score double"), []
    ).collect()
    assert result.approx_auc == pytest.approx(plain.auc(rows), abs=0.005)


def test_sampled_arrest_rates_are_deterministic_and_within_tolerance(
    spark, city, city_dir
):
    valid_rows = (
        row
        for row in city.incidents
        if None not in (row["primary_type"], row["arrest"])
    )
    actual = plain.index_by_key(
        collect_rows(estimates.sampled_arrest_rates(spark, city_dir)), "primary_type"
    )
    assert actual == plain.index_by_key(
        collect_rows(estimates.sampled_arrest_rates(spark, city_dir)), "primary_type"
    )
    for name, rows in plain.group_by_key(
        valid_rows, lambda row: row["primary_type"]
    ).items():
        if len(rows) >= 200:
            sample_size = actual[name]["sample_rows"]
            rate = actual[name]["approx_rate"]
            assert (
                actual[name]["approx_total"]
                == 10 * sample_size
                == pytest.approx(len(rows), abs=12 * math.sqrt(len(rows)))
            )
            assert rate == actual[name]["sample_arrests"] / sample_size
            assert rate == pytest.approx(
                np.mean([row["arrest"] for row in rows]), abs=2 / math.sqrt(sample_size)
            )
            assert actual[name]["margin"] == pytest.approx(
                1.96 * math.sqrt(rate * (1 - rate) / sample_size)
            )


def test_sample_is_independent_of_partitioning(spark, city, tmp_path):
    pq.write_table(
        build_arrow_table(city.incidents, INCIDENT_SCHEMA),
        tmp_path / "incidents.parquet",
        row_group_size=300,
    )
    single_partition_rows = sorted(
        estimates.sampled_arrest_rates(spark, str(tmp_path)).collect()
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        assert (
            read_incidents(spark, str(tmp_path))
            .select(F.spark_partition_id())
            .distinct()
            .count()
            >= 8
        )
        assert (
            sorted(estimates.sampled_arrest_rates(spark, str(tmp_path)).collect())
            == single_partition_rows
        )


def test_centroids_match_reference_k_means(spark, city, city_dir):
    unique_incidents = plain.index_by_key(city.incidents, "incident_id").values()
    rows = [
        row
        for row in unique_incidents
        if (row["x_coordinate"] or 0) > 0 and (row["y_coordinate"] or 0) > 0
    ]
    points = np.array(
        [(row["x_coordinate"], row["y_coordinate"]) for row in rows], dtype=float
    )
    districts = sorted({row["district"] for row in rows} - {None})
    centroids = np.array(
        [
            points[[row["district"] == district for row in rows]].mean(axis=0)
            for district in districts
        ]
    )
    for _ in range(10):
        assignments = (
            ((points[:, np.newaxis] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        for cluster in set(assignments):
            centroids[cluster] = points[assignments == cluster].mean(axis=0)

    arrested = np.array([bool(row["arrest"]) for row in rows])
    actual = sorted(places.cluster_incident_points(spark, city_dir).collect())
    assert [row.cluster_no for row in actual] == districts
    for cluster, row in enumerate(actual):
        assert (row.centre_x, row.centre_y) == pytest.approx(
            tuple(centroids[cluster]), rel=1e-12
        )
        assert (row.total, row.arrests) == (
            (assignments == cluster).sum(),
            arrested[assignments == cluster].sum(),
        )


def test_cluster_left_empty_by_tie_break_keeps_its_centroid(spark):
    rows = [
        {
            "incident_id": district,
            "district": district,
            "x_coordinate": 5,
            "y_coordinate": 7,
        }
        for district in (9, 2)
    ]
    actual_df = cluster_incident_locations(
        create_dataframe(spark, rows, INCIDENT_SCHEMA)
    )
    assert sorted(actual_df.collect()) == [(2, 5.0, 7.0, 2, 0), (9, 5.0, 7.0, 0, 0)]


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_distinct_cases,
        estimates.approx_heavy_blocks,
        estimates.approx_report_delay,
        estimates.approx_monthly_auc,
        estimates.sampled_arrest_rates,
        places.cluster_incident_points,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
