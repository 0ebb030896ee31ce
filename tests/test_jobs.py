"""End-to-end tests for the training job, the study job, and scoring with a saved model."""

import logging
import math
import shutil
from dataclasses import replace

import pytest

from beatbook.analytics.counts import INCIDENT_VIEW
from beatbook.jobs import study
from beatbook.jobs.report import run_report
from beatbook.jobs.scoring import ensure_model
from beatbook.jobs.training import run_training
from beatbook.models.learners import Forest, Logistic
from beatbook.models.model import ArrestModel
from beatbook.models.training import fit_on_all
from beatbook.plans import exports, models, streams
from beatbook.plans.sql_parts import EXPORT_RECORDS
from beatbook.schema import CHANGE_SCHEMA
from beatbook.sources.folders import create_file_stream_reader
from beatbook.sources.model_rows import select_usable_rows
from beatbook.sources.tables import (
    read_changes,
    read_incidents,
    restore_exports,
    table_path,
)
from beatbook.storage.table import StoredTable
from beatbook.streaming.models import ReportScores
from beatbook.streaming.replay import replay
from tests.support import plain
from tests.support.city import write_parquet
from tests.support.compare import collect_rows, run_sql
from tests.support.stops import stopped_at

SMALL_FOREST = Forest(trees=5)
QUICK_LEARNERS = {"LR": Logistic(), "RF": SMALL_FOREST}


@pytest.fixture(scope="module")
def records(city_dir):
    return run_sql(f"FROM {EXPORT_RECORDS}", city_dir).to_pylist()


def assert_scored(actual, reports, incidents):
    """Assert that each report has one row with the correct status and that AUC is on par with the crime type baseline."""
    train = plain.prepare_model_rows(incidents)
    assert sorted(row["change_id"] for row in actual) == sorted(
        report["change_id"] for report in reports
    )
    results_by_id = plain.index_by_key(actual, "change_id")
    seen_category_reports = plain.index_by_key(
        plain.filter_seen_categories(train, reports), "change_id"
    )
    for report in reports:
        result = results_by_id[report["change_id"]]
        status = (
            ("scored" if report["change_id"] in seen_category_reports else "unseen")
            if plain.has_all_features(report)
            else "incomplete"
        )
        assert (result["incident_id"], result["status"]) == (
            report["incident_id"],
            status,
        )
        assert (result["score"] is not None) == (status == "scored")
        assert result["prediction"] == (
            result["score"] > 0.5 if status == "scored" else None
        )
    assert {row["status"] for row in actual} == {"scored", "unseen", "incomplete"}
    scored_rows = [
        row | results_by_id[row["change_id"]]
        for row in plain.prepare_model_rows(seen_category_reports.values())
    ]
    assert plain.auc(scored_rows) > plain.compute_auc_lower_bound(train, scored_rows)


def test_report_registers_records_as_temp_view(spark, city_dir, records):
    exports.analytics_report(spark, city_dir)
    actual = spark.sql(f"SELECT count(*), sum(label) FROM {INCIDENT_VIEW}").first()
    assert actual == (len(records), sum(bool(row["arrest"]) for row in records))


def test_views_can_be_backed_by_parquet(spark, city_dir, records, tmp_path):
    for register_view in (
        lambda: run_report(
            spark, restore_exports(spark, city_dir), table_path=str(tmp_path)
        ),
        lambda: exports.sql_district_yearbook(spark, city_dir),
    ):
        spark.catalog.dropTempView(INCIDENT_VIEW)
        register_view()
        view_df = spark.table(INCIDENT_VIEW)
        assert view_df.count() == len(records) and {
            path.rpartition(".")[2] for path in view_df.inputFiles()
        } == {"parquet"}


def test_training_job_compares_three_models_and_logs_progress(
    spark, city_dir, records, caplog
):
    caplog.set_level(logging.INFO, "beatbook")
    rows = plain.prepare_model_rows(records)
    actual = plain.index_by_key(
        collect_rows(models.train_and_compare_models(spark, city_dir)), "model"
    )
    assert actual.keys() == {"LR", "RF", "GBT"}
    for result in actual.values():
        n_scored = result["tn"] + result["fp"] + result["fn"] + result["tp"]
        assert (
            result["n_rows"] == len(rows)
            and result["n_test"] - 10 < n_scored <= result["n_test"]
        )
        assert result["n_test"] == pytest.approx(
            len(rows) / 5, abs=2 * math.sqrt(len(rows))
        )
        assert result["accuracy"] == (result["tn"] + result["tp"]) / n_scored
    auc_lower_bound = plain.compute_type_baseline_auc(rows, rows) - 2 / math.sqrt(
        actual["RF"]["n_test"]
    )
    assert (
        min(actual["RF"]["auc"], actual["GBT"]["auc"])
        > auc_lower_bound
        > actual["LR"]["auc"]
    )
    assert [name for name in actual if actual[name]["is_best"]] == [
        max(actual, key=lambda name: actual[name]["auc"])
    ]
    for message in (
        f"loaded {len(records)} rows",
        "test rows",
        "trained GBT in",
        "importance of crime_index",
    ):
        assert message in caplog.text


def test_training_job_uses_fallback_data_when_source_is_missing(
    spark, city, city_dir, tmp_path
):
    fallback_path = table_path(city_dir, "practice_incidents")
    run = run_training(
        spark,
        str(tmp_path / "missing"),
        stand_in_path=fallback_path,
        learners=QUICK_LEARNERS,
    )
    assert (run.source_used, run.n_loaded) == ("fallback", len(city.practice))
    assert [row.n_rows for row in run.comparison.results.collect()] == [
        len(city.practice)
    ] * 2


def test_study_summarizes_export(spark, city_dir, records):
    def get_most_frequent(column):
        return next(
            iter(
                plain.build_frequency_index(
                    row[column] for row in records if row[column] is not None
                )
            )
        )

    rows = plain.prepare_model_rows(records)
    (summary,) = models.full_study_run(spark, city_dir).collect()
    assert (summary.n_rows, summary.n_usable) == (len(records), len(rows))
    assert summary.arrest_rate == sum(bool(row["arrest"]) for row in records) / len(
        records
    )
    assert summary.top_type == get_most_frequent("primary_type")
    assert summary.top_location == get_most_frequent("location_description")
    assert summary.peak_year == get_most_frequent("incident_year")
    assert (
        summary.best_model in ("RF", "GBT")
        and summary.num_trees in (50, 100, 200)
        and summary.max_depth in (3, 5, 10)
    )
    assert min(summary.best_auc, summary.tuned_auc) > plain.compute_type_baseline_auc(
        rows, rows
    ) - 2 / math.sqrt(summary.n_test)


def test_restarted_study_runs_only_incomplete_stages(spark, city_dir, tmp_path):
    settings = study.StudySettings(QUICK_LEARNERS, tree_counts=(2, 4), depths=(2,))
    job = study.Study(
        spark, restore_exports(spark, city_dir), str(tmp_path), settings=settings
    )
    completed_stages = (
        "records",
        "types",
        "locations",
        "years",
        "outcomes",
        "arrest_rates",
        "cells",
        "models",
        "importances",
    )
    with stopped_at(study, "tune_forest"):
        job.run()
    assert {path.name for path in tmp_path.iterdir() if path.is_dir()} == set(
        completed_stages
    )

    assert job.run().count() == 1
    assert [job.table(name).head().number for name in completed_stages] == [1] * len(
        completed_stages
    )
    assert job.table("tuning").read().count() == 2
    with pytest.raises(ValueError, match="choose another output folder"):
        replace(job, source="another source").run()
    with pytest.raises(ValueError, match="choose another output folder"):
        replace(job, settings=replace(settings, seed=1)).run()


def test_study_pins_source_after_opening_it_and_before_writing_records(
    spark, city_dir, empty_dir, tmp_path
):
    job = study.Study(
        spark, table_path(city_dir, "incidents"), str(tmp_path), "parquet"
    )
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        replace(job, source=f"{city_dir}/mistyped").run()
    with stopped_at(StoredTable, "commit", after=True):
        job.run()
    assert job.table("records").exists()
    with pytest.raises(ValueError, match="choose another output folder"):
        replace(job, source=table_path(empty_dir, "incidents")).run()


def test_saved_model_matches_original_and_is_not_overwritten(
    spark, city_dir, tmp_path, caplog
):
    incidents_df = read_incidents(spark, city_dir)
    usable_df = select_usable_rows(incidents_df)
    model = fit_on_all(incidents_df, SMALL_FOREST)
    model.save(spark, str(tmp_path))
    ensure_model(incidents_df, str(tmp_path), Logistic())
    assert "kept the model" in caplog.text
    loaded_model = ArrestModel.load(spark, str(tmp_path))
    assert loaded_model.categories() == model.categories()
    assert (
        loaded_model.score_cells(usable_df).collect()
        == model.score_cells(usable_df).collect()
    )


def test_new_reports_get_score_or_skip_reason(spark, city, city_dir):
    reports = plain.index_by_key(
        (row for row in city.changes if row["change_kind"] == "insert"), "change_id"
    )
    assert_scored(
        collect_rows(models.score_new_reports(spark, city_dir)),
        list(reports.values()),
        city.incidents,
    )


def test_stream_scores_latest_version_of_each_active_incident(spark, city, city_dir):
    latest_changes = plain.index_by_key(
        sorted(city.changes, key=lambda row: row["change_id"]), "incident_id"
    )
    active_rows = [
        row for row in latest_changes.values() if row["change_kind"] != "delete"
    ]
    assert_scored(
        collect_rows(streams.stream_score_reports(spark, city_dir)),
        active_rows,
        city.incidents,
    )


def test_restarted_scoring_stream_matches_uninterrupted_run(
    spark, city, city_dir, tmp_path
):
    model_path = str(tmp_path / "model")
    input_dir = tmp_path / "inbox"
    ensure_model(read_incidents(spark, city_dir), model_path, SMALL_FOREST)

    def process_available_input():
        job = ReportScores(spark, str(tmp_path / "stopped"), model_path)
        job.start(
            create_file_stream_reader(spark)
            .schema(CHANGE_SCHEMA)
            .parquet(str(input_dir)),
            partitions=2,
        ).awaitTermination()
        return job.result()

    write_parquet(city.changes[:800], CHANGE_SCHEMA, input_dir / "1.parquet")
    with stopped_at(ReportScores, "_store", after=True):
        process_available_input()
    write_parquet(city.changes[700:], CHANGE_SCHEMA, input_dir / "2.parquet")
    expected_df = replay(
        ReportScores(spark, str(tmp_path / "whole"), model_path),
        read_changes(spark, city_dir),
        1,
    )
    assert sorted(process_available_input().collect()) == sorted(expected_df.collect())

    other_model_path = shutil.copytree(model_path, tmp_path / "other model")
    with pytest.raises(ValueError, match="was begun with"):
        ReportScores(spark, str(tmp_path / "stopped"), str(other_model_path))
