"""Tests for streaming jobs under restarts, redelivery and late-arriving data."""

import os
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from beatbook.analytics.followups import match_follow_ups, get_outcome_events
from beatbook.plans import streams
from beatbook.schema import CHANGE_SCHEMA, PREDICTION_SCHEMA
from beatbook.session import (
    SHUFFLE_PARTITIONS_SETTING,
    get_shuffle_partitions,
    temporary_settings,
)
from beatbook.sources.folders import create_file_stream_reader
from beatbook.sources.tables import read_changes
from beatbook.storage.keyed_table import ROWS_PER_RANGE_SETTING
from beatbook.storage.table import RETAINED_COMMITS_SETTING, StoredTable
from beatbook.streaming.ingest import ExportIngest
from beatbook.streaming.models import ModelMonitor
from beatbook.streaming.outcomes import ArrestFollowUps, TypeArrestRates
from beatbook.streaming.replay import replay
from beatbook.streaming.reports import (
    BlockBursts,
    DailyDistrictCounts,
    WeeklyLocationHotspots,
)
from tests.support.city import FEED_START, HEADER, CityDataset, write_parquet
from tests.support.compare import assert_matches_sql
from tests.support.stops import stopped_at

STATEMENTS = {
    TypeArrestRates: streams.STREAM_TYPE_ARREST_RATES_SQL,
    DailyDistrictCounts: streams.STREAM_DAILY_DISTRICT_COUNTS_SQL,
    WeeklyLocationHotspots: streams.STREAM_WEEKLY_LOCATION_HOTSPOTS_SQL,
    BlockBursts: streams.STREAM_BLOCK_BURSTS_SQL,
    ArrestFollowUps: streams.STREAM_ARREST_FOLLOWUPS_SQL,
    ModelMonitor: streams.STREAM_MODEL_MONITOR_SQL,
}


def process_available_input(job, input_dir, schema=CHANGE_SCHEMA):
    stream_df = (
        create_file_stream_reader(job.spark, files_per_batch=1)
        .schema(schema)
        .parquet(str(input_dir))
    )
    job.start(stream_df, partitions=2).awaitTermination()
    return job.result()


@pytest.mark.parametrize("job_class", STATEMENTS)
def test_processes_records_exactly_once_across_restart(
    spark, city, city_dir, tmp_path, job_class
):
    rows, schema = (
        (city.predictions, PREDICTION_SCHEMA)
        if job_class is ModelMonitor
        else (city.changes, CHANGE_SCHEMA)
    )
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    write_parquet(rows[:800], schema, input_dir / "1.parquet")
    with stopped_at(job_class, "_store", after=True):
        process_available_input(job_class(spark, job_dir), input_dir, schema)
    assert not job_class(spark, job_dir).result().isEmpty()

    write_parquet(rows[700:], schema, input_dir / "2.parquet")
    assert_matches_sql(
        process_available_input(job_class(spark, job_dir), input_dir, schema),
        STATEMENTS[job_class],
        city_dir,
    )
    assert get_shuffle_partitions(spark) == 8


def test_long_running_stream_stays_correct_as_old_folders_expire(
    spark, city_dir, tmp_path
):
    with temporary_settings(spark, {RETAINED_COMMITS_SETTING: 2}):
        result_df = replay(
            TypeArrestRates(spark, str(tmp_path)),
            read_changes(spark, city_dir),
            batches=20,
        )
    assert_matches_sql(result_df, STATEMENTS[TypeArrestRates], city_dir)
    assert [
        len(StoredTable(spark, f"{tmp_path}/{name}").unused_folders())
        for name in ("ledger", "summary")
    ] == [1, 1]


def test_batch_upserts_only_changed_matches_with_skewed_incident_key(
    spark, city, tmp_path, monkeypatch
):
    changes = [
        row | {"incident_id": 1} if row["change_id"] % 3 == 0 else row
        for row in city.changes
    ]
    data_dir = CityDataset(changes=changes).write(tmp_path)
    job = ArrestFollowUps(spark, str(tmp_path / "job"))
    write_counts = Counter()
    original_upsert = job.matches.upsert
    monkeypatch.setattr(
        job.matches,
        "upsert",
        lambda df: (write_counts.update(df.collect()), original_upsert(df)),
    )
    with temporary_settings(
        spark, {ROWS_PER_RANGE_SETTING: 200, SHUFFLE_PARTITIONS_SETTING: 1}
    ):
        result_df = replay(job, read_changes(spark, data_dir), batches=20)
    assert_matches_sql(result_df, STATEMENTS[ArrestFollowUps], data_dir)
    assert (
        set(write_counts.values()) == {1} and len(write_counts) < 2 * result_df.count()
    )


def test_late_report_merges_two_bursts(spark, tmp_path):
    def process_reports(file_name, hours):
        report = {"change_kind": "insert", "block_address": "1 QUIET WALK"}
        rows = [
            report
            | {"change_id": hour, "changed_at": FEED_START + timedelta(hours=hour)}
            for hour in hours
        ]
        write_parquet(rows, CHANGE_SCHEMA, tmp_path / "inbox" / file_name)
        return [
            row.total
            for row in process_available_input(
                BlockBursts(spark, str(tmp_path / "job")), tmp_path / "inbox"
            ).collect()
        ]

    assert process_reports("1.parquet", [0, 1, 2, 98, 99, 100, 149]) == [3, 3]
    assert process_reports("2.parquet", [50]) == [7]


@pytest.mark.usefixtures("as_if_large")
def test_follow_ups_handle_skewed_key_and_out_of_order_timestamps(spark, tmp_path):
    rng = random.Random(4)
    changes = [
        {
            "change_id": change_id,
            "incident_id": rng.choice([1, 1, 1, 2]),
            "change_kind": rng.choice(["insert", "update"]),
            "arrest": rng.random() < 0.5,
            "changed_at": datetime(1970, 1, 1)
            + timedelta(30 * rng.randint(-8, 8), 0, rng.randint(-1, 1)),
        }
        for change_id in range(600)
    ]
    data_dir = CityDataset(changes=changes).write(tmp_path)
    matches_df = match_follow_ups(get_outcome_events(read_changes(spark, data_dir)))
    assert_matches_sql(
        matches_df.drop("changed_at"), streams.STREAM_ARREST_FOLLOWUPS_SQL, data_dir
    )


def test_ingest_loads_each_file_once_regardless_of_modification_time(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_and_ingest(file_name, n_records, modified_at):
        (input_dir / file_name).write_text("\n".join([HEADER, *["1,A"] * n_records]))
        os.utime(input_dir / file_name, (modified_at.timestamp(),) * 2)
        job = ExportIngest(spark, str(tmp_path / "job"))
        job.start(str(input_dir)).awaitTermination()
        return {row.file_name: row.n_records for row in job.describe().collect()}

    assert write_and_ingest("new 1+1.csv", 3, datetime(2026, 1, 1)) == {
        "new 1+1.csv": 3
    }
    assert write_and_ingest("old.csv", 2, datetime(2011, 1, 1)) == {
        "new 1+1.csv": 3,
        "old.csv": 2,
    }
