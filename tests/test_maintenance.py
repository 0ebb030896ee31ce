"""Tests for table maintenance under reloads, job failures, and late or duplicate changes."""

import pytest
from pyspark.sql import functions as F

from beatbook.maintenance.current_table import CurrentIncidents
from beatbook.maintenance.summary import ArrestSummary
from beatbook.maintenance.yearly_table import YearPartitionedTable
from beatbook.plans.maintenance import (
    MERGE_INCIDENT_CHANGES_SQL,
    REFRESH_ARREST_SUMMARY_SQL,
)
from beatbook.schema import CHANGE_SCHEMA, INCIDENT_COLUMNS, INCIDENT_SCHEMA
from beatbook.sources.changes import split_into_batches
from beatbook.sources.tables import read_changes, read_incidents
from beatbook.storage.table import StoredTable
from tests.support.compare import (
    assert_matches_sql,
    create_dataframe,
    collect_rows,
    run_sql,
)
from tests.support.stops import stopped_at


def test_batches_cover_change_feed_exactly_once(spark, city, city_dir):
    batches = split_into_batches(read_changes(spark, city_dir), 3)
    change_ids = [
        change_id
        for batch in batches
        for (change_id,) in batch.select("change_id").collect()
    ]
    assert len(batches) == 3 and sorted(change_ids) == sorted(
        change["change_id"] for change in city.changes
    )


@pytest.mark.usefixtures("as_if_large")
def test_merge_is_order_independent_and_recovers_from_failure(
    spark, city, city_dir, tmp_path
):
    first_batch, second_batch, third_batch = split_into_batches(
        read_changes(spark, city_dir), 3
    )
    table = CurrentIncidents(spark, str(tmp_path))
    table.start_from(read_incidents(spark, city_dir))
    with stopped_at(StoredTable, "commit"):
        table.merge(third_batch)
    assert table.read().count() == len({row["incident_id"] for row in city.incidents})

    for batch in (third_batch, first_batch, second_batch, first_batch):
        table = CurrentIncidents(spark, str(tmp_path))
        table.start_from(read_incidents(spark, city_dir))
        table.merge(batch)
    assert table.read().columns == [*INCIDENT_COLUMNS, "last_change_id"]
    compared_columns = run_sql(MERGE_INCIDENT_CHANGES_SQL, city_dir).column_names
    assert_matches_sql(
        table.read().select(compared_columns), MERGE_INCIDENT_CHANGES_SQL, city_dir
    )


def test_only_newer_change_restores_deleted_incident(spark, tmp_path):
    table = CurrentIncidents(spark, str(tmp_path))
    table.start_from(
        create_dataframe(spark, [{"incident_id": 1, "ward": 4}], INCIDENT_SCHEMA)
    )
    for change_id, change_kind, expected in [
        (5, "delete", []),
        (4, "update", []),
        (6, "update", [(6, None)]),
    ]:
        table.merge(
            create_dataframe(
                spark,
                [
                    {
                        "change_id": change_id,
                        "change_kind": change_kind,
                        "incident_id": 1,
                    }
                ],
                CHANGE_SCHEMA,
            )
        )
        assert table.read().select("last_change_id", "ward").collect() == expected


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "failing_commit", [1, 2], ids=["before the ledger", "between ledger and summary"]
)
def test_summary_matches_full_recompute_after_failure(
    spark, city_dir, tmp_path, failing_commit
):
    first_batch, second_batch = split_into_batches(read_changes(spark, city_dir), 2)
    summary = ArrestSummary(spark, str(tmp_path))
    summary.start_from(read_incidents(spark, city_dir))
    with stopped_at(StoredTable, "commit", failing_commit):
        summary.apply(second_batch)

    summary = ArrestSummary(spark, str(tmp_path))
    for batch in (second_batch, first_batch, second_batch):
        summary.apply(batch)
    assert_matches_sql(summary.read(), REFRESH_ARREST_SUMMARY_SQL, city_dir)


@pytest.mark.parametrize("year", [2024, None])
def test_reload_year_leaves_other_partitions_untouched(spark, tmp_path, year):
    years = (2023, 2024, None)
    rows = [
        {"incident_id": i, "incident_year": partition_year}
        for i, partition_year in enumerate(years)
    ]
    old_df, new_df = (
        create_dataframe(spark, [row | {"ward": ward} for row in rows], INCIDENT_SCHEMA)
        for ward in (1, 2)
    )
    table = YearPartitionedTable(spark, str(tmp_path))
    table.publish(old_df.union(old_df))
    assert len(list(tmp_path.glob("incident_year=*"))) == len(years)
    original_files = set(table.read().inputFiles())

    table.reload_year(new_df, year)
    wards = [
        (row["incident_year"], row["ward"])
        for row in collect_rows(table.read().orderBy("incident_id"))
    ]
    assert wards == [
        (partition_year, 2 if partition_year == year else 1) for partition_year in years
    ]
    assert len(original_files & set(table.read().inputFiles())) == len(years) - 1

    table.reload_year(new_df.filter(F.lit(False)), year)
    assert {row["incident_year"] for row in collect_rows(table.read())} == set(
        years
    ) - {year}
