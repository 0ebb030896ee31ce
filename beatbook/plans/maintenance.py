"""Queries that build a stored table, update it and read back the result."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.maintenance.current_table import CurrentIncidents
from beatbook.maintenance.history import build_status_history
from beatbook.maintenance.summary import ArrestSummary
from beatbook.maintenance.yearly_table import YearPartitionedTable
from beatbook.plans.sql_parts import (
    ARREST_RATE,
    ARRESTS,
    DISTINCT_INCIDENTS,
    LATEST_CHANGES,
)
from beatbook.sources.changes import split_into_batches
from beatbook.sources.tables import read_changes, read_incidents
from beatbook.storage.scratch import new_scratch_path
from beatbook.storage.table import StoredTable


def publish_yearly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish incidents partitioned by year, reload the latest year, and summarize each partition."""
    incidents = read_incidents(spark, data_dir)
    table = YearPartitionedTable(spark, new_scratch_path(spark, "incidents-by-year"))
    table.publish(incidents)
    table.reload_year(incidents, table.latest_year())
    return table.describe()


PUBLISH_YEARLY_TABLE_SQL = f"""
    SELECT incident_year, count(*) AS total, {ARRESTS} AS arrests,
           min(incident_id) AS first_id, max(incident_id) AS last_id
    FROM {DISTINCT_INCIDENTS} GROUP BY incident_year"""


def merge_incident_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full change feed into the stored incident table and return its main columns."""
    table = CurrentIncidents(spark, new_scratch_path(spark, "current-incidents"))
    table.start_from(read_incidents(spark, data_dir))
    table.merge(read_changes(spark, data_dir))
    return table.read().select(
        "incident_id",
        "occurred_text",
        "primary_type",
        "location_description",
        "arrest",
        "domestic",
        "district",
        "incident_year",
        "last_change_id",
    )


MERGE_INCIDENT_CHANGES_SQL = f"""
    SELECT incident_id, occurred_text, primary_type, location_description, arrest, domestic, district,
           incident_year, change_id AS last_change_id
    FROM (SELECT * FROM {LATEST_CHANGES} WHERE change_kind <> 'delete'
          UNION ALL BY NAME
          SELECT * FROM {DISTINCT_INCIDENTS} WHERE incident_id NOT IN (SELECT incident_id FROM incident_changes))"""


def refresh_arrest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed in two batches and return the stored counts and arrest rates by crime type and year."""
    summary = ArrestSummary(spark, new_scratch_path(spark, "arrest-summary"))
    summary.start_from(read_incidents(spark, data_dir))
    for batch in split_into_batches(read_changes(spark, data_dir), 2):
        summary.apply(batch)
    return summary.read()


REFRESH_ARREST_SUMMARY_SQL = f"""
    SELECT primary_type, incident_year, count(*) AS total, {ARRESTS} AS arrests, {ARREST_RATE} AS arrest_rate
    FROM ({MERGE_INCIDENT_CHANGES_SQL}) GROUP BY 1, 2"""


def incident_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the SCD Type 2 history of each changed incident's crime type, outcome and deletion status."""
    table = StoredTable(spark, new_scratch_path(spark, "status-history"))
    table.replace(
        build_status_history(
            read_incidents(spark, data_dir), read_changes(spark, data_dir)
        )
    )
    return table.read()


INCIDENT_STATUS_HISTORY_SQL = """
    WITH versions AS (SELECT incident_id, change_id, changed_at, change_kind = 'delete' AS is_deleted,
                             if(change_kind = 'delete', NULL, primary_type) AS primary_type,
                             if(change_kind = 'delete', NULL, arrest) AS arrest
                      FROM incident_changes
                      UNION
                      SELECT incident_id, NULL, NULL, false, primary_type, arrest
                      FROM incidents WHERE incident_id IN (SELECT incident_id FROM incident_changes)),
         starts AS (SELECT * FROM versions
                    WINDOW in_order AS (PARTITION BY incident_id ORDER BY change_id NULLS FIRST)
                    QUALIFY lag(is_deleted) OVER in_order IS DISTINCT FROM is_deleted
                         OR lag(primary_type) OVER in_order IS DISTINCT FROM primary_type
                         OR lag(arrest) OVER in_order IS DISTINCT FROM arrest)
    SELECT incident_id, row_number() OVER periods::INT AS period_no, is_deleted, primary_type, arrest,
           changed_at AS valid_from, lead(changed_at) OVER periods AS valid_to
    FROM starts WINDOW periods AS (PARTITION BY incident_id ORDER BY change_id NULLS FIRST)"""
