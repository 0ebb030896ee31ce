"""Queries that replay a table through a streaming job in micro-batches and return the final result."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.jobs.scoring import ensure_model
from beatbook.plans.sql_parts import (
    ARREST_RATE,
    ARRESTS,
    CONFUSION_COUNTS,
    EXPORT_RECORDS,
    IS_USABLE,
    LATEST_CHANGES,
    NEW_REPORTS,
)
from beatbook.sources.csv_export import read_export
from beatbook.sources.tables import (
    read_changes,
    read_incidents,
    read_predictions,
    restore_exports,
)
from beatbook.storage.scratch import new_scratch_path
from beatbook.streaming.ingest import ExportIngest
from beatbook.streaming.models import ModelMonitor, ReportScores
from beatbook.streaming.outcomes import ArrestFollowUps, TypeArrestRates
from beatbook.streaming.replay import files_per_batch, replay
from beatbook.streaming.reports import (
    BlockBursts,
    DailyDistrictCounts,
    WeeklyLocationHotspots,
)


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV exports from an input directory into a table and return ingestion statistics per file."""
    input_dir = restore_exports(spark, data_dir)
    ingest = ExportIngest(spark, new_scratch_path(spark, "ingest"))
    ingest.start(
        input_dir, files_per_batch=files_per_batch(read_export(spark, input_dir))
    ).awaitTermination()
    return ingest.describe()


STREAM_CSV_INGEST_SQL = f"""
    SELECT file_name, count(*) AS n_records, {ARRESTS} AS arrests, count(*) FILTER (WHERE {IS_USABLE}) AS n_usable,
           min(occurred_at) AS first_occurred_at, max(occurred_at) AS last_occurred_at
    FROM {EXPORT_RECORDS} GROUP BY file_name"""


def stream_type_arrest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts and arrest rates per incident type, retracting superseded and deleted reports."""
    return replay(
        TypeArrestRates(spark, new_scratch_path(spark, "type-rates")),
        read_changes(spark, data_dir),
    )


STREAM_TYPE_ARREST_RATES_SQL = f"""
    SELECT primary_type, count(*) AS total, {ARRESTS} AS arrests, {ARREST_RATE} AS arrest_rate
    FROM {LATEST_CHANGES} WHERE change_kind <> 'delete' GROUP BY primary_type"""


def stream_daily_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts of new reports by occurrence date and district."""
    return replay(
        DailyDistrictCounts(spark, new_scratch_path(spark, "daily-counts")),
        read_changes(spark, data_dir),
    )


STREAM_DAILY_DISTRICT_COUNTS_SQL = f"""
    SELECT occurred_at::DATE AS occurred_on, district, count(*) AS total, {ARRESTS} AS arrests,
           count(*) FILTER (WHERE changed_at > occurred_at + INTERVAL 72 HOUR) AS late_reports
    FROM {NEW_REPORTS} WHERE occurred_at IS NOT NULL GROUP BY 1, 2"""


def stream_weekly_location_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 location types by new report count in each 7-day sliding window."""
    return replay(
        WeeklyLocationHotspots(spark, new_scratch_path(spark, "hotspots")),
        read_changes(spark, data_dir),
    )


STREAM_WEEKLY_LOCATION_HOTSPOTS_SQL = f"""
    SELECT window_start,
           row_number() OVER (PARTITION BY window_start
                              ORDER BY count(*) DESC, location_description NULLS LAST)::INT AS rank_no,
           location_description, count(*) AS total
    FROM (SELECT location_description, changed_at::DATE - unnest(range(7))::INT AS window_start
          FROM {NEW_REPORTS})
    GROUP BY window_start, location_description QUALIFY rank_no <= 10"""


def stream_block_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more new reports per block, using session windows with a 48-hour gap."""
    return replay(
        BlockBursts(spark, new_scratch_path(spark, "bursts")),
        read_changes(spark, data_dir),
    )


STREAM_BLOCK_BURSTS_SQL = f"""
    WITH pauses AS (SELECT *, changed_at > lag(changed_at) OVER (PARTITION BY block_address ORDER BY changed_at)
                                           + INTERVAL 48 HOUR AS after_pause
                    FROM {NEW_REPORTS} WHERE block_address IS NOT NULL)
    SELECT block_address, min(changed_at) AS first_at, max(changed_at) AS last_at,
           count(*) AS total, {ARRESTS} AS arrests
    FROM (SELECT *, count(*) FILTER (WHERE after_pause)
                        OVER (PARTITION BY block_address ORDER BY changed_at) AS burst_no
          FROM pauses)
    GROUP BY block_address, burst_no HAVING count(*) >= 3"""


def stream_arrest_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join reports filed without an arrest to the first update that records one within 30 days."""
    return replay(
        ArrestFollowUps(spark, new_scratch_path(spark, "follow-ups")),
        read_changes(spark, data_dir),
    )


STREAM_ARREST_FOLLOWUPS_SQL = f"""
    SELECT r.change_id, r.incident_id, min(u.change_id) AS arrest_change_id,
           arg_min((epoch_us(u.changed_at) - epoch_us(r.changed_at)) // 1000000, u.change_id) AS wait_seconds
    FROM {NEW_REPORTS} r
    LEFT JOIN (SELECT * FROM incident_changes WHERE change_kind = 'update' AND arrest) u
      ON u.incident_id = r.incident_id AND u.change_id > r.change_id
     AND u.changed_at BETWEEN r.changed_at AND r.changed_at + INTERVAL 30 DAY
    WHERE NOT r.arrest GROUP BY 1, 2"""


def stream_score_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest arrest score per incident in the feed, using a random forest saved before the stream starts."""
    model_path = new_scratch_path(spark, "model")
    ensure_model(read_incidents(spark, data_dir), model_path)
    return replay(
        ReportScores(spark, new_scratch_path(spark, "scores"), model_path),
        read_changes(spark, data_dir),
    )


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly monitoring metrics for each deployed model from the streamed prediction log."""
    return replay(
        ModelMonitor(spark, new_scratch_path(spark, "monitor")),
        read_predictions(spark, data_dir),
    )


STREAM_MODEL_MONITOR_SQL = f"""
    SELECT model_name, date_trunc('week', scored_at)::DATE AS week_start, count(*) AS total,
           total - count(*) FILTER (WHERE prediction IN (0, 1)) AS failed, {CONFUSION_COUNTS},
           (tn + tp) / nullif(tn + fp + fn + tp, 0) AS accuracy
    FROM (SELECT DISTINCT * FROM prediction_log) GROUP BY 1, 2"""
