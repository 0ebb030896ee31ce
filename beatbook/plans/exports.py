"""Queries that read the CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.analytics.yearbook import build_district_summaries
from beatbook.jobs.loading import load_and_register_view, load_export, validate_export
from beatbook.jobs.report import run_report
from beatbook.plans.sql_parts import (
    ARREST_RATE,
    ARRESTS,
    DISTINCT_INCIDENTS,
    EXPORT_RECORDS,
    RECORD_LINES,
    SPLIT_LINES,
    flag,
    whole,
)
from beatbook.quality import export_checks
from beatbook.sources.tables import read_export_lines, read_incidents, restore_exports
from beatbook.storage.scratch import new_scratch_path


def load_incident_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into a typed table and return its main columns as stored."""
    incidents = load_export(
        spark, restore_exports(spark, data_dir), new_scratch_path(spark, "incidents")
    )
    return incidents.select(
        "incident_id",
        "occurred_at",
        "hour_of_day",
        "primary_type",
        "offense_detail",
        "location_description",
        "district",
        "incident_year",
        "domestic_str",
        "label",
    )


LOAD_INCIDENT_CSV_SQL = f"""
    SELECT incident_id, occurred_at, hour(occurred_at)::INT AS hour_of_day, primary_type, offense_detail,
           location_description, district, incident_year, domestic::TEXT AS domestic_str, arrest::INT AS label
    FROM {EXPORT_RECORDS}"""


def analytics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all sections of the analytics report directly from the CSV exports."""
    return run_report(spark, restore_exports(spark, data_dir))


ANALYTICS_REPORT_SQL = f"""
    WITH records AS MATERIALIZED {EXPORT_RECORDS},
         types AS (SELECT primary_type AS item, count(*) AS total, {ARREST_RATE} AS arrest_rate
                   FROM records GROUP BY 1)
    (SELECT 'type' AS report_section, * FROM types ORDER BY total DESC, item NULLS LAST LIMIT 10)
    UNION ALL (SELECT 'type_rate', * FROM types WHERE total >= 100
               ORDER BY arrest_rate DESC NULLS LAST, item NULLS LAST LIMIT 15)
    UNION ALL (SELECT 'location', location_description, count(*), NULL FROM records
               GROUP BY 2 ORDER BY 3 DESC, 2 NULLS LAST LIMIT 10)
    UNION ALL SELECT 'year', incident_year::TEXT, count(*), NULL FROM records GROUP BY 2
    UNION ALL SELECT 'outcome', arrest::TEXT, count(*), NULL FROM records GROUP BY 2
    UNION ALL SELECT 'overall', NULL, count(*), ({ARRESTS}) / nullif(count(*), 0) FROM records"""


def sql_district_yearbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports once, register them as a SQL view, and query it for yearly district summaries."""
    load_and_register_view(
        spark, restore_exports(spark, data_dir), new_scratch_path(spark, "incidents")
    )
    return build_district_summaries(spark)


def _commonest(column: str) -> str:
    return f"""(SELECT {column} FROM records
                WHERE district IS NOT DISTINCT FROM sheet.district AND {column} IS NOT NULL
                  AND incident_year IS NOT DISTINCT FROM sheet.incident_year
                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""


SQL_DISTRICT_YEARBOOK_SQL = f"""
    WITH records AS MATERIALIZED (SELECT *, hour(occurred_at)::INT AS hour_of_day FROM {EXPORT_RECORDS})
    SELECT district, incident_year, total, total / sum(total) OVER (PARTITION BY incident_year) AS year_share,
           row_number() OVER (PARTITION BY incident_year ORDER BY total DESC, district NULLS LAST)::INT AS rank_no,
           arrest_rate, {_commonest("primary_type")} AS top_type, {_commonest("location_description")} AS top_location,
           {_commonest("hour_of_day")} AS peak_hour
    FROM (SELECT district, incident_year, count(*) AS total, {ARREST_RATE} AS arrest_rate
          FROM records GROUP BY 1, 2) AS sheet"""


def validate_incident_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine each export line and return the per-line validation results."""
    return validate_export(
        read_export_lines(spark, data_dir), new_scratch_path(spark, "validation")
    ).verdicts


VALIDATE_INCIDENT_CSV_SQL = f"""
    SELECT line_id, lines.file_name, line_no,
           CASE WHEN line_text = '' THEN 'empty'
                WHEN starts_with(line_text, 'ID,') THEN 'header'
                WHEN len(regexp_extract_all(line_text, '"')) % 2 = 1 THEN 'open_quote'
                WHEN len(fields) <> 22 THEN 'field_count'
                WHEN incident_id IS NULL THEN 'bad_id'
                WHEN fields[3] <> '' AND occurred_at IS NULL THEN 'bad_date'
                WHEN fields[9] <> '' AND arrest IS NULL OR fields[10] <> '' AND domestic IS NULL THEN 'bad_flag'
                WHEN fields[12] <> '' AND district IS NULL OR fields[18] <> '' AND incident_year IS NULL
                    THEN 'bad_number'
                ELSE 'ok' END AS verdict
    FROM {SPLIT_LINES} lines LEFT JOIN {EXPORT_RECORDS} USING (line_id)"""


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the export's schema, with value counts by data type to show what prevents a narrower type."""
    return export_checks.infer_schema(read_export_lines(spark, data_dir))


INFER_CSV_SCHEMA_SQL = f"""
    WITH cells AS (SELECT unnest(fields) AS value, unnest(range(1, 23)) AS field_no FROM {RECORD_LINES}
                   WHERE len(fields) = 22 AND len(regexp_extract_all(line_text, '"')) % 2 = 0),
         counts AS (SELECT field_no, count(*) FILTER (WHERE value <> '') AS n_filled,
                           count(*) FILTER (WHERE value = '') AS n_empty,
                           count({flag("value")}) AS n_flag,
                           count({whole("value", "INT")}) AS n_int,
                           count({whole("value", "BIGINT")}) AS n_whole,
                           count(*) FILTER (WHERE regexp_full_match(value, '[+-]?[0-9]+[.][0-9]+')) AS n_decimal
                    FROM range(1, 23) numbers(field_no) LEFT JOIN cells USING (field_no) GROUP BY field_no)
    SELECT field_no::INT AS field_no,
           nullif((SELECT arg_min(fields, line_id) FROM {SPLIT_LINES}
                   WHERE starts_with(line_text, 'ID,'))[field_no], '') AS column_name,
           CASE n_filled WHEN 0 THEN 'string' WHEN n_flag THEN 'boolean' WHEN n_int THEN 'int'
                WHEN n_whole THEN 'bigint' WHEN n_whole + n_decimal THEN 'double' ELSE 'string'
           END AS inferred_type,
           n_empty, n_flag, n_whole, n_decimal, n_filled - n_flag - n_whole - n_decimal AS n_text
    FROM counts"""


def reconcile_legacy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare counts from the legacy job's naive comma split with counts from proper CSV parsing."""
    return export_checks.compare_with_comma_split(read_export_lines(spark, data_dir))


RECONCILE_LEGACY_COUNTS_SQL = f"""
    WITH asked AS (SELECT line_text, fields, unnest(['type', 'location', 'arrest', 'year']) AS dimension,
                          unnest([6, 8, 9, 18]) AS field_no
                   FROM {RECORD_LINES}),
         legacy AS (SELECT dimension, string_split(line_text, ',')[field_no] AS item, count(*) AS n
                    FROM asked WHERE item IS NOT NULL GROUP BY 1, 2),
         parsed AS (SELECT dimension, coalesce(fields[field_no], '') AS item, count(*) AS n
                    FROM asked GROUP BY 1, 2)
    SELECT dimension, item, coalesce(legacy.n, 0) AS legacy_count, coalesce(parsed.n, 0) AS parsed_count,
           parsed_count - legacy_count AS difference, difference = 0 AS is_match
    FROM legacy FULL JOIN parsed USING (dimension, item)"""


def reconcile_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the export with the incident table by incident ID and list the fields that differ."""
    return export_checks.compare_with_table(
        read_export_lines(spark, data_dir), read_incidents(spark, data_dir)
    )


RECONCILE_EXPORT_RECORDS_SQL = f"""
    SELECT incident_id, status, CASE status WHEN 'changed' THEN differing END AS changed_fields
    FROM (SELECT incident_id,
                 concat_ws(',',
                     if(e.arrest IS DISTINCT FROM t.arrest, 'arrest', NULL),
                     if(e.district IS DISTINCT FROM t.district, 'district', NULL),
                     if(e.domestic IS DISTINCT FROM t.domestic, 'domestic', NULL),
                     if(e.incident_year IS DISTINCT FROM t.incident_year, 'incident_year', NULL),
                     if(e.location_description IS DISTINCT FROM t.location_description,
                        'location_description', NULL),
                     if(e.occurred_text IS DISTINCT FROM t.occurred_text, 'occurred_text', NULL),
                     if(e.primary_type IS DISTINCT FROM t.primary_type, 'primary_type', NULL)) AS differing,
                 CASE WHEN t.incident_id IS NULL THEN 'export_only' WHEN e.incident_id IS NULL THEN 'table_only'
                      WHEN differing = '' THEN 'same' ELSE 'changed' END AS status
          FROM (SELECT * FROM {EXPORT_RECORDS} WHERE incident_id IS NOT NULL
                QUALIFY line_id = max(line_id) OVER (PARTITION BY incident_id)) e
          FULL JOIN {DISTINCT_INCIDENTS} t USING (incident_id))"""
