"""Profiling and data quality queries for the incident table."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.plans.sql_parts import (
    ARRESTS,
    DISTINCT_INCIDENTS,
    IS_USABLE,
    TIMED_INCIDENTS,
)
from beatbook.quality import plausibility, table_checks
from beatbook.schema import INCIDENT_FIELDS, Field
from beatbook.sources.tables import read_incidents


def profile_incident_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each incident column: data type, row count, null count, distinct count and value range."""
    return table_checks.profile_columns(read_incidents(spark, data_dir))


def _column_profile_sql(field: Field) -> str:
    is_numeric = field.sql_type not in ("string", "boolean")
    numeric_expr = (
        f"if(isnan({field.name}), NULL, {field.name}::DOUBLE)"
        if is_numeric
        else "NULL::DOUBLE"
    )
    length_expr = f"length({field.name})" if field.sql_type == "string" else "NULL"
    return f"""
    SELECT '{field.name}' AS column_name, '{field.sql_type}' AS column_type, count(*) AS n_rows,
           count(*) - count({field.name}) AS n_null, count(DISTINCT {field.name}) AS n_distinct,
           min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value, max({length_expr})::INT AS max_length
    FROM incidents"""


PROFILE_INCIDENT_COLUMNS_SQL = " UNION ALL ".join(
    map(_column_profile_sql, INCIDENT_FIELDS)
)


def dropped_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows included in analytics but dropped from model input, by year and reason."""
    return table_checks.audit_dropped_rows(read_incidents(spark, data_dir))


DROPPED_ROW_AUDIT_SQL = f"""
    SELECT incident_year, count(*) AS total, total - count(occurred_at) AS bad_time,
           total - count(district) AS no_district, total - count(primary_type) AS no_type,
           total - count(domestic) AS no_domestic, total - count(arrest) AS no_arrest,
           count(*) FILTER (WHERE NOT ({IS_USABLE})) AS dropped, total - dropped AS kept,
           count(*) FILTER (WHERE year(occurred_at) <> incident_year) AS year_mismatch,
           total - count(DISTINCT incident_id) AS extra_copies
    FROM {TIMED_INCIDENTS} GROUP BY incident_year"""


def location_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each location spelling to its most frequent variant, with the combined count of all its variants."""
    return table_checks.find_spelling_variants(
        read_incidents(spark, data_dir), "location_description"
    )


LOCATION_SPELLING_VARIANTS_SQL = r"""
    SELECT *, first_value(location_description)
                  OVER (PARTITION BY match_key ORDER BY total DESC, location_description) AS usual_spelling,
           sum(total) OVER (PARTITION BY match_key)::BIGINT AS merged_total
    FROM (SELECT location_description, count(*) AS total,
                 trim(regexp_replace(upper(nfc_normalize(location_description)), '[^\p{L}\p{Nd}]+', ' ', 'g'))
                     AS match_key
          FROM incidents WHERE location_description IS NOT NULL GROUP BY location_description)"""


def multi_record_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases with multiple incident records and report whether those records are consistent."""
    return table_checks.find_multi_record_cases(read_incidents(spark, data_dir))


MULTI_RECORD_CASES_SQL = f"""
    SELECT case_number, count(*) AS n_records, min(incident_id) AS first_incident_id,
           count(DISTINCT primary_type) AS n_types, {ARRESTS} AS arrests,
           count(DISTINCT arrest) = 2 AS mixed_outcome
    FROM {DISTINCT_INCIDENTS} WHERE case_number IS NOT NULL GROUP BY case_number HAVING count(*) > 1"""


def monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months whose data appears missing, incomplete or duplicated and could distort trends."""
    return plausibility.check_monthly_coverage(read_incidents(spark, data_dir))


MONTHLY_COVERAGE_SQL = f"""
    WITH counts AS (SELECT date_trunc('month', occurred_at)::DATE AS month_start, count(*) AS n,
                           n / day(last_day(month_start)) AS per_day
                    FROM {TIMED_INCIDENTS} WHERE occurred_at IS NOT NULL GROUP BY 1)
    SELECT month_start, coalesce(n, 0) AS total, coalesce(per_day, 0) / median(per_day) OVER () AS relative_volume,
           CASE WHEN total = 0 THEN 'missing' WHEN relative_volume < 0.5 THEN 'thin'
                WHEN relative_volume > 2 THEN 'swollen' ELSE 'normal' END AS verdict
    FROM (SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
          FROM counts)
    LEFT JOIN counts USING (month_start)"""


def placeholder_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of likely placeholder timestamps, such as exactly midnight, per incident type."""
    return plausibility.audit_placeholder_times(read_incidents(spark, data_dir))


PLACEHOLDER_TIME_AUDIT_SQL = f"""
    SELECT primary_type, count(*) AS total,
           avg((occurred_text LIKE '%:00:00 _M')::INT) AS full_hour_share,
           avg((occurred_text LIKE '% 12:00:00 PM')::INT) AS noon_share,
           avg((occurred_text LIKE '% 12:00:00 AM')::INT) AS midnight_share,
           avg((occurred_text LIKE '__/01/____ 12:00:00 AM')::INT) AS month_start_share
    FROM {TIMED_INCIDENTS} WHERE occurred_at IS NOT NULL GROUP BY primary_type"""


def district_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents with a missing or conflicting district, along with the district inferred from their beat."""
    return plausibility.infer_districts_from_beats(read_incidents(spark, data_dir))


DISTRICT_CORRECTIONS_SQL = f"""
    SELECT incident_id, beat, district, usual_district, agreement,
           if(district IS NULL, 'missing', 'conflicting') AS finding
    FROM {DISTINCT_INCIDENTS}
    JOIN (SELECT beat, district AS usual_district, count(*) / sum(count(*)) OVER (PARTITION BY beat) AS agreement
          FROM {DISTINCT_INCIDENTS} WHERE district IS NOT NULL GROUP BY 1, 2
          QUALIFY row_number() OVER (PARTITION BY beat ORDER BY count(*) DESC, district) = 1) USING (beat)
    WHERE district IS DISTINCT FROM usual_district"""
