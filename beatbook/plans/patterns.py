"""Queries for trends over time and comparisons of observed and expected rates."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.analytics import comparisons, information, revisions, trends
from beatbook.plans.sql_parts import (
    ARREST_RATE,
    ARRESTS,
    DISTINCT_INCIDENTS,
    LATEST_CHANGES,
    NEW_REPORTS,
    TIMED_INCIDENTS,
)
from beatbook.sources.tables import (
    read_changes,
    read_incidents,
    read_practice_incidents,
)


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each crime type's incident distribution and arrest rate by weekday and hour."""
    return trends.compute_weekly_profile(read_incidents(spark, data_dir))


WEEKDAY_HOUR_PROFILE_SQL = f"""
    SELECT primary_type, isodow(occurred_at)::INT AS weekday_no, hour(occurred_at)::INT AS hour_of_day,
           count(*) AS total, count(*) / sum(count(*)) OVER (PARTITION BY primary_type) AS type_share,
           {ARREST_RATE} AS arrest_rate
    FROM {TIMED_INCIDENTS} WHERE occurred_at IS NOT NULL GROUP BY 1, 2, 3"""


def yearly_change_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, share of the annual total and year-over-year growth for each crime type and year."""
    return trends.compute_year_over_year(read_incidents(spark, data_dir))


YEARLY_CHANGE_BY_TYPE_SQL = """
    WITH counts AS (SELECT primary_type, incident_year, count(*) AS total FROM incidents
                    WHERE primary_type IS NOT NULL AND incident_year IS NOT NULL GROUP BY ALL),
         grid AS (SELECT primary_type, unnest((SELECT list(DISTINCT incident_year) FROM counts)) AS incident_year
                  FROM (SELECT DISTINCT primary_type FROM counts)),
         series AS (SELECT primary_type, incident_year, coalesce(total, 0) AS total
                    FROM grid LEFT JOIN counts USING (primary_type, incident_year))
    SELECT this.*, this.total / sum(this.total) OVER (PARTITION BY this.incident_year) AS year_share,
           earlier.total AS previous_total, (this.total - earlier.total) / nullif(earlier.total, 0) AS growth
    FROM series this LEFT JOIN series earlier
      ON earlier.primary_type = this.primary_type AND earlier.incident_year = this.incident_year::BIGINT - 1"""


def arrest_rate_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the year-over-year arrest rate change into a crime type mix effect and a rate effect."""
    return trends.decompose_rate_change(read_incidents(spark, data_dir))


ARREST_RATE_CHANGE_CAUSES_SQL = """
    WITH types AS (SELECT primary_type, incident_year::BIGINT AS y, avg(arrest::INT) AS rate,
                          count(*) / sum(count(*)) OVER (PARTITION BY incident_year) AS share
                   FROM incidents WHERE primary_type IS NOT NULL AND incident_year IS NOT NULL AND arrest IS NOT NULL
                   GROUP BY primary_type, incident_year),
         years AS (SELECT y, sum(share * rate) AS rate FROM types GROUP BY y),
         own AS (SELECT a.y, sum((a.rate - b.rate) * (a.share + b.share) / 2) AS effect
                 FROM types a JOIN types b ON a.primary_type = b.primary_type AND a.y = b.y + 1 GROUP BY a.y)
    SELECT a.y::INT AS incident_year, a.rate AS arrest_rate, b.rate AS previous_rate,
           a.rate - b.rate - coalesce(effect, 0) AS mix_effect, coalesce(effect, 0) AS rate_effect
    FROM years a JOIN years b ON a.y = b.y + 1 LEFT JOIN own ON own.y = a.y"""


def monthly_district_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly time series per district, with rolling 12-month totals and arrest rates."""
    return trends.district_months(read_incidents(spark, data_dir))


MONTHLY_DISTRICT_TREND_SQL = f"""
    WITH counts AS (SELECT district, date_trunc('month', occurred_at)::DATE AS month_start,
                           count(*) AS n, {ARRESTS} AS arrested, count(arrest) AS known
                    FROM {TIMED_INCIDENTS} WHERE occurred_at IS NOT NULL AND district IS NOT NULL GROUP BY ALL),
         grid AS (SELECT district,
                         unnest((SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)
                                 FROM counts))::DATE AS month_start
                  FROM (SELECT DISTINCT district FROM counts))
    SELECT district, month_start, coalesce(n, 0) AS total, coalesce(arrested, 0) AS arrests,
           coalesce(sum(n) OVER twelve, 0)::BIGINT AS trailing_total,
           sum(arrested) OVER twelve / nullif(sum(known) OVER twelve, 0) AS trailing_arrest_rate
    FROM grid LEFT JOIN counts USING (district, month_start)
    WINDOW twelve AS (PARTITION BY district ORDER BY month_start ROWS 11 PRECEDING)"""


def type_location_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift (observed count / count expected under independence) for each crime type and location pair."""
    return comparisons.compute_pair_lift(
        read_incidents(spark, data_dir), "primary_type", "location_description"
    )


TYPE_LOCATION_LIFT_SQL = f"""
    SELECT *, sum(total) OVER (PARTITION BY primary_type) * sum(total) OVER (PARTITION BY location_description)
              / sum(total) OVER () AS expected_total,
           total / expected_total AS lift
    FROM (SELECT primary_type, location_description, count(*) AS total, {ARREST_RATE} AS arrest_rate
          FROM incidents WHERE primary_type IS NOT NULL AND location_description IS NOT NULL GROUP BY 1, 2)"""


def domestic_arrest_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare domestic and non-domestic arrest rates by crime type using a two-proportion z-test."""
    return comparisons.compare_domestic_arrest_rates(read_incidents(spark, data_dir))


DOMESTIC_ARREST_GAP_SQL = """
    SELECT * EXCLUDE (p),
           CASE WHEN domestic_total > 0 AND other_total > 0 AND p > 0 AND p < 1
                THEN (domestic_rate - other_rate) / sqrt(p * (1 - p) * (1 / domestic_total + 1 / other_total))
           END AS z_score
    FROM (SELECT primary_type,
                 count(*) FILTER (WHERE domestic) AS domestic_total,
                 count(*) FILTER (WHERE NOT domestic) AS other_total,
                 avg(arrest::INT) FILTER (WHERE domestic) AS domestic_rate,
                 avg(arrest::INT) FILTER (WHERE NOT domestic) AS other_rate,
                 avg(arrest::INT) AS p
          FROM incidents WHERE primary_type IS NOT NULL AND domestic IS NOT NULL AND arrest IS NOT NULL
          GROUP BY primary_type HAVING count(*) >= 100)"""


def arrest_rate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster crime types by arrest rate into high (likely detected through an arrest) and low (reported later)."""
    return comparisons.cluster_types_by_arrest_rate(read_incidents(spark, data_dir))


ARREST_RATE_GROUPS_SQL = """
    WITH types AS (SELECT primary_type, count(*) AS total, avg(arrest::INT) AS arrest_rate FROM incidents
                   WHERE primary_type IS NOT NULL AND arrest IS NOT NULL GROUP BY 1),
         common AS (FROM types WHERE total >= 100),
         sides AS (SELECT cut, sum(total) AS n, sum(total * arrest_rate) / n AS rate
                   FROM (SELECT *, unnest((SELECT list(DISTINCT arrest_rate) FROM common)) AS cut FROM common)
                   GROUP BY cut, arrest_rate > cut),
         purest AS (SELECT cut FROM sides GROUP BY cut ORDER BY sum(n * rate * (1 - rate)), cut DESC LIMIT 1),
         midway AS (SELECT ((FROM purest) + min(arrest_rate)) / 2 FROM common WHERE arrest_rate > (FROM purest))
    SELECT *, if(arrest_rate > coalesce((FROM midway), 0.5), 'high', 'low') AS rate_group FROM types"""


def district_adjusted_arrest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's observed arrests with those expected from its mix of crime types and years."""
    incidents = read_incidents(spark, data_dir)
    return comparisons.compute_mix_adjusted_arrests(
        incidents, "district", "primary_type", "incident_year"
    )


DISTRICT_ADJUSTED_ARREST_RATE_SQL = f"""
    SELECT district, count(*) AS total, {ARRESTS} AS arrests, sum(expected) AS expected_arrests,
           arrests / nullif(expected_arrests, 0) AS arrest_ratio
    FROM (SELECT district, arrest, avg(arrest::INT) OVER (PARTITION BY primary_type, incident_year) AS expected
          FROM incidents
          WHERE district IS NOT NULL AND primary_type IS NOT NULL
            AND incident_year IS NOT NULL AND arrest IS NOT NULL)
    GROUP BY district"""


def practice_vs_full_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare counts, shares and arrest rates by crime type between the synthetic and full datasets."""
    return comparisons.compare_synthetic_to_full(
        read_incidents(spark, data_dir), read_practice_incidents(spark, data_dir)
    )


_TYPE_STATS = f"primary_type, count(*) AS total, count(*) / sum(count(*)) OVER () AS share, {ARREST_RATE} AS rate"

PRACTICE_VS_FULL_RATES_SQL = f"""
    SELECT coalesce(f.primary_type, p.primary_type) AS primary_type,
           CASE WHEN p.total IS NULL THEN 'full' WHEN f.total IS NULL THEN 'practice' ELSE 'both' END AS found_in,
           coalesce(f.total, 0) AS full_total, coalesce(p.total, 0) AS practice_total,
           coalesce(f.share, 0) AS full_share, coalesce(p.share, 0) AS practice_share,
           f.rate AS full_rate, p.rate AS practice_rate
    FROM (SELECT {_TYPE_STATS} FROM incidents GROUP BY 1) f
    FULL JOIN (SELECT {_TYPE_STATS} FROM practice_incidents GROUP BY 1) p
      ON f.primary_type IS NOT DISTINCT FROM p.primary_type"""


def feature_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mutual information, in bits, between the arrest outcome and each current or candidate feature."""
    return information.compute_arrest_mutual_information(
        read_incidents(spark, data_dir)
    )


FEATURE_INFORMATION_SQL = f"""
    WITH pairs AS (SELECT arrest,
                          unnest(['primary_type', 'district', 'domestic', 'hour', 'location_description',
                                  'offense_code', 'beat', 'block_address', 'incident_year']) AS feature,
                          unnest([primary_type, district::TEXT, domestic::TEXT, hour(occurred_at)::TEXT,
                                  location_description, offense_code, beat::TEXT, block_address,
                                  incident_year::TEXT]) AS value
                   FROM {TIMED_INCIDENTS} WHERE arrest IS NOT NULL),
         joint AS (SELECT feature, value, arrest, count(*) AS n,
                          sum(count(*)) OVER (PARTITION BY feature) AS n_all,
                          sum(count(*)) OVER (PARTITION BY feature, value) AS n_value,
                          sum(count(*)) OVER (PARTITION BY feature, arrest) AS n_outcome
                   FROM pairs GROUP BY 1, 2, 3)
    SELECT feature, count(DISTINCT [value]) AS n_values,
           sum(n / n_all * log2(n * n_all / (n_value * n_outcome))) AS information_bits,
           information_bits / nullif(-sum(n / n_all * log2(n_outcome / n_all)), 0) AS explained_share
    FROM joint GROUP BY feature"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index (new reports vs. the incident table) as a retraining signal."""
    return information.compute_feature_drift(
        read_incidents(spark, data_dir), read_changes(spark, data_dir)
    )


FEATURE_DRIFT_SQL = f"""
    WITH sides AS (SELECT DISTINCT *, false AS is_new FROM {TIMED_INCIDENTS}
                   UNION ALL BY NAME SELECT *, true AS is_new FROM {NEW_REPORTS}),
         pairs AS (SELECT is_new, unnest(['district', 'primary_type', 'hour', 'domestic']) AS feature,
                          unnest([district::TEXT, primary_type, hour(occurred_at)::TEXT, domestic::TEXT]) AS value
                   FROM sides),
         counts AS (SELECT feature, value, count(*) FILTER (WHERE NOT is_new) AS old_rows,
                           count(*) FILTER (WHERE is_new) AS new_rows
                    FROM pairs GROUP BY 1, 2),
         shares AS (SELECT *, (old_rows + 1) / sum(old_rows + 1) OVER (PARTITION BY feature) AS p,
                           (new_rows + 1) / sum(new_rows + 1) OVER (PARTITION BY feature) AS q
                    FROM counts)
    SELECT feature, count(*) AS n_values, sum((q - p) * ln(q / p)) AS stability_index,
           sum(if(old_rows = 0, new_rows, 0))::BIGINT AS unseen_rows
    FROM shares GROUP BY feature"""


def type_reclassifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents reclassified by the change feed, grouped by old and new crime type."""
    return revisions.count_reclassifications(
        read_incidents(spark, data_dir), read_changes(spark, data_dir)
    )


TYPE_RECLASSIFICATIONS_SQL = f"""
    SELECT i.primary_type AS old_type, c.primary_type AS new_type, count(*) AS total,
           count(*) FILTER (WHERE c.arrest) AS arrests,
           count(*) / sum(count(*)) OVER (PARTITION BY i.primary_type) AS revised_share
    FROM {DISTINCT_INCIDENTS} i JOIN {LATEST_CHANGES} c USING (incident_id)
    WHERE change_kind <> 'delete' GROUP BY 1, 2 QUALIFY old_type IS DISTINCT FROM new_type"""
