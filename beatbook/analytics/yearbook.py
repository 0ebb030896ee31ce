"""Yearly district summaries, queried with Spark SQL from a view of incidents with their derived columns."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.analytics.counts import INCIDENT_VIEW

# Grouping sets count by type, location and hour in one scan. The hourly counts also provide the totals.
_DISTRICT_SUMMARY_SQL = """
    WITH tallies AS (
        SELECT district, incident_year, primary_type, location_description, hour_of_day,
               grouping(hour_of_day) = 0 AS by_hour, count(*) AS n, count(label) AS known, sum(label) AS arrests
        FROM IDENTIFIER(:view)
        GROUP BY district, incident_year, GROUPING SETS (primary_type, location_description, hour_of_day)
    ), sheets AS (
        SELECT district, incident_year,
               sum(n) FILTER (WHERE by_hour) AS total,
               try_divide(sum(arrests) FILTER (WHERE by_hour), sum(known) FILTER (WHERE by_hour)) AS arrest_rate,
               min_by(primary_type, (-n, primary_type)) FILTER (WHERE primary_type IS NOT NULL) AS top_type,
               min_by(location_description, (-n, location_description))
                   FILTER (WHERE location_description IS NOT NULL) AS top_location,
               min_by(hour_of_day, (-n, hour_of_day)) FILTER (WHERE hour_of_day IS NOT NULL) AS peak_hour
        FROM tallies
        GROUP BY district, incident_year
    )
    SELECT district, incident_year, total,
           total / sum(total) OVER (PARTITION BY incident_year) AS year_share,
           row_number() OVER (PARTITION BY incident_year ORDER BY total DESC, district NULLS LAST) AS rank_no,
           arrest_rate, top_type, top_location, peak_hour
    FROM sheets
"""


def build_district_summaries(
    spark: SparkSession, view: str = INCIDENT_VIEW
) -> DataFrame:
    """Summarize each district and year: count, share and rank in the year, arrest rate, and top type, location and hour."""
    return spark.sql(_DISTRICT_SUMMARY_SQL, args={"view": view})
