"""Queries for basic incident counts and arrest rates."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.analytics import counts
from beatbook.plans.sql_parts import ARREST_RATE, ARRESTS
from beatbook.sources.tables import read_incidents


def type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by crime type, ranked by frequency."""
    return counts.count_by(read_incidents(spark, data_dir), "primary_type")


TYPE_DISTRIBUTION_SQL = """
    SELECT primary_type, count(*) AS total,
           row_number() OVER (ORDER BY count(*) DESC, primary_type NULLS LAST)::INT AS rank_no
    FROM incidents GROUP BY primary_type"""


def location_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten location types by incident count, using SQL on a named view."""
    return counts.top_locations(read_incidents(spark, data_dir))


LOCATION_HOTSPOTS_SQL = """
    SELECT location_description, count(*) AS total,
           row_number() OVER (ORDER BY count(*) DESC, location_description NULLS LAST)::INT AS rank_no
    FROM incidents GROUP BY location_description QUALIFY rank_no <= 10"""


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident counts per recorded year as a time series for charting."""
    return counts.yearly_series(read_incidents(spark, data_dir))


YEARLY_TREND_SQL = """
    SELECT incident_year, count(*) AS total,
           row_number() OVER (ORDER BY incident_year NULLS FIRST)::INT AS point_no
    FROM incidents GROUP BY incident_year"""


def outcome_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by outcome (arrest, no arrest or unknown), ranked by frequency."""
    return counts.count_by(read_incidents(spark, data_dir), "arrest")


OUTCOME_DISTRIBUTION_SQL = """
    SELECT arrest, count(*) AS total, row_number() OVER (ORDER BY count(*) DESC, arrest NULLS LAST)::INT AS rank_no
    FROM incidents GROUP BY arrest"""


def overall_arrest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: how many incidents ended with an arrest, without one or unknown, and the share of arrests."""
    return counts.outcome_summary(read_incidents(spark, data_dir))


OVERALL_ARREST_RATE_SQL = f"""
    SELECT count(*) AS total, {ARRESTS} AS arrests, count(*) FILTER (WHERE NOT arrest) AS non_arrests,
           count(*) - count(arrest) AS unknown_outcomes, arrests / nullif(total, 0) AS arrest_rate
    FROM incidents"""


def arrest_rate_common_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrest rates of the ten most frequent crime types."""
    return counts.compute_top_value_arrest_rates(
        read_incidents(spark, data_dir), "primary_type"
    )


ARREST_RATE_COMMON_TYPES_SQL = f"""
    SELECT primary_type, count(*) AS total, {ARREST_RATE} AS arrest_rate,
           row_number() OVER (ORDER BY count(*) DESC, primary_type NULLS LAST)::INT AS rank_no
    FROM incidents GROUP BY primary_type QUALIFY rank_no <= 10"""


def arrest_rate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank crime types with at least 100 incidents by arrest rate."""
    return counts.rank_by_arrest_rate(read_incidents(spark, data_dir), "primary_type")


ARREST_RATE_RANKING_SQL = f"""
    SELECT *, row_number() OVER (ORDER BY arrest_rate DESC NULLS LAST, primary_type NULLS LAST)::INT AS rank_no
    FROM (SELECT primary_type, count(*) AS total, {ARREST_RATE} AS arrest_rate
          FROM incidents GROUP BY primary_type HAVING count(*) >= 100)"""


def arrest_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of counts and arrest rates by crime type, district and year, with all subtotals for drill-down."""
    return counts.build_arrest_rate_cube(
        read_incidents(spark, data_dir), "primary_type", "district", "incident_year"
    )


ARREST_RATE_CUBE_SQL = f"""
    SELECT grouping(primary_type, district, incident_year)::INT AS rolled_up,
           primary_type, district, incident_year,
           count(*) AS total, {ARRESTS} AS arrests, {ARREST_RATE} AS arrest_rate
    FROM incidents GROUP BY CUBE (primary_type, district, incident_year) HAVING count(*) > 0"""
