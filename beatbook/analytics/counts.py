"""The basic counts and arrest rates of an incident table.

Repeated rows count, text is compared as stored, and null is a group of its own. Every function makes
one pass with partial aggregation, so only one row per group and task is shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.functions.outcomes import arrest_rate, arrests, known_outcomes, total
from beatbook.functions.sums import sum_columns
from beatbook.operators.ranking import descending_order, with_row_number, top_n

INCIDENT_VIEW = "incident_reports"
TOP_N = 10
MIN_CASES = 100

_TOP_LOCATIONS_SQL = """
    SELECT location_description, total,
           row_number() OVER (ORDER BY total DESC, location_description NULLS LAST) AS rank_no
    FROM (SELECT location_description, count(*) AS total
          FROM IDENTIFIER(:view)
          GROUP BY location_description
          ORDER BY total DESC, location_description NULLS LAST
          LIMIT :size)
"""


def count_by(incidents: DataFrame, column: str, limit: int | None = None) -> DataFrame:
    """``total`` and ``rank_no`` per value of the column, commonest first."""
    return top_n(
        incidents.groupBy(column).agg(total()), descending_order("total", column), limit
    )


def top_locations(
    incidents: DataFrame, limit: int = TOP_N, view: str = INCIDENT_VIEW
) -> DataFrame:
    """The commonest kinds of place, asked in SQL. The incidents stay available under the view's name."""
    incidents.createOrReplaceTempView(view)
    return incidents.sparkSession.sql(
        _TOP_LOCATIONS_SQL, args={"view": view, "size": limit}
    )


def yearly_series(incidents: DataFrame) -> DataFrame:
    """``total`` per recorded year, with ``point_no`` giving the order for a chart (unknown year first)."""
    counts = incidents.groupBy("incident_year").agg(total())
    return with_row_number(counts, [F.asc_nulls_first("incident_year")], "point_no")


def outcome_summary(incidents: DataFrame) -> DataFrame:
    """One row of counts by outcome. Unlike the rates per group, this one counts unknown outcomes as cases."""
    return incidents.agg(
        total(),
        arrests(),
        F.count_if(~F.col("arrest")).alias("non_arrests"),
        F.count_if(F.col("arrest").isNull()).alias("unknown_outcomes"),
    ).withColumn("arrest_rate", F.try_divide("arrests", "total"))


def compute_top_value_arrest_rates(
    incidents: DataFrame, column: str, limit: int | None = TOP_N
) -> DataFrame:
    """``total``, ``arrest_rate`` and ``rank_no`` of the column's commonest values."""
    groups = incidents.groupBy(column).agg(total(), arrest_rate())
    return top_n(groups, descending_order("total", column), limit)


def rank_by_arrest_rate(
    incidents: DataFrame,
    column: str,
    min_cases: int = MIN_CASES,
    limit: int | None = None,
) -> DataFrame:
    """The column's values ranked by arrest rate, leaving out those too rare for the rate to mean much."""
    groups = (
        incidents.groupBy(column)
        .agg(total(), arrest_rate())
        .filter(F.col("total") >= min_cases)
    )
    return top_n(groups, descending_order("arrest_rate", column), limit)


def build_arrest_rate_cube(incidents: DataFrame, *columns: str) -> DataFrame:
    """Counts and arrest rates for every subset of the columns.

    ``rolled_up`` has one bit per column, the first being the highest, that is set where the column is
    summed over. Subtotals are formed from the finest groups, so the incidents are not multiplied.
    """
    finest = incidents.groupBy(*columns).agg(total(), arrests(), known_outcomes())
    cube = finest.cube(*columns).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *sum_columns("total", "arrests", "known_outcomes")
    )
    rate = F.try_divide("arrests", "known_outcomes").alias("arrest_rate")
    return cube.select("rolled_up", *columns, "total", "arrests", rate)
