"""The analytics report: most frequent types, location hotspots, yearly trend and arrest rates."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.analytics.counts import INCIDENT_VIEW, MIN_CASES, TOP_N
from beatbook.functions.outcomes import arrests, known_outcomes, total
from beatbook.functions.sums import sum_columns
from beatbook.jobs.loading import load_export
from beatbook.operators.ranking import descending_order
from beatbook.sources.formats import READERS
from beatbook.sources.model_rows import with_derived_columns
from beatbook.storage.scratch import materialize

TOP_RATES_LIMIT = 15

_REPORTED_COLUMNS = ("primary_type", "location_description", "incident_year", "arrest")


def build_report(records_df: DataFrame) -> DataFrame:
    """Return all sections as one DataFrame of ``report_section``, ``item``, ``total`` and ``arrest_rate``.

    The records are scanned once and pre-aggregated by all reported columns; each section is a rollup of
    those counts. The records are also registered as the temp view `INCIDENT_VIEW`.
    """
    with_derived_columns(records_df).createOrReplaceTempView(INCIDENT_VIEW)
    counts_df = materialize(
        records_df.groupBy(*_REPORTED_COLUMNS).agg(
            total(), arrests(), known_outcomes()
        ),
        "report",
    )
    sum_exprs = sum_columns("total", "arrests", "known_outcomes")
    types_df, locations_df, years_df, outcomes_df = (
        counts_df.groupBy(F.col(name).cast("string").alias("item")).agg(*sum_exprs)
        for name in _REPORTED_COLUMNS
    )
    type_rates_df = types_df.withColumn(
        "rate", F.try_divide("arrests", "known_outcomes")
    )
    frequency_order = descending_order("total", "item")
    ranked_rates_df = type_rates_df.filter(F.col("total") >= MIN_CASES).orderBy(
        descending_order("rate", "item")
    )
    sections = [
        _format_section(
            "type", type_rates_df.orderBy(frequency_order).limit(TOP_N), F.col("rate")
        ),
        _format_section("location", locations_df.orderBy(frequency_order).limit(TOP_N)),
        _format_section("year", years_df.orderBy("item")),
        _format_section("outcome", outcomes_df),
        _format_section(
            "type_rate", ranked_rates_df.limit(TOP_RATES_LIMIT), F.col("rate")
        ),
        _format_section(
            "overall",
            counts_df.agg(F.lit(None).alias("item"), *sum_exprs),
            F.try_divide("arrests", "total"),
        ),
    ]
    return reduce(DataFrame.union, sections)


def run_report(
    spark: SparkSession,
    source: str,
    file_format: str = "csv",
    table_path: str | None = None,
) -> DataFrame:
    """Build the report from the files at ``source``.

    If ``table_path`` is set, the records are written there first so queries on the view do not reparse the source.
    """
    if table_path is None:
        return build_report(READERS[file_format](spark, source))
    return build_report(load_export(spark, source, table_path, file_format))


def _format_section(
    name: str, section_df: DataFrame, rate: Column | None = None
) -> DataFrame:
    return section_df.select(
        F.lit(name).alias("report_section"),
        F.col("item").cast("string"),
        "total",
        F.lit(rate).cast("double").alias("arrest_rate"),
    )
