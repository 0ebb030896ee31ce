"""Approximate queries that trade a small, known error for speed."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.analytics import estimates
from beatbook.evaluation.breakdowns import compute_monthly_auc
from beatbook.sources.tables import read_changes, read_incidents, read_predictions


def approx_distinct_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct case and block counts by district and year, with subtotals."""
    return estimates.estimate_distinct_cases_and_blocks(read_incidents(spark, data_dir))


def approx_heavy_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: (block, crime type) pairs that each account for at least 0.1% of incidents."""
    return estimates.find_block_type_heavy_hitters(read_incidents(spark, data_dir))


def approx_report_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reporting delay percentiles by crime type, to show when recent counts become reliable."""
    return estimates.estimate_report_delay_percentiles(read_changes(spark, data_dir))


def approx_monthly_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each logged model's monthly and overall ROC AUC to within 0.005."""
    return compute_monthly_auc(read_predictions(spark, data_dir))


def sampled_arrest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts and arrest rates by crime type from a 10% random sample, with margins of error."""
    return estimates.estimate_rates_from_sample(read_incidents(spark, data_dir))
