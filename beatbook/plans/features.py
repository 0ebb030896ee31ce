"""Feature engineering queries that turn incidents into model input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.functions.outcomes import total
from beatbook.models import features
from beatbook.models.split import assign_splits
from beatbook.plans.sql_parts import NEW_REPORTS, USABLE_INCIDENTS
from beatbook.sources.fallback import read_with_fallback
from beatbook.sources.model_rows import select_usable_rows, with_derived_columns
from beatbook.sources.tables import read_changes, read_incidents, table_path
from beatbook.storage.scratch import new_scratch_path


def prepare_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents usable for training, with the parsed timestamp, hour, label and domestic flag as a string."""
    usable_df = select_usable_rows(read_incidents(spark, data_dir), "occurred_at")
    return usable_df.select(
        "incident_id",
        "occurred_at",
        "hour_of_day",
        "district",
        "primary_type",
        "domestic_str",
        "label",
    )


PREPARE_MODEL_ROWS_SQL = f"""
    SELECT incident_id, occurred_at, hour(occurred_at)::INT AS hour_of_day, district, primary_type,
           domestic::TEXT AS domestic_str, arrest::INT AS label
    FROM {USABLE_INCIDENTS}"""


def load_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize training data by crime type when the incident table is ``present`` and when it is ``missing``."""

    def load_and_summarize(scenario: str, primary_path: str) -> DataFrame:
        source = read_with_fallback(
            spark, primary_path, "parquet", table_path(data_dir, "practice_incidents")
        )
        group_cols = (
            F.lit(scenario).alias("attempt"),
            "primary_type",
            F.lit(source.source_used).alias("source_used"),
        )
        return (
            select_usable_rows(source.records)
            .groupBy(*group_cols)
            .agg(
                total(),
                F.sum("label").alias("arrests"),
                F.count_if(F.col("domestic_str") == "true").alias("domestic_total"),
                F.avg("hour_of_day").alias("mean_hour"),
            )
        )

    primary_summary = load_and_summarize("present", table_path(data_dir, "incidents"))
    return primary_summary.union(
        load_and_summarize("missing", new_scratch_path(spark, "never-written"))
    )


LOAD_WITH_FALLBACK_SQL = f"""
    SELECT attempt, primary_type, source_used, count(*) AS total, sum(label)::BIGINT AS arrests,
           count(*) FILTER (WHERE domestic_str = 'true') AS domestic_total, avg(hour_of_day) AS mean_hour
    FROM (SELECT 'present' AS attempt, 'primary' AS source_used, * FROM ({PREPARE_MODEL_ROWS_SQL})
          UNION ALL BY NAME
          SELECT 'missing' AS attempt, 'fallback' AS source_used, * FROM practice_incidents)
    GROUP BY 1, 2, 3"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign incidents to a deterministic 80/20 train/test split based only on incident ID and the seed."""
    return assign_splits(read_incidents(spark, data_dir))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit frequency-ordered category indexes for crime type and domestic flag on all incidents."""
    return features.fit_category_index(
        with_derived_columns(read_incidents(spark, data_dir))
    )


def _category_index_sql(relation: str) -> str:
    return f"""
    SELECT feature, category, count(*) AS total,
           (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1)::INT AS index_no
    FROM (SELECT unnest(['primary_type', 'domestic_str']) AS feature,
                 unnest([primary_type, domestic::TEXT]) AS category
          FROM {relation})
    WHERE category IS NOT NULL GROUP BY 1, 2"""


CATEGORY_INDEX_SQL = _category_index_sql("incidents")


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usable incidents with split, category indexes and feature vector. Log row counts and five sample rows."""
    return features.prepare_feature_table(read_incidents(spark, data_dir))


def encode_new_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode new reports as feature vectors using category indexes fitted on the incident table."""
    return features.encode_reports(
        read_incidents(spark, data_dir), read_changes(spark, data_dir)
    )


ENCODE_NEW_REPORTS_SQL = f"""
    WITH numbers AS ({_category_index_sql(USABLE_INCIDENTS)})
    SELECT change_id, incident_id, t.index_no AS crime_index, d.index_no AS domestic_index,
           [district, t.index_no, hour(occurred_at), d.index_no]::DOUBLE[] AS features
    FROM {NEW_REPORTS}
    JOIN numbers t ON t.feature = 'primary_type' AND t.category = primary_type
    JOIN numbers d ON d.feature = 'domestic_str' AND d.category = domestic::TEXT
    WHERE district IS NOT NULL AND occurred_at IS NOT NULL"""
