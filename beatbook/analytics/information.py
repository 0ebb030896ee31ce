"""Model-free feature metrics: mutual information with the arrest outcome, and feature drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.functions import clock
from beatbook.functions.outcomes import arrests, total
from beatbook.functions.sums import sum_or_zero, sum_columns
from beatbook.operators.keys import deduplicate_by_key
from beatbook.sources.changes import get_new_reports

MODEL_FIELDS = ("district", "primary_type", "hour", "domestic")
UNUSED_FIELDS = (
    "location_description",
    "offense_code",
    "beat",
    "block_address",
    "incident_year",
)


def compute_arrest_mutual_information(
    incidents: DataFrame, fields: Sequence[str] = MODEL_FIELDS + UNUSED_FIELDS
) -> DataFrame:
    """Compute each field's mutual information with the outcome, in bits and as a share of the outcome's entropy.

    Null is treated as its own category. Scores are biased upward for high-cardinality fields, so
    ``n_values`` is also returned.
    """
    labeled = incidents.filter(F.col("arrest").isNotNull()).withColumn(
        "hour", clock.parse_hour()
    )
    value_counts = (
        _unpivot_fields(labeled, ["arrest"], fields)
        .groupBy("feature", "value")
        .agg(total(), arrests())
    )
    feature_stats = value_counts.groupBy("feature").agg(
        F.count("*").alias("n_values"),
        F.sum(F.col("total") * _outcome_entropy()).alias("unexplained"),
        *sum_columns("total", "arrests"),
    )
    mutual_information = F.greatest(
        _outcome_entropy() - F.col("unexplained") / F.col("total"), F.lit(0.0)
    )
    return feature_stats.select(
        "feature",
        "n_values",
        mutual_information.alias("information_bits"),
        F.try_divide(mutual_information, _outcome_entropy()).alias("explained_share"),
    )


def compute_feature_drift(incidents: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute each model field's population stability index (PSI) for new reports against the incident table.

    Add-one smoothing keeps the index finite when a value is missing from either dataset.
    ``unseen_rows`` counts the new reports whose value does not appear in the table.
    """
    baseline = deduplicate_by_key(
        incidents.withColumn("hour", clock.parse_hour()), "incident_id", *MODEL_FIELDS
    )
    new_reports = get_new_reports(
        changes.withColumn("hour", clock.parse_hour()), *MODEL_FIELDS
    )
    combined = baseline.select(*MODEL_FIELDS, F.lit(False).alias("is_new")).union(
        new_reports.select(*MODEL_FIELDS, F.lit(True))
    )
    combination_counts = combined.groupBy(*MODEL_FIELDS).agg(
        F.count_if(~F.col("is_new")).alias("old_rows"),
        F.count_if("is_new").alias("new_rows"),
    )
    count_cols = ["old_rows", "new_rows"]
    value_counts = (
        _unpivot_fields(combination_counts, count_cols, MODEL_FIELDS)
        .groupBy("feature", "value")
        .agg(*sum_columns(*count_cols))
    )
    # Both distributions sum to 1, so the dataset sizes in the log ratio cancel out and the PSI
    # reduces to the difference of two weighted means. This avoids a join with the totals.
    baseline_count = F.col("old_rows") + 1
    new_count = F.col("new_rows") + 1
    log_ratio = F.ln(new_count / baseline_count)
    psi = F.sum(new_count * log_ratio) / F.sum(new_count) - F.sum(
        baseline_count * log_ratio
    ) / F.sum(baseline_count)
    return value_counts.groupBy("feature").agg(
        F.count("*").alias("n_values"),
        F.greatest(psi, F.lit(0.0)).alias("stability_index"),
        sum_or_zero(F.when(F.col("old_rows") == 0, F.col("new_rows"))).alias(
            "unseen_rows"
        ),
    )


def _unpivot_fields(
    df: DataFrame, id_cols: list[str], fields: Sequence[str]
) -> DataFrame:
    stringified = df.select(*id_cols, *(F.col(name).cast("string") for name in fields))
    return stringified.unpivot(id_cols, list(fields), "feature", "value")


def _outcome_entropy() -> Column:
    """Return the binary entropy of ``arrests / total``, in bits."""
    probabilities = (
        count / F.col("total")
        for count in (F.col("arrests"), F.col("total") - F.col("arrests"))
    )
    arrest_term, non_arrest_term = (
        F.when(p > 0, -p * F.log2(p)).otherwise(0.0) for p in probabilities
    )
    return arrest_term + non_arrest_term
