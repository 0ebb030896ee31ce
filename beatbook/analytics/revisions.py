"""Analysis of change feed revisions to the incident table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatbook.functions.outcomes import arrests, total
from beatbook.operators.keys import deduplicate_by_sort
from beatbook.sources.changes import get_latest_changes


def count_reclassifications(incidents: DataFrame, changes: DataFrame) -> DataFrame:
    """Count incidents whose latest type differs from the type in the table, by old and new type.

    ``revised_share`` is their share of all revised incidents of the old type, and ``arrests`` is based on
    the latest version. Deleted incidents are excluded.
    """
    original = deduplicate_by_sort(
        incidents, "incident_id", F.col("primary_type").alias("old_type")
    )
    latest = get_latest_changes(changes, ["primary_type", "arrest"]).filter(
        ~F.col("is_deleted")
    )
    return (
        original.join(
            latest.withColumnRenamed("primary_type", "new_type"), "incident_id"
        )
        .groupBy("old_type", "new_type")
        .agg(total(), arrests())
        .withColumn(
            "revised_share",
            F.col("total") / F.sum("total").over(Window.partitionBy("old_type")),
        )
        .filter(~F.col("old_type").eqNullSafe(F.col("new_type")))
    )
