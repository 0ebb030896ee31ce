"""Status history (SCD Type 2) for incidents that appear in the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.operators.keys import deduplicate_by_key
from beatbook.operators.running import RunningAggregate, with_running_aggregates
from beatbook.operators.skew import transform_by_group_size
from beatbook.sources.changes import is_delete

TRACKED_COLUMNS = ("primary_type", "arrest")


def build_status_history(incidents: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per run of consecutive incident versions with the same deletion flag, type and outcome.

    An incident's versions are its row in ``incidents``, if any, followed by its changes in ``change_id`` order.
    ``valid_from`` is null for a period that starts with that initial row; ``valid_to`` is null for the latest period.
    """
    return transform_by_group_size(
        changes,
        ["incident_id"],
        ordinary=lambda df: _build_periods(_get_versions(incidents, df), large=False),
        large=lambda df: _build_periods(_get_versions(incidents, df), large=True),
    )


def _build_periods(versions: DataFrame, large: bool) -> DataFrame:
    window_keys = (["incident_id"], ["change_id"])
    previous_version_agg = {
        "previous": RunningAggregate("max", F.struct("change_id", "state"), "before")
    }
    period_starts = (
        with_running_aggregates(
            versions, *window_keys, previous_version_agg, large_groups=large
        )
        .filter(~F.col("previous.state").eqNullSafe(F.col("state")))
        .drop("previous")
    )
    period_aggs = {
        "earlier_periods": RunningAggregate("sum", F.lit(1), "before"),
        "next": RunningAggregate("min", F.struct("change_id", "changed_at"), "after"),
    }
    return with_running_aggregates(
        period_starts, *window_keys, period_aggs, large_groups=large
    ).select(
        "incident_id",
        (F.col("earlier_periods") + 1).cast("int").alias("period_no"),
        "state.*",
        F.col("changed_at").alias("valid_from"),
        F.col("next.changed_at").alias("valid_to"),
    )


def _get_versions(incidents: DataFrame, changes: DataFrame) -> DataFrame:
    """Return all versions of each changed incident. The initial version has a null ``change_id``, so it sorts first."""
    initial_versions = (
        deduplicate_by_key(incidents, "incident_id", *TRACKED_COLUMNS)
        .join(changes.select("incident_id").distinct(), "incident_id", "left_semi")
        .withColumn("is_deleted", F.lit(False))
    )
    tracked_cols = (
        F.when(~is_delete(), F.col(name)).alias(name) for name in TRACKED_COLUMNS
    )
    change_versions = deduplicate_by_key(
        changes,
        "change_id",
        "incident_id",
        "changed_at",
        is_delete().alias("is_deleted"),
        *tracked_cols
    )
    state = F.struct("is_deleted", *TRACKED_COLUMNS).alias("state")
    versions = change_versions.unionByName(initial_versions, allowMissingColumns=True)
    return versions.select("incident_id", "change_id", "changed_at", state)
