"""Time from a report filed without an arrest to the update that records one.

Reports are never joined to all updates of their incident, because the join output would grow
quadratically for a frequently updated incident.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.functions import clock
from beatbook.operators.keys import deduplicate_by_key
from beatbook.operators.running import RunningAggregate, with_running_aggregates
from beatbook.operators.skew import has_large_group
from beatbook.sources.changes import is_insert, is_update
from beatbook.storage.scratch import materialize

FOLLOW_UP_DAYS = 30

_REPORT_COLUMNS = ("change_id", "incident_id", "changed_at")


def get_outcome_events(changes: DataFrame) -> DataFrame:
    """Return deduplicated inserts without an arrest (``is_report``) and updates with an arrest."""
    outcome_changes = changes.filter(
        (is_insert() & ~F.col("arrest")) | (is_update() & F.col("arrest"))
    )
    return deduplicate_by_key(
        outcome_changes, *_REPORT_COLUMNS, is_insert().alias("is_report")
    )


def match_follow_ups(events: DataFrame, days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """For each report from `get_outcome_events`, find the first later arrest update within ``days`` and the wait time.

    Events are ordered by change ID. One ordered pass finds each report's next update and the min and max
    timestamps of all later updates. This resolves every report if timestamps increase with change IDs;
    only reports with out-of-order updates need the fallback search.
    """
    later_update_aggs = {
        "next": _next_update_agg(),
        "earliest": RunningAggregate("min", _when_update(F.col("changed_at")), "after"),
        "latest": RunningAggregate("max", _when_update(F.col("changed_at")), "after"),
    }
    is_skewed = has_large_group(events, ["incident_id"])
    reports = materialize(
        with_running_aggregates(
            events,
            ["incident_id"],
            ["change_id"],
            later_update_aggs,
            large_groups=is_skewed,
        )
        .filter("is_report")
        .withColumn("deadline", F.col("changed_at") + F.make_dt_interval(F.lit(days))),
        "reports",
    )
    is_next_in_window = F.col("next.changed_at").between(
        F.col("changed_at"), F.col("deadline")
    )
    updates_overlap_window = (F.col("earliest") <= F.col("deadline")) & (
        F.col("latest") >= F.col("changed_at")
    )
    is_unresolved = F.coalesce(
        ~is_next_in_window & updates_overlap_window, F.lit(False)
    )

    follow_up = F.when(is_next_in_window, F.col("next")).alias("follow_up")
    matches = reports.filter(~is_unresolved).select(*_REPORT_COLUMNS, follow_up)
    unresolved = reports.filter(is_unresolved)
    if not unresolved.isEmpty():
        matches = matches.union(
            _find_follow_ups(
                unresolved, events.filter(~F.col("is_report")), days, is_skewed
            )
        )
    return matches.select(
        *_REPORT_COLUMNS,
        F.col("follow_up.change_id").alias("arrest_change_id"),
        clock.seconds_between(F.col("changed_at"), F.col("follow_up.changed_at")).alias(
            "wait_seconds"
        ),
    )


def _when_update(value: Column) -> Column:
    return F.when(~F.col("is_report"), value)


def _next_update_agg() -> RunningAggregate:
    return RunningAggregate(
        "min", _when_update(F.struct("change_id", "changed_at")), "after"
    )


def _find_follow_ups(
    reports: DataFrame, updates: DataFrame, days: int, is_skewed: bool
) -> DataFrame:
    """Find each report's ``follow_up`` by dyadic interval decomposition, allowing out-of-order timestamps.

    At each ``level``, time is divided into buckets of 2**level microseconds. An update falls in one bucket per
    level, and a report's follow-up window is covered exactly by at most two buckets per level. Within a bucket
    no timestamp check is needed, so the candidate is the next update by change ID.
    """
    n_levels = (
        days * clock.SECONDS_PER_DAY * clock.MICROSECONDS_PER_SECOND + 1
    ).bit_length()
    level = F.explode(F.sequence(F.lit(0), F.lit(n_levels - 1)))

    def get_time_bucket(timestamp_col: str, offset_micros: int = 0) -> Column:
        return F.call_function(
            "shiftright",
            clock.epoch_microseconds(F.col(timestamp_col)) + offset_micros,
            F.col("level"),
        )

    # Of the buckets fully inside the window, only the first and last can lack a sibling to merge with at the next level.
    first_bucket = F.col("first")
    last_bucket = F.col("last")
    boundary_buckets = F.array(
        F.when(first_bucket.bitwiseAND(1) == 1, first_bucket),
        F.when(last_bucket.bitwiseAND(1) == 0, last_bucket),
    )
    bucketed_reports = (
        reports.withColumn("level", level)
        .withColumns(
            {
                "first": get_time_bucket("changed_at", -1) + 1,
                "last": get_time_bucket("deadline", 1) - 1,
            }
        )
        .select(
            *updates.columns,
            "level",
            F.explode(F.when(first_bucket <= last_bucket, boundary_buckets)).alias(
                "span"
            ),
        )
        .dropna(subset=["span"])
    )
    bucketed_updates = (
        updates.join(
            reports.select("incident_id").distinct(), "incident_id", "left_semi"
        )
        .withColumn("level", level)
        .withColumn("span", get_time_bucket("changed_at"))
    )
    candidates = with_running_aggregates(
        bucketed_reports.unionByName(bucketed_updates),
        ["incident_id", "level", "span"],
        ["change_id"],
        {"next": _next_update_agg()},
        large_groups=is_skewed,
    )
    return (
        candidates.filter("is_report")
        .groupBy(*_REPORT_COLUMNS)
        .agg(F.min("next").alias("follow_up"))
    )
