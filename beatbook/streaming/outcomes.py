"""Streaming views of incident outcomes that apply updates and deletes from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from beatbook.analytics.followups import (
    FOLLOW_UP_DAYS,
    match_follow_ups,
    get_outcome_events,
)
from beatbook.functions import clock
from beatbook.maintenance.summary import ArrestSummary
from beatbook.storage.keyed_table import KeyedTable
from beatbook.storage.scratch import materialize
from beatbook.streaming.job import StreamJob

_EVENT_SCHEMA = "incident_id bigint, change_id bigint, changed_at timestamp_ntz"
_EVENT_COLUMNS = ["incident_id", "change_id", "changed_at"]
_FOLLOW_UP_MICROSECONDS = (
    FOLLOW_UP_DAYS * clock.SECONDS_PER_DAY * clock.MICROSECONDS_PER_SECOND
)


class TypeArrestRates(StreamJob):
    """Maintains counts and arrest rates per type over the latest state of every incident in the feed."""

    columns = ("change_id", "change_kind", "incident_id", "primary_type", "arrest")

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self._summary = ArrestSummary(spark, job_dir, ["primary_type"])

    def result(self) -> DataFrame:
        return self._summary.read()

    def _prepare(self, feed_df: DataFrame) -> DataFrame:
        self._summary.start_empty(like=feed_df)
        return feed_df.select(*self.columns)

    def _store(self, batch_df: DataFrame) -> None:
        self._summary.apply(batch_df)


class ArrestFollowUps(StreamJob):
    """Matches each report filed without an arrest to the first update that records one.

    Events can arrive out of order and a late update can supersede a match, so both reports and updates are stored,
    range-partitioned by time. Each batch fetches only the stored updates that could follow its reports, and the stored
    reports whose match its updates could improve. The rest of an incident's history, however long, is not reprocessed.
    """

    columns = ("change_id", "changed_at", "change_kind", "incident_id", "arrest")

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self._moment = clock.epoch_microseconds(F.col("changed_at"))
        self._updates = KeyedTable(
            spark, f"{job_dir}/updates", _EVENT_COLUMNS, self._moment
        )
        self.matches = KeyedTable(
            spark, f"{job_dir}/table", _EVENT_COLUMNS, self._moment
        )

    def result(self) -> DataFrame:
        return self.matches.read().select(
            "change_id", "incident_id", "arrest_change_id", "wait_seconds"
        )

    def _prepare(self, feed_df: DataFrame) -> DataFrame:
        self._updates.create(StructType.fromDDL(_EVENT_SCHEMA))
        self.matches.create(
            StructType.fromDDL(
                f"{_EVENT_SCHEMA}, arrest_change_id bigint, wait_seconds bigint"
            )
        )
        return feed_df.select(*self.columns)

    def _store(self, batch_df: DataFrame) -> None:
        events = materialize(get_outcome_events(batch_df), "events")
        min_ts, max_ts = events.agg(F.min(self._moment), F.max(self._moment)).first()
        if min_ts is None:
            return
        reports = self.matches.read_between(min_ts - _FOLLOW_UP_MICROSECONDS, max_ts)
        updates = self._updates.read_between(min_ts, max_ts + _FOLLOW_UP_MICROSECONDS)
        candidates = materialize(
            events.unionByName(self._partners(events, reports, updates)).distinct(),
            "involved",
        )

        existing = reports.select(
            F.col("change_id").alias("known_id"),
            F.col("arrest_change_id").alias("known_match"),
        )
        not_improved = F.least("known_match", "arrest_change_id").eqNullSafe(
            F.col("known_match")
        )
        is_up_to_date = (F.col("known_id") == F.col("change_id")) & not_improved
        self.matches.upsert(
            match_follow_ups(candidates).join(existing, is_up_to_date, "left_anti")
        )
        self._updates.upsert(events.filter(~F.col("is_report")).select(_EVENT_COLUMNS))

    def _partners(
        self, events: DataFrame, reports: DataFrame, updates: DataFrame
    ) -> DataFrame:
        """Return stored events that could match a new event of the other kind, by per-incident ID and time bounds."""
        change_id = F.col("change_id")
        event_ts = self._moment
        bounds = events.groupBy(
            "incident_id", (~F.col("is_report")).alias("is_report")
        ).agg(
            F.min(change_id).alias("lowest"),
            F.max(change_id).alias("highest"),
            F.min(event_ts).alias("earliest"),
            F.max(event_ts).alias("latest"),
        )
        min_id, max_id, min_ts, max_ts = map(
            F.col, ("lowest", "highest", "earliest", "latest")
        )
        can_rematch = F.col("arrest_change_id").isNull() | (
            F.col("arrest_change_id") > min_id
        )
        may_improve = (
            can_rematch
            & (change_id < max_id)
            & event_ts.between(min_ts - _FOLLOW_UP_MICROSECONDS, max_ts)
        )
        may_follow = (change_id > min_id) & event_ts.between(
            min_ts, max_ts + _FOLLOW_UP_MICROSECONDS
        )
        stored = reports.withColumn("is_report", F.lit(True)).unionByName(
            updates.withColumn("is_report", F.lit(False)), allowMissingColumns=True
        )
        may_match = F.when(F.col("is_report"), may_improve).otherwise(may_follow)
        return (
            stored.join(bounds, ["incident_id", "is_report"])
            .filter(may_match)
            .select(*_EVENT_COLUMNS, "is_report")
        )
