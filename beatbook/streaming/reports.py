"""Streaming counts of new reports. Each insert is counted once, even if it arrives late or is redelivered."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatbook.analytics.counts import TOP_N
from beatbook.functions import clock
from beatbook.functions.outcomes import arrests, total
from beatbook.functions.sums import sum_columns
from beatbook.operators.ranking import descending_order, top_n_per_group
from beatbook.sources.changes import get_new_reports
from beatbook.streaming.job import StatefulAggregationJob

LATE_AFTER_HOURS = 72
WINDOW_DAYS = 7
BURST_GAP_HOURS = 48
MIN_BURST_REPORTS = 3

_CHANGE_COLUMNS = ("change_id", "changed_at", "change_kind")


class DailyDistrictCounts(StatefulAggregationJob):
    """Counts reports, arrests and late reports per occurrence date and district. Late reports update past dates."""

    columns = (*_CHANGE_COLUMNS, "occurred_text", "district", "arrest")
    key = ("occurred_on", "district")

    def _period(self) -> Column:
        return F.unix_date("occurred_on")

    def _tally(self, feed_df: DataFrame) -> DataFrame:
        is_late = F.col("changed_at") - clock.time_of() > clock.hours_interval(
            LATE_AFTER_HOURS
        )
        reports = get_new_reports(
            feed_df.filter(clock.is_valid_time()),
            clock.date_of().alias("occurred_on"),
            "district",
            "arrest",
            is_late.alias("is_late"),
        )
        return reports.groupBy(*self.key).agg(
            total(), arrests(), F.count_if("is_late").alias("late_reports")
        )


class WeeklyLocationHotspots(StatefulAggregationJob):
    """Ranks the most frequent location types over seven-day sliding windows, one starting each midnight.

    The stream aggregates by day and windows are rolled up from the daily counts, so each report is
    aggregated once rather than once per overlapping window.
    """

    columns = (*_CHANGE_COLUMNS, "location_description")
    key = ("day", "location_description")

    def _period(self) -> Column:
        return F.unix_date("day")

    def _tally(self, feed_df: DataFrame) -> DataFrame:
        reports = get_new_reports(
            feed_df,
            F.col("changed_at").cast("date").alias("day"),
            "location_description",
        )
        return reports.groupBy(*self.key).agg(total())

    def result(self) -> DataFrame:
        window_counts = (
            super()
            .result()
            .withColumn(
                "window_start",
                F.explode(F.sequence(F.date_sub("day", WINDOW_DAYS - 1), "day")),
            )
            .groupBy("window_start", "location_description")
            .agg(*sum_columns("total"))
        )
        ranked = top_n_per_group(
            window_counts,
            ["window_start"],
            descending_order("total", "location_description"),
            TOP_N,
        )
        return ranked.select("window_start", "rank_no", "location_description", "total")


class BlockBursts(StatefulAggregationJob):
    """Sessionizes each block's reports into bursts by inactivity gap, including bursts that are still open.

    The stream aggregates reports into time buckets as wide as the maximum gap, so no bucket spans two bursts.
    Buckets are then merged into bursts, so even the busiest block has only one row per two days, and
    a late report merges two bursts simply by filling a bucket between them.
    """

    columns = (*_CHANGE_COLUMNS, "block_address", "arrest")
    key = ("block_address", "slot")

    def _period(self) -> Column:
        return F.col("slot")

    def _tally(self, feed_df: DataFrame) -> DataFrame:
        reports = get_new_reports(
            feed_df.dropna(subset=["block_address"]),
            "block_address",
            "changed_at",
            "arrest",
        )
        time_bucket = F.floor(
            clock.epoch_seconds(F.col("changed_at"))
            / (BURST_GAP_HOURS * clock.SECONDS_PER_HOUR)
        )
        return reports.groupBy("block_address", time_bucket.alias("slot")).agg(
            F.min("changed_at").alias("first_at"),
            F.max("changed_at").alias("last_at"),
            total(),
            arrests(),
        )

    def result(self) -> DataFrame:
        block_window = Window.partitionBy("block_address").orderBy("slot")
        gap = F.col("first_at") - F.lag("last_at").over(block_window)
        return (
            super()
            .result()
            .withColumn("after_pause", gap > clock.hours_interval(BURST_GAP_HOURS))
            .withColumn("burst_no", F.count_if("after_pause").over(block_window))
            .groupBy("block_address", "burst_no")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                *sum_columns("total", "arrests")
            )
            .filter(F.col("total") >= MIN_BURST_REPORTS)
            .drop("burst_no")
        )
