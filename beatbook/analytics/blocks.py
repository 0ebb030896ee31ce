"""Incident concentration by street block. Block addresses can be a heavily skewed key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatbook.analytics.counts import TOP_N
from beatbook.functions import clock
from beatbook.functions.outcomes import arrests, known_outcomes, total
from beatbook.functions.sums import sum_or_zero, sum_columns
from beatbook.operators.ranking import descending_order, top_n_per_group
from beatbook.operators.skew import transform_by_group_size
from beatbook.storage.scratch import materialize

REPEAT_WINDOW_DAYS = 30
WATCH_LIST_SIZE = 50

_HISTORY_COLUMNS = (
    "incident_id",
    "prior_incidents",
    "prior_arrests",
    "seconds_since_previous",
)


def get_top_blocks(incidents: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return each district's top blocks by incident count, with district share, arrest rate and most common type."""
    type_counts = (
        incidents.dropna(subset=["district", "block_address"])
        .groupBy("district", "block_address", "primary_type")
        .agg(total(), arrests(), known_outcomes())
    )
    type_sort_key = F.when(
        F.col("primary_type").isNotNull(), F.struct(-F.col("total"), "primary_type")
    )
    block_counts = materialize(
        type_counts.groupBy("district", "block_address").agg(
            *sum_columns("total", "arrests", "known_outcomes"),
            F.min(type_sort_key)["primary_type"].alias("top_type"),
        ),
        "blocks",
    )
    district_totals = block_counts.groupBy("district").agg(
        F.sum("total").alias("district_total")
    )
    top_blocks = top_n_per_group(
        block_counts, ["district"], descending_order("total", "block_address"), limit
    )
    return top_blocks.join(district_totals, "district").select(
        "district",
        "block_address",
        "rank_no",
        "total",
        F.try_divide("arrests", "known_outcomes").alias("arrest_rate"),
        (F.col("total") / F.col("district_total")).alias("district_share"),
        "top_type",
    )


def compute_watch_list_hit_rates(
    incidents: DataFrame, size: int = WATCH_LIST_SIZE
) -> DataFrame:
    """Measure how well the previous year's top blocks predict each year's incidents.

    ``hit_share`` is the share of the year's incidents on those blocks, ``best_share`` the share on the year's own
    top blocks, and ``blocks_kept`` the number of blocks on both lists. Years without prior-year data are omitted.
    """
    year = F.col("incident_year")
    keys = ["incident_year", "block_address"]
    block_counts = materialize(
        incidents.dropna(subset=keys).groupBy(keys).agg(total()), "block-years"
    )
    top_blocks = materialize(
        top_n_per_group(
            block_counts,
            ["incident_year"],
            descending_order("total", "block_address"),
            size,
        ),
        "lists",
    )
    watch_list = top_blocks.select(
        F.try_add(year, F.lit(1)), "block_address", F.lit(True)
    ).toDF(*keys, "is_watched")
    is_watched = F.col("is_watched")
    is_top_block = F.col("rank_no").isNotNull()
    return (
        block_counts.join(top_blocks.drop("total"), keys, "left")
        .join(watch_list, keys, "left")
        .groupBy("incident_year")
        .agg(
            *sum_columns("total"),
            (sum_or_zero(F.when(is_watched, F.col("total"))) / F.sum("total")).alias(
                "hit_share"
            ),
            (sum_or_zero(F.when(is_top_block, F.col("total"))) / F.sum("total")).alias(
                "best_share"
            ),
            F.count_if(is_watched & is_top_block).alias("blocks_kept"),
        )
        .join(
            watch_list.select("incident_year").distinct(), "incident_year", "left_semi"
        )
    )


def compute_repeat_history(
    incidents: DataFrame, days: int = REPEAT_WINDOW_DAYS
) -> DataFrame:
    """For each incident, compute its block's incidents and arrests in the prior ``days`` and the time since the last incident.

    Incidents in the same second are excluded from each other's history. Non-skewed blocks use a single shuffle
    for both deduplication and the lookback window. Blocks too large for one task are also partitioned by time.
    """
    lookback_seconds = days * clock.SECONDS_PER_DAY
    return transform_by_group_size(
        incidents.dropna(subset=["block_address"]),
        ["block_address"],
        ordinary=lambda df: _compute_history_by_block(
            _get_timestamped_events(df), lookback_seconds
        ),
        large=lambda df: _compute_history_by_period(
            _get_timestamped_events(df), lookback_seconds
        ),
    )


def _get_timestamped_events(incidents: DataFrame) -> DataFrame:
    epoch_second = clock.epoch_seconds(clock.time_of()).alias("second")
    return incidents.filter(clock.is_valid_time()).select(
        "incident_id", "block_address", epoch_second, "arrest"
    )


def _compute_history_by_block(events: DataFrame, lookback_seconds: int) -> DataFrame:
    deduplicated = events.repartition("block_address").distinct()
    event_counts = deduplicated.withColumns(
        {"total": F.lit(1), "arrests": F.col("arrest").cast("int")}
    )
    return _with_lookback_totals(
        event_counts, ["block_address"], lookback_seconds
    ).select(*_HISTORY_COLUMNS)


def _compute_history_by_period(events: DataFrame, lookback_seconds: int) -> DataFrame:
    """Compute history in lookback-length periods, replicating each into the block's next non-empty period.

    Incidents are pre-aggregated per second, which bounds each window partition at ``2 * lookback_seconds`` rows.
    """
    deduplicated = materialize(events.distinct(), "events").withColumn(
        "period", F.floor(F.col("second") / lookback_seconds)
    )
    next_period = F.lead("period").over(
        Window.partitionBy("block_address").orderBy("period")
    )
    periods = (
        deduplicated.select("block_address", "period")
        .distinct()
        .withColumn("next_period", next_period)
    )
    counts_per_second = (
        deduplicated.groupBy("block_address", "period", "second")
        .agg(total(), arrests())
        .join(periods, ["block_address", "period"])
        .withColumn("seen_from", F.explode(F.array("period", "next_period")))
    )
    history = _with_lookback_totals(
        counts_per_second, ["block_address", "seen_from"], lookback_seconds
    ).filter(F.col("seen_from") == F.col("period"))
    return deduplicated.join(history, ["block_address", "second"]).select(
        *_HISTORY_COLUMNS
    )


def _with_lookback_totals(
    counts: DataFrame, partition_cols: list[str], lookback_seconds: int
) -> DataFrame:
    """Add totals for the ``lookback_seconds`` before each row, and the time since the previous incident.

    Uses the difference of two running sums, because Spark would recompute a sliding frame for every row.
    """
    time_window = Window.partitionBy(partition_cols).orderBy("second")
    preceding_window = time_window.rangeBetween(Window.unboundedPreceding, -1)
    expired_window = time_window.rangeBetween(
        Window.unboundedPreceding, -1 - lookback_seconds
    )

    def sum_over_lookback(column: str) -> Column:
        return F.zeroifnull(F.sum(column).over(preceding_window)) - F.zeroifnull(
            F.sum(column).over(expired_window)
        )

    return counts.withColumns(
        {
            "prior_incidents": sum_over_lookback("total"),
            "prior_arrests": sum_over_lookback("arrests"),
            "seconds_since_previous": F.col("second")
            - F.max("second").over(preceding_window),
        }
    )
