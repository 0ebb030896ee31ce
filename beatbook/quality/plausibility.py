"""Plausibility checks for well-formed but suspicious values and for gaps in time coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.functions import clock
from beatbook.functions.outcomes import total
from beatbook.operators.keys import deduplicate_by_key
from beatbook.storage.scratch import materialize

# Flag a month if its daily incident rate differs from the median across months by more than this factor.
COVERAGE_FACTOR = 2


def check_monthly_coverage(
    incidents: DataFrame, factor: float = COVERAGE_FACTOR
) -> DataFrame:
    """Return a coverage ``verdict`` for every month from the first incident to the last.

    Missing or duplicated years in an export can be mistaken for a trend. ``relative_volume`` is the
    month's daily incident rate divided by the median rate of non-empty months.
    """
    month_start = F.trunc(clock.date_of(), "month").alias("month_start")
    counts = materialize(
        incidents.filter(clock.is_valid_time()).groupBy(month_start).agg(total()),
        "months",
    )
    daily_rate = F.col("total") / F.dayofmonth(F.last_day("month_start"))
    volume = F.col("relative_volume")
    verdict = (
        F.when(volume == 0, "missing")
        .when(volume < 1 / factor, "thin")
        .when(volume > factor, "swollen")
    )
    return (
        counts.select(
            F.explode(clock.month_range_agg("month_start")).alias("month_start")
        )
        .join(counts, "month_start", "left")
        .fillna(0, ["total"])
        .withColumn(
            "relative_volume", daily_rate / counts.agg(F.median(daily_rate)).scalar()
        )
        .withColumn("verdict", verdict.otherwise("normal"))
    )


def audit_placeholder_times(incidents: DataFrame) -> DataFrame:
    """Compute the share of valid timestamps that match common placeholders for unknown times, per incident type.

    High shares suggest that the hour reflects reporting practice rather than the actual time of occurrence.
    """
    occurred_at = F.col("occurred_at")
    is_on_the_hour = (F.minute(occurred_at) == 0) & (F.second(occurred_at) == 0)
    is_midnight = is_on_the_hour & (F.hour(occurred_at) == 0)
    patterns = {
        "full_hour_share": is_on_the_hour,
        "noon_share": is_on_the_hour & (F.hour(occurred_at) == 12),
        "midnight_share": is_midnight,
        "month_start_share": is_midnight & (F.dayofmonth(occurred_at) == 1),
    }
    return (
        incidents.filter(clock.is_valid_time())
        .withColumn("occurred_at", clock.time_of())
        .groupBy("primary_type")
        .agg(
            total(),
            *(
                F.avg(condition.cast("int")).alias(name)
                for name, condition in patterns.items()
            )
        )
    )


def infer_districts_from_beats(incidents: DataFrame) -> DataFrame:
    """Return incidents whose district is ``missing`` or ``conflicting`` with their beat's most frequent district.

    ``usual_district`` is that district (lowest on a tie), and ``agreement`` is its share of the beat's incidents
    with a non-null district. Imputing missing districts recovers rows that are otherwise dropped from model input.
    """
    with_beat = incidents.dropna(subset=["beat"])
    known_districts = deduplicate_by_key(
        with_beat.dropna(subset=["district"]), "incident_id", "beat", "district"
    )
    lookup = (
        known_districts.groupBy("beat", "district")
        .agg(total())
        .groupBy("beat")
        .agg(
            F.min(F.struct(-F.col("total"), "district"))["district"].alias(
                "usual_district"
            ),
            (F.max("total") / F.sum("total")).alias("agreement"),
        )
    )
    district = F.col("district")
    flagged = with_beat.join(materialize(lookup, "beats"), "beat").filter(
        ~district.eqNullSafe(F.col("usual_district"))
    )
    finding = (
        F.when(district.isNull(), "missing").otherwise("conflicting").alias("finding")
    )
    return deduplicate_by_key(
        flagged,
        "incident_id",
        "beat",
        "district",
        "usual_district",
        "agreement",
        finding,
    )
