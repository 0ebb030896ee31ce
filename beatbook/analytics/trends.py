"""Weekly, monthly and yearly incident trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatbook.functions import clock
from beatbook.functions.outcomes import arrest_rate, arrests, known_outcomes, total
from beatbook.storage.scratch import materialize

TRAILING_MONTHS = 12


def compute_weekly_profile(incidents: DataFrame) -> DataFrame:
    """Compute the count, share of the type's total and arrest rate per type, weekday (Monday is 1) and hour."""
    hourly_stats = (
        incidents.filter(clock.is_valid_time())
        .groupBy(
            "primary_type",
            (F.weekday(clock.date_of()) + 1).alias("weekday_no"),
            clock.hour_of().alias("hour_of_day"),
        )
        .agg(total(), arrest_rate())
    )
    type_share = F.col("total") / F.sum("total").over(
        Window.partitionBy("primary_type")
    )
    return hourly_stats.select(
        "primary_type",
        "weekday_no",
        "hour_of_day",
        "total",
        type_share.alias("type_share"),
        "arrest_rate",
    )


def compute_year_over_year(incidents: DataFrame) -> DataFrame:
    """Compute each type's count, share of the year and year-over-year growth for every year with incidents.

    ``previous_total`` is 0 if the previous year has no incidents of this type, and null if it has none at all.
    """
    valid_incidents = incidents.dropna(subset=["primary_type", "incident_year"])
    counts = materialize(
        valid_incidents.groupBy("primary_type", "incident_year").agg(total()),
        "type-years",
    )
    year_totals = counts.groupBy("incident_year").agg(
        F.sum("total").alias("year_total")
    )
    calendar = year_totals.agg(
        F.collect_list(F.struct("incident_year", "year_total"))
    ).scalar()
    series = (
        counts.select("primary_type")
        .distinct()
        .withColumn("calendar", calendar)
        .select("primary_type", F.inline("calendar"))
        .join(counts, ["primary_type", "incident_year"], "left")
        .fillna(0, ["total"])
    )
    previous_year_window = (
        Window.partitionBy("primary_type")
        .orderBy(F.col("incident_year").cast("bigint"))
        .rangeBetween(-1, -1)
    )
    return series.select(
        "primary_type",
        "incident_year",
        "total",
        (F.col("total") / F.col("year_total")).alias("year_share"),
        F.sum("total").over(previous_year_window).alias("previous_total"),
    ).withColumn(
        "growth",
        F.try_divide(F.col("total") - F.col("previous_total"), "previous_total"),
    )


def decompose_rate_change(incidents: DataFrame) -> DataFrame:
    """Decompose each year's arrest rate change into a ``mix_effect`` and a ``rate_effect`` (Kitagawa's method).

    The mix effect comes from changes in type shares, and the rate effect from changes in per-type rates.
    A type present in only one of the two years is attributed entirely to the mix effect.
    """
    valid_incidents = incidents.dropna(
        subset=["primary_type", "incident_year", "arrest"]
    )
    share = F.col("total") / F.sum("total").over(Window.partitionBy("incident_year"))
    type_stats = (
        valid_incidents.groupBy("primary_type", "incident_year")
        .agg(total(), arrest_rate())
        .withColumn("share", share)
    )
    year_pairs = (
        type_stats.withColumn("years_ago", F.explode(F.lit([0, 1])))
        .groupBy(
            "primary_type",
            (F.col("incident_year").cast("bigint") + F.col("years_ago")).alias("year"),
        )
        .agg(
            *(
                F.max(F.when(F.col("years_ago") == years_ago, F.col(measure))).alias(
                    f"{measure}_{suffix}"
                )
                for years_ago, suffix in enumerate(("now", "before"))
                for measure in ("share", "arrest_rate")
            )
        )
    )
    current_share = F.zeroifnull("share_now")
    previous_share = F.zeroifnull("share_before")
    current_rate = F.coalesce("arrest_rate_now", "arrest_rate_before")
    previous_rate = F.coalesce("arrest_rate_before", "arrest_rate_now")
    yearly_effects = year_pairs.groupBy(
        F.col("year").try_cast("int").alias("incident_year")
    ).agg(
        F.sum(F.col("share_now") * current_rate).alias("arrest_rate"),
        F.sum(F.col("share_before") * previous_rate).alias("previous_rate"),
        F.sum(
            (current_share - previous_share) * (current_rate + previous_rate) / 2
        ).alias("mix_effect"),
        F.sum(
            (current_rate - previous_rate) * (current_share + previous_share) / 2
        ).alias("rate_effect"),
    )
    return yearly_effects.dropna(subset=["arrest_rate", "previous_rate"])


def district_months(
    incidents: DataFrame, trailing_months: int = TRAILING_MONTHS
) -> DataFrame:
    """Build a gap-filled monthly series per district over the full date range, with trailing totals and arrest rates."""
    counts = materialize(
        incidents.filter(F.col("district").isNotNull() & clock.is_valid_time())
        .groupBy("district", F.trunc(clock.date_of(), "month").alias("month_start"))
        .agg(total(), arrests(), known_outcomes()),
        "district-months",
    )
    series = (
        counts.select("district")
        .distinct()
        .withColumn(
            "calendar", counts.agg(clock.month_range_agg("month_start")).scalar()
        )
        .select("district", F.explode("calendar").alias("month_start"))
        .join(counts, ["district", "month_start"], "left")
        .fillna(0, ["total", "arrests", "known_outcomes"])
    )
    trailing_window = (
        Window.partitionBy("district")
        .orderBy("month_start")
        .rowsBetween(1 - trailing_months, 0)
    )
    trailing_rate = F.try_divide(
        F.sum("arrests").over(trailing_window),
        F.sum("known_outcomes").over(trailing_window),
    )
    return series.select(
        "district",
        "month_start",
        "total",
        "arrests",
        F.sum("total").over(trailing_window).alias("trailing_total"),
        trailing_rate.alias("trailing_arrest_rate"),
    )
