"""Comparisons of arrest rates and counts across groups and against expected values."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from beatbook.analytics.counts import MIN_CASES
from beatbook.functions.outcomes import arrest_rate, arrests, total
from beatbook.functions.sums import sum_columns
from beatbook.storage.scratch import materialize


def compute_pair_lift(
    incidents: DataFrame, first_col: str, second_col: str
) -> DataFrame:
    """Compute the lift of each observed value pair: its count divided by the count expected under independence."""
    pair_counts = materialize(
        incidents.dropna(subset=[first_col, second_col])
        .groupBy(first_col, second_col)
        .agg(total(), arrest_rate()),
        "pairs",
    )
    first_totals = pair_counts.groupBy(first_col).agg(
        F.sum("total").cast("double").alias("first_total")
    )
    second_totals = pair_counts.groupBy(second_col).agg(
        F.sum("total").alias("second_total")
    )
    expected = (
        F.col("first_total")
        * F.col("second_total")
        / pair_counts.agg(F.sum("total")).scalar()
    )
    return (
        pair_counts.join(first_totals, first_col)
        .join(second_totals, second_col)
        .select(
            first_col,
            second_col,
            "total",
            "arrest_rate",
            expected.alias("expected_total"),
        )
        .withColumn("lift", F.col("total") / F.col("expected_total"))
    )


def compare_domestic_arrest_rates(
    incidents: DataFrame, min_cases: int = MIN_CASES
) -> DataFrame:
    """Compare domestic and non-domestic arrest rates per type using a pooled two-proportion z-score."""
    domestic = F.col("domestic")
    arrest = F.col("arrest")
    type_rates = (
        incidents.dropna(subset=["primary_type", "domestic", "arrest"])
        .groupBy("primary_type")
        .agg(
            F.count_if(domestic).alias("domestic_total"),
            F.count_if(~domestic).alias("other_total"),
            F.try_divide(F.count_if(domestic & arrest), F.count_if(domestic)).alias(
                "domestic_rate"
            ),
            F.try_divide(F.count_if(~domestic & arrest), F.count_if(~domestic)).alias(
                "other_rate"
            ),
            arrest_rate(),
        )
        .filter(F.col("domestic_total") + F.col("other_total") >= min_cases)
    )
    pooled_variance = F.col("arrest_rate") * (1 - F.col("arrest_rate"))
    standard_error = F.sqrt(
        F.try_divide(pooled_variance, "domestic_total")
        + F.try_divide(pooled_variance, "other_total")
    )
    z_score = F.try_divide(F.col("domestic_rate") - F.col("other_rate"), standard_error)
    return type_rates.withColumn("z_score", z_score).drop("arrest_rate")


def cluster_types_by_arrest_rate(
    incidents: DataFrame, min_cases: int = MIN_CASES
) -> DataFrame:
    """Assign every type with a known outcome to a ``high`` or ``low`` ``rate_group``.

    Some offenses are recorded mostly because someone was arrested, and others mostly go unsolved. Types with at least
    ``min_cases`` known outcomes are split to maximize between-class variance (Otsu's method). The threshold is the
    midpoint of the two rates adjacent to the split and also applies to rarer types. It defaults to 0.5 if the
    common types do not differ in rate.
    """
    by_type = incidents.dropna(subset=["primary_type", "arrest"]).groupBy(
        "primary_type"
    )
    is_common = F.col("total") >= min_cases
    rate = F.col("arrest_rate")
    global_window = Window.partitionBy()
    cumulative_window = Window.orderBy(rate)

    def sum_common_types(column: str, window: WindowSpec) -> Column:
        return F.sum(F.when(is_common, F.col(column))).over(window)

    low_total = sum_common_types("total", cumulative_window)
    low_arrests = sum_common_types("arrests", cumulative_window)
    high_total = sum_common_types("total", global_window) - low_total
    high_arrests = sum_common_types("arrests", global_window) - low_arrests
    rate_diff = F.try_divide(high_arrests, high_total) - low_arrests / low_total
    best_split = F.max(F.when(is_common, F.struct("separation", "arrest_rate"))).over(
        global_window
    )
    min_high_rate = F.min(F.when(is_common & (rate > F.col("last_low")), rate)).over(
        global_window
    )
    threshold = F.coalesce((F.col("last_low") + min_high_rate) / 2, F.lit(0.5))
    return (
        by_type.agg(total(), arrests(), arrest_rate())
        .withColumn("separation", rate_diff * rate_diff * low_total * high_total)
        .withColumn("last_low", best_split["arrest_rate"])
        .select(
            "primary_type",
            "total",
            rate,
            F.when(rate > threshold, "high").otherwise("low").alias("rate_group"),
        )
    )


def compute_mix_adjusted_arrests(
    incidents: DataFrame, group_col: str, *strata: str
) -> DataFrame:
    """Compare each group's arrests with the number expected at the overall rate of each stratum."""
    counts = (
        incidents.dropna(subset=[group_col, *strata, "arrest"])
        .groupBy(group_col, *strata)
        .agg(total(), arrests())
    )
    stratum_window = Window.partitionBy(*strata)
    stratum_rate = F.sum("arrests").over(stratum_window) / F.sum("total").over(
        stratum_window
    )
    return (
        counts.withColumn("expected_arrests", F.col("total") * stratum_rate)
        .groupBy(group_col)
        .agg(*sum_columns("total", "arrests", "expected_arrests"))
        .withColumn("arrest_ratio", F.try_divide("arrests", "expected_arrests"))
    )


def compare_synthetic_to_full(incidents: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Compare each type's count, share and arrest rate between the full table and the synthetic data."""
    full_stats, synthetic_stats = (
        df.groupBy("primary_type")
        .agg(total(), arrest_rate())
        .toDF("primary_type", f"{prefix}_total", f"{prefix}_rate")
        for prefix, df in (("full", incidents), ("practice", synthetic))
    )
    type_stats = (
        full_stats.unionByName(synthetic_stats, allowMissingColumns=True)
        .groupBy("primary_type")
        .agg(
            *sum_columns("full_total", "practice_total"),
            F.max("full_rate").alias("full_rate"),
            F.max("practice_rate").alias("practice_rate"),
        )
    )
    found_in = (
        F.when(F.col("full_total") == 0, "practice")
        .when(F.col("practice_total") == 0, "full")
        .otherwise("both")
    )
    full_share, synthetic_share = (
        F.coalesce(
            F.try_divide(count_col, F.sum(count_col).over(Window.partitionBy())),
            F.lit(0.0),
        )
        for count_col in ("full_total", "practice_total")
    )
    return type_stats.select(
        "primary_type",
        found_in.alias("found_in"),
        "full_total",
        "practice_total",
        full_share.alias("full_share"),
        synthetic_share.alias("practice_share"),
        "full_rate",
        "practice_rate",
    )
