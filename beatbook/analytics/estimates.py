"""Approximate aggregations using sketches and samples, with known error bounds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.functions import clock
from beatbook.functions.draws import DEFAULT_SEED, uniform
from beatbook.functions.outcomes import total
from beatbook.functions.sums import sum_columns
from beatbook.sources.changes import get_new_reports

Z_95 = 1.96

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# A frequent-items sketch that tracks k items overcounts by less than 3 * rows / k.
_COUNTERS_PER_HEAVY_HITTER = 10
# Per-task sketches are merged into this many intermediate groups before the final merge.
_MERGE_GROUPS = 1_000


def estimate_distinct_cases_and_blocks(incidents: DataFrame) -> DataFrame:
    """Estimate distinct cases and blocks per district and year. A null district or year marks a subtotal.

    Subtotals merge the district-year sketches instead of rescanning the incidents.
    """
    source_cols = {"approx_cases": "case_number", "approx_blocks": "block_address"}
    sketches = [
        F.hll_sketch_agg(column, _HLL_BITS).alias(name)
        for name, column in source_cols.items()
    ]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in source_cols
    ]
    group_cols = ["district", "incident_year"]
    base_sketches = (
        incidents.dropna(subset=group_cols).groupBy(*group_cols).agg(total(), *sketches)
    )
    return base_sketches.cube(*group_cols).agg(*sum_columns("total"), *estimates)


def find_block_type_heavy_hitters(
    incidents: DataFrame, support_denominator: int = 1_000
) -> DataFrame:
    """Find (block, type) pairs with at least ``1 / support_denominator`` of the incidents, in a single pass.

    There are no false negatives. ``approx_total`` never undercounts, and overcounts by less than a third of
    the threshold, so pairs slightly below the threshold may also be returned.
    """
    # The sketch takes a single string, so length-prefix the block to encode the pair unambiguously.
    pair_key = F.concat(
        F.length("block_address"), F.lit(":"), "block_address", "primary_type"
    )
    max_items_tracked = F.lit(_COUNTERS_PER_HEAVY_HITTER * support_denominator)
    sketches = (
        incidents.dropna(subset=["block_address", "primary_type"])
        .select(
            pair_key.alias("pair"),
            (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            total(),
            F.call_function(
                "approx_top_k_accumulate", F.col("pair"), max_items_tracked
            ).alias("sketch"),
        )
    )
    merged = sketches.groupBy(F.lit(True)).agg(
        *sum_columns("total"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
    )
    candidates = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * support_denominator)
    )
    heavy_hitters = merged.select("total", F.inline(candidates)).filter(
        F.col("count") * support_denominator >= F.col("total")
    )
    block_length, block_and_type = (F.split("item", ":", 2)[i] for i in (0, 1))
    return heavy_hitters.select(
        F.left(block_and_type, block_length.cast("int")).alias("block_address"),
        F.substr(block_and_type, block_length.cast("int") + 1).alias("primary_type"),
        F.col("count").alias("approx_total"),
    )


def estimate_report_delay_percentiles(
    changes: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate per-type percentiles of the delay between an incident and its report, in seconds."""
    delay = clock.seconds_between(clock.time_of(), F.col("changed_at")).alias("delay")
    reports = get_new_reports(
        changes.filter(clock.is_valid_time()), "primary_type", delay
    )
    quantiles = F.percentile_approx(
        "delay", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return reports.groupBy("primary_type").agg(
        total(),
        *(
            quantiles[i].alias(f"p{percentile}_seconds")
            for i, percentile in enumerate(percentiles)
        ),
    )


def estimate_rates_from_sample(
    incidents: DataFrame,
    downsample_factor: int = 10,
    seed: int = DEFAULT_SEED,
    row_key: Column | None = None,
) -> DataFrame:
    """Estimate counts and arrest rates per type from a random sample, with the rate's 95% ``margin`` of error.

    Sampling is keyed on the incident ID and Parquet row position, so it treats duplicates independently, needs no
    shuffle, and does not depend on partitioning. Other sources need a ``row_key`` that uniquely identifies each row.
    """
    if row_key is None:
        row_key = F.struct("incident_id", "_metadata.file_name", "_metadata.row_index")
    sample_counts = (
        incidents.filter(uniform(row_key, "sample", seed) < 1 / downsample_factor)
        .dropna(subset=["primary_type", "arrest"])
        .groupBy("primary_type")
        .agg(
            F.count("*").alias("sample_rows"),
            F.count_if("arrest").alias("sample_arrests"),
        )
    )
    rate = F.col("sample_arrests") / F.col("sample_rows")
    return sample_counts.withColumns(
        {
            "approx_total": F.col("sample_rows") * downsample_factor,
            "approx_rate": rate,
            "margin": Z_95 * F.sqrt(rate * (1 - rate) / F.col("sample_rows")),
        }
    )
