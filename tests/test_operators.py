"""Tests for the generic operators against pure Python reference implementations."""

import random

import pytest
from pyspark.sql import functions as F

from beatbook.operators.bounded import collect_at_most
from beatbook.operators.keys import null_safe_join, get_latest_per_key
from beatbook.operators.reconcile import reconcile_counts
from beatbook.operators.regions import with_regions
from beatbook.operators.running import (
    SLICE,
    RunningAggregate,
    with_range_slices,
    with_running_aggregates,
)
from beatbook.operators.skew import large_keys
from tests.support.compare import create_dataframe, collect_rows


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("large_groups", [True, False])
@pytest.mark.parametrize("by", [["key"], []])
def test_running_aggregates(spark, by, large_groups):
    rng = random.Random(2)
    keys = rng.choices(["hot", None, *"abcxyz"], [10, 5, 1, 1, 1, 1, 1, 1], k=300)
    rows = [
        {"key": key, "at": i or None, "value": rng.choice([None, -4, 1, i])}
        for i, key in enumerate(keys)
    ]
    aggregates = {
        f"{agg_name}_{frame}": RunningAggregate(agg_name, F.col("value"), frame)
        for agg_name in ("sum", "min", "max")
        for frame in ("before", "after", "all")
    }
    df = create_dataframe(spark, rows, "key string, at int, value int")
    actual = collect_rows(
        with_running_aggregates(
            df, by, ["at"], aggregates, large_groups=large_groups
        ).orderBy("at")
    )

    for i, (row, result) in enumerate(zip(rows, actual, strict=True)):
        for frame, frame_rows in {
            "before": rows[:i],
            "after": rows[i + 1 :],
            "all": rows,
        }.items():
            values = [
                other["value"]
                for other in frame_rows
                if not by or other["key"] == row["key"]
            ]
            non_null_values = [value for value in values if value is not None]
            assert result[f"sum_{frame}"] == sum(non_null_values)
            assert result[f"min_{frame}"] == min(non_null_values, default=None)
            assert result[f"max_{frame}"] == max(non_null_values, default=None)


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_is_spread_evenly_across_range_slices(spark):
    slice_counts_df = (
        with_range_slices(
            spark.range(80_000).withColumn("key", F.lit("hot")), ["key", "id"]
        )
        .groupBy(SLICE)
        .count()
    )
    assert max(size for _, size in slice_counts_df.collect()) < 20_000


def test_large_keys_returns_only_skewed_keys(spark):
    df = spark.range(1_500_000).select(
        F.when(F.col("id") < 500_000, -1).otherwise(F.col("id") % 20).alias("key")
    )
    assert large_keys(df, ["key"]).collect() == [(-1,)]


def flood_fill(cells):
    regions = {}
    for start in sorted(cells):
        stack = [start]
        while stack:
            x, y = cell = stack.pop()
            if cell in cells and cell not in regions:
                regions[cell] = start
                stack += [(x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
    return regions


def test_regions_match_flood_fill(spark):
    rng = random.Random(3)
    noise = {
        (x, y)
        for x in range(950, 1_100)
        for y in range(950, 1_100)
        if rng.random() < 0.4
    }
    u_shape = {(x, y) for x in range(20_000) for y in (0, 2)} | {(20_000, 1)}
    diagonal = {(2**30 + step, 2**30 - step - 1) for step in range(-3, 3)}
    cells = noise | u_shape | diagonal | {(2**31 - 1, 2**31 - 1)}
    regions_df = with_regions(
        create_dataframe(spark, [{"x": x, "y": y} for x, y in cells], "x int, y int")
    )
    actual = [
        ((row["x"], row["y"]), (row["region_x"], row["region_y"]))
        for row in collect_rows(regions_df)
    ]
    assert sorted(actual) == sorted(flood_fill(cells).items())


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    rows = [
        {"key": None, "at": 1, "value": "old"},
        {"key": None, "at": 2, "value": None},
    ]
    assert (
        collect_rows(
            get_latest_per_key(
                create_dataframe(spark, rows, "key int, at int, value string"),
                ["key"],
                ["at"],
            )
        )
        == rows[1:]
    )


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_dataframe(spark, [{}, {"key": 1}], "key int")
    right_df = create_dataframe(spark, [{"value": 5}], "key int, value int")
    assert null_safe_join(left_df, right_df, ["key"], "inner").collect() == [(None, 5)]


def test_reconcile_counts_keeps_unmatched_keys(spark):
    old_df = create_dataframe(
        spark,
        [{"key": "a", "old": 2}, {"key": None, "old": 1}],
        "key string, old bigint",
    )
    new_df = create_dataframe(
        spark,
        [{"key": "b", "new": 3}, {"key": None, "new": 1}],
        "key string, new bigint",
    )
    actual = (
        reconcile_counts(old_df, new_df, ["key"], "old", "new").orderBy("key").collect()
    )
    assert actual == [
        (None, 1, 1, 0, True),
        ("a", 2, 0, -2, False),
        ("b", 0, 3, 3, False),
    ]


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_at_most(spark.range(4), 3, "things")
