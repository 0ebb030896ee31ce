"""Tests for wall-clock timestamp parsing and arithmetic."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from beatbook.functions import clock
from tests.support import plain
from tests.support.city import INVALID_TIMESTAMPS
from tests.support.compare import create_dataframe, collect_rows


def parsed(spark, texts):
    df = create_dataframe(
        spark, [{"occurred_text": text} for text in texts], "occurred_text string"
    )
    return collect_rows(
        df.select(clock.parse_time().alias("time"), clock.parse_hour().alias("hour"))
    )


def test_date_parsing_matches_python(spark):
    years = (1, 4, 100, 400, 1582, 1900, 2000, 2023, 2024, 2100, 9999)
    texts = [
        f"{month:02}/{day:02}/{year:04} 11:59:59 PM"
        for year in years
        for month in range(14)
        for day in range(33)
    ]
    assert [row["time"] for row in parsed(spark, texts)] == [
        plain.parse_time(text) for text in texts
    ]


def test_parse_hour_converts_12_hour_to_24_hour(spark):
    texts = [
        f"03/07/2024 {hour:02}:00:00 {am_pm}"
        for am_pm in ("AM", "PM")
        for hour in (12, *range(1, 12))
    ]
    assert [row["hour"] for row in parsed(spark, texts)] == list(range(24))


def test_invalid_timestamps_parse_to_null(spark):
    texts = [*INVALID_TIMESTAMPS, None, "03/07/2024 12:05:00 AM\n"]
    assert parsed(spark, texts) == [{"time": None, "hour": None}] * len(texts)


def test_timestamp_in_dst_gap_is_preserved(spark):
    assert parsed(spark, ["03/10/2024 02:30:00 AM"]) == [
        {"time": datetime(2024, 3, 10, 2, 30), "hour": 2}
    ]


@pytest.mark.parametrize(
    ("seconds", "expected"), [(1.9, 1), (-0.1, -1), (0, 0), (86_400, 86_400)]
)
def test_seconds_between_floors_wall_clock_difference(spark, seconds, expected):
    start = datetime(2024, 3, 9, 12)
    df = create_dataframe(
        spark,
        [{"a": start, "b": start + timedelta(seconds=seconds)}],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert (
        df.select(clock.seconds_between(F.col("a"), F.col("b"))).first()[0] == expected
    )


def test_epoch_microseconds_is_exact_across_datetime_range(spark):
    timestamps = [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime.max,
    ]
    df = create_dataframe(
        spark, [{"at": timestamp} for timestamp in timestamps], "at timestamp_ntz"
    )
    expected = [
        (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        for timestamp in timestamps
    ]
    assert [
        value for (value,) in df.select(clock.epoch_microseconds(F.col("at"))).collect()
    ] == expected
