"""Column expressions for wall-clock timestamps in the export format: ``MM/dd/yyyy hh:mm:ss AM``.

The timestamps have no time zone, so these functions use ``timestamp_ntz`` and return the same result in every
session time zone, even for hours skipped by daylight saving time.

Validation uses a single calendar-aware regex. A job that only needs the hour can filter on it
and parse two digits, which is several times cheaper than building timestamps.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECONDS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

_UP_TO_28TH = r"(?:0[1-9]|1[0-2])/(?:0[1-9]|1[0-9]|2[0-8])"
_29TH_OR_30TH = r"(?:0[13-9]|1[0-2])/(?:29|30)"
_31ST = r"(?:0[13578]|1[02])/31"
_MULTIPLE_OF_FOUR = r"(?:0[48]|[2468][048]|[13579][26])"
_NON_LEAP_DAY = rf"(?:{_UP_TO_28TH}|{_29TH_OR_30TH}|{_31ST})/(?!0000)[0-9]{{4}}"
_LEAP_DAY = rf"02/29/(?:[0-9][0-9]{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)"
_TIME_OF_DAY = r"(?:0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AP]M"
_VALID_TIME = rf"\A(?:{_NON_LEAP_DAY}|{_LEAP_DAY}) {_TIME_OF_DAY}\z"


def is_valid_time(col_name: str = "occurred_text") -> Column:
    """Check whether the column holds a valid timestamp in the exact export format. Null input returns null."""
    return F.col(col_name).rlike(_VALID_TIME)


def hour_of(col_name: str = "occurred_text") -> Column:
    """Extract the hour (0-23) from a string already validated by `is_valid_time`."""
    return _parse_int_at(col_name, 12) % 12 + F.when(
        F.col(col_name).endswith("PM"), 12
    ).otherwise(0)


def year_of(col_name: str = "occurred_text") -> Column:
    """Extract the year from a string already validated by `is_valid_time`."""
    return _parse_int_at(col_name, 7, width=4)


def time_of(col_name: str = "occurred_text") -> Column:
    """Build a ``timestamp_ntz`` from a string already validated by `is_valid_time`."""
    month, day, minute, second = (
        _parse_int_at(col_name, position) for position in (1, 4, 15, 18)
    )
    return F.try_make_timestamp_ntz(
        year_of(col_name), month, day, hour_of(col_name), minute, second
    )


def date_of(col_name: str = "occurred_text") -> Column:
    """Extract the date from a string already validated by `is_valid_time`."""
    return time_of(col_name).cast("date")


def parse_time(col_name: str = "occurred_text") -> Column:
    """Parse a string column as ``timestamp_ntz``, returning null for invalid values."""
    return F.when(is_valid_time(col_name), time_of(col_name))


def parse_hour(col_name: str = "occurred_text") -> Column:
    """Parse the hour from a string column, returning null for invalid values."""
    return F.when(is_valid_time(col_name), hour_of(col_name))


def month_range_agg(month_start_col: str) -> Column:
    """Aggregate the column into an array of every month start from its minimum to its maximum."""
    return F.sequence(
        F.min(month_start_col), F.max(month_start_col), F.expr("INTERVAL 1 MONTH")
    )


def hours_interval(hours: int) -> Column:
    """Return an interval of the given number of hours, for comparison with a timestamp difference."""
    return F.make_dt_interval(hours=F.lit(hours))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds between two ``timestamp_ntz`` values, rounded toward negative infinity."""
    return F.floor(_interval_to_seconds(end - start)).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole wall-clock seconds since 1970-01-01."""
    return seconds_between(F.expr(_EPOCH), timestamp)


def epoch_microseconds(timestamp: Column) -> Column:
    """Return wall-clock microseconds since 1970-01-01, preserving full ``timestamp_ntz`` precision."""
    return (
        _interval_to_seconds(timestamp - F.expr(_EPOCH)) * MICROSECONDS_PER_SECOND
    ).cast("bigint")


def _interval_to_seconds(interval: Column) -> Column:
    return interval.cast("decimal(18, 6)")


def _parse_int_at(col_name: str, position: int, width: int = 2) -> Column:
    return F.substring(col_name, position, width).try_cast("int")
