"""Aggregates over the ``arrest`` flag, which is null when the outcome is unknown."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total() -> Column:
    """Count all rows in the group, regardless of outcome."""
    return F.count("*").alias("total")


def arrests() -> Column:
    """Count the rows that resulted in an arrest."""
    return F.count_if("arrest").alias("arrests")


def known_outcomes() -> Column:
    """Count the rows with a known outcome."""
    return F.count("arrest").alias("known_outcomes")


def arrest_rate() -> Column:
    """The share of arrests among the known outcomes; null if there are none."""
    return F.try_divide(F.count_if("arrest"), F.count("arrest")).alias("arrest_rate")
