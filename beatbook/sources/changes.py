"""Change data capture (CDC) feed helpers shared across jobs."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.operators.keys import get_latest_per_key, deduplicate_by_key


def is_insert() -> Column:
    """Return a predicate matching insert events (new reports)."""
    return F.col("change_kind") == "insert"


def is_update() -> Column:
    """Return a predicate matching update events (report corrections)."""
    return F.col("change_kind") == "update"


def is_delete() -> Column:
    """Return a predicate matching delete events. Any other change kind upserts the full record."""
    return F.col("change_kind") == "delete"


def get_new_reports(changes: DataFrame, *columns) -> DataFrame:
    """Return ``change_id`` and the given columns for each insert, deduplicating redelivered events."""
    return deduplicate_by_key(changes.filter(is_insert()), "change_id", *columns)


def get_latest_changes(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each incident's latest change by ``change_id``, with ``is_deleted`` and the given columns."""
    versions = changes.select(
        "incident_id", "change_id", is_delete().alias("is_deleted"), *columns
    )
    return get_latest_per_key(versions, ["incident_id"], ["change_id"])


def split_into_batches(changes: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a stored change feed into contiguous ``change_id`` ranges that together cover every row."""
    min_id, max_id = changes.agg(F.min("change_id"), F.max("change_id")).first()
    if min_id is None:
        return []
    boundaries = sorted(
        {
            min_id + (max_id - min_id + 1) * i // num_batches
            for i in range(num_batches + 1)
        }
    )
    return [
        changes.filter(F.col("change_id").between(start, end - 1))
        for start, end in pairwise(boundaries)
    ]
