"""Maintain the current-state incident table from the change feed.

For each incident, the change with the highest ``change_id`` takes precedence regardless of arrival order. Deleted
incidents are kept as tombstones so that an older, late-arriving change cannot restore them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.schema import INCIDENT_COLUMNS
from beatbook.sources.changes import get_latest_changes
from beatbook.storage.keyed_table import KeyedTable

_RECORD_COLUMNS = INCIDENT_COLUMNS[1:]


def to_initial_versions(incidents: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert incidents to initial versions with no changes applied. `KeyedTable.create_from` deduplicates them."""
    return incidents.select(
        "incident_id",
        F.lit(None).cast("bigint").alias("last_change_id"),
        F.lit(False).alias("is_deleted"),
        *columns
    )


def get_newer_versions(
    table: KeyedTable,
    changes: DataFrame,
    columns: Sequence[str],
    remembered: Sequence[str] = (),
) -> DataFrame:
    """Return each incident's latest version in ``changes`` if it is newer than the stored version.

    ``replaced`` holds the stored version it supersedes, including the ``remembered`` columns, or null if there is none.
    """
    stored_columns = ["last_change_id", "is_deleted", *remembered]
    stored_versions = table.lookup(changes, stored_columns).select(
        "incident_id", F.struct(*stored_columns).alias("replaced")
    )
    stored_change_id = F.col("replaced.last_change_id")
    return (
        get_latest_changes(changes, columns)
        .withColumnRenamed("change_id", "last_change_id")
        .join(stored_versions, "incident_id", "left")
        .filter(
            stored_change_id.isNull() | (F.col("last_change_id") > stored_change_id)
        )
    )


class CurrentIncidents:
    """A table holding the latest state of every incident, with all columns."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["incident_id"])

    def start_from(self, incidents: DataFrame) -> None:
        """Load the initial snapshot of incidents, unless an earlier run already has."""
        self._table.create_from(to_initial_versions(incidents, _RECORD_COLUMNS))

    def merge(self, changes: DataFrame) -> None:
        """Apply a batch of changes in a single upsert. Batches may overlap, be replayed or arrive out of order.

        Only the id ranges that contain a changed incident are read and written.
        """
        self._table.upsert(
            get_newer_versions(self._table, changes, _RECORD_COLUMNS).drop("replaced")
        )

    def read(self) -> DataFrame:
        """Return the non-deleted incidents, each with the ``last_change_id`` applied to it, if any."""
        return (
            self._table.read()
            .filter(~F.col("is_deleted"))
            .select(*INCIDENT_COLUMNS, "last_change_id")
        )
