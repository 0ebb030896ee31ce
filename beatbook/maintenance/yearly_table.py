"""The published incident table, deduplicated and partitioned by recorded year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.functions.outcomes import arrests, total
from beatbook.operators.keys import deduplicate_by_sort
from beatbook.schema import INCIDENT_COLUMNS
from beatbook.storage.table import StoredTable, partition_folder

_PARTITION_COLUMN = "incident_year"


class YearPartitionedTable:
    """Incidents partitioned by year. One partition can be reloaded without rewriting the others."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path)

    def publish(self, incidents: DataFrame) -> None:
        """Overwrite the whole table with ``incidents``. Rows with a null year get their own partition."""
        self._table.replace_partitions(
            _deduplicate_and_repartition(incidents), _PARTITION_COLUMN
        )

    def reload_year(self, incidents: DataFrame, year: int | None) -> None:
        """Overwrite one year's partition with the matching incidents, clearing it if there are none."""
        year_incidents = incidents.filter(F.col(_PARTITION_COLUMN).eqNullSafe(year))
        self._table.replace_partitions(
            _deduplicate_and_repartition(year_incidents),
            _PARTITION_COLUMN,
            [partition_folder(_PARTITION_COLUMN, year)],
        )

    def read(self) -> DataFrame:
        """Read the stored incidents. Filters on the year benefit from partition pruning."""
        return self._table.read()

    def latest_year(self) -> int | None:
        """Return the latest stored year, or None if there is none."""
        return self.read().agg(F.max(_PARTITION_COLUMN)).first()[0]

    def describe(self) -> DataFrame:
        """Return the incident count, arrest count and id range for each stored year."""
        id_range_aggs = [
            F.min("incident_id").alias("first_id"),
            F.max("incident_id").alias("last_id"),
        ]
        return (
            self.read()
            .groupBy(_PARTITION_COLUMN)
            .agg(total(), arrests(), *id_range_aggs)
        )


def _deduplicate_and_repartition(incidents: DataFrame) -> DataFrame:
    """Deduplicate and rebalance by year, so output files are evenly sized even when years are skewed."""
    return deduplicate_by_sort(incidents, *INCIDENT_COLUMNS).hint(
        "rebalance", _PARTITION_COLUMN
    )
