"""Per-group counts and arrest rates, maintained incrementally from the change feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.functions.sums import sum_columns
from beatbook.maintenance.current_table import to_initial_versions, get_newer_versions
from beatbook.storage.keyed_table import KeyedTable
from beatbook.storage.table import StoredTable

_COUNTS = ("total", "arrests", "known_outcomes")


class ArrestSummary:
    """An incremental aggregate stored as two tables: a narrow ledger of each incident's group, and the summary.

    Each ledger row also stores the version it replaced, so deltas can be computed from a single batch:
    +1 for the new group and -1 for the old one. The summary records the last ledger version it applied.
    If a run fails between the two writes, the next call applies the pending deltas.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        group_cols: Sequence[str] = ("primary_type", "incident_year"),
    ):
        self._by = list(group_cols)
        self._tracked = [*group_cols, "arrest"]
        self._ledger = KeyedTable(spark, f"{path}/ledger", ["incident_id"])
        self._summary = StoredTable(spark, f"{path}/summary")

    def start_from(self, incidents: DataFrame) -> None:
        """Initialise the tables from the snapshot that precedes the change feed, unless already initialised."""
        self._ledger.create_from(self._first_entries(incidents))
        self._catch_up()

    def start_empty(self, like: DataFrame) -> None:
        """Create empty tables unless they already exist. ``like`` is used only for its schema."""
        entries = self._first_entries(like)
        self._ledger.create(entries.schema)
        self._summary.create(
            self._added_up(self._adjustments(entries)).schema, ledger_version=1
        )

    def apply(self, changes: DataFrame) -> None:
        """Apply a batch of changes. Batches may overlap, be replayed or arrive out of order."""
        self._catch_up()
        self._ledger.upsert(
            get_newer_versions(
                self._ledger, changes, self._tracked, remembered=self._tracked
            )
        )
        self._catch_up()

    def read(self) -> DataFrame:
        """Return ``total``, ``arrests`` and ``arrest_rate`` for each non-empty group."""
        arrest_rate = F.try_divide("arrests", "known_outcomes").alias("arrest_rate")
        return self._summary.read().select(*self._by, "total", "arrests", arrest_rate)

    def _first_entries(self, incidents: DataFrame) -> DataFrame:
        versions = to_initial_versions(incidents, self._tracked)
        return versions.withColumn(
            "replaced", F.when(F.lit(False), F.struct(*versions.columns[1:]))
        )

    def _catch_up(self) -> None:
        head = self._summary.head()
        ledger_version = self._ledger.version()
        if head.note.get("ledger_version", 0) == ledger_version:
            return
        counts = self._adjustments(self._ledger.last_upserted())
        if head.folders:
            counts = counts.unionByName(self._summary.read())
        self._summary.replace(self._added_up(counts), ledger_version=ledger_version)

    def _adjustments(self, entries: DataFrame) -> DataFrame:
        def build_delta(prefix: str, sign: int) -> Column:
            version = F.struct(
                *(F.col(prefix + name).alias(name) for name in self._tracked),
                F.lit(sign).alias("sign"),
            )
            return F.when(~F.col(f"{prefix}is_deleted"), version)

        deltas = entries.select(
            F.inline(F.array(build_delta("", 1), build_delta("replaced.", -1)))
        ).dropna(subset=["sign"])
        return deltas.select(
            *self._by,
            F.col("sign").alias("total"),
            F.when(F.col("arrest"), F.col("sign")).alias("arrests"),
            F.when(F.col("arrest").isNotNull(), F.col("sign")).alias("known_outcomes"),
        )

    def _added_up(self, counts: DataFrame) -> DataFrame:
        return (
            counts.groupBy(self._by)
            .agg(*sum_columns(*_COUNTS))
            .filter(F.col("total") != 0)
        )
