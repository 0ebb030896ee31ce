"""Registry of saved arrest model versions, exactly one of which is live."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from beatbook.models.cells import WEIGHT_COLUMN
from beatbook.models.learners import Learner
from beatbook.models.training import TrainingSet
from beatbook.storage.files import OwnFolder
from beatbook.storage.table import StoredTable

VERSION_SCHEMA = "version string, n_train bigint, n_scored bigint, baseline_auc double, auc double, is_live boolean"


class ModelRegistry:
    """Stores one directory per model version and a catalogue (`VERSION_SCHEMA`) of their latest test metrics.

    A version is fully written before it is registered, and catalogue updates are atomic, so a crash at any
    point leaves one usable live model. Superseded versions are retained.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark, self._folder = spark, base_dir
        self.catalogue = StoredTable(spark, f"{base_dir}/catalogue")

    def live(self) -> Row | None:
        """Return the live version's catalogue entry, or None if there is none yet."""
        return (
            self.catalogue.read().filter("is_live").first()
            if self.catalogue.exists()
            else None
        )

    def path(self, version: str) -> str:
        """Return the path from which `ArrestModel.load` reads a version and its category indexes."""
        return f"{self._folder}/{version}"

    def type_rates(self, version: str) -> DataFrame:
        """Read the arrest rate (``type_rate``) per crime type in a version's training data."""
        return self._spark.read.parquet(f"{self.path(version)}/type_rates")

    def train(self, cells: DataFrame, learner: Learner) -> Row:
        """Fit and save a model, returning its ``version`` and ``n_train``. It is inactive until passed to `record`."""
        version_dir = OwnFolder.within(self._spark, self._folder, "version")
        training_set = TrainingSet.of(cells)
        training_set.fit(learner).save(self._spark, version_dir.path)
        rate = F.sum(F.col("label") * F.col(WEIGHT_COLUMN)) / F.sum(WEIGHT_COLUMN)
        cells.groupBy("primary_type").agg(rate.alias("type_rate")).write.parquet(
            f"{version_dir.path}/type_rates"
        )
        return Row(version=version_dir.name, n_train=training_set.n_rows)

    def record(self, entries_df: DataFrame) -> None:
        """Upsert catalogue entries, one of which must be live. All other versions are marked as not live."""
        if self.catalogue.exists():
            other_versions_df = self.catalogue.read().join(
                entries_df, "version", "left_anti"
            )
            entries_df = entries_df.unionByName(
                other_versions_df.withColumn("is_live", F.lit(False))
            )
        self.catalogue.replace(entries_df.coalesce(1))


def resolve_live_model_path(spark: SparkSession, model_dir: str) -> str:
    """Return the live version's path if ``model_dir`` is a registry with one, otherwise ``model_dir`` itself."""
    registry = ModelRegistry(spark, model_dir)
    return (
        registry.path(live_entry.version)
        if (live_entry := registry.live())
        else model_dir
    )
