"""The end-to-end study pipeline, from CSV export to tuned random forest, in resumable stages.

Each stage commits a table to the output directory as its checkpoint. Stages whose table already
exists are skipped, so rerunning with the same directory executes only the remaining stages.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from beatbook.analytics import counts
from beatbook.functions.draws import DEFAULT_SEED
from beatbook.models.comparison import compare_models
from beatbook.models.importance import impurity_importances
from beatbook.models.learners import DEFAULT_LEARNERS, Learner
from beatbook.models.split import Holdout
from beatbook.models.tuning import (
    DEPTHS,
    TREE_COUNTS,
    split_holdout_with_folds,
    tune_forest,
)
from beatbook.operators.bounded import create_small_dataframe
from beatbook.operators.ranking import descending_order
from beatbook.session import run_in_parallel
from beatbook.sources.formats import READERS
from beatbook.sources.model_rows import select_usable_rows, with_derived_columns
from beatbook.storage.resume import pin_settings
from beatbook.storage.table import StoredTable

logger = logging.getLogger(__name__)

_ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "types": lambda df: counts.compute_top_value_arrest_rates(
        df, "primary_type", limit=None
    ),
    "locations": counts.top_locations,
    "years": counts.yearly_series,
    "outcomes": counts.outcome_summary,
    "arrest_rates": lambda df: counts.rank_by_arrest_rate(df, "primary_type"),
}

_SUMMARY_SCHEMA = (
    "n_rows bigint, arrest_rate double, top_type string, top_location string, peak_year int, "
    "n_usable bigint, n_test bigint, best_model string, best_auc double, "
    "num_trees int, max_depth int, tuned_auc double"
)


@dataclass(frozen=True)
class StudySettings:
    """The models to compare, which must include the random forest ``RF``, and the hyperparameter grid."""

    learners: Mapping[str, Learner] = field(default_factory=DEFAULT_LEARNERS.copy)
    tree_counts: Sequence[int] = TREE_COUNTS
    depths: Sequence[int] = DEPTHS
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class Study:
    """A resumable study pipeline whose stages write tables to an output directory."""

    spark: SparkSession
    source: str
    output_dir: str
    file_format: str = "csv"
    settings: StudySettings = field(default_factory=StudySettings)

    def table(self, name: str) -> StoredTable:
        """Return the output table with the given name."""
        return StoredTable(self.spark, f"{self.output_dir}/{name}")

    def run(self) -> DataFrame:
        """Run the unfinished stages and return a single-row summary of the study.

        The source is pinned after it opens successfully and before any data is written, so a mistyped path does not
        make the output directory unusable, and stored records are never reused for a different source.
        """
        source_df = None if self.table("records").exists() else self._open()
        pin_settings(
            self.spark,
            self.output_dir,
            f"{self.file_format} at {self.source} and {self.settings}",
        )
        records_df = self._stage("records", lambda: source_df)
        run_in_parallel(
            self.spark,
            lambda name: self._stage(name, lambda: _ANALYSES[name](records_df)),
            _ANALYSES,
        )
        cells_df = self._stage(
            "cells",
            lambda: split_holdout_with_folds(
                select_usable_rows(records_df), self.settings.seed
            ).cells,
        )
        holdout = Holdout.of(cells_df)
        self._stage("models", lambda: self._compare(holdout))
        self._stage("tuning", lambda: self._tune(holdout))
        return self._stage("summary", lambda: self._summarise(holdout))

    def _stage(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        table = self.table(name)
        if table.exists():
            logger.info("stage %s: kept from an earlier run", name)
        else:
            table.replace(compute())
            logger.info("stage %s: done", name)
        return table.read()

    def _open(self) -> DataFrame:
        return with_derived_columns(READERS[self.file_format](self.spark, self.source))

    def _compare(self, holdout: Holdout) -> DataFrame:
        comparison = compare_models(holdout, self.settings.learners)
        self.table("importances").replace(
            impurity_importances(self.spark, comparison.models["RF"])
        )
        return comparison.results

    def _tune(self, holdout: Holdout) -> DataFrame:
        tuning = tune_forest(
            holdout, self.settings.tree_counts, self.settings.depths, self.settings.seed
        )
        return tuning.results.withColumn("tuning_seconds", F.lit(tuning.seconds))

    def _summarise(self, holdout: Holdout) -> DataFrame:
        row = (
            *self.table("outcomes").read().select("total", "arrest_rate").first(),
            self._commonest("types", "primary_type"),
            self._commonest("locations", "location_description"),
            self._commonest("years", "incident_year"),
            holdout.n_rows,
            holdout.n_test,
            *self._best("models", "model", "auc"),
            *self._best("tuning", "num_trees", "max_depth", "test_auc"),
        )
        return create_small_dataframe(self.spark, [row], _SUMMARY_SCHEMA)

    def _commonest(self, name: str, column: str) -> object:
        top_row = (
            self.table(name)
            .read()
            .dropna(subset=[column])
            .orderBy(descending_order("total", column))
            .first()
        )
        return top_row and top_row[column]

    def _best(self, name: str, *columns: str) -> Row:
        return (
            self.table(name)
            .read()
            .filter("is_best")
            .agg(*map(F.first, columns))
            .first()
        )


def run_study(spark: SparkSession, source: str, output_dir: str) -> DataFrame:
    """Run or resume the study on the CSV files at ``source`` with the default settings."""
    return Study(spark, source, output_dir).run()
