"""Model promotion: retrain on the corrected incidents and deploy the candidate only if it beats the live model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.models.cells import WEIGHT_COLUMN, aggregate_cells
from beatbook.models.comparison import compute_cell_auc
from beatbook.models.learners import Forest, Learner
from beatbook.models.model import ArrestModel
from beatbook.models.split import Holdout
from beatbook.models.versions import VERSION_SCHEMA, ModelRegistry
from beatbook.operators.bounded import create_small_dataframe
from beatbook.operators.running import RunningAggregate, with_running_aggregates
from beatbook.schema import FEATURE_COLUMNS
from beatbook.sources.changes import is_delete
from beatbook.sources.model_rows import (
    is_usable,
    select_model_inputs,
    select_usable_rows,
    with_derived_columns,
)
from beatbook.storage.scratch import materialize, scratch_scope

HOLDOUT_DIVISOR = 5

_MODEL_COLUMNS = (*FEATURE_COLUMNS, "label")


def retrain(
    incidents_df: DataFrame,
    changes_df: DataFrame,
    registry_dir: str,
    learner: Learner = Forest(),
) -> DataFrame:
    """Evaluate a ``candidate`` against the ``deployed`` version on the latest reports and promote the better one.

    If the registry has no live version, one is first trained on the incidents without the changes applied. Both are
    evaluated on holdout reports with categories known to both. A tie or undefined AUC keeps the deployed version.
    """
    spark = incidents_df.sparkSession
    registry = ModelRegistry(spark, registry_dir)
    with scratch_scope():
        if registry.live() is None:
            initial_version = registry.train(
                aggregate_cells(select_usable_rows(incidents_df).distinct()), learner
            )
            registry.record(
                create_small_dataframe(
                    spark, [(*initial_version, None, None, None, True)], VERSION_SCHEMA
                )
            )
        holdout = split_by_recency(incidents_df, changes_df)
        model_versions = {
            "deployed": registry.live(),
            "candidate": registry.train(holdout.train, learner),
        }
        metrics = _evaluate_versions(
            registry, [entry.version for entry in model_versions.values()], holdout.test
        )

    deployed_auc, candidate_auc = (auc or 0.0 for *_, auc in metrics)
    winner = "candidate" if candidate_auc > deployed_auc else "deployed"
    rows = [
        (name, entry.version, entry.n_train, *version_metrics, name == winner)
        for (name, entry), version_metrics in zip(model_versions.items(), metrics)
    ]
    results_df = create_small_dataframe(spark, rows, f"model string, {VERSION_SCHEMA}")
    registry.record(results_df.drop("model"))
    return results_df


def split_by_recency(incidents_df: DataFrame, changes_df: DataFrame) -> Holdout:
    """Split the usable current records, holding out the last-added fifth of those found only in the change feed."""
    after_image = F.when(~is_delete(), F.struct(*_MODEL_COLUMNS))
    changes_by_incident = with_derived_columns(changes_df).groupBy("incident_id")
    changes_by_incident = changes_by_incident.agg(
        F.min("change_id").alias("entered"),
        F.max_by(after_image, "change_id").alias("latest"),
    )
    snapshot_df = (
        select_model_inputs(incidents_df)
        .distinct()
        .select("incident_id", F.struct(*_MODEL_COLUMNS).alias("exported"))
    )
    current_df = snapshot_df.join(changes_by_incident, "incident_id", "full").select(
        F.col("exported").isNull().alias("is_new"),
        "entered",
        F.nvl2("entered", "latest", "exported").alias("record"),
    )
    usable_df = materialize(
        current_df.select("is_new", "entered", "record.*").filter(is_usable()),
        "current",
    )

    running_counts = {
        "later": RunningAggregate("sum", F.lit(1), "after"),
        "n_new": RunningAggregate("sum", F.lit(1), "all"),
    }
    split_name = F.when(
        F.col("later") * HOLDOUT_DIVISOR < F.col("n_new"), "test"
    ).otherwise("train")
    new_df = with_running_aggregates(
        usable_df.filter("is_new"), [], ["entered"], running_counts
    )
    combined_df = new_df.unionByName(
        usable_df.filter(~F.col("is_new")), allowMissingColumns=True
    )
    return Holdout.of(
        aggregate_cells(combined_df.withColumn("side", split_name), "side")
    )


def _evaluate_versions(
    registry: ModelRegistry, versions: list[str], cells_df: DataFrame
) -> list[tuple]:
    """Return (rows scored, baseline AUC, model AUC) per version. The baseline uses training arrest rates by type."""
    models = {
        version: ArrestModel.load(cells_df.sparkSession, registry.path(version))
        for version in versions
    }
    for model in models.values():
        cells_df = cells_df.filter(model.knows_categories())
    score_dfs = [
        model.score_cells(cells_df)
        .join(registry.type_rates(version), "primary_type")
        .withColumnRenamed("score", "model")
        .unpivot(
            [F.lit(version).alias("version"), "label", WEIGHT_COLUMN],
            ["type_rate", "model"],
            "ranking",
            "score",
        )
        for version, model in models.items()
    ]
    auc_rows = compute_cell_auc(score_dfs, ["version", "ranking"]).collect()
    n_scored = auc_rows[0].positives + auc_rows[0].negatives if auc_rows else 0
    auc = {(row.version, row.ranking): row.auc for row in auc_rows}
    return [
        (n_scored, auc.get((version, "type_rate")), auc.get((version, "model")))
        for version in versions
    ]
