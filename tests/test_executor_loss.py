"""Tests that results are unchanged after an executor's shuffle output and cached blocks are lost."""

import pytest

from beatbook.models.cells import aggregate_cells
from beatbook.models.learners import Forest
from beatbook.models.training import TrainingSet
from beatbook.plans import evaluation, places
from beatbook.sources.model_rows import select_usable_rows
from beatbook.sources.tables import read_incidents
from tests.support.compare import assert_matches_sql


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks from the local session."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (evaluation.auc_by_model, evaluation.AUC_BY_MODEL_SQL),
        (evaluation.roc_curve, evaluation.ROC_CURVE_SQL),
        (places.hotspot_regions, places.HOTSPOT_REGIONS_SQL),
    ],
    ids=["slices used once", "stored slices", "iteration"],
)
def test_lost_shuffle_output_is_recomputed(spark, city_dir, query, statement):
    result_df = query(spark, city_dir)
    result_df.collect()
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, statement, city_dir)


def test_training_set_survives_executor_loss(spark, city_dir):
    cells_df = aggregate_cells(select_usable_rows(read_incidents(spark, city_dir)))
    training_set = TrainingSet.of(cells_df)
    original_model = training_set.fit(Forest(trees=5))
    simulate_executor_loss(spark)
    assert (
        training_set.fit(Forest(trees=5)).score_cells(cells_df).collect()
        == original_model.score_cells(cells_df).collect()
    )
