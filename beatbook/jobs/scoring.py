"""Arrest model deployment: one step trains and saves the model, another loads it and scores new reports."""

import logging

from pyspark.sql import DataFrame

from beatbook.models.learners import Forest, Learner
from beatbook.models.model import ArrestModel
from beatbook.models.training import fit_on_all
from beatbook.schema import FEATURE_COLUMNS
from beatbook.sources.changes import is_insert, get_new_reports
from beatbook.sources.model_rows import with_derived_columns
from beatbook.storage.table import StoredTable

logger = logging.getLogger(__name__)


def ensure_model(
    incidents_df: DataFrame, model_path: str, learner: Learner = Forest()
) -> None:
    """Train on all usable incidents and save the model. If one already exists at the path, warn and keep it."""
    spark = incidents_df.sparkSession
    if ArrestModel.is_saved(spark, model_path):
        logger.warning(
            "kept the model already saved at %s; choose another folder to train %s",
            model_path,
            learner,
        )
    else:
        fit_on_all(incidents_df, learner).save(spark, model_path)


def score_reports(changes_df: DataFrame, model_path: str, table_path: str) -> DataFrame:
    """Score each new report with the saved model, write the scores to a table and return it.

    Every new report is included, with a ``status`` of ``scored``, ``incomplete`` or ``unseen``.
    """
    spark = changes_df.sparkSession
    inserts_df = with_derived_columns(changes_df.filter(is_insert()))
    reports_df = get_new_reports(inserts_df, "incident_id", *FEATURE_COLUMNS)
    scored_df = ArrestModel.load(spark, model_path).score_reports(
        reports_df, cells=inserts_df
    )
    table = StoredTable(spark, table_path)
    table.replace(
        scored_df.select("change_id", "incident_id", "status", "score", "prediction")
    )
    return table.read()
