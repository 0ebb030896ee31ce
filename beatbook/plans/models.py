"""Queries that train, tune, test and explain arrest models."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.jobs.promotion import retrain
from beatbook.jobs.scoring import ensure_model, score_reports
from beatbook.jobs.study import run_study
from beatbook.jobs.training import run_training
from beatbook.models import baselines, explanation, importance, validation
from beatbook.models.learners import BoostedTrees, Forest, Logistic
from beatbook.models.more_fields import train_and_score_with_extra_fields
from beatbook.models.training import train_and_score
from beatbook.models.tuning import split_holdout_with_folds, tune_forest
from beatbook.plans.sql_parts import USABLE_INCIDENTS, roc_auc_sql
from beatbook.sources.model_rows import select_usable_rows
from beatbook.sources.tables import (
    read_changes,
    read_incidents,
    restore_exports,
    table_path,
)
from beatbook.storage.scratch import new_scratch_path


def lookup_baseline_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline ROC AUC of a lookup table of arrest rates per feature value."""
    return baselines.compute_baseline_auc(read_incidents(spark, data_dir))


LOOKUP_BASELINE_AUC_SQL = f"""
    WITH grouped AS (SELECT arrest::INT AS label,
                            unnest(['district', 'primary_type', 'hour_of_day', 'domestic_str', 'all']) AS grouped_by,
                            unnest([f[1:1], f[2:2], f[3:3], f[4:4], f]) AS value
                     FROM (SELECT arrest, [district::TEXT, primary_type, hour(occurred_at)::TEXT, domestic::TEXT] AS f
                           FROM {USABLE_INCIDENTS})),
         scored AS (SELECT *, avg(label) OVER (PARTITION BY grouped_by, value) AS score FROM grouped)
    SELECT grouped_by, n_groups, auc
    FROM (SELECT grouped_by, count(DISTINCT value) AS n_groups FROM grouped GROUP BY 1)
    JOIN {roc_auc_sql("scored", "grouped_by")} USING (grouped_by)"""


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a baseline logistic regression, treating the crime type index as numeric, and score usable incidents."""
    return train_and_score(read_incidents(spark, data_dir), Logistic())


def train_logistic_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression with one-hot encoded crime types and score usable incidents."""
    return train_and_score(read_incidents(spark, data_dir), Logistic(), one_hot=True)


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and score usable incidents."""
    return train_and_score(read_incidents(spark, data_dir), Forest())


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees and score usable incidents."""
    return train_and_score(read_incidents(spark, data_dir), BoostedTrees())


def train_with_more_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model with location, offense code and beat as extra features and score usable incidents."""
    return train_and_score_with_extra_fields(read_incidents(spark, data_dir))


def train_and_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three standard models on the CSV exports and return their holdout metrics, flagging the best."""
    fallback_path = table_path(data_dir, "practice_incidents")
    training_run = run_training(
        spark, restore_exports(spark, data_dir), stand_in_path=fallback_path
    )
    return training_run.comparison.results.drop("train_seconds")


def tune_forest_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search nine random forest configurations, returning cross-validated ROC AUCs and the best's holdout AUC."""
    return tune_forest(
        split_holdout_with_folds(select_usable_rows(read_incidents(spark, data_dir)))
    ).results


def full_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full study on the CSV exports and return a one-row summary."""
    return run_study(
        spark, restore_exports(spark, data_dir), new_scratch_path(spark, "study")
    )


def score_new_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on the incident table, save and reload it, and score new reports."""
    model_path = new_scratch_path(spark, "model")
    ensure_model(read_incidents(spark, data_dir), model_path)
    return score_reports(
        read_changes(spark, data_dir),
        model_path,
        new_scratch_path(spark, "scored-reports"),
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the forest on corrected incidents and promote it if it outperforms the deployed model on new reports."""
    incidents = read_incidents(spark, data_dir)
    changes = read_changes(spark, data_dir)
    return retrain(incidents, changes, new_scratch_path(spark, "models")).drop(
        "version"
    )


def forest_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the random forest's four features by impurity-based importance."""
    return importance.rank_forest_features(read_incidents(spark, data_dir))


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in the random forest's holdout ROC AUC when each feature is permuted."""
    return importance.permutation_importances(read_incidents(spark, data_dir))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and odds ratios of a logistic regression fitted on all usable incidents."""
    return importance.linear_coefficients(read_incidents(spark, data_dir))


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold random forest scores for all usable incidents using 3-fold cross-validation."""
    return validation.cross_validated_scores(read_incidents(spark, data_dir))


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the random forest on each of the last five years, training only on earlier years."""
    return validation.backtest(read_incidents(spark, data_dir))


def forest_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a learning curve from random forests trained on 5%, 20%, 50% and 100% of the training set."""
    return validation.learning_curve(read_incidents(spark, data_dir))


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training and holdout loss after each boosting round."""
    return validation.boosting_curve(read_incidents(spark, data_dir))


def arrest_rule_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract up to 32 decision rules that segment incidents by arrest probability."""
    return explanation.extract_arrest_rules(read_incidents(spark, data_dir))


def explain_arrest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each incident's random forest score into a base rate and per-feature contributions."""
    return explanation.compute_feature_contributions(read_incidents(spark, data_dir))
