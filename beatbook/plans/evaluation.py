"""Queries that evaluate the models in the prediction log."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.evaluation import breakdowns, curves
from beatbook.evaluation.bootstrap import compute_auc_intervals
from beatbook.evaluation.confusion import compute_classification_metrics
from beatbook.evaluation.logged import audit_labels, get_valid_predictions
from beatbook.evaluation.recalibration import recalibrate
from beatbook.plans.sql_parts import (
    CONFUSION_COUNTS,
    DISTINCT_INCIDENTS,
    VALID_SCORES,
    roc_auc_sql,
)
from beatbook.sources.tables import read_incidents, read_predictions
from beatbook.storage.scratch import new_scratch_path


def logged_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the prediction log's labels against the arrest outcomes in the incident table."""
    return audit_labels(
        read_predictions(spark, data_dir), read_incidents(spark, data_dir)
    )


LOGGED_LABEL_AUDIT_SQL = f"""
    SELECT model_name,
           CASE WHEN i.incident_id IS NULL THEN 'no_incident' WHEN arrest IS NULL THEN 'no_outcome'
                WHEN label IS NULL THEN 'no_label' WHEN label = arrest::INT THEN 'agrees' ELSE 'contradicts'
           END AS finding,
           count(*) AS total
    FROM (SELECT DISTINCT * FROM prediction_log) p LEFT JOIN {DISTINCT_INCIDENTS} i ON i.incident_id = p.incident_id
    GROUP BY 1, 2"""


def confusion_and_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, and class-weighted precision, recall and F1."""
    return compute_classification_metrics(
        get_valid_predictions(read_predictions(spark, data_dir)), ["model_name"]
    )


CONFUSION_AND_METRICS_SQL = f"""
    SELECT * EXCLUDE (n), (tn + tp) / n AS accuracy,
           (coalesce(tp / nullif(tp + fp, 0), 0) * (tp + fn)
            + coalesce(tn / nullif(tn + fn, 0), 0) * (tn + fp)) / n AS weighted_precision,
           (coalesce(tp / nullif(tp + fn, 0), 0) * (tp + fn)
            + coalesce(tn / nullif(tn + fp, 0), 0) * (tn + fp)) / n AS weighted_recall,
           (coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) * (tp + fn)
            + coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0) * (tn + fp)) / n AS weighted_f1
    FROM (SELECT model_name, count(*) AS n, {CONFUSION_COUNTS}
          FROM (SELECT DISTINCT * FROM prediction_log WHERE label IN (0, 1) AND prediction IN (0, 1))
          GROUP BY model_name)"""


def auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC and flag the best model."""
    return breakdowns.compute_model_auc(read_predictions(spark, data_dir))


AUC_BY_MODEL_SQL = f"""
    SELECT *, auc IS NOT NULL AND row_number() OVER (ORDER BY auc DESC NULLS LAST, model_name) = 1 AS is_best
    FROM {roc_auc_sql(VALID_SCORES, "model_name")}"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point on each model's ROC and precision-recall curves."""
    return curves.compute_curve_points(read_predictions(spark, data_dir))


_THRESHOLD_COUNTS = f"""
    (SELECT DISTINCT model_name, score AS threshold,
            sum(label) OVER from_top::BIGINT AS tp, sum(1 - label) OVER from_top::BIGINT AS fp,
            sum(label) OVER model::BIGINT AS positives, sum(1 - label) OVER model::BIGINT AS negatives
     FROM {VALID_SCORES}
     WINDOW model AS (PARTITION BY model_name), from_top AS (PARTITION BY model_name ORDER BY score DESC))"""

ROC_CURVE_SQL = f"""
    SELECT model_name, threshold, tp, fp, tp / nullif(positives, 0) AS true_positive_rate,
           fp / nullif(negatives, 0) AS false_positive_rate, tp / (tp + fp) AS arrest_precision
    FROM {_THRESHOLD_COUNTS}"""


def average_precision_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's precision-recall curve in one number, next to the share of arrests that guessing would reach."""
    return curves.compute_average_precision(read_predictions(spark, data_dir))


AVERAGE_PRECISION_BY_MODEL_SQL = f"""
    SELECT model_name, avg(label) AS base_rate, avg(so_far) FILTER (WHERE label = 1) AS average_precision
    FROM (SELECT *, avg(label) OVER (PARTITION BY model_name ORDER BY score DESC) AS so_far FROM {VALID_SCORES})
    GROUP BY model_name"""


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes each model's F1, with the F1 at the default of 0.5 for comparison."""
    return curves.find_best_thresholds(read_predictions(spark, data_dir))


BEST_F1_THRESHOLD_SQL = f"""
    SELECT model_name, threshold, tp, fp, positives - tp AS fn, 2 * tp / (tp + fp + positives) AS f1, default_f1
    FROM {_THRESHOLD_COUNTS}
    JOIN (SELECT model_name, 2 * count(*) FILTER (WHERE score > 0.5 AND label = 1)
                             / (count(*) FILTER (WHERE score > 0.5) + sum(label)) AS default_f1
          FROM {VALID_SCORES} GROUP BY model_name HAVING sum(label) > 0) USING (model_name)
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold DESC) = 1"""


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure calibration by comparing the mean score with the observed arrest rate in ten score bins."""
    return curves.compute_calibration(read_predictions(spark, data_dir))


CALIBRATION_TABLE_SQL = f"""
    SELECT model_name, least(floor(score * 10), 9)::INT AS band, count(*) AS total, avg(score) AS mean_score,
           avg(label) AS arrest_rate, avg(pow(score - label, 2)) AS brier_score
    FROM {VALID_SCORES} GROUP BY 1, 2"""


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative gains and lift by score decile."""
    return curves.compute_decile_gains(read_predictions(spark, data_dir))


GAINS_BY_DECILE_SQL = f"""
    WITH placed AS (SELECT *, (row_number() OVER (PARTITION BY model_name ORDER BY score DESC, prediction_id) - 1)
                              * 10 // count(*) OVER (PARTITION BY model_name) + 1 AS decile
                    FROM {VALID_SCORES})
    SELECT *, sum(arrests) OVER (model ORDER BY decile) / nullif(sum(arrests) OVER model, 0) AS captured_share,
           arrests / total / nullif(sum(arrests) OVER model / sum(total) OVER model, 0) AS lift
    FROM (SELECT model_name, decile::INT AS decile, count(*) AS total, sum(label)::BIGINT AS arrests,
                 min(score) AS min_score
          FROM placed GROUP BY 1, 2)
    WINDOW model AS (PARTITION BY model_name)"""


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and ROC AUC by district, crime type and domestic flag."""
    return breakdowns.compute_segment_metrics(
        read_predictions(spark, data_dir), read_incidents(spark, data_dir)
    )


METRICS_BY_SEGMENT_SQL = f"""
    WITH segmented AS (SELECT model_name, score, prediction, label,
                              unnest(['district', 'primary_type', 'domestic']) AS segment,
                              unnest([district::TEXT, primary_type, domestic::TEXT]) AS item
                       FROM {VALID_SCORES} LEFT JOIN {DISTINCT_INCIDENTS} USING (incident_id)
                       WHERE prediction IN (0, 1))
    SELECT c.*, a.auc
    FROM (SELECT model_name, segment, item, {CONFUSION_COUNTS} FROM segmented GROUP BY 1, 2, 3) c
    JOIN {roc_auc_sql("segmented", "model_name, segment, item")} a
      ON a.model_name = c.model_name AND a.segment = c.segment AND a.item IS NOT DISTINCT FROM c.item"""


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute McNemar's test statistic for each pair of models on the incidents that both scored."""
    return breakdowns.compare_model_pairs(read_predictions(spark, data_dir))


PAIRED_MODEL_COMPARISON_SQL = """
    WITH latest AS (SELECT model_name, incident_id, label = prediction AS hit
                    FROM prediction_log WHERE label IN (0, 1) AND prediction IN (0, 1)
                    QUALIFY row_number() OVER (PARTITION BY model_name, incident_id
                                               ORDER BY scored_at DESC, prediction_id DESC) = 1)
    SELECT a.model_name AS model_a, b.model_name AS model_b,
           count(*) FILTER (WHERE a.hit AND b.hit) AS both_right,
           count(*) FILTER (WHERE a.hit AND NOT b.hit) AS only_a_right,
           count(*) FILTER (WHERE NOT a.hit AND b.hit) AS only_b_right,
           count(*) FILTER (WHERE NOT a.hit AND NOT b.hit) AS both_wrong,
           pow(only_a_right - only_b_right, 2) / nullif(only_a_right + only_b_right, 0) AS chi_square
    FROM latest a JOIN latest b ON a.incident_id = b.incident_id AND a.model_name < b.model_name
    GROUP BY 1, 2"""


def bootstrap_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's ROC AUC."""
    return compute_auc_intervals(read_predictions(spark, data_dir))


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged score with an arrest probability calibrated on its model's observed outcomes."""
    return recalibrate(
        read_predictions(spark, data_dir), new_scratch_path(spark, "recalibration")
    )
