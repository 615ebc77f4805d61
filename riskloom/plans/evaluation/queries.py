"""Queries that evaluate the stored predictions."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.trainer import choose_threshold
from riskloom.models.companions import calibrate_scores
from riskloom.operators import evaluation
from riskloom.operators.drift import compute_daily_score_drift
from riskloom.operators.sketches import estimate_auc
from riskloom.sources.tables import Tables
from riskloom.workspace import scratch_path


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_labelled_predictions(
        Tables(spark, data_dir).transactions()
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix at the evaluation threshold."""
    return evaluation.compute_confusion_matrix(_load_predictions(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support, with averages and overall accuracy."""
    return evaluation.build_classification_report(_load_predictions(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per transaction type in one pass, to within 0.002."""
    return estimate_auc(_load_predictions(spark, data_dir), ["transaction_type"])


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report detected fraud, missed fraud and blocked payments per serving threshold (0-100%)."""
    return evaluation.sweep_thresholds(_load_predictions(spark, data_dir))


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the threshold with the best F1 to a threshold file and return its metrics."""
    threshold_file = f"{scratch_path(spark, 'threshold')}/threshold.json"
    return choose_threshold(_load_predictions(spark, data_dir), threshold_file)


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean predicted probability with the observed fraud rate in ten bins."""
    return evaluation.compute_calibration_bins(_load_predictions(spark, data_dir))


def calibrate_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each risk score to a calibrated fraud rate."""
    return calibrate_scores(Tables(spark, data_dir).transactions())


def score_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each day's risk band drift against the preceding week. Does not require labels."""
    return compute_daily_score_drift(Tables(spark, data_dir).transactions())
