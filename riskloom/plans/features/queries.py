"""Queries that profile, split and scale the labelled table."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.moments import compute_correlations
from riskloom.models.scaler import (
    Scaler,
    load_scaler,
    save_scaler,
    compute_scaler_statistics,
)
from riskloom.operators import profiling
from riskloom.operators.drift import compute_feature_drift
from riskloom.operators.features import filter_training_rows
from riskloom.operators.messages import decode_messages
from riskloom.operators.records import csv_records
from riskloom.schemas import FEATURES, LABEL
from riskloom.sources.tables import Tables
from riskloom.workspace import scratch_path


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total row count, usable row count and balancing weight for each class."""
    return profiling.compute_class_balance(Tables(spark, data_dir).history())


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the feature scaler on all usable rows, save it, and return the reloaded statistics."""
    output_dir = scratch_path(spark, "scaler")
    save_scaler(
        compute_scaler_statistics(
            filter_training_rows(Tables(spark, data_dir).history())
        ),
        output_dir,
    )
    return load_scaler(spark, output_dir)


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize newly delivered records with a scaler fitted on the history only."""
    tables = Tables(spark, data_dir)
    scaled = (
        Scaler.fit(filter_training_rows(tables.history()))
        .scaled_features()
        .alias("scaled_features")
    )
    return csv_records(tables.csv_lines(spread=True)).select(
        "file_id", "line_no", scaled, LABEL
    )


def feature_profile_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's missing values, range, central tendency and dispersion by class."""
    return profiling.profile_by_class(Tables(spark, data_dir).history(spread=True))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among all features and the label."""
    return compute_correlations(filter_training_rows(Tables(spark, data_dir).history()))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the history and the messages."""
    tables = Tables(spark, data_dir)
    live_events = decode_messages(tables.messages(spread=True), FEATURES)
    return compute_feature_drift(tables.history(spread=True), live_events)


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and frauds in up to 256 approximately equal-frequency bins per feature."""
    training_df = filter_training_rows(Tables(spark, data_dir).history(spread=True))
    return profiling.equal_frequency_bins(training_df)
