"""Queries for training models and comparing saved models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.trainer import train
from riskloom.models import companions
from riskloom.models.bundles import ModelRegistry
from riskloom.models.explanations import permutation_importance
from riskloom.operators.features import filter_training_rows
from riskloom.schemas import ARRIVAL_ORDER, LABEL, MESSAGE_ID
from riskloom.sources.replay import Replay
from riskloom.sources.tables import Tables
from riskloom.workspace import scratch_path


def _load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_training_rows(Tables(spark, data_dir).history())


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the 200-tree model; return its hold-out set predictions."""
    evaluation = train(Tables(spark, data_dir).history(), scratch_path(spark, "model"))
    return evaluation.read("predictions")


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class-weighted logistic regression coefficients as an interpretable baseline."""
    return companions.fit_logistic_regression(_load_training_rows(spark, data_dir))


def cluster_fraud_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group confirmed fraud cases into four clusters."""
    return companions.cluster_frauds(Tables(spark, data_dir).history())


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by permutation importance, measured as the drop in the live model's ROC AUC."""
    bundle = ModelRegistry(spark, data_dir).live()
    return permutation_importance(_load_training_rows(spark, data_dir), bundle)
