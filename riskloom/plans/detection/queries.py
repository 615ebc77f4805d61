"""Queries that score payments with the saved models."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.decisions import predicted_label
from riskloom.functions.times import time_literal
from riskloom.jobs.end_to_end import run_all
from riskloom.models.bundles import ModelRegistry
from riskloom.models.companions import with_anomaly_score
from riskloom.models.explanations import rejection_reasons
from riskloom.models.scoring import with_decisions
from riskloom.operators.features import filter_complete_rows
from riskloom.operators.kpis import risk_histogram, compute_kpi_totals
from riskloom.operators.messages import decode_complete_events, decode_messages
from riskloom.plans import DEFAULT_CLOCK
from riskloom.schemas import (
    ALERT_SCHEMA,
    ARRIVAL_ORDER,
    COMPONENTS,
    LABEL,
    MESSAGE_ID,
    PAYMENT_KEY,
    TRANSACTION_SCHEMA,
)
from riskloom.sources.replay import Replay
from riskloom.sources.tables import Tables
from riskloom.sources.topics import DEFAULT_MAX_BATCH_SIZE, FolderTopic
from riskloom.streaming.drills import run_recovery_drill
from riskloom.workspace import scratch_path, task_count


def train_publish_detect_report(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Train on the CSV files, publish them, run detection, and count rows per class and stage."""
    lines = Tables(spark, data_dir).csv_lines(spread=True)
    return run_all(lines, scratch_path(spark, "system"), clock)


def score_history_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-score the labelled history with the live model, matching the streaming decisions."""
    history = filter_complete_rows(Tables(spark, data_dir).history(spread=True))
    return with_decisions(history, ModelRegistry(spark, data_dir).live()).select(
        "row_id",
        "fraud_probability",
        "risk_score",
        "status",
        "alert_level",
        predicted_label("fraud_probability").alias("predicted_label"),
    )


def message_risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic with the live model and count events per risk band, persisting nothing."""
    events = decode_complete_events(Tables(spark, data_dir).messages(spread=True))
    scored = with_decisions(events, ModelRegistry(spark, data_dir).live())
    return risk_histogram(compute_kpi_totals(scored))


def explain_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing features for each rejected event."""
    events = decode_complete_events(Tables(spark, data_dir).messages(spread=True))
    return rejection_reasons(events, ModelRegistry(spark, data_dir).live())


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each event's deviation from past legitimate payments, regardless of its label."""
    tables = Tables(spark, data_dir)
    events = decode_messages(
        tables.messages(spread=True), ["transaction_id", *COMPONENTS]
    )
    scored = with_anomaly_score(events, tables.history())
    return scored.select(*MESSAGE_ID, "transaction_id", "anomaly_score")
