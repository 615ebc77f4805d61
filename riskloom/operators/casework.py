"""Alert triage for analysts: cases, a daily review queue, and approvals that need review."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.decisions import APPROVED, has_probability
from riskloom.functions.numbers import finite_sum, floor_to, is_finite
from riskloom.functions.times import epoch_micros, to_micros, seconds_between
from riskloom.operators.features import is_fraud, is_labelled
from riskloom.operators.groups import first_per_key, materialize_distinct_keys
from riskloom.operators.kpis import with_detected_day
from riskloom.operators.ordering import max_before, with_totals_as_of
from riskloom.operators.sessions import with_sessions
from riskloom.schemas import PAYMENT_KEY


def cases(alerts: DataFrame, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Sessionize each customer's alerts into cases, split by inactivity longer than ``gap``."""
    return (
        with_sessions(alerts, "customer_id", gap, "detected_at")
        .groupBy("customer_id", F.col("session_no").alias("case_no"))
        .agg(
            F.min("detected_at").alias("opened_at"),
            F.max("detected_at").alias("closed_at"),
            F.count("*").alias("alert_count"),
            F.count_distinct("transaction_id").alias("transaction_count"),
            F.count_distinct("device_id").alias("device_count"),
            F.max("risk_score").alias("max_risk"),
            finite_sum("amount").alias("total_amount"),
        )
    )


def summarize_daily_severity(alerts: DataFrame) -> DataFrame:
    """Aggregate alerts by day and stored alert level, with precision over the labelled alerts."""
    fraud_count = F.count_if(is_fraud())
    labelled_count = F.count_if(is_labelled())
    return (
        with_detected_day(alerts)
        .groupBy("detected_day", "alert_level")
        .agg(
            F.count("*").alias("alert_count"),
            finite_sum("amount").alias("total_amount"),
            fraud_count.alias("fraud_count"),
            F.try_divide(fraud_count, labelled_count).alias("precision_score"),
        )
    )


def build_review_queue(alerts: DataFrame, daily_limit: int = 10) -> DataFrame:
    """Return each day's top alerts by expected loss, deduplicating replayed alerts.

    Spark applies the ``row_number`` limit in every task before the shuffle, so a day's window
    partition receives only the top ``daily_limit`` rows from each task.
    """
    candidates = with_detected_day(
        alerts.where(is_finite("amount") & has_probability())
    ).select(
        *PAYMENT_KEY,
        "detected_day",
        F.col("id").alias("alert_id"),
        "alert_level",
        (F.col("amount") * F.col("fraud_probability")).alias("expected_loss"),
    )
    rank_window = Window.partitionBy("detected_day").orderBy(
        F.desc("expected_loss"), "alert_id"
    )
    return (
        first_per_key(candidates, PAYMENT_KEY, F.col("alert_id"))
        .select(
            "detected_day",
            F.row_number().over(rank_window).alias("rank_no"),
            "alert_id",
            "transaction_id",
            "alert_level",
            "expected_loss",
        )
        .where(F.col("rank_no") <= daily_limit)
    )


def find_approvals_after_alerts(
    transactions: DataFrame,
    alerts: DataFrame,
    lookback: timedelta = timedelta(hours=24),
) -> DataFrame:
    """As-of join approved payments to the customer's latest prior alert within ``lookback``."""
    as_of_key = ["customer_id", "detected_at"]
    deduplicated_alerts = (
        alerts.dropna(subset=as_of_key)
        .groupBy(*as_of_key)
        .agg(F.max(F.struct("detected_at", "id", "alert_level")).alias("alert"))
    )

    # Only payments in an alert's time bucket or the next can match, so prefiltering drops most rows.
    time_bucket = floor_to(epoch_micros("detected_at"), to_micros(lookback))
    candidate_buckets = F.explode(
        F.array(time_bucket, time_bucket + to_micros(lookback))
    ).alias("_period")
    alert_buckets = materialize_distinct_keys(alerts, "customer_id", candidate_buckets)
    approvals = (
        transactions.where(F.col("status") == APPROVED)
        .select("id", *as_of_key, "amount", "class_label", time_bucket.alias("_period"))
        .join(alert_buckets, ["customer_id", "_period"], "left_semi")
    )

    matched = with_totals_as_of(
        approvals,
        deduplicated_alerts,
        ["customer_id"],
        "detected_at",
        ["id"],
        latest=max_before("alert"),
    )
    return matched.select(
        "id",
        "customer_id",
        "amount",
        "class_label",
        F.col("latest.id").alias("alert_id"),
        F.col("latest.alert_level").alias("alert_level"),
        seconds_between("latest.detected_at", "detected_at").alias("seconds_after"),
    ).where(F.col("seconds_after") <= lookback.total_seconds())
