"""Queries that replay the tables through the streaming monitors and return their final output.

A replay has three batches, and the job is stopped and resumed from its checkpoint between them.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.bundles import ModelRegistry
from riskloom.schemas import ARRIVAL_ORDER, MESSAGE_ID, OFFSET_ORDER
from riskloom.sources.replay import Replay
from riskloom.sources.tables import Tables
from riskloom.streaming import alert_joins, arrivals, monitors, sessions
from riskloom.workspace import scratch_path


def _replay_in_arrival_order(spark: SparkSession, data_dir: str) -> Replay:
    return Replay.in_order(Tables(spark, data_dir).messages(), ARRIVAL_ORDER)


def _replay_in_write_order(results: DataFrame, *columns: str) -> Replay:
    sort_keys = ("detected_at", "id")
    return Replay.in_order(results.select(*sort_keys, *columns), sort_keys)


def _replay_unordered(results: DataFrame, *columns: str) -> Replay:
    return Replay.in_any_order(results.select("id", *columns), ["id"])


def stream_kpi_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the dashboard KPIs incrementally as decisions and alerts arrive."""
    tables = Tables(spark, data_dir)
    transactions = _replay_unordered(tables.transactions(), "status", "risk_score")
    alerts = _replay_unordered(tables.alerts())
    job = monitors.kpi_monitor(
        transactions.stream(), alerts.stream(), scratch_path(spark, "kpis")
    )
    return job.replay(transactions, alerts)


def stream_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the risk histogram incrementally as decisions arrive."""
    transactions = _replay_unordered(
        Tables(spark, data_dir).transactions(), "status", "risk_score"
    )
    job = monitors.risk_band_monitor(
        transactions.stream(), scratch_path(spark, "bands")
    )
    return job.replay(transactions)


def stream_volume_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain counts and volumes in 10- and 30-second buckets over the full history."""
    transactions = _replay_in_write_order(
        Tables(spark, data_dir).transactions(), "amount"
    )
    job = monitors.volume_monitor(transactions.stream(), scratch_path(spark, "volumes"))
    return job.replay(transactions)


def stream_live_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the live model's decisions against the message labels, per hour."""
    bundle = ModelRegistry(spark, data_dir).live()
    messages = _replay_in_arrival_order(spark, data_dir)
    job = monitors.quality_monitor(
        messages.stream(), bundle, scratch_path(spark, "quality")
    )
    return job.replay(messages)


def stream_merchant_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per merchant in 10-minute event-time windows sliding every 5 minutes."""
    messages = _replay_in_arrival_order(spark, data_dir)
    job = monitors.merchant_monitor(messages.stream(), scratch_path(spark, "merchants"))
    return job.replay(messages)


def stream_customer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each customer's running totals and latest payment, regardless of arrival order."""
    messages = Replay.in_any_order(Tables(spark, data_dir).messages(), MESSAGE_ID)
    job = monitors.customer_monitor(messages.stream(), scratch_path(spark, "customers"))
    return job.replay(messages)


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's payments with a maximum gap of five minutes."""
    messages = _replay_in_arrival_order(spark, data_dir)
    job = sessions.session_tracker(messages.stream(), scratch_path(spark, "sessions"))
    return job.replay(messages)


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the message stream by dropping producer retries."""
    messages = _replay_in_arrival_order(spark, data_dir)
    job = arrivals.resend_filter(messages.stream(), scratch_path(spark, "resends"))
    return job.replay(messages).selectExpr(
        *MESSAGE_ID, "msg_time", "string(msg_key) AS msg_key"
    )


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag events more than ten minutes behind their partition's event time."""
    messages = Replay.in_order(Tables(spark, data_dir).messages(), OFFSET_ORDER)
    job = arrivals.late_event_flagger(
        messages.stream(), scratch_path(spark, "late-events")
    )
    return job.replay(messages)


def stream_watchlist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag live events whose account or device has a prior alert."""
    tables = Tables(spark, data_dir)
    output_dir = scratch_path(spark, "watchlist")
    job = alert_joins.watchlist_flagger(
        tables.message_stream(), tables.alerts(), output_dir
    )
    job.catch_up()
    return job.result()


def stream_alert_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each alert to its account's payments in the next ten minutes (stream-stream join)."""
    tables = Tables(spark, data_dir)
    alerts = _replay_in_write_order(tables.alerts(), "account_id")
    transactions = _replay_in_write_order(
        tables.transactions(), "account_id", "amount", "status"
    )
    output_dir = scratch_path(spark, "followups")
    job = alert_joins.followup_matcher(
        alerts.stream(), transactions.stream(), output_dir
    )
    return job.replay(alerts, transactions)
