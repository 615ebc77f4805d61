"""Streaming aggregates over decisions and messages.

Each task pre-aggregates its rows before the shuffle, so a hot merchant, customer or time bucket
shuffles only one row per task. Time-bucketed totals are stored in tables and need no watermark:
every row is counted in its bucket, regardless of its age or lateness.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import explode_structs, named_struct
from riskloom.functions.decisions import REJECTED, has_status
from riskloom.functions.numbers import finite_or_null, finite_sum, number_or_zero
from riskloom.functions.times import floor_time, seconds_between
from riskloom.models.bundles import ModelBundle
from riskloom.models.scoring import with_decisions
from riskloom.operators.kpis import KPI_FIGURES, risk_histogram, compute_kpi_totals
from riskloom.operators.messages import (
    decode_complete_events,
    decode_timestamped_events,
)
from riskloom.schemas import LABEL, MESSAGE_ID
from riskloom.streaming.jobs import (
    StreamJob,
    build_totals_job,
    build_snapshot_job,
    build_upsert_job,
)

# Maximum clock skew between producer and broker for an event time to be considered valid.
DEFAULT_CLOCK_TOLERANCE = timedelta(hours=1)
_HOUR = timedelta(hours=1)
_DAY = timedelta(days=1)


def filter_by_clock_skew(
    messages: DataFrame, fields: list[str], tolerance: timedelta
) -> DataFrame:
    """Return events whose event time and arrival time differ by at most ``tolerance``."""
    delay = seconds_between("event_at", "msg_time")
    return decode_timestamped_events(messages, fields).where(
        F.abs(delay) <= tolerance.total_seconds()
    )


def kpi_monitor(
    transactions: DataFrame, alerts: DataFrame, output_dir: str
) -> StreamJob:
    """Publish the dashboard KPIs after every batch."""
    return build_snapshot_job(
        compute_kpi_totals(transactions, alerts).select(*KPI_FIGURES), output_dir
    )


def risk_band_monitor(transactions: DataFrame, output_dir: str) -> StreamJob:
    """Publish the histogram of the six risk bands after every batch."""
    return build_snapshot_job(
        risk_histogram(compute_kpi_totals(transactions)), output_dir
    )


def volume_monitor(
    transactions: DataFrame, output_dir: str, bucket_seconds: tuple[int, ...] = (10, 30)
) -> StreamJob:
    """Aggregate transaction count and volume by ``detected_at`` bucket, for each bucket width."""
    buckets = explode_structs(
        named_struct(
            bucket_seconds=F.lit(seconds),
            time_bucket=floor_time("detected_at", timedelta(seconds=seconds)),
        )
        for seconds in bucket_seconds
    )
    metrics_df = transactions.where(F.col("detected_at").isNotNull()).select(
        buckets,
        F.expr("1L AS transaction_count"),
        number_or_zero("amount").alias("transaction_volume"),
    )
    return build_totals_job(
        metrics_df, ["time_bucket", "bucket_seconds"], output_dir, _DAY
    )


def quality_monitor(
    messages: DataFrame, bundle: ModelBundle, output_dir: str
) -> StreamJob:
    """Track a model's confusion matrix and mean fraud probability by hour of arrival."""
    is_rejected = has_status(REJECTED)
    is_fraud, is_legit = (F.col(LABEL).eqNullSafe(label) for label in (1, 0))
    outcomes = {
        "tp": is_fraud & is_rejected,
        "fp": is_legit & is_rejected,
        "fn": is_fraud & ~is_rejected,
        "tn": is_legit & ~is_rejected,
        "unlabelled_count": ~is_fraud & ~is_legit,
    }
    df = with_decisions(
        decode_complete_events(messages.dropna(subset="msg_time"), [LABEL]), bundle
    )
    df = df.select(
        floor_time("msg_time", _HOUR).alias("msg_hour"),
        *[condition.cast("bigint").alias(name) for name, condition in outcomes.items()],
        F.col("fraud_probability").alias("probability_sum"),
    )
    job = build_totals_job(df, ["msg_hour"], output_dir, _DAY)
    mean = (F.col("probability_sum") / sum(map(F.col, outcomes))).alias(
        "mean_probability"
    )
    return replace(job, result=lambda: job.result().select("msg_hour", *outcomes, mean))


def merchant_monitor(
    messages: DataFrame,
    output_dir: str,
    length: timedelta = timedelta(minutes=10),
    slide: timedelta = timedelta(minutes=5),
    tolerance: timedelta = DEFAULT_CLOCK_TOLERANCE,
) -> StreamJob:
    """Aggregate event counts and amounts per merchant over sliding event-time windows."""
    if length % slide:
        raise ValueError("the length of a window must be a multiple of its slide")
    starts = [
        floor_time("event_at", slide) - F.lit(i * slide) for i in range(length // slide)
    ]
    events_df = filter_by_clock_skew(messages, ["merchant_id", "amount"], tolerance)
    metrics_df = events_df.where(F.col("merchant_id").isNotNull()).select(
        "merchant_id",
        F.explode(F.array(*starts)).alias("window_start"),
        F.expr("1L AS event_count"),
        F.coalesce(finite_or_null("amount"), F.lit(0.0)).alias("total_amount"),
        finite_or_null("amount").alias("max_amount"),
    )
    return build_totals_job(
        metrics_df, ["window_start", "merchant_id"], output_dir, _HOUR, max_amount=F.max
    )


def customer_monitor(messages: DataFrame, output_dir: str) -> StreamJob:
    """Track each customer's running totals and latest payment by event time, including late data.

    The state is one row per customer and never expires; on a cluster, use the RocksDB state store.
    """
    events_df = decode_timestamped_events(
        messages, ["transaction_id", "customer_id", "device_id", "amount"]
    )
    latest_event = F.max(
        F.struct("event_at", *MESSAGE_ID, "transaction_id", "device_id")
    )
    totals_df = (
        events_df.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("event_count"),
            finite_sum("amount").alias("total_amount"),
            F.min("event_at").alias("first_event_at"),
            latest_event["event_at"].alias("last_event_at"),
            latest_event["transaction_id"].alias("last_transaction_id"),
            latest_event["device_id"].alias("last_device_id"),
        )
    )
    return build_upsert_job(totals_df, ["customer_id"], output_dir)
