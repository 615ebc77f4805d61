"""Streaming sessionization of customer events.

``session_window`` would send all of a customer's events to one task, and could count devices only
by collecting them into one row. Instead, an open session is stored as one row per device, and each
micro-batch merges its events into those rows with the batch session operator.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import finite_sum
from riskloom.functions.times import floor_time
from riskloom.operators.groups import union_all
from riskloom.operators.sessions import with_sessions
from riskloom.sources.outputs import BATCH_NO, BatchTable
from riskloom.streaming.jobs import StreamJob
from riskloom.streaming.monitors import DEFAULT_CLOCK_TOLERANCE, filter_by_clock_skew
from riskloom.workspace import checkpointed

_SESSION_KEY = ("customer_id", "session_start", "session_end")
_SESSION_KEY_SCHEMA = (
    "customer_id string, session_start timestamp_ntz, session_end timestamp_ntz"
)


def _aggregate_sessions(device_totals_df: DataFrame) -> DataFrame:
    return device_totals_df.groupBy(*_SESSION_KEY).agg(
        F.sum("event_count").alias("event_count"),
        F.count("device_id").alias("device_count"),
        F.sum("total_amount").alias("total_amount"),
    )


def session_tracker(
    messages: DataFrame,
    output_dir: str,
    gap: timedelta = timedelta(minutes=5),
    tolerance: timedelta = DEFAULT_CLOCK_TOLERANCE,
) -> StreamJob:
    """Group each customer's events into sessions with at most ``gap`` between consecutive events.

    The result includes both open and closed sessions. Batches must arrive in ``msg_time`` order.
    A session is closed and evicted from the state once no future event within ``tolerance`` of its
    arrival time could belong to it.
    """
    spark = messages.sparkSession
    state_table = BatchTable(
        spark,
        f"{output_dir}/parts",
        f"{_SESSION_KEY_SCHEMA}, device_id string, event_count bigint, total_amount double, "
        "is_closed boolean",
    )
    closed_table = BatchTable(
        spark,
        f"{output_dir}/closed",
        f"{_SESSION_KEY_SCHEMA}, event_count bigint, device_count bigint, total_amount double",
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        totals_df = checkpointed(
            batch_df.groupBy(
                "customer_id", "device_id", floor_time("event_at", gap).alias("at")
            ).agg(
                F.min("event_at").alias("first_at"),
                F.max("event_at").alias("last_at"),
                F.count("*").alias("event_count"),
                finite_sum("amount").alias("total_amount"),
                F.max("msg_time").alias("msg_time"),
            )
        )
        open_df = (
            state_table.read_previous(batch_no)
            .where("NOT is_closed")
            .withColumnsRenamed({"session_start": "first_at", "session_end": "last_at"})
        )
        close_cutoff = totals_df.agg(F.max("msg_time")).scalar() - F.lit(
            tolerance + gap
        )
        merged_df = (
            with_sessions(
                union_all(open_df, totals_df), "customer_id", gap, "first_at", "last_at"
            )
            .groupBy(*_SESSION_KEY, "device_id")
            .agg(*[F.sum(name).alias(name) for name in ("event_count", "total_amount")])
            .withColumn(
                "is_closed",
                F.coalesce(F.col("session_end") < close_cutoff, F.lit(False)),
            )
        )
        state_table.write_once(batch_no, merged_df)
        closed_table.append(
            _aggregate_sessions(state_table.read([batch_no]).where("is_closed")),
            batch_no,
        )

    def read_sessions() -> DataFrame:
        next_batch_no = closed_table.next_batch_no()
        open_df = state_table.read_previous(next_batch_no).where("NOT is_closed")
        return union_all(
            closed_table.read_range(0, next_batch_no).drop(BATCH_NO),
            _aggregate_sessions(open_df),
        )

    events_df = filter_by_clock_skew(
        messages, ["customer_id", "device_id", "amount"], tolerance
    )
    events_df = events_df.select(
        "customer_id", "device_id", "amount", "event_at", "msg_time"
    )
    return StreamJob.of(
        events_df, f"{output_dir}/checkpoint", process_batch, read_sessions
    )
