"""Streaming deduplication and late-event detection, using state from earlier messages.

Per-key stateful operators would route a whole topic partition, or all duplicates of one message,
through a single task. These jobs instead process each micro-batch with skew-resistant batch
operators and store their state in a small table. The table is versioned by batch number so that a
retried batch starts from the same state.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import floor_to
from riskloom.functions.times import epoch_micros, to_micros, seconds_between
from riskloom.operators.groups import union_all
from riskloom.operators.messages import decode_timestamped_events
from riskloom.operators.ordering import max_before, with_running_totals
from riskloom.operators.topic_health import message_digest
from riskloom.schemas import MESSAGE_ID, MESSAGE_SCHEMA
from riskloom.sources.outputs import BatchTable
from riskloom.streaming.jobs import StreamJob
from riskloom.workspace import checkpointed


def resend_filter(
    messages: DataFrame,
    output_dir: str,
    dedup_window: timedelta = timedelta(minutes=10),
) -> StreamJob:
    """Drop messages that duplicate one received in the preceding ``dedup_window``.

    Dropped duplicates also count as earlier occurrences. Batches must arrive in ``msg_time``
    order. The state holds the digests seen within the window.
    """
    spark = messages.sparkSession
    window_micros = to_micros(dedup_window)
    output_table = BatchTable(spark, f"{output_dir}/messages", MESSAGE_SCHEMA)
    state_table = BatchTable(
        spark, f"{output_dir}/recent", "digest binary, micros bigint"
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        digests_df = batch_df.select(
            message_digest().alias("digest"),
            epoch_micros("msg_time").alias("micros"),
            *MESSAGE_ID,
        )
        # Only the first occurrence in each window-sized time bucket can be new. State rows from
        # earlier batches have no offset, so they sort first and match no message in the join.
        buckets_df = checkpointed(
            union_all(state_table.read_previous(batch_no), digests_df)
            .groupBy("digest", floor_to("micros", window_micros).alias("period"))
            .agg(
                F.min(F.struct("micros", *MESSAGE_ID)).alias("first"),
                F.max("micros").alias("micros"),
            )
        )
        previous_micros = F.lag("micros").over(
            Window.partitionBy("digest").orderBy("period")
        )
        new_ids_df = (
            buckets_df.withColumn("quiet", F.col("first.micros") - previous_micros)
            .where(F.col("quiet").isNull() | (F.col("quiet") > window_micros))
            .select("first.*")
        )
        output_table.append(
            batch_df.join(new_ids_df, list(MESSAGE_ID), "left_semi"), batch_no
        )
        latest = buckets_df.agg(F.max("micros")).scalar()
        state_table.write_once(
            batch_no, buckets_df.where(F.col("micros") >= latest - window_micros)
        )

    return StreamJob.of(
        messages, f"{output_dir}/checkpoint", process_batch, output_table.read
    )


def late_event_flagger(
    messages: DataFrame,
    output_dir: str,
    max_lateness: timedelta = timedelta(minutes=10),
) -> StreamJob:
    """Report events more than ``max_lateness`` behind their partition's event-time high-water mark.

    Batches must arrive in offset order within each partition. The state holds the maximum event
    time seen so far in each partition.
    """
    spark = messages.sparkSession
    output_table = BatchTable(
        spark,
        f"{output_dir}/late",
        "msg_partition bigint, msg_offset bigint, transaction_id string, event_at timestamp_ntz, "
        "high_mark timestamp_ntz, seconds_behind double",
    )
    state_table = BatchTable(
        spark, f"{output_dir}/marks", "msg_partition bigint, event_at timestamp_ntz"
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        # The previous batch's high-water mark has a null offset, so it sorts before every event.
        high_marks_df = with_running_totals(
            checkpointed(union_all(state_table.read_previous(batch_no), batch_df)),
            by=["msg_partition"],
            order=["msg_offset"],
            high_mark=max_before("event_at"),
        )
        lag_df = high_marks_df.withColumn(
            "seconds_behind", seconds_between("event_at", "high_mark")
        )
        output_table.append(
            lag_df.where(F.col("seconds_behind") > max_lateness.total_seconds()),
            batch_no,
        )
        state_table.write_once(
            batch_no,
            high_marks_df.groupBy("msg_partition").agg(
                F.max("event_at").alias("event_at")
            ),
        )

    events_df = decode_timestamped_events(messages, ["transaction_id"])
    events_df = events_df.select(*MESSAGE_ID, "transaction_id", "event_at")
    return StreamJob.of(
        events_df, f"{output_dir}/checkpoint", process_batch, output_table.read
    )
