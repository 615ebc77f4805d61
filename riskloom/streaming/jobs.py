"""Helpers for building, running and replaying streaming jobs and reading their output."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.functions.times import format_duration
from riskloom.operators.groups import Merge
from riskloom.sources.outputs import BatchTable, KeyedTable
from riskloom.sources.replay import Replay
from riskloom.sources.totals import TotalsTable

DEFAULT_INTERVAL = timedelta(seconds=3)

type BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamJob:
    """A stream with its sink and checkpoint. ``result`` reads the output written so far."""

    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    @classmethod
    def of(
        cls,
        stream_df: DataFrame,
        checkpoint_dir: str,
        process_batch: BatchHandler,
        read_result: Callable[[], DataFrame],
        mode: str = "append",
    ) -> "StreamJob":
        """Create a job that passes each batch to ``process_batch``, which must be idempotent."""
        writer = stream_df.writeStream.outputMode(mode).option(
            "checkpointLocation", checkpoint_dir
        )
        return cls(writer.foreachBatch(process_batch), read_result)

    def start(self, interval: timedelta = DEFAULT_INTERVAL) -> StreamingQuery:
        """Run from the checkpoint until stopped, triggering one batch per ``interval``."""
        return self.writer.trigger(processingTime=format_duration(interval)).start()

    def catch_up(self) -> None:
        """Resume from the checkpoint, process all available input, then stop."""
        self.writer.trigger(availableNow=True).start().awaitTermination()

    def replay(self, *replays: Replay) -> DataFrame:
        """Run the job over the replayed inputs and return the final result.

        The job stops after each input batch and resumes from its checkpoint for the next.
        """
        settings = {
            # Unlike shuffle partitions, state partitions cannot be coalesced, so size them now.
            "spark.sql.shuffle.partitions": max(replay.tasks for replay in replays),
            # The next input batch evicts expired state, so no-data batches are unnecessary.
            "spark.sql.streaming.noDataMicroBatches.enabled": False,
        }
        with _session_settings(replays[0].spark, settings):
            while any(replay.waiting() for replay in replays):
                for replay in replays:
                    replay.deliver()
                self.catch_up()
        return self.result()


@contextmanager
def _session_settings(
    spark: SparkSession, settings: Mapping[str, int | bool]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _with_state_commit(table: BatchTable, write: BatchHandler) -> BatchHandler:
    """Wrap ``write`` to send already written batches to the noop sink.

    A retried batch needs no second write, but Spark commits its state only if it is computed.
    """

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        if table.has_batch(batch_no):
            batch_df.write.format("noop").mode("append").save()
        else:
            write(batch_df, batch_no)

    return process_batch


def build_snapshot_job(totals_df: DataFrame, output_dir: str) -> StreamJob:
    """Snapshot a small aggregate in full after every batch. The result is the latest snapshot."""
    snapshots = BatchTable(
        totals_df.sparkSession, f"{output_dir}/published", totals_df.schema
    )
    write = _with_state_commit(
        snapshots, lambda df, batch_no: snapshots.write_once(batch_no, df)
    )

    def read_latest() -> DataFrame:
        return snapshots.read(snapshots.last_batch())

    return StreamJob.of(
        totals_df, f"{output_dir}/checkpoint", write, read_latest, "complete"
    )


def build_upsert_job(
    totals_df: DataFrame, key_cols: Sequence[str], output_dir: str
) -> StreamJob:
    """Upsert the new and changed rows of an aggregate into a table after every batch."""
    table = KeyedTable(
        totals_df.sparkSession, f"{output_dir}/table", totals_df.schema, key_cols
    )
    write = _with_state_commit(table.changes, table.upsert)
    return StreamJob.of(
        totals_df, f"{output_dir}/checkpoint", write, table.read, "update"
    )


def build_totals_job(
    df: DataFrame,
    key_cols: Sequence[str],
    output_dir: str,
    period: timedelta,
    **merges: Merge,
) -> StreamJob:
    """Merge every batch's rows into a :class:`TotalsTable`, exactly once."""
    table = TotalsTable(
        df.sparkSession, f"{output_dir}/table", df.schema, key_cols, period, merges
    )
    return StreamJob.of(df, f"{output_dir}/checkpoint", table.add, table.read)


def build_append_job(df: DataFrame, output_dir: str) -> StreamJob:
    """Append finalized rows to a table, exactly once."""
    table = BatchTable(df.sparkSession, f"{output_dir}/table", df.schema)
    write = _with_state_commit(table, table.append)
    return StreamJob.of(df, f"{output_dir}/checkpoint", write, table.read)
