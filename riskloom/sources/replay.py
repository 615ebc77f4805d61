"""Replay a static table as a stream, to backfill a streaming job or test it on historical data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.sources.folders import Location
from riskloom.workspace import scratch_path, task_count

DEFAULT_REPLAY_BATCHES = 3
_ROWS_PER_TASK = 10_000
_SAMPLES_PER_BATCH = 300


class Replay:
    """Split a table's rows, unchanged, into batches and feed them to a file stream one at a time.

    Each batch spans multiple files so that the cluster can write and read it in parallel.
    """

    def __init__(self, df: DataFrame, batch_no: Column, batch_size: int):
        """``batch_no`` assigns each row to a batch of approximately ``batch_size`` rows."""
        self.spark = df.sparkSession
        self.tasks = task_count(self.spark, batch_size, _ROWS_PER_TASK)
        base_dir = Location(self.spark, scratch_path(self.spark, "replay"))
        self._waiting = base_dir / "waiting"
        self._delivered = base_dir / "delivered"
        self._delivered.make_folder()

        staged = df.withColumn("delivery", batch_no)
        self._schema = staged.drop("delivery").schema
        # The row count per task is an estimate, so leave headroom to avoid splitting files.
        max_records_per_file = math.ceil(1.25 * batch_size / self.tasks)
        writer = staged.write.option("maxRecordsPerFile", max_records_per_file)
        writer.partitionBy("delivery").parquet(self._waiting.path)
        if not self.waiting():
            # Write one batch even for an empty table, so that jobs publish their empty totals.
            staged.drop("delivery").write.parquet(f"{self._waiting.path}/delivery=0")

    @classmethod
    def in_any_order(
        cls,
        df: DataFrame,
        key: Sequence[str],
        num_batches: int = DEFAULT_REPLAY_BATCHES,
    ) -> "Replay":
        """Hash-partition the rows into batches by ``key``."""
        batch_no = F.pmod(F.xxhash64(*key), F.lit(num_batches))
        return cls(df, batch_no, math.ceil(df.count() / num_batches))

    @classmethod
    def in_order(
        cls,
        df: DataFrame,
        order_by: Sequence[str],
        num_batches: int = DEFAULT_REPLAY_BATCHES,
    ) -> "Replay":
        """Range-partition into similarly sized batches by ``order_by``, which must be unique."""
        key = F.struct(*order_by)
        boundary_flags = [
            (key >= bound).cast("int")
            for bound in _estimate_batch_boundaries(df, order_by, num_batches)
        ]
        return cls(
            df, sum(boundary_flags, F.lit(0)), math.ceil(df.count() / num_batches)
        )

    @classmethod
    def in_two(cls, df: DataFrame, condition: Column) -> "Replay":
        """Assign rows matching ``condition`` to batch 1 and all other rows to batch 0."""
        return cls(df, F.when(condition, 1).otherwise(0), df.count())

    def stream(self) -> DataFrame:
        """Read the delivered batches as a stream."""
        reader = self.spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._delivered.path)

    def waiting(self) -> list[int]:
        """Return the pending batch numbers."""
        return self._waiting.numbered("delivery")

    def deliver(self) -> None:
        """Move the next pending batch, if any, into the stream's source directory."""
        for batch_no in self.waiting()[:1]:
            name = f"delivery={batch_no}"
            (self._waiting / name).rename_to(self._delivered / name)


def _estimate_batch_boundaries(
    df: DataFrame, order_by: Sequence[str], num_batches: int
) -> list[Column]:
    """Return the lower-bound key of each batch after the first.

    Bounds are estimated from a key sample, as in range partitioning, without shuffling the table.
    """
    keys = df.select(*order_by)
    sample = keys.orderBy(F.xxhash64(*order_by)).limit(_SAMPLES_PER_BATCH * num_batches)
    # Round-trip through strings, because ``lit`` would add a time zone to timestamp_ntz values.
    rows = (
        sample.orderBy(*order_by)
        .select([F.col(c).cast("string") for c in order_by])
        .collect()
    )
    bounds = [rows[len(rows) * i // num_batches] for i in range(1, num_batches) if rows]
    return [
        F.struct(*map(F.lit, bound)).cast(keys.schema.simpleString())
        for bound in bounds
    ]
