"""Message topics backed by Kafka, or by a directory when no broker is available."""

import re
import time
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.times import to_utc_ntz, time_literal
from riskloom.schemas import MESSAGE_SCHEMA, OFFSET_ORDER
from riskloom.sources.outputs import BatchTable

# Default topic name, partition count and maximum messages per detector micro-batch.
DEFAULT_TOPIC = "banking.transactions.raw"
DEFAULT_PARTITIONS = 3
DEFAULT_MAX_BATCH_SIZE = 500


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` connector in the session.

    ``read_tasks`` splits each batch across more tasks than the topic has partitions.
    """

    brokers: str
    name: str = DEFAULT_TOPIC
    starting_offsets: str = "latest"
    read_tasks: int | None = None
    retries: int = 5
    linger_ms: int = 10

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            "kafka.retries": str(self.retries),
            "kafka.linger.ms": str(self.linger_ms),
        }

    def read_options(self, batch_cap: int | None) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "maxOffsetsPerTrigger": batch_cap,
            "minPartitions": self.read_tasks,
        }
        return {name: str(value) for name, value in options.items() if value}

    def send(self, messages: DataFrame, timestamp: datetime) -> None:
        """Publish ``msg_key`` and ``msg_value``. Kafka assigns partition, offset and timestamp."""
        records = messages.selectExpr("msg_key AS key", "msg_value AS value")
        records.write.format("kafka").options(**self.write_options()).save()

    def stream(
        self, spark: SparkSession, batch_cap: int | None = DEFAULT_MAX_BATCH_SIZE
    ) -> DataFrame:
        """Stream new messages, at most ``batch_cap`` per micro-batch."""
        records = (
            spark.readStream.format("kafka")
            .options(**self.read_options(batch_cap))
            .load()
        )
        return from_kafka_records(records)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename and cast the Kafka connector's columns to match ``MESSAGE_SCHEMA``."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("long").alias("msg_partition"),
        to_utc_ntz("timestamp").alias("msg_time"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files.

    Streams read whole files, so batch size limits rely on ``file_messages``, the maximum number
    of messages per file. ``None`` means no limit. The value is persisted in the directory on
    first use and then applies to all producers and consumers.
    """

    path: str
    partitions: int = DEFAULT_PARTITIONS
    file_messages: int | None = DEFAULT_MAX_BATCH_SIZE

    def send(self, messages: DataFrame, timestamp: datetime) -> None:
        """Append messages in ``record_no`` order.

        Messages are partitioned by key hash. All partitions share one offset sequence, which
        avoids a shuffle but leaves gaps in each partition's offsets.
        """
        table = self._table(messages.sparkSession)
        max_offset_df = table.read().agg(F.max("msg_offset"))
        last_offset = max_offset_df.first()[0] if table.last_batch() else None
        first_offset = 0 if last_offset is None else last_offset + 1
        records = messages.withColumns(
            {
                "msg_offset": F.col("record_no") + first_offset,
                "msg_partition": F.pmod(F.xxhash64("msg_key"), F.lit(self.partitions)),
                "msg_time": time_literal(timestamp),
            }
        )
        self._append(records)

    def restore(self, messages: DataFrame) -> None:
        """Append previously stored messages, preserving their partition, offset and timestamp."""
        self._append(
            messages.repartitionByRange(*OFFSET_ORDER).sortWithinPartitions(
                *OFFSET_ORDER
            )
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages as a static DataFrame."""
        return self._table(spark).read()

    def stream(
        self, spark: SparkSession, batch_cap: int | None = DEFAULT_MAX_BATCH_SIZE
    ) -> DataFrame:
        """Stream all existing and future messages, at most ``batch_cap`` per micro-batch."""
        if not batch_cap:
            return self._table(spark).stream()
        messages_per_file = self._recorded_file_messages(spark)
        if not 0 < messages_per_file <= batch_cap:
            raise ValueError(
                f"a cap of {batch_cap} needs files of at most as many messages"
            )
        return self._table(spark).stream(
            maxFilesPerTrigger=batch_cap // messages_per_file
        )

    def _append(self, df: DataFrame) -> None:
        table = self._table(df.sparkSession)
        limit = self._recorded_file_messages(table.spark)
        with table.new_batch(table.next_batch_no()) as staging:
            table.conformed(df).write.option("maxRecordsPerFile", limit).parquet(
                staging.path
            )
            # Streams order files by modification time, but tasks can finish in any order.
            mtime_ms = 0
            for name in sorted(staging.names("part-*"), key=_parse_task_and_file_no):
                mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
                (staging / name).set_modified(mtime_ms)

    def _recorded_file_messages(self, spark: SparkSession) -> int:
        metadata_file = self._table(spark).folder / "_file-messages"
        if not metadata_file.exists():
            metadata_file.write_text(str(self.file_messages or 0))
        return int(metadata_file.read_text())

    def _table(self, spark: SparkSession) -> BatchTable:
        return BatchTable(spark, self.path, MESSAGE_SCHEMA)


def _parse_task_and_file_no(name: str) -> list[int]:
    return list(map(int, re.match(r"part-(\d+)-.*[-.]c(\d+)\.", name).groups()))


type Topic = KafkaTopic | FolderTopic
