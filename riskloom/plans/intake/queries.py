"""Queries on delivered CSV files and on the message topic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.jobs.landing import land_and_load, quarantine_messages
from riskloom.jobs.publisher import parse_numbered_records, publish
from riskloom.operators.features import feature_array
from riskloom.operators.messages import decode_messages
from riskloom.operators.records import Delivery
from riskloom.operators.topic_health import field_completeness, audit_partitions
from riskloom.plans import DEFAULT_CLOCK
from riskloom.schemas import EVENT_FIELDS, EVENT_TEXTS, LABEL, MESSAGE_ID
from riskloom.sources.tables import Tables
from riskloom.sources.topics import FolderTopic
from riskloom.workspace import scratch_path


def land_raw_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the delivered CSV files as text and load their records, quarantining invalid lines."""
    return land_and_load(
        Tables(spark, data_dir).csv_lines(), scratch_path(spark, "landing")
    )


def csv_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header validity and the number of loadable lines for each delivered file."""
    return Delivery.of_lines(Tables(spark, data_dir).csv_lines(spread=True)).report()


def publish_event_messages(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Publish every CSV record as a keyed JSON event, then read back and decode the messages."""
    topic = FolderTopic(scratch_path(spark, "topic"), file_messages=None)
    publish(
        parse_numbered_records(Tables(spark, data_dir).csv_lines(spread=True)),
        topic,
        clock,
    )
    return decode_messages(topic.read(spark)).select(
        F.col("msg_key").cast("string"),
        F.col("msg_value").cast("string"),
        *[name for name in EVENT_TEXTS if name != "location_name"],
        feature_array().alias("features"),
        LABEL,
    )


def decode_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into its 40 typed event fields, with nulls for unparseable values."""
    messages = Tables(spark, data_dir).messages(spread=True)
    return decode_messages(messages).select(*MESSAGE_ID, *EVENT_FIELDS)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the messages that the detector drops, recording the cause for each."""
    messages = Tables(spark, data_dir).messages(spread=True)
    return quarantine_messages(messages, scratch_path(spark, "quarantine")).select(
        *MESSAGE_ID, "transaction_id", "cause", "bad_features", "value_bytes"
    )


def message_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily missing-value rate for each event field."""
    return field_completeness(Tables(spark, data_dir).messages(spread=True))


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load, offset gaps and duplicate messages for each topic partition."""
    return audit_partitions(Tables(spark, data_dir).messages())
