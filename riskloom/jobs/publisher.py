"""Publish labelled CSV records as keyed JSON messages."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from riskloom.operators.events import build_events
from riskloom.operators.messages import encode_events
from riskloom.operators.ordering import number_rows
from riskloom.operators.records import csv_records
from riskloom.sources.topics import Topic

log = logging.getLogger(__name__)


def parse_numbered_records(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into records and assign a zero-based ``record_no`` in file and line order."""
    records, count = number_rows(
        csv_records(lines), ["file_id", "line_no"], "record_no", start=0
    )
    log.info("read %d records", count)
    return records


def publish(records: DataFrame, topic: Topic, event_time: datetime) -> None:
    """Send one message per record from :func:`parse_numbered_records`, with ``event_time`` set."""
    topic.send(encode_events(build_events(records, event_time)), event_time)
