"""Tests for the detector across batches, failures and restarts. All messages are synthetic."""

import time

import pytest
from riskloom.schemas import MESSAGE_SCHEMA
from riskloom.sources.outputs import BatchTable
from riskloom.sources.topics import FolderTopic
from tests import samples
from tests.samples import amount_bundle, event_json

SMALL = event_json(Amount=5)
LARGE = event_json(Amount=500)


@pytest.fixture
def topic(spark, folder):
    return BatchTable(spark, f"{folder}/topic", MESSAGE_SCHEMA)


def send(topic, *payloads):
    batch_no = topic.next_batch_no()
    topic.write_once(
        batch_no, samples.messages(topic.spark, payloads, 100 * batch_no).coalesce(1)
    )


def test_stream_raises_when_topic_file_exceeds_batch_cap(spark, folder):
    FolderTopic(folder, file_messages=None).restore(
        samples.messages(spark, [SMALL] * 3)
    )
    with pytest.raises(ValueError, match="a cap of 2"):
        FolderTopic(folder, file_messages=2).stream(spark, batch_cap=2)
