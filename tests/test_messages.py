"""Tests for message encoding, decoding and transport. The malformed messages are synthetic."""

import json
import math
from collections import Counter
from datetime import UTC
from random import Random

import pytest
from pyspark.sql import functions as F

from riskloom.operators.events import TRANSACTION_TYPES, build_events
from riskloom.operators.messages import decode_messages
from riskloom.plans.intake.queries import publish_event_messages
from riskloom.plans.sql import load_sql
from riskloom.schemas import FEATURES, MESSAGE_SCHEMA
from riskloom.sources.tables import small_table
from riskloom.sources.topics import FolderTopic, KafkaTopic, from_kafka_records
from tests import samples
from tests.compare import assert_same_rows, connect_duckdb

WELL_FORMED = {
    b"{}": (None, None, None),
    b'{"channel":7,"V1":1.5,"Class":1}': ("7", 1.5, 1),
    b' {"channel":"a}\\u00e9",\n"V1":1e3,"Class":-1} ': ("a}é", 1000.0, -1),
    b'{"channel":{"a": [1]},"V1":"1.5","Class":1.0}': ('{"a":[1]}', None, None),
    b'{"channel":true,"V1":true,"Class":"1"}': ("true", None, None),
    b'{"V1":Infinity,"channel":"INF"}': ("INF", math.inf, None),
    b'{"V1":-Infinity}': (None, -math.inf, None),
    b'{"V1":NaN}': (None, math.nan, None),
    b'{"V1":"Infinity"}': (None, None, None),
    b'{"V1":"NaN"}': (None, None, None),
    b'{"v1":1,"inner":{"V1":2},"_corrupt":"x","Class":0}': (None, None, 0),
    b'{"V1":1,"V1":2}': (None, 2.0, None),
    b'{"V1":"x","V1":2,"channel":":"}': (":", 2.0, None),
    b'{"V1":1,"V1":"1","Class":1,"Class":3000000000}': (None, None, None),
    b'{"V1":1,"V1":null}': (None, None, None),
}
MALFORMED = [
    *[
        None,
        b"",
        b" ",
        b"null",
        b"7}",
        b"null }",
        b'"text"',
        b'[{"V1":1}]',
        b"{'V1':1}",
    ],
    *[b'{"V1":1} x', b'{"V1":1}]', b'{"V1":1},{}]', b'{"V1":1}{"V1":2}', b'{"V1":1,}'],
    *[b'{"channel":"a","V1":1', b'{"V1":01}', b'{"V1":+INF}', b'{"channel":"\xff"}'],
]


def test_decoding_is_strict(spark):
    messages_df = samples.messages(spark, [*WELL_FORMED, *MALFORMED]).select(
        "msg_value"
    )
    expected = [(payload, *fields, True) for payload, fields in WELL_FORMED.items()]
    expected += [(payload, None, None, None, False) for payload in MALFORMED]
    assert_same_rows(
        decode_messages(messages_df, ["channel", "v1", "class_label"]), expected
    )


def reference_decode(payload: bytes) -> tuple:
    try:
        event = json.loads(payload)
    except ValueError:
        event = None
    if not isinstance(event, dict):
        return None, None, None, False
    features = [event.get(name) for name in ("V1", "V2")]
    label = event.get("Class")
    return (
        *[float(value) if type(value) in (int, float) else None for value in features],
        label if type(label) is int and -(2**31) <= label < 2**31 else None,
        True,
    )


def test_decoding_fuzzed_messages_matches_python_reference(spark):
    rng = Random(7)
    fragments = [
        *'{}[]":, \n\\-+.e01',
        "NaN",
        "Infinity",
        "null",
        '"V1":',
        '"Class":',
        '"NaN"',
        "",
    ]
    keys = ['"V1"', '"V2"', '"Class"', '"v1"', '"x:"']
    literals = [
        "1",
        "-2.5",
        "1e2",
        "NaN",
        "-Infinity",
        "null",
        "true",
        '"1"',
        '"NaN"',
        '":"',
    ]
    literals += ['"}"', '""', "[1]", '{"V1":3}', "4294967296"]

    def make_fuzzed_payload() -> bytes:
        members = [(rng.choice(keys), ":", rng.choice(literals), ",") for _ in range(4)]
        tokens = ["{", *[token for member in members for token in member][:-1], "}"]
        for _ in range(rng.randint(0, 2)):
            position = rng.randint(0, len(tokens))
            tokens[position : position + rng.randint(0, 2)] = [rng.choice(fragments)]
        return "".join(tokens).encode()

    payloads = {make_fuzzed_payload() for _ in range(20_000)}
    messages_df = samples.messages(spark, payloads).select("msg_value").repartition(4)
    expected = [(payload, *reference_decode(payload)) for payload in payloads]
    assert sum(row[-1] for row in expected) > 500
    assert_same_rows(
        decode_messages(messages_df, ["v1", "v2", "class_label"]), expected
    )


def test_published_messages_match_source_records_in_order(spark, awkward_dir):
    records = sorted(
        connect_duckdb(awkward_dir).sql(load_sql("csv_records")).fetchall()
    )
    published = sorted(publish_event_messages(spark, awkward_dir).collect())
    assert len(published) == len(records) > 20
    for record_no, (message, (_, _, features, label)) in enumerate(
        zip(published, records)
    ):
        event = json.loads(message.msg_value)
        assert len(event) == 39
        assert message.msg_key == event["transaction_id"] == f"TXN_{record_no:08d}"
        assert [event[name] for name in samples.CSV_HEADER] == [*features, label]
        assert (message.features, message.class_label) == (features, label)
        assert (event["channel"], event["event_time"]) == (
            "mobile",
            "2025-05-24T00:00:00",
        )
    assert sorted(publish_event_messages(spark, awkward_dir).collect()) == published


def test_entity_ids_cycle_and_random_fields_are_uniform(spark):
    start, count = 99_950_000, 100_000
    records_df = spark.range(start, start + count).toDF("record_no")
    records_df = records_df.withColumns(
        dict.fromkeys([*FEATURES, "class_label"], F.lit(0))
    )
    events = (
        build_events(records_df, samples.CLOCK).drop(*FEATURES).toArrow().to_pylist()
    )
    for event in events[::997]:
        record_no = event["record_no"]
        assert event["transaction_id"] == f"TXN_{record_no}"
        assert event["customer_id"] == f"CUS_{100000 + record_no % 5000}"
        assert event["account_id"] == f"ACC_{200000 + record_no % 5000}"
        assert event["device_id"] == f"DEV_{300000 + record_no % 3000}"
    type_counts = Counter(event["transaction_type"] for event in events)
    assert type_counts == pytest.approx(
        dict.fromkeys(TRANSACTION_TYPES, count / 5), rel=0.03
    )
    merchants = sorted({event["merchant_id"] for event in events})
    assert (merchants[0], merchants[-1]) == ("MER_1000", "MER_9999")


def test_folder_topic_partitions_by_key_with_increasing_offsets(spark, folder):
    outgoing_df = spark.range(60).selectExpr(
        "id AS record_no",
        "binary(string(id % 20)) AS msg_key",
        "binary('{}') AS msg_value",
    )
    topic = FolderTopic(folder, file_messages=4)
    topic.send(outgoing_df, samples.START)
    topic.send(outgoing_df, samples.CLOCK)
    stored = (
        topic.read(spark)
        .withColumn("file", F.input_file_name())
        .sort("msg_offset")
        .collect()
    )
    assert [row.msg_offset for row in stored] == list(range(120))
    assert [row.msg_time for row in stored] == [samples.START] * 60 + [
        samples.CLOCK
    ] * 60
    assert {row.msg_partition for row in stored} == {0, 1, 2}
    assert len({(row.msg_key, row.msg_partition) for row in stored}) == 20
    assert max(Counter(row.file for row in stored).values()) <= 4
    with pytest.raises(ValueError, match="cap of 3"):
        topic.stream(spark, batch_cap=3)


def test_kafka_options():
    topic = KafkaTopic("broker.invalid:9092", "payments")
    servers = {"kafka.bootstrap.servers": "broker.invalid:9092"}
    producer_options = {
        "topic": "payments",
        "kafka.retries": "5",
        "kafka.linger.ms": "10",
    }
    consumer_options = {"subscribe": "payments", "startingOffsets": "latest"}
    assert topic.write_options() == servers | producer_options
    assert topic.read_options(None) == servers | consumer_options
    assert topic.read_options(500) == servers | consumer_options | {
        "maxOffsetsPerTrigger": "500"
    }


def test_kafka_records_convert_to_message_schema(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    record = {"key": b"k", "value": b"v", "partition": 2, "offset": 9}
    record["timestamp"] = samples.START.replace(tzinfo=UTC)
    messages_df = from_kafka_records(small_table(spark, schema, [record]))
    assert messages_df.schema.simpleString() == MESSAGE_SCHEMA.simpleString()
    assert_same_rows(messages_df, [(9, 2, samples.START, b"k", b"v")])


@pytest.mark.parametrize("spelling", ["INF", "+INF", "-INF", "+Infinity"])
def test_unsupported_infinity_literal_is_malformed_regardless_of_selected_fields(
    spark, spelling
):
    payloads = [
        f'{{"V1":1,"channel":"INFO","{key}":{spelling}}}'.encode()
        for key in ("x", "V2")
    ]
    messages_df = samples.messages(spark, [*payloads, b'{"V1":1,"channel":"INFO"}'])
    for field, value in {"v1": 1.0, "channel": "INFO"}.items():
        decoded_df = decode_messages(messages_df, [field]).select(field, "well_formed")
        assert_same_rows(decoded_df, [(None, False), (None, False), (value, True)])
