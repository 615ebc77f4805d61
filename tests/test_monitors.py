"""Tests for streaming state across micro-batches and crashes. All messages are synthetic."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from riskloom.schemas import ALERT_SCHEMA, MESSAGE_SCHEMA, TRANSACTION_SCHEMA
from riskloom.sources import outputs
from riskloom.sources.folders import Location
from riskloom.sources.outputs import BatchTable
from riskloom.sources.replay import Replay
from riskloom.streaming import alert_joins, arrivals, monitors, sessions
from riskloom.streaming.jobs import StreamJob
from riskloom.workspace import scratch_path
from tests import samples
from tests.compare import assert_same_rows
from tests.samples import at, event_json


def make_event_message(minute, arrival=None, **fields):
    payload = event_json(event_time=at(minutes=minute).isoformat(), Amount=1, **fields)
    return {
        "msg_time": at(minutes=minute if arrival is None else arrival),
        "msg_value": payload,
    }


@pytest.fixture
def run(spark, folder, monkeypatch):
    """Run a job batch by batch, failing the second batch after its first write and retrying it."""
    rename_to = Location.rename_to

    def write_then_crash(*args):
        rename_to(*args)
        raise ConnectionError("made to fail")

    def run_batches(make_job, *batches):
        topic = BatchTable(spark, f"{folder}/topic", MESSAGE_SCHEMA)
        job = make_job(topic.stream(), f"{folder}/job")
        for batch_no, rows in enumerate(batches):
            topic.write_once(batch_no, samples.messages(spark, rows, 100 * batch_no))
            if batch_no == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(Location, "rename_to", write_then_crash)
                    job.catch_up()
            job.catch_up()
        return job.result()

    return run_batches


def test_replay_delivers_all_rows_in_order_with_tied_timestamps(spark):
    timestamps = [None] * 20 + [at()] * 200 + [at(microseconds=i) for i in range(80)]
    df = samples.transactions(
        spark, [{"detected_at": ts} for ts in timestamps]
    ).repartition(3)
    replay = Replay.in_order(df, ["detected_at", "id"])
    batches = []
    job = StreamJob.of(
        replay.stream(),
        scratch_path(spark, "checkpoint"),
        lambda batch_df, _: batches.append(
            sorted(row.id for row in batch_df.collect())
        ),
        lambda: df,
    )
    job.replay(replay)
    assert batches == [list(range(start, start + 100)) for start in (1, 101, 201)]


def test_dropped_duplicate_extends_deduplication_window(run):
    def make_duplicates(*minutes):
        return [
            {"msg_time": at(minutes=minute), "msg_value": b"same"} for minute in minutes
        ]

    deduped_df = run(
        arrivals.resend_filter,
        make_duplicates(0, 0),
        make_duplicates(0, 10),
        [],
        make_duplicates(20, 30.01),
    )
    assert_same_rows(
        deduped_df.select("msg_offset", "msg_value"), [(0, b"same"), (301, b"same")]
    )


def test_older_monitor_output_is_read_from_compacted_groups(run, monkeypatch):
    monkeypatch.setattr(outputs, "GROUP_BATCHES", 2)
    deduped_df = run(
        arrivals.resend_filter,
        [make_event_message(0)],
        [make_event_message(1)],
        [make_event_message(2)],
    )
    assert_same_rows(deduped_df.select("msg_offset"), [(0,), (100,), (200,)])
    assert all(
        "_compacted" in path or "batch_no=2" in path for path in deduped_df.inputFiles()
    )


def test_high_watermark_persists_across_batches_without_events(run):
    late_df = run(
        arrivals.late_event_flagger,
        [make_event_message(60)],
        [b"no event"],
        [make_event_message(50), make_event_message(49)],
    )
    assert_same_rows(late_df.select("msg_offset", "seconds_behind"), [(201, 660.0)])


def test_late_event_merges_sessions_and_closed_sessions_are_evicted(run, spark, folder):
    def make_event(minute, arrival, device):
        return make_event_message(minute, arrival, customer_id="a", device_id=device)

    batches = (
        [make_event(0, 0, "x"), make_event(10, 65, "y")],
        [make_event(5, 65, "x")],
        [make_event(300, 300, None)],
    )
    assert_same_rows(
        run(sessions.session_tracker, *batches),
        [
            ("a", at(), at(minutes=10), 3, 2, 3.0),
            ("a", at(hours=5), at(hours=5), 1, 0, 1.0),
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{folder}/job/closed").select("session_start"), [(at(),)]
    )


def test_late_event_updates_totals_but_not_latest_transaction(run):
    batches = [
        [make_event_message(minute, customer_id="a", transaction_id=str(minute))]
        for minute in (9, 7, 8)
    ]
    expected = [("a", 3, 3.0, at(minutes=7), at(minutes=9), "9", None)]
    assert_same_rows(run(monitors.customer_monitor, *batches), expected)


def test_windows_include_all_events_within_clock_skew_tolerance(run):
    ahead, behind = (
        make_event_message(minute, arrival=60, merchant_id="m") for minute in (120, 0)
    )
    windows_df = run(monitors.merchant_monitor, [ahead], [ahead], [behind])
    counts = {-5: 1, 0: 1, 115: 2, 120: 2}
    expected = [(at(minutes=start), count) for start, count in counts.items()]
    assert_same_rows(windows_df.select("window_start", "event_count"), expected)


def test_late_batch_is_counted_in_its_event_time_buckets(run):
    def make_volume_monitor(messages_df, folder):
        df = messages_df.selectExpr("msg_time AS detected_at", "2d AS amount")
        return monitors.volume_monitor(df, folder, bucket_seconds=(30,))

    buckets_df = run(
        make_volume_monitor,
        [make_event_message(720), make_event_message(540)],
        [make_event_message(780)],
        [make_event_message(540), make_event_message(-9_000)],
    )
    counts = {-9_000: 1, 540: 2, 720: 1, 780: 1}
    assert_same_rows(
        buckets_df, [(30, at(minutes=start), n, 2.0 * n) for start, n in counts.items()]
    )


def test_quality_and_merchant_monitors_count_late_messages(spark, folder):
    topic = BatchTable(spark, f"{folder}/topic", MESSAGE_SCHEMA)
    quality_job = monitors.quality_monitor(
        topic.stream(), samples.amount_bundle(), f"{folder}/quality"
    )
    merchant_job = monitors.merchant_monitor(topic.stream(), f"{folder}/merchants")
    for batch_no, minute in enumerate((720, 780, 540)):
        topic.write_once(
            batch_no,
            samples.messages(spark, [make_event_message(minute, merchant_id="m")]),
        )
        quality_job.catch_up()
        merchant_job.catch_up()
    expected_hours = [(at(hours=hour), 1) for hour in (9, 12, 13)]
    assert_same_rows(quality_job.result().select("msg_hour", "tn"), expected_hours)
    expected_windows = expected_hours + [
        (start - timedelta(minutes=5), 1) for start, _ in expected_hours
    ]
    assert_same_rows(
        merchant_job.result().select("window_start", "event_count"), expected_windows
    )


def test_watchlist_counts_strictly_earlier_alerts_in_every_batch(spark, run):
    alert_specs = [("a", "d", 10), ("a", "d", 10), ("b", "d", 20), ("a", None, None)]
    alert_rows = [
        {
            "account_id": account,
            "device_id": device,
            "detected_at": minute and at(minutes=minute),
        }
        for account, device, minute in alert_specs
    ]

    def make_flagger(messages_df, folder):
        return alert_joins.watchlist_flagger(
            messages_df, samples.alerts(spark, alert_rows), folder
        )

    batches = [
        [
            make_event_message(minute, account_id="a", device_id="d"),
            make_event_message(99),
        ]
        for minute in (21, 10, 20)
    ]
    expected = [
        (0, 0, None, 2, 3, at(minutes=20)),
        (0, 200, None, 2, 2, at(minutes=10)),
    ]
    assert_same_rows(run(make_flagger, *batches), expected)


def test_alert_arriving_days_late_still_joins_to_followup_payments(run):
    def make_matcher(messages_df, folder):
        df = messages_df.selectExpr(
            "msg_offset AS id",
            "'a' AS account_id",
            "msg_time AS detected_at",
            "1d AS amount",
        ).withColumn("status", F.lit(None).cast("string"))
        return alert_joins.followup_matcher(
            df.where("id >= 300"), df.where("id < 300"), folder
        )

    matches_df = run(
        make_matcher,
        [make_event_message(1_445)],
        [make_event_message(1_439)],
        [make_event_message(9_000)],
        [make_event_message(1_438)],
    )
    assert_same_rows(
        matches_df.select("id", "seconds_after"), [(0, 420.0), (100, 60.0)]
    )


@pytest.mark.parametrize("alerts_first", [True, False])
def test_followups_match_regardless_of_stream_arrival_order(
    spark, configure, folder, alerts_first
):
    configure({"spark.sql.shuffle.partitions": 2})
    alerts = BatchTable(spark, f"{folder}/alerts", ALERT_SCHEMA)
    payments = BatchTable(spark, f"{folder}/payments", TRANSACTION_SCHEMA)
    job = alert_joins.followup_matcher(
        alerts.stream(), payments.stream(), f"{folder}/job"
    )
    join_sides = [(alerts, samples.alerts, 0), (payments, samples.transactions, 10)]
    for table, make_df, minute in join_sides if alerts_first else reversed(join_sides):
        rows = [
            {"account_id": "a", "detected_at": at(days=day, minutes=minute)}
            for day in (0, 5)
        ]
        table.write_once(0, make_df(spark, rows))
        job.catch_up()
    matches_df = job.result().select("alert_id", "id", "seconds_after")
    window_seconds = timedelta(minutes=10).total_seconds()
    assert_same_rows(matches_df, [(1, 1, window_seconds), (2, 2, window_seconds)])
