"""Tests for file reading, landing and storage layouts. The malformed lines are synthetic."""

from datetime import UTC
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskloom.jobs.landing import land_and_load, quarantine_messages
from riskloom.operators.records import csv_records
from riskloom.plans.catalog import QUERIES
from riskloom.sources.csv_files import read_csv_lines
from riskloom.sources.folders import Location
from riskloom.sources.outputs import BatchTable, KeyedTable, Snapshot
from riskloom.sources.tables import Tables, small_table
from riskloom.streaming.jobs import build_append_job
from tests import samples
from tests.compare import assert_same_rows
from tests.samples import HEADER, csv_line


def test_lines_are_numbered_across_file_splits(spark, configure, tmp_path):
    files = {
        1: [HEADER, *[csv_line(str(i)) for i in range(300)], "", "last"],
        2: ["only"],
    }
    (tmp_path / "a.csv").write_text("\r\n".join(files[1]))
    (tmp_path / "b.csv").write_text("only\n")
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 3000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    assert_same_rows(
        read_csv_lines(spark, str(tmp_path)), samples.make_csv_lines(spark, files)
    )


def test_missing_input_raises_file_not_found(spark, folder):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        read_csv_lines(spark, f"{folder}/absent.csv")
    with pytest.raises(FileNotFoundError, match="fraud_alerts"):
        Tables(spark, folder).alerts()


def test_schema_error_lists_missing_columns(spark, awkward, folder):
    awkward.history().drop("v7", "amount").write.parquet(
        f"{folder}/card_history.parquet"
    )
    with pytest.raises(ValueError, match="v7, amount"):
        Tables(spark, folder).history()


def test_batch_and_stream_reads_convert_timestamps_to_utc(spark, folder):
    tables = Tables(spark, folder)
    messages_df = samples.messages(spark, [b"one", b"two"])
    tz_aware_df = messages_df.withColumn(
        "msg_time", F.lit(samples.START.replace(tzinfo=UTC))
    )
    tz_aware_df.write.parquet(tables.path("txn_messages"))
    copy_job = build_append_job(tables.message_stream(), f"{folder}/copy")
    copy_job.catch_up()
    assert_same_rows(tables.messages(), messages_df)
    assert_same_rows(copy_job.result(), messages_df)


def test_landing_copies_raw_files_and_quarantines_invalid_lines(spark, folder):
    files = {
        1: [
            HEADER,
            csv_line("1"),
            "",
            csv_line("n/a"),
            HEADER,
            csv_line("1"),
            csv_line("1e999"),
        ],
        2: [HEADER.replace("V1,V2", "V2,V1"), csv_line("2")],
    }
    land_and_load(
        samples.make_csv_lines(spark, {9: [HEADER, csv_line("9"), "replaced"]}), folder
    )
    records_df = land_and_load(samples.make_csv_lines(spark, files), folder)

    assert_same_rows(
        records_df.select("file_id", "elapsed_s", "amount"), [(1, 1.0, 2.5)] * 2
    )
    bad_lines = [(1, files[1][i], "BAD_LINE") for i in (3, 4, 6)]
    bad_file = [(2, line, "BAD_FILE") for line in files[2]]
    assert_same_rows(
        Snapshot(spark, f"{folder}/loaded").read("quarantine"), bad_lines + bad_file
    )
    raw_dir = Path(Snapshot(spark, f"{folder}/raw").path("files"))
    for file_id, lines in files.items():
        part_files = sorted(raw_dir.glob(f"file_id={file_id}/*/part-*"))
        assert "".join(part.read_text() for part in part_files).splitlines() == lines


def test_readers_handle_byte_order_mark_consistently(spark, tmp_path):
    lines = ["\ufeff" + HEADER, "\ufeff" + csv_line("1"), csv_line("2")]
    (tmp_path / "marked.csv").write_text("\n".join(lines))
    samples.make_csv_lines(spark, {1: lines}).write.parquet(
        f"{tmp_path}/card_csv_lines.parquet"
    )
    assert_same_rows(
        QUERIES["csv_delivery_report"](spark, str(tmp_path)), [(1, True, 2, 0, 0)]
    )
    for name in ("land_raw_dataset", "publish_event_messages"):
        assert QUERIES[name](spark, str(tmp_path)).count() == 2
    assert csv_records(read_csv_lines(spark, f"{tmp_path}/marked.csv")).count() == 2


def test_empty_input_loads_no_records(spark, folder):
    assert land_and_load(samples.make_csv_lines(spark, {}), folder).isEmpty()


def test_quarantine_preserves_original_bytes(spark, folder):
    rows = [{"msg_key": b"\x00k", "msg_value": b"\xff{"}, samples.event_json()]
    quarantined_df = quarantine_messages(samples.messages(spark, rows), folder)
    expected = [(b"\x00k", b"\xff{", "MALFORMED")]
    assert_same_rows(quarantined_df.select("msg_key", "msg_value", "cause"), expected)


def failing_rows(spark):
    return spark.range(1).select(F.raise_error("made to fail").cast("long").alias("id"))


def test_batch_writes_are_atomic_and_idempotent(spark, folder):
    table = BatchTable(spark, folder, "id bigint")
    with pytest.raises(PySparkException, match="made to fail"):
        table.write_once(0, failing_rows(spark))
    assert table.read().isEmpty()
    table.write_once(0, spark.range(2))
    table.write_once(0, spark.range(5))
    table.write_once(4, spark.range(7, 8))
    assert_same_rows(
        spark.read.parquet(folder).drop("batch_group"), [(0, 0), (1, 0), (7, 4)]
    )
    assert_same_rows(table.read_previous(4), [(0,), (1,)])


def test_compacted_groups_are_read_without_listing_their_batches(
    spark, folder, monkeypatch
):
    table = BatchTable(spark, f"{folder}/table", "id bigint")
    batch_nos = [-1, 0, 5, 999, 2000, 3000]
    for batch_no in batch_nos:
        table.write_once(batch_no, spark.range(batch_no, batch_no + 1, numPartitions=1))
    for _ in range(2):
        table.compact(before=3000)
    copy_job = build_append_job(table.stream(), f"{folder}/copy")
    copy_job.catch_up()
    for df in (copy_job.result(), spark.read.parquet(table.folder.path)):
        assert_same_rows(df.select("id"), zip(batch_nos))

    original, listings = Location.numbered, []
    monkeypatch.setattr(
        Location, "numbered", lambda *args: listings.append(args[1]) or original(*args)
    )
    assert_same_rows(table.read_numbered(), zip(batch_nos, batch_nos))
    assert_same_rows(table.read_range(5, 2001).select("id"), [(5,), (999,), (2000,)])
    assert sum("batch_no=" in file for file in table.read().inputFiles()) == 2
    assert table.next_batch_no() == 3001 and listings.count("batch_no") == 1


def test_upserts_are_preserved_across_compaction(spark, folder):
    schema = "key string, value int"
    table = KeyedTable(spark, folder, schema, ["key"], merge_every=2)
    expected = {}
    for updates in (
        {"a": 1, None: 1},
        {"b": 2},
        {None: 3},
        {"a": None},
        {"c": 5, "b": 5},
    ):
        rows = [{"key": key, "value": value} for key, value in updates.items()]
        table.upsert(small_table(spark, schema, rows))
        expected |= updates
        assert dict(table.read().collect()) == expected
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "batch_no=4"
    }


def test_failed_publish_keeps_previous_snapshot(spark, folder):
    snapshot = Snapshot(spark, folder)
    with pytest.raises(FileNotFoundError):
        snapshot.read("first")
    snapshot.publish({"first": spark.range(1)})
    with pytest.raises(PySparkException, match="made to fail"):
        snapshot.publish({"first": spark.range(5), "second": failing_rows(spark)})
    assert snapshot.read("first").count() == 1
