"""Test that jobs that modify stored tables are idempotent. All data is synthetic."""

import math
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from riskloom.jobs import upkeep
from riskloom.jobs.rollup import HourlyRollup
from riskloom.schemas import TRANSACTION_SCHEMA
from tests import samples
from tests.compare import assert_same_rows, get_physical_plan
from tests.samples import CLOCK, amount_bundle, at, event_json


def test_archive_is_partitioned_by_day_and_deduplicated(awkward, folder):
    archived_df = upkeep.archive_transactions(awkward.transactions(), folder)
    rows = archived_df.collect()
    assert (
        sum(row.copy_count for row in rows)
        == awkward.transactions().count()
        > len(rows)
    )
    days = {row.detected_day for row in rows}
    assert None in days and len(
        {Path(file).parent for file in archived_df.inputFiles()}
    ) == len(days)
    rerun_df = upkeep.archive_transactions(
        archived_df.select(TRANSACTION_SCHEMA.names), folder
    )
    assert_same_rows(rerun_df.drop("copy_count"), archived_df.drop("copy_count"))


@pytest.mark.parametrize("copies", [1, 2_000])
def test_archive_keeps_earliest_duplicate_and_handles_edge_cases(spark, folder, copies):
    event_time = at().isoformat()
    day_one = at(hours=1)
    day_two = at(hours=30)
    unique_rows = [
        (idx, f"t{idx}", at(minutes=idx).isoformat(), day_one)
        for idx in range(100, 3_000)
    ]
    rows = [
        *[
            (1, "a", event_time, None),
            (2, "a", event_time, day_two),
            (4, "a", event_time, day_one),
        ],
        *[(3, "a", event_time, day_one)] * copies,
        *[(5, "a", None, day_two), (6, "a", None, day_one), (6, "a", "soon", None)],
        *[
            (7, None, event_time, day_one),
            (8, None, event_time, day_two),
            (8, None, event_time, day_two),
        ],
        (9, None, None, None),
        *unique_rows,
    ]
    columns = ("id", "transaction_id", "event_time", "detected_at")
    transactions_df = samples.transactions(
        spark, [dict(zip(columns, row)) for row in rows]
    )
    expected = [
        (3, "a", event_time, day_one, 3 + copies),
        (6, "a", None, day_one, 2),
        (6, "a", "soon", None, 1),
        (7, None, event_time, day_one, 1),
        (8, None, event_time, day_two, 2),
        (9, None, None, None, 1),
        *[(*row, 1) for row in unique_rows],
    ]
    assert_same_rows(
        upkeep.archive_transactions(transactions_df, folder).select(
            *columns, "copy_count"
        ),
        expected,
    )


def test_empty_table_produces_empty_archive(spark, folder):
    assert (
        upkeep.archive_transactions(samples.transactions(spark), folder).collect() == []
    )


@pytest.fixture
def written_plans(monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def twenty_days_of_payments(spark, payment_id_expr="id"):
    event_time_expr = f"TIMESTAMP_NTZ '2025-05-01' + make_dt_interval({payment_id_expr} % 20, 0, 0, {payment_id_expr})"
    return spark.range(20_000, numPartitions=2).selectExpr(
        "id",
        f"string({payment_id_expr}) AS transaction_id",
        f"string({event_time_expr}) AS event_time",
        f"{event_time_expr} AS detected_at",
    )


def test_archive_shuffles_once_and_limits_file_count(spark, folder, written_plans):
    archived_df = upkeep.archive_transactions(twenty_days_of_payments(spark), folder)
    assert [plan.count("Exchange") for plan in written_plans] == [1]
    assert 20 <= len(archived_df.inputFiles()) < 40


def test_heavily_duplicated_key_is_partially_aggregated_before_shuffle(
    spark, folder, written_plans
):
    archived_df = upkeep.archive_transactions(
        twenty_days_of_payments(spark, "if(id % 2 = 0, 0, id)"), folder
    )
    assert_same_rows(
        archived_df.groupBy("copy_count").count(), [(1, 10_000), (10_000, 1)]
    )
    assert re.search(
        r"Exchange hashpartitioning\(transaction_id.*\n.*partial_", written_plans[0]
    )


def test_merge_is_idempotent(spark, folder):
    decisions = upkeep.CurrentDecisions(spark, folder)
    decisions.start_from(
        samples.transactions(spark, [{"transaction_id": txn_id} for txn_id in "ab"])
    )
    messages_df = samples.messages(
        spark, [event_json(transaction_id=txn_id) for txn_id in "bc"]
    )
    expected = [
        ("a", None, "KEPT"),
        ("b", "APPROVED", "UPDATED"),
        ("c", "APPROVED", "INSERTED"),
    ]
    for _ in range(2):
        decisions.merge(messages_df, amount_bundle())
        merged_df = decisions.read().select("transaction_id", "status", "merge_action")
        assert_same_rows(merged_df, expected)


def test_rollup_merges_late_data_and_skips_duplicate_batches(spark, folder):
    def make_batch(*hours_and_scores):
        rows = [
            {
                "event_time": at(hours=hour).isoformat(),
                "risk_score": score,
                "amount": 2.0,
            }
            for hour, score in hours_and_scores
        ]
        return samples.transactions(spark, [*rows, {"event_time": "unreadable"}])

    rollup = HourlyRollup(spark, folder)
    assert rollup.apply("day/1", make_batch((0.5, 10), (0.6, None)))
    assert rollup.apply("day/2", make_batch((30, 80), (0.9, 40)))
    assert not HourlyRollup(spark, folder).apply(
        "day/1", make_batch((0.5, 10), (0.6, None))
    )
    expected = [(at(), None, 3, 0, 6.0, 25.0), (at(hours=30), None, 1, 0, 2.0, 80.0)]
    assert_same_rows(rollup.read(), expected)
