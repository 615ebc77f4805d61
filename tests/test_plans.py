"""Tests for the physical plan properties that determine whether a job scales."""

import re
from datetime import timedelta

import pytest

from riskloom.models.scoring import with_decisions
from riskloom.operators import graph
from riskloom.operators.casework import cases
from riskloom.operators.entities import with_customer_flag
from riskloom.operators.kpis import segment_cube
from riskloom.operators.messages import decode_complete_events
from riskloom.plans.catalog import QUERIES
from riskloom.streaming import alert_joins
from riskloom.workspace import scratch_table
from tests.compare import get_physical_plan


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure(
        {
            "spark.sql.debug.maxToStringFields": 999,
            "spark.sql.maxMetadataStringLength": 999,
        }
    )


def test_scoring_parses_once_calls_model_once_and_does_not_shuffle(tables, live_bundle):
    scored_df = with_decisions(
        decode_complete_events(tables.messages(), ["channel"]), live_bundle
    )
    plan = get_physical_plan(
        scored_df.where("status = 'REJECTED' AND channel = 'web' AND msg_offset > 5")
    )
    assert plan.count("from_json(StructField") == plan.count("from_json(ArrayType") == 1
    assert plan.count("ArrowEvalPython") == 1
    assert "GreaterThan(msg_offset,5)" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("kpi_summary", {"status", "risk_score"}),
        ("risk_distribution", {"risk_score"}),
        ("count_series", {"id", "detected_at"}),
        ("threshold_sweep", {"amount", "class_label", "fraud_probability"}),
        ("approx_heavy_hitters", {"merchant_id", "customer_id", "device_id"}),
    ],
)
def test_reports_prune_unused_columns(spark, data_dir, name, columns):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(QUERIES[name](spark, data_dir))
    )
    assert set(re.findall(r"(\w+):", ",".join(read_schemas))) == columns


def test_propagation_step_does_not_shuffle_edges(awkward, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plans = {}

    def write_and_capture_plan(rows, purpose):
        table = scratch_table(rows, purpose)
        # Spark only knows the partitioning of a cached DataFrame once it is materialized.
        plans[purpose] = get_physical_plan(rows)
        return table

    monkeypatch.setattr(graph, "scratch_table", write_and_capture_plan)
    graph.propagate_risk(
        awkward.transactions(), awkward.alerts(), steps=1, links_per_shard=20
    )
    # One shuffle joins the values to the edges, and one sums the incoming contributions.
    assert plans["walk"].count("ENSURE_REQUIREMENTS") == 2


@pytest.mark.parametrize(
    "name", ["approx_feature_bins", "approx_roc_auc", "approx_amount_quantiles"]
)
def test_quantile_sketches_merge_within_task_groups(spark, data_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, data_dir))
    grouping_keys = re.findall(r"keys=\[(.*?)\], functions=\[.*percentile_approx", plan)
    assert grouping_keys and all("task_group" in key for key in grouping_keys)


def test_velocity_avoids_row_level_sliding_window_frames(spark, data_dir):
    plan = get_physical_plan(QUERIES["transaction_velocity"](spark, data_dir))
    windows = re.findall(
        r"windowspecdefinition\((.*?), specifiedwindowframe\(\w+, ([-\w]+)", plan
    )
    row_windows = [
        (spec, frame_start) for spec, frame_start in windows if "micros" in spec
    ]
    assert row_windows
    assert all(
        "_cell" in spec and frame_start == "unboundedpreceding"
        for spec, frame_start in row_windows
    )


def test_top_k_is_applied_before_any_shuffle(spark, data_dir):
    assert "Exchange" not in get_physical_plan(
        QUERIES["recent_transactions"](spark, data_dir)
    )
    queue_plan = get_physical_plan(QUERIES["daily_review_queue"](spark, data_dir))
    assert re.search(r"WindowGroupLimit .* Partial", queue_plan)


def test_micro_batch_reuses_cached_watchlist_without_shuffling_it(
    awkward, configure, folder, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    job = alert_joins.watchlist_flagger(
        awkward.message_stream(), awkward.alerts(), folder
    )
    captured_dfs = []
    monkeypatch.setattr(
        alert_joins, "checkpointed", lambda rows: captured_dfs.append(rows) or rows
    )
    monkeypatch.delattr(alert_joins, "scratch_table")
    job.catch_up()
    watchlist_side = re.search(
        r"Join.*LeftSemi((?s:.*?))InMemoryTableScan",
        get_physical_plan(captured_dfs[-1]),
    )
    assert "Exchange" not in watchlist_side[1]


def flag_totals(rows):
    return with_customer_flag(rows, rows, "flag").groupBy("flag").sum()


def followups(rows):
    events_df = rows.selectExpr(
        "risk_score AS id",
        "customer_id AS account_id",
        "detected_at",
        "TIMESTAMP_NTZ '2025-05-01' AS start",
        "risk_score < 3 AS is_alert",
    )
    return alert_joins._join_followup_payments(
        events_df, events_df, timedelta(minutes=10)
    )


@pytest.mark.parametrize("operator", [cases, flag_totals, followups])
def test_hot_join_key_triggers_skew_join(spark, configure, operator):
    configure(
        {
            "spark.sql.shuffle.partitions": 8,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(40_000, numPartitions=8).selectExpr(
        "if(id % 100 = 0, string(id), 'hot') AS customer_id",
        "TIMESTAMP_NTZ '2025-05-01' + make_dt_interval(0, 0, 0, id % 60) AS detected_at",
        "string(id) AS transaction_id",
        "string(id) AS device_id",
        "int(id) AS risk_score",
        "double(id) AS amount",
    )
    result_df = operator(skewed_df)
    result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)


@pytest.mark.parametrize("waves", [2, 20])
def test_cube_partition_count_scales_with_row_count(spark, waves):
    num_partitions = waves * spark.sparkContext.defaultParallelism
    transactions_df = spark.range(num_partitions * 100_000).selectExpr(
        "string(id) AS customer_id",
        "timestamp_ntz'2025-05-01 12:00:00' AS detected_at",
        "'topup' AS transaction_type",
        "'web' AS channel",
        "'APPROVED' AS status",
        "1d AS amount",
        "5 AS risk_score",
    )
    repartition_pattern = (
        rf"hashpartitioning\(customer_id#\d+, {num_partitions}\), REPARTITION_BY_NUM"
    )
    assert re.search(
        repartition_pattern, get_physical_plan(segment_cube(transactions_df))
    )
