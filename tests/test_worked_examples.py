"""Test catalog queries on small synthetic datasets against hand-calculated results."""

import math
from datetime import datetime, timedelta

import pytest

from riskloom.models.bundles import ModelRegistry
from riskloom.plans.catalog import QUERIES
from riskloom.schemas import FEATURES
from riskloom.sources.tables import Tables
from tests import samples
from tests.compare import assert_same_rows
from tests.samples import START, at, event_json, logistic

BEFORE_1970 = datetime(1969, 12, 31, 23, 50)


@pytest.fixture
def run(spark, folder):
    """Run a query on the given tables. Stored transactions and alerts may be passed as lists of rows."""

    def run_query(name, stored_transactions=(), fraud_alerts=(), **extra_tables):
        factories = {
            "stored_transactions": samples.transactions,
            "fraud_alerts": samples.alerts,
        }
        for table, data in [
            *zip(factories, (stored_transactions, fraud_alerts)),
            *extra_tables.items(),
        ]:
            data = (
                factories[table](spark, data)
                if isinstance(data, list | tuple)
                else data
            )
            data.write.parquet(Tables(spark, folder).path(table))
        return QUERIES[name](spark, folder)

    return run_query


def make_rows(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


PREDICTIONS = make_rows(
    "class_label fraud_probability amount",
    (1, 1.0, 100.0),
    (0, 0.9, 10.0),
    (1, 0.9, 20.0),
    (0, 0.25, 1.0),
    (None, 0.5, 7.0),
    (1, math.nan, 7.0),
)


def test_classification_report(run):
    confusion_counts = {(0, 0.5): 56_848, (0, 0.6): 16, (1, 0.5): 16, (1, 0.6): 82}
    rows = [
        prediction
        for prediction, count in confusion_counts.items()
        for _ in range(count)
    ]
    legit_score = 56_848 / 56_864
    fraud_score = 82 / 98
    accuracy = 56_930 / 56_962
    assert_same_rows(
        run("classification_report", make_rows("class_label fraud_probability", *rows)),
        [
            ("0", *[legit_score] * 3, 56_864, accuracy),
            ("1", *[fraud_score] * 3, 98, accuracy),
            ("macro avg", *[(legit_score + fraud_score) / 2] * 3, 56_962, accuracy),
            ("weighted avg", *[accuracy] * 3, 56_962, accuracy),
        ],
    )


def test_status_ratio(run):
    statuses = ["APPROVED"] * 3 + ["REJECTED", "rejected"]
    assert_same_rows(
        run("status_ratio", make_rows("status", *zip(statuses))),
        [("APPROVED", 3, 75.0, 60.0, "60.0%"), ("REJECTED", 1, 25.0, 20.0, "20.0%")],
    )


def test_threshold_sweep(run):
    outcomes = [(2, 2, 0, 0, 120.0, 0.0, 11.0)] * 26 + [
        (2, 1, 0, 1, 120.0, 0.0, 10.0)
    ] * 65
    outcomes += [(1, 0, 1, 2, 100.0, 20.0, 0.0)] * 10
    expected = [(percent, *outcome) for percent, outcome in enumerate(outcomes)]
    assert_same_rows(run("threshold_sweep", PREDICTIONS), expected)


def test_calibration_table(run):
    non_empty_bins = {2: (1, 0, 0.25, 0.0, 0.0625), 9: (3, 2, 2.8 / 3, 2 / 3, 0.82 / 3)}
    expected = [
        (idx, *non_empty_bins.get(idx, (0, 0, None, None, None))) for idx in range(10)
    ]
    assert_same_rows(run("calibration_table", PREDICTIONS), expected)


def test_segment_kpi_cube(run):
    rows = make_rows(
        "detected_at transaction_type channel customer_id status amount risk_score",
        (START, "topup", "web", "a", "REJECTED", 5.0, 90),
        (START, "topup", None, "a", "APPROVED", math.inf, 10),
    )
    web_kpis = (1, 1, 100.0, 1, 5.0, 90.0)
    null_channel_kpis = (1, 0, 0.0, 1, 0.0, 10.0)
    day, expected = START.date(), []
    for level, *segment in [
        (0, day, "topup"),
        (2, day, None),
        (4, None, "topup"),
        (6, None, None),
    ]:
        expected += [
            (level, *segment, "web", *web_kpis),
            (level, *segment, None, *null_channel_kpis),
        ]
        expected += [(level + 1, *segment, None, 2, 1, 50.0, 1, 5.0, 50.0)]
    assert_same_rows(run("segment_kpi_cube", rows), expected)


def test_merchant_risk_ranking(run):
    rows = make_rows(
        "merchant_id status customer_id amount",
        ("b", "REJECTED", "x", 1.0),
        ("b", "APPROVED", "x", 4.0),
        ("c", "APPROVED", "y", 3.0),
        ("a", "APPROVED", None, None),
        (None, "REJECTED", "z", 9.0),
    )
    assert_same_rows(
        run("merchant_risk_ranking", rows),
        [
            ("b", 2, 1, 1, 2.5, 0.5, 1),
            ("a", 1, 0, 0, None, 0.25, 2),
            ("c", 1, 0, 1, 3.0, 0.25, 3),
        ],
    )


def test_score_drift_daily(run):
    rows = make_rows(
        "detected_at risk_score", (at(), 19), (at(days=7), 20), (at(days=15), 20)
    )
    # One score band's proportion falls from 2/7 to 1/7, and another's rises from 1/7 to 2/7.
    metrics_by_day = {0: (1, 0, None), 7: (1, 1, 2 * math.log(2) / 7), 15: (1, 0, None)}
    expected = [
        (at(days=day).date(), *metrics) for day, metrics in metrics_by_day.items()
    ]
    assert_same_rows(run("score_drift_daily", rows), expected)


def test_feature_drift(spark, run):
    feature_exprs = [
        f"double({'id + 1' if name == 'amount' else 0}) AS {name}" for name in FEATURES
    ]
    history_df = spark.range(4).selectExpr(
        "id AS row_id", *feature_exprs, "0 AS class_label"
    )
    messages_df = samples.messages(
        spark, [event_json(Amount=amount, V1=None) for amount in (3, 5)]
    )
    overrides = {"amount": (4, 2, 2.5, 4.0, 0.5), "v1": (4, 0, 0.0, None, None)}
    expected = [
        (name, *overrides.get(name, (4, 2, 0.0, 0.0, 0.0))) for name in FEATURES
    ]
    assert_same_rows(
        run("feature_drift", card_history=history_df, txn_messages=messages_df),
        expected,
    )


def test_transaction_velocity(run):
    hours_and_amounts = [(0, 9.0), (1, 2.0), (1, 3.0), (24, 1.0), (25.5, 1.0)]
    rows = [
        (at(hours=hour).isoformat(), amount, "a") for hour, amount in hours_and_amounts
    ]
    expected_metrics = [
        (0, 0, None),
        (1, 1, 9.0),
        (1, 1, 9.0),
        (0, 3, 9.0),
        (0, 1, 1.0),
    ]
    assert_same_rows(
        run("transaction_velocity", make_rows("event_time amount customer_id", *rows)),
        [
            (row_id, *metrics, None, None)
            for row_id, metrics in enumerate(expected_metrics, start=1)
        ],
    )


def test_volume_buckets_across_epoch_boundary(run):
    def from_epoch(seconds):
        return datetime(1970, 1, 1) + timedelta(seconds=seconds)

    rows = make_rows(
        "detected_at amount",
        (from_epoch(-11), 1.0),
        (from_epoch(-0.5), 2.0),
        (from_epoch(0), math.nan),
    )
    buckets = [(10, -20, 1, 1.0), (10, -10, 1, 2.0), (30, -30, 2, 3.0), (10, 0, 1, 0.0)]
    buckets += [(30, 0, 1, 0.0)]
    expected = [
        (width, from_epoch(start), *totals) for width, start, *totals in buckets
    ]
    assert_same_rows(run("stream_volume_buckets", [*rows, {"amount": 5.0}]), expected)


def make_pre_epoch_messages(spark, *minutes_and_fields):
    rows = []
    for minute, fields in minutes_and_fields:
        event_time = BEFORE_1970 + timedelta(minutes=minute)
        payload = event_json(event_time=event_time.isoformat(), **fields)
        rows.append({"msg_time": event_time, "msg_value": payload})
    return samples.messages(spark, rows)


def test_live_quality_before_epoch(spark, run, folder):
    ModelRegistry(spark, folder).publish(samples.amount_bundle())
    events = [(0, 1, 500), (1, 0, 500), (2, 1, 5), (3, None, 5), (10, 0, 5)]
    messages_df = make_pre_epoch_messages(
        spark, *[(minute, {"Class": c, "Amount": a}) for minute, c, a in events]
    )
    assert_same_rows(
        run("stream_live_quality", txn_messages=messages_df),
        [
            (datetime(1969, 12, 31, 23), 1, 1, 1, 0, 1, 0.5),
            (datetime(1970, 1, 1), 0, 0, 0, 1, 0, logistic(-3)),
        ],
    )


def test_merchant_windows_before_epoch(spark, run):
    events = [
        (minute, {"merchant_id": "m", "Amount": minute + 1}) for minute in (0, 4, 5)
    ]
    windows = {-5: (2, 6.0, 5.0), 0: (3, 12.0, 6.0), 5: (1, 6.0, 6.0)}
    assert_same_rows(
        run(
            "stream_merchant_windows",
            txn_messages=make_pre_epoch_messages(spark, *events),
        ),
        [
            ("m", BEFORE_1970 + timedelta(minutes=start), *metrics)
            for start, metrics in windows.items()
        ],
    )


def test_alert_followups_before_epoch(run):
    def make_account_rows(*minutes):
        timestamps = [BEFORE_1970 + timedelta(minutes=minute) for minute in minutes]
        return [
            {"account_id": "a", "detected_at": timestamp} for timestamp in timestamps
        ]

    followups_df = run(
        "stream_alert_followups",
        make_account_rows(-30, -20, -19, 11),
        make_account_rows(-30, -21, 9),
    )
    expected = [(1, 2, 600.0), (2, 2, 60.0), (2, 3, 120.0), (3, 4, 120.0)]
    assert_same_rows(followups_df.select("alert_id", "id", "seconds_after"), expected)


def test_results_without_risk_score_column_are_normalized(spark, run):
    transactions_df = samples.transactions(spark, [{"fraud_probability": 0.755}]).drop(
        "risk_score", "status"
    )
    normalized_df = run("normalize_results", transactions_df)
    assert_same_rows(normalized_df.select("risk_score", "status"), [(75.5, "REJECTED")])


def test_dashboard_handles_missing_optional_columns(spark, run):
    rows = [{"fraud_probability": 0.75, "transaction_id": "t"}]
    optional_columns = "risk_score", "status", "transaction_type", "alert_level"
    transactions_df = samples.transactions(spark, rows).drop(*optional_columns)
    alerts_df = samples.alerts(spark, rows).drop(*optional_columns)
    metrics_df = run("refresh_dashboard", transactions_df, alerts_df).select(
        "item_name", "item_value"
    )
    assert {("rejected_count", 1.0), ("avg_risk", 75.0), ("t", 75.0)} < set(
        metrics_df.collect()
    )


def test_dashboard_omits_amount_series_when_amount_column_is_missing(spark, run):
    rows = [{"fraud_probability": 0.755, "transaction_id": "t"}]
    transactions_df = samples.transactions(spark, rows).drop("amount", "risk_score")
    metrics_df = run(
        "refresh_dashboard", transactions_df, samples.alerts(spark, rows).drop("amount")
    )
    values_by_report = dict(metrics_df.select("report", "item_value").collect())
    assert (
        values_by_report["recent_transactions"] == 75.5
        and values_by_report["count_series"] == 1
    )
    assert "amount_series" not in values_by_report
