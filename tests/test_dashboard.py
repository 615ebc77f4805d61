"""Tests for dashboard edge cases: empty input, few distinct timestamps and missing columns."""

from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from riskloom.jobs.dashboard import summarize_reports, refresh, refresh_from_store
from riskloom.operators.live_views import (
    AMOUNT_CHART,
    amount_chart,
    count_chart,
    latest_rows,
    normalize,
    transaction_list,
)
from riskloom.sources.tables import small_table
from tests import samples
from tests.compare import assert_same_rows
from tests.samples import CLOCK, at


def make_transactions_at(spark, seconds):
    rows = [
        {"detected_at": at(seconds=s), "amount": float(i)}
        for i, s in enumerate(seconds, 1)
    ]
    return samples.transactions(spark, rows)


def before_clock(seconds):
    return CLOCK - timedelta(seconds=seconds)


@pytest.mark.parametrize(("times", "bucket"), [(9, before_clock(30)), (10, at())])
def test_chart_uses_synthetic_times_below_ten_distinct_timestamps(spark, times, bucket):
    chart_df = count_chart(make_transactions_at(spark, range(times)), CLOCK)
    assert_same_rows(chart_df, [(1, bucket, times, times)])


@pytest.mark.parametrize("buckets", [3, 4])
def test_latest_bucket_is_dropped_only_with_more_than_three_buckets(spark, buckets):
    chart_df = count_chart(
        make_transactions_at(spark, range(0, 30 * buckets, 5)), CLOCK
    )
    assert_same_rows(chart_df, [(i + 1, at(seconds=30 * i), 6, 6) for i in range(3)])


def test_large_batch_spans_multiple_buckets(spark):
    chart_df = count_chart(make_transactions_at(spark, [0] * 6000), CLOCK)
    counts = {150: 200, 120: 1200, 90: 1200, 60: 1200}
    expected = [(before_clock(seconds), count) for seconds, count in counts.items()]
    assert_same_rows(chart_df.select("time_bucket", "transaction_count"), expected)


def test_amount_chart_assigns_synthetic_times_in_id_order(spark):
    chart_df = amount_chart(
        make_transactions_at(spark, [0] * 20),
        CLOCK,
        replace(AMOUNT_CHART, plotted_rows=12),
    )
    assert_same_rows(
        chart_df, [(1, before_clock(20), 19.0), (2, before_clock(10), 155.0)]
    )


@pytest.mark.parametrize("count", [1, 12, 200, 5000])
def test_latest_rows_sorts_null_timestamps_first(awkward, count):
    df = awkward.transactions().select("id", "detected_at")
    oldest_first = sorted(
        df.collect(), key=lambda row: (row.detected_at or datetime.max, row.id)
    )
    assert latest_rows(df, count).collect() == oldest_first[::-1][:count]


def test_normalize_derives_missing_columns_and_casts_strings(spark):
    rows = [
        {
            "detected_at": "2025-05-21 00:00:05",
            "fraud_probability": "0.125",
            "amount": "n/a",
        },
        {"detected_at": "soon", "fraud_probability": "0.7", "amount": "-3"},
    ]
    schema = "detected_at string, fraud_probability string, amount string"
    normalized_df = normalize(small_table(spark, schema, rows), CLOCK)
    expected = [
        (at(seconds=5), 0.125, 0.0, "00:00:05", 12.5, "APPROVED"),
        (CLOCK, 0.7, -3.0, "00:00:00", 70.0, "REJECTED"),
    ]
    assert_same_rows(normalized_df, expected)
    assert_same_rows(normalize(normalized_df, CLOCK), expected)


def test_transaction_list_includes_only_existing_or_derived_columns(spark):
    df = samples.transactions(spark, [{"fraud_probability": 0.755}])
    result_df = transaction_list(
        df.select("id", "detected_at", "fraud_probability"), CLOCK
    )
    assert result_df.columns == [
        "row_no",
        "probability_text",
        "risk_score",
        "status",
        "time_str",
    ]
    assert_same_rows(result_df, [(1, "75.50%", 75.5, "REJECTED", "00:00:00")])


@pytest.mark.parametrize("name", ["id", "detected_at", "fraud_probability"])
def test_transaction_list_reports_missing_required_column(spark, name):
    with pytest.raises(ValueError, match=f"lacks columns: {name}"):
        transaction_list(samples.transactions(spark).drop(name), CLOCK)


def test_status_is_upper_cased_by_unicode_rules(spark):
    df = samples.transactions(spark, [{"status": " maß "}, {"status": None}])
    assert_same_rows(normalize(df, CLOCK).select("status"), [(" MASS ",), ("NONE",)])


def test_refresh_replaces_snapshot(spark, folder):
    no_alerts_df = samples.alerts(spark)
    empty = refresh(samples.transactions(spark), no_alerts_df, folder, CLOCK)
    assert_same_rows(
        empty["kpi_summary"], [(0, 0, 0, 0, 0.0, 0.0, "0", "0", "0", "0", "0.00%")]
    )
    assert [row.transaction_count for row in empty["risk_distribution"].collect()] == [
        0
    ] * 6
    assert summarize_reports(empty).isEmpty()

    populated = refresh(
        make_transactions_at(spark, [1, 2]), no_alerts_df, folder, CLOCK
    )
    assert [row.total_transactions for row in populated["kpi_summary"].collect()] == [2]
