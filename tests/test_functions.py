"""Boundary-value tests for column expressions."""

import math
from datetime import UTC, datetime, timedelta, timezone

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.functions import decisions, formats, times
from riskloom.sources.tables import small_table


def evaluate(spark, data_type, values, *columns):
    df = small_table(spark, f"x {data_type}", [{"x": value} for value in values])
    return [tuple(row) for row in df.select(*columns).collect()]


def test_decision_columns_at_threshold_boundaries(spark):
    low = ("APPROVED", "LOW_RISK")
    high = ("REJECTED", "HIGH_FRAUD_PROBABILITY")
    expected = {
        0.0: (0, *low, "LOW", 0),
        0.1999: (19, *low, "LOW", 0),
        0.2: (20, *low, "LOW", 1),
        0.29: (28, *low, "LOW", 1),
        0.4: (40, *low, "LOW", 2),
        0.6999: (69, *low, "LOW", 3),
        0.7: (70, *high, "MEDIUM", 3),
        0.7999: (79, *high, "MEDIUM", 3),
        0.8: (80, *high, "HIGH", 4),
        0.8999: (89, *high, "HIGH", 4),
        0.9: (90, *high, "CRITICAL", 5),
        1.0: (100, *high, "CRITICAL", 5),
        math.nan: (None, *low, "LOW", None),
        None: (None, *low, "LOW", None),
    }
    band = decisions.risk_band_no(decisions.risk_score("x"))
    columns = decisions.decision_columns("x").values()
    assert evaluate(spark, "double", expected, *columns, band) == list(
        expected.values()
    )


def test_alert_level_and_predicted_label_ignore_custom_threshold(spark):
    columns = decisions.decision_columns("x", threshold=0.5)
    selected = columns["status"], columns["alert_level"], decisions.predicted_label("x")
    assert evaluate(spark, "double", [0.5], *selected) == [("REJECTED", "LOW", 0)]


halves = st.integers(-(10**7), 10**7).map(lambda number: number / 1000)


@settings(max_examples=10, deadline=None)
@given(st.lists(halves | st.floats(-1e12, 1e12), min_size=50, max_size=200))
@example(
    [1234.5, -3.2, 2.675, 0.125, 0.375, 0.005, 0.015, 0.05, -0.001, math.inf, -math.inf]
)
def test_number_formatting_matches_python(spark, values):
    columns = formats.format_currency("x"), formats.format_percent("x", decimals=1)
    expected = [(f"${value:,.2f}", f"{value:.1f}%") for value in values]
    assert evaluate(spark, "double", values, *columns) == expected


@settings(max_examples=10, deadline=None)
@given(st.lists(st.datetimes(datetime(2, 1, 1)), min_size=20, max_size=100))
@example([datetime(2025, 3, 9, 2, 30), datetime(1969, 12, 31, 23, 59, 59, 120000)])
def test_timestamp_conversions_are_lossless_in_any_session_timezone(spark, timestamps):
    bucket_width = timedelta(seconds=30)
    columns = (
        times.format_event_time("x"),
        times.parse_event_time(times.format_event_time("x")),
        times.to_utc_ntz(F.timestamp_micros(times.epoch_micros("x"))),
        times.floor_time("x", bucket_width),
        times.format_time_of_day("x"),
    )
    expected = [
        (
            t.isoformat(),
            t,
            t,
            t - (t - times.EPOCH) % bucket_width,
            t.strftime("%H:%M:%S"),
        )
        for t in timestamps
    ]
    assert evaluate(spark, "timestamp_ntz", timestamps, *columns) == expected


def test_time_literal_converts_aware_datetime_to_utc(spark):
    aware_time = datetime(2025, 5, 24, 7, tzinfo=timezone(timedelta(hours=7)))
    expected = aware_time.astimezone(UTC).replace(tzinfo=None)
    assert evaluate(spark, "int", [0], times.time_literal(aware_time)) == [(expected,)]
