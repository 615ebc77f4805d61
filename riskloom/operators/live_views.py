"""Live dashboard charts and lists, built from the latest rows after normalization.

Each view starts with a top-k over the full table. Subsequent windows are unpartitioned because
they only process those k rows.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.decisions import decision_status
from riskloom.functions.formats import format_currency, format_percent, upper_case
from riskloom.functions.numbers import number_or_zero
from riskloom.functions.times import (
    epoch_micros,
    floor_time,
    from_epoch_micros,
    to_micros,
    time_literal,
    format_time_of_day,
)
from riskloom.schemas import require_columns


@dataclass(frozen=True)
class ChartConfig:
    """Row limits and time bucketing for a live chart.

    The chart reads the latest ``fetched_rows``, plots the latest ``plotted_rows`` of those and
    shows the last ``points`` buckets. A few large batches would collapse into one bucket, so with
    fewer than ``min_distinct_times`` distinct timestamps, rows are spaced ``spread_step`` apart,
    counting back from ``clock``.
    """

    bucket: timedelta
    plotted_rows: int
    spread_step: timedelta
    fetched_rows: int = 5000
    points: int = 30
    min_distinct_times: int = 10


# Default sizes for the dashboard charts and lists.
COUNT_CHART = ChartConfig(timedelta(seconds=30), 5000, timedelta(milliseconds=25))
AMOUNT_CHART = ChartConfig(timedelta(seconds=10), 1200, timedelta(seconds=1))
LIST_ROWS = 12
# Columns the views require in a result table. All others are derived or optional.
REQUIRED_COLUMNS = ("id", "fraud_probability", "detected_at")
_DISPLAY_COLUMNS = (
    *REQUIRED_COLUMNS,
    "amount",
    "transaction_id",
    "transaction_type",
    "risk_score",
    "status",
    "alert_level",
)

# The count chart hides its latest, incomplete bucket once it has more buckets than this.
_MIN_DISPLAY_BUCKETS = 3


def normalize(results: DataFrame, clock: datetime) -> DataFrame:
    """Normalize a result table for display. This operation is idempotent.

    Missing or unparseable timestamps default to ``clock`` and missing numbers to 0. Status is
    uppercased. A missing risk score or status column is derived from the fraud probability.
    """
    columns = results.columns
    probability = number_or_zero("fraud_probability")
    detected_at = F.coalesce(
        F.col("detected_at").try_cast("timestamp_ntz"), time_literal(clock)
    )
    status = F.col("status") if "status" in columns else decision_status(probability)
    score = (
        number_or_zero("risk_score") if "risk_score" in columns else probability * 100
    )
    return results.withColumns(
        {
            "detected_at": detected_at,
            "time_str": format_time_of_day(detected_at),
            **{
                c: number_or_zero(c)
                for c in ("amount", "fraud_probability")
                if c in columns
            },
            "risk_score": score,
            "status": F.coalesce(upper_case(status), F.lit("NONE")),
        }
    )


def _newest_first() -> list[Column]:
    return [F.desc_nulls_first("detected_at"), F.desc("id")]


def latest_rows(results: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` rows, with null timestamps first and ties by descending id."""
    return results.orderBy(*_newest_first()).limit(count)


def select_display_columns(results: DataFrame) -> DataFrame:
    """Check that the required columns exist and select those used by the charts and lists."""
    require_columns(results, REQUIRED_COLUMNS, "the result table")
    return _select_existing_columns(results, *_DISPLAY_COLUMNS)


def _select_existing_columns(df: DataFrame, *names: str) -> DataFrame:
    columns = set(df.columns)
    return df.selectExpr(*[name for name in names if name in columns])


def _prepare_chart_rows(
    transactions: DataFrame, clock: datetime, config: ChartConfig
) -> DataFrame:
    """Normalize the rows to plot and assign each a ``time_bucket``."""
    normalized = normalize(latest_rows(transactions, config.fetched_rows), clock)
    df = normalized.orderBy(*_newest_first()).limit(config.plotted_rows)
    recency_rank = F.row_number().over(Window.orderBy(*_newest_first())).cast("long")
    synthetic_time = from_epoch_micros(
        epoch_micros(time_literal(clock)) - recency_rank * to_micros(config.spread_step)
    )
    df = df.withColumn("_time_no", F.dense_rank().over(Window.orderBy("detected_at")))
    should_spread = (
        F.max("_time_no").over(Window.partitionBy()) < config.min_distinct_times
    )
    plotted = df.withColumn(
        "_at", F.when(should_spread, synthetic_time).otherwise(F.col("detected_at"))
    )
    return plotted.withColumn("time_bucket", floor_time("_at", config.bucket))


def _last_points(buckets: DataFrame, config: ChartConfig) -> DataFrame:
    latest = buckets.orderBy(F.desc("time_bucket")).limit(config.points)
    return latest.select(
        F.row_number().over(Window.orderBy("time_bucket")).alias("point_no"), "*"
    )


def count_chart(
    transactions: DataFrame, clock: datetime, config: ChartConfig = COUNT_CHART
) -> DataFrame:
    """Count transactions per time bucket, oldest first, and add the peak displayed count."""
    buckets = (
        _prepare_chart_rows(transactions, clock, config)
        .groupBy("time_bucket")
        .agg(F.count("*").alias("transaction_count"))
    )
    global_window = Window.partitionBy()
    is_latest = F.col("time_bucket") == F.max("time_bucket").over(global_window)
    is_hidden = is_latest & (F.count("*").over(global_window) > _MIN_DISPLAY_BUCKETS)
    visible_buckets = (
        buckets.withColumn("_hidden", is_hidden).where("NOT _hidden").drop("_hidden")
    )
    return _last_points(visible_buckets, config).withColumn(
        "peak_count", F.max("transaction_count").over(global_window)
    )


def amount_chart(
    transactions: DataFrame, clock: datetime, config: ChartConfig = AMOUNT_CHART
) -> DataFrame:
    """Sum payment volume per time bucket, oldest first, including rejected payments and refunds.

    The result is empty if the table has no ``amount`` column.
    """
    if "amount" not in transactions.columns:
        transactions = transactions.withColumn("amount", F.lit(0.0)).where("false")
    buckets = (
        _prepare_chart_rows(transactions, clock, config)
        .groupBy("time_bucket")
        .agg(F.sum("amount").alias("transaction_volume"))
    )
    return _last_points(buckets, config)


def _prepare_list_rows(results: DataFrame, clock: datetime, count: int) -> DataFrame:
    """Number and format the latest rows. Stored risk scores are truncated; derived ones are not."""
    row_no = F.row_number().over(Window.orderBy(*_newest_first()))
    latest = latest_rows(select_display_columns(results), count).withColumn(
        "row_no", row_no
    )
    formatted_cols = {
        "probability_text": format_percent(F.col("fraud_probability") * 100)
    }
    if "amount" in results.columns:
        formatted_cols["amount_text"] = format_currency("amount")
    if "risk_score" in results.columns:
        formatted_cols["risk_score"] = F.col("risk_score").try_cast("int")
    return normalize(latest, clock).withColumns(formatted_cols)


def transaction_list(
    transactions: DataFrame, clock: datetime, count: int = LIST_ROWS
) -> DataFrame:
    """Return the latest transactions, normalized and formatted."""
    return _select_existing_columns(
        _prepare_list_rows(transactions, clock, count),
        "row_no",
        "transaction_id",
        "amount_text",
        "transaction_type",
        "probability_text",
        "risk_score",
        "status",
        "time_str",
    )


def alert_list(alerts: DataFrame, clock: datetime, count: int = LIST_ROWS) -> DataFrame:
    """Return the latest alerts, normalized and formatted, with ``alert_level`` as ``severity``."""
    return _select_existing_columns(
        _prepare_list_rows(alerts, clock, count).withColumnRenamed(
            "alert_level", "severity"
        ),
        "row_no",
        "transaction_id",
        "amount_text",
        "probability_text",
        "risk_score",
        "severity",
        "time_str",
    )
