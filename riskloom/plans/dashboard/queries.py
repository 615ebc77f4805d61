"""Queries for the dashboard and the capacity reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.dashboard import summarize_reports, refresh
from riskloom.operators import kpis, live_views
from riskloom.operators.groups import union_named
from riskloom.operators.sketches import estimate_active_entities
from riskloom.plans import DEFAULT_CLOCK
from riskloom.sources.tables import Tables
from riskloom.workspace import scratch_path


def _load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).transactions(*live_views.REQUIRED_COLUMNS)


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).alerts(*live_views.REQUIRED_COLUMNS)


def refresh_dashboard(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Publish all seven reports as a snapshot and return its metrics."""
    tables = _load_transactions(spark, data_dir), _alerts(spark, data_dir)
    output_dir = scratch_path(spark, "dashboard")
    return summarize_reports(refresh(*tables, output_dir, clock))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline counts, rejection rate and mean risk as raw and formatted values."""
    tables = _load_transactions(spark, data_dir), _alerts(spark, data_dir)
    return kpis.kpi_cards(kpis.compute_kpi_totals(*tables))


def status_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shares of approved and rejected transactions."""
    return kpis.status_shares(
        kpis.compute_kpi_totals(_load_transactions(spark, data_dir))
    )


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions in each of the six risk bands."""
    return kpis.risk_histogram(
        kpis.compute_kpi_totals(_load_transactions(spark, data_dir))
    )


def count_series(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the live time series of transaction counts per 30 seconds, with its peak."""
    return live_views.count_chart(_load_transactions(spark, data_dir), clock)


def amount_series(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the live time series of payment volume per 10 seconds."""
    return live_views.amount_chart(_load_transactions(spark, data_dir), clock)


def recent_transactions(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the 12 latest transactions, normalized and formatted."""
    return live_views.transaction_list(_load_transactions(spark, data_dir), clock)


def recent_alerts(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the 12 latest alerts, normalized and formatted."""
    return live_views.alert_list(_alerts(spark, data_dir), clock)


def normalize_results(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Normalize both result tables to a common schema and union them."""
    results = Tables(spark, data_dir).results(*live_views.REQUIRED_COLUMNS, "amount")
    normalized = {name: live_views.normalize(df, clock) for name, df in results.items()}
    return union_named(normalized, "table_name").select(
        "table_name",
        "id",
        "detected_at",
        "time_str",
        "amount",
        "fraud_probability",
        "risk_score",
        "status",
    )


def daily_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak 30-second load and largest batch, for sizing the detector."""
    return kpis.daily_peaks(Tables(spark, data_dir).transactions())


def detection_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily latency from payment to stored decision."""
    return kpis.daily_latency(Tables(spark, data_dir).transactions())


def segment_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate KPIs by day, transaction type and channel, with all subtotals."""
    return kpis.segment_cube(Tables(spark, data_dir).transactions())


def approx_active_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customer and device counts per day and trailing week."""
    return estimate_active_entities(Tables(spark, data_dir).transactions())
