"""Analyst queries on customers, merchants and devices."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import casework, entities, graph, sketches
from riskloom.sources.tables import Tables


def customer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's payments, devices, rejections and alerts."""
    tables = Tables(spark, data_dir)
    return entities.build_customer_profiles(tables.transactions(), tables.alerts())


def merchant_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchants by rejections in excess of the number expected for their volume."""
    return entities.rank_merchants(Tables(spark, data_dir).transactions())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment amount percentiles for each merchant."""
    return sketches.merchant_amount_quantiles(Tables(spark, data_dir).transactions())


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the merchants, customers and devices with about 0.5% of all traffic or more."""
    return sketches.find_heavy_hitters(Tables(spark, data_dir).transactions())


def transaction_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing customer and merchant activity for each payment."""
    return entities.compute_payment_velocity(Tables(spark, data_dir).transactions())


def approved_after_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments approved within a day after an alert on the same customer."""
    tables = Tables(spark, data_dir)
    return casework.find_approvals_after_alerts(tables.transactions(), tables.alerts())


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's bursts of alerts into cases."""
    return casework.cases(Tables(spark, data_dir).alerts())


def alert_severity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily alert counts and precision by severity level."""
    return casework.summarize_daily_severity(Tables(spark, data_dir).alerts())


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten alerts by expected loss."""
    return casework.build_review_queue(Tables(spark, data_dir).alerts())


def shared_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices used by multiple customers and count how many of those customers have alerts."""
    tables = Tables(spark, data_dir)
    return entities.summarize_shared_devices(tables.transactions(), tables.alerts())


def device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers connected by shared devices into rings, with each ring's known fraud."""
    return graph.find_device_rings(Tables(spark, data_dir).transactions())


def hops_from_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's distance to the nearest confirmed fraud, in shared-device hops."""
    return graph.compute_fraud_distances(Tables(spark, data_dir).transactions())


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from customers with alerts through the shared-device graph."""
    tables = Tables(spark, data_dir)
    return graph.propagate_risk(tables.transactions(), tables.alerts())
