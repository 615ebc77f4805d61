"""Customer, merchant and device aggregates over stored decisions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import prevent_filter_pushdown
from riskloom.functions.decisions import REJECTED, has_status
from riskloom.functions.numbers import (
    exact_product,
    finite_or_null,
    finite_sum,
    sum_or_zero,
)
from riskloom.functions.times import epoch_micros, parse_event_time
from riskloom.operators.groups import materialize_distinct_keys
from riskloom.operators.kpis import rejected_count
from riskloom.operators.ordering import number_rows
from riskloom.operators.quantiles import Distribution
from riskloom.operators.trailing import TrailingAggregate, with_trailing_totals
from riskloom.workspace import checkpointed, scratch_table


def _count_distinct_by_key(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Run a single distinct count, which Spark shuffles by key and value without expanding rows."""
    return df.groupBy(key).agg(F.count_distinct(value_col).alias(output_col))


def build_customer_profiles(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Summarize each customer's payments, devices, merchants, latest decision and alerts."""
    payments = transactions.where(F.col("customer_id").isNotNull())
    totals = payments.groupBy("customer_id").agg(
        F.count("*").alias("transaction_count"),
        rejected_count(),
        finite_sum("amount").alias("total_amount"),
        F.max("risk_score").alias("max_risk"),
        F.max(F.struct("detected_at", "id", "status")).alias("last"),
    )
    return (
        totals.join(
            _count_distinct_by_key(payments, "customer_id", "device_id", "devices"),
            "customer_id",
        )
        .join(
            _count_distinct_by_key(payments, "customer_id", "merchant_id", "merchants"),
            "customer_id",
        )
        .join(alerts.groupBy("customer_id").count(), "customer_id", "left")
        .select(
            "customer_id",
            "transaction_count",
            "rejected_count",
            F.col("devices").alias("device_count"),
            F.col("merchants").alias("merchant_count"),
            "total_amount",
            "max_risk",
            F.col("last.detected_at").alias("last_detected_at"),
            F.col("last.status").alias("last_status"),
            F.coalesce("count", F.lit(0)).alias("alert_count"),
        )
    )


def rank_merchants(transactions: DataFrame) -> DataFrame:
    """Rank merchants by observed minus expected rejections, given the overall rejection rate."""
    payments = transactions.where(F.col("merchant_id").isNotNull())
    amount_distribution = Distribution(
        payments.withColumn("value", finite_or_null("amount")),
        ["merchant_id"],
        rejected_count(),
    )
    count_exprs = [
        sum_or_zero("rows").alias("transaction_count"),
        sum_or_zero("rejected_count").alias("rejected_count"),
    ]
    total_rows, total_rejected = amount_distribution.cells.agg(*count_exprs).first()
    customer_counts = _count_distinct_by_key(
        payments, "merchant_id", "customer_id", "customer_count"
    )
    merchants = checkpointed(
        amount_distribution.cells.groupBy("merchant_id")
        .agg(*count_exprs)
        .join(customer_counts, "merchant_id")
        .join(amount_distribution.median("median_amount"), "merchant_id", "left")
    )

    # Scale both values by the total row count so the ranking uses exact integer arithmetic.
    expected = exact_product("transaction_count", F.lit(total_rejected))
    observed = exact_product("rejected_count", F.lit(total_rows))
    ranked, _ = number_rows(merchants, [expected - observed, "merchant_id"], "rank_no")
    return ranked.select(
        "merchant_id",
        "transaction_count",
        "rejected_count",
        "customer_count",
        "median_amount",
        (expected.cast("double") / total_rows).alias("expected_rejections"),
        "rank_no",
    )


def summarize_shared_devices(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Summarize activity on devices used by two or more customers."""
    payments = transactions.where(F.col("device_id").isNotNull())
    device_usage = payments.groupBy("device_id", "customer_id").agg(
        F.count("*").alias("transaction_count"),
        rejected_count(),
        F.min("detected_at").alias("first_seen"),
        F.max("detected_at").alias("last_seen"),
    )
    devices = (
        with_customer_flag(device_usage, alerts, "alerted")
        .groupBy("device_id")
        .agg(
            F.count("customer_id").alias("customer_count"),
            F.count_if("alerted").alias("alerted_customers"),
            F.sum("transaction_count").alias("transaction_count"),
            F.sum("rejected_count").alias("rejected_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .where("customer_count >= 2")
    )
    account_counts = _count_distinct_by_key(
        payments, "device_id", "account_id", "account_count"
    )
    return devices.join(account_counts, "device_id").select(
        "device_id", "customer_count", "account_count", *devices.columns[2:]
    )


def with_customer_flag(df: DataFrame, flagged: DataFrame, output_col: str) -> DataFrame:
    """Add a boolean column indicating whether the row's ``customer_id`` appears in ``flagged``."""
    customers = materialize_distinct_keys(flagged, "customer_id").withColumn(
        output_col, F.lit(True)
    )
    return df.join(customers, "customer_id", "left").fillna(False, output_col)


def compute_payment_velocity(transactions: DataFrame) -> DataFrame:
    """Compute each payment's customer and merchant velocity over the trailing hour and day.

    Only strictly earlier event times are included, which prevents data leakage in training.
    """
    payments = transactions.select(
        "id",
        "customer_id",
        "merchant_id",
        finite_or_null("amount").alias("amount"),
        has_status(REJECTED).cast("int").alias("rejected"),
        prevent_filter_pushdown(epoch_micros(parse_event_time())).alias("micros"),
    )
    payments = scratch_table(payments.where(F.col("micros").isNotNull()), "payments")

    hour = timedelta(hours=1)
    day = timedelta(hours=24)
    one = F.lit(1)
    aggregates = {
        "customer_id": {
            "customer_count_1h": TrailingAggregate("sum", one, hour),
            "customer_count_24h": TrailingAggregate("sum", one, day),
            "customer_max_amount_24h": TrailingAggregate("max", "amount", day),
        },
        "merchant_id": {
            "merchant_count_24h": TrailingAggregate("sum", one, day),
            "merchant_rejected_24h": TrailingAggregate("sum", "rejected", day),
        },
    }
    velocity = with_trailing_totals(payments, "micros", aggregates)
    return velocity.select("id", *aggregates["customer_id"], *aggregates["merchant_id"])
