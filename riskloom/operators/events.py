"""Convert labelled records to transaction events with synthetic IDs and payment attributes."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.times import format_event_time, time_literal
from riskloom.schemas import FEATURES, LABEL

# Entity ID column -> (prefix, starting number, number of records before the IDs repeat).
ENTITY_IDS = {
    "customer_id": ("CUS_", 100000, 5000),
    "account_id": ("ACC_", 200000, 5000),
    "device_id": ("DEV_", 300000, 3000),
}
# Possible values for an event's channel, transaction type and merchant number.
CHANNEL = "mobile"
TRANSACTION_TYPES = ("transfer", "payment", "topup", "withdraw", "online_purchase")
MERCHANT_NUMBERS = range(1000, 10000)


def _prefixed_id(prefix: str, number: Column) -> Column:
    return F.concat(F.lit(prefix), number.cast("string"))


def build_events(records: DataFrame, event_time: datetime, seed: int = 42) -> DataFrame:
    """Build one 39-field event per record. Records must have a zero-based ``record_no``.

    Transaction type and merchant are derived from a hash of the record number, so task retries
    and reruns produce the same event.
    """
    record_no = F.col("record_no")

    def hash_bucket(attribute: str, num_buckets: int) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(f"{attribute}:{seed}"), record_no), F.lit(num_buckets)
        ).cast("int")

    merchant_no = MERCHANT_NUMBERS.start + hash_bucket(
        "merchant", len(MERCHANT_NUMBERS)
    )
    transaction_type = F.lit(list(TRANSACTION_TYPES))[
        hash_bucket("type", len(TRANSACTION_TYPES))
    ]
    return records.select(
        "record_no",
        F.format_string("TXN_%08d", record_no).alias("transaction_id"),
        *[
            _prefixed_id(prefix, start + record_no % cardinality).alias(name)
            for name, (prefix, start, cardinality) in ENTITY_IDS.items()
        ],
        F.lit(CHANNEL).alias("channel"),
        transaction_type.alias("transaction_type"),
        _prefixed_id("MER_", merchant_no).alias("merchant_id"),
        format_event_time(time_literal(event_time)).alias("event_time"),
        LABEL,
        *FEATURES,
    )
