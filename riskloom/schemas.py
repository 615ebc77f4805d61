"""Column names and table schemas for the payment-risk system."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

COMPONENTS = tuple(f"v{i}" for i in range(1, 29))
FEATURES = ("elapsed_s", *COMPONENTS, "amount")
LABEL = "class_label"

EVENT_TEXTS = (
    "transaction_id",
    "customer_id",
    "account_id",
    "device_id",
    "channel",
    "transaction_type",
    "merchant_id",
    "location_name",
    "event_time",
)
EVENT_FIELDS = (*EVENT_TEXTS, *FEATURES, LABEL)

# Maps each event field to its name in CSV headers and JSON messages.
WIRE_NAMES = {
    **{name: name for name in EVENT_TEXTS},
    "location_name": "location",
    "elapsed_s": "Time",
    **{name: name.upper() for name in COMPONENTS},
    "amount": "Amount",
    LABEL: "Class",
}

MESSAGE_ID = ("msg_partition", "msg_offset")
ARRIVAL_ORDER = ("msg_time", *MESSAGE_ID)
OFFSET_ORDER = ("msg_offset", "msg_partition")

# Transaction IDs can be reused, so a payment's unique key also includes the sender's event time.
PAYMENT_KEY = ("transaction_id", "event_time")


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


MESSAGE_SCHEMA = _schema(
    msg_offset=LongType(),
    msg_partition=LongType(),
    msg_time=TimestampNTZType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)

_PAYMENT_COLUMNS = {
    "id": LongType(),
    "transaction_id": StringType(),
    "customer_id": StringType(),
    "account_id": StringType(),
    "device_id": StringType(),
    "elapsed_s": DoubleType(),
    "amount": DoubleType(),
    "class_label": IntegerType(),
}

TRANSACTION_SCHEMA = _schema(
    **_PAYMENT_COLUMNS,
    transaction_type=StringType(),
    merchant_id=StringType(),
    location_name=StringType(),
    channel=StringType(),
    fraud_probability=DoubleType(),
    risk_score=IntegerType(),
    status=StringType(),
    reason=StringType(),
    event_time=StringType(),
    detected_at=TimestampNTZType(),
)

ALERT_SCHEMA = _schema(
    **_PAYMENT_COLUMNS,
    fraud_probability=DoubleType(),
    risk_score=IntegerType(),
    alert_level=StringType(),
    reason=StringType(),
    event_time=StringType(),
    detected_at=TimestampNTZType(),
)


def require_columns(
    df: DataFrame, columns: Iterable[str], source_name: str = "input"
) -> None:
    """Raise ``ValueError`` listing any of ``columns`` that are missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"{source_name} lacks columns: {', '.join(missing)}")
