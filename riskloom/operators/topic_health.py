"""Data quality checks for a topic: invalid values, missing fields, offset gaps and duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import all_present
from riskloom.functions.times import day_of
from riskloom.operators.messages import decode_messages
from riskloom.operators.ordering import max_before, with_running_totals
from riskloom.schemas import EVENT_FIELDS, FEATURES, WIRE_NAMES


def value_bytes() -> Column:
    """Return the length of ``msg_value`` in bytes, or 0 if it is null."""
    return F.coalesce(F.length("msg_value"), F.lit(0))


def message_digest() -> Column:
    """Return a 32-byte SHA-256 digest of the message key and value, to avoid shuffling them.

    A length prefix makes the key/value boundary unambiguous, and -1 distinguishes null from empty.
    """
    lengths = [
        F.coalesce(F.length(name), F.lit(-1)) for name in ("msg_key", "msg_value")
    ]
    prefix = F.concat_ws(":", *lengths, F.lit("")).cast("binary")
    parts = [F.coalesce(name, F.lit(b"")) for name in ("msg_key", "msg_value")]
    return F.unhex(F.sha2(F.concat(prefix, *parts), 256))


def find_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return the raw messages that cannot be scored, with the cause and any invalid features."""
    events = decode_messages(messages, ["transaction_id", *FEATURES])
    feature_checks = ", ".join(
        f"if({name} IS NULL OR isnan({name}), '{WIRE_NAMES[name]}', NULL)"
        for name in FEATURES
    )
    cause = (
        F.when(value_bytes() == 0, "EMPTY")
        .when(~F.col("well_formed"), "MALFORMED")
        .otherwise("BAD_FEATURE")
    )
    return events.where(~F.coalesce(all_present(FEATURES), F.lit(False))).select(
        *messages.columns,
        "transaction_id",
        cause.alias("cause"),
        F.expr(
            f"if(well_formed, array_compact(array({feature_checks})), array())"
        ).alias("bad_features"),
        value_bytes().alias("value_bytes"),
    )


def field_completeness(messages: DataFrame) -> DataFrame:
    """Count null or NaN values per arrival day and event field."""

    def missing_stats(name: str) -> Column:
        is_missing = (
            f"{name} IS NULL OR isnan({name})"
            if name in FEATURES
            else f"{name} IS NULL"
        )
        return F.expr(
            f"struct('{WIRE_NAMES[name]}' AS field_name, {name in FEATURES} AS is_feature, "
            f"count(*) AS message_count, count_if({is_missing}) AS missing_count)"
        )

    return (
        decode_messages(messages)
        .groupBy(day_of("msg_time").alias("msg_day"))
        .agg(F.array(*map(missing_stats, EVENT_FIELDS)).alias("fields"))
        .select("msg_day", F.inline("fields"))
        .withColumn("missing_share", F.col("missing_count") / F.col("message_count"))
    )


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Report the load, offset gaps and duplicate messages for each topic partition."""
    offsets = with_running_totals(
        messages.select("msg_partition", "msg_offset"),
        by=["msg_partition"],
        order=["msg_offset"],
        previous_offset=max_before("msg_offset"),
    )
    gap = F.coalesce(F.col("msg_offset") - F.col("previous_offset") - 1, F.lit(0))
    offset_stats = offsets.groupBy("msg_partition").agg(
        F.count("*").alias("message_count"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count_if(gap > 0).alias("gap_count"),
        F.max(gap).alias("largest_gap"),
    )

    has_key_and_value = F.col("msg_key").isNotNull() & F.col("msg_value").isNotNull()
    digests = messages.select(
        "msg_partition",
        F.when(has_key_and_value, message_digest()).alias("digest"),
        value_bytes().alias("value_bytes"),
    )
    payload_stats = digests.groupBy("msg_partition").agg(
        (F.count("digest") - F.count_distinct("digest")).alias("resent_count"),
        F.sum("value_bytes").alias("value_bytes"),
    )
    return offset_stats.join(payload_stats, "msg_partition")
