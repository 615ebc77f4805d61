"""Join streaming payments with historical and streaming alerts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import explode_structs, named_struct
from riskloom.functions.numbers import sum_or_zero
from riskloom.functions.times import floor_time, seconds_between
from riskloom.operators.groups import aggregate_for_skew_join, union_all
from riskloom.operators.messages import decode_messages
from riskloom.operators.ordering import max_before, sum_before, with_totals_as_of
from riskloom.schemas import MESSAGE_ID
from riskloom.sources.outputs import BATCH_NO, BatchTable
from riskloom.sources.totals import TotalsTable
from riskloom.streaming.jobs import StreamJob
from riskloom.workspace import checkpointed, scratch_table

_WATCHLIST_ENTITY_TYPES = ("account", "device")
_ENTITY_KEY = ["entity_type", "entity_id"]


def _explode_entity_ids() -> Column:
    ids = [
        named_struct(entity_type=F.lit(entity), entity_id=f"{entity}_id")
        for entity in _WATCHLIST_ENTITY_TYPES
    ]
    return explode_structs(ids)


def watchlist_flagger(
    messages: DataFrame, alerts: DataFrame, output_dir: str
) -> StreamJob:
    """Flag events whose account or device had an alert before the event arrived.

    ``alerts`` is a static table. Alerts are counted with an as-of join, because joining every event
    to every alert would be quadratic for a device shared by many customers. The watchlist has one
    row per entity and detection time. It is partitioned by entity and cached, so micro-batches do
    not re-read or reshuffle it.
    """
    hits = BatchTable(
        messages.sparkSession,
        f"{output_dir}/hits",
        "msg_partition bigint, msg_offset bigint, transaction_id string, account_alerts bigint, "
        "device_alerts bigint, last_alert_at timestamp_ntz",
    )
    watchlist = alerts.select(
        _explode_entity_ids(), F.col("detected_at").alias("at")
    ).dropna()
    watchlist = watchlist.groupBy(*_ENTITY_KEY, "at").agg(F.count("*").alias("alerts"))
    watchlist = scratch_table(watchlist, "watchlist")
    watchlist = (
        watchlist.repartition(*_ENTITY_KEY).sortWithinPartitions(*_ENTITY_KEY).persist()
    )

    def handle_batch(events: DataFrame, batch_no: int) -> None:
        events = checkpointed(events)
        entities = events.select(_ENTITY_KEY).distinct()
        entity_alerts = checkpointed(watchlist.join(entities, _ENTITY_KEY, "left_semi"))
        first_alerts = aggregate_for_skew_join(
            entity_alerts, *_ENTITY_KEY, first_at=F.min("at")
        )
        alert_counts = with_totals_as_of(
            first_alerts.join(events, _ENTITY_KEY).where("at > first_at"),
            entity_alerts,
            _ENTITY_KEY,
            "at",
            MESSAGE_ID,
            earlier=sum_before("alerts"),
            last_alert_at=max_before(F.when(F.col("alerts").isNotNull(), F.col("at"))),
        )
        aggs = [
            sum_or_zero(F.when(F.col("entity_type") == entity, F.col("earlier"))).alias(
                f"{entity}_alerts"
            )
            for entity in _WATCHLIST_ENTITY_TYPES
        ]
        flagged = alert_counts.where("earlier > 0").groupBy(
            *MESSAGE_ID, "transaction_id"
        )
        hits.append(
            flagged.agg(*aggs, F.max("last_alert_at").alias("last_alert_at")), batch_no
        )

    events = decode_messages(
        messages, ["transaction_id", "account_id", "device_id"]
    ).select(
        *MESSAGE_ID,
        "transaction_id",
        F.col("msg_time").alias("at"),
        _explode_entity_ids(),
    )
    return StreamJob.of(events, f"{output_dir}/checkpoint", handle_batch, hits.read)


def _join_followup_payments(
    alerts: DataFrame, payments: DataFrame, window: timedelta
) -> DataFrame:
    """Join on account and time bucket, so each payment is compared only with nearby alerts."""
    bucketed_alerts = alerts.where("is_alert").select(
        F.col("id").alias("alert_id"),
        "account_id",
        F.col("detected_at").alias("alert_at"),
        F.explode(F.array("start", F.col("start") + F.lit(window))).alias("start"),
    )
    candidates = bucketed_alerts.join(
        payments.where("NOT is_alert"), ["account_id", "start"]
    )
    delay = F.col("detected_at") - F.col("alert_at")
    return candidates.where((delay > timedelta()) & (delay <= window)).withColumn(
        "seconds_after", seconds_between("alert_at", "detected_at")
    )


def followup_matcher(
    alerts: DataFrame,
    transactions: DataFrame,
    output_dir: str,
    window: timedelta = timedelta(minutes=10),
) -> StreamJob:
    """Match each alert to its account's payments in the following ``window``. Both are streams.

    Every micro-batch is stored and indexed by time bucket. A new batch is joined only against
    batches that may contain matches, so either side can arrive arbitrarily late.
    These are batch joins, so Spark splits only the partitions of skewed accounts, as configured by
    ``spark.sql.adaptive.skewJoin``.
    """
    spark = alerts.sparkSession
    common_cols = ("id", "account_id", "detected_at")
    events = union_all(
        alerts.select(*common_cols, F.lit(True).alias("is_alert")),
        transactions.select(
            *common_cols, F.lit(False).alias("is_alert"), "amount", "status"
        ),
    ).dropna(subset=["account_id", "detected_at"])
    events = events.withColumn("start", floor_time("detected_at", window))
    history = BatchTable(spark, f"{output_dir}/seen", events.schema)
    index = TotalsTable(
        spark,
        f"{output_dir}/index",
        "start timestamp_ntz, is_alert boolean, seen_in bigint, row_count bigint",
        ["start", "is_alert", "seen_in"],
    )
    output_table = BatchTable(
        spark,
        f"{output_dir}/table",
        "alert_id bigint, id bigint, account_id string, amount double, status string, "
        "seconds_after double",
    )

    def handle_batch(batch_df: DataFrame, batch_no: int) -> None:
        history.write_once(batch_no, batch_df)
        new_df = history.read_numbered([batch_no])
        adjacent_bucket = F.col("start") + F.when(F.col("is_alert"), window).otherwise(
            -window
        )
        lookup_keys = new_df.select(
            F.explode(F.array("start", adjacent_bucket)).alias("start"),
            F.expr("NOT is_alert AS is_alert"),
        ).distinct()
        index_hits = index.read(around=lookup_keys).join(
            lookup_keys, ["start", "is_alert"], "left_semi"
        )
        batch_nos = {
            row.seen_in for row in index_hits.select("seen_in").distinct().collect()
        }
        prior_df = history.read_numbered(sorted(batch_nos - {batch_no}))
        matches = _join_followup_payments(new_df, new_df.union(prior_df), window).union(
            _join_followup_payments(prior_df, new_df, window)
        )
        output_table.append(matches, batch_no)
        index.add(
            new_df.selectExpr("*", f"{BATCH_NO} AS seen_in", "1 AS row_count"), batch_no
        )

    return StreamJob.of(
        events, f"{output_dir}/checkpoint", handle_batch, output_table.read
    )
