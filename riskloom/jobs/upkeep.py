"""Batch maintenance jobs for the decision store. Stop the detector while they write."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.times import day_of, time_literal
from riskloom.models.bundles import ModelBundle
from riskloom.models.scoring import with_decisions
from riskloom.operators.groups import has_hot_key, last_per_key
from riskloom.operators.messages import decode_complete_events
from riskloom.operators.reconciliation import (
    alerts_for,
    is_backlog,
    missing_alerts,
    without_replays,
)
from riskloom.schemas import ARRIVAL_ORDER, COMPONENTS, EVENT_FIELDS, PAYMENT_KEY
from riskloom.sources.outputs import KeyedTable, Snapshot
from riskloom.sources.store import DecisionStore, ResultTable
from riskloom.workspace import checkpointed

# Each archive task sorts its rows twice, so it gets well under half of an input split.
_ARCHIVE_TASKS_PER_SPLIT = 4
# A payment key is hot if fewer than this many keys of its size would fill an archive task.
_KEYS_PER_TASK = 4


def append_backlog(
    messages_df: DataFrame,
    bundle: ModelBundle,
    store: DecisionStore,
    detected_at: datetime,
) -> tuple[DataFrame, DataFrame]:
    """Batch-score and append the messages that arrived after the latest stored decision.

    Ids continue without gaps in arrival order. Returns the new transactions and alerts, read back
    from the store. If the job stops between the two writes, :func:`backfill_alerts` inserts the
    missing alerts.
    """
    backlog_df = messages_df.where(is_backlog(store.transactions.read()))
    scored_df = checkpointed(
        with_decisions(decode_complete_events(backlog_df, EVENT_FIELDS), bundle)
        .drop("msg_key", "msg_value", *COMPONENTS)
        .withColumns(
            {
                "detected_at": time_literal(detected_at),
                "model_version": F.lit(bundle.version),
            }
        )
    )
    transactions_df = store.transactions.load_with_new_ids(scored_df, ARRIVAL_ORDER)
    return transactions_df, store.alerts.load_with_new_ids(
        alerts_for(transactions_df), ("id",)
    )


def backfill_alerts(transactions_df: DataFrame, alerts_table: ResultTable) -> DataFrame:
    """Insert an alert for each rejected payment that has none, and return the new alerts."""
    missing_df = checkpointed(missing_alerts(transactions_df, alerts_table.read()))
    return alerts_table.load_with_new_ids(missing_df, ("id",))


def archive_transactions(transactions_df: DataFrame, archive_dir: str) -> DataFrame:
    """Overwrite the archive with one row per payment, partitioned by day, and return it.

    A single range shuffle on event time both co-locates a payment's duplicates and limits the
    day partitions each task writes, since most payments are scored soon after they are sent.
    """
    num_tasks = _ARCHIVE_TASKS_PER_SPLIT * max(
        transactions_df.rdd.getNumPartitions(), 1
    )
    is_hot = has_hot_key(
        transactions_df,
        PAYMENT_KEY,
        transactions_df.count(),
        _KEYS_PER_TASK * num_tasks,
    )
    by_time_df = transactions_df.where(~is_hot).repartitionByRange(
        num_tasks, "event_time", "transaction_id"
    )
    # A hot key would skew one range partition, so deduplicate its rows before the shuffle.
    hot_df = _prepare_archive_rows(transactions_df.where(is_hot)).hint(
        "rebalance", "detected_day"
    )
    archive_df = _prepare_archive_rows(by_time_df).unionByName(hot_df)
    snapshot = Snapshot(transactions_df.sparkSession, archive_dir)
    with snapshot.next_version() as version_dir:
        archive_df.write.partitionBy("detected_day").parquet(
            f"{version_dir}/transactions"
        )
    return snapshot.read("transactions", archive_df.schema)


def _prepare_archive_rows(transactions_df: DataFrame) -> DataFrame:
    return without_replays(transactions_df).withColumn(
        "detected_day", day_of("detected_at")
    )


class CurrentDecisions:
    """Table of the latest decision per transaction id, with its origin in ``merge_action``.

    ``KEPT`` marks an unchanged stored decision, ``UPDATED`` one overwritten by a message, and
    ``INSERTED`` one whose id appears only in messages.
    """

    _VALUES = ("customer_id", "amount", "fraud_probability", "risk_score", "status")
    _SCHEMA = (
        "transaction_id string, customer_id string, amount double, fraud_probability double, "
        "risk_score int, status string, merge_action string"
    )

    def __init__(self, spark: SparkSession, table_dir: str):
        self._table = KeyedTable(spark, table_dir, self._SCHEMA, ["transaction_id"])

    def start_from(self, transactions_df: DataFrame) -> None:
        """Initialize the table with the stored row that has the highest ``id`` per transaction id."""
        latest_df = self._last_decisions(transactions_df, ("id",))
        self._table.upsert(latest_df.withColumn("merge_action", F.lit("KEPT")))

    def merge(self, messages_df: DataFrame, bundle: ModelBundle) -> None:
        """Upsert the decision for each transaction id's latest message. This is idempotent."""
        events_df = decode_complete_events(
            messages_df, ["transaction_id", "customer_id"]
        )
        latest_df = self._last_decisions(
            with_decisions(events_df, bundle), ARRIVAL_ORDER
        )
        existing_df = self.read().select("transaction_id", "merge_action")
        action = F.when(F.col("merge_action") != "INSERTED", "UPDATED").otherwise(
            "INSERTED"
        )
        changes_df = latest_df.join(existing_df, "transaction_id", "left").withColumn(
            "merge_action", action
        )
        self._table.upsert(changes_df)

    def read(self) -> DataFrame:
        """Return the current decision for each transaction id."""
        return self._table.read()

    def _last_decisions(self, df: DataFrame, order_cols: tuple[str, ...]) -> DataFrame:
        valid_df = df.where(F.col("transaction_id").isNotNull())
        projected_df = valid_df.select("transaction_id", *self._VALUES, *order_cols)
        return last_per_key(projected_df, ["transaction_id"], F.struct(*order_cols))
