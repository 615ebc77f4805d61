"""Queries that validate, repair, append to and export the two result tables.

Queries that modify a table operate on a copy of it.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.jobs.upkeep import (
    CurrentDecisions,
    append_backlog,
    archive_transactions,
    backfill_alerts,
)
from riskloom.models.bundles import ModelRegistry
from riskloom.operators.groups import union_named
from riskloom.operators.messages import decode_complete_events
from riskloom.plans import DEFAULT_CLOCK
from riskloom.schemas import MESSAGE_ID, PAYMENT_KEY
from riskloom.sources.tables import Tables
from riskloom.workspace import run_concurrently, scratch_path


def upsert_rescored_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newly scored messages and return the current decision per transaction id."""
    tables = Tables(spark, data_dir)
    decisions = CurrentDecisions(spark, scratch_path(spark, "current-decisions"))
    decisions.start_from(tables.transactions())
    decisions.merge(tables.messages(spread=True), ModelRegistry(spark, data_dir).live())
    return decisions.read()


def compact_replayed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the transactions by day, removing duplicates caused by resends and replays."""
    archived = archive_transactions(
        Tables(spark, data_dir).transactions(), scratch_path(spark, "archive")
    )
    return archived.select(
        "id",
        *PAYMENT_KEY,
        "amount",
        "status",
        "detected_at",
        "detected_day",
        "copy_count"
    )
