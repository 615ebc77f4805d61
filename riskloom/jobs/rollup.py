"""Hourly KPI rollup per merchant, updated incrementally from newly stored rows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import prevent_filter_pushdown
from riskloom.functions.times import floor_time, parse_event_time
from riskloom.operators.kpis import additive_aggregates, average_risk
from riskloom.sources.store import Position, ResultTable
from riskloom.sources.totals import TotalsTable

_LOAD_TAG = "load-"
_POSITION_TAG = "position"
_ROLLUP_KEYS = ("event_hour", "merchant_id")
_SCHEMA = (
    "event_hour timestamp_ntz, merchant_id string, transaction_count bigint, "
    "rejected_count bigint, total_amount double, risk_sum bigint, risk_count bigint"
)


class HourlyRollup:
    """Totals by event hour and merchant, stored as additive aggregates for incremental loads."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self._table = TotalsTable(spark, table_dir, _SCHEMA, _ROLLUP_KEYS)

    def apply(self, load_id: str, transactions: DataFrame) -> bool:
        """Merge a load idempotently. Return True if merged, False if its ID was already applied.

        Only the affected days are read and rewritten, including those with late-arriving data. The
        load ID is recorded in the same atomic write. Rows without a valid event time are dropped.
        """
        is_new = _LOAD_TAG + load_id not in self._table.batches.tags()
        if is_new:
            self._add(transactions, _LOAD_TAG + load_id)
        return is_new

    def catch_up(self, transactions: ResultTable) -> int:
        """Merge all writes since the last call as a single load and return the number of writes."""
        batches = self._table.batches
        tags = (
            tag for batch_no in batches.newest_first() for tag in batches.tags(batch_no)
        )
        last_tag = next(
            (tag for tag in tags if tag.startswith(_POSITION_TAG)), _POSITION_TAG
        )
        start = Position(*map(int, last_tag.split("-")[1:]))
        end = transactions.position()
        if end != start:
            tag = f"{_POSITION_TAG}-{end.batches}-{end.loads}"
            self._add(transactions.read_between(start, end), tag)
        return sum(end) - sum(start)

    def _add(self, transactions: DataFrame, tag: str) -> None:
        totals = (
            transactions.select(
                "*", prevent_filter_pushdown(parse_event_time()).alias("event_at")
            )
            .where(F.col("event_at").isNotNull())
            .groupBy(
                floor_time("event_at", timedelta(hours=1)).alias("event_hour"),
                "merchant_id",
            )
            .agg(*additive_aggregates())
        )
        self._table.add(totals, self._table.batches.next_batch_no(), [tag])

    def read(self) -> DataFrame:
        """Return the current KPIs for each hour and merchant."""
        return self._table.read().select(
            *_ROLLUP_KEYS,
            "transaction_count",
            "rejected_count",
            "total_amount",
            average_risk(),
        )
