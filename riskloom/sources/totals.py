"""Incremental aggregates by time and key that accept arbitrarily late data."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions.numbers import floor_to
from riskloom.functions.times import epoch_micros, to_micros
from riskloom.operators.groups import Merge, union_all
from riskloom.sources.outputs import BatchTable
from riskloom.sources.tables import small_table

_INDEX_FILE = "_periods.json"


class TotalsTable:
    """A table with one row of aggregates per ``key``. The first key column must be a timestamp.

    Rows are partitioned by ``period`` on that timestamp. Each batch rewrites only the affected
    partitions and stores an index mapping every partition to the batch with its current rows.
    Update cost is therefore independent of history length, and late data is never dropped.
    Columns are summed unless ``merges`` specifies another aggregate function.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        period: timedelta = timedelta(days=1),
        merges: Mapping[str, Merge] | None = None,
    ):
        self.batches = BatchTable(spark, path, schema)
        self._key, self._period = list(key), period
        value_cols = [name for name in self.batches.schema.names if name not in key]
        self._merges = dict.fromkeys(value_cols, F.sum) | dict(merges or {})

    def add(self, df: DataFrame, batch_no: int, tags: Sequence[str] = ()) -> None:
        """Merge ``df`` into the totals, unless the batch already exists.

        ``df`` must contain the table's columns. Usable with ``foreachBatch``.
        """
        if self.batches.has_batch(batch_no):
            return
        batch_totals = self._merged(df).persist()
        try:
            affected_periods, index = self._periods_of(batch_totals), self._index()
            totals = self._merged(
                union_all(self._read(index, affected_periods), batch_totals)
            )
            by_period = totals.withColumn("period", self._period_start())
            writer = by_period.hint("rebalance", "period").write.partitionBy("period")
            with self.batches.new_batch(batch_no, tags) as staging:
                writer.parquet(staging.path)
                index |= dict.fromkeys(affected_periods, batch_no)
                (staging / _INDEX_FILE).write_text(json.dumps(index))
        finally:
            batch_totals.unpersist()

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Read current totals, optionally pruned to the periods of the timestamps in ``around``."""
        index = self._index()
        return self._read(index, index if around is None else self._periods_of(around))

    def _merged(self, df: DataFrame) -> DataFrame:
        aggs = [agg_fn(name).alias(name) for name, agg_fn in self._merges.items()]
        return self.batches.conformed(df.groupBy(*self._key).agg(*aggs))

    def _period_start(self) -> Column:
        return floor_to(epoch_micros(self._key[0]), to_micros(self._period)).cast(
            "string"
        )

    def _periods_of(self, df: DataFrame) -> list[str]:
        return [row[0] for row in df.select(self._period_start()).distinct().collect()]

    def _index(self) -> dict[str, int]:
        index_files = [
            self.batches.location(n) / _INDEX_FILE for n in self.batches.last_batch()
        ]
        return json.loads(index_files[0].read_text()) if index_files else {}

    def _read(self, index: dict[str, int], periods: Iterable[str]) -> DataFrame:
        table = self.batches
        stored_periods = index.keys() & set(periods)
        batch_dirs = {
            n: table.location(n).path for n in {index[p] for p in stored_periods}
        }
        paths = [f"{batch_dirs[index[p]]}/period={p}" for p in stored_periods]
        if not paths:
            return small_table(table.spark, table.schema)
        return table.spark.read.schema(table.schema).parquet(*paths)
