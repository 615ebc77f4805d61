"""Aggregates over trailing time windows."""

import math
from dataclasses import dataclass
from datetime import timedelta
from itertools import chain
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from riskloom.functions.columns import ColumnOrName, to_column
from riskloom.functions.numbers import floor_to
from riskloom.functions.times import to_micros
from riskloom.operators.groups import has_hot_key, union_all
from riskloom.workspace import scratch_table, task_count

# A hot key's rows are distributed across tasks in time buckets no wider than this.
_MAX_BUCKET_WIDTH = timedelta(minutes=5)
# A key is hot if fewer than this many keys of its size would fill a shuffle partition.
_KEYS_PER_PARTITION = 4
_ROWS_PER_TASK = 25_000


def repeat_on_following_days(
    daily_df: DataFrame, day_col: str, num_days: int
) -> DataFrame:
    """Replicate each row of a daily summary for its own day and the next ``num_days`` days.

    ``days_ago`` is the offset from the original day. Grouping by ``day_col`` gives trailing totals.
    """
    exploded = daily_df.withColumn(
        "days_ago", F.explode(F.sequence(F.lit(0), F.lit(num_days)))
    )
    return exploded.withColumn(day_col, F.date_add(day_col, F.col("days_ago")))


@dataclass(frozen=True)
class TrailingAggregate:
    """A sum or maximum from ``span`` before a row's time up to, but not including, that time."""

    kind: Literal["sum", "max"]
    value: ColumnOrName
    span: timedelta

    def aggregate(self, value: ColumnOrName) -> Column:
        return F.sum(value) if self.kind == "sum" else F.max(value)

    def combine(self, left: Column, right: Column) -> Column:
        if self.kind == "sum":
            return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))
        return F.greatest(left, right)


def with_trailing_totals(
    df: DataFrame, time: str, totals_by_key: dict[str, dict[str, TrailingAggregate]]
) -> DataFrame:
    """Add named trailing aggregates for each key column; ``time`` is in microseconds.

    A sum over no rows is 0, and a null key yields null aggregates. Unlike a sliding window frame,
    this avoids recomputing the aggregate for every row and processing a hot key in a single task.
    Rows are shuffled once per key column, together with the aggregates computed so far. ``df`` is
    read several times.
    """
    spark, row_count = df.sparkSession, df.count()
    num_tasks = task_count(spark, row_count, _ROWS_PER_TASK)
    hot_key_divisor = _KEYS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    result = df
    for key, totals in totals_by_key.items():
        spans = [to_micros(total.span) for total in totals.values()]
        bucket_width = math.gcd(to_micros(_MAX_BUCKET_WIDTH), *spans)
        is_hot = has_hot_key(df, [key], row_count, hot_key_divisor)
        values = {name: to_column(total.value) for name, total in totals.items()}
        values["_cell"] = F.when(is_hot, floor_to(time, bucket_width))
        hot_df = df.where(is_hot).withColumns(values).select(key, time, *values)
        hot_df = scratch_table(hot_df, "hot_keys")

        if (
            hot_df.groupBy(key, "_cell")
            .count()
            .where(F.col("count") > row_count / hot_key_divisor)
            .isEmpty()
        ):
            result = _totals_by_time_bucket(
                result.withColumns(values), hot_df, key, time, totals, num_tasks
            )
        else:
            # Time bucketing cannot split rows that share a timestamp. Pre-aggregate them before
            # the shuffle and join the results back, since Spark can split a skewed join.
            group_keys = [key, time, "_cell"]
            preaggregated = _merged(df.withColumns(values), group_keys, totals)
            hot_df = _merged(hot_df, group_keys, totals)
            totals_df = _totals_by_time_bucket(
                preaggregated, hot_df, key, time, totals, num_tasks
            )
            result = result.join(totals_df, [key, time], "left")
    return result.select(*df.columns, *chain(*totals_by_key.values()))


def _merged(
    df: DataFrame, by: list[str], totals: dict[str, TrailingAggregate]
) -> DataFrame:
    agg_exprs = [total.aggregate(name).alias(name) for name, total in totals.items()]
    return df.groupBy(*by).agg(*agg_exprs)


def _totals_by_time_bucket(
    df: DataFrame,
    hot_df: DataFrame,
    key: str,
    time: str,
    totals: dict[str, TrailingAggregate],
    num_tasks: int,
) -> DataFrame:
    """Replace each value column with its trailing aggregate, with work linear in the row count.

    A non-hot key has a single null bucket (``_cell``) for its whole history. A hot key's buckets
    get their lookback data from ``hot_df``, which holds the values of the hot keys only.
    """
    combined = union_all(
        df.withColumn("_own", F.lit(True)),
        _build_lookback_rows(hot_df, key, time, totals),
    )
    combined = combined.repartition(num_tasks, key, "_cell")

    has_key_and_time = F.col(key).isNotNull() & F.col(time).isNotNull()
    results = {}
    for name, total in totals.items():
        is_integer_sum = total.kind == "sum" and isinstance(
            combined.schema[name].dataType, IntegralType
        )
        method = (
            _trailing_sum_by_difference if is_integer_sum else _trailing_total_by_blocks
        )
        results[name] = F.when(
            has_key_and_time, method(total, name, [key, "_cell"], time)
        )
    return combined.withColumns(results).where("_own").drop("_own", "_cell")


def _build_lookback_rows(
    hot_df: DataFrame, key: str, time: str, totals: dict[str, TrailingAggregate]
) -> DataFrame:
    """Build the extra rows that give each time bucket its lookback history.

    The bucket width divides every span, so a trailing window covers the end of one bucket, a fixed
    number of full buckets, and the start of the current one. The first bucket's rows are replicated
    into the bucket one span later. The full buckets are aggregated into a single row, timestamped
    just before the current bucket.
    """
    spans = {name: to_micros(total.span) for name, total in totals.items()}
    hot_df = hot_df.dropna(subset=[key, time])

    shift = F.col("_shift")
    shifts = F.lit(sorted(set(spans.values()))).cast("array<bigint>")
    replicated = hot_df.withColumn("_shift", F.explode(shifts)).select(
        key,
        time,
        (F.col("_cell") + shift).alias("_cell"),
        *[
            F.when(shift == span, F.col(name)).alias(name)
            for name, span in spans.items()
        ],
    )
    bucket_window = Window.partitionBy(key).orderBy("_cell")
    full_buckets = _merged(hot_df, [key, "_cell"], totals).withColumns(
        {
            name: total.aggregate(name).over(
                bucket_window.rangeBetween(1 - spans[name], -1)
            )
            for name, total in totals.items()
        }
    )
    return union_all(replicated, full_buckets.withColumn(time, F.col("_cell") - 1))


def _lookback_window(span: int, group: list[ColumnOrName], time: str) -> WindowSpec:
    """Return a window from the group's latest row back to ``span`` before the current row.

    The frame only grows, so Spark updates its aggregate incrementally instead of recomputing it.
    """
    latest_first = Window.partitionBy(*group).orderBy(F.desc(time))
    return latest_first.rangeBetween(Window.unboundedPreceding, span)


def _trailing_sum_by_difference(
    total: TrailingAggregate, value: str, group: list[str], time: str
) -> Column:
    """Compute a trailing sum as the difference of two running sums. Exact for integers only."""
    sum_from_start, sum_from_current = (
        F.coalesce(F.sum(value).over(_lookback_window(span, group, time)), F.lit(0))
        for span in (to_micros(total.span), 0)
    )
    return sum_from_start - sum_from_current


def _trailing_total_by_blocks(
    total: TrailingAggregate, value: str, group: list[str], time: str
) -> Column:
    """Compute a trailing aggregate without subtraction (based on van Herk, 1992).

    Time is split into blocks of one span each. The result combines a prefix of the current block
    with the suffix of the previous block that starts at the window's earliest row.
    """
    span = to_micros(total.span)
    block_start = floor_to(time, span)
    block_keys = [*group, block_start]
    lookback = _lookback_window(span, group, time)
    prefix_window = (
        Window.partitionBy(*block_keys)
        .orderBy(time)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    if total.kind == "max":
        # Take the maximum of the earliest block in the frame, which avoids a sort by block.
        suffix_total = F.max(F.struct(-block_start, value)).over(lookback)[value]
    else:
        suffix_total = F.last(
            F.sum(value).over(_lookback_window(0, block_keys, time))
        ).over(lookback)
    overlaps_previous_block = F.last(time).over(lookback) < block_start
    return total.combine(
        total.aggregate(value).over(prefix_window),
        F.when(overlaps_previous_block, suffix_total),
    )
