"""Distributed row numbering and running totals for data too large for a single task.

Spark processes each window partition in one task, which does not scale to a global ordering or a
skewed key. These operators range-partition the data evenly, compute results within each
partition, and apply offsets from the other partitions. Spark resamples the range boundaries on
every evaluation, so the partitioned data is checkpointed.

Range partitioning scans its input twice. Aggregate or checkpoint expensive inputs first.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.functions.columns import ColumnOrName, to_column
from riskloom.operators.groups import null_safe_join, union_all
from riskloom.workspace import checkpointed

_PARTITION_ID = "_slice"
# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def number_rows(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str, start: int = 1
) -> tuple[DataFrame, int]:
    """Add consecutive row numbers in ascending ``order`` and return the result and its row count.

    ``order`` should be unique: ties are numbered arbitrarily and processed in the same task.
    """
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    partitioned = checkpointed(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns({_PARTITION_ID: F.spark_partition_id(), output_col: position})
    )
    sizes = dict(partitioned.groupBy(_PARTITION_ID).count().collect())
    partition_ids = range(max(sizes, default=0))
    offsets = accumulate((sizes.get(i, 0) for i in partition_ids), initial=start)
    offset = F.expr(f"array({', '.join(f'{n}L' for n in offsets)})[{_PARTITION_ID}]")
    return partitioned.withColumn(output_col, offset + F.col(output_col)).drop(
        _PARTITION_ID
    ), sum(sizes.values())


@dataclass(frozen=True)
class RunningAggregate:
    """A sum or maximum over the preceding rows, following rows or all rows of a group."""

    kind: Literal["sum", "max"]
    scope: Literal["before", "after", "group"]
    value: ColumnOrName

    def aggregate(self, value: ColumnOrName) -> Column:
        return F.sum(value) if self.kind == "sum" else F.max(value)

    def combine(self, local_total: Column, offset: Column) -> Column:
        """Merge a partition-local total with its offset. A group-scope offset already includes it."""
        if self.scope == "group":
            return F.coalesce(offset, local_total)
        if self.kind == "sum":
            return F.coalesce(local_total, F.lit(0)) + F.coalesce(offset, F.lit(0))
        return F.greatest(local_total, offset)

    def frame(self, by: Sequence[str], order: Sequence[ColumnOrName]) -> WindowSpec:
        """Return the window specification for this aggregate's scope."""
        window = Window.partitionBy(*by)
        if self.scope == "group":
            return window
        # Spark recomputes a shrinking frame for every row, but updates a growing one incrementally.
        sort_keys = (
            [to_column(key).desc() for key in order] if self.scope == "after" else order
        )
        return window.orderBy(*sort_keys).rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Define a sum over the group's preceding rows, or 0 if there are none."""
    return RunningAggregate("sum", "before", value)


def sum_of_group(value: ColumnOrName) -> RunningAggregate:
    """Define a sum over all rows of the group."""
    return RunningAggregate("sum", "group", value)


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Define a maximum over the group's preceding rows, or null if there are none."""
    return RunningAggregate("max", "before", value)


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running ``aggregates`` for each ``by`` group, in ascending ``order``.

    ``order`` should be unique within a group, so aggregate ties first. Null keys form their own
    group, and an empty ``by`` treats all rows as one group.
    """
    partitioned = df.repartitionByRange(*by, *order).withColumn(
        _PARTITION_ID, F.spark_partition_id()
    )
    if not by:
        partitioned, by = partitioned.withColumn("_group", F.lit(0)), ["_group"]
    partitioned = checkpointed(partitioned)

    offset_cols = {name: F.lit(None) for name in aggregates}
    num_partitions = partitioned.rdd.getNumPartitions()
    if num_partitions > 1:
        offsets = F.broadcast(_compute_partition_offsets(partitioned, by, aggregates))
        # Hash partitioning for the window would send several range partitions to the same task.
        repartitioned = partitioned.repartitionById(num_partitions, _PARTITION_ID)
        partitioned = null_safe_join(
            repartitioned, offsets, [_PARTITION_ID, *by], "left"
        )
        offset_cols = {name: F.col(f"_carry_{name}") for name in aggregates}

    results = {
        name: agg.combine(
            agg.aggregate(agg.value).over(agg.frame([_PARTITION_ID, *by], order)),
            offset_cols[name],
        )
        for name, agg in aggregates.items()
    }
    return partitioned.withColumns(results).drop(
        _PARTITION_ID, "_group", *[f"_carry_{n}" for n in aggregates]
    )


def _compute_partition_offsets(
    partitioned: DataFrame, by: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Compute per-partition offsets for groups that span multiple partitions.

    Only a partition's first and last groups can cross a boundary, so the result has at most two
    rows per partition, regardless of the number of groups.
    """
    offset_aggs = {f"_carry_{name}": agg for name, agg in aggregates.items()}
    partials = partitioned.groupBy(_PARTITION_ID, *by).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in offset_aggs.items()]
    )
    offset_cols = {
        name: agg.aggregate(name).over(agg.frame(by, [_PARTITION_ID]))
        for name, agg in offset_aggs.items()
    }
    num_partitions = F.count("*").over(Window.partitionBy(*by))
    return (
        partials.withColumns({**offset_cols, "_parts": num_partitions})
        .where("_parts > 1")
        .drop("_parts")
    )


def with_totals_as_of(
    probes: DataFrame,
    facts: DataFrame,
    by: Sequence[str],
    time_col: str,
    probe_id_cols: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """As-of join each probe row to ``aggregates`` over the strictly earlier facts in its group.

    Both inputs must have the ``by`` and ``time_col`` columns, and facts must be unique on them.
    The inputs are unioned and sorted, so cost scales with the sum of their sizes, not the product.
    """
    timeline = union_all(
        probes.withColumn("_is_fact", F.lit(False)),
        facts.withColumn("_is_fact", F.lit(True)),
    )
    timeline = with_running_totals(
        timeline, by, [time_col, "_is_fact", *probe_id_cols], **aggregates
    )
    return timeline.where(~F.col("_is_fact")).select(*probes.columns, *aggregates)
