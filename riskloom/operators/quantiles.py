"""Exact quantiles for arbitrarily large groups.

Spark's ``percentile`` holds all distinct values of a group in one task's memory, and a full sort
shuffles the whole table. Instead, a first pass builds a coarse histogram to locate the bucket
containing each requested quantile. A second pass ranks only the values in those buckets, across
as many tasks as needed.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.groups import null_safe_join
from riskloom.operators.ordering import sum_before, with_running_totals
from riskloom.workspace import scratch_table

# Relative bucket width is under 2%. Fewer than 300,000 buckets cover the full range of doubles.
_BUCKET_BITS = 7
_MAX_BUCKET_VALUE = 1e290


def _cell(value: Column) -> Column:
    """Round ``value`` to its leading bits using Veltkamp splitting, preserving order and sign."""
    clamped = F.when(
        F.abs(value) > _MAX_BUCKET_VALUE, F.signum(value) * _MAX_BUCKET_VALUE
    ).otherwise(value)
    scaled = clamped * (2.0 ** (53 - _BUCKET_BITS) + 1)
    return scaled - (scaled - clamped)


class Distribution:
    """The distribution of the ``value`` column per ``by`` group. Values must be finite or null.

    ``cells`` is the histogram, with a row count (``rows``) and any extra ``aggregates`` per group
    and bucket (``cell``). Null values go in a null bucket and are excluded from quantiles.
    """

    def __init__(self, df: DataFrame, by: Sequence[str], *aggregates: Column):
        self._by = list(by)
        self._rows = df.withColumn("cell", _cell(F.col("value")))
        histogram = self._rows.groupBy(*by, "cell").agg(
            F.count("*").alias("rows"), *aggregates
        )
        non_null_count = F.sum(F.when(F.col("cell").isNotNull(), F.col("rows")))
        window = Window.partitionBy(*by)
        count_cols = {
            "_below_cell": non_null_count.over(window.orderBy("cell")) - F.col("rows"),
            "_total": non_null_count.over(window),
        }
        self.cells = scratch_table(histogram.withColumns(count_cols), "histogram")

    def percentiles(self, **percents: int) -> DataFrame:
        """Compute nearest-rank percentiles per group, with one column per keyword argument."""
        columns = [
            _percentile(percent).alias(name) for name, percent in percents.items()
        ]
        return (
            self._ranked_near(list(percents.values())).groupBy(*self._by).agg(*columns)
        )

    def median(self, output_col: str) -> DataFrame:
        """Compute the median per group, averaging the two middle values for even counts."""
        upper_median = F.min(
            F.when(F.col("_rank") * 2 > F.col("_total"), F.col("value"))
        )
        median_expr = (_percentile(50) / 2 + upper_median / 2).alias(output_col)
        return self._ranked_near([50]).groupBy(*self._by).agg(median_expr)

    def _ranked_near(self, percents: Sequence[int]) -> DataFrame:
        """Return each distinct value and its maximum rank for the buckets covering ``percents``."""
        start = F.col("_below_cell")
        end = F.col("_below_cell") + F.col("rows")
        conditions = [
            (F.col("_total") * pct).between(start * 100, end * 100) for pct in percents
        ]
        bucket_keys = [*self._by, "cell"]
        target_buckets = self.cells.where(reduce(or_, conditions)).select(
            *bucket_keys, "_below_cell", "_total"
        )
        value_counts = (
            null_safe_join(self._rows, target_buckets, bucket_keys, "inner")
            .groupBy(*target_buckets.columns, "value")
            .agg(F.count("*").alias("_copies"))
        )
        ranked = with_running_totals(
            value_counts, bucket_keys, ["value"], _below=sum_before("_copies")
        )
        return ranked.withColumn("_rank", start + F.col("_below") + F.col("_copies"))


def _percentile(percent: int) -> Column:
    return F.min(
        F.when(F.col("_rank") * 100 >= F.col("_total") * percent, F.col("value"))
    )
