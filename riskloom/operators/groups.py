"""Per-key aggregation and join helpers that handle data skew."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import ColumnOrName
from riskloom.workspace import scratch_table

# Number of salt buckets per key.
SALT_BUCKETS = 4096
# Hot key detection flags buckets larger than this multiple of the mean bucket size.
_HOT_BUCKET_FACTOR = 8

type Merge = Callable[[ColumnOrName], Column]


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_named(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Like :func:`union_all`, but prepend a column with each row's source table name."""
    return union_all(
        *[df.select(F.lit(name).alias(name_col), "*") for name, df in tables.items()]
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on ``key`` using null-safe equality. Supports inner and all left join types."""
    aliases = {name: f"_right_{name}" for name in key}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def materialize_distinct_keys(df: DataFrame, *key: ColumnOrName) -> DataFrame:
    """Materialize the distinct keys of ``df`` for use as one side of a join.

    This gives Spark their size, so it can broadcast a small key set. Otherwise it shuffles both
    sides and can split skewed partitions, which it cannot do when a side is a direct aggregate.
    """
    return scratch_table(df.select(*key).distinct(), "keys")


def has_hot_key(
    df: DataFrame, key: Sequence[str], row_count: int, num_partitions: int
) -> Column:
    """Return a predicate matching keys with more than ``row_count / num_partitions`` rows.

    Keys are counted by hash bucket to keep the shuffle small at any cardinality, so keys that
    collide with a hot key also match. Fewer than ``num_partitions`` buckets can be hot.
    Null is treated as a regular key.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(num_partitions * _HOT_BUCKET_FACTOR))
    hot_buckets = (
        df.groupBy(bucket).count().where(F.col("count") > row_count / num_partitions)
    )
    return bucket.isin([bucket_id for bucket_id, _ in hot_buckets.collect()])


def aggregate_for_skew_join(
    df: DataFrame, *key: str, **aggregates: Column
) -> DataFrame:
    """Aggregate by ``key`` so that joining back to ``df`` allows skew join optimization.

    Spark splits skewed partitions only if both sides are shuffled for the join. Grouping by a
    struct of the key prevents it from reusing the aggregate's shuffle.
    """
    grouped = df.groupBy(F.struct(*key).alias("_key"))
    aggregated = grouped.agg(*[expr.alias(name) for name, expr in aggregates.items()])
    return aggregated.select("_key.*", *aggregates)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Column, **aggregates: Column
) -> DataFrame:
    """Return the row with the minimum ``order_by`` per key, plus any per-key ``aggregates``.

    Uses an aggregation rather than a window, so every task reduces a hot key to one row
    before the shuffle.
    """
    return _one_per_key(df, key, F.min_by, order_by, aggregates)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Column, **aggregates: Column
) -> DataFrame:
    """Like :func:`first_per_key`, but return the row with the maximum ``order_by``."""
    return _one_per_key(df, key, F.max_by, order_by, aggregates)


def _one_per_key(
    df: DataFrame,
    key: Sequence[str],
    select_row: Callable[[Column, Column], Column],
    order_by: Column,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    non_key_struct = F.struct(*[name for name in df.columns if name not in key])
    deduplicated = df.groupBy(*key).agg(
        select_row(non_key_struct, order_by).alias("_row"),
        *[expr.alias(name) for name, expr in aggregates.items()],
    )
    return deduplicated.select(*key, "_row.*", *aggregates)


def with_key_totals(
    df: DataFrame, key: str, salt_by: str, **aggregates: tuple[Merge, ColumnOrName]
) -> DataFrame:
    """Add per-key aggregates to every row with a non-null ``key``, using salting to handle skew.

    Each aggregate is a pair such as ``(F.min, "price")``, whose function must be able to merge its
    own partial results. A window partitioned by ``key`` would send a hot key to one task. Instead,
    rows join to their aggregates on the key and a salt hashed from ``salt_by``, which should vary
    within a key. The only window covers at most ``SALT_BUCKETS`` partial aggregates per key.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(SALT_BUCKETS)))
    partials = salted.groupBy(key, "_salt").agg(
        *[
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregates.items()
        ]
    )
    key_window = Window.partitionBy(key)
    merged = partials.withColumns(
        {
            name: agg_func(name).over(key_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted.join(merged, [key, "_salt"]).drop("_salt")


def fill_missing_keys(df: DataFrame, key_col: str, key_range: range) -> DataFrame:
    """Reindex a report with unique keys to ``key_range``, with null values for missing keys."""
    all_keys = df.sparkSession.range(key_range.start, key_range.stop, numPartitions=1)
    return all_keys.select(F.col("id").cast("int").alias(key_col)).join(
        F.broadcast(df), key_col, "left"
    )
