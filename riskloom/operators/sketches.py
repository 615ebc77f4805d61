"""Estimates from mergeable sketches: one pass over the table and a shuffle of fixed-size state."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import double_array, explode_structs, named_struct
from riskloom.functions.numbers import is_finite, sum_or_zero
from riskloom.operators.features import is_fraud
from riskloom.operators.kpis import with_detected_day
from riskloom.operators.trailing import repeat_on_following_days

_TASK_GROUPS = 512


def _task_group() -> Column:
    """Return a salt for two-stage aggregation, so no task merges sketches from all the others."""
    return F.pmod(F.spark_partition_id(), F.lit(_TASK_GROUPS)).alias("task_group")


def estimate_active_entities(
    transactions: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct customers and devices per day and over the trailing seven days.

    A theta sketch keeps the ``2 ** sketch_bits`` lowest hashes, for a standard error of 0.8% by
    default. The union of sketches is unaffected by row order or duplicates.
    """
    id_columns = {"customers": "customer_id", "devices": "device_id"}

    def sketch(id_col: str) -> Column:
        # Hash the ids first, because a sketch ignores empty strings.
        return F.theta_sketch_agg(
            F.when(F.col(id_col).isNotNull(), F.xxhash64(id_col)), sketch_bits
        )

    def estimate_distinct(name: str, days: int) -> Column:
        union = F.theta_union_agg(
            F.when(F.col("days_ago") < days, F.col(name)), sketch_bits
        )
        return F.theta_sketch_estimate(union).alias(f"{name}_{days}d")

    daily_sketches = (
        with_detected_day(transactions)
        .select("detected_day", *id_columns.values(), _task_group())
        .groupBy("detected_day", "task_group")
        .agg(
            F.count("*").alias("rows"),
            *[sketch(col).alias(name) for name, col in id_columns.items()],
        )
    )
    return (
        repeat_on_following_days(daily_sketches, "detected_day", 6)
        .groupBy("detected_day")
        .agg(
            F.sum(F.when(F.col("days_ago") == 0, F.col("rows"))).alias(
                "transaction_count"
            ),
            *[estimate_distinct(name, days) for days in (1, 7) for name in id_columns],
        )
        .where("transaction_count > 0")
    )


def build_quantile_summary(df: DataFrame, by: Sequence[str], points: int) -> DataFrame:
    """Summarize each group's ``value`` as quantiles, each representing ``weight`` input rows.

    Each task group sketches its rows and emits at most ``points`` evenly spaced quantiles. That
    shifts the distribution by at most half a step plus the sketch's error of a fifth of a step, so
    the rank error is at most ``0.7 / points``. ``highest`` is each partial summary's exact maximum.
    """
    probabilities = double_array((i + 0.5) / points for i in range(points))
    partial_summaries = (
        df.select(*by, "value", _task_group())
        .groupBy(*by, "task_group")
        .agg(
            F.count("*").alias("rows"),
            F.max("value").alias("highest"),
            F.percentile_approx("value", probabilities, 5 * points).alias("quantiles"),
        )
    )
    # A partial summary with fewer rows than points emits each of its values once.
    point_count = F.least("rows", F.lit(points))
    values = F.transform(
        F.sequence(F.lit(0), point_count - 1),
        lambda i: F.col("quantiles")[F.floor((i + 0.5) * points / point_count)],
    )
    weight = (F.col("rows") / point_count).alias("weight")
    summary = partial_summaries.select(*by, "highest", weight, values.alias("values"))
    return summary.withColumn("value", F.explode("values")).drop("values")


def with_cumulative_shares(summary: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``share``, the weighted CDF per group, to a :func:`build_quantile_summary` result."""
    window = Window.partitionBy(*by)
    weight = F.sum("weight")
    return summary.withColumn(
        "share", weight.over(window.orderBy("value")) / weight.over(window)
    )


def _weighted_count(condition: Column) -> Column:
    return F.round(sum_or_zero(F.when(condition, F.col("weight")))).cast("bigint")


def merchant_amount_quantiles(transactions: DataFrame, points: int = 200) -> DataFrame:
    """Estimate amount percentiles per merchant, with a rank error of at most ``0.7 / points``."""
    amounts = transactions.where(F.col("merchant_id").isNotNull() & is_finite("amount"))
    summary = build_quantile_summary(
        amounts.withColumn("value", F.col("amount")), ["merchant_id"], points
    )
    quantiles = [
        F.min(F.when(F.col("share") >= percent / 100, F.col("value"))).alias(
            f"p{percent}"
        )
        for percent in (50, 90, 99)
    ]
    return (
        with_cumulative_shares(summary, ["merchant_id"])
        .groupBy("merchant_id")
        .agg(
            _weighted_count(F.lit(True)).alias("amount_count"),
            *quantiles,
            F.max("highest").alias("max_amount"),
        )
    )


def estimate_auc(
    predictions: DataFrame, by: Sequence[str], points: int = 1000
) -> DataFrame:
    """Estimate ROC AUC per group to within ``1.4 / points``, for any score distribution.

    Each class is approximated with :func:`build_quantile_summary`, and the AUC error is bounded by
    the sum of the two classes' rank errors.
    """
    scores = predictions.select(
        *by, is_fraud().alias("is_fraud"), F.col("fraud_probability").alias("value")
    )
    fraud = F.col("is_fraud")
    score_window = Window.partitionBy(*by).orderBy("value")
    legit_weight = F.sum(F.when(fraud, 0.0).otherwise(F.col("weight")))
    legit_below = (
        legit_weight.over(score_window)
        - legit_weight.over(Window.partitionBy(*by, "value")) / 2
    )
    ranked = build_quantile_summary(scores, [*by, "is_fraud"], points).withColumn(
        "beaten", legit_below
    )
    n_fraud = _weighted_count(fraud)
    n_legit = _weighted_count(~fraud)
    u_statistic = F.sum(F.when(fraud, F.col("weight") * F.col("beaten")))
    auc = F.when(
        (n_fraud > 0) & (n_legit > 0),
        F.least(u_statistic / n_fraud / n_legit, F.lit(1.0)),
    )
    return ranked.groupBy(*by).agg(
        n_fraud.alias("fraud_count"),
        n_legit.alias("legit_count"),
        auc.alias("auc_estimate"),
    )


def find_heavy_hitters(transactions: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find merchants, customers and devices that appear in roughly ``min_share`` of rows or more.

    Each task group builds a frequent-items sketch and emits its top-k ids, whose counts are then
    summed. The sketch error and the top-k truncation error are each at most ``min_share / 20``.
    A threshold of ``0.9 * min_share`` therefore misses no id at ``min_share`` and includes none
    below ``0.8 * min_share``.
    """
    top_k = math.ceil(20 / min_share)
    # A sketch with k counters has an error of at most 3.5 / k of its row count.
    counters = math.ceil(3.5 * top_k)
    entity_types = ("merchant", "customer", "device")
    top_items = explode_structs(
        named_struct(
            entity_type=F.lit(kind),
            top=F.expr(f"approx_top_k({kind}_id, {top_k}, {counters})"),
        )
        for kind in entity_types
    )
    return (
        transactions.select(*[f"{kind}_id" for kind in entity_types], _task_group())
        .groupBy("task_group")
        .agg(top_items)
        .select("entity_type", F.inline("top").alias("entity_id", "rows"))
        .where(F.col("entity_id").isNotNull())
        .groupBy("entity_type", "entity_id")
        .agg(F.sum("rows").alias("count_estimate"))
        .where(F.col("count_estimate") >= 0.9 * min_share * transactions.count())
    )
