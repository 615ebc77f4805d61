"""Data profiling of the labelled table for exploratory analysis before training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import all_finite, finite_or_null
from riskloom.operators.features import (
    feature_name,
    unpivot_features,
    is_fraud,
    is_labelled,
)
from riskloom.operators.groups import fill_missing_keys
from riskloom.operators.quantiles import Distribution
from riskloom.operators.sketches import build_quantile_summary, with_cumulative_shares
from riskloom.schemas import FEATURES, LABEL


def compute_class_balance(history: DataFrame) -> DataFrame:
    """Compute total and usable row counts per label, and weights to correct class imbalance."""
    label_counts = history.groupBy(LABEL).agg(
        F.count("*").alias("row_count"),
        F.count_if(all_finite(FEATURES)).alias("usable_count"),
    )
    # Unpartitioned windows are safe here because there is only one row per label.
    global_window = Window.partitionBy()
    rank_window = Window.orderBy(F.col(LABEL).isNull(), F.desc("row_count"), LABEL)

    def usable_count(label: int) -> Column:
        has_rows = (F.col(LABEL) == label) & (F.col("usable_count") > 0)
        return F.max(F.when(has_rows, F.col("usable_count"))).over(global_window)

    weight = F.when(F.col(LABEL) == 0, 1.0).when(
        is_fraud(), usable_count(0) / usable_count(1)
    )
    return label_counts.select(
        LABEL,
        "row_count",
        (F.col("row_count") / F.sum("row_count").over(global_window)).alias(
            "row_share"
        ),
        "usable_count",
        F.row_number().over(rank_window).alias("size_rank"),
        weight.alias("class_weight"),
    ).where(F.col(LABEL).isNotNull())


def profile_by_class(history: DataFrame) -> DataFrame:
    """Compute valid/invalid counts, range, mean, stddev and exact median per feature and class."""
    values = unpivot_features(history.where(is_labelled()), LABEL).select(
        (F.col("feature_no") * 2 + F.col(LABEL)).alias("line_no"),
        finite_or_null("value").alias("value"),
    )
    distribution = Distribution(
        values,
        ["line_no"],
        F.count("value").alias("n"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
    )

    # Total variance is the histogram's within-bucket variance plus its between-bucket variance.
    n = F.col("n")
    window = Window.partitionBy("line_no")
    overall_mean = F.try_divide(
        F.sum(n * F.col("mean")).over(window), F.sum(n).over(window)
    )
    sum_squares = n * (
        F.col("variance") + F.pow(F.col("mean") - F.col("overall_mean"), 2)
    )
    is_constant = F.min("lowest") == F.max("highest")
    stddev = F.when(is_constant, 0.0).otherwise(
        F.sqrt(F.try_divide(F.sum(sum_squares), F.sum(n)))
    )
    summaries = (
        distribution.cells.withColumn("overall_mean", overall_mean)
        .groupBy("line_no")
        .agg(
            F.sum(n).alias("value_count"),
            F.sum(F.col("rows") - n).alias("bad_count"),
            F.min("lowest").alias("min_value"),
            F.max("highest").alias("max_value"),
            F.max("overall_mean").alias("mean_value"),
            stddev.alias("std_value"),
        )
        .join(distribution.median("median_value"), "line_no", "left")
    )
    profiles = fill_missing_keys(summaries, "line_no", range(2 * len(FEATURES)))
    return profiles.fillna(0, ["value_count", "bad_count"]).select(
        feature_name(F.shiftright("line_no", 1)).alias("feature_name"),
        F.col("line_no").bitwiseAND(1).alias(LABEL),
        *profiles.columns[1:],
    )


def equal_frequency_bins(
    df: DataFrame, num_bins: int = 256, num_points: int = 1000
) -> DataFrame:
    """Discretize each training feature into at most ``num_bins`` bins of roughly equal frequency.

    The first pass finds bin edges with a rank error of at most ``0.7 / num_points``. The second
    computes exact row and fraud counts for each ``(previous edge, edge]`` interval.
    """
    values = unpivot_features(df, LABEL)
    # Adding 0 normalizes -0.0 to 0.0 so they do not produce separate edges.
    summary = build_quantile_summary(
        values.withColumn("value", F.col("value") + 0.0), ["feature_no"], num_points
    )
    cut_no = F.least(
        F.floor(F.col("share") * num_bins + 1e-9), F.lit(num_bins - 1)
    ).alias("cut_no")
    cut_points = (
        with_cumulative_shares(summary, ["feature_no"])
        .groupBy("feature_no", cut_no)
        .agg(F.min("value").alias("cut"), F.max("highest").alias("highest"))
    )
    edges = F.array_append(
        F.collect_set(F.expr("if(cut_no > 0, cut, NULL)")), F.max("highest")
    )
    edges = cut_points.groupBy("feature_no").agg(
        F.sort_array(F.array_distinct(edges)).alias("edges")
    )

    # Assign bins by binary search. The broadcast holds at most 30 * ``num_bins`` edges in total.
    binned = values.join(F.broadcast(edges), "feature_no").withColumn("below", F.lit(0))
    for bit in reversed(range((num_bins - 1).bit_length())):
        candidate = F.col("below") + 2**bit
        is_above = F.col("value") > F.get("edges", candidate - 1)
        binned = binned.withColumn(
            "below", F.when(is_above, candidate).otherwise(F.col("below"))
        )
    return (
        binned.groupBy(
            "feature_no", "below", F.get("edges", "below").alias("upper_edge")
        )
        .agg(
            F.count("*").alias("row_count"), F.count_if(is_fraud()).alias("fraud_count")
        )
        .select(
            feature_name().alias("feature_name"),
            (F.col("below") + 1).alias("bin_no"),
            "upper_edge",
            "row_count",
            "fraud_count",
        )
    )
