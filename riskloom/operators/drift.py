"""Drift metrics comparing live scores and features with a historical baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.decisions import RISK_BANDS
from riskloom.functions.numbers import is_finite, sum_or_zero
from riskloom.operators.features import unpivot_features, fill_missing_features
from riskloom.operators.groups import union_all
from riskloom.operators.kpis import band_counts, with_detected_day
from riskloom.operators.ordering import sum_before, sum_of_group, with_running_totals
from riskloom.operators.trailing import repeat_on_following_days


def compute_daily_score_drift(
    transactions: DataFrame, baseline_days: int = 7
) -> DataFrame:
    """Compute the daily population stability index (PSI) of risk bands against preceding days.

    Both distributions use add-one smoothing so the logarithm is defined for empty bands.
    """
    bands = range(len(RISK_BANDS))
    daily_counts = (
        with_detected_day(transactions.where(F.col("risk_score").isNotNull()))
        .groupBy("detected_day")
        .agg(band_counts())
    )

    def sum_band_counts(day_filter: Column) -> list[Column]:
        return [
            sum_or_zero(F.when(day_filter, F.col("band_counts")[band]))
            for band in bands
        ]

    def smoothed_proportions(counts: list[Column]) -> list[Column]:
        total = sum(counts) + len(bands)
        return [(count + 1) / total for count in counts]

    current = sum_band_counts(F.col("days_ago") == 0)
    baseline = sum_band_counts(F.col("days_ago") > 0)
    psi = sum(
        (actual - expected) * F.log(actual / expected)
        for actual, expected in zip(
            smoothed_proportions(current), smoothed_proportions(baseline)
        )
    )
    return (
        repeat_on_following_days(daily_counts, "detected_day", baseline_days)
        .groupBy("detected_day")
        .agg(
            sum(current).alias("row_count"),
            sum(baseline).alias("baseline_count"),
            F.when(sum(baseline) > 0, psi).alias("psi"),
        )
        .where("row_count > 0")
    )


def compute_feature_drift(history: DataFrame, live: DataFrame) -> DataFrame:
    """Compute per-feature counts, means and exact Kolmogorov-Smirnov distance on finite values."""
    datasets = ("history", "live")
    values = union_all(
        unpivot_features(history, F.lit(False).alias("is_live")),
        unpivot_features(live, F.lit(True).alias("is_live")),
    )
    value_counts = (
        values.where(is_finite("value"))
        .groupBy("feature_no", "value")
        .agg(
            F.count_if(~F.col("is_live")).alias("history"),
            F.count_if("is_live").alias("live"),
        )
    )
    value_counts = with_running_totals(
        value_counts,
        by=["feature_no"],
        order=["value"],
        **{f"{dataset}_below": sum_before(dataset) for dataset in datasets},
        **{f"{dataset}_all": sum_of_group(dataset) for dataset in datasets},
    )

    def empirical_cdf(dataset: str) -> Column:
        return F.try_divide(
            F.col(f"{dataset}_below") + F.col(dataset), f"{dataset}_all"
        )

    def mean(dataset: str) -> Column:
        return F.try_divide(F.sum(F.col("value") * F.col(dataset)), F.sum(dataset))

    distances = value_counts.groupBy("feature_no").agg(
        *[F.sum(dataset).alias(f"{dataset}_count") for dataset in datasets],
        *[mean(dataset).alias(f"{dataset}_mean") for dataset in datasets],
        F.max(F.abs(empirical_cdf("history") - empirical_cdf("live"))).alias(
            "ks_distance"
        ),
    )
    count_columns = [f"{dataset}_count" for dataset in datasets]
    return fill_missing_features(distances).fillna(0, count_columns).drop("feature_no")
