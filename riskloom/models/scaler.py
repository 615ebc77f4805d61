"""Standardize features using their mean and population standard deviation."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.features import unpivot_features, fill_missing_features
from riskloom.schemas import FEATURES
from riskloom.sources.outputs import Snapshot


def compute_scaler_statistics(df: DataFrame) -> DataFrame:
    """Compute each feature's count, mean, standard deviation and divisor over training rows.

    Constant features are detected by comparing min and max, since floating-point error can leave
    their standard deviation slightly above 0. Their divisor is 1.
    """
    is_constant = F.min("value") == F.max("value")
    statistics = (
        unpivot_features(df)
        .groupBy("feature_no")
        .agg(
            F.count("*").alias("row_count"),
            F.when(is_constant, F.min("value"))
            .otherwise(F.avg("value"))
            .alias("feature_mean"),
            F.when(is_constant, 0.0)
            .otherwise(F.stddev_pop("value"))
            .alias("feature_std"),
        )
    )
    stddev = F.col("feature_std")
    return (
        fill_missing_features(statistics)
        .fillna(0, "row_count")
        .withColumn("divisor", F.when(stddev == 0, 1.0).otherwise(stddev))
    )


def save_scaler(statistics: DataFrame, scaler_dir: str) -> None:
    """Save the output of :func:`compute_scaler_statistics`, including the feature order.

    Any previously saved scaler is replaced.
    """
    Snapshot(statistics.sparkSession, scaler_dir).publish({"scaler": statistics})


def load_scaler(spark: SparkSession, scaler_dir: str) -> DataFrame:
    """Load the latest statistics saved by :func:`save_scaler`."""
    return Snapshot(spark, scaler_dir).read("scaler")


@dataclass(frozen=True)
class Scaler:
    """The means and standard deviations of the 30 features, in feature order."""

    means: tuple[float, ...]
    deviations: tuple[float, ...]

    def __post_init__(self):
        for values in (self.means, self.deviations):
            if len(values) != len(FEATURES) or None in values:
                raise ValueError(
                    f"a scaler needs {len(FEATURES)} means and as many deviations"
                )

    @classmethod
    def fit(cls, df: DataFrame) -> "Scaler":
        """Fit a scaler on training rows. Raise ``ValueError`` if there are none."""
        return cls.from_statistics(compute_scaler_statistics(df))

    @classmethod
    def from_statistics(cls, statistics: DataFrame) -> "Scaler":
        """Build a scaler from :func:`compute_scaler_statistics` or :func:`load_scaler` output."""
        stats_by_feature = {row.feature_name: row for row in statistics.collect()}
        if not all(row.row_count for row in stats_by_feature.values()):
            raise ValueError("cannot fit a scaler: no training row is usable")
        return cls(
            means=tuple(stats_by_feature[name].feature_mean for name in FEATURES),
            deviations=tuple(stats_by_feature[name].feature_std for name in FEATURES),
        )

    @property
    def divisors(self) -> tuple[float, ...]:
        """The standard deviations, with 1 substituted for constant features."""
        return tuple(stddev or 1.0 for stddev in self.deviations)

    def scaled_features(self) -> Column:
        """Return the standardized features as an array column."""
        expressions = [
            f"({name} - double('{mean}')) / double('{divisor}')"
            for name, mean, divisor in zip(FEATURES, self.means, self.divisors)
        ]
        return F.expr(f"array({', '.join(expressions)})")
