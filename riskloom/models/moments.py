"""Mean vectors, covariance matrices, correlations and Mahalanobis distances."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.models.matrices import to_list_array, to_matrix
from riskloom.operators.features import feature_array
from riskloom.schemas import FEATURES, LABEL
from riskloom.sources.tables import small_table


@dataclass(frozen=True)
class Moments:
    """Population moments of finite-valued columns. Constant columns have exactly zero variance."""

    names: tuple[str, ...]
    row_count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Moments":
        """Compute the moments of ``columns`` in two passes for numerical stability.

        The first pass computes the means and the second the cross products of the centred values.
        Each partition produces a partial matrix, and Spark sums the partial results.
        """
        width = len(columns)
        vectors = df.select(
            feature_array(columns).cast("array<double>").alias("vector")
        )
        mean_expr = F.when(F.min("col") == F.max("col"), F.min("col")).otherwise(
            F.avg("col")
        )
        column_stats = sorted(
            vectors.select(F.posexplode("vector"))
            .groupBy("pos")
            .agg(mean_expr.alias("mean"), F.count("*").alias("row_count"))
            .collect()
        )
        if not column_stats:
            return cls(tuple(columns), 0, np.zeros(width), np.zeros((width, width)))
        mean = np.array([row.mean for row in column_stats])
        row_count = column_stats[0].row_count

        def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            products = np.zeros((width, width))
            for batch in batches:
                centred = to_matrix(batch["vector"], width) - mean
                products += centred.T @ centred
            yield pa.record_batch({"products": to_list_array(products.reshape(1, -1))})

        totals = sorted(
            vectors.mapInArrow(sum_products, "products array<double>")
            .select(F.posexplode("products"))
            .groupBy("pos")
            .agg(F.sum("col").alias("total"))
            .collect()
        )
        covariance = (
            np.array([row.total for row in totals]).reshape(width, width) / row_count
        )
        return cls(tuple(columns), row_count, mean, covariance)

    def correlation(self, i: int, j: int) -> float | None:
        """Return the Pearson correlation of columns ``i`` and ``j``; None if either is constant."""
        scale = np.sqrt(self.covariance[i, i]) * np.sqrt(self.covariance[j, j])
        return float(np.clip(self.covariance[i, j] / scale, -1, 1)) if scale else None

    def squared_distance(self) -> Column:
        """Return each row's squared Mahalanobis distance from the mean.

        Zero-variance directions are ignored, as with the pseudo-inverse. Summing squares along the
        remaining eigenvectors guarantees a non-negative result.
        """
        mean, width = self.mean, len(self.names)
        eigenvalues, eigenvectors = np.linalg.eigh(self.covariance)
        has_variance = eigenvalues > eigenvalues.max() * width * np.finfo(float).eps
        whitening = eigenvectors[:, has_variance] / np.sqrt(eigenvalues[has_variance])

        @F.arrow_udf("double")
        def distance_udf(vectors: pa.Array) -> pa.Array:
            return pa.array(
                np.square((to_matrix(vectors, width) - mean) @ whitening).sum(axis=1)
            )

        return distance_udf(feature_array(self.names))


def compute_correlations(df: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the features and the label over training rows."""
    columns = (*FEATURES, LABEL)
    moments = Moments.of(df, columns)
    pairs = [
        {
            "column_a": columns[i],
            "column_b": columns[j],
            "row_count": moments.row_count,
            "correlation": moments.correlation(i, j),
        }
        for i, j in combinations(range(len(columns)), 2)
    ]
    schema = "column_a string, column_b string, row_count bigint, correlation double"
    return small_table(df.sparkSession, schema, pairs)
