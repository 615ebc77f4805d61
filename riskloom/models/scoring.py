"""Model bundle scoring as a narrow transformation for both batch and streaming DataFrames."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import ColumnOrName, to_column, prevent_filter_pushdown
from riskloom.functions.decisions import decision_columns
from riskloom.models.bundles import ModelBundle
from riskloom.models.forest import Forest
from riskloom.models.matrices import apply_in_chunks, to_list_array, to_matrix
from riskloom.operators.features import feature_array, cast_features
from riskloom.schemas import FEATURES

_NUM_FEATURES = len(FEATURES)


def _bundle_to_arrays(
    bundle: ModelBundle,
) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
    return (
        np.array(bundle.scaler.means),
        np.array(bundle.scaler.divisors),
        bundle.tree_arrays(),
    )


def logistic(margin: ColumnOrName) -> Column:
    """Convert a raw margin (the sum of leaf values) to a probability."""
    return 1.0 / (1.0 + F.exp(-to_column(margin)))


def margins(bundles: Sequence[ModelBundle]) -> Column:
    """Return an array with one raw margin per bundle, or null if any feature is missing."""
    models = [_bundle_to_arrays(bundle) for bundle in bundles]

    @F.arrow_udf("array<double>")
    def sum_leaves(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        forests = [
            (means, divisors, Forest(*tree_arrays))
            for means, divisors, tree_arrays in models
        ]
        for batch in batches:
            matrix = to_matrix(batch, _NUM_FEATURES)
            model_margins = [
                apply_in_chunks(forest.margins, (matrix - means) / divisors)
                for means, divisors, forest in forests
            ]
            yield to_list_array(
                np.column_stack(model_margins), is_null=np.isnan(matrix).any(axis=1)
            )

    return sum_leaves(feature_array())


def margins_with_each_replaced(
    bundle: ModelBundle, features: Column, replacements: Column
) -> Column:
    """Return 31 margins: one per feature substituted from ``replacements``, then the original."""
    means, divisors, tree_arrays = _bundle_to_arrays(bundle)

    @F.arrow_udf("array<double>")
    def sum_leaves(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        forest = Forest(*tree_arrays)
        for batch in batches:
            scaled = [
                (to_matrix(array, _NUM_FEATURES) - means) / divisors for array in batch
            ]
            yield to_list_array(
                apply_in_chunks(forest.margins_with_each_replaced, *scaled)
            )

    return sum_leaves(features, replacements)


def with_probabilities(df: DataFrame, **bundles: ModelBundle) -> DataFrame:
    """Add one probability column per bundle in a single pass, named after its keyword argument."""
    margins_col = prevent_filter_pushdown(margins(list(bundles.values()))).alias(
        "_margins"
    )
    probabilities = {
        name: logistic(F.get("_margins", i)) for i, name in enumerate(bundles)
    }
    return (
        cast_features(df)
        .select("*", margins_col)
        .withColumns(probabilities)
        .drop("_margins")
    )


def with_decisions(df: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Add ``fraud_probability``, ``risk_score``, ``status``, ``reason`` and ``alert_level``.

    The probability is null for rows with a null or NaN feature.
    """
    scored = with_probabilities(df, fraud_probability=bundle)
    return scored.withColumns(decision_columns("fraud_probability", bundle.threshold))
