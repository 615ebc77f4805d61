"""Row filters for scoring and training, and helpers to cast and unpivot features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import ColumnOrName, to_column
from riskloom.functions.numbers import all_finite, all_present
from riskloom.operators.groups import fill_missing_keys
from riskloom.schemas import FEATURES, LABEL, require_columns


def cast_features(df: DataFrame) -> DataFrame:
    """Cast features to double. Invalid values become null; missing columns raise an error."""
    require_columns(df, FEATURES)
    casts = {
        name: F.col(name).try_cast("double")
        for name, dtype in df.dtypes
        if name in FEATURES and dtype != "double"
    }
    return df.withColumns(casts) if casts else df


def filter_complete_rows(df: DataFrame) -> DataFrame:
    """Return scorable rows: those with no null or NaN features. Infinite values are allowed."""
    return cast_features(df).where(all_present(FEATURES))


def is_labelled() -> Column:
    """Return whether the row is labelled as legitimate (0) or fraud (1)."""
    return F.col(LABEL).isin(0, 1)


def is_fraud() -> Column:
    """Return whether the row's label is 1, or null if the label is null."""
    return F.col(LABEL) == 1


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Return valid training rows: those with 30 finite features and a label of 0 or 1."""
    require_columns(df, [*FEATURES, LABEL])
    return cast_features(df).where(is_labelled() & all_finite(FEATURES))


def feature_array(names: Sequence[str] = FEATURES) -> Column:
    """Combine the named columns into an array, preserving their order."""
    return F.expr(f"array({', '.join(names)})")


def unpivot_features(df: DataFrame, *id_cols: ColumnOrName) -> DataFrame:
    """Unpivot features to long format: ``id_cols``, zero-based ``feature_no`` and ``value``."""
    return df.select(
        *id_cols, F.posexplode(feature_array()).alias("feature_no", "value")
    )


def feature_name(
    index: ColumnOrName = "feature_no", names: Sequence[str] = FEATURES
) -> Column:
    """Look up the feature name at a zero-based index in ``names``."""
    return F.expr(f"array({', '.join(map(repr, names))})")[to_column(index)]


def fill_missing_features(report: DataFrame) -> DataFrame:
    """Pad a report keyed by ``feature_no`` to all 30 features and add ``feature_name``."""
    filled = fill_missing_keys(report, "feature_no", range(len(FEATURES)))
    return filled.select(
        "feature_no", feature_name().alias("feature_name"), *filled.columns[1:]
    )
