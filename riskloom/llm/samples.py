"""Deterministic, size-limited sampling for model training."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import Texts, map_texts
from riskloom.llm.sparse import SPARSE_ROW_TYPE, SparseRows


def collect_sample(
    df: DataFrame, fraction: Column | float, max_rows: int, *columns: Column
) -> pa.Table:
    """Collect ``columns`` for a ``fraction`` of the rows, capped at ``max_rows``.

    Row selection and order depend only on row content. Sampling is applied before the shuffle,
    so the task that applies the final limit reads about ``max_rows`` rows.
    """
    sample_key = (F.xxhash64(*df.columns) / 2.0**64 + 0.5) / fraction
    sampled = df.where(sample_key <= 1).select(sample_key.alias("_draw"), *columns)
    return sampled.orderBy("_draw").limit(max_rows).toArrow().drop_columns("_draw")


def collect_training_sample(
    df: DataFrame,
    fraction: Column | float,
    max_rows: int,
    featurise: Callable[[Texts], SparseRows],
) -> tuple[SparseRows, np.ndarray]:
    """Collect ``text`` features, computed on the executors, and ``label`` for the sampled rows."""
    vectors = map_texts(
        "text", lambda texts: featurise(texts).to_arrow(), SPARSE_ROW_TYPE
    )
    vectors, labels = collect_sample(
        df, fraction, max_rows, vectors, F.col("label")
    ).columns
    return SparseRows.from_arrow(vectors.combine_chunks()), labels.to_numpy()
