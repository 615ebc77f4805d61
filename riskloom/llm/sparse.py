"""Sparse vectors of hashed text features for linear models."""

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import (
    list_array,
    concat_ranges,
    run_offsets,
    run_starts,
    run_sums,
)

FEATURE_BITS = 18
FEATURE_COUNT = 1 << FEATURE_BITS

SPARSE_ROW_TYPE = "struct<features: array<int>, values: array<float>>"


def to_feature_indices(hashes: np.ndarray) -> np.ndarray:
    """Map each unsigned hash to a feature index using its most significant bits."""
    return hashes >> (8 * hashes.itemsize - FEATURE_BITS)


@dataclass(frozen=True)
class SparseRows:
    """Feature vectors in CSR format. The entries of row ``i`` start at ``offsets[i]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def counted(
        cls, row_count: int, row_ids: np.ndarray, features: np.ndarray
    ) -> "SparseRows":
        """Count the occurrences of each feature in each row.

        ``features`` holds one or more arrays aligned with ``row_ids``. Rows are sorted separately,
        which takes fewer operations than a global sort and has better CPU cache locality.
        """
        feature_arrays = np.atleast_2d(features.astype(np.uint32, copy=False))
        if np.any(row_ids[1:] < row_ids[:-1]):
            order = np.argsort(row_ids, kind="stable")
            row_ids = row_ids.take(order)
            feature_arrays = feature_arrays.take(order, axis=1)
        flattened = np.column_stack(feature_arrays).ravel()
        row_offsets = len(feature_arrays) * np.searchsorted(
            row_ids, np.arange(row_count + 1, dtype=np.uint32)
        )
        for start, end in pairwise(row_offsets.tolist()):
            flattened[start:end].sort()
        starts = run_starts(flattened, breaks=row_offsets)
        distinct = flattened.take(starts).astype(np.int64)
        counts = np.diff(starts, append=len(flattened))
        return cls(
            np.searchsorted(starts, row_offsets), distinct, counts.astype(np.float32)
        )

    @classmethod
    def from_arrow(cls, rows: pa.StructArray) -> "SparseRows":
        features, values = rows.flatten()
        offsets = run_offsets(features.value_lengths().to_numpy())
        return cls(offsets, features.flatten().to_numpy(), values.flatten().to_numpy())

    def to_arrow(self) -> pa.StructArray:
        fields = {"features": self.features.astype(np.int32), "values": self.values}
        arrays = [list_array(self.offsets, field) for field in fields.values()]
        return pa.StructArray.from_arrays(arrays, list(fields))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        entries = slice(self.offsets[index], self.offsets[index + 1])
        return self.features[entries], self.values[entries]

    def take(self, indices: np.ndarray) -> "SparseRows":
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        entries = concat_ranges(self.offsets[indices], sizes)
        return SparseRows(
            run_offsets(sizes), self.features[entries], self.values[entries]
        )

    def root_shares(self) -> "SparseRows":
        """Divide each entry by its row sum and take the square root, giving rows unit L2 norm."""
        totals = np.repeat(run_sums(self.values, self.offsets), self.sizes())
        return replace(self, values=np.sqrt(self.values / totals))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return run_sums(weights.take(self.features) * self.values, self.offsets).astype(
            float
        )

    def weighted_sum(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the sum of all rows, weighted by ``row_weights``."""
        terms = np.repeat(row_weights, self.sizes()) * self.values
        return np.bincount(self.features, terms, FEATURE_COUNT)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
