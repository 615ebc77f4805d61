"""Model bundles and a versioned model registry backed by two tables."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskloom.models.forest import INNER_NODES, LEAVES
from riskloom.models.scaler import Scaler
from riskloom.models.thresholds import parse_threshold, serialize_threshold
from riskloom.operators.groups import union_all
from riskloom.schemas import FEATURES
from riskloom.sources.folders import Location
from riskloom.sources.tables import Tables, small_table

# A bundle is serialized to every task. This limit keeps it under 8 MB.
MAX_TREES = 10_000
# Maximum number of model versions loaded at once.
MAX_VERSIONS = 500

_BUNDLES_TABLE = "model_bundles"
_TREES_TABLE = "model_trees"
_SCHEMAS = {
    _BUNDLES_TABLE: "model_version bigint, feature_mean array<double>, feature_std array<double>, "
    "threshold_json string, feature_names array<string>, is_withheld boolean",
    _TREES_TABLE: "tree_id bigint, model_version bigint, split_feature array<int>, "
    "split_value array<double>, leaf_value array<double>",
}


class Tree(NamedTuple):
    """A complete binary decision tree of depth 5.

    At internal node ``i``, a row goes to node ``2i + 1`` if its scaled feature is below the split
    value, otherwise to ``2i + 2``. Nodes 31 to 62 are the leaves.
    """

    split_feature: Sequence[int]
    split_value: Sequence[float]
    leaf_value: Sequence[float]

    def is_valid(self) -> bool:
        """Check that the arrays have no nulls or NaNs, and valid lengths and feature indices."""
        return (
            all(values is not None and None not in values for values in self)
            and tuple(map(len, self)) == (INNER_NODES, INNER_NODES, LEAVES)
            and not any(map(math.isnan, [*self.split_value, *self.leaf_value]))
            and all(0 <= feature < len(FEATURES) for feature in self.split_feature)
        )


@dataclass(frozen=True)
class ModelBundle:
    """The artifacts needed for scoring. Probability is the sigmoid of the summed leaf values."""

    scaler: Scaler
    trees: tuple[Tree, ...]
    threshold_json: str | None = None
    version: int | None = None

    def __post_init__(self):
        if not self.trees:
            raise ValueError(f"model version {self.version} has no trees")
        if len(self.trees) > MAX_TREES:
            raise ValueError(
                f"model version {self.version} has more than {MAX_TREES} trees"
            )
        if not all(tree.is_valid() for tree in self.trees):
            raise ValueError(
                f"model version {self.version} has a tree of the wrong shape"
            )

    @property
    def threshold(self) -> float:
        """The decision threshold: the probability at or above which an event is rejected."""
        return parse_threshold(self.threshold_json)

    def with_threshold(self, threshold: float) -> "ModelBundle":
        return replace(self, threshold_json=serialize_threshold(threshold))

    def tree_arrays(self) -> tuple[np.ndarray, ...]:
        """Return arrays of split features, split values and leaf values, with one row per tree."""
        return tuple(np.array(values) for values in zip(*self.trees))


class ModelRegistry:
    """A model registry backed by the ``model_bundles`` and ``model_trees`` tables in a directory.

    The live model is the latest version that is not withheld from serving.
    """

    def __init__(self, spark: SparkSession, registry_dir: str):
        self.spark = spark
        self._tables = Tables(spark, registry_dir)

    def live(self) -> ModelBundle:
        """Load the live bundle. Raise an error if its scaler or trees are missing."""
        return self._served(steps_back=0)

    def previous(self) -> ModelBundle:
        """Load the previously live bundle, falling back to the current one if there is none."""
        return self._served(steps_back=1)

    def with_trees(self) -> list[ModelBundle]:
        """Load all versions that have trees, in ascending order.

        Raise ``ValueError`` if the registry has more than ``MAX_VERSIONS`` versions.
        """
        versions = (
            self._read(_BUNDLES_TABLE).orderBy("model_version").take(MAX_VERSIONS + 1)
        )
        if len(versions) > MAX_VERSIONS:
            raise ValueError(
                f"more than {MAX_VERSIONS} model versions cannot be loaded at once"
            )
        return [
            self._bundle(row, trees)
            for row in versions
            if (trees := self._trees_of(row))
        ]

    def publish(self, bundle: ModelBundle, serve: bool = True) -> int:
        """Save ``bundle`` as a new version and return the version number.

        The version goes live if ``serve`` is true. Older versions are retained. Trees are written
        first so that readers never see a version without its trees.
        """
        max_ids = (
            union_all(self._read(_BUNDLES_TABLE), self._read(_TREES_TABLE))
            .agg(
                F.max("model_version").alias("version"),
                F.max("tree_id").alias("tree_id"),
            )
            .fillna(0)
            .first()
        )
        version = max_ids.version + 1
        trees = [
            {"tree_id": tree_id, "model_version": version, **tree._asdict()}
            for tree_id, tree in enumerate(bundle.trees, max_ids.tree_id + 1)
        ]
        metadata = {
            "model_version": version,
            "feature_mean": bundle.scaler.means,
            "feature_std": bundle.scaler.deviations,
            "threshold_json": bundle.threshold_json,
            "feature_names": FEATURES,
            "is_withheld": not serve,
        }
        for name, rows in ((_TREES_TABLE, trees), (_BUNDLES_TABLE, [metadata])):
            self._append(
                name, small_table(self.spark, _SCHEMAS[name], rows).coalesce(1)
            )
        return version

    def copy_to(self, target_dir: str) -> "ModelRegistry":
        """Copy all versions to a new directory and return the new registry."""
        target = ModelRegistry(self.spark, target_dir)
        for name in (_TREES_TABLE, _BUNDLES_TABLE):
            self._read(name).write.parquet(target._tables.path(name))
        return target

    def _served(self, steps_back: int) -> ModelBundle:
        served = self._read(_BUNDLES_TABLE).where("is_withheld IS NOT TRUE")
        versions = served.orderBy(F.desc("model_version")).take(steps_back + 1)
        if not versions:
            raise FileNotFoundError(
                f"no saved scaler in {self._tables.path(_BUNDLES_TABLE)}"
            )
        return self._bundle(versions[-1], self._trees_of(versions[-1]))

    def _read(self, name: str) -> DataFrame:
        path = self._tables.path(name)
        if not Location(self.spark, path).exists():
            return small_table(self.spark, _SCHEMAS[name])
        return self.spark.read.schema(_SCHEMAS[name]).parquet(path)

    def _append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self._tables.path(name))

    def _trees_of(self, metadata: Row) -> tuple[Tree, ...]:
        trees = self._read(_TREES_TABLE).where(
            F.col("model_version") == metadata.model_version
        )
        # Fetch one row over the limit so that an oversized model is rejected, not truncated.
        rows = trees.orderBy("tree_id").select(*Tree._fields).take(MAX_TREES + 1)
        return tuple(Tree(*row) for row in rows)

    @staticmethod
    def _bundle(metadata: Row, trees: tuple[Tree, ...]) -> ModelBundle:
        if (
            metadata.feature_names is not None
            and tuple(metadata.feature_names) != FEATURES
        ):
            raise ValueError(
                f"model version {metadata.model_version} has another feature order"
            )
        scaler = Scaler(
            tuple(metadata.feature_mean or ()), tuple(metadata.feature_std or ())
        )
        return ModelBundle(
            scaler, trees, metadata.threshold_json, metadata.model_version
        )
