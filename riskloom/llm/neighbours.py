"""Approximate cosine nearest-neighbour search with query-aware LSH (Huang et al., VLDB 2015).

The index holds one sorted array per random projection of the unit vectors. A search centres a
window on the query's projection in each array and counts the windows each vector falls in. Nearby
vectors collide far more often than distant ones, so only those reaching a threshold are scored.
The windows are widened until enough neighbours are found (virtual rehashing at a larger radius).

Vectors are hash-partitioned by id into shards and queries into blocks, both of bounded size, so
duplicate vectors do not cause skew. Every block is searched against every shard.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import is_finite

_INITIAL_RADIUS = 0.125
_RADIUS_GROWTH = 2.0
# Half the width of a window, as a multiple of the radius.
_COLLISION_WIDTH_FACTOR = 1.1
# Maximum Euclidean distance between two unit vectors.
_MAX_DISTANCE = 2.0


@dataclass(frozen=True)
class SearchSettings:
    """Index and partitioning settings. More ``projections`` mean fewer candidates to score.

    ``miss_rate`` is the probability of missing a vector at the distance of the k-th neighbour;
    closer vectors are missed less often.
    """

    projections: int = 96
    miss_rate: float = 0.02
    shard_vectors: int = 16_384
    block_queries: int = 4_096
    seed: int = 0

    def collision_threshold(self) -> int:
        """Return the collision count an in-radius vector reaches with probability ``1 - miss_rate``."""
        probability = 2 * NormalDist().cdf(_COLLISION_WIDTH_FACTOR) - 1
        stddev = math.sqrt(self.projections * probability * (1 - probability))
        return math.floor(
            NormalDist(self.projections * probability, stddev).inv_cdf(self.miss_rate)
        )


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


class CollisionIndex:
    """An LSH index of the sorted random projections of one shard."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: SearchSettings):
        self._ids = ids
        self._vectors = vectors
        self._lengths = _lengths(vectors)
        self._threshold = settings.collision_threshold()
        shape = settings.projections, vectors.shape[1]
        self._directions = np.random.default_rng(settings.seed).standard_normal(shape)
        projected = self._directions @ (vectors / self._lengths[:, None]).T
        order = projected.argsort(axis=1)
        # Offset each array into a disjoint value range so that one binary search covers them all.
        stride = (
            2
            * (
                _lengths(self._directions).max()
                + _COLLISION_WIDTH_FACTOR * _MAX_DISTANCE
            )
            + 1
        )
        self._origins = stride * np.arange(settings.projections)
        self._sorted = (
            np.take_along_axis(projected, order, 1) + self._origins[:, None]
        ).ravel()
        self._members = order.ravel()

    def nearest(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of the top ``k`` found, excluding ``query_id``."""
        centres = self._directions @ (query / _lengths(query)) + self._origins
        left = right = np.searchsorted(self._sorted, centres)
        collisions = np.zeros(len(self._ids), np.int64)
        is_unscored = self._ids != query_id
        ids, scores = np.empty(0, np.int64), np.empty(0)
        radius = _INITIAL_RADIUS
        while True:
            new_left = np.searchsorted(
                self._sorted, centres - _COLLISION_WIDTH_FACTOR * radius
            )
            new_right = np.searchsorted(
                self._sorted, centres + _COLLISION_WIDTH_FACTOR * radius
            )
            collisions += self._count(np.r_[new_left, right], np.r_[left, new_right])
            left, right = new_left, new_right

            min_collisions = self._threshold if radius < _MAX_DISTANCE else 0
            candidates = np.flatnonzero(is_unscored & (collisions >= min_collisions))
            is_unscored[candidates] = False
            ids = np.concatenate([ids, self._ids[candidates]])
            scores = np.concatenate([scores, self._cosines(candidates, query)])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]

            kth_distance = (
                math.sqrt(np.clip(2 - 2 * scores[-1], 0, 4))
                if len(ids) == k
                else _MAX_DISTANCE
            )
            if kth_distance <= radius:
                return ids, scores
            radius = min(radius * _RADIUS_GROWTH, kth_distance)

    def _count(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hits = [
            self._members[start:end]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return np.bincount(np.concatenate(hits), minlength=len(self._ids))

    def _cosines(self, indices: np.ndarray, query: np.ndarray) -> np.ndarray:
        # Sum row by row, because a matrix product may round identical vectors differently.
        dot_products = (self._vectors[indices] * query).sum(axis=1)
        return dot_products / (self._lengths[indices] * _lengths(query))


def _extract_ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = (
        pc.list_flatten(table["embedding"])
        .to_numpy()
        .astype(float)
        .reshape(len(table), -1)
    )
    # Scaling by a power of two preserves cosines and avoids overflow or underflow when squaring.
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return table["vec_id"].to_numpy(), np.ldexp(vectors, -exponents)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite_nonzero = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda x: x != 0
    )
    df = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    return df.where(F.col("vec_id").isNotNull() & is_finite_nonzero).distinct()


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and the exact cosine ``score`` of each neighbour.

    Both inputs need ``vec_id`` and ``embedding``. Each query gets the ``k`` nearest vectors found,
    or all candidates if there are fewer; the smaller id breaks ties. Candidates are vectors with
    the same dimension and a different id. Rows with a null id, and vectors that are null, zero or
    contain a null or non-finite component, are ignored. Duplicate rows are dropped.
    """
    num_shards = max(1, math.ceil(vectors.count() / settings.shard_vectors))
    # Vectors are replicated per block, so use only enough to fit the queries or occupy all cores.
    cores_per_shard = vectors.sparkSession.sparkContext.defaultParallelism / num_shards
    num_blocks = math.ceil(
        max(queries.count() / settings.block_queries, cores_per_shard)
    )
    partition_counts = {"shard": num_shards, "block": num_blocks}

    def assign_tiles(df: DataFrame, partition_col: str, replica_col: str) -> DataFrame:
        partition_id = F.pmod(
            F.xxhash64("vec_id"), F.lit(partition_counts[partition_col])
        ).cast("int")
        return _filter_valid_vectors(df).select(
            "*",
            F.lit(partition_col == "block").alias("is_query"),
            F.size("embedding").alias("dimension"),
            partition_id.alias(partition_col),
            F.explode(
                F.sequence(F.lit(0), F.lit(partition_counts[replica_col] - 1))
            ).alias(replica_col),
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        block = tile.filter(pc.field("is_query"))
        shard = tile.filter(~pc.field("is_query"))
        neighbours = []
        if len(block) and len(shard):
            index = CollisionIndex(*_extract_ids_and_vectors(shard), settings)
            neighbours = [
                {"query_id": query_id, "vec_id": vec_id, "score": score}
                for query_id, query in zip(*_extract_ids_and_vectors(block))
                for vec_id, score in zip(*index.nearest(query_id, query, k))
            ]
        column_types = {
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "score": pa.float64(),
        }
        return pa.Table.from_pylist(neighbours, pa.schema(column_types))

    tiles = assign_tiles(vectors, "shard", "block").unionByName(
        assign_tiles(queries, "block", "shard")
    )
    neighbours = tiles.groupBy("dimension", "shard", "block").applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return neighbours.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
